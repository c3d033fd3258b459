"""Byte-pair encoding by an index of where every pair of symbols occurs, and decoding.

Texts are split into words as the vocabulary prescribes. The words of a batch that are new to the
task are laid end to end, and an index maps each mergeable pair to all its positions. Pairs are then
merged in the order of their ranks: applying one changes its neighbours, whose new pairs are
added to the index and wait for their turn. A word is encoded once, however often it occurs.

Each task encodes its own texts and nothing is shuffled. Null texts encode to no ids and null ids decode to an
empty text; texts of any length are read whole. Repeated rows are encoded each on their own.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level vocabularies split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A single space between two other characters always begins a word, so a text may be cut there.
SAFE_CUT = re.compile(r"(?<=\S)(?= \S)")
STRETCH_CHARS = 1 << 20
INDEX_BYTES = 1 << 18
WORDS_AT_ONCE = 1 << 17
WORDS_REMEMBERED = 1 << 19


def stretches(text: str, limit: int = STRETCH_CHARS) -> Iterator[str]:
    """The text in parts of about ``limit`` characters that can be split into words one by one."""
    start = 0
    while len(text) - start > limit and (cut := SAFE_CUT.search(text, start + limit)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def read_vocabulary(path: str) -> tuple[dict, dict[str, int], list[bytes]]:
    """The settings of a byte-level tokenizer file, its special tokens, and the bytes that each id stands for."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    split, vocabulary = settings["pre_tokenizer"], settings["model"]["vocab"]
    plain = all(not token[flag] for token in settings["added_tokens"] for flag in ("single_word", "lstrip", "rstrip", "normalized"))
    if settings["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"] or settings["model"]["type"] != "BPE" or not plain:
        raise ValueError(f"{path} is not a plain byte-level vocabulary")
    # the file spells bytes as characters: printable ones as themselves, the others from 256 upwards
    printable = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    spelled = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    special = {token["content"]: token["id"] for token in settings["added_tokens"]}
    words = [b""] * (max([*vocabulary.values(), *special.values()]) + 1)
    for word, key in vocabulary.items():
        if word not in special:
            words[key] = bytes(spelled[c] for c in word)
    for word, key in special.items():
        words[key] = word.encode()
    return settings, special, words


class PairEncoder:
    """The vocabulary of a byte-level tokenizer file, and the words encoded with it so far."""

    def __init__(self, path: str):
        settings, self.special, words = read_vocabulary(path)
        vocabulary, size = settings["model"]["vocab"], len(words)
        #: Stands between words; no pair has it.
        self.gap, self.size = size, size + 1
        self.byte_ids = np.zeros(256, np.int64)
        for key in vocabulary.values():
            if len(words[key]) == 1:
                self.byte_ids[words[key][0]] = key
        self.pairs, self.ranks, made = [], {}, set(self.byte_ids.tolist())
        for rank, (left, right) in enumerate(settings["model"]["merges"]):
            pair, merged = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            if not made.issuperset(pair) or merged in made:
                raise ValueError(f"{path} uses a pair before its parts are made, or makes a token twice")
            made.add(merged)
            self.pairs.append((*pair, merged))
            self.ranks[pair[0] * self.size + pair[1]] = rank
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self.cut_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.settled: set[str] = set()
        self.forget()

    def forget(self) -> None:
        self.known = {word: k for k, word in enumerate(self.special)}
        self.ids = np.array([*self.special.values()], np.int32)
        self.starts = np.arange(len(self.known) + 1)

    def split(self, text: str) -> list[str]:
        """The words of a text without special tokens."""
        if not text.isascii() and (new := set(text) - self.settled):
            # character tables differ in what they know of the newest characters; the vocabulary's own splitter decides
            if any(unicodedata.category(c) == "Cn" for c in new):
                return [text[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(text)]
            self.settled |= new
        return WORDS.findall(text)

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        owner = np.repeat(np.arange(len(words)), lengths)
        at = np.arange(len(owner)) + owner + 1
        row = np.full(len(owner) + len(words) + 1, self.gap)
        row[at] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        symbols, size, ranks = row.tolist(), self.size, self.ranks
        before, after = list(range(-1, len(row) - 1)), list(range(1, len(row) + 1))
        places: dict[int, list[int]] = {}
        for i, key in enumerate((row[:-1] * size + row[1:]).tolist()):
            if (rank := ranks.get(key)) is not None:
                places.setdefault(rank, []).append(i)
        active = list(places)
        heapify(active)
        while active:
            rank = heappop(active)
            left, right, merged = self.pairs[rank]
            positions = places.pop(rank)
            if left == right:  # of overlapping pairs the first is merged
                positions.sort()
            for i in positions:
                j = after[i]
                if symbols[i] != left or symbols[j] != right:
                    continue
                last, first = after[j], before[i]
                symbols[i], symbols[j] = merged, -1
                after[i], before[last] = last, i
                for place, key in ((first, symbols[first] * size + merged), (i, merged * size + symbols[last])):
                    if (new := ranks.get(key)) is not None:
                        if new in places:
                            places[new].append(place)
                        else:
                            places[new] = [place]
                            heappush(active, new)
        row = np.array(symbols)[at]
        return row[row >= 0].astype(np.int32), np.bincount(owner[row >= 0], minlength=len(words))

    def learn(self, words: list[str]) -> None:
        """Encode new words, as many at a time as fit an index of bounded size."""
        waiting, held = [], 0
        ids, counts = [self.ids], [np.diff(self.starts)]
        for k, word in enumerate(words):
            self.known[word] = len(self.known)
            waiting.append(word.encode())
            held += len(waiting[-1])
            if held >= INDEX_BYTES or k == len(words) - 1:
                for kept, found in zip((ids, counts), self.merge(waiting)):
                    kept.append(found)
                waiting, held = [], 0
        self.ids = np.concatenate(ids)
        self.starts = np.append(0, np.cumsum(np.concatenate(counts)))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text starts (one entry more than texts)."""
        found, sizes = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        words: list[str] = []
        rows: list[int] = []
        counts: list[int] = []

        def look_up() -> None:
            """Ids of the words gathered so far; ``counts`` tells how many of them each of ``rows`` has."""
            if len(self.known) > WORDS_REMEMBERED:
                self.forget()
            self.learn(list(set(words).difference(self.known)))
            code = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            lengths = np.diff(self.starts)[code]
            ends = np.append(0, np.cumsum(lengths))
            found.append(self.ids[np.arange(ends[-1]) + np.repeat(self.starts[code] - ends[:-1], lengths)])
            np.add.at(sizes, rows, np.diff(ends[np.append(0, np.cumsum(counts, dtype=np.int64))]))
            for gathered in (words, rows, counts):
                gathered.clear()

        for k, text in enumerate(texts):
            for part in self.cut_special.split(text or "") if self.cut_special else [text or ""]:
                for stretch in stretches(part):
                    split = [stretch] if stretch in self.special else self.split(stretch)
                    words += split
                    rows.append(k)
                    counts.append(len(split))
                    if len(words) >= WORDS_AT_ONCE:
                        look_up()
        if words:
            look_up()
        return np.concatenate(found), np.append(0, np.cumsum(sizes))


@cache
def load_encoder(path: str) -> PairEncoder:
    return PairEncoder(path)


@cache
def load_token_bytes(path: str) -> list[bytes]:
    return read_vocabulary(path)[2]


def decode(ids: list[int], token_bytes: list[bytes]) -> str:
    """The text of a sequence of ids. Bytes that are no UTF-8, as in a cut character, become U+FFFD."""
    return b"".join(map(token_bytes.__getitem__, ids)).decode("utf-8", "replace")


def _ids(texts: pa.Array, tokenizer: str) -> pa.Array:
    ids, starts = load_encoder(tokenizer).encode(texts.to_pylist())
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(ids, pa.int32()))


def _texts(rows: pa.Array, tokenizer: str) -> pa.Array:
    token_bytes = load_token_bytes(tokenizer)
    return pa.array([decode(row.values.to_numpy().tolist(), token_bytes) if row.is_valid else "" for row in rows], pa.string())


def token_ids(text: str, tokenizer: str) -> Column:
    """``array<int>`` with the ids of a text column; ``tokenizer`` is the path of a tokenizer file on every machine."""
    return F.arrow_udf(lambda texts: _ids(texts, tokenizer), "array<int>")(F.col(text))


def decoded_text(ids: str, tokenizer: str) -> Column:
    """The text of a column of token ids."""
    return F.arrow_udf(lambda rows: _texts(rows, tokenizer), "string")(F.col(ids))


def round_trip(text: str, tokenizer: str) -> Column:
    """``struct<ids, decoded>``: the ids of a text column and the text decoded from them, in one pass."""

    @F.arrow_udf("struct<ids:array<int>,decoded:string>")
    def both(texts: pa.Array) -> pa.Array:
        ids = _ids(texts, tokenizer)
        return pa.StructArray.from_arrays([ids, _texts(ids, tokenizer)], ["ids", "decoded"])

    return both(F.col(text))


def encoding_report(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """One row per document: its number of tokens, and digests of its ids and of the text decoded from them.

    Uses the byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names, unless another file is given.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = docs.select("doc_id", round_trip("text", tokenizer).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
