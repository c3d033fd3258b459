"""Pack tokenized documents into fixed windows with next to no padding.

Whole windows are cut from long documents first. What remains of each document is shorter
than a window, and many remainders are packed at a time: combinations of two or three lengths
that fill a window exactly are enumerated, non-negative least squares finds how often to repeat each so
that together they match the histogram of lengths, and the rounded counts are packed. The few
remainders left over are laid end to end and cut at window borders. The last, partly filled
stretch is cut into windows whose sizes are powers of two, which need no padding.

Each task packs its own documents and holds at most ``BLOCK_TOKENS`` of them (or one document)
in memory; nothing is shuffled. Null and empty texts are one end token. Equal documents are packed
each on their own.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WINDOW = 2048
END_TOKEN = 1
BLOCK_TOKENS = 8 << 20
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"

#: How the byte-level vocabulary splits a text before it merges bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@cache
def load_encoder(path: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary of a byte-level tokenizer file; it gives the same ids several times faster."""
    tokenizer = Tokenizer.from_file(path)
    special = {token.content: key for key, token in tokenizer.get_added_tokens_decoder().items()}
    # the file spells bytes as characters: printable ones as themselves, the others from 256 upwards
    printable = [b for b in range(256) if chr(b).isprintable() and not chr(b).isspace()]
    spelled = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    ranks = {bytes(spelled[c] for c in word): key for word, key in tokenizer.get_vocab(with_added_tokens=False).items() if word not in special}
    return tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


@cache
def _plain_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_ids(path: str, text: str) -> np.ndarray:
    """The ids of a text. The fast encoder refuses runs of about a million white-space characters; such texts go through the tokenizer itself."""
    try:
        return load_encoder(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        return np.array(_plain_tokenizer(path).encode(text, add_special_tokens=False).ids, np.uint32)


def fill_counts(histogram: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of up to three lengths that fill a window, and how often to repeat each.

    ``histogram[n]`` counts remainders of ``n`` tokens. The counts are the non-negative least
    squares fit of the combinations to the histogram, found by projected gradient steps.
    """
    size = len(histogram)
    lengths = np.flatnonzero(histogram)
    common = lengths[np.argsort(-histogram[lengths], kind="stable")][:64]
    rest = size - lengths
    pairs = np.stack([lengths, rest, np.zeros_like(rest)], axis=1)[(rest >= lengths) & (rest < size)]
    a, b = (x.ravel() for x in np.meshgrid(common, lengths))
    triples = np.stack([a, b, size - a - b], axis=1)[(a <= b) & (size - a - b >= b)]
    combos = np.concatenate([pairs, triples])
    combos = combos[((histogram[combos] > 0) | (combos == 0)).all(axis=1)]
    repeats = np.zeros(len(combos))
    if not len(combos):
        return combos, repeats
    target = histogram.astype(float)
    target[0] = 0
    used = np.bincount(combos.ravel(), minlength=size)[:size]
    step = 1 / (3 * max(1, used[1:].max()))
    for _ in range(rounds):
        fitted = np.bincount(combos.ravel(), np.repeat(repeats, 3), minlength=size)
        gap = target - fitted
        gap[0] = 0
        repeats = np.maximum(0, repeats + step * gap[combos].sum(axis=1))
    return combos, repeats


def pack(lengths: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that hold every token once.

    Sequences are numbered from 0. All are full but the last few, whose sizes are different powers of two.
    """
    pieces, sequence = [], 0
    for doc, n in enumerate(lengths // window):
        for k in range(n):
            pieces.append((doc, k * window, window, sequence, 0))
            sequence += 1
    rest = lengths % window
    order = np.argsort(rest, kind="stable")
    histogram = np.bincount(rest, minlength=window)
    first = np.cumsum(histogram) - histogram
    free = histogram.copy()
    free[0] = 0
    take = lambda n: order[first[n] + free[n]]
    combos, repeats = fill_counts(histogram)
    for k in np.argsort(-repeats, kind="stable"):
        again = int(repeats[k] + 0.5)
        if not again:
            break
        parts = [int(n) for n in combos[k] if n]
        for _ in range(again):
            if any(free[n] < parts.count(n) for n in parts):
                break
            offset = 0
            for n in parts:
                free[n] -= 1
                doc = int(take(n))
                pieces.append((doc, int(lengths[doc]) - n, n, sequence, offset))
                offset += n
            sequence += 1
    left = np.concatenate([order[first[n] : first[n] + free[n]] for n in np.flatnonzero(free)[::-1]] or [order[:0]])
    total = int(rest[left].sum())
    sizes = [window] * (total // window) + [1 << b for b in reversed(range(window.bit_length())) if total % window >> b & 1]
    offset = 0
    for doc in left.tolist():
        start, end = int(lengths[doc] - rest[doc]), int(lengths[doc])
        while start < end:
            n = min(end - start, sizes[0] - offset)
            pieces.append((doc, start, n, sequence, offset))
            start, offset = start + n, offset + n
            if offset == sizes[0]:
                sizes.pop(0)
                sequence, offset = sequence + 1, 0
    return pieces


def _packed(docs: list[tuple[int, np.ndarray]], sequence: int, window: int, with_ids: bool) -> tuple[pa.RecordBatch, int]:
    lengths = np.array([len(ids) for _, ids in docs], np.int64)
    pieces = pack(lengths, window)
    rows = np.array(pieces, np.int64).reshape(-1, 5)
    checks = [zlib.crc32(docs[d][1][start : start + n]) for d, start, n, _, _ in pieces]
    ids = pa.array([docs[d][0] for d in rows[:, 0]], pa.int64())
    columns = [ids, rows[:, 1], rows[:, 2], np.array(checks, np.int64), lengths[rows[:, 0]], rows[:, 3] + sequence, rows[:, 4]]
    names = [part.split()[0] for part in PIECES.split(", ")]
    columns = [pa.array(c) for c in columns]
    if with_ids:
        ends = np.append(0, np.cumsum(rows[:, 2]))
        ids = np.concatenate([np.zeros(0, np.uint32), *(docs[d][1][start : start + n] for d, start, n, _, _ in pieces)])
        columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.astype(np.int32))))
        names.append("ids")
    return pa.RecordBatch.from_arrays(columns, names), sequence + int(rows[:, 3].max(initial=-1)) + 1


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW, block_tokens: int = BLOCK_TOKENS, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` tokens (a power of two), with its token ids if asked.

    ``tokenizer`` is the path of a tokenizer file on every machine. A sequence belongs to one
    task; its id holds the number of the task's partition in the upper bits.
    """
    if window & (window - 1):
        raise ValueError("the window must be a power of two")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        waiting, held = [], 0
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                waiting.append((key, np.append(token_ids(tokenizer, value.as_py() or ""), np.uint32(END_TOKEN))))
                held += len(waiting[-1][1])
                if held >= block_tokens:
                    done, sequence = _packed(waiting, sequence, window, with_ids)
                    waiting, held = [], 0
                    yield done
        if waiting:
            yield _packed(waiting, sequence, window, with_ids)[0]

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(run, PIECES + ", ids array<int>" * with_ids)


def packing_report(docs: DataFrame, tokenizer: str | None = None, with_ids: bool = False) -> DataFrame:
    """All documents packed by the byte-level vocabulary that ``TOKENIZER_DIR`` holds, unless another file is given."""
    return pack_documents(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), with_ids=with_ids)
