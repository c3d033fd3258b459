"""Find verbatim passages of test items in training texts.

Each task builds a suffix array over the words of its own shard of texts and binary-searches
every test suffix in it. Only suffixes that could begin a match enter the array: their words
must all occur in the test items. The test items are the only thing sent to the tasks, in
blocks of bounded size; nothing is shuffled.

A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
Null and empty texts have no words and no matches; items without words match nothing; an item
given twice counts once; ties do not arise, because every occurrence counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.staging import stage
from tablescope.llm.texts import BYTE_VALUES, row_runs, running_sums, span_hashes, text_bytes

MATCH_TYPE = "struct<n_words:bigint,hits:array<int>,items:array<string>>"

_BYTES = np.arange(256)
#: Word bytes: digits, letters and everything beyond ASCII.
_IN_WORD = ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | ((_BYTES >= 0x41) & (_BYTES <= 0x5A)) | (_BYTES >= 0x80)
_FOLDED = BYTE_VALUES[np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 32, _BYTES)]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and the index of each row's first word (one entry more than rows)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    heads = starts[:-1][np.diff(starts) > 0]
    first[heads] |= inside[1:-1][heads]
    tails = heads[1:] - 1
    last[tails] |= inside[1:-1][tails]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return span_hashes(running_sums(_FOLDED[data]), begin, end), np.searchsorted(begin, starts)


class TestSuffixes:
    """The windows of a block of test items, as keys that compare in word order."""

    def __init__(self, ids: list[str], texts: list[str], window: int):
        words, starts = word_hashes(*text_bytes(pa.array(texts, pa.large_string())))
        self.window, self.ids = window, ids
        self.vocabulary, codes = np.unique(words, return_inverse=True)
        counts = np.diff(starts)
        lengths = np.minimum(counts, window)
        n = np.where(counts > 0, counts - lengths + 1, 0)
        self.item = np.repeat(np.arange(len(ids)), n)
        at = starts[:-1][self.item] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        self.length = lengths[self.item]
        #: The fewest words that a match must have which begins with a word.
        self.shortest = np.full(len(self.vocabulary) + 1, window + 1)
        np.minimum.at(self.shortest, codes[at] + 1, self.length)
        padded = np.append(codes + 1, np.zeros(window, np.int64))
        keys = padded[at[:, None] + np.arange(window)]
        beyond = np.arange(window) >= self.length[:, None]
        self.low, self.high = _keys(np.where(beyond, 0, keys)), _keys(np.where(beyond, 0xFFFFFFFF, keys))


def _keys(codes: np.ndarray) -> np.ndarray:
    """Rows of word codes as byte strings, which sort and search as whole suffixes."""
    return np.ascontiguousarray(codes.astype(">u4")).view(f"S{4 * codes.shape[1]}").ravel()


def _matches(tests: TestSuffixes, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list, list]:
    words, first = word_hashes(data, starts)
    rows, n, w = len(starts) - 1, len(words), tests.window
    hits: list = [[] for _ in range(rows)]
    items: list = [[] for _ in range(rows)]
    if not n or not len(tests.item):
        return np.diff(first), hits, items
    code = np.searchsorted(tests.vocabulary, words)
    code[code == len(tests.vocabulary)] = 0
    code = np.where(tests.vocabulary[code] == words, code + 1, 0)
    # words from each position to the next one that no test has, or to the text's end
    stops = np.union1d(np.flatnonzero(code == 0), first)
    reach = stops[np.searchsorted(stops, np.arange(n), "right")] - np.arange(n)
    at = np.flatnonzero((code > 0) & (reach >= tests.shortest[code]))
    if not len(at):
        return np.diff(first), hits, items
    padded = np.append(code, np.zeros(w, code.dtype))
    steps = np.arange(w)
    suffixes = _keys(np.where(steps < reach[at][:, None], padded[at[:, None] + steps], 0))
    order = np.argsort(suffixes, kind="stable")
    suffixes, at = suffixes[order], at[order]
    low = np.searchsorted(suffixes, tests.low, "left")
    found = np.searchsorted(suffixes, tests.high, "right") - low
    which = np.repeat(np.arange(len(found)), found)
    where = at[np.repeat(low, found) + np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)]
    cover = np.zeros(n + 1, np.int64)
    np.add.at(cover, where, 1)
    np.add.at(cover, where + tests.length[which], -1)
    hit = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
    row_of = lambda word: np.searchsorted(first, word, "right") - 1
    for row, part in _by_row(row_of(hit), hit):
        hits[row] = part - first[row]
    pairs = np.unique(row_of(where) * len(tests.ids) + tests.item[which])
    for row, part in _by_row(pairs // len(tests.ids), pairs % len(tests.ids)):
        items[row] = sorted({tests.ids[i] for i in part})
    return np.diff(first), hits, items


def _by_row(rows: np.ndarray, values: np.ndarray):
    if len(rows):
        cuts = np.flatnonzero(np.diff(rows)) + 1
        yield from zip(rows[np.append(0, cuts)], np.split(values, cuts))


def _search(tests: Broadcast) -> Column:
    @F.arrow_udf(MATCH_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        data, starts = text_bytes(texts)
        counts, hits, items = [], [], []
        for low, high in row_runs(starts):
            c, h, i = _matches(tests.value, data[starts[low] : starts[high]], starts[low : high + 1] - starts[low])
            counts.append(c)
            hits += h
            items += i
        counts = np.concatenate(counts) if counts else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(hits, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.string()))], ["n_words", "hits", "items"])

    return search


def match_tests(docs: DataFrame, tests: DataFrame, into: str, text: str = "text", test_id: str = "item_id", test_text: str = "text", window: int = 13, block_bytes: int = 16 << 20) -> DataFrame:
    """``docs`` and a column ``into``: number of words, positions of hit words, ids of matching items.

    ``tests`` is the stated set of queries. It is sent to the tasks in blocks of about
    ``block_bytes``; beyond the first block, the texts are read once more for each.
    """
    spark = docs.sparkSession
    tests = tests.select(F.coalesce(F.col(test_id).cast("string"), F.lit("")).alias("id"), F.coalesce(F.col(test_text), F.lit("")).alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    for k in range(blocks):
        rows = tests.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()
        found = _search(spark.sparkContext.broadcast(TestSuffixes([r[0] for r in rows], [r[1] for r in rows], window)))(F.col(text))
        if not k:
            docs = docs.withColumn(into, found)
            continue
        more = f"{into}_more"
        both = F.struct(F.col(f"{into}.n_words"), *(F.array_union(f"{into}.{c}", f"{more}.{c}").alias(c) for c in ("hits", "items")))
        docs = stage(docs, "decontamination", sampled=False).withColumn(more, found).withColumn(into, both).drop(more)
    return docs


def contaminated(match: str, percent: int = 5) -> Column:
    """Whether test passages cover at least ``percent`` of a text's words."""
    return (F.size(f"{match}.hits") > 0) & (100 * F.size(f"{match}.hits") >= percent * F.col(f"{match}.n_words"))


def remove_contaminated(docs: DataFrame, tests: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` whose texts test passages do not contaminate, all columns unchanged."""
    match = "_test_match"
    return match_tests(docs, tests, match, **options).filter(~contaminated(match)).drop(match)


def contamination_report(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """One row per document: how many words test passages cover, and by which items."""
    return match_tests(docs.select("doc_id", "text"), tests, "m").select(
        "doc_id",
        "m.n_words",
        F.size("m.hits").cast("long").alias("n_hit"),
        F.size("m.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("m.items"), ","), 256).alias("items_sha256"),
        contaminated("m").alias("contaminated"),
        F.col("m.hits").alias("hit_words"),
    )
