"""Remove long passages that occur more than once anywhere in a corpus.

Every byte covered by a string of ``length`` bytes that also starts at another place is
removed, whether that is in another document or the same one. Strings are judged on the input.

The index holds sampled suffixes: the smallest hash of ``SEED`` bytes within each string of
``length`` bytes marks where a suffix is taken, so equal strings are sampled at the same place.
Batches of documents enter a family of suffix tables, which count hashed beginnings in no order. A
new batch is joined with each level to find suffixes that begin alike, then levels of equal size merge, so that a suffix is
rewritten only as often as the logarithm of the number of batches.

Around suffixes that begin alike, strings are compared exactly. The starts of strings are taken
``STEP`` at a time: if all their text recurs, all recur; if only the text they share does, they are
compared one by one. Each step counts equal hashes, so a passage that a third of the corpus
holds costs no more than others, and no pairs are formed.

Null and empty texts, and texts shorter than ``length``, keep everything. Every input row
is returned once; ids must be unique.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.staging import stage
from tablescope.llm.texts import BYTE_VALUES, running_sums, scramble, span_hashes, text_bytes

LENGTH = 400
SEED = 64
STEP = 32
BATCHES = 4


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours, from running minima of fixed blocks."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[: n - width + 1], forward[width - 1 : n])


def sampled_suffixes(text: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Where suffixes are taken, the hash of how each begins, and the first and last string start it stands for."""
    seed = min(SEED, length)
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 4
    sums, at = running_sums(BYTE_VALUES[text]), np.arange(len(text) - seed + 1)
    begins = span_hashes(sums, at, at + seed)
    least = _least_in_window((begins & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64), length - seed + 1)
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.append(0, np.flatnonzero(np.diff(chosen)) + 1)
    return chosen[first], begins[chosen[first]].view(np.int64), first, np.append(first[1:], len(chosen)) - 1


def _for_each(columns: dict[str, pa.DataType], rows_of: Callable) -> Callable:
    """An Arrow map whose ``rows_of(text, ...)`` gives arrays of equal length for each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, starts = text_bytes(batch.column(1))
            more = [c.to_pylist() for c in batch.columns[2:]]
            parts = [rows_of(data[starts[k] : starts[k + 1]], *(m[k] for m in more)) for k in range(batch.num_rows)]
            counts = np.array([len(p[0]) for p in parts], np.int64)
            arrays = [pa.array(np.concatenate([p[c] for p in parts]) if parts else [], kind) for c, kind in enumerate(columns.values())]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(np.repeat(np.arange(len(parts)), counts))), *arrays], ["doc_id", *columns])

    return run


class SuffixFamily:
    """Levels of suffix tables; level sizes are different powers of two, in batches."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []

    def add(self, suffixes: DataFrame) -> DataFrame:
        """Take in a batch of ``suffixes(begins)``; returns the beginnings that it repeats."""
        table = stage(suffixes.groupBy("begins").agg(F.count("*").alias("n")), "suffixes", sampled=False)
        scans = [table.join(level, "begins", "left_semi") for _, level in self.levels]
        repeated = reduce(DataFrame.union, scans, table.filter("n > 1")).select("begins")
        size = 1
        while self.levels and self.levels[-1][0] == size:
            merged = self.levels.pop()[1].union(table).groupBy("begins").agg(F.sum("n").alias("n"))
            table, size = stage(merged, "suffixes", sampled=False), 2 * size
        self.levels.append((size, table))
        return repeated


def _blocks(text: np.ndarray, suffixes: list, length: int) -> tuple[np.ndarray, ...]:
    """Blocks of ``STEP`` string starts: the last start, the hash of what the strings share, and of all their text."""
    tops = [s["at"] - STEP * np.arange((s["at"] - s["last"]) // STEP, (s["at"] - s["first"]) // STEP + 1) for s in suffixes]
    top = np.unique(np.concatenate(tops))
    sums = running_sums(BYTE_VALUES[text])
    low, high = np.maximum(top - STEP + 1, 0), np.minimum(top + length, len(text))
    whole = scramble(span_hashes(sums, low, high) + ((top - low) * 2 * STEP + high - top).astype(np.uint64))
    return top, span_hashes(sums, top, top + length - STEP + 1).view(np.int64), whole.view(np.int64)


def _strings(text: np.ndarray, blocks: list, length: int) -> tuple[np.ndarray, ...]:
    """Every string of the given blocks: the block's hashes, its place in the block and its own hash."""
    sums = running_sums(BYTE_VALUES[text])
    top, shared, whole = (np.array([b[name] for b in blocks], np.int64) for name in ("top", "shared", "whole"))
    place = np.tile(np.arange(STEP), len(top))
    start, block = np.repeat(top, STEP) - place, np.repeat(np.arange(len(top)), STEP)
    fits = (start >= 0) & (start + length <= len(text))
    start, block, place = start[fits], block[fits], place[fits]
    return shared[block], whole[block], place, span_hashes(sums, start, start + length).view(np.int64)


def kept_spans(size: int, marks: list | None, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes to remove, from blocks and the bits of their repeated strings."""
    top = np.array([m["top"] for m in marks or ()], np.int64)
    bits = np.array([m["places"] for m in marks or ()], np.int64)
    start = (top[:, None] - np.arange(STEP))[(bits[:, None] >> np.arange(STEP) & 1).astype(bool)]
    start = np.unique(start[(start >= 0) & (start + length <= size)])
    if not len(start):
        return start, start
    new = np.flatnonzero(np.diff(start) > length) + 1
    return start[np.append(0, new)], start[np.append(new, len(start)) - 1] + length


def repeated_marks(docs: DataFrame, length: int, batches: int) -> tuple[DataFrame, DataFrame]:
    """Texts that may repeat something, and for each document the blocks of starts of repeated strings."""
    suffix_columns = {"at": pa.int64(), "begins": pa.int64(), "first": pa.int64(), "last": pa.int64()}
    sample = docs.mapInArrow(_for_each(suffix_columns, lambda text: sampled_suffixes(text, length)), "doc_id bigint, at bigint, begins bigint, first bigint, last bigint")
    suffixes = stage(sample, "sampled_suffixes", sampled=False)
    family = SuffixFamily()
    repeated = [family.add(suffixes.filter(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == k)) for k in range(batches)]
    # written, so that joins with a very common beginning or block can be split by Spark
    repeated = stage(reduce(DataFrame.union, repeated).distinct(), "repeated_beginnings", sampled=False)
    wanted = suffixes.join(repeated, "begins").groupBy("doc_id").agg(F.collect_list(F.struct("at", "first", "last")).alias("suffixes"))
    texts = stage(docs.join(wanted, "doc_id"), "repeating_texts", sampled=False)

    block_columns = {"top": pa.int64(), "shared": pa.int64(), "whole": pa.int64()}
    blocks = texts.mapInArrow(_for_each(block_columns, lambda text, s: _blocks(text, s, length)), "doc_id bigint, top bigint, shared bigint, whole bigint")
    blocks = stage(blocks, "blocks", sampled=False)
    variants = blocks.groupBy("shared", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "top")).alias("one"))
    variants = stage(variants, "variants", sampled=False)
    several = variants.groupBy("shared").agg(F.count("*").alias("variants")).filter("variants > 1").select("shared")
    open_blocks = variants.join(several, "shared").groupBy(F.col("one.doc_id").alias("doc_id")).agg(F.collect_list(F.struct(F.col("one.top").alias("top"), "shared", "whole")).alias("blocks"))
    string_columns = {"shared": pa.int64(), "whole": pa.int64(), "place": pa.int64(), "string": pa.int64()}
    strings = texts.select("doc_id", "text").join(open_blocks, "doc_id").mapInArrow(_for_each(string_columns, lambda text, b: _strings(text, b, length)), "doc_id bigint, shared bigint, whole bigint, place bigint, string bigint")
    strings = stage(strings.drop("doc_id"), "strings", sampled=False)
    again = strings.groupBy("shared", "place", "string").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    place = F.expr("shiftleft(1L, cast(place as int))")
    some = strings.join(again, ["shared", "place", "string"]).groupBy("shared", "whole").agg(F.bit_or(place).alias("places"))
    every = variants.filter("n > 1").select("shared", "whole", F.lit((1 << STEP) - 1).cast("long").alias("places"))
    places = every.union(some).groupBy("shared", "whole").agg(F.bit_or("places").alias("places"))
    places = stage(places, "repeated_strings", sampled=False)
    marks = blocks.join(places, ["shared", "whole"]).groupBy("doc_id").agg(F.collect_list(F.struct("top", "places")).alias("marks"))
    return texts.select("doc_id", "text"), marks


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, batches: int = BATCHES) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed)``: the removed runs are pairs of byte positions."""
    if length <= STEP:
        raise ValueError(f"repeated strings must be longer than {STEP} bytes")
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts, marks = repeated_marks(docs, length, batches)

    def cut(text: np.ndarray, marks: list) -> tuple:
        starts, ends = kept_spans(len(text), marks, length)
        keep = np.ones(len(text), bool)
        for a, b in zip(starts, ends):
            keep[a:b] = False
        spans = [{"start": int(a), "end": int(b)} for a, b in zip(starts, ends)]
        return [int((ends - starts).sum())], [hashlib.sha256(text[keep].tobytes()).hexdigest()], np.array([spans, None], object)[:1]

    columns = {"n_removed": pa.int64(), "sha256": pa.string(), "removed": pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))}
    changed = texts.join(marks, "doc_id").mapInArrow(_for_each(columns, cut), "doc_id bigint, n_removed bigint, sha256 string, removed array<struct<start:bigint,end:bigint>>")
    whole = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("whole_sha256"))
    spans = F.coalesce("removed", F.array().cast("array<struct<start:bigint,end:bigint>>"))
    return whole.join(changed, "doc_id", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.size(spans).cast("long").alias("n_spans"), F.coalesce("sha256", "whole_sha256").alias("kept_sha256"), spans.alias("removed")
    )
