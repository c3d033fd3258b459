"""Near-duplicate documents by 64-bit similarity fingerprints.

Fingerprints that differ in at most two bits are linked. To find them, each fingerprint is cut
into three segments. Two differing bits leave one segment equal and, among the other two, the
next one (cyclically) off by at most one bit. That segment is decoded to the codeword of the
binary Golay code nearest to it and to each of its 23 one-bit neighbours, about five codewords in all; two
segments that differ in one bit always share one. The equal segment and a codeword form a key;
fingerprints that share a key are compared bit by bit.

Exact copies share a fingerprint, which is looked up once. A key with more than
``GROUP_LIMIT`` fingerprints is not compared pair by pair: its members are linked through the
one-bit neighbours they have in common, which finds exactly the same groups.

Null, empty and blank texts have fingerprint zero and are linked like any other.
"""

from __future__ import annotations

from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.staging import stage
from tablescope.llm.components import connected_components
from tablescope.llm.texts import row_runs, text_bytes

SEED = 42
GROUP_LIMIT = 64
#: Shift and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b101011100011


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words; of the whole text if it has fewer; none without words."""
    parts = text.lower().split()
    starts = list(accumulate((len(p) + 1 for p in parts), initial=0))
    joined, digest = b" ".join(parts), xxhash.xxh64_intdigest
    if 0 < len(parts) < words:
        return [digest(joined, SEED)]
    return [digest(joined[a : b - 1], SEED) for a, b in zip(starts, starts[words:])]


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each row the 64-bit word whose bits are set in over half of its hashes."""
    totals, ends = np.zeros((len(counts), 64), np.int64), np.cumsum(counts)
    for low in range(0, len(hashes), 1 << 16):
        part = hashes[low : low + (1 << 16)]
        first, last = np.searchsorted(ends, [low, low + len(part) - 1], "right")
        rows = np.arange(first, last + 1)
        rows = rows[counts[rows] > 0]
        cuts = np.maximum(ends[rows] - counts[rows] - low, 0)
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        totals[rows] += np.add.reduceat(bits, cuts, axis=0, dtype=np.int64)
    return np.packbits(2 * totals > counts[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint(text: str, words: int = 3) -> Column:
    """The fingerprint of a text column, as a long that holds the 64 bits."""

    @F.arrow_udf("bigint")
    def prints(texts: pa.Array) -> pa.Array:
        data, starts = text_bytes(texts)
        out = np.zeros(len(texts), np.uint64)
        for low, high in row_runs(starts):
            hashes = [shingle_hashes(data[starts[r] : starts[r + 1]].tobytes(), words) for r in range(low, high)]
            counts = np.fromiter(map(len, hashes), np.int64, high - low)
            out[low:high] = _majority(np.fromiter((h for row in hashes for h in row), np.uint64, counts.sum()), counts)
        return pa.array(out.view(np.int64))

    return prints(F.col(text))


def _remainder(word: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials by the generator: zero for codewords."""
    for bit in range(22, 10, -1):
        word = np.where(word >> bit & 1, word ^ (GENERATOR << (bit - 11)), word)
    return word


@cache
def _corrections() -> np.ndarray:
    """For each remainder, the at most three bits that lead to the nearest codeword."""
    bits = np.append(1 << np.arange(23), 0)
    errors = np.unique(bits[:, None, None] | bits[None, :, None] | bits[None, None, :])
    table = np.zeros(1 << 11, np.int64)
    table[_remainder(errors)] = errors
    return table


def golay_keys(prints: np.ndarray) -> np.ndarray:
    """72 keys per fingerprint, with repeats; fingerprints at most two bits apart share one."""
    flips = np.append(0, 1 << np.arange(23))
    keys = []
    for k, (shift, width) in enumerate(SEGMENTS):
        near, near_width = SEGMENTS[(k + 1) % 3]
        equal = (prints >> np.uint64(shift)).astype(np.int64) & ((1 << width) - 1)
        fuzzy = ((prints >> np.uint64(near)).astype(np.int64) & ((1 << near_width) - 1))[:, None] ^ flips
        codeword = fuzzy ^ _corrections()[_remainder(fuzzy)]
        keys.append((k << 34 | equal << 12)[:, None] | codeword >> 11)
    return np.concatenate(keys, axis=1)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _keys_of(prints: pa.Array) -> pa.Array:
    keys = np.sort(golay_keys(prints.to_numpy(zero_copy_only=False).view(np.uint64)), axis=1)
    new = np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(new.sum(axis=1))).astype(np.int32), keys[new])


def _links_within(bits: int):
    @F.arrow_udf("array<struct<a:bigint,b:bigint>>")
    def links(groups: pa.Array) -> pa.Array:
        out = []
        for group in groups:
            prints = np.array(group.as_py(), np.int64)
            a, b = np.nonzero(np.triu(np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= bits, 1))
            out.append([{"a": int(prints[i]), "b": int(prints[j])} for i, j in zip(a, b)])
        return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return links


def _shared_neighbours(prints: DataFrame) -> DataFrame:
    """Links that join all ``prints`` two bits apart or fewer: each to the first that shares a one-bit neighbour."""
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64)))
    near = prints.select("print", F.explode(flips).alias("flip")).select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("near"))
    first = near.groupBy("near").agg(F.min("print").alias("first"), F.count("*").alias("n")).filter("n > 1")
    return near.join(first, "near").filter("print != first").select(F.col("print").alias("a"), F.col("first").alias("b")).distinct()


def print_links(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` between the distinct fingerprints of ``prints(print)``, enough to join every group."""
    if not 0 <= bits <= 2:
        raise ValueError("fingerprints are linked at no more than two differing bits")
    keyed = stage(prints.select("print", F.explode(_keys_of("print")).alias("key")), "fingerprint_keys", sampled=False)
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    close = keyed.join(shared, "key")
    groups = close.filter(F.col("n") <= GROUP_LIMIT).groupBy("key").agg(F.collect_list("print").alias("prints"))
    few = groups.select(F.inline(_links_within(bits)("prints"))).distinct()
    large = close.filter(F.col("n") > GROUP_LIMIT).select("print").distinct()
    return few.union(_shared_neighbours(large) if bits == 2 else _one_bit_apart(large, bits))


def _one_bit_apart(prints: DataFrame, bits: int) -> DataFrame:
    flips = F.array(*(F.shiftleft(F.lit(1).cast("long"), bit) for bit in range(64 if bits else 0))).cast("array<bigint>")
    near = prints.select(F.col("print").alias("a"), F.explode(flips).alias("flip")).select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("b"))
    return near.join(prints.select(F.col("print").alias("b")), "b").select("a", "b")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, bits: int = 2) -> DataFrame:
    """``(doc_id, print, component_id)``: the smallest id that a chain of near-duplicates leads to.

    Every input row is returned. An empty table gives an empty result.
    """
    prints = stage(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, words).alias("print")), "fingerprints", sampled=False)
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = connected_components(print_links(distinct, bits)).select(F.col("node").alias("print"), F.col("component"))
    grouped = distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    first = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    found = stage(grouped.join(first, "component").select("print", "component_id"), "fingerprint_groups", sampled=False)
    return prints.join(found, "print").select("doc_id", "print", "component_id")


def duplicate_report(docs: DataFrame) -> DataFrame:
    """One row per document: its fingerprint in hex, and the first document of its group."""
    return near_duplicates(docs).select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3, bits: int = 2) -> DataFrame:
    """The rows of ``docs`` that are the first of their group, all columns unchanged."""
    gone = near_duplicates(docs, doc_id, text, words, bits).filter("doc_id != component_id").select(F.col("doc_id").alias(doc_id))
    return docs.join(gone, doc_id, "left_anti").select(docs.columns)
