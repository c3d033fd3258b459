"""Draw the documents that look most like a target collection, by importance resampling.

Texts are compared by hashed runs of words. A table of 256 bytes lower-cases A-Z and blanks what lies
between words, so that splitting the translated bytes yields the words of any UTF-8 text. A run of
words is hashed by chaining CRC-32: the hash of a shorter run is the seed for the next word. The
buckets of all texts and of the target are counted in every task and summed by Spark. Each bucket
then has a gain: the logarithm of how much more common it is in the target. A document weighs the
mean gain of its runs, and random noise that depends on its id alone makes the draw.

Only the bucket counts, of which there are a fixed number, pass through the driver. Null and empty
texts have no words and weigh 0. Ties in score go to the smaller id; repeated rows are scored each on
their own; without documents or target texts the result is still defined, as every count starts from one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions.ordering import global_positions
from tablescope.functions.staging import stage
from tablescope.llm.texts import row_runs, text_bytes

#: Lower-cases A-Z; digits, a-z and all bytes beyond ASCII stay; every other byte becomes a space.
WORD_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def run_hashes(words: list[bytes], longest: int) -> Iterator[list[int]]:
    """CRC-32 of all runs of 1, then 2, up to ``longest`` words, joined by single spaces."""
    hashes = list(map(crc32, words))
    yield hashes
    for n in range(1, longest):
        hashes = [crc32(word, crc32(b" ", seed)) for seed, word in zip(hashes, words[n:])]
        yield hashes


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How many runs of up to ``longest`` words fall into each bucket, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            data, starts = text_bytes(batch.column(0))
            for low, high in row_runs(starts):
                found: Counter[int] = Counter()
                for a, b in zip(starts[low:high], starts[low + 1 : high + 1]):
                    for hashes in run_hashes(data[a:b].tobytes().translate(WORD_BYTES).split(), longest):
                        found.update(hashes)
                keys = np.fromiter(found.keys(), np.int64, len(found)) % buckets
                np.add.at(total, keys, np.fromiter(found.values(), np.int64, len(found)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select(text).mapInArrow(count, "bucket bigint, runs bigint").groupBy("bucket").agg(F.sum("runs").alias("runs")).collect():
        counts[row["bucket"]] = row["runs"]
    return counts


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in all texts, rounded down."""
    size, everything, wanted = len(counts), float(counts.sum()), float(target.sum())
    ratios = [(t + 1.0) * (everything + size) / ((s + 1.0) * (wanted + size)) for s, t in zip(counts.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text: str = "text", longest: int = 1) -> Column:
    """``struct<words, runs, weight>``: the words of a text, its runs of words and their mean gain, rounded down."""
    sent = docs.sparkSession.sparkContext.broadcast(gains)

    @F.arrow_udf("struct<words:bigint,runs:bigint,weight:bigint>")
    def weights(texts: pa.Array) -> pa.Array:
        gains = sent.value
        data, starts = text_bytes(texts)
        found = np.zeros((3, len(texts)), np.int64)
        for k, (a, b) in enumerate(zip(starts, starts[1:])):
            words = data[a:b].tobytes().translate(WORD_BYTES).split()
            runs = gain = 0
            for hashes in run_hashes(words, longest):
                runs += len(hashes)
                gain += int(gains[np.array(hashes, np.int64) % len(gains)].sum())
            found[:, k] = len(words), runs, gain // max(runs, 1)
        return pa.StructArray.from_arrays([pa.array(column) for column in found], ["words", "runs", "weight"])

    return weights(F.col(text))


def noise(doc_id: str = "doc_id", seed: int = 2024) -> Column:
    """Gumbel noise in thousandths, rounded down; it depends on the id and the seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """One row per document: its runs of words, weight, score and, if it is drawn, its rank.

    Drawn are the best ``percent`` of those documents that have at least ``least_words`` words.
    """
    gains = bucket_gains(bucket_counts(docs, longest=longest, buckets=buckets), bucket_counts(target, longest=longest, buckets=buckets))
    found = docs.select("doc_id", weigh(docs, gains, longest=longest).alias("found"))
    scored = stage(found.select("doc_id", "found.*", (F.col("found.weight") + noise(seed=seed)).alias("score")), "importance", sampled=False)
    eligible = scored.filter(F.col("words") >= least_words)
    drawn = eligible.count() * percent // 100
    ranked = global_positions(eligible, [F.col("score").desc(), F.col("doc_id")], "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.filter(F.col("words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", F.col("runs").alias("n_features"), "weight", "score", "rank")
