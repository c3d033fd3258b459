"""Near-duplicate embeddings by Euclidean locality-sensitive hashing.

Vectors are normalised, projected on random directions and quantised; ``PROJECTIONS`` numbers
together name a bucket, and there are ``TABLES`` independent tables of buckets. Vectors of one
label that share a bucket are compared by exact cosine in double precision. At a cosine of
0.93 a pair shares a bucket with a chance of about 0.98; closer pairs are missed less often.

Equal vectors are compared once, with their number. Large buckets are compared block by block,
each pair of blocks in its own group; a pair found in several tables counts in the first. Only
counts and one link per vector leave a group.

A vector that is null, empty or zero, or holds null or non-finite numbers, and a vector without
label, links with nothing and is a component of its own. Vectors of different lengths never link.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.staging import stage
from tablescope.llm.components import connected_components
from tablescope.llm.texts import scramble

TABLES = 20
PROJECTIONS = 10
WIDTH = 2.0
#: Vectors in a block; two blocks are compared at a time.
BLOCK = 1000
_SEED = 17


@cache
def _directions(size: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng([_SEED, size])
    return draw.standard_normal((size, TABLES * PROJECTIONS)), draw.uniform(0, WIDTH, TABLES * PROJECTIONS)


def _normalised(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """One key per table for each row of a matrix."""
    directions, shifts = _directions(vectors.shape[1])
    cells = np.floor((_normalised(vectors) @ directions + shifts) / WIDTH).astype(np.int64).view(np.uint64)
    cells, keys = cells.reshape(len(vectors), TABLES, PROJECTIONS), np.arange(TABLES, dtype=np.uint64) + np.zeros((len(vectors), 1), np.uint64)
    for k in range(PROJECTIONS):
        keys = scramble(keys + cells[:, :, k] + np.uint64(0x9E3779B97F4A7C15))
    return keys.view(np.int64)


@F.arrow_udf(T.ArrayType(T.LongType()))
def _keys_of(vectors: pa.Array) -> pa.Array:
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    keys = np.zeros((len(vectors), TABLES), np.int64)
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        keys[rows] = bucket_keys(vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size))
    return pa.ListArray.from_arrays(np.arange(0, keys.size + 1, TABLES, dtype=np.int32), keys.ravel())


def _first_links(near: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each vector the smallest id that links within the group lead to."""
    found = ids
    while True:
        least = np.minimum(found, np.where(near, found, np.iinfo(np.int64).max).min(axis=1))
        if (least == found).all():
            return found
        found = least


def _compare(cosine: float):
    def compare(group: pa.Table) -> pa.Table:
        column = lambda name: group.column(name).to_numpy()
        ids, copies, blocks = column("vec"), column("copies"), column("own_block")
        matrix = lambda name: group.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        unit, keys, table = _normalised(matrix("vector")), matrix("keys"), column("table")[0]
        near = unit @ unit.T >= cosine
        np.fill_diagonal(near, False)
        if column("left")[0] != column("right")[0]:
            near &= blocks[:, None] != blocks
        a, b = np.nonzero(near)
        new = ~(keys[a, :table] == keys[b, :table]).any(axis=1)
        links = np.bincount(a[new], copies[b[new]], minlength=len(ids)).astype(np.int64)
        linked = near.any(axis=1)
        first = _first_links(near[np.ix_(linked, linked)], ids[linked]) if linked.any() else ids[:0]
        return pa.table({"vec": ids[linked], "links": links[linked], "first": first})

    return compare


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.93, block: int = BLOCK) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    that links lead to, and the row with that id is the one kept.
    """
    value = F.col(vector).cast("array<double>")
    sound = F.col(label).isNotNull() & (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    content = F.when(sound, F.struct(F.xxhash64(F.lit(1), label, vector).alias("a"), F.xxhash64(F.lit(2), label, vector).alias("b")))
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), value.alias("vector"), content.alias("content"))
    usable = rows.filter("content is not null")
    distinct = usable.groupBy("content").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    distinct = stage(distinct.withColumn("keys", _keys_of("vector")), "vectors", sampled=False)

    in_tables = distinct.select("*", F.posexplode("keys").alias("table", "key")).withColumn("bucket", F.struct("label", F.size("vector").alias("size"), "table", "key"))
    sizes = in_tables.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    split = in_tables.join(sizes, "bucket").withColumn("blocks", F.ceil(F.col("members") / block)).withColumn("own_block", F.pmod(F.xxhash64("vec"), "blocks"))
    paired = split.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    paired = paired.withColumns({"left": F.least("own_block", "other"), "right": F.greatest("own_block", "other")})
    groups = paired.select("bucket", "left", "right", "vec", "copies", "own_block", "vector", "keys", "table").groupBy("bucket", "left", "right")
    found = stage(groups.applyInArrow(_compare(cosine), "vec bigint, links bigint, first bigint"), "vector_links", sampled=False)

    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("vec").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "vec")
    first = joined.groupBy("component").agg(F.min("vec").alias("component_id"))
    known = distinct.select("content", "vec", "copies").join(links, "vec", "left").join(joined.join(first, "component").drop("component"), "vec", "left")
    known = known.select("content", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "vec").alias("component_id"))
    result = rows.select("vec_id", "content").join(known, "content", "left")
    component = F.coalesce("component_id", "vec_id")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
