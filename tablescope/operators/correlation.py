"""Correlation: Pearson and Spearman matrices, the strongest pairs, candidate drivers,
and the comparison of a target inside an anomaly set with the target overall.

Pearson pairs come from one aggregate of ``regr_sxx``, ``regr_syy`` and ``regr_sxy``
per pair: each drops the rows where either side is null, so every pair uses its own
complete rows, and the whole matrix is one pass with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import is_numeric, numeric_columns, q
from tablescope.functions.staging import stage
from tablescope.session import ship_package

# Most points that one task orders to count discordant pairs.
CELLS_AT_ONCE = 1_000_000


def _pairs(columns: Sequence[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]


def pearson_long(df: DataFrame, columns: Sequence[str], digits: int | None = 4) -> DataFrame:
    """(column_a, column_b, a_ord, b_ord, n, correlation) for every unordered pair and the diagonal.

    Null when either side has zero variance on the pair's complete rows or fewer than 2 rows.
    """
    cols = list(columns)
    aggs = []
    for i, j in _pairs(cols):
        x, y = q(cols[j]).cast("double"), q(cols[i]).cast("double")
        aggs += [
            F.regr_count(x, y).alias(f"n_{i}_{j}"), F.regr_sxx(x, y).alias(f"sxx_{i}_{j}"),
            F.regr_syy(x, y).alias(f"syy_{i}_{j}"), F.regr_sxy(x, y).alias(f"sxy_{i}_{j}"),
        ]
    for i, c in enumerate(cols):
        aggs += [F.count(q(c)).alias(f"n_{i}_{i}"), F.var_pop(q(c).cast("double")).alias(f"v_{i}")]
    wide = df.agg(*aggs)
    items = []
    for i, j in _pairs(cols):
        n, sxx, syy, sxy = (F.col(f"{p}_{i}_{j}") for p in ("n", "sxx", "syy", "sxy"))
        r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
        r = F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))
        items.append(F.struct(F.lit(cols[i]).alias("column_a"), F.lit(cols[j]).alias("column_b"),
                              F.lit(i).alias("a_ord"), F.lit(j).alias("b_ord"), n.alias("n"), r.alias("correlation")))
    for i, c in enumerate(cols):
        n = F.col(f"n_{i}_{i}")
        r = F.when((n >= 2) & (F.col(f"v_{i}") > 0), F.lit(1.0))
        items.append(F.struct(F.lit(c).alias("column_a"), F.lit(c).alias("column_b"), F.lit(i).alias("a_ord"),
                              F.lit(i).alias("b_ord"), n.alias("n"), r.alias("correlation")))
    out = wide.select(F.inline(F.array(*items)))
    if digits is not None:
        out = out.withColumn("correlation", F.round("correlation", digits))
    return out


def mirror(pairs: DataFrame) -> DataFrame:
    """Both orders of every off-diagonal pair, plus the diagonal."""
    swapped = pairs.where(F.col("a_ord") != F.col("b_ord")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"),
        F.col("b_ord").alias("a_ord"), F.col("a_ord").alias("b_ord"), *[c for c in pairs.columns if c not in ("column_a", "column_b", "a_ord", "b_ord")],
    )
    return pairs.unionByName(swapped)


def non_constant(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Columns with at least 2 distinct non-null values (min < max), collected once."""
    if not columns:
        return []
    row = df.agg(*[F.coalesce(F.min(q(c)) < F.max(q(c)), F.lit(False)).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    return [c for i, c in enumerate(columns) if row[f"c{i}"]]


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson matrix over measures with at least 2 distinct values; every ordered pair, 4 dp."""
    cols = non_constant(df, list(columns) if columns is not None else numeric_columns(df))
    if len(cols) < 2:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, a_ord int, b_ord int, correlation double")
    return mirror(pearson_long(df, cols).drop("n"))


def strength_label(r) -> F.Column:
    a = F.abs(r)
    sign = F.when(r >= 0, F.lit(" positive")).otherwise(F.lit(" negative"))
    return (
        F.when(a >= 0.8, F.concat(F.lit("very strong"), sign))
        .when(a >= 0.6, F.concat(F.lit("strong"), sign))
        .when(a >= 0.4, F.concat(F.lit("moderate"), sign))
        .when(a >= 0.2, F.concat(F.lit("weak"), sign))
        .otherwise(F.lit("negligible"))
    )


def top_correlations(matrix: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` strongest unordered pairs (column_a before column_b), undefined pairs skipped."""
    pairs = matrix.where((F.col("a_ord") < F.col("b_ord")) & F.col("correlation").isNotNull())
    order = [F.abs("correlation").desc(), F.col("a_ord").asc(), F.col("b_ord").asc()]
    top = pairs.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "column_a", "column_b", "correlation", strength_label(F.col("correlation")).alias("strength")
    )


def candidate_drivers(top: DataFrame, target: str, top_n: int = 5) -> DataFrame:
    """Columns paired with ``target`` among the strongest pairs, ranked by absolute correlation."""
    hits = top.where((F.col("column_a") == target) | (F.col("column_b") == target)).select(
        F.col("rank").alias("pair_rank"),
        F.when(F.col("column_a") == target, F.col("column_b")).otherwise(F.col("column_a")).alias("driver"),
        "correlation", "strength",
    )
    order = [F.abs("correlation").desc(), F.col("pair_rank").asc()]
    return hits.orderBy(*order).limit(top_n).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int")
    ).select("rank", "driver", "correlation", "strength")


class NonNumericColumn(TypeError):
    """Raised when a numeric operation is asked of a non-numeric column."""


def pair_correlation(df: DataFrame, column_a: str, column_b: str) -> DataFrame:
    """Pearson r of two numeric columns (4 dp); non-numeric columns are refused."""
    for c in (column_a, column_b):
        if not is_numeric(df.schema[c].dataType):
            raise NonNumericColumn(f"column {c!r} is not numeric")
    return pearson_long(df, [column_a, column_b]).where("a_ord < b_ord").select("column_a", "column_b", "correlation")


def anomaly_overlap(df: DataFrame, anomalies: DataFrame, target: str, value_col: str = "value") -> DataFrame:
    """Count and mean of ``target`` in the anomalous rows against its overall mean (4 dp).

    ``anomalies`` holds the target values of the anomalous rows in ``value_col``; no
    non-null anomalous value gives no row.
    """
    inside = anomalies.agg(F.count(value_col).alias("n_rows"), F.avg(value_col).alias("anomaly_mean"))
    overall = df.agg(F.avg(q(target)).alias("overall_mean"))
    from tablescope.operators.catalog import one_row

    return one_row(inside, overall).where(F.col("n_rows") > 0).select(
        F.lit(target).alias("target"), F.col("n_rows").cast("long").alias("n_rows"),
        F.round("anomaly_mean", 4).alias("anomaly_mean"), F.round("overall_mean", 4).alias("overall_mean"),
    )


def average_ranks(values: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """(keys..., v, rank): the average rank (1 = smallest, ties share the mean) of each distinct
    ``v`` within its key group.

    Distinct values with their counts are range-partitioned and written to the checkpoint
    folder (so the ranges stay fixed if a task is re-run); each range computes running
    counts locally, and a small table of per-range totals supplies the offsets. No group's
    values are ever gathered into one task.
    """
    counts = values.groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("cnt"))
    return _ranks_from_counts(counts, keys, partitions)


def spearman_long(df: DataFrame, columns: Sequence[str], digits: int = 4) -> DataFrame:
    """Spearman rho of every unordered pair on the pair's complete rows, with average ranks for ties."""
    cols = list(columns)
    pairs = _pairs(cols)
    items = [
        F.struct(F.lit(p).alias("pair"), q(cols[i]).cast("double").alias("a"), q(cols[j]).cast("double").alias("b"))
        for p, (i, j) in enumerate(pairs)
    ]
    rows = df.select(F.explode(F.array(*items)).alias("s")).select("s.*").where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    grid = rows.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("w"))
    sides = grid.select("pair", F.lit(0).alias("side"), F.col("a").alias("v"), "w").unionByName(
        grid.select("pair", F.lit(1).alias("side"), F.col("b").alias("v"), "w")
    )
    # Each side is ranked over the pair's complete rows; w carries the row multiplicity.
    ranks = average_ranks_weighted(sides, ["pair", "side"])
    ra = ranks.where("side = 0").select("pair", F.col("v").alias("a"), F.col("rank").alias("ra"))
    rb = ranks.where("side = 1").select("pair", F.col("v").alias("b"), F.col("rank").alias("rb"))
    joined = grid.join(ra, ["pair", "a"]).join(rb, ["pair", "b"])
    # Average ranks have the mean (n + 1) / 2, so a deviation is exactly zero when all rows tie.
    size = grid.groupBy("pair").agg(F.sum("w").alias("n"))
    w, mean = F.col("w").cast("double"), (F.col("n") + 1) / 2
    dx, dy = F.col("ra") - mean, F.col("rb") - mean
    s = joined.join(F.broadcast(size), "pair").groupBy("pair").agg(
        F.sum(w * dx * dx).alias("vx"), F.sum(w * dy * dy).alias("vy"), F.sum(w * dx * dy).alias("cov"))
    r = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("cov") / F.sqrt("vx") / F.sqrt("vy"))
    r = F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0))
    meta = df.sparkSession.createDataFrame(
        [(p, cols[i], cols[j], i, j) for p, (i, j) in enumerate(pairs)],
        "pair int, column_a string, column_b string, a_ord int, b_ord int",
    )
    return F.broadcast(meta).join(s.select("pair", F.round(r, digits).alias("correlation")), "pair", "left").drop("pair")


def average_ranks_weighted(values: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """As :func:`average_ranks`, where each input row carries a multiplicity in ``w``."""
    expanded = values.groupBy(*keys, "v").agg(F.sum("w").alias("w"))
    return _ranks_from_counts(expanded.withColumnRenamed("w", "cnt"), keys, partitions)


def _ranks_from_counts(counts: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    spark = counts.sparkSession
    keys = list(keys)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stage(counts.repartitionByRange(n_parts, *keys, "v").withColumn("_part", F.spark_partition_id()), "ranks")
    w_local = Window.partitionBy("_part", *keys).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_cum", F.sum("cnt").over(w_local))
    totals = ranged.groupBy("_part", *keys).agg(F.sum("cnt").alias("_tot"))
    w_off = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.withColumn("_off", F.sum("_tot").over(w_off) - F.col("_tot")).drop("_tot")
    ranked = local.join(F.broadcast(offsets), ["_part", *keys])
    rank = F.col("_off") + F.col("_cum") - (F.col("cnt") - 1) / 2.0
    return ranked.select(*keys, "v", rank.alias("rank"))


def spearman_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Spearman matrix over measures with at least 2 distinct values; every ordered pair, 4 dp."""
    cols = non_constant(df, list(columns) if columns is not None else numeric_columns(df))
    if len(cols) < 2:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, a_ord int, b_ord int, correlation double")
    pairs = spearman_long(df, cols)
    diag = pearson_long(df, cols).where("a_ord = b_ord").drop("n")
    return mirror(pairs.unionByName(diag))


def larger_before(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For every place the weight of all earlier places with larger values; ``values`` are 0, 1, 2... in any order."""
    v, w, found = values, weights, np.zeros(len(values), np.int64)
    for bit in reversed(range(len(values).bit_length())):
        # Places are sorted by the higher bits of their values by now; those that share these bits begin at ``start``.
        start, high = v >> (bit + 1) << (bit + 1), v >> bit & 1
        weight, ones = (np.append(0, np.cumsum(n)) for n in (w * high, high))
        found = found + (1 - high) * (weight[:-1] - weight[start])
        before = ones[:-1] - ones[start]
        place = np.where(high == 1, start + (1 << bit) + before, np.arange(len(v)) - before)
        moved = np.empty((3, len(v)), np.int64)
        moved[:, place] = v, w, found
        v, w, found = moved
    return found[values]


def discordant(cells: pd.DataFrame, x: str, y: str) -> np.ndarray:
    """For every cell the row pairs it forms with cells of its ``pair`` that are smaller in ``x`` and larger in ``y``."""
    pair, first, second, w = (cells[c].to_numpy() for c in ("pair", x, y, "w"))
    by_x = np.lexsort((second, first, pair))
    by_y = np.lexsort((first[by_x], second[by_x], pair[by_x]))
    place = np.empty(len(cells), np.int64)
    place[by_y] = np.arange(len(cells))
    out = np.empty(len(cells))
    out[by_x] = larger_before(place, w[by_x]) * w[by_x].astype(float)
    return out


def discordant_pairs(cells: DataFrame, ranges: int) -> DataFrame:
    """(pair, nd): how many row pairs of each ``pair`` are ordered one way in ``a`` and the other way in ``b``.

    ``cells`` are different points (pair, a, b) with their rows ``w``. They are dealt into ranges of a, then
    into ranges of b. Pairs within one range are counted by the task that holds it, all others from
    the rows where ranges of a and of b meet.
    """
    ship_package(cells.sparkSession)

    def within_a(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat([pd.DataFrame({"pair": [], "a": [], "b": [], "w": [], "range_a": []}, dtype="int64"), *batches])
        yield held.assign(nd=discordant(held, "a", "b"))

    def within_b(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.concat([pd.DataFrame({"pair": [], "range_a": [], "b": [], "w": [], "nd": [], "range_b": []}, dtype="int64"), *batches])
        held["nd"] += discordant(held, "range_a", "b")
        yield held.groupby(["pair", "range_a", "range_b"], as_index=False)[["w", "nd"]].sum()

    def between(met: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"pair": met["pair"][:1], "nd": [met["nd"].sum() + discordant(met, "range_a", "range_b").sum()]})

    by_a = cells.repartitionByRange(ranges, "pair", "a", "b").withColumn("range_a", F.spark_partition_id())
    by_a = stage(by_a.mapInPandas(within_a, "pair int, a double, b double, w long, range_a int, nd double"), "ranges", sampled=False)
    by_b = by_a.repartitionByRange(ranges, "pair", "b", "a").withColumn("range_b", F.spark_partition_id())
    met = by_b.select("pair", "range_a", "b", "w", "nd", "range_b").mapInPandas(within_b, "pair int, range_a int, range_b int, w long, nd double")
    return met.groupBy("pair").applyInPandas(between, "pair int, nd double")


def kendall_long(df: DataFrame, columns: Sequence[str], digits: int = 4) -> DataFrame:
    """Exact Kendall tau-b of every unordered pair on the pair's complete rows.

    Repeated points collapse into weighted cells, which are shuffled twice to count the discordant
    pairs. Ties enter through the tau-b counts n1, n2 (tied in x, in y) and n3 (tied in both).
    """
    cols = list(columns)
    pairs = _pairs(cols)
    items = [
        F.struct(F.lit(p).alias("pair"), q(cols[i]).cast("double").alias("a"), q(cols[j]).cast("double").alias("b"))
        for p, (i, j) in enumerate(pairs)
    ]
    rows = df.select(F.explode(F.array(*items)).alias("s")).select("s.*").where(
        F.col("a").isNotNull() & F.col("b").isNotNull())
    cells = stage(rows.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("w")), "kendall_cells", sampled=False)
    # Tie counts.
    by_x = cells.groupBy("pair", "a").agg(F.sum("w").alias("t")).groupBy("pair").agg(
        F.sum(pairs_among("t")).alias("n1"), F.sum("t").alias("n"))
    by_y = cells.groupBy("pair", "b").agg(F.sum("w").alias("t")).groupBy("pair").agg(
        F.sum(pairs_among("t")).alias("n2"))
    by_xy = cells.groupBy("pair").agg(F.sum(pairs_among("w")).alias("n3"))
    ranges = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(cells.count() / CELLS_AT_ONCE))
    stats = by_x.join(by_y, "pair").join(by_xy, "pair").join(discordant_pairs(cells, ranges), "pair", "left")
    n0 = pairs_among("n")
    nd = F.coalesce(F.col("nd"), F.lit(0.0))
    nc = n0 - F.col("n1") - F.col("n2") + F.col("n3") - nd
    denom = (n0 - F.col("n1")) * (n0 - F.col("n2"))
    tau = F.when(denom > 0, (nc - nd) / F.sqrt(denom))
    tau = F.least(F.greatest(tau, F.lit(-1.0)), F.lit(1.0))
    meta = df.sparkSession.createDataFrame(
        [(p, cols[i], cols[j], i, j) for p, (i, j) in enumerate(pairs)],
        "pair int, column_a string, column_b string, a_ord int, b_ord int",
    )
    return F.broadcast(meta).join(stats.select("pair", F.round(tau, digits).alias("correlation")), "pair", "left").drop("pair")


def pairs_among(count: str) -> F.Column:
    """Pairs that ``count`` rows form, as a double: whole numbers would overflow above 3 billion rows."""
    n = F.col(count).cast("double")
    return n * (n - 1) / 2


def kendall_matrix(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Kendall tau-b matrix over measures with at least 2 distinct values; every ordered pair, 4 dp.

    ``approximate`` is always false: the counts are exact.
    """
    cols = non_constant(df, list(columns) if columns is not None else numeric_columns(df))
    if len(cols) < 2:
        return df.sparkSession.createDataFrame(
            [], "column_a string, column_b string, a_ord int, b_ord int, correlation double, approximate boolean")
    pairs = kendall_long(df, cols)
    diag = pearson_long(df, cols).where("a_ord = b_ord").drop("n")
    return mirror(pairs.unionByName(diag)).withColumn("approximate", F.lit(False))
