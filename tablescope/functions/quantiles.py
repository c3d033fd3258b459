"""Exact quantiles (linear interpolation) that stay bounded in memory at any scale.

Spark's exact ``percentile`` keeps every distinct value of a group in one task, which
does not survive a high-cardinality column of billions of rows. Here a first pass takes
``percentile_approx`` just below and above each wanted rank. A second pass counts the rows of
each value between the two, and all rows below as one, before they are shuffled. Running counts
in value order then tell which values hold the wanted ranks. A value that most rows share is
one counted row, and no values are gathered into arrays. Where more than ``SORTED_AT_ONCE`` values may lie
between two estimates, they are dealt over many tasks by range, and each sorts its own. Should a
rank lie outside its estimates, it is looked for among all values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import q
from tablescope.functions.ordering import running_sum

# Largest bracket table that is broadcast to the value rows; beyond it a shuffle join is used.
BROADCAST_MAX_ROWS = 200_000

# Most values of a group that one task sorts.
SORTED_AT_ONCE = 1_000_000


def long_values(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()) -> DataFrame:
    """(group..., column_name, ordinal, v) with one row per non-null value, v as double
    (text that is not a number counts as missing)."""
    if not columns:
        raise ValueError("no columns given")
    stack = F.explode(
        F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("ordinal"), q(c).try_cast("double").alias("v"))
            for i, c in enumerate(columns)
        ])
    ).alias("s")
    out = df.select(*[q(g) for g in group_cols], stack).select(*[q(g) for g in group_cols], "s.*")
    return out.where(F.col("v").isNotNull() & ~F.isnan("v"))


def _rank_bounds(values: DataFrame, keys: list[str], probs: list[float], accuracy: int) -> DataFrame:
    """(keys..., n, vmin, vmax, prob_index, prob, lo, hi): estimates below and above each wanted quantile."""
    # The estimates are off by at most n / accuracy ranks; up to ``accuracy`` rows, all values are counted.
    eps = 5.0 / accuracy
    lo_p = [max(0.0, p - eps) for p in probs]
    hi_p = [min(1.0, p + eps) for p in probs]
    few = F.col("n") <= accuracy
    stats = values.groupBy(*keys).agg(
        F.count("v").alias("n"),
        F.min("v").alias("vmin"),
        F.max("v").alias("vmax"),
        F.percentile_approx("v", F.array(*[F.lit(p) for p in lo_p + hi_p]), accuracy).alias("approx"),
    )
    k = len(probs)
    return stats.select(
        *keys, "n", "vmin", "vmax",
        F.explode(F.array(*[
            F.struct(
                F.lit(i).alias("prob_index"),
                F.lit(p).alias("prob"),
                (F.when(few | F.lit(lo_p[i] == 0.0), F.col("vmin")).otherwise(F.col("approx")[i])).alias("lo"),
                (F.when(few | F.lit(hi_p[i] == 1.0), F.col("vmax")).otherwise(F.col("approx")[k + i])).alias("hi"),
            )
            for i, p in enumerate(probs)
        ])).alias("b"),
    ).select(*keys, "n", "vmin", "vmax", "b.*")


def _values_at_ranks(values: DataFrame, bounds: DataFrame, keys: list[str], dealt: bool) -> DataFrame:
    """The values at ranks ``k_lo`` and ``k_hi`` of each group, null where they lie outside ``lo`` and ``hi``."""
    ranks = [*keys, "n", "vmin", "vmax", "prob_index", "prob", "pos", "k_lo", "k_hi"]
    # All rows below the estimates are counted as one, and so are those above; neither has a value here.
    side = F.when(F.col("v") < F.col("lo"), -1).when(F.col("v") > F.col("hi"), 1).otherwise(0)
    counts = values.join(bounds, keys).groupBy(*ranks, side.alias("_side"), F.when(side == 0, F.col("v")).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    order = [F.col("_side"), F.col("_value")]
    if dealt:
        reached = running_sum(counts, [*keys, "prob_index"], order, "_rows", "_reached")
    else:
        in_order = Window.partitionBy(*keys, "prob_index").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        reached = counts.withColumn("_reached", F.sum("_rows").over(in_order))
    first = lambda rank: F.min(F.when(F.col("_reached") > F.col(rank), F.struct("_reached", "_value")))["_value"]
    return reached.groupBy(*ranks).agg(first("k_lo").alias("v_lo"), first("k_hi").alias("v_hi"))


def exact_quantiles_long(
    values: DataFrame,
    keys: Sequence[str],
    probs: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact linear-interpolation quantiles of column ``v`` per ``keys``.

    Returns (keys..., n, prob_index, prob, value) for every key group with at least one value.
    """
    probs = [float(p) for p in probs]
    keys = list(keys)
    bounds = _rank_bounds(values, keys, probs, accuracy).withColumn("pos", F.col("prob") * (F.col("n") - 1))
    bounds = bounds.withColumn("k_lo", F.floor("pos").cast("long")).withColumn("k_hi", F.ceil("pos").cast("long")).cache()
    size, largest = bounds.agg(F.count(F.lit(1)), F.max("n")).first()
    # Broadcast only after checking how many groups there are.
    sent = F.broadcast(bounds) if size <= BROADCAST_MAX_ROWS else bounds
    between = 12 * (largest or 0) / accuracy
    found = _values_at_ranks(values, sent, keys, between > SORTED_AT_ONCE).cache()
    outside = F.col("v_lo").isNull() | F.col("v_hi").isNull()
    if not found.where(outside).isEmpty():
        everything = found.where(outside).drop("v_lo", "v_hi").withColumns({"lo": F.col("vmin"), "hi": F.col("vmax")})
        found = found.where(~outside).unionByName(_values_at_ranks(values, everything, keys, True))
    v_lo, v_hi = F.col("v_lo"), F.col("v_hi")
    frac = F.col("pos") - F.col("k_lo")
    diff = v_hi - v_lo
    # Linear interpolation written the way NumPy does it, exact at the ends and the midpoint.
    value = (
        F.when(frac == 0, v_lo)
        .when(frac == 0.5, (v_lo + v_hi) / 2)
        .when(frac < 0.5, v_lo + diff * frac)
        .otherwise(v_hi - diff * (1 - frac))
    )
    return found.select(*keys, "n", "prob_index", "prob", value.alias("value"))


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    group_cols: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact quantiles of several columns, per optional groups.

    Returns (group..., column_name, ordinal, n, prob_index, prob, value); nulls and NaN skipped.
    """
    values = long_values(df, columns, group_cols)
    keys = [*group_cols, "column_name", "ordinal"]
    return exact_quantiles_long(values, keys, probs, accuracy)


def quantile_map(qdf: DataFrame, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Pivot (keys, prob_index, value) into one column per wanted quantile name."""
    return qdf.groupBy(*keys).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("prob_index") == i, F.col("value"))).alias(nm) for i, nm in enumerate(names)],
    )
