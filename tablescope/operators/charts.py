"""Chart-ready aggregates: each function returns the table a chart is drawn from."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import q
from tablescope.functions.dates import parse_date_text
from tablescope.functions.ordering import global_positions
from tablescope.functions.quantiles import exact_quantiles, quantile_map

# Largest number of groups whose statistics are broadcast to the value rows.
BROADCAST_GROUPS = 100_000


def _ranked(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def category_totals(df: DataFrame, x: str, y: str, k: int = 20) -> DataFrame:
    """Sum of ``y`` per ``x`` (null key kept as a group, 0 when no values), largest first, top ``k``."""
    g = df.groupBy(q(x)).agg(F.coalesce(F.sum(q(y).cast("double")), F.lit(0.0)).alias("total"))
    order = [F.col("total").desc(), q(x).asc_nulls_first()]
    return _ranked(g.orderBy(*order).limit(k), order).select("rank", q(x), "total")


def waterfall_steps(df: DataFrame, x: str, y: str, k: int = 15) -> DataFrame:
    """The ``k`` largest category totals with their running cumulative sum."""
    top = category_totals(df, x, y, k)
    w = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return top.withColumn("cumulative", F.sum("total").over(w))


def ordered_series(df: DataFrame, x: str, y: str, order_by: Sequence[str] = (), parse: bool = True, id_col: str | None = None) -> DataFrame:
    """Complete (x, y) pairs sorted by x, not aggregated, with positions from 1.

    With ``parse`` (line charts) x is read as a date and rows whose x does not parse are
    dropped; if no x parses at all the raw text is used. Without it (area charts) the raw
    text is sorted.
    """
    extra = [c for c in dict.fromkeys([*order_by, *([id_col] if id_col else [])]) if c not in (x, y)]
    base = df.where(q(x).isNotNull() & q(y).isNotNull()).select(q(x).alias("_raw"), q(y).cast("double").alias("y"), *[q(c) for c in extra])
    use_parsed = False
    if parse:
        parsed = base.withColumn("x", parse_date_text(F.col("_raw")))
        use_parsed = parsed.where(F.col("x").isNotNull()).limit(1).count() > 0
    if use_parsed:
        rows = parsed.where(F.col("x").isNotNull())
    else:
        rows = base.withColumn("x", F.col("_raw").cast("string"))
    order = [F.col("x").asc(), *[q(c).asc() for c in order_by]]
    out = global_positions(rows, order)
    return out.select("position", "x", "y", *[q(c) for c in extra])


def category_shares(df: DataFrame, x: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values with their share of those ``k`` (4 dp)."""
    counts = df.where(q(x).isNotNull()).groupBy(q(x)).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), q(x).asc()]
    top = _ranked(counts.orderBy(*order).limit(k), order)
    share = F.round(F.col("count") / F.sum("count").over(Window.partitionBy(F.lit(1))), 4)
    return top.select("rank", q(x), "count", share.alias("share"))


def treemap_totals(df: DataFrame, x: str, y: str | None = None) -> DataFrame:
    """Sum of ``y`` per ``x`` (null kept), or row counts per non-null ``x`` without ``y``; no limit."""
    if y is not None:
        return df.groupBy(q(x)).agg(F.coalesce(F.sum(q(y).cast("double")), F.lit(0.0)).alias("value")).select(
            F.lit(y).alias("measure"), q(x), "value")
    return df.where(q(x).isNotNull()).groupBy(q(x)).agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        F.lit("count").alias("measure"), q(x), "value")


def hierarchy_totals(df: DataFrame, path: Sequence[str], y: str | None = None) -> DataFrame:
    """Totals for every level of a path (a rollup), null keys kept; parents equal the sum of children."""
    value = F.coalesce(F.sum(q(y).cast("double")), F.lit(0.0)) if y else F.count(F.lit(1)).cast("double")
    g = df.rollup(*[q(c) for c in path]).agg(value.alias("total"), F.grouping_id().alias("_gid"))
    depth = len(path)
    level = F.lit(depth) - F.bit_count(F.col("_gid"))
    return g.select(level.cast("int").alias("level"), *[q(c) for c in path], "total")


def sample_points(df: DataFrame, columns: Sequence[str], id_col: str, k: int = 10_000, seed: int = 42) -> DataFrame:
    """A reproducible sample of at most ``k`` complete rows: rows ordered by the MD5 of
    ``"<seed>:<id>"``, first ``k`` kept (a top-k, so no full sort)."""
    complete = df.where(F.greatest(*[q(c).isNull() for c in columns]) == F.lit(False)) if len(columns) > 1 else df.where(q(columns[0]).isNotNull())
    key = F.md5(F.concat(F.lit(f"{seed}:"), q(id_col).cast("string")))
    return complete.select(q(id_col), *[q(c) for c in columns], key.alias("_k")).orderBy("_k", q(id_col)).limit(k).drop("_k")


def trendline(df: DataFrame, x: str, y: str) -> DataFrame:
    """Least-squares line of ``y`` on ``x`` over every complete row: n, slope, intercept, r2."""
    yy, xx = q(y).cast("double"), q(x).cast("double")
    agg = df.agg(F.regr_count(yy, xx).alias("n"), F.regr_slope(yy, xx).alias("slope"),
                 F.regr_intercept(yy, xx).alias("intercept"), F.regr_r2(yy, xx).alias("r2"), F.regr_sxx(yy, xx).alias("_sxx"))
    ok = F.col("_sxx") > 0
    return agg.select("n", F.when(ok, F.col("slope")).alias("slope"), F.when(ok, F.col("intercept")).alias("intercept"),
                      F.when(ok, F.col("r2")).alias("r2"))


def histogram(df: DataFrame, x: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins over the full range; every bin listed, the maximum in the last.

    The range (one row) is collected first and the bins are computed with literals.
    """
    spark = df.sparkSession
    v = q(x).cast("double")
    lo, hi = df.agg(F.min(v), F.max(v)).first()
    schema = "bin int, bin_start double, bin_end double, count bigint"
    if lo is None:
        return spark.createDataFrame([], schema)
    n_bins = 1 if lo == hi else bins
    width = (hi - lo) / bins
    edges = spark.createDataFrame(
        [(b, lo if n_bins == 1 else lo + (b - 1) * width, lo if n_bins == 1 else lo + b * width) for b in range(1, n_bins + 1)],
        "bin int, bin_start double, bin_end double",
    )
    b = F.lit(1) if n_bins == 1 else F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(bins))
    counts = df.where(v.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return F.broadcast(edges).join(counts, "bin", "left").select(
        "bin", "bin_start", "bin_end", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def _group_stats(df: DataFrame, y: str, x: str | None) -> tuple[DataFrame, str, DataFrame]:
    g = x if x else "_group"
    src = df.select((q(x) if x else F.lit(None).cast("string")).alias(g), q(y).cast("double").alias("v")).where(F.col("v").isNotNull())
    if x:
        src = src.where(F.col(g).isNotNull())
    return src, g, quantile_map(exact_quantiles(src, ["v"], [0.25, 0.5, 0.75], [g]), [g], ["q1", "median", "q3"])


def _join_groups(left: DataFrame, right: DataFrame, g: str, broadcast: bool = False) -> DataFrame:
    """Join on the group column with nulls equal; the right copy of the key is dropped."""
    r = right.withColumnRenamed(g, "_g_right")
    r = F.broadcast(r) if broadcast else r
    return left.join(r, left[g].eqNullSafe(r["_g_right"])).drop("_g_right")


def _attach(values: DataFrame, stats: DataFrame, g: str) -> DataFrame:
    """Join per-group statistics to the value rows; broadcast when the group count allows."""
    n_groups = stats.count()
    return _join_groups(values, stats, g, broadcast=n_groups <= BROADCAST_GROUPS)


def box_stats(df: DataFrame, y: str, x: str | None = None) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers (the furthest values inside the fences) and outlier counts per group."""
    src, g, qs = _group_stats(df, y, x)
    qs = qs.cache()
    j = _attach(src, qs.select(g, "q1", "q3"), g)
    iqr = F.col("q3") - F.col("q1")
    lo_f, hi_f = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    agg = j.groupBy(g).agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("v") >= lo_f, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= hi_f, F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < lo_f) | (F.col("v") > hi_f)).alias("outliers"),
    )
    out = _join_groups(agg, qs.drop("n"), g)
    name = x if x else "group"
    return out.select(F.col(g).alias(name), "n", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      F.col("outliers").cast("long").alias("outliers"))


def violin_density(df: DataFrame, y: str, x: str | None = None, points: int = 100) -> DataFrame:
    """Gaussian kernel density per group on an even grid from min to max (Silverman bandwidth).

    Each value adds its kernel to every grid point of its group; the sums are combined
    map-side per (group, point), so the work is spread over all tasks.
    """
    src, g, qs = _group_stats(df, y, x)
    m = src.groupBy(g).agg(F.count("v").alias("n"), F.stddev_samp("v").alias("std"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    st = _join_groups(m, qs.select(g, "q1", "q3"), g)
    iqr = F.col("q3") - F.col("q1")
    spread = F.when(iqr > 0, F.least(F.col("std"), iqr / 1.34)).otherwise(F.col("std"))
    st = st.where((F.col("n") >= 2) & (F.col("std") > 0)).select(
        g, "n", "lo", "hi", (0.9 * spread * F.pow(F.col("n").cast("double"), -0.2)).alias("h")).cache()
    j = _attach(src, st, g)
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    grid_x = F.col("lo") + F.col("point") * step
    norm = 1.0 / math.sqrt(2 * math.pi)
    kern = F.exp(-F.pow((grid_x - F.col("v")) / F.col("h"), 2) / 2) * norm / F.col("h")
    expanded = j.select(g, "v", "lo", "hi", "h", "n", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    dens = expanded.groupBy(g, "point").agg(F.sum(kern).alias("_s"), F.first("n").alias("n"),
                                            F.first(grid_x).alias("x"))
    name = x if x else "group"
    return dens.select(F.col(g).alias(name), F.col("point").cast("int").alias("point"), "x",
                       (F.col("_s") / F.col("n")).alias("density"))


def radar_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Means of up to six numeric columns, scaled across those means to 0-1."""
    cols = list(columns)[:6]
    means = df.agg(*[F.avg(q(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)])
    long = means.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("ordinal"), F.col(f"m{i}").alias("mean"))
        for i, c in enumerate(cols)
    ])))
    w = Window.partitionBy(F.lit(1))
    scaled = (F.col("mean") - F.min("mean").over(w)) / (F.max("mean").over(w) - F.min("mean").over(w) + 1e-9)
    return long.select("column_name", F.col("ordinal").cast("int").alias("ordinal"), "mean", scaled.alias("scaled"))


def recommend_charts(types: dict[str, str], distinct: dict[str, int], columns: Sequence[str], max_charts: int = 12) -> list[tuple]:
    """Ordered chart specifications chosen from semantic types and distinct counts.

    Measures are columns whose type is numeric or currency, money texts included; categoricals are
    the categorical columns (locations excluded); the first datetime column drives the line
    charts. Returns (position, chart_type, x, y, size) tuples, first ``max_charts`` kept.
    """
    measures = [c for c in columns if types.get(c) in ("numeric", "currency")]
    cats = [c for c in columns if types.get(c) == "categorical"]
    dates = [c for c in columns if types.get(c) == "datetime"]
    specs: list[tuple] = []
    if dates:
        for m in measures[:3]:
            specs.append(("line", dates[0], m, None))
    for c in cats[:3]:
        for m in measures[:2]:
            specs.append(("bar" if distinct.get(c, 0) <= 12 else "treemap", c, m, None))
    for c in cats[:2]:
        if distinct.get(c, 0) <= 8:
            specs.append(("pie", c, None, None))
    for m in measures[:4]:
        specs.append(("histogram", m, None, None))
    if cats and measures:
        specs.append(("box", cats[0], measures[0], None))
    if len(measures) >= 2:
        specs.append(("correlation_heatmap", None, None, None))
        specs.append(("scatter", measures[0], measures[1], None))
    if len(measures) >= 3:
        specs.append(("bubble", measures[0], measures[1], measures[2]))
        specs.append(("parallel_coordinates", None, None, None))
    if 2 <= len(measures) <= 6:
        specs.append(("pair_plot", None, None, None))
    return [(i + 1, *s) for i, s in enumerate(specs[:max_charts])]
