"""Column profiles and descriptive statistics.

Moments come from one aggregate (count, mean, sample std and variance, population
skewness and kurtosis, min, max) with no shuffle; quartiles and medians from the exact
bounded-memory quantiles; distinct values and top values from the shared value counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import as_text, q
from tablescope.functions.dates import as_timestamp
from tablescope.functions.quantiles import exact_quantiles, quantile_map
from tablescope.operators.catalog import value_counts


def _long_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"), q(c).cast("double").alias("v"))
        for i, c in enumerate(columns)
    ])).alias("s")).select("s.*")


def moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: n, mean, std, variance, min, max, g1, g2 (population skewness and excess kurtosis)."""
    long = _long_measures(df, columns)
    return long.groupBy("ordinal", "column_name").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.var_samp("v").alias("variance"), F.min("v").alias("min"), F.max("v").alias("max"),
        F.skewness("v").alias("g1"), F.kurtosis("v").alias("g2"),
    )


def corrected_skewness(g1, n) -> F.Column:
    """Bias-corrected sample skewness G1 from the population value; null for n < 3."""
    n = n.cast("double")
    return F.when(n >= 3, g1 * F.sqrt(n * (n - 1)) / (n - 2))


def corrected_kurtosis(g2, n) -> F.Column:
    """Bias-corrected excess kurtosis G2 from the population value; null for n < 4."""
    n = n.cast("double")
    return F.when(n >= 4, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def shape_label(skew, kurt) -> F.Column:
    return (
        F.when(skew > 1, "right-skewed").when(skew < -1, "left-skewed")
        .when(kurt > 3, "heavy-tailed").when(kurt < -1, "flat (platykurtic)")
        .otherwise("approximately symmetric")
    )


def _r4(c):
    return F.round(c, 4)


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, median, sample std and variance, min, max, range (4 dp); columns with
    fewer than 2 distinct values give no row."""
    m = moments(df, columns).where(F.col("min") < F.col("max"))
    med = exact_quantiles(df, columns, [0.5]).select("column_name", F.col("value").alias("median"))
    out = m.join(med, "column_name", "left")
    return out.select(
        "ordinal", "column_name", F.col("n").alias("count"), _r4(F.col("mean")).alias("mean"), _r4(F.col("median")).alias("median"),
        _r4(F.col("std")).alias("std"), _r4(F.col("variance")).alias("variance"), _r4(F.col("min")).alias("min"),
        _r4(F.col("max")).alias("max"), _r4(F.col("max") - F.col("min")).alias("range"),
    )


def distribution_shape(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis (4 dp) with a shape label."""
    m = moments(df, columns).where(F.col("min") < F.col("max"))
    skew = F.round(corrected_skewness(F.col("g1"), F.col("n")), 4)
    kurt = F.round(corrected_kurtosis(F.col("g2"), F.col("n")), 4)
    return m.select("ordinal", "column_name", skew.alias("skewness"), kurt.alias("kurtosis")).withColumn(
        "shape", shape_label(F.col("skewness"), F.col("kurtosis"))
    )


def profile_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """mean, std, min, q1, median, q3, max, and skewness when there are more than 2 distinct values."""
    m = moments(df, columns)
    qs = quantile_map(exact_quantiles(df, columns, [0.25, 0.5, 0.75]), ["column_name"], ["q1", "median", "q3"])
    # More than two distinct values exactly when some value lies strictly between min and max.
    long = _long_measures(df, columns)
    inner = long.join(F.broadcast(m.select("column_name", F.col("min").alias("_lo"), F.col("max").alias("_hi"))), "column_name")
    middle = inner.groupBy("column_name").agg(F.count_if((F.col("v") > F.col("_lo")) & (F.col("v") < F.col("_hi"))).alias("_mid"))
    out = m.join(qs.drop("n"), "column_name", "left").join(middle, "column_name", "left")
    skew = F.when(F.col("_mid") > 0, corrected_skewness(F.col("g1"), F.col("n")))
    return out.select(
        "ordinal", "column_name", _r4(F.col("mean")).alias("mean"), _r4(F.col("std")).alias("std"), _r4(F.col("min")).alias("min"),
        _r4(F.col("q1")).alias("q1"), _r4(F.col("median")).alias("median"), _r4(F.col("q3")).alias("q3"),
        _r4(F.col("max")).alias("max"), _r4(skew).alias("skew"),
    )


def approx_numeric_profile(df: DataFrame, columns: Sequence[str], accuracy: int = 10_000, rsd: float = 0.02) -> DataFrame:
    """Fast profile for very large inputs: exact count, mean, min, max; approximate quartiles
    (rank error at most n / accuracy) and distinct counts (HyperLogLog++ with relative
    standard deviation ``rsd``). One aggregate, no shuffle of values."""
    long = _long_measures(df, columns).where(F.col("v").isNotNull())
    agg = long.groupBy("ordinal", "column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.min("v").alias("min"),
        F.percentile_approx("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy).alias("qs"),
        F.max("v").alias("max"), F.approx_count_distinct("v", rsd).alias("distinct"),
    )
    return agg.select(
        "ordinal", "column_name", "count", "mean", "min", F.col("qs")[0].alias("q1"), F.col("qs")[1].alias("median"),
        F.col("qs")[2].alias("q3"), "max", F.col("distinct").cast("long").alias("distinct"),
    )


def profile_columns(catalog: DataFrame) -> DataFrame:
    """Rows, missing count and percent, distinct non-null values, semantic type per column."""
    return catalog.select(
        "column_name", F.col("ordinal").cast("int").alias("ordinal"), "semantic_type",
        F.col("rows").cast("long").alias("count"), F.col("nulls").cast("long").alias("missing"),
        F.coalesce(F.round(F.try_divide(F.col("nulls") * 100.0, F.col("rows")), 2), F.lit(0.0)).alias("missing_pct"),
        F.col("distinct").cast("long").alias("distinct"),
    )


def sample_values(df: DataFrame, order_by: Sequence[str], k: int = 5, head_rows: int = 1000) -> DataFrame:
    """First ``k`` distinct non-null values of every column in ``order_by`` row order, as text.

    Most columns show ``k`` values within the first ``head_rows`` rows. For the others each
    further pass over all rows finds the earliest value not seen yet. A task keeps one
    value per column, so nothing is sorted or shuffled however many distinct values there are.
    """
    names = df.columns
    key = F.struct(*[q(c) for c in order_by]).alias("key")
    texts = [as_text(q(c), df.schema[c].dataType) for c in names]
    head = df.orderBy(*[q(c) for c in order_by]).limit(head_rows).select(key, F.array(*texts).alias("texts")).collect()
    if len(head) == head_rows:  # more rows may share the last key
        head = [row for row in head if row["key"] != head[-1]["key"]]
    found: list[list[str]] = [[] for _ in names]
    for _, rows in groupby(head, lambda row: row["key"]):
        for values, new in zip(found, zip(*[row["texts"] for row in rows])):
            values += sorted({v for v in new if v is not None}.difference(values))[: k - len(values)]
    short = [i for i, values in enumerate(found) if len(values) < k]
    while short:
        earliest = [
            F.min(F.when(texts[i].isNotNull() & ~texts[i].isin(found[i]), F.struct(key, texts[i].alias("text"))))["text"].alias(f"v{i}")
            for i in short
        ]
        new = {i: value for i, value in zip(short, df.agg(*earliest).first()) if value is not None}
        for i, value in new.items():
            found[i].append(value)
        short = [i for i in new if len(found[i]) < k]
    rows = [(i, c, rank, value) for i, c in enumerate(names) for rank, value in enumerate(found[i], 1)]
    return df.sparkSession.createDataFrame(rows, "ordinal int, column_name string, rank int, value string")


def profile_datetime(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Earliest, latest and whole elapsed days of datetime columns (text parsed by the fixed format list)."""
    items = [
        F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"), as_timestamp(q(c), df.schema[c].dataType).alias("t"))
        for i, c in enumerate(columns)
    ]
    long = df.select(F.explode(F.array(*items)).alias("s")).select("s.*")
    agg = long.groupBy("ordinal", "column_name").agg(F.min("t").alias("earliest"), F.max("t").alias("latest"), F.count("t").alias("n"))
    span = F.when(F.col("n") >= 2, F.timestamp_diff("DAY", F.col("earliest"), F.col("latest")))
    return agg.select("ordinal", "column_name", "earliest", "latest", span.cast("long").alias("span_days"))


def profile_categorical(df: DataFrame, columns: Sequence[str], k: int = 5, counts: DataFrame | None = None) -> DataFrame:
    """Top ``k`` values with counts and the mean text length of each column.

    Ties on count break by value (code-point order). An all-null column gives one row with
    null value and count 0.
    """
    vc = counts if counts is not None else value_counts(df, columns)
    vc = vc.where(F.col("column_name").isin(*columns))
    nn = vc.where(F.col("value").isNotNull())
    lengths = nn.groupBy("column_name").agg(
        F.round(F.try_divide(F.sum(F.length("value") * F.col("cnt")).cast("double"), F.sum("cnt").cast("double")), 1).alias("avg_length")
    )
    w = Window.partitionBy("column_name").orderBy(F.col("cnt").desc(), F.col("value").asc())
    top = nn.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    all_cols = vc.select("ordinal", "column_name").distinct()
    top_rows = top.select("ordinal", "column_name", F.col("rank").cast("int").alias("rank"), "value", F.col("cnt").alias("count"))
    empty = all_cols.join(top_rows.select("column_name").distinct(), "column_name", "left_anti").select(
        "ordinal", "column_name", F.lit(1).alias("rank"), F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("count")
    )
    out = top_rows.unionByName(empty).join(lengths, "column_name", "left")
    return out.select("ordinal", "column_name", "rank", "value", "count",
                      F.coalesce(F.col("avg_length"), F.lit(0.0)).alias("avg_length"))
