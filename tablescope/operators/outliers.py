"""Outliers by interquartile-range fences and by z-score, and the rows outside the fences.

Columns with fewer than 3 distinct values are skipped; "at least 3 distinct" is tested
exactly and cheaply as "some value lies strictly between min and max".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import q
from tablescope.functions.quantiles import exact_quantiles, long_values, quantile_map


def _spread(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, ordinal, n, mean, std, lo, hi, mid): moments and the count strictly inside (lo, hi)."""
    vals = long_values(df, columns)
    m = vals.groupBy("column_name", "ordinal").agg(
        F.count("v").alias("n"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("lo"), F.max("v").alias("hi"),
    )
    mid = vals.join(F.broadcast(m.select("column_name", "lo", "hi")), "column_name").groupBy("column_name").agg(
        F.count_if((F.col("v") > F.col("lo")) & (F.col("v") < F.col("hi"))).alias("mid")
    )
    return m.join(mid, "column_name", "left")


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """(column_name, ordinal, n, q1, q3, lower, upper) for columns with at least 3 distinct values."""
    s = _spread(df, columns).where(F.col("mid") > 0).select("column_name", "ordinal")
    qs = quantile_map(exact_quantiles(df, columns, [0.25, 0.75]), ["column_name"], ["q1", "q3"])
    f = s.join(qs, "column_name")
    iqr = F.col("q3") - F.col("q1")
    return f.select("column_name", "ordinal", "n", "q1", "q3",
                    (F.col("q1") - iqr * k).alias("lower"), (F.col("q3") + iqr * k).alias("upper"))


def iqr_outliers(df: DataFrame, columns: Sequence[str], k: float = 1.5, fences: DataFrame | None = None) -> DataFrame:
    """Fences (4 dp), count strictly outside the unrounded fences, percent of non-null values (2 dp),
    and a final ``__total__`` row with the sum of outliers."""
    f = fences if fences is not None else iqr_fences(df, columns, k)
    vals = long_values(df, columns)
    counted = vals.join(F.broadcast(f.select("column_name", "lower", "upper")), "column_name").groupBy("column_name").agg(
        F.count_if((F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper"))).alias("outliers")
    )
    per = f.join(counted, "column_name", "left").select(
        "ordinal", "column_name", F.round("lower", 4).alias("lower_bound"), F.round("upper", 4).alias("upper_bound"),
        F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
        F.round(F.coalesce("outliers", F.lit(0)) * 100.0 / F.col("n"), 2).alias("outlier_pct"),
    )
    total = per.groupBy().agg(
        F.lit(len(columns)).alias("ordinal"), F.lit("__total__").alias("column_name"),
        F.lit(None).cast("double").alias("lower_bound"), F.lit(None).cast("double").alias("upper_bound"),
        F.coalesce(F.sum("outliers"), F.lit(0)).cast("long").alias("outliers"), F.lit(None).cast("double").alias("outlier_pct"),
    )
    return per.unionByName(total)


def zscore_outliers(df: DataFrame, columns: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Mean, sample std (4 dp) and the count of values with |z| strictly above ``threshold``."""
    s = _spread(df, columns).where(F.col("mid") > 0)
    vals = long_values(df, columns)
    z = F.abs(F.col("v") - F.col("mean")) / F.col("std")
    counted = vals.join(F.broadcast(s.select("column_name", "mean", "std")), "column_name").groupBy("column_name").agg(
        F.count_if((F.col("std") > 0) & (z > threshold)).alias("outliers")
    )
    return s.join(counted, "column_name", "left").select(
        "ordinal", "column_name", F.round("mean", 4).alias("mean"), F.round("std", 4).alias("std"),
        F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
    )


def outlier_rows(df: DataFrame, columns: Sequence[str], order_by: Sequence[str], limit: int | None = 10,
                 k: float = 1.5, id_col: str | None = None, fences: DataFrame | None = None) -> DataFrame:
    """The first ``limit`` values outside the fences of each column in ``order_by`` row order.

    ``limit=None`` returns every such row. The per-column limit is a ranking window that
    Spark trims on each task before the shuffle.
    """
    f = fences if fences is not None else iqr_fences(df, columns, k)
    keep = [q(c) for c in order_by] + ([q(id_col)] if id_col and id_col not in order_by else [])
    vals = long_values(df.select(*keep, *[q(c) for c in columns if c not in order_by]), columns,
                       [*order_by, *([id_col] if id_col and id_col not in order_by else [])])
    out = vals.join(F.broadcast(f.select("column_name", "lower", "upper")), "column_name").where(
        (F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper"))
    )
    w = Window.partitionBy("column_name").orderBy(*[F.col(c).asc() for c in order_by])
    ranked = out.withColumn("position", F.row_number().over(w).cast("int"))
    if limit is not None:
        ranked = ranked.where(F.col("position") <= limit)
    cols = ["ordinal", "column_name", "position", *([id_col] if id_col else []), F.round("v", 4).alias("value"),
            F.col("v").alias("raw_value")]
    return ranked.select(*cols)
