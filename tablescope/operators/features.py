"""Derived features: date parts, quartile buckets, and suggestions of what to derive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import q
from tablescope.functions.dates import as_timestamp
from tablescope.functions.quantiles import exact_quantiles

BUCKET_LABELS = ("Low", "Medium", "High", "Very High")


def date_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Adds ``c_year``, ``c_month``, ``c_dayofweek`` (Monday 0) and ``c_quarter`` for each column."""
    out = df
    for c in columns:
        t = as_timestamp(q(c), df.schema[c].dataType)
        out = out.withColumns({
            f"{c}_year": F.year(t), f"{c}_month": F.month(t), f"{c}_dayofweek": F.weekday(t), f"{c}_quarter": F.quarter(t),
        })
    return out


def quartile_edges(df: DataFrame, columns: Sequence[str], min_distinct: int = 10) -> dict[str, list[float]]:
    """Quantile edges 0, .25, .5, .75, 1 of the columns with more than ``min_distinct`` distinct values
    and five different edges (collected: five numbers per column)."""
    if not columns:
        return {}
    from tablescope.operators.quality import distinct_counts

    dc = {r["column_name"]: r["distinct"] for r in distinct_counts(df, columns).collect()}
    eligible = [c for c in columns if dc.get(c, 0) > min_distinct]
    if not eligible:
        return {}
    rows = exact_quantiles(df, eligible, [0.0, 0.25, 0.5, 0.75, 1.0]).select("column_name", "prob_index", "value").collect()
    edges: dict[str, list[float]] = {c: [None] * 5 for c in eligible}
    for r in rows:
        edges[r["column_name"]][r["prob_index"]] = r["value"]
    return {c: e for c, e in edges.items() if len(set(e)) == 5}


def quartile_buckets(df: DataFrame, columns: Sequence[str], edges: dict[str, list[float]] | None = None) -> DataFrame:
    """Adds ``c_bucket`` (Low, Medium, High, Very High; right-closed bins) for each column with edges."""
    edges = edges if edges is not None else quartile_edges(df, columns)
    out = df
    for c, e in edges.items():
        v = q(c).cast("double")
        bucket = (
            F.when(v.isNull(), F.lit(None))
            .when(v <= e[1], BUCKET_LABELS[0])
            .when(v <= e[2], BUCKET_LABELS[1])
            .when(v <= e[3], BUCKET_LABELS[2])
            .otherwise(BUCKET_LABELS[3])
        )
        out = out.withColumn(f"{c}_bucket", bucket)
    return out


def feature_suggestions(columns: Sequence[str], types: dict[str, str], distinct: dict[str, int]) -> list[tuple]:
    """(column_name, suggestion, distinct_values) in column order: date parts for datetime columns,
    quartile bins for measures with more than 10 distinct values, one-hot for categoricals with
    2 to 15 distinct values. One-hot is only suggested."""
    out = []
    for c in columns:
        t = types.get(c)
        d = int(distinct.get(c, 0))
        if t == "datetime":
            out.append((c, "date_parts", d))
        elif t in ("numeric", "currency") and d > 10:
            out.append((c, "quartile_bins", d))
        elif t == "categorical" and 2 <= d <= 15:
            out.append((c, "one_hot", d))
    return out
