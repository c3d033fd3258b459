"""Profiles and descriptive statistics of the order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.functions.columns import numeric_columns
from tablescope.jobs.common import ORDER_ROW_ORDER, orders
from tablescope.operators import profile as PR
from tablescope.operators.catalog import collect_types, typed_catalog, value_counts

_M = ["unit_price", "quantity", "discount_pct", "revenue", "customer_satisfaction"]


def _measure_values(alias: str = "v") -> str:
    parts = []
    for i, c in enumerate(_M):
        expr = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        parts.append(f"SELECT {i} AS ordinal, '{c}' AS column_name, {expr} AS {alias} FROM shop_orders")
    return " UNION ALL ".join(parts)


DESCRIBE_NUMERIC_SQL = f"""
WITH l AS ({_measure_values()}),
a AS (SELECT ordinal, column_name, count(v) AS n, avg(v) AS mean, quantile_cont(v, 0.5) AS median, stddev_samp(v) AS std,
  var_samp(v) AS variance, min(v) AS lo, max(v) AS hi FROM l GROUP BY ordinal, column_name)
SELECT column_name, n AS count, round(mean, 4) AS mean, round(median, 4) AS median, round(std, 4) AS std,
  round(variance, 4) AS variance, round(lo, 4) AS min, round(hi, 4) AS max, round(hi - lo, 4) AS range
FROM a WHERE lo < hi
"""


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Descriptive statistics of the order-export measures."""
    df = orders(spark, data_dir)
    return PR.describe_numeric(df, numeric_columns(df)).drop("ordinal")


DISTRIBUTION_SHAPE_SQL = f"""
WITH l AS ({_measure_values()}),
a AS (SELECT column_name, round(skewness(v), 4) AS skewness, round(kurtosis(v), 4) AS kurtosis, min(v) AS lo, max(v) AS hi
      FROM l GROUP BY column_name)
SELECT column_name, skewness, kurtosis,
  CASE WHEN skewness > 1 THEN 'right-skewed' WHEN skewness < -1 THEN 'left-skewed' WHEN kurtosis > 3 THEN 'heavy-tailed'
       WHEN kurtosis < -1 THEN 'flat (platykurtic)' ELSE 'approximately symmetric' END AS shape
FROM a WHERE lo < hi
"""


def distribution_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness, kurtosis and shape label of the order-export measures."""
    df = orders(spark, data_dir)
    return PR.distribution_shape(df, numeric_columns(df)).drop("ordinal")


PROFILE_NUMERIC_SQL = f"""
WITH l AS ({_measure_values()}),
a AS (SELECT column_name, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS lo, quantile_cont(v, 0.25) AS q1,
  quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3, max(v) AS hi, count(DISTINCT v) AS d, skewness(v) AS sk
  FROM l GROUP BY column_name)
SELECT column_name, round(mean, 4) AS mean, round(std, 4) AS std, round(lo, 4) AS min, round(q1, 4) AS q1,
  round(med, 4) AS median, round(q3, 4) AS q3, round(hi, 4) AS max, round(CASE WHEN d > 2 THEN sk END, 4) AS skew
FROM a
"""


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric profile (mean, std, quartiles, skew) of the order-export measures."""
    df = orders(spark, data_dir)
    return PR.profile_numeric(df, numeric_columns(df)).drop("ordinal")


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate profile of the order-export measures for very large inputs."""
    df = orders(spark, data_dir)
    return PR.approx_numeric_profile(df, numeric_columns(df)).drop("ordinal")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, missing, distinct and semantic type of every order-export column."""
    return PR.profile_columns(typed_catalog(orders(spark, data_dir)))


def sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five distinct values of every order-export column by arrival order."""
    return PR.sample_values(orders(spark, data_dir), ORDER_ROW_ORDER).drop("ordinal")


def profile_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest, latest and span of the order-export date columns."""
    return PR.profile_datetime(orders(spark, data_dir), ["loaded_at", "order_date"]).drop("ordinal")


CATEGORICAL_KINDS = ("categorical", "text", "location", "email", "phone", "identifier", "boolean")


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five values and mean length of the categorical and text columns of the order export."""
    df = orders(spark, data_dir)
    counts = value_counts(df).cache()
    types = collect_types(typed_catalog(df, counts))
    cols = [c for c in df.columns if types.get(c) in CATEGORICAL_KINDS]
    return PR.profile_categorical(df, cols, counts=counts).drop("ordinal")


PROFILE_DATETIME_SQL = """
WITH p AS (SELECT loaded_at,
  try_strptime(trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
    ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%SZ', '%m/%d/%Y', '%d/%m/%Y', '%m.%d.%Y', '%d.%m.%Y']) AS od FROM shop_orders)
SELECT 'loaded_at' AS column_name, min(loaded_at) AS earliest, max(loaded_at) AS latest,
  CASE WHEN count(loaded_at) >= 2 THEN CAST(floor(epoch(max(loaded_at) - min(loaded_at)) / 86400) AS BIGINT) END AS span_days FROM p
UNION ALL
SELECT 'order_date', min(od), max(od), CASE WHEN count(od) >= 2 THEN CAST(floor(epoch(max(od) - min(od)) / 86400) AS BIGINT) END FROM p
"""
