"""Demand-series jobs over weekly_demand: frequency, resampling, gap filling, seasonal
period, the three forecast methods, the combined forecast, and a normality test."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.jobs.common import DEMAND, table
from tablescope.operators import timeseries as TS
from tablescope.session import output_path

KEY, DATE, VALUE = "series_id", "period_date", "net_sales"


@dataclass
class Prepared:
    frequency: DataFrame
    resampled: DataFrame
    filled: DataFrame
    season: DataFrame


def prepare(df: DataFrame) -> Prepared:
    freq = TS.infer_frequency(df, KEY, DATE, VALUE).cache()
    res = TS.resample(df, freq, KEY, DATE, VALUE)
    filled = TS.interpolate_gaps(res, KEY).cache()
    season = TS.seasonal_period(freq, filled, KEY).cache()
    return Prepared(freq, res, filled, season)


def _demand(spark, data_dir):
    return table(spark, data_dir, DEMAND)


INFER_FREQUENCY_SQL = """
WITH r AS (SELECT series_id, period_date FROM weekly_demand WHERE net_sales IS NOT NULL AND NOT isnan(net_sales)),
g AS (SELECT series_id, datediff('day', lag(period_date) OVER (PARTITION BY series_id ORDER BY period_date), period_date) AS gap FROM r),
m AS (SELECT series_id, count(*) AS n_rows, quantile_cont(gap, 0.5) AS median_gap_days FROM g GROUP BY series_id)
SELECT series_id, CAST(n_rows AS BIGINT) AS n_rows, CAST(median_gap_days AS DOUBLE) AS median_gap_days,
  CASE WHEN median_gap_days IS NULL OR median_gap_days <= 1 THEN 'D' WHEN median_gap_days <= 8 THEN 'W'
       WHEN median_gap_days <= 32 THEN 'MS' WHEN median_gap_days <= 100 THEN 'QS' ELSE 'YS' END AS frequency
FROM m
"""


def infer_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each demand series from its median gap."""
    return TS.infer_frequency(_demand(spark, data_dir), KEY, DATE, VALUE)


def resample_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each demand series on its regular calendar, empty periods kept."""
    return prepare(_demand(spark, data_dir)).resampled


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each resampled demand series with its empty periods filled by position."""
    return prepare(_demand(spark, data_dir)).filled


def seasonal_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasonal period of each demand series and whether the seasonal method fits."""
    return prepare(_demand(spark, data_dir)).season


def forecast_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-period additive trend-and-season forecasts of the series long enough for it."""
    p = prepare(_demand(spark, data_dir))
    s = p.season.where("fits_seasonal")
    return TS.forecast_per_series(p.filled.join(s.select(KEY), KEY), s, KEY, "holt_winters")


def forecast_holt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-period Holt linear-trend forecasts of the series with at least 4 periods and no seasonal fit."""
    p = prepare(_demand(spark, data_dir))
    s = p.season.where((F.col("periods") >= 4) & ~F.col("fits_seasonal"))
    return TS.forecast_per_series(p.filled.join(s.select(KEY), KEY), s, KEY, "holt")


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-period least-squares line forecasts of every series with at least 4 periods."""
    p = prepare(_demand(spark, data_dir))
    s = p.season.where(F.col("periods") >= 4)
    return TS.linear_forecast(p.filled.join(s.select(KEY), KEY), KEY, p.frequency)


def forecast_series_frame(df: DataFrame, horizon: int = TS.HORIZON) -> DataFrame:
    """History and forecast points of every series, with method, frequency, season and status.

    Series with fewer than 5 valid rows or 4 periods get one status row 'too_short' and no points.
    """
    valid = df.where(F.col(VALUE).isNotNull()).groupBy(KEY).agg(F.count(F.lit(1)).alias("_valid"))
    p = prepare(df)
    info = p.season.join(valid, KEY, "right").select(
        KEY, "frequency", "periods", "seasonal_period", "fits_seasonal",
        F.when((F.col("_valid") >= 5) & (F.col("periods") >= 4), "ok").otherwise("too_short").alias("status"))
    ok = info.where("status = 'ok'")
    filled = p.filled.join(ok.select(KEY), KEY)
    fut = TS.forecast_per_series(filled, ok, KEY, "auto")
    methods = fut.groupBy("series_id").agg(F.first("method").alias("method"))
    hist = filled.select(F.col(KEY).cast("long").alias("series_id"), "period", F.round("value", 4).alias("value"),
                         F.lit(False).alias("is_forecast"))
    fut_rows = fut.select("series_id", "period", "value", F.lit(True).alias("is_forecast"))
    points = hist.unionByName(fut_rows).join(methods, "series_id", "left")
    meta = info.select(F.col(KEY).cast("long").alias("series_id"), "frequency", "seasonal_period", "status")
    ok_points = points.join(meta.where("status = 'ok'"), "series_id")
    short = meta.where("status = 'too_short'").select(
        "series_id", F.lit(None).cast("date").alias("period"), F.lit(None).cast("double").alias("value"),
        F.lit(None).cast("boolean").alias("is_forecast"), F.lit(None).cast("string").alias("method"),
        "frequency", "seasonal_period", "status")
    return ok_points.select("series_id", "period", "value", "is_forecast", "method", "frequency", "seasonal_period",
                            "status").unionByName(short)


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast every demand series, write the points partitioned by frequency, and return them."""
    out = forecast_series_frame(_demand(spark, data_dir))
    path = output_path(spark, "forecasts", DEMAND)
    out.write.mode("overwrite").partitionBy("frequency").parquet(path)
    back = spark.read.parquet(path)
    return back.select("series_id", "period", "value", "is_forecast", "method", "frequency", "seasonal_period", "status")


def normality_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk test of net sales in each demand series."""
    from tablescope.operators.normality import normality_test as sw

    df = _demand(spark, data_dir)
    return sw(df, KEY, VALUE, row_id=[KEY, DATE, "reported_at"])


_RESAMPLED_SQL = f"""
f AS ({INFER_FREQUENCY_SQL}),
r AS (SELECT w.series_id, w.period_date AS d, w.net_sales AS v, f.frequency FROM weekly_demand w JOIN f USING (series_id)
      WHERE w.net_sales IS NOT NULL AND NOT isnan(w.net_sales)),
p AS (SELECT series_id, frequency, v,
        CASE frequency WHEN 'W' THEN CAST(d + CAST(7 - isodow(d) AS INTEGER) AS DATE) WHEN 'MS' THEN CAST(date_trunc('month', d) AS DATE)
             WHEN 'QS' THEN CAST(date_trunc('quarter', d) AS DATE) WHEN 'YS' THEN CAST(date_trunc('year', d) AS DATE)
             ELSE d END AS period FROM r),
m AS (SELECT series_id, frequency, period, avg(v) AS value, count(*) AS n FROM p GROUP BY ALL),
b AS (SELECT series_id, frequency, min(period) AS lo, max(period) AS hi FROM m GROUP BY ALL),
cal AS (SELECT series_id, frequency, CAST(unnest(generate_series(lo, hi, CASE frequency WHEN 'W' THEN INTERVAL 7 DAY
          WHEN 'MS' THEN INTERVAL 1 MONTH WHEN 'QS' THEN INTERVAL 3 MONTH WHEN 'YS' THEN INTERVAL 1 YEAR
          ELSE INTERVAL 1 DAY END)) AS DATE) AS period FROM b),
rs AS (SELECT cal.series_id, cal.frequency, cal.period, m.value, CAST(coalesce(m.n, 0) AS BIGINT) AS n_rows
       FROM cal LEFT JOIN m USING (series_id, period))
"""

RESAMPLE_SERIES_SQL = f"WITH {_RESAMPLED_SQL} SELECT series_id, period, value, n_rows FROM rs"

_FILLED_SQL = f"""{_RESAMPLED_SQL},
k AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY period) AS pos FROM rs),
n AS (SELECT *,
  last_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bp,
  last_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bv,
  first_value(CASE WHEN value IS NOT NULL THEN pos END IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS ap,
  first_value(value IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY period ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS av
  FROM k),
fl AS (SELECT series_id, frequency, period, pos,
  CASE WHEN value IS NOT NULL THEN value WHEN bp IS NULL THEN av WHEN ap IS NULL THEN bv
       ELSE bv + (av - bv) * (pos - bp) / (ap - bp) END AS value, value IS NULL AS filled FROM n)
"""

INTERPOLATE_GAPS_SQL = f"WITH {_FILLED_SQL} SELECT series_id, period, value, filled FROM fl"

SEASONAL_PERIOD_SQL = f"""WITH {_FILLED_SQL},
c AS (SELECT series_id, any_value(frequency) AS frequency, count(*) AS periods FROM fl GROUP BY series_id),
s AS (SELECT *, CASE frequency WHEN 'D' THEN 7 WHEN 'W' THEN 52 WHEN 'MS' THEN 12 WHEN 'QS' THEN 4 END AS lk FROM c)
SELECT series_id, frequency, CAST(periods AS BIGINT) AS periods,
  CAST(CASE WHEN periods >= 2 * lk THEN lk END AS INTEGER) AS seasonal_period,
  coalesce(periods >= 2 * (CASE WHEN periods >= 2 * lk THEN lk END) + 2, false) AS fits_seasonal
FROM s
"""

FORECAST_LINEAR_SQL = f"""WITH {_FILLED_SQL},
fit AS (SELECT series_id, any_value(frequency) AS frequency, count(*) AS n, max(period) AS last,
          regr_slope(value, pos - 1) AS slope, regr_intercept(value, pos - 1) AS icpt FROM fl GROUP BY series_id HAVING count(*) >= 4),
h AS (SELECT *, unnest(range(1, 7)) AS h FROM fit)
SELECT CAST(series_id AS BIGINT) AS series_id,
  CAST(CASE frequency WHEN 'W' THEN last + INTERVAL (7 * h) DAY WHEN 'MS' THEN last + INTERVAL (h) MONTH
       WHEN 'QS' THEN last + INTERVAL (3 * h) MONTH WHEN 'YS' THEN last + INTERVAL (12 * h) MONTH
       ELSE last + INTERVAL (h) DAY END AS DATE) AS period,
  round(icpt + slope * (n - 1 + h), 4) AS value, 'linear_regression_fallback' AS method
FROM h
"""
