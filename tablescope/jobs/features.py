"""Feature and KPI jobs: date parts, quartile buckets and suggestions on the staff roster;
KPI cards and growth on the order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import numeric_columns
from tablescope.jobs.common import ORDER_ROW_ORDER, STAFF, orders, table
from tablescope.operators import features as FE
from tablescope.operators import kpi as K
from tablescope.operators.catalog import collect_types, typed_catalog

DATE_FEATURES_SQL = """
SELECT employee_id,
  CAST(year(hire_date) AS INTEGER) AS hire_date_year, CAST(month(hire_date) AS INTEGER) AS hire_date_month,
  CAST(isodow(hire_date) - 1 AS INTEGER) AS hire_date_dayofweek, CAST(quarter(hire_date) AS INTEGER) AS hire_date_quarter,
  CAST(year(termination_date) AS INTEGER) AS termination_date_year, CAST(month(termination_date) AS INTEGER) AS termination_date_month,
  CAST(isodow(termination_date) - 1 AS INTEGER) AS termination_date_dayofweek, CAST(quarter(termination_date) AS INTEGER) AS termination_date_quarter
FROM staff
"""


def _staff_types(spark, data_dir):
    df = table(spark, data_dir, STAFF)
    cat = typed_catalog(df).cache()
    return df, cat, collect_types(cat)


def date_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, weekday (Monday 0) and quarter of each datetime column of the staff roster."""
    df, cat, types = _staff_types(spark, data_dir)
    cols = [c for c in df.columns if types.get(c) == "datetime"]
    out = FE.date_features(df, cols)
    new = [f"{c}_{p}" for c in cols for p in ("year", "month", "dayofweek", "quarter")]
    return out.select("employee_id", *[F.col(n).cast("int").alias(n) for n in new])


def quartile_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low / Medium / High / Very High bucket of each staff measure by its quartiles."""
    df = table(spark, data_dir, STAFF)
    cols = numeric_columns(df)
    out = FE.quartile_buckets(df, cols)
    return out.select("employee_id", *[f"{c}_bucket" for c in cols if f"{c}_bucket" in out.columns])


def feature_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggested derived features for the staff roster."""
    df, cat, types = _staff_types(spark, data_dir)
    distinct = {r["column_name"]: r["distinct"] for r in cat.select("column_name", "distinct").collect()}
    rows = FE.feature_suggestions(df.columns, types, distinct)
    return spark.createDataFrame(rows, "column_name string, suggestion string, distinct_values bigint")


_PARSED = ("try_strptime(trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), "
           "['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%SZ', '%m/%d/%Y', '%d/%m/%Y', '%m.%d.%Y', '%d.%m.%Y'])")


def _growth_sql() -> str:
    cols = ["unit_price", "quantity", "discount_pct", "revenue", "customer_satisfaction"]
    long = " UNION ALL ".join(
        f"SELECT {i} AS ordinal, '{c}' AS column_name, CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS v, "
        f"{_PARSED} AS t, loaded_at, row_uuid FROM shop_orders" for i, c in enumerate(cols))
    return f"""
WITH l AS (SELECT * FROM ({long}) WHERE v IS NOT NULL AND t IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY CAST(t AS DATE), loaded_at, row_uuid) AS rn,
             count(*) OVER (PARTITION BY column_name) AS n FROM l),
s AS (SELECT column_name, max(n) AS n, sum(v) FILTER (WHERE rn <= n // 2) AS f, sum(v) FILTER (WHERE rn > n // 2) AS sec FROM r GROUP BY column_name),
g AS (SELECT column_name, CAST(n AS BIGINT) AS n_rows, coalesce(f, 0) AS first_half_sum, coalesce(sec, 0) AS second_half_sum,
        CASE WHEN n >= 4 AND coalesce(f, 0) <> 0 THEN round(100.0 * (coalesce(sec, 0) - coalesce(f, 0)) / abs(f), 2) END AS growth FROM s)
SELECT column_name, n_rows, first_half_sum, second_half_sum, growth,
  CASE WHEN growth > 1 THEN 'up' WHEN growth < -1 THEN 'down' WHEN growth IS NOT NULL THEN 'flat' END AS trend FROM g
"""


KPI_GROWTH_SQL = _growth_sql()


def kpi_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-half versus second-half growth of each order-export measure along the order date."""
    df = orders(spark, data_dir)
    return K.kpi_growth(df, numeric_columns(df), "order_date", ORDER_ROW_ORDER).drop("ordinal")


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI cards of the order export with labels and growth trends."""
    df = orders(spark, data_dir)
    measures = numeric_columns(df)
    growth = K.kpi_growth(df, measures, "order_date", ORDER_ROW_ORDER)
    return K.kpi_summary(df, measures, growth, 6)


def _buckets_sql() -> str:
    cols = ("annual_salary", "performance_score")
    edges = ", ".join(
        f"(SELECT CASE WHEN count(DISTINCT v) > 10 THEN quantile_cont(v, [0.0, 0.25, 0.5, 0.75, 1.0]) END FROM "
        f"(SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM staff)) AS e_{c}" for c in cols)
    buckets = ", ".join(
        f"CASE WHEN {c} IS NULL OR isnan({c}) THEN NULL WHEN {c} <= e_{c}[2] THEN 'Low' WHEN {c} <= e_{c}[3] THEN 'Medium' "
        f"WHEN {c} <= e_{c}[4] THEN 'High' ELSE 'Very High' END AS {c}_bucket" for c in cols)
    return f"WITH e AS (SELECT {edges}) SELECT employee_id, {buckets} FROM staff, e"


QUARTILE_BUCKETS_SQL = _buckets_sql()


def _kpi_summary_sql() -> str:
    cols = ["unit_price", "quantity", "discount_pct", "revenue", "customer_satisfaction"]
    cards = []
    for i, c in enumerate(cols):
        v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        cards.append(f"SELECT {2 * i} AS k, 'Total {c}' AS name, '{c}' AS column_name, 'sum' AS aggregation, "
                     f"round(sum({v}), 2) AS value, count({v}) AS n FROM shop_orders")
        cards.append(f"SELECT {2 * i + 1}, 'Average {c}', '{c}', 'mean', round(avg({v}), 2), count({v}) FROM shop_orders")
    label = ("CASE WHEN abs(value) >= 1e9 THEN printf('%.2fB', value / 1e9) WHEN abs(value) >= 1e6 THEN printf('%.2fM', value / 1e6) "
             "WHEN abs(value) >= 1e3 THEN printf('%.2fK', value / 1e3) ELSE format('{:,.2f}', value) END")
    return f"""
WITH c AS ({" UNION ALL ".join(cards)}),
kept AS (SELECT * FROM c WHERE n > 0 ORDER BY k LIMIT 6),
g AS ({KPI_GROWTH_SQL}),
allc AS (SELECT k, name, column_name, aggregation, value, {label} AS label FROM kept
         UNION ALL SELECT 10000, 'Total Records', NULL, 'count', CAST(count(*) AS DOUBLE), format('{{:,}}', count(*)) FROM shop_orders)
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS position, allc.name, allc.column_name, allc.aggregation, allc.value,
  allc.label, CASE WHEN allc.aggregation = 'sum' THEN g.trend END AS trend, CASE WHEN allc.aggregation = 'sum' THEN g.growth END AS delta
FROM allc LEFT JOIN g ON allc.column_name = g.column_name
"""


KPI_SUMMARY_SQL = _kpi_summary_sql()
