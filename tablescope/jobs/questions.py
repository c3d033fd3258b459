"""Jobs answering structured questions over the order export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import numeric_columns
from tablescope.functions.staging import stage
from tablescope.jobs.common import DEMAND, INTENTS, ORDER_ROW_ORDER, ORDERS, STAFF, orders, table
from tablescope.operators import answers as A
from tablescope.operators import query as Q
from tablescope.operators.quality import distinct_counts
from tablescope.session import output_path
from tablescope.sources.tables import union_tables

TOP_GROUPS_SQL = """
WITH g AS (
  SELECT product_category, coalesce(sum(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END), 0) AS total
  FROM shop_orders WHERE product_category IS NOT NULL GROUP BY product_category
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, product_category) AS INTEGER) AS rank, product_category, total
FROM g ORDER BY total DESC, product_category LIMIT 5
"""


def top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five product categories by total revenue."""
    return Q.top_groups(orders(spark, data_dir), "revenue", "product_category", "sum", 5)


TOP_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CASE WHEN isnan(revenue) THEN NULL ELSE revenue END DESC NULLS LAST, loaded_at, row_uuid) AS INTEGER) AS rank,
       order_id, loaded_at, row_uuid, CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue
FROM shop_orders
ORDER BY CASE WHEN isnan(revenue) THEN NULL ELSE revenue END DESC NULLS LAST, loaded_at, row_uuid LIMIT 5
"""


def top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five orders with the largest revenue, earlier rows first on ties."""
    out = Q.top_rows(orders(spark, data_dir), "revenue", 5, ORDER_ROW_ORDER)
    return out.select("rank", "order_id", "loaded_at", "row_uuid", "revenue")


TOP_VALUES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, region) AS INTEGER) AS rank, region, count(*) AS count
FROM shop_orders WHERE region IS NOT NULL GROUP BY region ORDER BY count(*) DESC, region LIMIT 5
"""


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent non-null regions."""
    return Q.top_values(orders(spark, data_dir), "region", 5)


GROUPED_AGGREGATE_SQL = """
SELECT sales_channel, avg(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END) AS value
FROM shop_orders WHERE sales_channel IS NOT NULL GROUP BY sales_channel
ORDER BY value DESC NULLS LAST, sales_channel LIMIT 20
"""


def grouped_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean revenue per sales channel, largest first."""
    return Q.grouped_aggregate(orders(spark, data_dir), "revenue", "sales_channel", "mean")


SCALAR_AGGREGATE_SQL = """
WITH v AS (SELECT CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS r FROM shop_orders)
SELECT 'sum' AS agg, round(sum(r), 4) AS value FROM v
UNION ALL SELECT 'mean', round(avg(r), 4) FROM v
UNION ALL SELECT 'median', round(quantile_cont(r, 0.5), 4) FROM v
UNION ALL SELECT 'min', round(min(r), 4) FROM v
UNION ALL SELECT 'max', round(max(r), 4) FROM v
UNION ALL SELECT 'count', CAST(count(r) AS DOUBLE) FROM v
"""


def scalar_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the six supported aggregates of revenue, one row each."""
    return Q.scalar_aggregates(orders(spark, data_dir), "revenue", Q.AGGREGATES)


def describe_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe revenue (numeric), loaded_at (datetime) and region (other)."""
    df = orders(spark, data_dir)
    return union_tables([Q.describe_column(df, c) for c in ("revenue", "loaded_at", "region")])


DATASET_SUMMARY_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS n_rows, 20 AS n_columns,
  ['order_id','order_date','loaded_at','customer_id','customer_email','region','store_code','product_category','sales_channel','unit_price'] AS first_columns
FROM shop_orders
UNION ALL SELECT 'staff', count(*), 14,
  ['employee_id','full_name_hash','department','job_level','location','hire_date','termination_date','annual_salary','performance_score','is_remote'] FROM staff
UNION ALL SELECT 'weekly_demand', count(*), 7,
  ['series_id','store_id','sku','period_date','units','net_sales','reported_at'] FROM weekly_demand
"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and first ten column names of three tables."""
    return union_tables([Q.dataset_summary(table(spark, data_dir, t), t) for t in (ORDERS, STAFF, DEMAND)])


PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY loaded_at, row_uuid) AS INTEGER) AS position,
  order_id, order_date, loaded_at, customer_id, customer_email, region, store_code, product_category, sales_channel,
  CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price, quantity, discount_pct,
  CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue, list_price,
  CASE WHEN isnan(customer_satisfaction) THEN NULL ELSE customer_satisfaction END AS customer_satisfaction,
  is_gift, phone, comment, row_uuid, feed
FROM shop_orders ORDER BY loaded_at, row_uuid LIMIT 50
"""


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First fifty orders by arrival."""
    return Q.preview(orders(spark, data_dir), ORDER_ROW_ORDER, 50)


def _routed(spark: SparkSession, data_dir: str, df: DataFrame) -> DataFrame:
    return stage(Q.validate_intents(table(spark, data_dir, INTENTS), df.columns, numeric_columns(df)), "intents", sampled=False)


def intent_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The answer rows of every stored question, asked of the orders."""
    df = orders(spark, data_dir)
    return A.intent_answers(df, _routed(spark, data_dir, df), ORDER_ROW_ORDER, "row_uuid")


def answer_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and route every stored question to its answer, with the answer's row count."""
    df = orders(spark, data_dir)
    routed = _routed(spark, data_dir, df)
    path = output_path(spark, "answers", ORDERS)
    A.intent_answers(df, routed, ORDER_ROW_ORDER, "row_uuid").write.mode("overwrite").parquet(path)
    sizes = spark.read.parquet(path).groupBy("intent_id").agg(F.count(F.lit(1)).alias("answer_rows"))
    out = routed.join(sizes, "intent_id", "left").withColumn("answer_rows", F.coalesce("answer_rows", F.lit(0)).cast("long"))
    return out.select("intent_id", "intent", "column_name", "group_by", "agg", "n", "route", "answer_rows")


def pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of unit_price and revenue."""
    from tablescope.operators.correlation import pair_correlation as pc

    return pc(orders(spark, data_dir), "unit_price", "revenue")


PAIR_CORRELATION_SQL = """
WITH v AS (SELECT CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS a,
                  CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS b FROM shop_orders)
SELECT 'unit_price' AS column_a, 'revenue' AS column_b,
  round(CASE WHEN var_samp(a) FILTER (WHERE b IS NOT NULL) > 0 AND var_samp(b) FILTER (WHERE a IS NOT NULL) > 0
        THEN corr(a, b) END, 4) AS correlation
FROM v
"""



def _ts_text(expr: str) -> str:
    ts = f"make_timestamp(CAST(round({expr}) AS BIGINT))"
    return f"regexp_replace(strftime({ts}, '%Y-%m-%dT%H:%M:%S.%f'), '\\.000000$', '')"


DESCRIBE_COLUMN_SQL = f"""
WITH r AS (SELECT CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS v FROM shop_orders),
rs AS (SELECT count(v) AS c, avg(v) AS m, stddev_samp(v) AS s, min(v) AS lo, quantile_cont(v, 0.25) AS q1,
         quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3, max(v) AS hi FROM r),
l AS (SELECT CAST(epoch_us(loaded_at) AS DOUBLE) AS v FROM shop_orders),
ls AS (SELECT count(v) AS c, (2 * sum(CAST(v AS HUGEINT)) + count(v)) // (2 * count(v)) AS m, min(v) AS lo, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2,
         quantile_cont(v, 0.75) AS q3, max(v) AS hi FROM l),
g AS (SELECT region, count(*) AS n FROM shop_orders WHERE region IS NOT NULL GROUP BY region),
gs AS (SELECT sum(n) AS c, count(*) AS u, max(n) AS f, (SELECT min(region) FROM g WHERE n = (SELECT max(n) FROM g)) AS t FROM g)
SELECT 'revenue' AS column_name, 'count' AS statistic, CAST(c AS DOUBLE) AS value, CAST(NULL AS VARCHAR) AS text_value FROM rs
UNION ALL SELECT 'revenue', 'mean', round(m, 4), NULL FROM rs
UNION ALL SELECT 'revenue', 'std', round(s, 4), NULL FROM rs
UNION ALL SELECT 'revenue', 'min', round(lo, 4), NULL FROM rs
UNION ALL SELECT 'revenue', '25%', round(q1, 4), NULL FROM rs
UNION ALL SELECT 'revenue', '50%', round(q2, 4), NULL FROM rs
UNION ALL SELECT 'revenue', '75%', round(q3, 4), NULL FROM rs
UNION ALL SELECT 'revenue', 'max', round(hi, 4), NULL FROM rs
UNION ALL SELECT 'loaded_at', 'count', CAST(c AS DOUBLE), NULL FROM ls
UNION ALL SELECT 'loaded_at', 'mean', NULL, {_ts_text('m')} FROM ls
UNION ALL SELECT 'loaded_at', 'min', NULL, {_ts_text('lo')} FROM ls
UNION ALL SELECT 'loaded_at', '25%', NULL, {_ts_text('q1')} FROM ls
UNION ALL SELECT 'loaded_at', '50%', NULL, {_ts_text('q2')} FROM ls
UNION ALL SELECT 'loaded_at', '75%', NULL, {_ts_text('q3')} FROM ls
UNION ALL SELECT 'loaded_at', 'max', NULL, {_ts_text('hi')} FROM ls
UNION ALL SELECT 'region', 'count', CAST(c AS DOUBLE), NULL FROM gs
UNION ALL SELECT 'region', 'unique', CAST(u AS DOUBLE), NULL FROM gs
UNION ALL SELECT 'region', 'top', NULL, t FROM gs
UNION ALL SELECT 'region', 'freq', CAST(f AS DOUBLE), NULL FROM gs
"""
