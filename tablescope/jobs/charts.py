"""Chart-data jobs over the order export (and the store list for the grid)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.functions.columns import numeric_columns
from tablescope.functions.staging import stage
from tablescope.jobs.common import ORDER_ROW_ORDER, ORDERS, orders
from tablescope.operators import charts as CH
from tablescope.operators import dashboard
from tablescope.operators.catalog import collect_types, column_catalog, typed_catalog, value_counts
from tablescope.operators.cleaning import NUMERIC_KINDS, clean
from tablescope.session import output_path
from tablescope.sources.tables import union_tables

_REV = "CASE WHEN isnan(revenue) THEN NULL ELSE revenue END"

CATEGORY_TOTALS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, product_category NULLS FIRST) AS INTEGER) AS rank, product_category, total
FROM (SELECT product_category, coalesce(sum({_REV}), 0) AS total FROM shop_orders GROUP BY product_category)
ORDER BY total DESC, product_category NULLS FIRST LIMIT 20
"""


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar-chart data: revenue per product category, top twenty."""
    return CH.category_totals(orders(spark, data_dir), "product_category", "revenue", 20)


WATERFALL_STEPS_SQL = f"""
WITH t AS (SELECT CAST(row_number() OVER (ORDER BY total DESC, store_code NULLS FIRST) AS INTEGER) AS rank, store_code, total
  FROM (SELECT store_code, coalesce(sum({_REV}), 0) AS total FROM shop_orders GROUP BY store_code)
  ORDER BY total DESC, store_code NULLS FIRST LIMIT 15)
SELECT rank, store_code, total, sum(total) OVER (ORDER BY rank) AS cumulative FROM t
"""


def waterfall_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waterfall data: the fifteen largest store revenue totals with the running sum."""
    return CH.waterfall_steps(orders(spark, data_dir), "store_code", "revenue", 15)


ORDERED_SERIES_SQL = f"""
WITH p AS (SELECT try_strptime(trim(order_date, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)),
    ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%SZ', '%m/%d/%Y', '%d/%m/%Y', '%m.%d.%Y', '%d.%m.%Y']) AS x,
  {_REV} AS y, loaded_at, row_uuid FROM shop_orders WHERE order_date IS NOT NULL)
SELECT row_number() OVER (ORDER BY x, loaded_at, row_uuid) AS position, x, y, row_uuid
FROM p WHERE x IS NOT NULL AND y IS NOT NULL
"""


def ordered_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-chart data: complete (order date, revenue) pairs sorted by parsed date."""
    out = CH.ordered_series(orders(spark, data_dir), "order_date", "revenue", ORDER_ROW_ORDER, parse=True, id_col="row_uuid")
    return out.select("position", "x", "y", "row_uuid")


CATEGORY_SHARES_SQL = """
WITH c AS (SELECT sales_channel, count(*) AS count FROM shop_orders WHERE sales_channel IS NOT NULL GROUP BY sales_channel
           ORDER BY count DESC, sales_channel LIMIT 10)
SELECT CAST(row_number() OVER (ORDER BY count DESC, sales_channel) AS INTEGER) AS rank, sales_channel, count,
  round(count / sum(count) OVER (), 4) AS share FROM c
"""


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pie-chart data: the ten most frequent sales channels and their shares."""
    return CH.category_shares(orders(spark, data_dir), "sales_channel", 10)


TREEMAP_TOTALS_SQL = f"""
SELECT 'revenue' AS measure, store_code, coalesce(sum({_REV}), 0) AS value FROM shop_orders GROUP BY store_code
UNION ALL
SELECT 'count', store_code, CAST(count(*) AS DOUBLE) FROM shop_orders WHERE store_code IS NOT NULL GROUP BY store_code
"""


def treemap_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treemap data: revenue per store code, and row counts per store code."""
    df = orders(spark, data_dir)
    return union_tables([CH.treemap_totals(df, "store_code", "revenue"), CH.treemap_totals(df, "store_code")])


HIERARCHY_TOTALS_SQL = f"""
SELECT CAST(2 - (grouping(sales_channel) + grouping(product_category)) AS INTEGER) AS level, sales_channel, product_category,
  coalesce(sum({_REV}), 0) AS total
FROM shop_orders GROUP BY ROLLUP (sales_channel, product_category)
"""


def hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sunburst data: revenue totals by sales channel, then product category, with parents."""
    return CH.hierarchy_totals(orders(spark, data_dir), ["sales_channel", "product_category"], "revenue")


SAMPLE_POINTS_SQL = """
SELECT row_uuid, unit_price, revenue FROM (
  SELECT row_uuid, CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS unit_price,
         CASE WHEN isnan(revenue) THEN NULL ELSE revenue END AS revenue FROM shop_orders)
WHERE unit_price IS NOT NULL AND revenue IS NOT NULL
ORDER BY md5('42:' || row_uuid), row_uuid LIMIT 10000
"""


def sample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scatter data: a reproducible sample of up to 10,000 complete (unit_price, revenue) rows."""
    return CH.sample_points(orders(spark, data_dir), ["unit_price", "revenue"], "row_uuid", 10_000, 42)


TRENDLINE_SQL = f"""
SELECT count(*) AS n,
  CASE WHEN var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
  CASE WHEN var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
  CASE WHEN var_pop(x) > 0 THEN regr_r2(y, x) END AS r2
FROM (SELECT CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS x, {_REV} AS y FROM shop_orders)
WHERE x IS NOT NULL AND y IS NOT NULL
"""


def trendline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of revenue on unit price over all complete rows."""
    return CH.trendline(orders(spark, data_dir), "unit_price", "revenue")


HISTOGRAM_SQL = f"""
WITH v AS (SELECT {_REV} AS v FROM shop_orders),
r AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (SELECT least(CAST(floor((v - lo) / ((hi - lo) / 30)) AS INTEGER) + 1, 30) AS bin FROM v, r WHERE v IS NOT NULL),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY bin),
e AS (SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * ((hi - lo) / 30) AS bin_start, lo + i * ((hi - lo) / 30) AS bin_end
      FROM r, range(1, 31) t(i))
SELECT e.bin, e.bin_start, e.bin_end, CAST(coalesce(c.count, 0) AS BIGINT) AS count FROM e LEFT JOIN c USING (bin)
"""


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram data: revenue counts in 30 equal-width bins."""
    return CH.histogram(orders(spark, data_dir), "revenue", 30)


BOX_STATS_SQL = f"""
WITH v AS (SELECT sales_channel, {_REV} AS v FROM shop_orders WHERE sales_channel IS NOT NULL),
v2 AS (SELECT * FROM v WHERE v IS NOT NULL),
q AS (SELECT sales_channel, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
        quantile_cont(v, 0.75) AS q3 FROM v2 GROUP BY sales_channel)
SELECT q.sales_channel, q.n, q.q1, q.median, q.q3,
  min(v2.v) FILTER (WHERE v2.v >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
  max(v2.v) FILTER (WHERE v2.v <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
  CAST(count(*) FILTER (WHERE v2.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v2.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS BIGINT) AS outliers
FROM q JOIN v2 USING (sales_channel) GROUP BY q.sales_channel, q.n, q.q1, q.median, q.q3
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot data: revenue quartiles, whiskers and outliers per sales channel."""
    return CH.box_stats(orders(spark, data_dir), "revenue", "sales_channel")


def violin_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violin data: kernel density of customer satisfaction per sales channel on 100 points."""
    return CH.violin_density(orders(spark, data_dir), "customer_satisfaction", "sales_channel", 100)


RADAR_PROFILE_SQL = """
WITH m AS (
  SELECT 'unit_price' AS column_name, 0 AS ordinal, avg(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END) AS mean FROM shop_orders
  UNION ALL SELECT 'quantity', 1, avg(quantity) FROM shop_orders
  UNION ALL SELECT 'discount_pct', 2, avg(discount_pct) FROM shop_orders
  UNION ALL SELECT 'revenue', 3, avg(CASE WHEN isnan(revenue) THEN NULL ELSE revenue END) FROM shop_orders
  UNION ALL SELECT 'customer_satisfaction', 4, avg(CASE WHEN isnan(customer_satisfaction) THEN NULL ELSE customer_satisfaction END) FROM shop_orders)
SELECT column_name, CAST(ordinal AS INTEGER) AS ordinal, mean,
  (mean - min(mean) OVER ()) / (max(mean) OVER () - min(mean) OVER () + 1e-9) AS scaled FROM m
"""


def radar_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Radar data: means of the first six numeric columns, scaled to 0-1."""
    df = orders(spark, data_dir)
    return CH.radar_profile(df, numeric_columns(df))


def recommend_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered chart specifications for the order export, first twelve."""
    df = orders(spark, data_dir)
    cat = typed_catalog(df, value_counts(df)).cache()
    types = collect_types(cat)
    distinct = {r["column_name"]: r["distinct"] for r in cat.select("column_name", "distinct").collect()}
    specs = CH.recommend_charts(types, distinct, df.columns)
    cat.unpersist()
    return spark.createDataFrame(specs, "position int, chart_type string, x string, y string, size string")


def build_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plot data of every chart recommended for the order export, drawn from its cleaned rows."""
    df = orders(spark, data_dir)
    types = collect_types(typed_catalog(df))
    cleaned = stage(clean(df, types).cleaned, "cleaned", sampled=False)
    distinct = {r["column_name"]: r["distinct"] for r in column_catalog(cleaned).select("column_name", "distinct").collect()}
    charts = CH.recommend_charts(types, distinct, df.columns)
    measures = [c for c in df.columns if types[c] in NUMERIC_KINDS]
    points, failures = dashboard.build_dashboard(cleaned, charts, measures, ORDER_ROW_ORDER, "row_uuid")
    failures.write.mode("overwrite").parquet(output_path(spark, "failed_charts", ORDERS))
    return points


VIOLIN_DENSITY_SQL = f"""
WITH v AS (SELECT sales_channel AS g, CASE WHEN isnan(customer_satisfaction) THEN NULL ELSE customer_satisfaction END AS v
           FROM shop_orders WHERE sales_channel IS NOT NULL),
v2 AS (SELECT * FROM v WHERE v IS NOT NULL),
s AS (SELECT g, count(*) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi,
        quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr FROM v2 GROUP BY g),
b AS (SELECT *, 0.9 * (CASE WHEN iqr > 0 THEN least(sd, iqr / 1.34) ELSE sd END) * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
grid AS (SELECT b.*, p.point, lo + p.point * (hi - lo) / 99 AS x FROM b, range(0, 100) p(point))
SELECT grid.g AS sales_channel, CAST(grid.point AS INTEGER) AS point, grid.x,
  avg(exp(-pow((grid.x - v2.v) / grid.h, 2) / 2) / (grid.h * sqrt(2 * pi()))) AS density
FROM grid JOIN v2 ON grid.g = v2.g GROUP BY grid.g, grid.point, grid.x
"""
