"""Correlation and outlier jobs over the order export (and the store list for the grid)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import numeric_columns
from tablescope.jobs.common import ORDER_ROW_ORDER, ORDERS, STORES, orders, table
from tablescope.operators import correlation as CR
from tablescope.operators import outliers as OU
from tablescope.sources.tables import union_tables

MEASURES = ("unit_price", "quantity", "discount_pct", "revenue", "customer_satisfaction")


def _v(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


def _pearson_pairs_sql(table_name: str, cols, digits: int) -> str:
    parts = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r = (f"CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) >= 2 "
                 f"AND var_pop(x) FILTER (WHERE y IS NOT NULL) > 0 AND var_pop(y) FILTER (WHERE x IS NOT NULL) > 0 "
                 f"THEN greatest(-1.0, least(1.0, corr(x, y))) END")
            parts.append(
                f"SELECT '{table_name}' AS table_name, '{a}' AS column_a, '{b}' AS column_b, {i} AS a_ord, {j} AS b_ord, "
                f"round({r}, {digits}) AS correlation FROM (SELECT {_v(a)} AS x, {_v(b)} AS y FROM {table_name})"
            )
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = (
    "SELECT column_a, column_b, correlation FROM (" + _pearson_pairs_sql(ORDERS, MEASURES, 4) + ")"
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson matrix of the order-export measures."""
    df = orders(spark, data_dir)
    return CR.correlation_matrix(df, numeric_columns(df)).select("column_a", "column_b", "correlation")


def _spearman_sql(cols) -> str:
    parts = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                continue
            parts.append(f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, round(CASE WHEN var_pop(ra) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END, 4) AS correlation
FROM (SELECT rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS ra,
             rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS rb
      FROM (SELECT {_v(a)} AS x, {_v(b)} AS y FROM shop_orders) WHERE x IS NOT NULL AND y IS NOT NULL)""")
        parts.append(f"SELECT '{a}', '{a}', 1.0")
    return " UNION ALL ".join(parts)


SPEARMAN_MATRIX_SQL = _spearman_sql(MEASURES)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman matrix of the order-export measures."""
    df = orders(spark, data_dir)
    return CR.spearman_matrix(df, numeric_columns(df)).select("column_a", "column_b", "correlation")


def _kendall_sql(cols) -> str:
    parts = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                parts.append(f"SELECT '{a}' AS column_a, '{a}' AS column_b, 1.0 AS correlation, false AS approximate")
                continue
            parts.append(f"""
SELECT '{a}' AS column_a, '{b}' AS column_b,
  round(CASE WHEN (n0 - n1) * (n0 - n2) > 0 THEN s / sqrt((n0 - n1) * (n0 - n2)) END, 4) AS correlation, false AS approximate
FROM (
  WITH c AS (SELECT x, y, count(*) AS w FROM (SELECT {_v(a)} AS x, {_v(b)} AS y FROM shop_orders)
             WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY x, y)
  SELECT (SELECT sum(c1.w * c2.w * sign(c1.x - c2.x) * sign(c1.y - c2.y)) / 2 FROM c c1, c c2) AS s,
         (SELECT sum(w) * (sum(w) - 1) / 2 FROM c) AS n0,
         (SELECT coalesce(sum(t * (t - 1) / 2), 0) FROM (SELECT sum(w) AS t FROM c GROUP BY x)) AS n1,
         (SELECT coalesce(sum(t * (t - 1) / 2), 0) FROM (SELECT sum(w) AS t FROM c GROUP BY y)) AS n2)""")
    return " UNION ALL ".join(parts)


KENDALL_MATRIX_SQL = _kendall_sql(MEASURES)


def kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact Kendall tau-b matrix of the order-export measures."""
    df = orders(spark, data_dir)
    return CR.kendall_matrix(df, numeric_columns(df)).select("column_a", "column_b", "correlation", "approximate")


TOP_CORRELATIONS_SQL = f"""
WITH m AS ({_pearson_pairs_sql(ORDERS, MEASURES, 4)}),
p AS (SELECT * FROM m WHERE a_ord < b_ord AND correlation IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC, a_ord, b_ord) AS INTEGER) AS rank, column_a, column_b, correlation,
  CASE WHEN abs(correlation) >= 0.8 THEN 'very strong' || CASE WHEN correlation >= 0 THEN ' positive' ELSE ' negative' END
       WHEN abs(correlation) >= 0.6 THEN 'strong' || CASE WHEN correlation >= 0 THEN ' positive' ELSE ' negative' END
       WHEN abs(correlation) >= 0.4 THEN 'moderate' || CASE WHEN correlation >= 0 THEN ' positive' ELSE ' negative' END
       WHEN abs(correlation) >= 0.2 THEN 'weak' || CASE WHEN correlation >= 0 THEN ' positive' ELSE ' negative' END
       ELSE 'negligible' END AS strength
FROM p ORDER BY abs(correlation) DESC, a_ord, b_ord LIMIT 15
"""


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen strongest Pearson pairs of the order-export measures."""
    df = orders(spark, data_dir)
    return CR.top_correlations(CR.correlation_matrix(df, numeric_columns(df)))


CANDIDATE_DRIVERS_SQL = f"""
WITH t AS ({TOP_CORRELATIONS_SQL}),
h AS (SELECT rank AS pair_rank, CASE WHEN column_a = 'revenue' THEN column_b ELSE column_a END AS driver, correlation, strength
      FROM t WHERE column_a = 'revenue' OR column_b = 'revenue')
SELECT CAST(row_number() OVER (ORDER BY abs(correlation) DESC, pair_rank) AS INTEGER) AS rank, driver, correlation, strength
FROM h ORDER BY abs(correlation) DESC, pair_rank LIMIT 5
"""


def candidate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures most correlated with revenue among the strongest pairs."""
    df = orders(spark, data_dir)
    top = CR.top_correlations(CR.correlation_matrix(df, numeric_columns(df)))
    return CR.candidate_drivers(top, "revenue", 5)


CORRELATION_GRID_SQL = (
    "SELECT table_name, column_a, column_b, correlation FROM ("
    + _pearson_pairs_sql(ORDERS, MEASURES, 2) + " UNION ALL "
    + _pearson_pairs_sql(STORES, ("store_id", "latitude", "longitude", "floor_sqft"), 2) + ")"
)


def correlation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full Pearson grid (2 dp) over every numeric column of the order export and of the store list."""
    frames = []
    for t in (ORDERS, STORES):
        df = table(spark, data_dir, t)
        grid = CR.mirror(CR.pearson_long(df, numeric_columns(df), digits=2))
        frames.append(grid.select(F.lit(t).alias("table_name"), "column_a", "column_b", "correlation"))
    return union_tables(frames)


def _measure_long_sql() -> str:
    return " UNION ALL ".join(
        f"SELECT {i} AS ordinal, '{c}' AS column_name, {_v(c)} AS v, loaded_at, row_uuid FROM shop_orders"
        for i, c in enumerate(MEASURES)
    )


_FENCES_SQL = f"""
l AS ({_measure_long_sql()}),
s AS (SELECT ordinal, column_name, count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
        count(DISTINCT v) AS d FROM l GROUP BY ordinal, column_name),
f AS (SELECT ordinal, column_name, n, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM s WHERE d >= 3)
"""

IQR_OUTLIERS_SQL = f"""
WITH {_FENCES_SQL},
c AS (SELECT f.column_name, f.ordinal, f.lower, f.upper, f.n, count(*) FILTER (WHERE l.v < f.lower OR l.v > f.upper) AS o
      FROM f JOIN l USING (column_name) GROUP BY ALL)
SELECT column_name, round(lower, 4) AS lower_bound, round(upper, 4) AS upper_bound, CAST(o AS BIGINT) AS outliers,
       round(100.0 * o / n, 2) AS outlier_pct FROM c
UNION ALL SELECT '__total__', NULL, NULL, CAST(sum(o) AS BIGINT), NULL FROM c
"""


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR fences and outlier counts of the order-export measures."""
    df = orders(spark, data_dir)
    return OU.iqr_outliers(df, numeric_columns(df)).drop("ordinal")


ZSCORE_OUTLIERS_SQL = f"""
WITH l AS ({_measure_long_sql()}),
s AS (SELECT column_name, avg(v) AS mean, stddev_samp(v) AS std, count(DISTINCT v) AS d FROM l GROUP BY column_name)
SELECT s.column_name, round(s.mean, 4) AS mean, round(s.std, 4) AS std,
  CAST(count(*) FILTER (WHERE s.std > 0 AND abs(l.v - s.mean) / s.std > 3.0) AS BIGINT) AS outliers
FROM s JOIN l USING (column_name) WHERE s.d >= 3 GROUP BY s.column_name, s.mean, s.std
"""


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values beyond three standard deviations per order-export measure."""
    df = orders(spark, data_dir)
    return OU.zscore_outliers(df, numeric_columns(df)).drop("ordinal")


OUTLIER_ROWS_SQL = f"""
WITH {_FENCES_SQL},
o AS (SELECT l.column_name, l.row_uuid, l.v, row_number() OVER (PARTITION BY l.column_name ORDER BY l.loaded_at, l.row_uuid) AS position
      FROM l JOIN f USING (column_name) WHERE l.v < f.lower OR l.v > f.upper)
SELECT column_name, CAST(position AS INTEGER) AS position, row_uuid, round(v, 4) AS value FROM o WHERE position <= 10
"""


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First ten values outside the IQR fences per order-export measure, by arrival order."""
    df = orders(spark, data_dir)
    out = OU.outlier_rows(df, numeric_columns(df), ORDER_ROW_ORDER, 10, id_col="row_uuid")
    return out.select("column_name", "position", "row_uuid", "value")


ANOMALY_OVERLAP_SQL = f"""
WITH o AS ({OUTLIER_ROWS_SQL})
SELECT 'revenue' AS target, CAST(count(*) AS BIGINT) AS n_rows, round(avg(v), 4) AS anomaly_mean,
  (SELECT round(avg({_v('revenue')}), 4) FROM shop_orders) AS overall_mean
FROM (SELECT o.value, l.v FROM o JOIN (SELECT row_uuid, {_v('revenue')} AS v FROM shop_orders) l USING (row_uuid)
      WHERE o.column_name = 'revenue' QUALIFY row_number() OVER (PARTITION BY o.position) = 1)
HAVING count(*) > 0
"""


def anomaly_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue inside the revenue outlier rows against revenue overall."""
    df = orders(spark, data_dir)
    rows = OU.outlier_rows(df, ["revenue"], ORDER_ROW_ORDER, 10, id_col="row_uuid")
    return CR.anomaly_overlap(df, rows.select(F.col("raw_value").alias("value")), "revenue")
