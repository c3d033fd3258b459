"""Finding, recommendation and scorecard jobs over the order export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablescope.functions.columns import numeric_columns
from tablescope.jobs.common import ORDER_ROW_ORDER, orders
from tablescope.operators import correlation as CR
from tablescope.operators import findings as FI
from tablescope.operators import kpi as K
from tablescope.operators import outliers as OU
from tablescope.operators import profile as PR
from tablescope.operators import quality as QL


@dataclass
class Findings:
    quality: DataFrame
    distribution: DataFrame
    correlation: DataFrame
    outliers: DataFrame
    health: DataFrame


def order_findings(df: DataFrame) -> Findings:
    """The four finding tables of one table (measures: its numeric columns)."""
    measures = numeric_columns(df)
    figures = QL.quality_figures(df).cache()
    health = QL.health_score(df, figures)
    quality = FI.quality_findings(health, QL.quality_warnings(df, figures))
    distribution = FI.distribution_findings(PR.describe_numeric(df, measures), PR.distribution_shape(df, measures))
    correlation = FI.correlation_findings(CR.top_correlations(CR.correlation_matrix(df, measures)))
    outliers = FI.outlier_findings(OU.iqr_outliers(df, measures))
    return Findings(quality, distribution, correlation, outliers, health)


def quality_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health grade and fired quality rules of the order export."""
    df = orders(spark, data_dir)
    figures = QL.quality_figures(df).cache()
    return FI.quality_findings(QL.health_score(df, figures), QL.quality_warnings(df, figures))


def distribution_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of the order export whose distribution is not approximately symmetric."""
    df = orders(spark, data_dir)
    m = numeric_columns(df)
    return FI.distribution_findings(PR.describe_numeric(df, m), PR.distribution_shape(df, m)).drop("ordinal")


def correlation_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong pairs among the five strongest correlations of the order export."""
    df = orders(spark, data_dir)
    return FI.correlation_findings(CR.top_correlations(CR.correlation_matrix(df, numeric_columns(df))))


def outlier_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of the order export with more than 3% IQR outliers."""
    df = orders(spark, data_dir)
    return FI.outlier_findings(OU.iqr_outliers(df, numeric_columns(df))).drop("ordinal")


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritised actions for the order export, at most fifteen."""
    f = order_findings(orders(spark, data_dir))
    return FI.recommendations(FI.all_findings(f.quality, f.distribution, f.correlation, f.outliers))


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the order-export analysis, with the demand forecast direction."""
    from tablescope.jobs.timeseries import forecast_series

    df = orders(spark, data_dir)
    f = order_findings(df)
    everything = FI.all_findings(f.quality, f.distribution, f.correlation, f.outliers).cache()
    measures = numeric_columns(df)
    kpis = K.kpi_summary(df, measures, K.kpi_growth(df, measures, "order_date", ORDER_ROW_ORDER))
    return FI.scorecard(f.health, kpis, everything, FI.recommendations(everything), forecast_series(spark, data_dir))


def _quality_parts_sql() -> str:
    from tablescope.jobs.quality import _DOUBLES, _NAN, _ORDER_COLUMNS, _STRINGS, HEALTH_SCORE_SQL

    cols = ", ".join(_NAN.format(c=c) + f" AS {c}" if c in _DOUBLES else c for c in _ORDER_COLUMNS)
    per = " UNION ALL ".join(
        f"SELECT {i} AS ordinal, '{c}' AS column_name, count(DISTINCT {c}) <= 1 AS is_const, "
        + (f"count(*) > 20 AND count(DISTINCT {c}) > 0.9 * count(*)" if c in _STRINGS else "false")
        + " AS is_hc FROM t" for i, c in enumerate(_ORDER_COLUMNS))
    return f"""
t AS (SELECT {cols} FROM shop_orders),
pc AS ({per}),
hs AS ({HEALTH_SCORE_SQL}),
nm AS (SELECT coalesce(list(column_name ORDER BY ordinal) FILTER (WHERE is_const), []) AS cn,
              coalesce(list(column_name ORDER BY ordinal) FILTER (WHERE is_hc), []) AS hn FROM pc),
w AS (
  SELECT 1 AS rule_order, 'high_missing' AS rule, missing_pct > 20 AS fires, CAST(missing_pct AS DOUBLE) AS count, CAST([] AS VARCHAR[]) AS columns FROM hs
  UNION ALL SELECT 2, 'duplicates', duplicate_pct > 5, duplicate_pct, CAST([] AS VARCHAR[]) FROM hs
  UNION ALL SELECT 3, 'constant_columns', constant_columns > 0, constant_columns, (SELECT cn[1:5] FROM nm) FROM hs
  UNION ALL SELECT 4, 'identifier_like', high_cardinality_columns > 0, high_cardinality_columns, (SELECT hn[1:5] FROM nm) FROM hs
  UNION ALL SELECT 5, 'small_dataset', total_rows < 30, total_rows, CAST([] AS VARCHAR[]) FROM hs),
qw AS (SELECT CAST(rule_order AS INTEGER) AS rule_order, rule, count, columns FROM w WHERE fires),
qf AS (
  SELECT 0 AS o, 'health' AS finding, CAST(NULL AS VARCHAR) AS column_name,
    CASE WHEN health_score >= 90 THEN 'info' WHEN health_score >= 70 THEN 'warning' ELSE 'critical' END AS severity,
    CAST(health_score AS DOUBLE) AS value FROM hs
  UNION ALL SELECT rule_order, rule, NULL, 'warning', count FROM qw)"""


QUALITY_WARNINGS_SQL = f"WITH {_quality_parts_sql()} SELECT rule_order, rule, count, columns FROM qw"

QUALITY_FINDINGS_SQL = f"""WITH {_quality_parts_sql()}
SELECT CAST(row_number() OVER (ORDER BY o) AS INTEGER) AS finding_order, 'quality' AS category, finding, column_name, severity, value
FROM qf"""


def _other_findings_sql() -> str:
    from tablescope.jobs.relations import IQR_OUTLIERS_SQL, TOP_CORRELATIONS_SQL
    from tablescope.jobs.statistics import DESCRIBE_NUMERIC_SQL, DISTRIBUTION_SHAPE_SQL

    order = "CASE column_name WHEN 'unit_price' THEN 0 WHEN 'quantity' THEN 1 WHEN 'discount_pct' THEN 2 WHEN 'revenue' THEN 3 ELSE 4 END"
    return f"""
dn AS ({DESCRIBE_NUMERIC_SQL}),
ds AS ({DISTRIBUTION_SHAPE_SQL}),
df_ AS (SELECT {order} AS o, ds.column_name, 'distribution' AS category, 'info' AS severity, ds.shape, dn.mean, dn.median
        FROM ds JOIN dn USING (column_name) WHERE ds.shape <> 'approximately symmetric'),
tc AS ({TOP_CORRELATIONS_SQL}),
cf AS (SELECT rank, column_a, column_b, correlation, strength, 'correlation' AS category, 'info' AS severity
       FROM tc WHERE rank <= 5 AND abs(correlation) >= 0.6),
io AS ({IQR_OUTLIERS_SQL}),
of AS (SELECT {order} AS o, column_name, 'outliers' AS category, 'warning' AS severity, outliers, outlier_pct, lower_bound, upper_bound
       FROM io WHERE column_name <> '__total__' AND outlier_pct > 3)"""


DISTRIBUTION_FINDINGS_SQL = f"WITH {_other_findings_sql()} SELECT column_name, category, severity, shape, mean, median FROM df_"
CORRELATION_FINDINGS_SQL = f"WITH {_other_findings_sql()} SELECT * FROM cf"
OUTLIER_FINDINGS_SQL = (f"WITH {_other_findings_sql()} SELECT column_name, category, severity, outliers, outlier_pct, "
                        "lower_bound, upper_bound FROM of")

RECOMMENDATIONS_SQL = f"""WITH {_quality_parts_sql()}, {_other_findings_sql()},
allf AS (
  SELECT 0 AS src, o, 'quality' AS category, severity FROM qf
  UNION ALL SELECT 1, o, category, severity FROM df_
  UNION ALL SELECT 2, rank, category, severity FROM cf
  UNION ALL SELECT 3, o, category, severity FROM of),
num AS (SELECT CAST(row_number() OVER (ORDER BY src, o) AS INTEGER) AS finding_order, category, severity FROM allf),
pr AS (SELECT finding_order, category,
  CASE category WHEN 'quality' THEN 'clean' WHEN 'distribution' THEN 'prefer_median' WHEN 'correlation' THEN 'explore_cause'
       ELSE 'investigate' END AS action, severity AS priority,
  CASE severity WHEN 'critical' THEN 0 WHEN 'warning' THEN 1 ELSE 2 END AS p FROM num)
SELECT CAST(row_number() OVER (ORDER BY p, finding_order) AS INTEGER) AS rank, finding_order, category, action, priority
FROM pr ORDER BY p, finding_order LIMIT 15
"""
