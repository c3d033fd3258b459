"""Findings and recommendations: rule queries over the metric tables, with the evidence in
typed columns rather than prose. All inputs are small result tables (one row per column,
rule or pair), so the windows here run over a handful of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEVERITY_RANK = {"critical": 0, "warning": 1, "info": 2}
ACTIONS = {"quality": "clean", "distribution": "prefer_median", "correlation": "explore_cause", "outliers": "investigate"}


def quality_findings(health: DataFrame, warnings: DataFrame) -> DataFrame:
    """Row 1 grades the health score (>= 90 info, >= 70 warning, else critical); then one
    warning per quality rule that fires, in rule order."""
    score = F.col("health_score")
    head = health.select(
        F.lit(0).alias("_o"), F.lit("health").alias("finding"), F.lit(None).cast("string").alias("column_name"),
        F.when(score >= 90, "info").when(score >= 70, "warning").otherwise("critical").alias("severity"),
        score.cast("double").alias("value"),
    )
    rest = warnings.select(
        F.col("rule_order").alias("_o"), F.col("rule").alias("finding"), F.lit(None).cast("string").alias("column_name"),
        F.lit("warning").alias("severity"), F.col("count").cast("double").alias("value"),
    )
    both = head.unionByName(rest)
    return both.select(
        F.row_number().over(Window.orderBy("_o")).cast("int").alias("finding_order"), F.lit("quality").alias("category"),
        "finding", "column_name", "severity", "value",
    )


def distribution_findings(describe: DataFrame, shape: DataFrame) -> DataFrame:
    """One info finding per column whose shape is not approximately symmetric, with mean and median."""
    j = shape.join(describe.select("column_name", "mean", "median"), "column_name")
    return j.where(F.col("shape") != "approximately symmetric").select(
        "ordinal", "column_name", F.lit("distribution").alias("category"), F.lit("info").alias("severity"), "shape",
        F.round("mean", 4).alias("mean"), F.round("median", 4).alias("median"),
    )


def correlation_findings(top: DataFrame, k: int = 5, threshold: float = 0.6) -> DataFrame:
    """One info finding for each of the ``k`` strongest pairs with |r| >= ``threshold``."""
    return top.where((F.col("rank") <= k) & (F.abs("correlation") >= threshold)).select(
        "rank", "column_a", "column_b", "correlation", "strength",
        F.lit("correlation").alias("category"), F.lit("info").alias("severity"),
    )


def outlier_findings(iqr: DataFrame, threshold: float = 3.0) -> DataFrame:
    """One warning per column whose IQR outlier percent exceeds ``threshold``."""
    return iqr.where((F.col("column_name") != "__total__") & (F.col("outlier_pct") > threshold)).select(
        "ordinal", "column_name", F.lit("outliers").alias("category"), F.lit("warning").alias("severity"),
        "outliers", "outlier_pct", "lower_bound", "upper_bound",
    )


def all_findings(quality: DataFrame, distribution: DataFrame, correlation: DataFrame, outliers: DataFrame) -> DataFrame:
    """The four finding tables in order as (finding_order, category, finding, column_name, severity, value)."""
    parts = [
        quality.select(F.lit(0).alias("_src"), F.col("finding_order").alias("_o"), "category", "finding", "column_name",
                       "severity", "value"),
        distribution.select(F.lit(1).alias("_src"), F.col("ordinal").alias("_o"), "category", F.col("shape").alias("finding"),
                            "column_name", "severity", F.col("mean").alias("value")),
        correlation.select(F.lit(2).alias("_src"), F.col("rank").alias("_o"), "category", F.col("strength").alias("finding"),
                           F.concat_ws(",", "column_a", "column_b").alias("column_name"), "severity",
                           F.col("correlation").alias("value")),
        outliers.select(F.lit(3).alias("_src"), F.col("ordinal").alias("_o"), "category", F.lit("iqr_outliers").alias("finding"),
                        "column_name", "severity", F.col("outlier_pct").alias("value")),
    ]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.select(F.row_number().over(Window.orderBy("_src", "_o")).cast("int").alias("finding_order"),
                    "category", "finding", "column_name", "severity", "value")


def recommendations(findings: DataFrame, limit: int = 15) -> DataFrame:
    """One action per finding by category; critical first, then warning, then info, keeping
    finding order within a priority; first ``limit``."""
    action = F.create_map(*[x for k, v in ACTIONS.items() for x in (F.lit(k), F.lit(v))])
    prank = F.create_map(*[x for k, v in SEVERITY_RANK.items() for x in (F.lit(k), F.lit(v))])
    rows = findings.select("finding_order", "category", action[F.col("category")].alias("action"),
                           F.col("severity").alias("priority"), prank[F.col("severity")].alias("_p"))
    order = [F.col("_p").asc(), F.col("finding_order").asc()]
    top = rows.orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "finding_order", "category", "action", "priority")


def scorecard(health: DataFrame, kpis: DataFrame, findings: DataFrame, recs: DataFrame,
              forecast: DataFrame | None = None) -> DataFrame:
    """One-row summary: score, size, first two KPI cards, finding counts by severity, top
    recommendation, and the forecast direction of the first forecast series when given."""
    from tablescope.operators.catalog import one_row

    h = health.select("health_score", "total_rows", "total_columns")
    k = kpis.agg(
        F.max(F.when(F.col("position") == 1, F.col("name"))).alias("kpi_1"),
        F.max(F.when(F.col("position") == 1, F.col("label"))).alias("kpi_1_label"),
        F.max(F.when(F.col("position") == 2, F.col("name"))).alias("kpi_2"),
        F.max(F.when(F.col("position") == 2, F.col("label"))).alias("kpi_2_label"),
    )
    c = findings.agg(*[F.count_if(F.col("severity") == s).cast("int").alias(s) for s in ("critical", "warning", "info")])
    r = recs.agg(F.max(F.when(F.col("rank") == 1, F.col("action"))).alias("top_action"),
                 F.max(F.when(F.col("rank") == 1, F.col("category"))).alias("top_category"))
    frames = [h, k, c, r]
    if forecast is not None:
        frames.append(forecast_direction(forecast))
    out = one_row(*frames)
    if forecast is None:
        out = out.withColumn("forecast_direction", F.lit(None).cast("string"))
    return out.select("health_score", "total_rows", "total_columns", "kpi_1", "kpi_1_label", "kpi_2", "kpi_2_label",
                      F.coalesce("critical", F.lit(0)).alias("critical"), F.coalesce("warning", F.lit(0)).alias("warning"),
                      F.coalesce("info", F.lit(0)).alias("info"), "top_action", "top_category", "forecast_direction")


def forecast_direction(forecast: DataFrame) -> DataFrame:
    """'increase' when the last forecast of the first series with a forecast exceeds its last
    history value, else 'decrease' (one row; null when no series has a forecast)."""
    has = forecast.where("is_forecast").agg(F.min("series_id").alias("_sid"))
    s = forecast.join(F.broadcast(has), forecast["series_id"] == has["_sid"])
    last = s.groupBy().agg(
        F.max_by(F.when(F.col("is_forecast"), F.col("value")), F.when(F.col("is_forecast"), F.col("period"))).alias("_f"),
        F.max_by(F.when(~F.col("is_forecast"), F.col("value")), F.when(~F.col("is_forecast"), F.col("period"))).alias("_h"),
    )
    return last.select(F.when(F.col("_f").isNull(), F.lit(None)).when(F.col("_f") > F.col("_h"), "increase")
                       .otherwise("decrease").alias("forecast_direction"))
