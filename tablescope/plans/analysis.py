"""Full automatic analysis of one table, written as named datasets.

Types and quality come from the raw rows; the rows are then cleaned and the cleaned table
is written to the output folder and read back, so every later section reads the written
copy instead of recomputing the cleaning. Figures that several sections show are computed
once. Each section is written as its own dataset, partitioned by dataset name (rewriting a
name replaces only its partition), and the report index is written last, marking the
report complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import is_numeric
from tablescope.functions.staging import stage
from tablescope.operators import anomaly as AN
from tablescope.operators import charts as CH
from tablescope.operators import cleaning as CL
from tablescope.operators import correlation as CR
from tablescope.operators import findings as FI
from tablescope.operators import kpi as K
from tablescope.operators import outliers as OU
from tablescope.operators import profile as PR
from tablescope.operators import quality as QL
from tablescope.operators.catalog import collect_types, measure_columns, typed_catalog
from tablescope.operators.schema import infer_semantic_types
from tablescope.sources.writers import write_section

SECTIONS = ("schema", "quality", "quality_warnings", "cleaning_audit", "profiles", "statistics", "correlations",
            "outliers", "anomalies", "kpis", "charts", "insights", "recommendations", "scorecard")
REPORT_SECTIONS = ("quality", "kpis", "insights", "recommendations", "correlations", "profiles")


@dataclass
class Analysis:
    sections: dict[str, DataFrame]
    cleaned: DataFrame


def build_analysis(df: DataFrame, order_by: Sequence[str], id_col: str, cleaned_path: str,
                   clean_data: bool = True, date_col: str | None = None) -> Analysis:
    """Every section of the analysis as a DataFrame (the cleaned table is written to ``cleaned_path``)."""
    spark = df.sparkSession
    # Sections and findings share these small tables, so each is written once instead of computed for every section.
    once = partial(stage, label="analysis", sampled=False)
    raw_cat = once(typed_catalog(df))
    types = collect_types(raw_cat)
    figures = once(QL.quality_figures(df))
    sections: dict[str, DataFrame] = {
        "schema": infer_semantic_types(df, raw_cat),
        "quality": QL.health_score(df, figures),
        "quality_warnings": QL.quality_warnings(df, figures),
    }
    if clean_data:
        result = CL.clean(df, types)
        result.cleaned.write.mode("overwrite").parquet(cleaned_path)
        sections["cleaning_audit"] = result.audit
    else:
        df.write.mode("overwrite").parquet(cleaned_path)
        sections["cleaning_audit"] = spark.createDataFrame(
            [], "step_order int, step string, column_name string, action string, affected bigint, fill_value string")
    cleaned = spark.read.parquet(cleaned_path)
    measures = [c for c in measure_columns(df, types) if c in cleaned.columns and is_numeric(cleaned.schema[c].dataType)]
    dates = [c for c in df.columns if types.get(c) == "datetime"]
    growth_col = date_col or (dates[0] if dates else None)

    clean_cat = once(typed_catalog(cleaned).drop("semantic_type").join(
        raw_cat.select("column_name", "semantic_type"), "column_name"))
    sections["profiles"] = PR.profile_columns(clean_cat)
    describe = once(PR.describe_numeric(cleaned, measures))
    shape = once(PR.distribution_shape(cleaned, measures))
    sections["statistics"] = describe
    top = once(CR.top_correlations(CR.correlation_matrix(cleaned, measures)))
    sections["correlations"] = top
    iqr = once(OU.iqr_outliers(cleaned, measures))
    sections["outliers"] = iqr
    scores = AN.isolation_forest(cleaned, measures, id_col)
    sections["anomalies"] = AN.top_anomalies(scores, cleaned, measures, id_col, 20)
    growth = K.kpi_growth(cleaned, measures, growth_col, order_by) if growth_col else None
    kpis = once(K.kpi_summary(cleaned, measures, growth))
    sections["kpis"] = kpis
    distinct = {r["column_name"]: r["distinct"] for r in clean_cat.select("column_name", "distinct").collect()}
    specs = CH.recommend_charts(types, distinct, df.columns)
    sections["charts"] = spark.createDataFrame(specs, "position int, chart_type string, x string, y string, size string")
    quality_f = FI.quality_findings(sections["quality"], sections["quality_warnings"])
    findings = FI.all_findings(quality_f, FI.distribution_findings(describe, shape), FI.correlation_findings(top),
                               FI.outlier_findings(iqr))
    sections["insights"] = findings
    recs = FI.recommendations(findings)
    sections["recommendations"] = recs
    sections["scorecard"] = FI.scorecard(sections["quality"], kpis, findings, recs)
    return Analysis(sections, cleaned)


def write_analysis(analysis: Analysis, root: str, dataset_name: str, sections: Sequence[str] = SECTIONS) -> DataFrame:
    """Write each section under ``root/<section>`` partitioned by dataset name, then the report index.

    Returns (dataset_name, section, n_rows) read back from the written datasets.
    """
    spark = analysis.cleaned.sparkSession
    rows = []
    for name in sections:
        path = write_section(analysis.sections[name], root, name, dataset_name)
        back = spark.read.parquet(path).where(F.col("dataset_name") == dataset_name)
        rows.append((dataset_name, name, back.count()))
    index = spark.createDataFrame(rows, "dataset_name string, section string, n_rows bigint")
    write_section(index.drop("dataset_name"), root, "_report", dataset_name)
    return spark.read.parquet(f"{root.rstrip('/')}/_report").where(F.col("dataset_name") == dataset_name).select(
        "dataset_name", "section", "n_rows")
