"""Anomaly jobs over the order export: isolation-forest scores and the top anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.functions.columns import numeric_columns
from tablescope.jobs.common import orders
from tablescope.operators import anomaly as AN


def isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Isolation-forest score and flag of every distinct order row."""
    df = orders(spark, data_dir)
    return AN.isolation_forest(df, numeric_columns(df), "row_uuid")


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most anomalous flagged order rows with their original values."""
    df = orders(spark, data_dir)
    measures = numeric_columns(df)
    scores = AN.isolation_forest(df, measures, "row_uuid")
    return AN.top_anomalies(scores, df, measures, "row_uuid", 20)
