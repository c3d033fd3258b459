"""The full analysis of the order export and its written report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.jobs.common import ORDER_ROW_ORDER, ORDERS, orders
from tablescope.plans.analysis import REPORT_SECTIONS, SECTIONS, build_analysis, write_analysis
from tablescope.session import output_path


def analyze_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full automatic analysis of the order export, written as named datasets; one row per section."""
    analysis = build_analysis(orders(spark, data_dir), ORDER_ROW_ORDER, "row_uuid",
                              output_path(spark, "analysis", ORDERS, "cleaned"), date_col="order_date")
    out = write_analysis(analysis, output_path(spark, "analysis", "sections"), ORDERS, SECTIONS)
    return out.select("section", "n_rows")


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six report sections of the order-export analysis, written per dataset name and read back."""
    analysis = build_analysis(orders(spark, data_dir), ORDER_ROW_ORDER, "row_uuid",
                              output_path(spark, "report", ORDERS, "cleaned"), date_col="order_date")
    return write_analysis(analysis, output_path(spark, "report", "sections"), ORDERS, REPORT_SECTIONS)
