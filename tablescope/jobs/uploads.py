"""Jobs over the uploads table: read every file of a kind, or analyse all files in one run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.jobs.common import UPLOADS, table
from tablescope.operators.many_tables import analyze_tables
from tablescope.session import output_path
from tablescope.sources.bodies import read_delimited_uploads, read_uploads
from tablescope.sources.delimited import Delimited


def _report_rejects(spark: SparkSession, data_dir: str, name: str, found: Delimited) -> DataFrame:
    """Write which files gave no rows, and why; return the cells of the others."""
    rejects = found.files.filter("status <> 'loaded'").select(F.col("file").alias("upload_id"), "status", "error")
    rejects.write.mode("overwrite").parquet(output_path(spark, f"{name}_rejects", os.path.basename(data_dir.rstrip("/"))))
    return found.cells


def _read(spark: SparkSession, data_dir: str, name: str, extension: str) -> DataFrame:
    cells = _report_rejects(spark, data_dir, name, read_delimited_uploads(table(spark, data_dir, UPLOADS), extension))
    return cells.select(F.col("file").alias("upload_id"), "row_number", "ordinal", "column_name", "column_type", "value")


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the comma-separated uploads, with its column's name and type."""
    return _read(spark, data_dir, "csv", ".csv")


def read_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of the tab-separated uploads, with its column's name and type."""
    return _read(spark, data_dir, "tsv", ".tsv")


def analyze_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types, gaps, distinct values, and for measures statistics and outliers, of every column of every uploaded file."""
    cells = _report_rejects(spark, data_dir, "analysis", read_uploads(table(spark, data_dir, UPLOADS)))
    return analyze_tables(cells).select(
        F.col("file").alias("upload_id"), "ordinal", "column_name", "column_type", "semantic_type", "missing", "distinct_count", "mean", "median", "outliers"
    )
