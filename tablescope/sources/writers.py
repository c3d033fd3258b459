"""Writers: CSV export and report datasets partitioned by dataset name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str) -> None:
    """Comma-separated text with one header row; quoted fields double their quotes; nulls empty."""
    (df.write.mode("overwrite")
       .option("header", True).option("quote", '"').option("escape", '"').option("quoteAll", False)
       .option("nullValue", "").option("emptyValue", '""')
       .csv(path))


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV written by :func:`write_csv` back as text columns (line breaks inside quotes allowed)."""
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).option("inferSchema", False).csv(path))


def write_section(df: DataFrame, root: str, section: str, dataset_name: str) -> str:
    """Write one report section under ``root/section``, partitioned by ``dataset_name``.

    Dynamic partition overwrite replaces only this dataset name's partition.
    """
    path = f"{root.rstrip('/')}/{section}"
    (df.withColumn("dataset_name", F.lit(dataset_name))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("dataset_name").parquet(path))
    return path
