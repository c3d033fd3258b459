"""Materialize an intermediate result as a written table in the shared checkpoint folder.

The input is written as Parquet and read back. The returned DataFrame
depends only on the written files: its lineage is cut, and partition-dependent columns
(such as a range partition id) stay fixed if a later task is retried or an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tablescope.session import output_path


def stage(df: DataFrame, label: str = "stage", sampled: bool = True) -> DataFrame:
    """``df`` as a written table.

    ``sampled`` says that the plan range-partitions rows by a costly expression: it is then
    persisted while it is written, because sampling the ranges would run it a second time.
    """
    spark = df.sparkSession
    path = output_path(spark, "staged", f"{label}-{uuid.uuid4().hex}")
    if not sampled:
        df.write.parquet(path)
        return spark.read.parquet(path)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cached.write.mode("overwrite").parquet(path)
    finally:
        cached.unpersist()
    return spark.read.parquet(path)
