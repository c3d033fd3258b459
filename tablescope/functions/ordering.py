"""Positions 1..N over a whole table in a stated order, without one task holding all rows.

Rows are range-partitioned on the order (and written to the checkpoint folder, so the
ranges do not move if a task is re-run); each range numbers its own rows and a small
table of per-range counts supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.staging import stage


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1-based position in ``order`` (ties broken arbitrarily but consistently)."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = stage(df.repartitionByRange(n_parts, *order).withColumn("_part", F.spark_partition_id()), "positions")
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    ).drop("_n")
    # One offset row per range partition.
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("long")).drop("_part", "_local", "_off")


def running_sum(df: DataFrame, keys: list[str], order: list[Column], value: str, name: str = "running",
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = the inclusive running sum of ``value`` within each key group, in ``order``.

    Rows are range-partitioned on (keys, order) and written to the checkpoint folder; each range
    sums its own rows and a small table of per-range, per-group totals supplies the offsets, so a
    group spanning many ranges is never gathered into one task.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys]
    ranged = stage(df.repartitionByRange(n_parts, *key_cols, *order).withColumn("_part", F.spark_partition_id()), "running")
    w_local = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local", F.sum(value).over(w_local))
    totals = ranged.groupBy("_part", *keys).agg(F.sum(value).alias("_tot"))
    w_off = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.withColumn("_off", F.sum("_tot").over(w_off) - F.col("_tot")).drop("_tot")
    out = local.join(offsets, ["_part", *keys])
    return out.withColumn(name, F.col("_off") + F.col("_local")).drop("_part", "_local", "_off")
