"""Shared settings of the jobs: table names, the row order of the order export, measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.sources.tables import load

ORDERS = "shop_orders"
STAFF = "staff"
STORES = "stores"
DEMAND = "weekly_demand"
UPLOADS = "uploads"
INTENTS = "intents"

# Row order of the order export: arrival time, then the record id (identical rows tie).
ORDER_ROW_ORDER = ("loaded_at", "row_uuid")


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, ORDERS)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load(spark, data_dir, name)
