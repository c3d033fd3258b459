"""Source jobs that read the stored tables directly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.jobs.common import DEMAND, ORDERS, STAFF, STORES, UPLOADS, table
from tablescope.sources import tables as T
from tablescope.sources import uploads as U


def read_parquet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and stripped column names of four stored tables; empty tables fail."""
    return T.read_parquet_files(spark, {t: T.table_path(data_dir, t) for t in (ORDERS, STAFF, STORES, DEMAND)})


LIST_SOURCE_TABLES_SQL = """
WITH u AS (SELECT upload_id, file_name, sheet_name, lower(regexp_extract(file_name, '(\\.[^./]*)$', 1)) AS ext FROM uploads),
f AS (SELECT *, CASE ext WHEN '.csv' THEN 'csv' WHEN '.tsv' THEN 'tsv' WHEN '.json' THEN 'json' WHEN '.parquet' THEN 'parquet'
  WHEN '.xlsx' THEN 'excel' WHEN '.xls' THEN 'excel' WHEN '.db' THEN 'sqlite' WHEN '.sqlite' THEN 'sqlite'
  WHEN '.sqlite3' THEN 'sqlite' END AS format FROM u)
SELECT upload_id, file_name AS source, format,
  CASE WHEN format = 'excel' AND sheet_name IS NOT NULL THEN sheet_name ELSE regexp_replace(file_name, '\\.[^./]*$', '') END AS name,
  format IS NOT NULL AS supported
FROM f
"""


def list_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each upload offers: its format, and the sheet or table name it stands for."""
    return U.list_source_tables(table(spark, data_dir, UPLOADS))


READ_PARQUET_FILES_SQL = """
SELECT 'shop_orders' AS table_name, count(*) AS n_rows, 20 AS n_columns,
  ['order_id', 'order_date', 'loaded_at', 'customer_id', 'customer_email', 'region', 'store_code', 'product_category',
   'sales_channel', 'unit_price', 'quantity', 'discount_pct', 'revenue', 'list_price', 'customer_satisfaction', 'is_gift',
   'phone', 'comment', 'row_uuid', 'feed'] AS column_names FROM shop_orders
UNION ALL SELECT 'staff', count(*), 14,
  ['employee_id', 'full_name_hash', 'department', 'job_level', 'location', 'hire_date', 'termination_date', 'annual_salary',
   'performance_score', 'is_remote', 'work_email', 'phone_number', 'manager_id', 'skills'] FROM staff
UNION ALL SELECT 'stores', count(*), 11,
  ['store_id', 'store_code', 'city', 'region', 'latitude', 'longitude', 'opened_on', 'closed_on', 'floor_sqft',
   'manager_email', 'is_flagship'] FROM stores
UNION ALL SELECT 'weekly_demand', count(*), 7,
  ['series_id', 'store_id', 'sku', 'period_date', 'units', 'net_sales', 'reported_at'] FROM weekly_demand
"""
