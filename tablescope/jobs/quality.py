"""Data-quality jobs over the business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.jobs.common import ORDERS, STAFF, STORES, UPLOADS, orders, table
from tablescope.operators import quality as QL
from tablescope.sources.tables import union_tables

_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END"

MISSING_VALUES_SQL = """
WITH t AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE order_id IS NULL) AS m0, count(*) FILTER (WHERE order_date IS NULL) AS m1,
  count(*) FILTER (WHERE loaded_at IS NULL) AS m2, count(*) FILTER (WHERE customer_id IS NULL) AS m3,
  count(*) FILTER (WHERE customer_email IS NULL) AS m4, count(*) FILTER (WHERE region IS NULL) AS m5,
  count(*) FILTER (WHERE store_code IS NULL) AS m6, count(*) FILTER (WHERE product_category IS NULL) AS m7,
  count(*) FILTER (WHERE sales_channel IS NULL) AS m8, count(*) FILTER (WHERE unit_price IS NULL OR isnan(unit_price)) AS m9,
  count(*) FILTER (WHERE quantity IS NULL) AS m10, count(*) FILTER (WHERE discount_pct IS NULL) AS m11,
  count(*) FILTER (WHERE revenue IS NULL OR isnan(revenue)) AS m12, count(*) FILTER (WHERE list_price IS NULL) AS m13,
  count(*) FILTER (WHERE customer_satisfaction IS NULL OR isnan(customer_satisfaction)) AS m14,
  count(*) FILTER (WHERE is_gift IS NULL) AS m15, count(*) FILTER (WHERE phone IS NULL) AS m16,
  count(*) FILTER (WHERE comment IS NULL) AS m17, count(*) FILTER (WHERE row_uuid IS NULL) AS m18,
  count(*) FILTER (WHERE feed IS NULL) AS m19 FROM shop_orders),
l AS (
  SELECT * FROM (VALUES ('order_id',0),('order_date',1),('loaded_at',2),('customer_id',3),('customer_email',4),('region',5),
    ('store_code',6),('product_category',7),('sales_channel',8),('unit_price',9),('quantity',10),('discount_pct',11),
    ('revenue',12),('list_price',13),('customer_satisfaction',14),('is_gift',15),('phone',16),('comment',17),
    ('row_uuid',18),('feed',19)) v(column_name, i)),
m AS (SELECT l.column_name, CAST([m0,m1,m2,m3,m4,m5,m6,m7,m8,m9,m10,m11,m12,m13,m14,m15,m16,m17,m18,m19][l.i + 1] AS BIGINT) AS missing, n FROM l, t)
SELECT column_name, missing, round(100.0 * missing / n, 2) AS missing_pct FROM m
UNION ALL SELECT '__total__', CAST(sum(missing) AS BIGINT), round(100.0 * sum(missing) / (max(n) * 20), 2) FROM m
"""


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells per order-export column, then the total."""
    return QL.missing_values(orders(spark, data_dir)).select("column_name", "missing", "missing_pct")


DUPLICATE_ROWS_SQL = """
WITH d AS (SELECT count(*) AS c FROM shop_orders GROUP BY ALL_COLUMNS_PLACEHOLDER)
SELECT CAST(sum(c) AS BIGINT) AS total_rows, CAST(sum(c) - count(*) AS BIGINT) AS duplicate_rows,
  round(100.0 * (sum(c) - count(*)) / sum(c), 2) AS duplicate_pct FROM d
""".replace("ALL_COLUMNS_PLACEHOLDER", "order_id, order_date, loaded_at, customer_id, customer_email, region, store_code, "
            "product_category, sales_channel, " + _NAN.format(c="unit_price") + ", quantity, discount_pct, "
            + _NAN.format(c="revenue") + ", list_price, " + _NAN.format(c="customer_satisfaction")
            + ", is_gift, phone, comment, row_uuid, feed")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the order export that repeat an earlier identical row."""
    return QL.duplicate_rows(orders(spark, data_dir))


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant columns (at most one distinct non-null value) of three tables."""
    frames = []
    for t in (ORDERS, STAFF, STORES):
        out = QL.constant_columns(table(spark, data_dir, t))
        frames.append(out.select(F.lit(t).alias("table_name"), "column_name", "value"))
    return union_tables(frames)


def high_cardinality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns with nearly one distinct value per row, in three tables."""
    frames = []
    for t in (ORDERS, STAFF, UPLOADS):
        out = QL.high_cardinality_columns(table(spark, data_dir, t))
        frames.append(out.select(F.lit(t).alias("table_name"), "column_name", "distinct_values", "distinct_ratio"))
    return union_tables(frames)


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one-row quality summary of the order export with its health score."""
    return QL.health_score(orders(spark, data_dir))


def quality_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed-order quality warnings of the order export."""
    return QL.quality_warnings(orders(spark, data_dir))


def store_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health score of the order rows of each store code, worst first."""
    out = QL.grouped_health(orders(spark, data_dir), "store_code")
    return out.select("rank", "store_code", "total_rows", "missing_pct", "duplicate_pct", "constant_columns", "health_score")


_ORDER_COLUMNS = ("order_id", "order_date", "loaded_at", "customer_id", "customer_email", "region", "store_code",
                  "product_category", "sales_channel", "unit_price", "quantity", "discount_pct", "revenue", "list_price",
                  "customer_satisfaction", "is_gift", "phone", "comment", "row_uuid", "feed")
_DOUBLES = ("unit_price", "revenue", "customer_satisfaction")
_STRINGS = ("order_id", "order_date", "customer_id", "customer_email", "region", "store_code", "product_category",
            "sales_channel", "list_price", "is_gift", "phone", "comment", "row_uuid", "feed")


def _health_sql(with_high_cardinality: bool) -> str:
    cols = ", ".join(_NAN.format(c=c) + f" AS {c}" if c in _DOUBLES else c for c in _ORDER_COLUMNS)
    nulls = " + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in _ORDER_COLUMNS)
    consts = " + ".join(f"CASE WHEN count(DISTINCT {c}) <= 1 THEN 1 ELSE 0 END" for c in _ORDER_COLUMNS)
    hc = " + ".join(f"CASE WHEN count(*) > 20 AND count(DISTINCT {c}) > 0.9 * count(*) THEN 1 ELSE 0 END" for c in _STRINGS)
    high = f", CAST({hc} AS INTEGER) AS high_cardinality_columns" if with_high_cardinality else ""
    high_out = ", high_cardinality_columns" if with_high_cardinality else ""
    return f"""
WITH t AS (SELECT {cols} FROM shop_orders),
d AS (SELECT count(*) AS c FROM t GROUP BY ALL_COLS),
f AS (SELECT CAST(count(*) AS BIGINT) AS total_rows, 20 AS total_columns, CAST(sum({nulls}) AS BIGINT) AS total_missing_cells,
        CAST({consts} AS INTEGER) AS constant_columns{high} FROM t),
g AS (SELECT f.*, round(100.0 * total_missing_cells / (total_rows * 20), 2) AS missing_pct,
        CAST(total_rows - (SELECT count(*) FROM d) AS BIGINT) AS duplicate_rows FROM f),
h AS (SELECT *, round(100.0 * duplicate_rows / total_rows, 2) AS duplicate_pct FROM g)
SELECT total_rows, total_columns, total_missing_cells, missing_pct, duplicate_rows, duplicate_pct, constant_columns{high_out},
  round(greatest(100 - least(0.8 * missing_pct, 40) - least(duplicate_pct, 20) - least(20.0 * constant_columns / total_columns, 15), 0), 1)
    AS health_score
FROM h
""".replace("ALL_COLS", ", ".join(_ORDER_COLUMNS))


HEALTH_SCORE_SQL = _health_sql(True)
QUALITY_MONITOR_SQL = _health_sql(False)


_STAFF_COLUMNS = ("employee_id", "full_name_hash", "department", "job_level", "location", "hire_date", "termination_date",
                  "annual_salary", "performance_score", "is_remote", "work_email", "phone_number", "manager_id", "skills")
_STORE_COLUMNS = ("store_id", "store_code", "city", "region", "latitude", "longitude", "opened_on", "closed_on", "floor_sqft",
                  "manager_email", "is_flagship")
_UPLOAD_STRINGS = ("file_name", "uploader_email", "sheet_name", "body")
_STAFF_STRINGS = ("employee_id", "full_name_hash", "department", "job_level", "location", "work_email", "phone_number", "manager_id")


def _value(c: str, table_name: str) -> str:
    if table_name == "shop_orders" and c in _DOUBLES:
        return _NAN.format(c=c)
    if table_name == "staff" and c in ("annual_salary", "performance_score"):
        return _NAN.format(c=c)
    if table_name == "stores" and c in ("latitude", "longitude"):
        return _NAN.format(c=c)
    return c


def _constant_sql() -> str:
    parts = []
    for t, cols in (("shop_orders", _ORDER_COLUMNS), ("staff", _STAFF_COLUMNS), ("stores", _STORE_COLUMNS)):
        for c in cols:
            v = _value(c, t)
            text = f"CAST(min({v}) AS VARCHAR)" if c not in ("hire_date", "termination_date", "loaded_at") else \
                f"strftime(min({v}), '%Y-%m-%dT%H:%M:%S')"
            if c == "skills":
                text = "CAST(to_json(min(skills)) AS VARCHAR)"
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT {v}) AS d, {text} AS value FROM {t}")
    return "SELECT table_name, column_name, value FROM (" + " UNION ALL ".join(parts) + ") WHERE d <= 1"


CONSTANT_COLUMNS_SQL = _constant_sql()


def _high_card_sql() -> str:
    parts = []
    for t, cols in (("shop_orders", _STRINGS), ("staff", _STAFF_STRINGS), ("uploads", _UPLOAD_STRINGS)):
        for c in cols:
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values, "
                         f"count(*) AS n FROM {t}")
    return ("SELECT table_name, column_name, distinct_values, round(distinct_values / n, 4) AS distinct_ratio FROM ("
            + " UNION ALL ".join(parts) + ") WHERE n > 20 AND distinct_values > 0.9 * n")


HIGH_CARDINALITY_COLUMNS_SQL = _high_card_sql()


def _key_uniqueness_sql() -> str:
    demand = ("series_id", "store_id", "sku", "period_date", "units", "net_sales", "reported_at")
    hints = ("id", "key", "uuid", "guid", "code", "number", "no", "invoice", "order", "transaction", "customer",
             "employee", "product")
    parts = []
    for t, cols in (("staff", _STAFF_COLUMNS), ("shop_orders", _ORDER_COLUMNS), ("weekly_demand", demand)):
        for c in cols:
            v = _value(c, t) if not (t == "weekly_demand" and c == "net_sales") else _NAN.format(c=c)
            key_like = any(h in c.lower() for h in hints)
            parts.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, {str(key_like).lower()} AS key_like, "
                         f"count(*) - (count(DISTINCT {v}) + CASE WHEN count(*) > count({v}) THEN 1 ELSE 0 END) AS duplicates FROM {t}")
    return ("SELECT table_name, column_name, CASE WHEN duplicates = 0 THEN 'unique' ELSE 'duplicated_key' END AS kind, "
            "CAST(duplicates AS BIGINT) AS duplicates FROM (" + " UNION ALL ".join(parts)
            + ") WHERE duplicates = 0 OR (key_like AND duplicates > 0)")


KEY_UNIQUENESS_SQL = _key_uniqueness_sql()


def _store_scorecard_sql() -> str:
    cols = ", ".join(_NAN.format(c=c) + f" AS {c}" if c in _DOUBLES else c for c in _ORDER_COLUMNS)
    nulls = " + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in _ORDER_COLUMNS)
    consts = " + ".join(f"CASE WHEN count(DISTINCT {c}) <= 1 THEN 1 ELSE 0 END" for c in _ORDER_COLUMNS)
    return f"""
WITH t AS (SELECT {cols} FROM shop_orders),
d AS (SELECT store_code, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM t) GROUP BY store_code),
g AS (SELECT store_code, count(*) AS total_rows, sum({nulls}) AS missing, {consts} AS constant_columns FROM t GROUP BY store_code),
h AS (SELECT g.store_code, CAST(g.total_rows AS BIGINT) AS total_rows,
        round(100.0 * g.missing / (g.total_rows * 20), 2) AS missing_pct,
        round(100.0 * (g.total_rows - d.distinct_rows) / g.total_rows, 2) AS duplicate_pct,
        CAST(g.constant_columns AS INTEGER) AS constant_columns
      FROM g JOIN d ON g.store_code IS NOT DISTINCT FROM d.store_code),
s AS (SELECT *, round(greatest(100 - least(0.8 * missing_pct, 40) - least(duplicate_pct, 20) - least(20.0 * constant_columns / 20, 15), 0), 1)
        AS health_score FROM h)
SELECT CAST(row_number() OVER (ORDER BY health_score, store_code NULLS FIRST) AS INTEGER) AS rank, store_code, total_rows,
  missing_pct, duplicate_pct, constant_columns, health_score FROM s
"""


STORE_QUALITY_SCORECARD_SQL = _store_scorecard_sql()
