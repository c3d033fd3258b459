"""Per-day order counts and revenue totals kept current as order rows arrive.

A stateful aggregation keyed by order day, with no watermark: the state is one row per
calendar day (bounded by the calendar, not the data), so rows arriving any number of
days late still update their day. Each micro-batch rewrites the complete per-day table;
the streaming checkpoint makes a restart resume without losing or re-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import nan_to_null, q
from tablescope.functions.dates import as_timestamp


def daily_totals(rows: DataFrame, date_col: str, value_col: str) -> DataFrame:
    """(order_day, orders, revenue_total, revenue_count) over rows whose date parses."""
    day = F.to_date(as_timestamp(q(date_col), rows.schema[date_col].dataType))
    v = q(value_col).cast("double")
    return rows.where(day.isNotNull()).groupBy(day.alias("order_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.round(F.sum(v), 2).alias("revenue_total"), F.count(v).alias("revenue_count"))


def run_daily_revenue(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    checkpoint_dir: str,
    output_dir: str,
    date_col: str = "order_date",
    value_col: str = "revenue",
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> DataFrame:
    """Run (or resume) the per-day aggregation over ``source_dir`` and return the per-day table."""
    stream = nan_to_null(spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    totals = daily_totals(stream, date_col, value_col)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_dir)

    writer = totals.writeStream.outputMode("complete").foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return spark.read.parquet(output_dir)
