"""Running data-quality figures over everything received so far.

One streaming query reads the feed. Each micro-batch carries the raw rows and, from the
same source, the rows that are new distinct rows (``dropDuplicates`` over all columns,
whose seen-row state lives in Spark's state store, so a copy arriving batches after its
twin is still caught). ``foreachBatch`` writes one figures row per batch id, replacing
that batch's row on a replay, so a restart from the checkpoint neither loses nor
double-counts rows. The current figures are an aggregate over the batch rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import nan_to_null, q


def _batch_figures(batch: DataFrame, names: list[str], batch_id: int) -> DataFrame:
    nulls = sum((F.when(q(c).isNull(), 1).otherwise(0) for c in names), F.lit(0))
    comparable = [c for c in names if not isinstance(batch.schema[c].dataType, T.MapType)]
    return batch.agg(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.count_if(F.col("_kind") == "all").alias("rows"),
        F.count_if(F.col("_kind") == "new").alias("new_distinct"),
        F.sum(F.when(F.col("_kind") == "all", nulls)).cast("long").alias("missing"),
        *[F.min(F.when(F.col("_kind") == "all", q(c).cast("string"))).alias(f"lo{i}") for i, c in enumerate(comparable)],
        *[F.max(F.when(F.col("_kind") == "all", q(c).cast("string"))).alias(f"hi{i}") for i, c in enumerate(comparable)],
    )


def current_figures(figures: DataFrame, n_columns: int, n_comparable: int) -> DataFrame:
    """The health figures over every batch written so far (one row)."""
    agg = figures.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("new_distinct"), F.lit(0)).cast("long").alias("_distinct"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("long").alias("total_missing_cells"),
        *[F.min(f"lo{i}").alias(f"lo{i}") for i in range(n_comparable)],
        *[F.max(f"hi{i}").alias(f"hi{i}") for i in range(n_comparable)],
    )
    consts = sum((F.when(F.col(f"lo{i}").eqNullSafe(F.col(f"hi{i}")), 1).otherwise(0) for i in range(n_comparable)), F.lit(0))
    out = agg.select(
        "total_rows", F.lit(n_columns).cast("int").alias("total_columns"), "total_missing_cells",
        F.coalesce(F.round(F.try_divide(F.col("total_missing_cells") * 100.0, F.col("total_rows") * n_columns), 2), F.lit(0.0)).alias("missing_pct"),
        (F.col("total_rows") - F.col("_distinct")).alias("duplicate_rows"),
        consts.cast("int").alias("constant_columns"),
    ).withColumn("duplicate_pct", F.coalesce(F.round(F.try_divide(F.col("duplicate_rows") * 100.0, F.col("total_rows")), 2), F.lit(0.0)))
    penalty = (F.least(F.col("missing_pct") * 0.8, F.lit(40.0)) + F.least(F.col("duplicate_pct"), F.lit(20.0))
               + F.least(F.col("constant_columns") * 20.0 / n_columns, F.lit(15.0)))
    return out.withColumn("health_score", F.round(F.greatest(F.lit(100.0) - penalty, F.lit(0.0)), 1)).select(
        "total_rows", "total_columns", "total_missing_cells", "missing_pct", "duplicate_rows", "duplicate_pct",
        "constant_columns", "health_score")


def run_quality_monitor(
    spark: SparkSession,
    source_dir: str,
    schema: T.StructType,
    checkpoint_dir: str,
    output_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> DataFrame:
    """Run (or resume) the monitor over the Parquet files of ``source_dir`` and return the current figures.

    Per-batch figures go to ``output_dir/batches`` (partitioned by batch id); the current
    figures are rewritten to ``output_dir/current`` after each batch.
    """
    names = [f.name for f in schema.fields]
    comparable = [c for c in names if not isinstance(schema[c].dataType, T.MapType)]
    stream = nan_to_null(spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    tagged = stream.withColumn("_kind", F.lit("all")).unionByName(stream.dropDuplicates().withColumn("_kind", F.lit("new")))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        fig = _batch_figures(batch, names, batch_id)
        (fig.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(f"{output_dir}/batches"))
        cur = current_figures(spark.read.parquet(f"{output_dir}/batches"), len(names), len(comparable))
        cur.write.mode("overwrite").parquet(f"{output_dir}/current")

    writer = tagged.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_dir)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return spark.read.parquet(f"{output_dir}/current")
