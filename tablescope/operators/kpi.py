"""KPI cards: totals and averages of the leading measures, the row count, display labels,
and first-half / second-half growth along a date column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import q
from tablescope.functions.dates import as_timestamp
from tablescope.functions.ordering import global_positions


def kpi_growth(df: DataFrame, measures: Sequence[str], date_col: str, order_by: Sequence[str]) -> DataFrame:
    """Growth of each measure between the first and second half of its dated rows.

    Rows with both the measure and the date are sorted by date (ties by ``order_by``); the
    first n div 2 form the first half. Sums per day and a running count over days find the
    boundary day; only that day's rows are numbered (range-partitioned, never in one task).
    growth = 100 x (second - first) / |first| (2 dp), null when n < 4 or first = 0.
    """
    t = as_timestamp(q(date_col), df.schema[date_col].dataType)
    keys = [q(c) for c in order_by]
    # No filter on the parsed date here: a pushed-down filter would parse every value a second time.
    # Rows whose date does not parse fall into the null day, which is dropped after aggregating.
    dated = df.select(t.alias("_t"), *keys, *[q(m).cast("double").alias(f"_m{i}") for i, m in enumerate(measures)]) \
        .withColumn("_day", F.to_date("_t"))
    # Pass 1: per day, one count and one sum per measure (no row expansion). The per-day table is
    # bounded by the calendar, so it is cached and unpivoted to one row per measure and day.
    per_day = dated.groupBy("_day").agg(*[
        agg for i in range(len(measures))
        for agg in (F.count(f"_m{i}").alias(f"_n{i}"), F.sum(f"_m{i}").alias(f"_s{i}"))
    ])
    days = per_day.select("_day", F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(m).alias("column_name"), F.col(f"_n{i}").alias("_n"), F.col(f"_s{i}").alias("_s"))
        for i, m in enumerate(measures)
    ])).alias("d")).select("d.ordinal", "d.column_name", "_day", "d._n", "d._s").where(
        (F.col("_n") > 0) & F.col("_day").isNotNull()).cache()
    w_all = Window.partitionBy("column_name")
    w_cum = w_all.orderBy("_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = days.withColumn("_cum", F.sum("_n").over(w_cum)).withColumn("_k", F.floor(F.sum("_n").over(w_all) / 2))
    # Per measure: the boundary day holds row k (1-based); rows of earlier days are in the first half.
    boundary = cum.where((F.col("_cum") - F.col("_n") < F.col("_k")) & (F.col("_cum") >= F.col("_k"))).select(
        "column_name", F.col("_day").alias("_bday"), (F.col("_k") - (F.col("_cum") - F.col("_n"))).alias("_take")).cache()
    totals = days.join(F.broadcast(boundary), "column_name", "left").groupBy("ordinal", "column_name").agg(
        F.sum("_n").alias("n_rows"), F.sum("_s").alias("_all"),
        F.sum(F.when(F.col("_day") < F.col("_bday"), F.col("_s"))).alias("_before"),
    )
    # Pass 2: only the rows of the boundary days, one row per measure value, numbered in order
    # (range-partitioned, never in one task).
    bdays = boundary.select(F.col("_bday").alias("_day")).distinct()
    rows = dated.join(F.broadcast(bdays), "_day").select("_t", "_day", *[F.col(c) for c in order_by], F.explode(F.array(*[
        F.struct(F.lit(m).alias("column_name"), F.col(f"_m{i}").alias("v")) for i, m in enumerate(measures)
    ])).alias("s")).select("_t", "_day", *[F.col(c) for c in order_by], "s.column_name", "s.v").where(F.col("v").isNotNull())
    b = boundary.withColumnRenamed("column_name", "_bcol")
    on_day = rows.join(F.broadcast(b), (F.col("column_name") == F.col("_bcol")) & (F.col("_day") == F.col("_bday"))).drop("_bcol")
    order = [F.col("column_name"), *[F.col(c) for c in order_by]]
    numbered = global_positions(on_day, order, "_pos")
    first_pos = numbered.groupBy("column_name").agg(F.min("_pos").alias("_p0"))
    part = numbered.join(F.broadcast(first_pos), "column_name").where(
        F.col("_pos") - F.col("_p0") + 1 <= F.col("_take")).groupBy("column_name").agg(F.sum("v").alias("_part"))
    out = totals.join(part, "column_name", "left")
    first = F.coalesce(F.col("_before"), F.lit(0.0)) + F.coalesce(F.col("_part"), F.lit(0.0))
    second = F.col("_all") - first
    growth = F.when((F.col("n_rows") >= 4) & (first != 0), F.round((second - first) * 100.0 / F.abs(first), 2))
    res = out.select("ordinal", "column_name", F.col("n_rows").cast("long").alias("n_rows"),
                     first.alias("first_half_sum"), second.alias("second_half_sum"), growth.alias("growth"))
    return res.withColumn("trend", F.when(F.col("growth") > 1, "up").when(F.col("growth") < -1, "down")
                          .when(F.col("growth").isNotNull(), "flat"))


def kpi_label(v) -> F.Column:
    """Display value: B, M or K suffix at 1e9, 1e6, 1e3 of |v| with 2 dp, else 2 dp with separators."""
    a = F.abs(v)
    return (
        F.when(v.isNull(), F.lit(None))
        .when(a >= 1e9, F.format_string("%.2fB", v / 1e9))
        .when(a >= 1e6, F.format_string("%.2fM", v / 1e6))
        .when(a >= 1e3, F.format_string("%.2fK", v / 1e3))
        .otherwise(F.format_number(v, 2))
    )


def kpi_summary(df: DataFrame, measures: Sequence[str], growth: DataFrame | None = None, max_kpis: int = 6) -> DataFrame:
    """Total and average cards of the measures (all-null ones skipped), the first ``max_kpis``
    kept, then always the record count. Total cards carry the growth trend and delta."""
    sums = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.sum(q(m).cast("double")).alias(f"s{i}") for i, m in enumerate(measures)],
        *[F.avg(q(m).cast("double")).alias(f"a{i}") for i, m in enumerate(measures)],
        *[F.count(q(m)).alias(f"n{i}") for i, m in enumerate(measures)],
    )
    cards = []
    for i, m in enumerate(measures):
        cards.append(F.struct(F.lit(2 * i).alias("k"), F.lit(f"Total {m}").alias("name"), F.lit(m).alias("column_name"),
                              F.lit("sum").alias("aggregation"), F.round(F.col(f"s{i}"), 2).alias("value"),
                              (F.col(f"n{i}") > 0).alias("keep")))
        cards.append(F.struct(F.lit(2 * i + 1).alias("k"), F.lit(f"Average {m}").alias("name"), F.lit(m).alias("column_name"),
                              F.lit("mean").alias("aggregation"), F.round(F.col(f"a{i}"), 2).alias("value"),
                              (F.col(f"n{i}") > 0).alias("keep")))
    kept = F.slice(F.filter(F.array(*cards), lambda c: c["keep"]), 1, max_kpis)
    records = F.struct(F.lit(10_000).alias("k"), F.lit("Total Records").alias("name"), F.lit(None).cast("string").alias("column_name"),
                       F.lit("count").alias("aggregation"), F.col("_rows").cast("double").alias("value"), F.lit(True).alias("keep"))
    all_cards = F.concat(kept, F.array(records))
    out = sums.select(F.posexplode(all_cards).alias("pos", "c")).select((F.col("pos") + 1).cast("int").alias("position"), "c.*")
    label = F.when(F.col("name") == "Total Records", F.format_number(F.col("value").cast("long"), 0)).otherwise(kpi_label(F.col("value")))
    out = out.withColumn("label", label)
    if growth is not None:
        g = growth.select(F.col("column_name").alias("_gc"), F.col("trend").alias("_trend"), F.col("growth").alias("_delta"))
        out = out.join(F.broadcast(g), (out["column_name"] == g["_gc"]) & (out["aggregation"] == "sum"), "left")
        out = out.select("position", "name", "column_name", "aggregation", "value", "label",
                         F.col("_trend").alias("trend"), F.col("_delta").alias("delta"))
    else:
        out = out.select("position", "name", "column_name", "aggregation", "value", "label",
                         F.lit(None).cast("string").alias("trend"), F.lit(None).cast("double").alias("delta"))
    return out
