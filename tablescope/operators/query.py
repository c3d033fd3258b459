"""Structured questions: top groups, rows and values, aggregates, describe, summary, preview,
and the validation and routing of a whole table of intents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import as_text, is_datetime, is_numeric, q
from tablescope.functions.quantiles import exact_quantiles, exact_quantiles_long, long_values

AGGREGATES = ("sum", "mean", "median", "min", "max", "count")
INTENTS = ("top_n", "aggregate", "describe", "correlation", "summary")


class UnsupportedQuery(ValueError):
    """Raised for a question the executor does not answer (for example ``filter_count``)."""


def _check_agg(agg: str) -> None:
    if agg not in AGGREGATES:
        raise ValueError(f"unsupported aggregate {agg!r}; expected one of {AGGREGATES}")


def _agg_expr(column: str, agg: str):
    # Text that is not a number aggregates as missing; count still counts every non-null value.
    v = q(column).try_cast("double")
    if agg == "sum":
        return F.coalesce(F.sum(v), F.lit(0.0))
    if agg == "mean":
        return F.avg(v)
    if agg == "min":
        return F.min(v)
    if agg == "max":
        return F.max(v)
    if agg == "count":
        return F.count(q(column)).cast("double")
    raise ValueError(agg)


def _with_rank(df: DataFrame, order: list, name: str = "rank") -> DataFrame:
    """Rank rows of a small, already limited result (top-k output)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def grouped_values(df: DataFrame, column: str, group_by: str, agg: str = "sum", keep_null_key: bool = False) -> DataFrame:
    """(group_by, value): one aggregate of ``column`` per group; null keys dropped unless kept."""
    _check_agg(agg)
    src = df if keep_null_key else df.where(q(group_by).isNotNull())
    if agg == "median":
        vals = long_values(src, [column], [group_by])
        qs = exact_quantiles_long(vals, [group_by], [0.5])
        keys = src.select(q(group_by)).distinct()
        med = qs.select(q(group_by), F.col("value"))
        return keys.join(med, keys[group_by].eqNullSafe(med[group_by]), "left").select(keys[group_by], med["value"])
    return src.groupBy(q(group_by)).agg(_agg_expr(column, agg).alias("value"))


def top_groups(df: DataFrame, column: str, group_by: str, agg: str = "sum", n: int = 5) -> DataFrame:
    """Top ``n`` groups by an aggregate of a numeric column (null keys dropped), ranked from 1."""
    g = grouped_values(df, column, group_by, agg)
    order = [F.col("value").desc_nulls_last(), q(group_by).asc()]
    top = g.orderBy(*order).limit(n)
    return _with_rank(top, order).select("rank", q(group_by), F.col("value").alias("total"))


def top_rows(df: DataFrame, column: str, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """The ``n`` whole rows with the largest value, nulls last, earlier rows (by ``order_by``) first."""
    order = [q(column).desc_nulls_last(), *[q(c).asc() for c in order_by]]
    top = df.orderBy(*order).limit(n)
    ranked = _with_rank(top, order)
    return ranked.select("rank", *[q(c) for c in df.columns])


def top_values(df: DataFrame, column: str, n: int = 5) -> DataFrame:
    """The ``n`` most frequent non-null values, ties by value ascending."""
    counts = df.where(q(column).isNotNull()).groupBy(q(column)).agg(F.count(F.lit(1)).alias("count"))
    order = [F.col("count").desc(), q(column).asc()]
    return _with_rank(counts.orderBy(*order).limit(n), order).select("rank", q(column), "count")


def grouped_aggregate(df: DataFrame, column: str, group_by: str, agg: str = "mean", limit: int = 20) -> DataFrame:
    """Aggregate per group (null keys dropped), largest first, at most ``limit`` groups."""
    g = grouped_values(df, column, group_by, agg)
    return g.orderBy(F.col("value").desc_nulls_last(), q(group_by).asc()).limit(limit).select(q(group_by), "value")


def scalar_aggregate(df: DataFrame, column: str, agg: str) -> DataFrame:
    """One aggregate of one column, 4 dp; ``count`` counts non-null values."""
    _check_agg(agg)
    if agg == "median":
        qs = exact_quantiles(df, [column], [0.5])
        base = df.agg(F.count(F.lit(1)).alias("_n"))
        value = qs.select(F.col("value"))
        return value.unionByName(base.where("false").select(F.lit(None).cast("double").alias("value"))).agg(
            F.first("value", ignorenulls=True).alias("value")
        ).select(F.lit(agg).alias("agg"), F.round("value", 4).alias("value"))
    return df.agg(_agg_expr(column, agg).alias("value")).select(F.lit(agg).alias("agg"), F.round("value", 4).alias("value"))


def scalar_aggregates(df: DataFrame, column: str, aggs=AGGREGATES) -> DataFrame:
    """(agg, value) for several aggregates of one column: one pass, plus the median's quantile pass."""
    for a in aggs:
        _check_agg(a)
    plain = [a for a in aggs if a != "median"]
    wide = df.agg(*[_agg_expr(column, a).alias(a) for a in plain]) if plain else None
    parts = []
    if wide is not None:
        parts.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(a).alias("agg"), F.round(F.col(a), 4).alias("value")) for a in plain]))))
    if "median" in aggs:
        parts.append(scalar_aggregate(df, column, "median"))
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    return out


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """``(column_name, statistic, value, text_value)`` rows describing one column.

    Numeric: count, mean, std, min, 25%, 50%, 75%, max. Datetime: the same without std,
    instants in ``text_value``. Other: count, unique, top (most frequent, smallest on ties), freq.
    """
    dt = df.schema[column].dataType
    c = q(column)
    if is_numeric(dt) or is_datetime(dt):
        if is_numeric(dt):
            as_num = c.cast("double")
        else:
            # Microseconds since the epoch of the wall-clock value, independent of the session zone.
            as_num = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                                      c.cast("timestamp_ntz")).cast("double")
        src = df.select(as_num.alias("_v"))
        qs = exact_quantiles(src, ["_v"], [0.25, 0.5, 0.75])
        base = src.agg(
            F.count("_v").cast("double").alias("count"), (F.avg("_v") if is_numeric(dt) else exact_mean("_v")).alias("mean"), F.stddev_samp("_v").alias("std"),
            F.min("_v").alias("min"), F.max("_v").alias("max"),
        )
        qrow = qs.groupBy().agg(*[F.max(F.when(F.col("prob_index") == i, F.col("value"))).alias(nm)
                                  for i, nm in enumerate(["25%", "50%", "75%"])])
        from tablescope.operators.catalog import one_row

        wide = one_row(base, qrow)
        stats = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"] if is_numeric(dt) else \
            ["count", "mean", "min", "25%", "50%", "75%", "max"]
        items = []
        for i, s in enumerate(stats):
            val = F.col(f"`{s}`")
            if is_numeric(dt) or s == "count":
                items.append(F.struct(F.lit(i).alias("i"), F.lit(s).alias("statistic"), F.round(val, 4).alias("value"),
                                      F.lit(None).cast("string").alias("text_value")))
            else:
                ts = F.timestamp_add("MICROSECOND", F.round(val).cast("long"),
                                     F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
                items.append(F.struct(F.lit(i).alias("i"), F.lit(s).alias("statistic"), F.lit(None).cast("double").alias("value"),
                                      as_text(ts, T.TimestampNTZType()).alias("text_value")))
        out = wide.select(F.inline(F.array(*items)))
        return out.select(F.lit(column).alias("column_name"), "statistic", "value", "text_value")
    text = as_text(c, dt)
    counts = df.where(c.isNotNull()).groupBy(text.alias("v")).agg(F.count(F.lit(1)).alias("cnt"))
    summary = counts.agg(
        F.sum("cnt").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.max("cnt").alias("freq"),
    )
    mx = counts.groupBy().agg(F.max("cnt").alias("m"))
    top = counts.join(F.broadcast(mx), F.col("cnt") == F.col("m")).agg(F.min("v").alias("top"))
    from tablescope.operators.catalog import one_row

    wide = one_row(summary, top)
    items = F.array(
        F.struct(F.lit("count").alias("statistic"), F.coalesce(F.col("count"), F.lit(0)).cast("double").alias("value"), F.lit(None).cast("string").alias("text_value")),
        F.struct(F.lit("unique").alias("statistic"), F.coalesce(F.col("unique"), F.lit(0)).cast("double").alias("value"),
                 F.lit(None).cast("string").alias("text_value")),
        F.struct(F.lit("top").alias("statistic"), F.lit(None).cast("double").alias("value"), F.col("top").alias("text_value")),
        F.struct(F.lit("freq").alias("statistic"), F.col("freq").cast("double").alias("value"),
                 F.lit(None).cast("string").alias("text_value")),
    )
    return wide.select(F.inline(items)).select(F.lit(column).alias("column_name"), "statistic", "value", "text_value")


def dataset_summary(df: DataFrame, table_name: str, first: int = 10) -> DataFrame:
    """Row count, column count and the first column names of a table."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.array(*[F.lit(c) for c in df.columns[:first]]).cast("array<string>").alias("first_columns"),
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 50) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, with their position from 1."""
    order = [q(c).asc() for c in order_by]
    return _with_rank(df.orderBy(*order).limit(n), order, "position").select("position", *[q(c) for c in df.columns])


def validate_intents(intents: DataFrame, columns: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """Validate a table of structured questions against a table's columns, and pick the route.

    The intent is lower-cased and must be one of the supported kinds (``filter_count`` is
    recognised and refused as unsupported); unknown column names and aggregates become null;
    ``n`` outside 1 to 1000 becomes 5. Correlations of columns that aren't numbers keep their route, to be refused there.
    """
    cols = F.array(*[F.lit(c) for c in columns])
    nums = F.array(*[F.lit(c) for c in numeric])
    kind = F.lower(F.col("intent"))
    intent = F.when(kind.isin(*INTENTS, "filter_count"), kind)
    column = F.when(F.array_contains(cols, F.col("column_name")), F.col("column_name"))
    group_by = F.when(F.array_contains(cols, F.col("group_by")), F.col("group_by"))
    agg = F.when(F.col("agg").isin(*AGGREGATES), F.col("agg"))
    n = F.when((F.col("n") >= 1) & (F.col("n") <= 1000), F.col("n")).otherwise(F.lit(5)).cast("int")
    v = intents.select(
        "intent_id", intent.alias("intent"), column.alias("column_name"), group_by.alias("group_by"),
        agg.alias("agg"), n.alias("n"),
    )
    col_num = F.array_contains(nums, F.col("column_name"))
    has_col = F.col("column_name").isNotNull()
    has_grp = F.col("group_by").isNotNull()
    route = (
        F.when(F.col("intent") == "filter_count", "unsupported")
        .when((F.col("intent") == "top_n") & has_col & col_num & has_grp, "top_groups")
        .when((F.col("intent") == "top_n") & has_col & col_num, "top_rows")
        .when((F.col("intent") == "top_n") & has_col, "top_values")
        .when((F.col("intent") == "aggregate") & has_col & F.col("agg").isNotNull() & has_grp, "grouped_aggregate")
        .when((F.col("intent") == "aggregate") & has_col & F.col("agg").isNotNull(), "scalar_aggregate")
        .when((F.col("intent") == "describe") & has_col, "describe_column")
        .when((F.col("intent") == "correlation") & has_col & has_grp, "pair_correlation")
        .otherwise("dataset_summary")
    )
    return v.withColumn("route", route)


def exact_mean(micros: str) -> F.Column:
    """Mean of whole microseconds; sums of doubles would depend on how the rows are split."""
    return F.round(F.avg(F.col(micros).cast("decimal(20,0)"))).cast("double")


def _micros(c: str) -> F.Column:
    """Microseconds since the epoch of a datetime column's wall-clock value."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            q(c).cast("timestamp_ntz")).cast("double")


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """:func:`describe_column` for several columns at once: one moments pass and one quantile pass
    for the numeric and datetime columns, one value-count table for the others."""
    from tablescope.operators.catalog import value_counts

    spark = df.sparkSession
    cols = list(dict.fromkeys(columns))
    nums = [c for c in cols if is_numeric(df.schema[c].dataType)]
    dates = [c for c in cols if is_datetime(df.schema[c].dataType)]
    others = [c for c in cols if c not in nums and c not in dates]
    parts = []
    measured = nums + dates
    if measured:
        proj = df.select(*[q(c).cast("double").alias(f"_c{i}") if c in nums else _micros(c).alias(f"_c{i}")
                           for i, c in enumerate(measured)])
        names = [f"_c{i}" for i in range(len(measured))]
        mom = proj.agg(*[agg for n, c in zip(names, measured) for agg in (
            F.count(n).cast("double").alias(f"{n}_count"), (F.avg(n) if c in nums else exact_mean(n)).alias(f"{n}_mean"), F.stddev_samp(n).alias(f"{n}_std"),
            F.min(n).alias(f"{n}_min"), F.max(n).alias(f"{n}_max"))])
        qs = exact_quantiles(proj, names, [0.25, 0.5, 0.75]).select("column_name", "prob_index", "value")
        qs = qs.groupBy().agg(*[F.max(F.when((F.col("column_name") == n) & (F.col("prob_index") == k), F.col("value"))).alias(f"{n}_q{k}")
                                for n in names for k in range(3)])
        from tablescope.operators.catalog import one_row

        wide = one_row(mom, qs)
        items = []
        for i, c in enumerate(measured):
            n = f"_c{i}"
            stats = [("count", f"{n}_count"), ("mean", f"{n}_mean"), ("std", f"{n}_std"), ("min", f"{n}_min"),
                     ("25%", f"{n}_q0"), ("50%", f"{n}_q1"), ("75%", f"{n}_q2"), ("max", f"{n}_max")]
            if c in dates:
                stats = [s for s in stats if s[0] != "std"]
            for k, (label, col) in enumerate(stats):
                if c in nums or label == "count":
                    val, text = F.round(F.col(col), 4), F.lit(None).cast("string")
                else:
                    ts = F.timestamp_add("MICROSECOND", F.round(F.col(col)).cast("long"),
                                         F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
                    val, text = F.lit(None).cast("double"), as_text(ts, T.TimestampNTZType())
                items.append(F.struct(F.lit(c).alias("column_name"), F.lit(label).alias("statistic"),
                                      val.alias("value"), text.alias("text_value")))
        parts.append(wide.select(F.inline(F.array(*items))))
    if others:
        vc = value_counts(df, others).where(F.col("value").isNotNull())
        per = vc.groupBy("column_name").agg(F.sum("cnt").alias("count"), F.count(F.lit(1)).alias("unique"),
                                            F.max("cnt").alias("freq"))
        top = vc.join(per.select("column_name", "freq"), "column_name").where(F.col("cnt") == F.col("freq")).groupBy(
            "column_name").agg(F.min("value").alias("top"))
        names = spark.createDataFrame([(c,) for c in others], "column_name string")
        j = names.join(per, "column_name", "left").join(top, "column_name", "left")
        parts.append(j.select("column_name", F.inline(F.array(
            F.struct(F.lit("count").alias("statistic"), F.coalesce(F.col("count"), F.lit(0)).cast("double").alias("value"),
                     F.lit(None).cast("string").alias("text_value")),
            F.struct(F.lit("unique").alias("statistic"), F.coalesce(F.col("unique"), F.lit(0)).cast("double").alias("value"),
                     F.lit(None).cast("string").alias("text_value")),
            F.struct(F.lit("top").alias("statistic"), F.lit(None).cast("double").alias("value"), F.col("top").alias("text_value")),
            F.struct(F.lit("freq").alias("statistic"), F.col("freq").cast("double").alias("value"),
                     F.lit(None).cast("string").alias("text_value")),
        ))))
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    return out


def scalar_answers(df: DataFrame, specs: Sequence[tuple[str, str]]) -> DataFrame:
    """(column_name, agg, value) for many (column, aggregate) specs: one aggregate pass and one
    quantile pass for all the medians."""
    plain = [(c, a) for c, a in specs if a != "median"]
    medians = sorted({c for c, a in specs if a == "median"})
    parts = []
    if plain:
        wide = df.agg(*[_agg_expr(c, a).alias(f"_a{i}") for i, (c, a) in enumerate(plain)])
        parts.append(wide.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.lit(a).alias("agg"), F.round(F.col(f"_a{i}"), 4).alias("value"))
            for i, (c, a) in enumerate(plain)]))))
    if medians:
        qs = exact_quantiles(df, medians, [0.5]).select("column_name", F.lit("median").alias("agg"), F.round("value", 4).alias("value"))
        names = df.sparkSession.createDataFrame([(c, "median") for c in medians], "column_name string, agg string")
        parts.append(names.join(qs, ["column_name", "agg"], "left"))
    out = parts[0]
    for p_ in parts[1:]:
        out = out.unionByName(p_)
    return out
