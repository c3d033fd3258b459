"""Data-quality figures: missing cells, duplicate rows, constant and high-cardinality columns,
the 0-100 health score, the fixed-order warnings, and the same score per group.

Duplicate rows come from one aggregate over 128-bit row hashes, so whole rows are not
shuffled. Rows, missing cells and per-column min / max, which give the constant columns, come
from one pass without a shuffle. Figures per group are read from the distinct rows with
their counts. Nothing is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import as_text, q, string_columns
from tablescope.operators.catalog import one_row, value_counts


def _comparable(dt: T.DataType) -> bool:
    return not isinstance(dt, T.MapType)


def _row_key_cols(df: DataFrame) -> list:
    """Columns usable as grouping keys; maps are compared through their sorted entries."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            out.append(F.array_sort(F.map_entries(q(f.name))).alias(f.name))
        else:
            out.append(q(f.name))
    return out


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with their multiplicity in ``_cnt`` (nulls compare equal)."""
    return df.groupBy(*_row_key_cols(df)).agg(F.count(F.lit(1)).alias("_cnt"))


def distinct_row_count(df: DataFrame) -> DataFrame:
    """One row with ``_distinct_rows`` (nulls compare equal), counted by two 64-bit hashes of each row."""
    nested = (T.MapType, T.ArrayType, T.StructType)
    cells = [F.to_json(c) if isinstance(f.dataType, nested) else c for f, c in zip(df.schema.fields, _row_key_cols(df))]
    # Hashing skips nulls, so where they stand is hashed as well.
    nulls = F.concat(*[F.when(q(c).isNull(), "1").otherwise("0") for c in df.columns])
    hashes = [F.xxhash64(F.lit(seed), nulls, *cells).alias(f"_h{seed}") for seed in (0, 1)]
    return df.select(*hashes).distinct().agg(F.count(F.lit(1)).alias("_distinct_rows"))


def missing_values(df: DataFrame) -> DataFrame:
    """Missing count and percent per column, then a ``__total__`` row; one pass, no shuffle."""
    names = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(q(c).isNull()).alias(f"m{i}") for i, c in enumerate(names)],
    )
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
        for i, c in enumerate(names)
    ])).alias("s")).select("_rows", "s.*")
    per_col = long.select(
        "ordinal", "column_name", "missing",
        F.coalesce(F.round(F.try_divide(F.col("missing") * 100.0, F.col("_rows")), 2), F.lit(0.0)).alias("missing_pct"),
    )
    total = long.groupBy().agg(
        F.lit(len(names)).alias("ordinal"),
        F.lit("__total__").alias("column_name"),
        F.coalesce(F.sum("missing"), F.lit(0)).cast("long").alias("missing"),
        F.coalesce(F.round(F.try_divide(F.sum("missing") * 100.0, F.first("_rows") * len(names)), 2), F.lit(0.0)).alias("missing_pct"),
    )
    return per_col.unionByName(total)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each identical group, and their percent (2 dp)."""
    counted = one_row(df.agg(F.count(F.lit(1)).alias("total_rows")), distinct_row_count(df))
    return counted.select("total_rows", (F.col("total_rows") - F.col("_distinct_rows")).alias("duplicate_rows")).withColumn(
        "duplicate_pct", F.coalesce(F.round(F.try_divide(F.col("duplicate_rows") * 100.0, F.col("total_rows")), 2), F.lit(0.0))
    )


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Exact duplicate rows kept once (nulls equal)."""
    if any(isinstance(f.dataType, T.MapType) for f in df.schema.fields):
        key = F.sha2(F.to_json(F.struct(*_row_key_cols(df))), 256)
        return df.withColumn("_k", key).dropDuplicates(["_k"]).drop("_k")
    return df.dropDuplicates()


def _min_max_aggs(df: DataFrame, names: Sequence[str]) -> list:
    aggs = []
    for i, c in enumerate(names):
        if _comparable(df.schema[c].dataType):
            aggs.append(F.min(q(c)).alias(f"lo{i}"))
            aggs.append(F.max(q(c)).alias(f"hi{i}"))
    return aggs


def _constant_struct(df: DataFrame, names: Sequence[str], i: int, c: str):
    dt = df.schema[c].dataType
    if not _comparable(dt):
        return F.struct(F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"),
                        F.lit(False).alias("is_constant"), F.lit(None).cast("string").alias("value"))
    lo, hi = F.col(f"lo{i}"), F.col(f"hi{i}")
    return F.struct(
        F.lit(i).alias("ordinal"), F.lit(c).alias("column_name"),
        lo.eqNullSafe(hi).alias("is_constant"), as_text(lo, dt).alias("value"),
    )


def constant_columns(df: DataFrame) -> DataFrame:
    """Columns with at most one distinct non-null value (all-null included), with that value as text.

    One pass of min and max per column; no shuffle.
    """
    names = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *_min_max_aggs(df, names))
    long = wide.select(F.explode(F.array(*[_constant_struct(df, names, i, c) for i, c in enumerate(names)])).alias("s"))
    return long.select("s.*").where("is_constant").drop("is_constant")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(ordinal, column_name, distinct) exact distinct non-null values per column."""
    vc = value_counts(df, columns)
    return vc.groupBy("ordinal", "column_name").agg(
        F.sum("cnt").alias("rows"), F.count("value").alias("distinct")
    )


def high_cardinality_columns(df: DataFrame, min_rows: int = 20, ratio: float = 0.9) -> DataFrame:
    """String columns whose distinct non-null values exceed ``ratio`` x rows, when rows > ``min_rows``."""
    cols = string_columns(df)
    if not cols:
        return df.sparkSession.createDataFrame([], "ordinal int, column_name string, distinct_values bigint, distinct_ratio double")
    joined = distinct_counts(df, cols).withColumnRenamed("rows", "_rows")
    return joined.where((F.col("_rows") > min_rows) & (F.col("distinct") > F.col("_rows") * ratio)).select(
        "ordinal", "column_name",
        F.col("distinct").alias("distinct_values"),
        F.round(F.col("distinct") / F.col("_rows"), 4).alias("distinct_ratio"),
    )


def _score(missing_pct, duplicate_pct, constant_cols, n_cols):
    penalty = (
        F.least(missing_pct * 0.8, F.lit(40.0))
        + F.least(duplicate_pct, F.lit(20.0))
        + F.least(F.try_divide(constant_cols * 20.0, n_cols), F.lit(15.0))
    )
    return F.round(F.greatest(F.lit(100.0) - penalty, F.lit(0.0)), 1)


def _null_count(names: Sequence[str]):
    return sum((F.when(q(c).isNull(), 1).otherwise(0) for c in names), F.lit(0))


def quality_figures(df: DataFrame) -> DataFrame:
    """One row: rows, columns, missing cells and percent, duplicates and percent,
    constant and high-cardinality columns (counts and names in stored order), health score."""
    names = df.columns
    n_cols = len(names)
    wide = one_row(df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.coalesce(F.sum(_null_count(names)), F.lit(0)).cast("long").alias("total_missing_cells"),
        *_min_max_aggs(df, names),
    ), distinct_row_count(df))
    consts = F.filter(F.array(*[_constant_struct(df, names, i, c) for i, c in enumerate(names)]), lambda s: s["is_constant"])
    base = wide.select(
        "total_rows",
        F.lit(n_cols).cast("int").alias("total_columns"),
        "total_missing_cells",
        F.coalesce(F.round(F.try_divide(F.col("total_missing_cells") * 100.0, F.col("total_rows") * n_cols), 2), F.lit(0.0)).alias("missing_pct"),
        (F.col("total_rows") - F.col("_distinct_rows")).cast("long").alias("duplicate_rows"),
        F.transform(consts, lambda s: s["column_name"]).alias("constant_names"),
    ).withColumn(
        "duplicate_pct", F.coalesce(F.round(F.try_divide(F.col("duplicate_rows") * 100.0, F.col("total_rows")), 2), F.lit(0.0))
    )
    hc = high_cardinality_columns(df).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("ordinal", "column_name"))), lambda s: s["column_name"]).alias("hc_names")
    )
    out = one_row(base, hc)
    out = out.withColumn("constant_columns", F.size("constant_names").cast("int")).withColumn(
        "high_cardinality_columns", F.size(F.coalesce("hc_names", F.array().cast("array<string>"))).cast("int")
    ).withColumn("high_cardinality_names", F.coalesce("hc_names", F.array().cast("array<string>"))).drop("hc_names")
    return out.withColumn(
        "health_score", _score(F.col("missing_pct"), F.col("duplicate_pct"), F.col("constant_columns"), F.col("total_columns"))
    )


def health_score(df: DataFrame, figures: DataFrame | None = None) -> DataFrame:
    """One-row quality summary with the 0-100 health score."""
    fig = figures if figures is not None else quality_figures(df)
    return fig.select(
        "total_rows", "total_columns", "total_missing_cells", "missing_pct", "duplicate_rows", "duplicate_pct",
        "constant_columns", "high_cardinality_columns", "health_score",
    )


def _rule(order: int, name: str, fires, count, columns):
    return F.struct(F.lit(order).alias("rule_order"), F.lit(name).alias("rule"), fires.alias("fires"),
                    count.cast("double").alias("count"), columns.alias("columns"))


def quality_warnings(df: DataFrame, figures: DataFrame | None = None,
                     missing_limit: float = 20.0, duplicate_limit: float = 5.0, min_rows: int = 30) -> DataFrame:
    """Warnings in fixed order: high missing share, duplicates, constant columns,
    identifier-like (high-cardinality) columns, small dataset."""
    fig = figures if figures is not None else quality_figures(df)
    empty = F.array().cast("array<string>")
    rules = F.array(
        _rule(1, "high_missing", F.col("missing_pct") > missing_limit, F.col("missing_pct"), empty),
        _rule(2, "duplicates", F.col("duplicate_pct") > duplicate_limit, F.col("duplicate_pct"), empty),
        _rule(3, "constant_columns", F.col("constant_columns") > 0, F.col("constant_columns"), F.slice("constant_names", 1, 5)),
        _rule(4, "identifier_like", F.col("high_cardinality_columns") > 0, F.col("high_cardinality_columns"),
              F.slice("high_cardinality_names", 1, 5)),
        _rule(5, "small_dataset", F.col("total_rows") < min_rows, F.col("total_rows"), empty),
    )
    return fig.select(F.inline(rules)).where("fires").select(
        F.col("rule_order").cast("int").alias("rule_order"), "rule", "count", "columns"
    )


def grouped_health(df: DataFrame, group_col: str) -> DataFrame:
    """Health score per value of ``group_col`` (null is its own group), worst first.

    Every figure comes from the distinct-row table in one grouped aggregate, so a hot
    group is combined map-side like any other.
    """
    names = df.columns
    n_cols = len(names)
    d = distinct_rows(df)
    per = d.groupBy(q(group_col)).agg(
        F.sum("_cnt").cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum(F.col("_cnt") * _null_count(names)).alias("_missing"),
        *_min_max_aggs(df, names),
    )
    const_count = sum(
        (F.when(F.col(f"lo{i}").eqNullSafe(F.col(f"hi{i}")), 1).otherwise(0)
         for i, c in enumerate(names) if _comparable(df.schema[c].dataType)),
        F.lit(0),
    )
    out = per.select(
        q(group_col), "total_rows",
        F.round(F.col("_missing") * 100.0 / (F.col("total_rows") * n_cols), 2).alias("missing_pct"),
        F.round((F.col("total_rows") - F.col("_distinct_rows")) * 100.0 / F.col("total_rows"), 2).alias("duplicate_pct"),
        const_count.cast("int").alias("constant_columns"),
    )
    out = out.withColumn("health_score", _score(F.col("missing_pct"), F.col("duplicate_pct"), F.col("constant_columns"), F.lit(n_cols)))
    from tablescope.functions.ordering import global_positions

    # Ranked by range partitions, so a grouping with very many groups is not ranked in one task.
    ranked = global_positions(out, [F.col("health_score").asc(), q(group_col).asc_nulls_first()], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))
