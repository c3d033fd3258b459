"""Shared building blocks: the value-count table and the one-row-per-column catalog.

The value-count table holds one row per (column, value) with its row count, nulls
included as a value. It is built with one aggregate whose partial (map-side) step
collapses hot values before the shuffle, so a value held by a third of all rows costs
one row per task. Distinct counts, modes, top values, constant columns, pattern match
rates, parse rates and mean lengths are all read from it, each regex evaluated once per
distinct value instead of once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions import patterns as P
from tablescope.functions.columns import (
    is_datetime, is_integral, is_numeric, is_string, q,
)
from tablescope.functions.dates import DATE_LAYOUTS, parse_date_text


def value_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(ordinal, column_name, value, cnt): counts of each value of each column, null included.

    ``value`` is the value cast to text, so values compare exactly as stored
    (case and white space matter). ``ordinal`` is the stored position.
    """
    names = [f.name for f in df.schema.fields]
    columns = list(columns) if columns is not None else names
    items = []
    for c in columns:
        dt = df.schema[c].dataType
        if isinstance(dt, T.MapType):
            text = F.to_json(F.map_entries(q(c)))
        elif isinstance(dt, (T.ArrayType, T.StructType)):
            text = F.to_json(q(c))
        else:
            text = q(c).cast("string")
        items.append(F.struct(F.lit(names.index(c)).alias("ordinal"), F.lit(c).alias("column_name"), text.alias("value")))
    long = df.select(F.explode(F.array(*items)).alias("s")).select("s.*")
    return long.groupBy("ordinal", "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def _schema_frame(df: DataFrame) -> DataFrame:
    """One row per column with its stored type and the name-hint flags (bounded by the schema)."""
    rows = []
    for i, f in enumerate(df.schema.fields):
        dt = f.dataType
        rows.append((
            i, f.name, dt.simpleString(),
            isinstance(dt, T.BooleanType), is_datetime(dt), is_numeric(dt), is_integral(dt), is_string(dt),
            P.name_has(f.name, P.CURRENCY_NAME_HINTS), P.name_has(f.name, P.ID_NAME_HINTS),
            P.name_has(f.name, P.LOCATION_NAME_HINTS), P.name_has(f.name, P.KEY_NAME_HINTS),
        ))
    schema = (
        "ordinal int, column_name string, physical_type string, is_bool_type boolean, is_datetime_type boolean, "
        "is_numeric_type boolean, is_integral_type boolean, is_string_type boolean, currency_hint boolean, "
        "id_hint boolean, location_hint boolean, key_like_name boolean"
    )
    return df.sparkSession.createDataFrame(rows, schema)


def value_figures(counts: DataFrame, *keys: str) -> DataFrame:
    """Per key group of a value-count table: rows, nulls, distinct values, and the rows that fit each pattern."""
    v, cnt, stripped = F.col("value"), F.col("cnt"), F.col("_stripped")
    length = F.length(stripped)
    # Cheap conditions that every match fulfils spare most values the costly ones.
    has_unit = F.substring(stripped, 1, 1).isin(*"$€£¥") | F.substring(stripped, -3, 3).isin("USD", "EUR", "GBP", "INR", "JPY")
    fits = {
        "_token": F.lower(stripped).isin(*P.BOOLEAN_TOKENS),
        "_date": length.isin(*sorted({len(layout) for layout in DATE_LAYOUTS})) & parse_date_text(v).isNotNull(),
        "_email": F.contains(stripped, F.lit("@")) & stripped.rlike(P.EMAIL_PATTERN),
        "_currency": has_unit & stripped.rlike(P.CURRENCY_PATTERN),
        "_phone": length.between(8, 20) & stripped.rlike(P.PHONE_PATTERN),
        "_uuid": (F.length(v) == 36) & v.rlike(P.UUID_PATTERN),
        "_int": F.when(v.rlike(P.WHOLE_NUMBER_PATTERN), v.try_cast("long")),  # a failed cast costs far more than the match
    }
    # Each value is stripped and matched once, before the figures are summed.
    matched = counts.withColumn("_stripped", P.strip(v)).select(*keys, "value", "cnt", length.alias("_length"), *(fit.alias(name) for name, fit in fits.items()))
    hits = lambda name: F.sum(F.when(F.col(name), cnt).otherwise(0))
    return matched.groupBy(*keys).agg(
        F.sum(cnt).alias("rows"),
        F.sum(F.when(v.isNull(), cnt).otherwise(0)).alias("nulls"),
        F.sum(F.when(v.isNotNull(), cnt).otherwise(0)).alias("non_null"),
        F.count(v).alias("distinct"),
        F.bool_and("_token").alias("all_tokens"),
        hits("_token").alias("token_hits"),
        hits("_date").alias("date_hits"),
        hits("_email").alias("email_hits"),
        hits("_currency").alias("currency_hits"),
        hits("_phone").alias("phone_hits"),
        F.sum(F.col("_length") * cnt).alias("len_sum"),
        F.bool_and("_uuid").alias("uuid_all"),
        F.min("_int").alias("int_min"),
        F.max("_int").alias("int_max"),
    )


def column_catalog(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """One row per column with the figures the type, key and quality rules need.

    Columns: ordinal, column_name, physical_type, type flags, name hints, rows, nulls,
    non_null, distinct (non-null), bool_like, boolean_rate, date_rate, email_rate, currency_rate,
    phone_rate, mean_len (stripped), uuid_all, int_min, int_max.
    """
    stats = value_figures(counts if counts is not None else value_counts(df), "ordinal")
    sf = _schema_frame(df)
    return catalog_rates(F.broadcast(sf).join(stats, "ordinal", "left"), sf.columns)


def catalog_rates(figures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` and the catalog's rates, from the value figures of each column."""
    nnc = F.col("non_null")

    def rate(hits: str) -> F.Column:
        return F.try_divide(F.col(hits).cast("double"), nnc.cast("double"))

    return figures.select(
        *columns,
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("nulls", F.lit(0)).alias("nulls"),
        F.coalesce("non_null", F.lit(0)).alias("non_null"),
        F.coalesce("distinct", F.lit(0)).alias("distinct"),
        ((nnc > 0) & F.coalesce("all_tokens", F.lit(False)) & (F.col("distinct") <= 2)).alias("bool_like"),
        rate("token_hits").alias("boolean_rate"),
        rate("date_hits").alias("date_rate"),
        rate("email_hits").alias("email_rate"),
        rate("currency_hits").alias("currency_rate"),
        rate("phone_hits").alias("phone_rate"),
        F.try_divide(F.col("len_sum").cast("double"), nnc.cast("double")).alias("mean_len"),
        ((nnc > 0) & F.coalesce("uuid_all", F.lit(False))).alias("uuid_all"),
        F.when(F.col("is_integral_type"), F.col("int_min")).alias("int_min"),
        F.when(F.col("is_integral_type"), F.col("int_max")).alias("int_max"),
    )


def semantic_type_expr() -> F.Column:
    """First-match semantic type rule over the catalog columns."""
    ratio = F.try_divide(F.col("distinct").cast("double"), F.col("non_null").cast("double"))
    nn = F.col("non_null")
    categorical_ok = (ratio < 0.5) & (F.col("distinct") <= F.greatest(F.lit(50), F.floor(nn * 0.2)))
    numeric_rule = (
        F.when(F.col("currency_hint"), "currency")
        .when(F.col("id_hint") & (ratio >= 0.9), "identifier")
        .otherwise("numeric")
    )
    string_rule = (
        F.when(F.col("email_rate") > 0.7, "email")
        .when(F.col("location_hint"), "location")
        .when(F.col("currency_rate") > 0.6, "currency")
        .when(F.col("id_hint") & (ratio >= 0.9), "identifier")
        .when(F.col("phone_rate") > 0.6, "phone")
        .when(categorical_ok, "categorical")
        .when(F.col("mean_len") > 30, "text")
        .otherwise("categorical")
    )
    return (
        F.when(F.col("is_bool_type"), "boolean")
        .when(F.col("bool_like"), "boolean")
        .when(F.col("is_datetime_type") | (F.col("is_string_type") & (F.col("date_rate") >= 0.7)), "datetime")
        .when(F.col("is_numeric_type"), numeric_rule)
        .when(F.col("is_string_type"), string_rule)
        .otherwise("unknown")
    )


def typed_catalog(df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """The column catalog with ``semantic_type`` added."""
    return column_catalog(df, counts).withColumn("semantic_type", semantic_type_expr())


def collect_types(catalog: DataFrame) -> dict[str, str]:
    """Column name to semantic type, collected once (bounded by the schema)."""
    rows = catalog.select("ordinal", "column_name", "semantic_type").orderBy("ordinal").collect()
    return {r["column_name"]: r["semantic_type"] for r in rows}


def measure_columns(df: DataFrame, types: dict[str, str] | None = None) -> list[str]:
    """Measures: numeric-typed columns whose semantic type is numeric or currency, in stored order.

    Without a type map every numeric-typed column counts.
    """
    out = []
    for f in df.schema.fields:
        if not is_numeric(f.dataType):
            continue
        if types is None or types.get(f.name) in ("numeric", "currency"):
            out.append(f.name)
    return out


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates into one row without a join (union, then pick each field)."""
    cols: list[str] = []
    for fr in frames:
        cols.extend(c for c in fr.columns if c not in cols)
    merged = frames[0]
    for fr in frames[1:]:
        merged = merged.unionByName(fr, allowMissingColumns=True)
    return merged.agg(*[F.first(q(c), ignorenulls=True).alias(c) for c in cols])
