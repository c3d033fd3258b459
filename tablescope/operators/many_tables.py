"""Analyse many tables at once: all of their cells in one long table, grouped by table and column.

The number of Spark jobs doesn't depend on the number of tables, and no table's result depends on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.functions import patterns as P
from tablescope.functions.quantiles import exact_quantiles_long, quantile_map
from tablescope.functions.staging import stage
from tablescope.operators.catalog import catalog_rates, semantic_type_expr, value_figures
from tablescope.operators.cleaning import NUMERIC_KINDS, currency_to_double

COLUMN = ["file", "ordinal"]


def typed_text(value: str = "value", kind: str = "column_type") -> Column:
    """A cell as the text of its typed value, so that equal values of a type have equal texts."""
    text, kind = F.col(value), F.col(kind)
    return (
        F.when(kind == "bigint", text.try_cast("long").cast("string"))
        .when(kind == "double", text.try_cast("double").cast("string"))
        .when(kind == "boolean", F.lower(text))
        .otherwise(text)
    )


def semantic_types(cells: DataFrame) -> DataFrame:
    """One row per table and column: its types, its null cells and its distinct values."""
    kind, name = F.col("column_type"), F.col("column_name")
    flags = {
        "is_bool_type": kind == "boolean", "is_datetime_type": F.lit(False), "is_string_type": kind == "string",
        "is_numeric_type": kind.isin("bigint", "double"), "is_integral_type": kind == "bigint",
        "currency_hint": P.text_has(name, P.CURRENCY_NAME_HINTS), "id_hint": P.text_has(name, P.ID_NAME_HINTS), "location_hint": P.text_has(name, P.LOCATION_NAME_HINTS),
    }
    keys = [*COLUMN, "column_name", "column_type"]
    counts = cells.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("cnt"))
    found = catalog_rates(value_figures(counts, *keys).withColumns(flags), [*keys, *flags])
    return found.select(*keys, semantic_type_expr().alias("semantic_type"), F.col("nulls").alias("missing"), F.col("distinct").alias("distinct_count"))


def distinct_rows(cells: DataFrame) -> DataFrame:
    """(file, row_number): the first of each group of equal rows, after text is stripped and placeholders are null."""
    text = P.strip(F.col("value"))
    clean = F.when(F.col("column_type") != "string", F.col("value")).when(~text.isin(*P.PLACEHOLDER_TEXTS), text)
    rows = cells.select("file", "row_number", F.struct("ordinal", clean.alias("value")).alias("cell")).groupBy("file", "row_number").agg(F.sort_array(F.collect_list("cell")).alias("cells"))
    return rows.groupBy("file", F.sha2(F.to_json("cells"), 256)).agg(F.min("row_number").alias("row_number")).select("file", "row_number")


def measure_figures(values: DataFrame, k: float = 1.5) -> DataFrame:
    """Mean, median and outliers per table and column of ``values`` (file, ordinal, v), gaps filled with the median."""
    present = values.filter("v is not null")
    medians = exact_quantiles_long(present, COLUMN, [0.5]).select(*COLUMN, F.col("value").alias("median"))
    filled = stage(values.join(medians, COLUMN).select(*COLUMN, "median", F.coalesce("v", "median").alias("v")), "measures", sampled=False)
    quartiles = quantile_map(exact_quantiles_long(filled, COLUMN, [0.25, 0.75]), COLUMN, ["q1", "q3"]).drop("n")
    reach = k * (F.col("q3") - F.col("q1"))
    outside = (F.col("v") < F.col("q1") - reach) | (F.col("v") > F.col("q3") + reach)
    # values are counted first, so that a value most rows share is one row
    counted = filled.groupBy(*COLUMN, "median", "v").agg(F.count(F.lit(1)).alias("rows")).join(quartiles, COLUMN)
    return counted.groupBy(*COLUMN).agg(
        (F.sum(F.col("v") * F.col("rows")) / F.sum("rows")).alias("mean"),
        F.first("median").alias("median"),
        F.when(F.count(F.lit(1)) >= 3, F.sum(F.when(outside, F.col("rows")).otherwise(0))).alias("outliers"),
    )


def analyze_tables(cells: DataFrame) -> DataFrame:
    """One row per column of every table in ``cells`` (file, row_number, ordinal, column_name, column_type, value).

    Types, gaps and distinct values describe the rows as they are. Mean, median and outliers are given for
    measures, over cleaned rows: text stripped, repeated rows dropped, gaps filled with the median.
    """
    cells = stage(cells.withColumn("value", typed_text()), "cells", sampled=False)
    types = stage(semantic_types(cells), "types", sampled=False)
    measures = types.filter(F.col("semantic_type").isin(*NUMERIC_KINDS)).select(*COLUMN)
    number = F.when(F.col("column_type") == "string", currency_to_double(F.col("value"))).otherwise(F.col("value").try_cast("double"))
    values = cells.join(measures, COLUMN).join(distinct_rows(cells), ["file", "row_number"]).select(*COLUMN, number.alias("v"))
    return types.join(measure_figures(values), COLUMN, "left")
