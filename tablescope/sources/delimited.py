"""Delimited files with quoted cells, read by many tasks each.

A line break inside quotes belongs to a cell, so a line alone does not tell whether it begins a row.
Each piece of a file finds out, for both cases, how it would end if it began inside or outside a cell.
Carrying that from piece to piece settles where every row begins, and only rows
of several lines are put together afterwards. A malformed file is named with its error and leaves
the others intact.

Rows end with a line feed, with or without a carriage return before it. Lines without any character are
no rows. The first row is the header; its names are stripped and may repeat. Cells keep their white space.
A short row ends in nulls. Files without data rows, rows longer than the header, text right behind a
closing quote and quotes that never close are errors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.functions.staging import stage
from tablescope.sources.uploads import NULL_TOKENS

PIECE_LINES = 10_000
#: The inside of a quoted cell, where a doubled quote is a quote.
INSIDE = r'[^"]*+(?:""[^"]*+)*+'


@dataclass
class Delimited:
    #: (file, row_number, ordinal, column_name, column_type, value): one row per cell of the files that could be read.
    cells: DataFrame
    #: (file, status, error, n_rows, n_columns, column_names): one row per file; status is loaded, empty or parse_error.
    files: DataFrame


def body_lines(files: DataFrame, file: str, body: str) -> DataFrame:
    """Lines of files whose text is stored in a column."""
    lines = F.posexplode(F.split(F.regexp_replace(F.coalesce(F.col(body), F.lit("")), "^﻿", ""), "\n")).alias("line", "text")
    return files.select(F.col(file).alias("file"), lines).withColumn("piece", F.floor(F.col("line") / PIECE_LINES))


def file_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files under a path; a large file is read by several tasks."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"),
        F.col("_metadata.file_block_start").alias("piece"),
    )


def _carried(table: DataFrame, keys: list[str], order: str, if_shut: Column, if_open: Column) -> DataFrame:
    """``table`` and how each row ends if its group began outside (``shut``) or inside (``open``) a quoted cell.

    A row that ends alike in both cases settles the state; later ones can only turn it.
    """
    so_far = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turned = table.withColumn("_turns", F.sum((if_shut & ~if_open).cast("int")).over(so_far))
    settled = F.when(if_shut == if_open, (if_shut.cast("int") + F.col("_turns")) % 2)
    known = turned.withColumn("_settled", F.last(settled, ignorenulls=True).over(so_far))
    return known.withColumns({
        "shut": (F.coalesce("_settled", F.lit(0)) + F.col("_turns")) % 2 == 1,
        "open": (F.coalesce("_settled", F.lit(1)) + F.col("_turns")) % 2 == 1,
    }).drop("_turns", "_settled")


def rows_of(lines: DataFrame, sep: str) -> DataFrame:
    """(file, row, text, unfinished): the rows of all files, numbered from 1 without blank lines.

    All rows of a file are marked ``unfinished`` if its last quoted cell never ends.
    """
    s = "\\" + sep
    cells = rf'(?:(?:"{INSIDE}"[^{s}]*+|[^"{s}][^{s}]*+|){s})*+'
    quoted = F.contains("text", F.lit('"'))
    lines = _carried(
        lines, ["file", "piece"], "line",
        quoted & F.col("text").rlike(rf'^{cells}"{INSIDE}\z'),
        ~quoted | F.col("text").rlike(rf'^{INSIDE}(?:\z|"[^{s}]*+{s}{cells}"{INSIDE}\z)'),
    )
    in_piece = Window.partitionBy("file", "piece").orderBy("line")
    filled = ~F.col("text").isin("", "\r")
    for case, begun in (("shut", False), ("open", True)):
        lines = lines.withColumn(f"{case}_before", F.lag(case, 1, begun).over(in_piece))
        lines = lines.withColumn(f"{case}_rows", F.sum((~F.col(f"{case}_before") & filled).cast("long")).over(in_piece))

    last = lines.groupBy("file", "piece").agg(F.max_by(F.struct(*(F.col(c).alias(f"last_{c}") for c in ("shut", "open", "shut_rows", "open_rows"))), "line").alias("last"))
    pieces = _carried(last.select("file", "piece", "last.*"), ["file"], "piece", F.col("last_shut"), F.col("last_open")).drop("open")
    in_file = Window.partitionBy("file").orderBy("piece")
    pieces = pieces.withColumn("begun", F.lag("shut", 1, False).over(in_file))
    pieces = pieces.withColumn("rows", F.when(F.col("begun"), F.col("last_open_rows")).otherwise(F.col("last_shut_rows")))
    whole = in_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pieces = pieces.select("file", "piece", "begun", (F.sum("rows").over(in_file) - F.col("rows")).alias("earlier"), F.last("shut").over(whole).alias("unfinished"))

    case = lambda name: F.when(F.col("begun"), F.col(f"open{name}")).otherwise(F.col(f"shut{name}"))
    lines = lines.join(pieces, ["file", "piece"]).select(
        "file", "line", "text", "unfinished", (F.col("earlier") + case("_rows")).alias("row"), case("_before").alias("inside"), case("").alias("continues")
    ).filter(F.col("inside") | filled)
    one_line = ~F.col("inside") & (~F.col("continues") | F.col("unfinished"))
    parts = lines.filter(~one_line & ~F.col("unfinished")).groupBy("file", "row").agg(F.sort_array(F.collect_list(F.struct("line", "text"))).alias("parts"))
    joined = parts.select("file", "row", F.array_join("parts.text", "\n").alias("text"), F.lit(False).alias("unfinished"))
    return lines.filter(one_line).select("file", "row", "text", "unfinished").unionByName(joined)


def text_type(value: str) -> Column:
    """The first type that fits all non-null texts of a group: boolean, bigint, double, else string; double without any."""
    text = F.col(value)
    number = text.rlike(r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:inf|infinity))\s*$")
    whole = text.rlike(r"^\s*[+-]?\d+\s*$") & (text.isNull() | text.try_cast("long").isNotNull())
    return (
        F.when(F.count(text) == 0, "double")
        .when(F.bool_and(text.isin("true", "false", "TRUE", "FALSE", "True", "False")), "boolean")
        .when(F.bool_and(whole), "bigint")
        .when(F.bool_and(number), "double")
        .otherwise("string")
    )


def read_delimited(files: DataFrame, lines: DataFrame, sep: str = ",") -> Delimited:
    """The cells and the outcome of every file in ``files`` (one column, ``file``), given their ``lines``."""
    s = "\\" + sep
    rows = rows_of(lines, sep)
    text = F.concat(F.lit(sep), F.regexp_replace("text", r"\r\z", ""))
    rows = rows.withColumn("cells", F.regexp_extract_all(text, F.lit(rf'{s}("{INSIDE}"[^{s}]*+|[^{s}]*+)'), F.lit(1))).drop("text")
    rows = stage(rows, "delimited", sampled=False)

    in_quotes = lambda c: F.startswith(c, F.lit('"'))
    broken = F.exists("cells", lambda c: in_quotes(c) & ~c.rlike(rf'^"{INSIDE}"\z'))
    plain = lambda c: F.when(in_quotes(c), F.replace(F.substring(c, F.lit(2), F.length(c) - 2), F.lit('""'), F.lit('"'))).otherwise(c)
    found = rows.groupBy("file").agg(
        F.first(F.when(F.col("row") == 1, F.col("cells")), ignorenulls=True).alias("header"),
        (F.max("row") - 1).alias("n_rows"),
        F.max(F.size("cells")).alias("widest"),
        F.bool_or("unfinished").alias("unfinished"),
        F.bool_or(broken).alias("broken"),
    )
    n_columns = F.size("header")
    error = (
        F.when(F.col("unfinished"), "a quoted cell never ends")
        .when(F.col("broken"), "text follows a closing quote")
        .when(F.col("widest") > n_columns, F.concat(F.lit("a row has "), F.col("widest").cast("string"), F.lit(" cells, the header "), n_columns.cast("string")))
    )
    empty = F.coalesce("n_rows", F.lit(0)) == 0
    outcomes = files.select("file").distinct().join(found, "file", "left").select(
        "file",
        F.when(error.isNotNull(), "parse_error").when(empty, "empty").otherwise("loaded").alias("status"),
        F.coalesce(error, F.when(empty, "no data rows")).alias("error"),
        F.when(error.isNull(), F.coalesce("n_rows", F.lit(0))).alias("n_rows"),
        F.when(error.isNull(), n_columns).alias("n_columns"),
        F.when(error.isNull(), F.transform("header", lambda c: F.regexp_replace(plain(c), r"(?U)^\s+|\s+$", ""))).alias("column_names"),
    )
    outcomes = stage(outcomes, "delimited_files", sampled=False)

    names = outcomes.filter("status = 'loaded'").select("file", "column_names")
    one = lambda name, k: F.struct(k.alias("ordinal"), name.alias("column_name"), F.get("cells", k).alias("value"))
    cells = rows.filter("row > 1").join(names, "file").select("file", (F.col("row") - 2).alias("row_number"), F.explode(F.transform("column_names", one)).alias("cell"))
    value = plain(F.col("cell.value"))
    cells = cells.select("file", "row_number", "cell.ordinal", "cell.column_name", F.when(~value.isin(*NULL_TOKENS), value).alias("value"))
    types = cells.groupBy("file", "ordinal").agg(text_type("value").alias("column_type"))
    return Delimited(cells.join(types, ["file", "ordinal"]).select("file", "row_number", "ordinal", "column_name", "column_type", "value"), outcomes)
