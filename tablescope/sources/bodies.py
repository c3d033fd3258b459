"""Uploads whose text is stored in a column, read as one long table of cells whatever their format."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.staging import stage
from tablescope.session import ship_package
from tablescope.sources.delimited import Delimited, body_lines, read_delimited, text_type
from tablescope.sources.uploads import READERS, parse_file

SEPARATORS = {".csv": ",", ".tsv": "\t"}


def _with_extension(uploads: DataFrame) -> DataFrame:
    """(file, file_name, body, extension) with the extension in lower case."""
    return uploads.select(F.col("upload_id").alias("file"), "file_name", "body", F.lower(F.regexp_extract("file_name", r"(\.[^./]*)$", 1)).alias("extension"))


def read_delimited_uploads(uploads: DataFrame, extension: str) -> Delimited:
    """All uploads (upload_id, file_name, body) with one extension: .csv or .tsv, in any case."""
    chosen = _with_extension(uploads).filter(F.col("extension") == extension)
    return read_delimited(chosen.select("file"), body_lines(chosen, "file", "body"), SEPARATORS[extension])


def read_json_uploads(uploads: DataFrame) -> Delimited:
    """All .json uploads: arrays of records, or objects of columns. Only JSON null and absent fields are null."""
    ship_package(uploads.sparkSession)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["file", "status", "error", "n_rows", "n_columns", "column_names", "row_index", "row_values"]
        for batch in batches:
            for upload in batch.to_pylist():
                # one row tells how the file was read, the others are its rows
                rows = parse_file(upload["file"], ".json", (upload["body"] or "").encode())
                yield pa.RecordBatch.from_pylist([{**row, "file": upload["file"]} for row in rows], schema).select(columns)

    schema = pa.schema([
        ("file", pa.int64()), ("status", pa.string()), ("error", pa.string()), ("n_rows", pa.int64()), ("n_columns", pa.int32()),
        ("column_names", pa.list_(pa.string())), ("row_index", pa.int64()), ("row_values", pa.list_(pa.string())),
    ])
    types = "file bigint, status string, error string, n_rows bigint, n_columns int, column_names array<string>, row_index bigint, row_values array<string>"
    chosen = _with_extension(uploads).filter("extension = '.json'").select("file", "body")
    parsed = stage(chosen.mapInArrow(parse, types), "json_uploads", sampled=False)
    files = parsed.filter("status is not null").drop("row_index", "row_values")
    files = files.withColumn("error", F.coalesce("error", F.when(F.col("status") == "empty", "no data rows")))
    rows = parsed.filter("row_index is not null").select("file", F.col("row_index").alias("row_number"), F.posexplode("row_values").alias("ordinal", "value"))
    names = files.filter("status = 'loaded'").select("file", F.posexplode("column_names").alias("ordinal", "column_name"))
    kinds = rows.groupBy("file", "ordinal").agg(text_type("value").alias("column_type"))
    cells = rows.join(names.join(kinds, ["file", "ordinal"]), ["file", "ordinal"])
    return Delimited(cells.select("file", "row_number", "ordinal", "column_name", "column_type", "value"), files)


def read_uploads(uploads: DataFrame) -> Delimited:
    """The cells of every upload that can be read, and one outcome for each upload."""
    parts = [read_delimited_uploads(uploads, ".csv"), read_delimited_uploads(uploads, ".tsv"), read_json_uploads(uploads)]
    other = _with_extension(uploads).filter(~F.col("extension").isin(*SEPARATORS, ".json"))
    known = F.col("extension").isin(*READERS)
    files = other.select(
        "file",
        F.when(known, "parse_error").otherwise("unsupported").alias("status"),
        F.when(known, "a text is no file of this format").otherwise(F.concat(F.lit("no reader for "), "extension")).alias("error"),
    )
    cells = parts[0].cells
    for part in parts[1:]:
        cells = cells.unionByName(part.cells)
    for part in parts:
        files = files.unionByName(part.files, allowMissingColumns=True)
    return Delimited(cells, files)
