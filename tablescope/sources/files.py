"""Loading a table from a file path or a database, choosing the reader by extension.

Delimited files are read as text by Spark's CSV source (header row, quotes doubled inside
quoted fields), the reader's null tokens become nulls, and column types are inferred with
one aggregate that checks, per column, whether every non-null value casts to a whole
number, a number, a boolean or a timestamp. JSON is read by Spark's JSON source (whole
documents or one record per line) with nested objects flattened to dotted names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import q
from tablescope.sources.tables import EmptyTableError, clean_names, nan_to_null
from tablescope.sources.uploads import NULL_TOKENS, extension


class UnsupportedFormat(ValueError):
    """Raised for a file extension no reader handles."""


def _infer_types(df: DataFrame) -> DataFrame:
    """Cast text columns to long, double, boolean or timestamp when every non-null value fits."""
    cols = df.columns
    checks = []
    for i, c in enumerate(cols):
        v = q(c)
        nn = v.isNotNull()
        checks += [
            F.count(v).alias(f"n{i}"),
            F.count_if(nn & v.try_cast("long").isNotNull()).alias(f"l{i}"),
            F.count_if(nn & v.try_cast("double").isNotNull()).alias(f"d{i}"),
            F.count_if(nn & F.lower(v).isin("true", "false")).alias(f"b{i}"),
            F.count_if(nn & v.try_cast("timestamp_ntz").isNotNull()).alias(f"t{i}"),
        ]
    row = df.agg(*checks).first()
    out = []
    for i, c in enumerate(cols):
        n = row[f"n{i}"]
        if n and row[f"l{i}"] == n:
            out.append(q(c).try_cast("long").alias(c))
        elif n and row[f"d{i}"] == n:
            out.append(q(c).try_cast("double").alias(c))
        elif n and row[f"b{i}"] == n:
            out.append((F.lower(q(c)) == "true").alias(c))
        elif n and row[f"t{i}"] == n:
            out.append(q(c).try_cast("timestamp_ntz").alias(c))
        else:
            out.append(q(c))
    return df.select(*out)


def read_delimited(spark: SparkSession, path: str, sep: str = ",", null_tokens: Sequence[str] = NULL_TOKENS,
                   infer_types: bool = True, multi_line: bool = False) -> DataFrame:
    """A delimited file (or folder of them) with a header row; null tokens become nulls.

    ``multi_line`` allows line breaks inside quoted fields, at the cost of reading each file
    in one task.
    """
    raw = (spark.read.option("header", True).option("sep", sep).option("quote", '"').option("escape", '"')
           .option("multiLine", multi_line).option("inferSchema", False).option("encoding", "UTF-8").csv(path))
    raw = raw.toDF(*[c.lstrip("﻿") for c in raw.columns])
    tokens = list(null_tokens)
    texts = raw.select(*[F.when(q(c).isin(*tokens), F.lit(None).cast("string")).otherwise(q(c)).alias(c) for c in raw.columns])
    texts = clean_names(texts)
    return _infer_types(texts) if infer_types else texts


def read_csv(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    return read_delimited(spark, path, ",", **kwargs)


def read_tsv(spark: SparkSession, path: str, **kwargs) -> DataFrame:
    return read_delimited(spark, path, "\t", **kwargs)


def flatten(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields become top-level columns named by their dotted path."""
    cols = []

    def walk(prefix: str, dt: T.DataType, ref):
        if isinstance(dt, T.StructType) and dt.fields:
            for f in dt.fields:
                walk(f"{prefix}{sep}{f.name}" if prefix else f.name, f.dataType, ref[f.name] if ref is not None else q(f.name))
        else:
            cols.append(ref.alias(prefix))

    for f in df.schema.fields:
        walk(f.name, f.dataType, q(f.name))
    return df.select(*cols)


def read_json(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """JSON records (an array of objects per file, or one object per line) with nested objects flattened."""
    df = spark.read.option("multiLine", multi_line).json(path)
    if "_corrupt_record" in df.columns and len(df.columns) == 1:
        raise ValueError(f"no JSON records could be read from {path}")
    return clean_names(flatten(df))


def load(spark: SparkSession, path: str | None = None, jdbc_url: str | None = None, query: str | None = None,
         table: str | None = None, sheet: str | None = None, properties: dict[str, str] | None = None) -> DataFrame:
    """Load one table: a file wins over a query, a query over a table.

    Files are read by lower-cased extension (.csv, .tsv, .json, .jsonl, .parquet, .xlsx,
    .db/.sqlite/.sqlite3); other extensions and empty results are refused. Delimited files
    are read allowing line breaks inside quotes (so each file is one task); for a single very
    large file without them, call :func:`read_delimited` with ``multi_line=False`` to split it. Column names
    are stripped (colliding names are refused) and NaN becomes null.
    """
    if path:
        ext = extension(path.rstrip("/"))
        if ext == ".csv":
            df = read_csv(spark, path, multi_line=True)
        elif ext == ".tsv":
            df = read_tsv(spark, path, multi_line=True)
        elif ext == ".json":
            df = read_json(spark, path, multi_line=True)
        elif ext == ".jsonl":
            df = read_json(spark, path, multi_line=False)
        elif ext == ".parquet":
            df = clean_names(spark.read.parquet(path))
        elif ext == ".xlsx":
            from tablescope.sources.workbooks import read_workbooks

            rows, errors = read_workbooks(spark, path, sheet)
            keys = [r[0] for r in rows.select(F.explode(F.map_keys("fields"))).distinct().collect()]
            df = rows.select(*[F.col("fields")[k].alias(k) for k in sorted(keys)])
        elif ext in (".db", ".sqlite", ".sqlite3"):
            from tablescope.sources.sqlite import read_sqlite_files

            rows, errors = read_sqlite_files(spark, path, table)
            keys = [r[0] for r in rows.select(F.explode(F.map_keys("fields"))).distinct().collect()]
            df = rows.select(*[F.col("fields")[k].alias(k) for k in sorted(keys)])
        else:
            raise UnsupportedFormat(f"unsupported file type {ext!r}")
    elif jdbc_url and query:
        from tablescope.sources.jdbc import read_jdbc_query

        df = read_jdbc_query(spark, jdbc_url, query, properties)
    elif jdbc_url and table:
        from tablescope.sources.jdbc import read_jdbc_table

        df = read_jdbc_table(spark, jdbc_url, table, properties=properties)
    else:
        raise ValueError("give a file path, or a database URL with a query or a table")
    df = nan_to_null(clean_names(df))
    if df.isEmpty():
        raise EmptyTableError("the source holds no rows")
    return df
