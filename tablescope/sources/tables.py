"""Reading stored tables for analysis.

Column names are stripped of surrounding white space (case kept); names that collide
after stripping or case folding are refused. NaN in float and double columns becomes
null on entry, because Spark counts NaN as a value while the analysis treats it as
missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.functions.columns import nan_to_null, q


class EmptyTableError(ValueError):
    """Raised when a table holds no rows."""


class ColumnNameCollisionError(ValueError):
    """Raised when two column names collide after stripping or case folding."""


def clean_names(df: DataFrame) -> DataFrame:
    """Strip column names; refuse names that collide after stripping or case folding."""
    stripped = [c.strip() for c in df.columns]
    folded = [c.lower() for c in stripped]
    if len(set(folded)) != len(folded):
        seen, dup = set(), []
        for c in folded:
            if c in seen:
                dup.append(c)
            seen.add(c)
        raise ColumnNameCollisionError(f"column names collide after stripping or case folding: {sorted(set(dup))}")
    if stripped == df.columns:
        return df
    return df.select(*[q(c).alias(n) for c, n in zip(df.columns, stripped)])


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table as stored, names stripped, NaN as null."""
    return nan_to_null(clean_names(spark.read.parquet(path)))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` from a folder of ``<name>.parquet`` tables."""
    return read_table(spark, table_path(data_dir, name))


def read_parquet_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per named table: rows, columns and stripped column names; empty tables are refused."""
    frames = []
    for name, path in paths.items():
        df = read_table(spark, path)
        if df.isEmpty():
            raise EmptyTableError(f"table {name!r} has no rows")
        frames.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows",
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
            F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
        ))
    out = frames[0]
    for fr in frames[1:]:
        out = out.unionByName(fr)
    return out


def union_tables(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for fr in frames[1:]:
        out = out.unionByName(fr)
    return out
