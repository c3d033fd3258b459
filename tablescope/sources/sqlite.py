"""Reading one table from many single-file SQLite databases.

Database files are read with Spark's ``binaryFile`` source; each task opens its files in
memory (no temporary files) and emits the rows. The table is the named one, or the
first by name in each file; a file without it is reported, not skipped silently.
"""

from __future__ import annotations

import sqlite3
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SQLITE_SCHEMA = "source string, row_index long, fields map<string,string>, error string"


def _text(v):
    if v is None:
        return None
    if isinstance(v, bytes):
        return v.hex()
    return str(v)


def read_database_bytes(content: bytes, table: str | None) -> tuple[list[str], list[tuple]]:
    con = sqlite3.connect(":memory:")
    try:
        con.deserialize(content)
        names = [r[0] for r in con.execute("SELECT name FROM sqlite_master WHERE type = 'table' ORDER BY name")]
        if table is None:
            if not names:
                raise LookupError("database holds no table")
            table = names[0]
        elif table not in names:
            raise LookupError(f"table {table!r} not found")
        cur = con.execute('SELECT * FROM "' + table.replace('"', '""') + '"')
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def read_sqlite_files(spark: SparkSession, root: str, table: str | None = None,
                      pattern: str = "*.{db,sqlite,sqlite3}") -> tuple[DataFrame, DataFrame]:
    """(rows, errors): rows as (source, row_index, fields) from every database file under ``root``."""
    from tablescope.session import ship_package

    ship_package(spark)
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
             .load(root).select("path", "content"))

    def run(batches):
        for pdf in batches:
            out = []
            for path, content in zip(pdf["path"], pdf["content"]):
                src = unquote(path)
                try:
                    cols, rows = read_database_bytes(bytes(content), table)
                except Exception as e:
                    out.append({"source": src, "row_index": None, "fields": None, "error": f"{type(e).__name__}: {e}"})
                    continue
                for i, r in enumerate(rows):
                    out.append({"source": src, "row_index": i, "fields": {c: _text(v) for c, v in zip(cols, r)}, "error": None})
            frame = pd.DataFrame(out, columns=["source", "row_index", "fields", "error"], dtype=object)
            frame["row_index"] = frame["row_index"].astype("Int64")
            yield frame

    parsed = files.mapInPandas(run, SQLITE_SCHEMA)
    return (parsed.where(F.col("error").isNull()).drop("error"),
            parsed.where(F.col("error").isNotNull()).select("source", "error"))


def typed(rows: DataFrame, schema: str) -> DataFrame:
    """Rows of :func:`read_sqlite_files` with the given ``name type, ...`` columns cast from text."""
    cols = []
    for part in schema.split(","):
        name, dtype = part.strip().split(None, 1)
        text = F.col("fields")[name]
        if dtype.strip().lower() == "boolean":
            cols.append(F.when(text.isin("1", "True", "true"), True).when(text.isin("0", "False", "false"), False).alias(name))
        else:
            cols.append(text.try_cast(dtype.strip()).alias(name))
    return rows.select("source", "row_index", *cols)
