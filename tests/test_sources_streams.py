"""Readers and streams: delimited and JSON parsing, SQLite bytes, and a restarted stream."""

from __future__ import annotations

import sqlite3
import tempfile

import pytest
from tablescope.sources import sqlite as SQ


def test_sqlite_bytes():
    with tempfile.NamedTemporaryFile(suffix=".db") as fh:
        con = sqlite3.connect(fh.name)
        con.execute("CREATE TABLE t (a INTEGER, b TEXT)")
        con.executemany("INSERT INTO t VALUES (?, ?)", [(1, "x"), (2, None)])
        con.commit()
        con.close()
        data = open(fh.name, "rb").read()
    cols, rows = SQ.read_database_bytes(data, None)
    assert cols == ["a", "b"] and rows == [(1, "x"), (2, None)]
    with pytest.raises(LookupError):
        SQ.read_database_bytes(data, "missing")


def test_quality_monitor_restart(spark, tmp_path):
    from tablescope.streaming.quality_monitor import run_quality_monitor

    # Three arrival files; the last repeats a row of the first (a duplicate across batches).
    rows = [(i, f"v{i % 3}", None if i % 4 == 0 else float(i)) for i in range(12)]
    df = spark.createDataFrame(rows, "id long, s string, x double")
    src = str(tmp_path / "feed")
    df.where("id < 6").write.parquet(src + "/part1")
    df.where("id >= 6").write.parquet(src + "/part2")
    run = str(tmp_path / "run")
    first = run_quality_monitor(spark, src + "/*", df.schema, run + "/cp", run + "/out").first()
    assert first["total_rows"] == 12 and first["duplicate_rows"] == 0
    df.where("id = 1").write.parquet(src + "/part3")
    again = run_quality_monitor(spark, src + "/*", df.schema, run + "/cp", run + "/out").first()
    assert again["total_rows"] == 13 and again["duplicate_rows"] == 1
    assert again["total_missing_cells"] == 3
