"""Delimited files: quoted cells, rows cut over pieces, types and errors. All files are made up for the test."""

from __future__ import annotations

import csv
import io
import random

import pytest
from tablescope.sources.delimited import body_lines, file_lines, read_delimited


def read(spark, bodies, sep=","):
    frame = spark.createDataFrame(list(enumerate(bodies)), "id long, body string")
    found = read_delimited(frame.selectExpr("id as file"), body_lines(frame, "id", "body"), sep)
    tables = {}
    for r in found.cells.collect():
        tables.setdefault(r.file, {})[r.row_number, r.ordinal] = (r.column_name, r.column_type, r.value)
    return tables, {r.file: r for r in found.files.collect()}


def plain(body, sep):
    """Rows by a parser that reads the whole text in order, or None if it refuses."""
    try:
        rows = [r for r in csv.reader(io.StringIO(body, newline=""), delimiter=sep, strict=True) if r]
    except csv.Error:
        return None
    if any(len(r) > len(rows[0]) for r in rows):
        return None
    return rows


def test_quotes_breaks_and_nulls(spark):
    body = '﻿ name ,"a ""b""",name\r\n\r\n x ,"1,5\n""two"" \r\nlines",NA\n"",-,"null"\n5" pipe\n'
    tables, files = read(spark, [body])
    assert files[0].column_names == ["name", 'a "b"', "name"] and files[0].n_rows == 3
    values = {k: v[2] for k, v in tables[0].items()}
    assert values == {
        (0, 0): " x ", (0, 1): '1,5\n"two" \r\nlines', (0, 2): None, (1, 0): None, (1, 1): "-", (1, 2): None,
        (2, 0): '5" pipe', (2, 1): None, (2, 2): None,
    }


def test_types_fit_all_cells(spark):
    columns = {
        "boolean": ["true", "FALSE", "False"], "bigint": ["1", "-20", "NA"], "double": ["1", "2.5e3", ".5"],
        "string": ["1", "true", "-"],
    }
    header = ",".join([*columns, "nothing", "long"])
    rows = [",".join([*cells, "", "9223372036854775808"]) for cells in zip(*columns.values())]
    tables, _ = read(spark, ["\n".join([header, *rows])])
    types = {name: kind for name, kind, _ in tables[0].values()}
    assert types == {**{k: k for k in columns}, "nothing": "double", "long": "double"}


def test_one_bad_file_leaves_the_others_intact(spark):
    bodies = ["a,b\n1,2\n", "a,b\n1,2,3\n", 'a\n"x"y\n', 'a\n"x\ny\n', "", None, "a,b\n\n", "\n\na\n1"]
    tables, files = read(spark, bodies)
    assert [files[k].status for k in range(8)] == ["loaded", "parse_error", "parse_error", "parse_error", "empty", "empty", "empty", "loaded"]
    assert files[1].error == "a row has 3 cells, the header 2" and files[3].error == "a quoted cell never ends"
    assert set(tables) == {0, 7}


def test_exchanged_separators_give_the_same_cells(spark):
    body = 'k,"a,b",c\n1,"x,\n""y""",\n,,z\n'
    commas, _ = read(spark, [body])
    tabs, _ = read(spark, [body.replace(",", "\t")], "\t")
    assert tabs[0] == {at: tuple(v and v.replace(",", "\t") for v in cell) for at, cell in commas[0].items()}


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path):
    rows = [[str(k), f'line {k}\nof "{k}"' if k % 3 else "plain, text"] for k in range(2000)]
    with open(tmp_path / "big.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file).writerows([["n", "text"], *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = file_lines(spark, str(tmp_path))
        assert lines.select("piece").distinct().count() > 5
        found = read_delimited(lines.select("file"), lines)
        cells = {(r.row_number, r.ordinal): r.value for r in found.cells.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [r.column_names for r in found.files.collect()] == [["n", "text"]]
    assert cells == {(k, c): v for k, row in enumerate(rows) for c, v in enumerate(row)}
