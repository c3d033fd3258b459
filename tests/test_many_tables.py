"""Analysis of many uploaded files at once, against figures worked out by hand or per file. All files are made up for the test."""

from __future__ import annotations

import json
import statistics

import numpy as np
import pytest

from tablescope.operators.many_tables import analyze_tables
from tablescope.sources.bodies import read_uploads

ORDERS = "order_id,Unit Price,qty,paid,note,joined,fee\n" + "".join(
    f"A{k},{'$' if k % 2 else '€'}{k}.50,{k if k % 7 else 'NA'},{'yes' if k % 3 else 'no'}, n{k % 4} ,2024-01-{k % 28 + 1:02d},\n" for k in range(60)
)


def analyze(spark, files):
    uploads = spark.createDataFrame([(k, name, body) for k, (name, body) in enumerate(files)], "upload_id long, file_name string, body string")
    found = read_uploads(uploads)
    return {(r.file, r.ordinal): r for r in analyze_tables(found.cells).collect()}, {r.file: r for r in found.files.collect()}


def test_types_gaps_and_figures(spark):
    repeated = ORDERS + ORDERS.splitlines()[-1].replace(" n3 ", "n3") + "\n"
    rows, files = analyze(spark, [("orders.CSV", repeated)])
    assert files[0].n_rows == 61
    assert [rows[0, k].semantic_type for k in range(7)] == ["identifier", "currency", "numeric", "boolean", "categorical", "datetime", "currency"]
    assert [rows[0, k].column_type for k in range(7)] == ["string", "string", "bigint", "string", "string", "string", "double"]
    quantity = [k for k in range(60) if k % 7]
    middle = statistics.median(quantity)
    assert (rows[0, 2].missing, rows[0, 2].distinct_count, rows[0, 2].median) == (9, len(quantity), middle)
    # the repeated row, which differs in white space only, counts once in figures
    assert rows[0, 2].mean == pytest.approx((sum(quantity) + 9 * middle) / 60)
    assert rows[0, 1].mean == pytest.approx(30.0) and rows[0, 1].distinct_count == 60
    assert (rows[0, 6].missing, rows[0, 6].distinct_count, rows[0, 6].mean, rows[0, 6].median, rows[0, 6].outliers) == (61, 0, None, None, None)
    assert rows[0, 0].mean is None


def test_outliers_use_interpolated_quartiles(spark):
    draw = np.random.default_rng(4)
    columns = [np.round(draw.standard_cauchy(n), 3) for n in (5, 80, 333)]
    rows, _ = analyze(spark, [(f"{k}.tsv", "row\tv\n" + "".join(f"{i}\t{v}\n" for i, v in enumerate(values))) for k, values in enumerate(columns)])
    for k, values in enumerate(columns):
        low, high = np.percentile(values, [25, 75])
        reach = 1.5 * (high - low)
        assert rows[k, 1].outliers == ((values < low - reach) | (values > high + reach)).sum()
    two, _ = analyze(spark, [("a.csv", "v,w\n2,x\n2,y\n9,z\n")])
    assert two[0, 0].outliers is None and two[0, 0].median == 2


def test_json_and_files_that_cannot_be_read(spark):
    records = '[{"n": 1, "n": 2, "ok": true, "s": "NA"}, {"n": 4.5, "s": null, "late": "x"}]'
    by_column = json.dumps({"n": {"0": 3, "1": 5}, "s": {"0": "a", "1": None}})
    files = [("a.json", records), ("b.json", by_column), ("c.json", records[:-9]), ("d.csv", 'a\n"1'), ("e.xml", "<a/>"), ("f.parquet", "text"), ("g.json", "[]"), ("h.csv", "a\n1\n")]
    rows, outcomes = analyze(spark, files)
    assert [outcomes[k].status for k in range(8)] == ["loaded", "loaded", "parse_error", "parse_error", "unsupported", "parse_error", "empty", "loaded"]
    assert all((outcomes[k].error is None) == (outcomes[k].status == "loaded") for k in range(8))
    assert {k for k, _ in rows} == {0, 1, 7}
    assert [(r.column_name, r.column_type, r.missing, r.distinct_count) for r in (rows[0, c] for c in range(4))] == [
        ("n", "double", 0, 2), ("ok", "boolean", 1, 1), ("s", "string", 1, 1), ("late", "string", 1, 1),
    ]
    assert rows[1, 0].mean == 4
    alone, _ = analyze(spark, files[:1])
    assert [alone[0, c] for c in range(4)] == [rows[0, c] for c in range(4)]


def test_no_files(spark):
    assert analyze(spark, [("a.txt", None)])[0] == {}
