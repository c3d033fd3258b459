"""Round trips through the file readers and the extension-driven loader."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from tablescope.sources import files as FL
from tablescope.sources.tables import EmptyTableError


def test_csv_round_trip_with_tokens(spark, tmp_path):
    # Made-up rows: quoted separators, a line break, null tokens and a padded header name.
    path = tmp_path / "orders.csv"
    path.write_text('id, amount ,note,flag,day\n1,2.5,"a, b",true,2024-01-02\n2,NA,"x\ny",false,2024-01-03\n3,4,-,TRUE,N/A\n')
    df = FL.load(spark, str(path))
    assert df.columns == ["id", "amount", "note", "flag", "day"]
    types = dict(df.dtypes)
    assert types["id"] == "bigint" and types["amount"] == "double" and types["flag"] == "boolean"
    rows = df.orderBy("id").collect()
    assert rows[1]["amount"] is None and rows[2]["note"] == "-" and rows[2]["day"] is None
    assert rows[1]["note"] == "x\ny"


def test_json_records_and_lines(spark, tmp_path):
    recs = [{"a": 1, "b": {"c": "x", "d": 2}}, {"a": 2, "b": {"c": None, "d": 3}}]
    p1 = tmp_path / "r.json"
    p1.write_text(json.dumps(recs))
    df = FL.load(spark, str(p1))
    assert sorted(df.columns) == ["a", "b.c", "b.d"] and df.count() == 2
    p2 = tmp_path / "r.jsonl"
    p2.write_text("\n".join(json.dumps(r) for r in recs))
    assert FL.load(spark, str(p2)).count() == 2


def test_parquet_and_refusals(spark, tmp_path):
    pdf = pd.DataFrame({" a ": [1.0, float("nan")], "b": ["x", "y"]})
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame(pdf).write.parquet(path)
    df = FL.load(spark, path)
    assert df.columns == ["a", "b"] and df.where("a IS NULL").count() == 1
    with pytest.raises(FL.UnsupportedFormat):
        FL.load(spark, str(tmp_path / "x.txt"))
    empty = str(tmp_path / "e.parquet")
    spark.createDataFrame([], "a long").write.parquet(empty)
    with pytest.raises(EmptyTableError):
        FL.load(spark, empty)
