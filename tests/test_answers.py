"""Answers to structured questions and the figures behind types, worked out by hand. All rows are made up for the test."""

from __future__ import annotations

import datetime

import pytest

from tablescope.operators.answers import intent_answers
from tablescope.operators.query import validate_intents

ROWS = [
    ("A", 100, 10.0, "East", 1, datetime.datetime(2024, 1, 2)), ("A", 200, 20.0, "West", 2, None), ("B", 300, None, "East", 3, datetime.datetime(2024, 3, 1)),
    ("B", 400, 40.0, "West", 4, None), ("C", 500, 50.0, "North", 5, None), (None, 600, 60.0, None, 6, datetime.datetime(2023, 5, 5)),
]
SCHEMA = "Category string, Sales long, Profit double, Region string, seq long, at timestamp_ntz"

#: intent, column_name, group_by, agg, n: and the expected (label, value, text) rows
QUESTIONS = {
    ("top_n", "Sales", "Category", None, 2): [("B", 700, None), ("C", 500, None)],
    ("TOP_N", "Sales", "Region", "mean", 9): [("North", 500, None), ("West", 300, None), ("East", 200, None)],
    ("aggregate", "Sales", None, "sum", 5): [("sum", 2100, None)],
    ("aggregate", "Profit", None, "median", 5): [("median", 40, None)],
    ("aggregate", "Region", None, "count", 5): [("count", 5, None)],
    ("aggregate", "Region", None, "max", 5): [],
    ("aggregate", "Sales", "Category", "median", 1): [("C", 500, None), ("B", 350, None), ("A", 150, None)],
    ("aggregate", "Region", "Category", "min", 5): [("C", None, "North"), ("A", None, "East"), ("B", None, "East")],
    ("aggregate", "at", "Category", "max", 5): [("B", None, "2024-03-01T00:00:00"), ("A", None, "2024-01-02T00:00:00"), ("C", None, None)],
    ("aggregate", "Region", "Category", "count", 5): [("A", 2, None), ("B", 2, None), ("C", 1, None)],
    ("aggregate", "Region", "Category", "mean", 5): [],
    ("top_n", "Region", "Category", None, 2): [("East", 2, None), ("West", 2, None)],
    ("top_n", "Profit", None, None, 6): [("6", 60, None), ("5", 50, None), ("4", 40, None), ("2", 20, None), ("1", 10, None), ("3", None, None)],
    ("describe", "Category", None, None, 5): [("count", 5, None), ("unique", 3, None), ("top", None, "A"), ("freq", 2, None)],
    ("correlation", "Sales", "Profit", None, 5): [("correlation", 1, None)],
    ("correlation", "Profit", "Sales", None, 5): [("correlation", 1, None)],
    ("correlation", "Sales", "Sales", None, 5): [("correlation", 1, None)],
    ("correlation", "Sales", "Region", None, 5): [],
    ("filter_count", "Sales", None, None, 5): [],
    ("summary", "Sales", None, "sum", 5): [("rows", 6, "6, Category, Sales, Profit, Region, seq, at")],
    (None, None, None, None, None): [("rows", 6, "6, Category, Sales, Profit, Region, seq, at")],
}


def test_every_route(spark):
    table = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    asked = [question for question in QUESTIONS for _ in range(2)]
    intents = spark.createDataFrame([(k, *question) for k, question in enumerate(asked)], "intent_id long, intent string, column_name string, group_by string, agg string, n int")
    routed = validate_intents(intents, table.columns, ["Sales", "Profit", "seq"])
    found = {}
    for r in intent_answers(table, routed, ["seq"], "seq").orderBy("intent_id", "rank").collect():
        found.setdefault(r.intent_id, []).append((r.label, r.value, r.text))
        assert r["rank"] == len(found[r.intent_id])
    for k, question in enumerate(asked):
        assert found.get(k, []) == QUESTIONS[question], question
