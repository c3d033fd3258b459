"""Which charts are recommended, and their plot data. All rows are made up for the test."""

from __future__ import annotations

import datetime

from tablescope.operators.charts import recommend_charts
from tablescope.operators.dashboard import build_dashboard

TYPES = {"day": "datetime", "city": "location", "kind": "categorical", "shop": "categorical", "price": "currency", "units": "numeric", "fee": "currency"}


def test_recommendation_order():
    found = recommend_charts(TYPES, {"kind": 3, "shop": 40}, list(TYPES))
    assert found == [
        (1, "line", "day", "price", None), (2, "line", "day", "units", None), (3, "line", "day", "fee", None),
        (4, "bar", "kind", "price", None), (5, "bar", "kind", "units", None), (6, "treemap", "shop", "price", None), (7, "treemap", "shop", "units", None),
        (8, "pie", "kind", None, None), (9, "histogram", "price", None, None), (10, "histogram", "units", None, None), (11, "histogram", "fee", None, None),
        (12, "box", "kind", "price", None),
    ]
    few = recommend_charts({"a": "numeric", "b": "numeric"}, {}, ["a", "b"])
    assert [chart for _, chart, *_ in few] == ["histogram", "histogram", "correlation_heatmap", "scatter", "pair_plot"]
    assert recommend_charts({"a": "text"}, {}, ["a"]) == []


def test_every_chart_and_one_that_fails(spark):
    rows = [(k, f"2024-02-{28 - k:02d}" if k % 5 else "soon", "ab"[k % 2], f"s{k % 7}", float(k), k * 10) for k in range(20)]
    table = spark.createDataFrame(rows, "id long, day string, kind string, shop string, price double, units long").repartition(3)
    charts = [
        (1, "line", "day", "price", None), (2, "bar", "kind", "price", None), (3, "line", "kind", "price", None), (4, "treemap", "shop", "units", None),
        (5, "pie", "kind", None, None), (6, "histogram", "price", None, None), (7, "box", "kind", "price", None), (8, "correlation_heatmap", None, None, None),
        (9, "scatter", "price", "units", None), (10, "bar", "no such column", "price", None), (11, "pair_plot", None, None, None),
    ]
    points, failures = build_dashboard(table, charts, ["price", "units"], ["id"], "id")
    assert [(r.position, r.chart_type) for r in failures.orderBy("position").collect()] == [(3, "line"), (10, "bar")]
    found = {}
    for r in points.orderBy("position", "point").collect():
        found.setdefault(r.position, []).append(r)
        assert r.point == len(found[r.position])
    assert set(found) == {1, 2, 4, 5, 6, 7, 8, 9, 11}
    dated = sorted((k for k in range(20) if k % 5), reverse=True)
    assert [(r.at, r.value, r.label) for r in found[1]] == [(datetime.datetime(2024, 2, 28 - k), k, None) for k in dated]
    assert [(r.label, r.value) for r in found[2]] == [("b", 100), ("a", 90)]
    shops = {f"s{s}": sum(k * 10 for k in range(20) if k % 7 == s) for s in range(7)}
    assert [(r.label, r.value) for r in found[4]] == sorted(shops.items(), key=lambda item: (-item[1], item[0]))
    assert [(r.label, r.value) for r in found[5]] == [("a", 10), ("b", 10)]
    assert sum(r.value for r in found[6]) == 20 and found[6][0].bin_start == 0 and found[6][-1].bin_end == 19
    assert len(found[7]) == 10 and len(found[9]) == 40 and {r.label for r in found[11]} == {"price", "units"}
