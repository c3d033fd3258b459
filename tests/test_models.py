"""Models and sequences: forecasts, isolation forest, KPI growth, charts, intents."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tablescope.operators import anomaly as AN
from tablescope.operators import charts as CH
from tablescope.operators import kpi as K
from tablescope.operators import query as Q
from tablescope.operators import timeseries as TS


def test_holt_fixed_parameters_exact():
    y = np.array([3.0, 5.0, 4.0, 8.0, 9.0, 12.0])
    a, b = 0.5, 0.3
    level, trend = y[0], y[1] - y[0]
    for t in range(1, len(y)):
        new = a * y[t] + (1 - a) * (level + trend)
        trend = b * (new - level) + (1 - b) * trend
        level = new
    want = level + trend * np.arange(1, 7)
    assert np.allclose(TS.fit_holt(y, params=(a, b)), want)


def test_holt_winters_recovers_noiseless_pattern():
    m = 12
    t = np.arange(5 * m)
    season = 10 * np.sin(2 * np.pi * np.arange(m) / m)
    y = 100 + 2 * t + season[t % m]
    fut = TS.fit_holt_winters(y, m)
    t2 = np.arange(len(y), len(y) + 6)
    want = 100 + 2 * t2 + season[t2 % m]
    assert np.all(np.abs(fut - want) <= 0.01 * np.abs(want))


def test_series_preparation(spark):
    # Weekly series with a missing week and a restated week; a monthly series; a too-short one.
    sundays = [dt.date(2024, 1, 7) + dt.timedelta(weeks=i) for i in range(10)]
    rows = [(1, d, float(i)) for i, d in enumerate(sundays) if i != 4] + [(1, sundays[2], 4.0)]
    rows += [(2, dt.date(2023, m, 1), float(m)) for m in range(1, 13)]
    rows += [(3, dt.date(2024, 1, 1), 1.0), (3, dt.date(2024, 1, 2), None)]
    df = spark.createDataFrame(rows, "series_id long, period_date date, net_sales double")
    freq = {r["series_id"]: r for r in TS.infer_frequency(df, "series_id", "period_date", "net_sales").collect()}
    assert freq[1]["frequency"] == "W" and freq[2]["frequency"] == "MS" and freq[3]["frequency"] == "D"
    f = TS.infer_frequency(df, "series_id", "period_date", "net_sales").cache()
    res = TS.resample(df, f, "series_id", "period_date", "net_sales")
    filled = TS.interpolate_gaps(res, "series_id").where("series_id = 1").orderBy("period").toPandas()
    assert len(filled) == 10
    assert filled.loc[2, "value"] == 3.0               # restated week averaged (2 and 4)
    assert filled.loc[4, "value"] == (3.0 + 5.0) / 2   # gap filled by position
    assert filled.loc[4, "filled"]


def test_isolation_forest_flags_planted_points(spark):
    rng = np.random.default_rng(0)
    pts = [(f"r{i}", float(a), float(b)) for i, (a, b) in enumerate(rng.normal(size=(200, 2)))]
    pts += [("out1", 50.0, 50.0), ("out2", -50.0, -50.0)]
    df = spark.createDataFrame(pts, "id string, a double, b double")
    out = AN.isolation_forest(df, ["a", "b"], "id", contamination=0.02).toPandas().set_index("id")
    assert out.loc["out1", "is_anomaly"] and out.loc["out2", "is_anomaly"]
    again = AN.isolation_forest(df.repartition(3), ["a", "b"], "id", contamination=0.02).toPandas().set_index("id")
    assert np.allclose(out.sort_index()["anomaly_score"], again.sort_index()["anomaly_score"])
    tiny = spark.createDataFrame([("a", 1.0, 2.0), ("b", 2.0, 1.0), ("c", 3.0, 3.0)], "id string, a double, b double")
    assert AN.isolation_forest(tiny, ["a", "b"], "id").where("is_anomaly").count() == 0


def test_kpi_growth_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    n = 400
    days = rng.integers(0, 30, n)
    pdf = pd.DataFrame({
        "d": [(dt.date(2024, 1, 1) + dt.timedelta(days=int(x))).isoformat() for x in days],
        "loaded": [dt.datetime(2024, 1, 1) + dt.timedelta(seconds=int(s)) for s in rng.integers(0, 10**6, n)],
        "uid": [f"u{i:04d}" for i in range(n)],
        "v": rng.normal(100, 10, n),
    })
    df = spark.createDataFrame(pdf).withColumn("loaded", F.col("loaded").cast("timestamp_ntz"))
    got = K.kpi_growth(df, ["v"], "d", ["loaded", "uid"]).first()
    s = pdf.assign(t=pd.to_datetime(pdf["d"])).sort_values(["t", "loaded", "uid"])
    first = s["v"].iloc[: n // 2].sum()
    second = s["v"].iloc[n // 2:].sum()
    assert abs(got["first_half_sum"] - first) < 1e-6
    assert got["growth"] == round(100 * (second - first) / abs(first), 2)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 10]], "x double")
    h = CH.histogram(df, "x", 30).orderBy("bin").toPandas()
    assert len(h) == 30 and h["count"].sum() == 5 and h["count"].iloc[-1] == 1
    same = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    h1 = CH.histogram(same, "x", 30).toPandas()
    assert len(h1) == 1 and h1["count"].iloc[0] == 2


def test_intent_routing(spark):
    orders = spark.createDataFrame([("A", 1.0, "East")], "Category string, Sales double, Region string")
    intents = spark.createDataFrame([
        (1, "TOP_N", "Sales", "Category", None, 3), (2, "top_n", "Sales", None, None, 0),
        (3, "aggregate", "Sales", None, "median", 5), (4, "filter_count", None, None, None, 5),
        (5, "correlation", "Sales", "Region", None, 5), (6, None, None, None, None, None),
        (7, "describe", "Nope", None, None, 5),
    ], "intent_id long, intent string, column_name string, group_by string, agg string, n int")
    r = {x["intent_id"]: x for x in Q.validate_intents(intents, orders.columns, ["Sales"]).collect()}
    assert r[1]["route"] == "top_groups" and r[1]["intent"] == "top_n"
    assert r[2]["route"] == "top_rows" and r[2]["n"] == 5
    assert r[3]["route"] == "scalar_aggregate"
    assert r[4]["route"] == "unsupported"
    assert r[5]["route"] == "pair_correlation"
    assert r[6]["route"] == "dataset_summary"
    assert r[7]["column_name"] is None


def test_shapiro_wilk_rates():
    from tablescope.operators.normality import shapiro_wilk

    rng = np.random.default_rng(11)
    normal_p = [shapiro_wilk(rng.normal(size=60))[1] for _ in range(300)]
    skewed_p = [shapiro_wilk(rng.exponential(size=60))[1] for _ in range(100)]
    assert 0.02 <= np.mean(np.array(normal_p) < 0.05) <= 0.09      # false-positive rate near 5%
    assert np.mean(np.array(skewed_p) < 0.05) > 0.9                  # power against skewed data
    w, p = shapiro_wilk([1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, 10.0])
    assert 0.95 < w <= 1.0 and p > 0.5


def test_normality_per_group(spark):
    rng = np.random.default_rng(2)
    rows = [(1, float(v)) for v in rng.normal(size=40)] + [(2, float(v)) for v in rng.exponential(size=600)]
    rows += [(3, 1.0)] * 10 + [(4, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "series_id long, net_sales double")
    from tablescope.operators.normality import normality_test

    out = {r["series_id"]: r for r in normality_test(df, "series_id", "net_sales").collect()}
    assert out[1]["status"] == "tested" and out[1]["n"] == 40
    assert out[2]["n"] == 600 and out[2]["is_normal"] is False      # tested on a 500-row sample
    assert out[3]["status"] == "skipped" and out[4]["status"] == "skipped"
