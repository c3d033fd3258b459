"""Figures that must not depend on ties, size or how rows are split."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tablescope.functions.quantiles import exact_quantiles
from tablescope.operators.correlation import pairs_among, spearman_matrix
from tablescope.operators.query import describe_column
from tablescope.operators.timeseries import fit_holt_winters


def test_quantiles_of_a_column_that_mostly_ties(spark):
    # 60% zeros, then 1 to 8,000: rank 0.5 is a tie, rank 0.9 is the 6,000th of the others.
    df = spark.range(20_001).selectExpr("if(id <= 12000, 0, id - 12000) AS v", "if(id % 2 = 0, 'even', 'odd') AS g")
    got = {r["prob"]: r["value"] for r in exact_quantiles(df, ["v"], [0.0, 0.5, 0.9, 1.0]).collect()}
    assert got == {0.0: 0.0, 0.5: 0.0, 0.9: 6000.0, 1.0: 8000.0}
    grouped = {r["g"]: r["value"] for r in exact_quantiles(df, ["v"], [0.75], ["g"], accuracy=200).collect()}
    values = np.maximum(np.arange(20_001) - 12_000, 0)
    assert grouped == {"even": np.quantile(values[::2], 0.75), "odd": np.quantile(values[1::2], 0.75)}


def test_quantiles_of_few_rows(spark):
    for n in range(1, 12):
        df = spark.range(n).selectExpr("id * id AS v")
        got = [r["value"] for r in exact_quantiles(df, ["v"], [0.05, 0.25, 0.5, 0.95]).orderBy("prob").collect()]
        assert got == pytest.approx(np.quantile(np.arange(n) ** 2, [0.05, 0.25, 0.5, 0.95]))


@pytest.mark.parametrize("season", [4, 7, 12, 52])
@pytest.mark.parametrize("slope", [0.0, 0.5, 8.0])
@pytest.mark.parametrize("seasons", [2, 3])
def test_seasonal_forecast_continues_the_pattern(season, slope, seasons):
    n = season * seasons + 2
    t = np.arange(n + 6)
    y = 200 + slope * t + 20 * np.sin(2 * np.pi * t / season)
    assert fit_holt_winters(y[:n], season, 6) == pytest.approx(y[n:], rel=0.01)


def test_mean_instant_is_the_same_for_every_split(spark):
    start = dt.datetime(2024, 1, 1, 0, 0, 0, 1)
    rows = [(start + dt.timedelta(days=37 * k % 900, microseconds=k),) for k in range(3001)]
    exact = start + sum((r[0] - start for r in rows), dt.timedelta()) / len(rows)
    means = set()
    for parts in (1, 5, 16):
        df = spark.createDataFrame(rows, "t timestamp_ntz").repartition(parts)
        means |= {str(r.asDict()) for r in describe_column(df, "t").collect() if "mean" in r.asDict().values()}
    assert len(means) == 1 and exact.strftime("%Y-%m-%d %H:%M:%S.%f") in means.pop().replace("T", " ")


def test_pairs_of_billions_of_rows(spark):
    assert spark.sql("SELECT 5000000000L AS n").select(pairs_among("n")).first()[0] == 12499999997500000000.0


def test_ranks_that_hardly_differ_still_correlate(spark):
    df = spark.range(100_000).selectExpr("if(id = 7, 1, 0) AS a", "if(id = 7, 3, 2) AS b")
    assert {r["correlation"] for r in spearman_matrix(df, ["a", "b"]).collect()} == {1.0}
