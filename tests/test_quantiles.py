"""Quantiles are exact however the values between two estimates are sorted, and when an estimate misses."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.functions import quantiles

PROBS = [0.0, 0.25, 0.5, 0.9, 1.0]


@pytest.fixture(scope="module")
def groups(spark):
    draw = np.random.default_rng(7)
    values = {"smooth": draw.normal(size=30_000), "tied": draw.integers(0, 3, 20_000).astype(float), "few": np.array([2.0, 1.0]), "one": np.array([5.0])}
    rows = [(name, float(v)) for name, found in values.items() for v in found]
    return values, spark.createDataFrame(rows, "name string, v double").repartition(4).cache()


def check(values, frame):
    found = {(r.name, r.prob): r.value for r in quantiles.exact_quantiles_long(frame, ["name"], PROBS, accuracy=1000).collect()}
    want = {(name, p): float(np.quantile(v, p)) for name, v in values.items() for p in PROBS}
    assert found == pytest.approx(want, rel=1e-12, abs=1e-12)


def test_one_task_for_each_group(groups):
    check(*groups)


def test_values_dealt_over_many_tasks(groups, monkeypatch):
    monkeypatch.setattr(quantiles, "SORTED_AT_ONCE", 10)
    check(*groups)


@pytest.mark.parametrize("shift", [-0.5, 0.5])
def test_estimates_that_miss(groups, monkeypatch, shift):
    honest = quantiles._rank_bounds
    monkeypatch.setattr(quantiles, "_rank_bounds", lambda *args: honest(*args).withColumns({c: F.col(c) + shift for c in ("lo", "hi")}))
    check(*groups)


def test_no_values(groups):
    assert quantiles.exact_quantiles_long(groups[1].limit(0), ["name"], PROBS).count() == 0
