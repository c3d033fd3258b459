"""Cleaning, statistics, outliers and correlations against plain pandas and NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tablescope.operators import correlation as CR
from tablescope.operators import outliers as OU
from tablescope.operators import profile as PR


def test_describe_and_shape(spark):
    vals = [1.0, 2.0, 4.0, 8.0, 30.0, 31.0, 100.0]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    shape = PR.distribution_shape(df, ["x"]).first()
    assert (shape["skewness"], shape["kurtosis"], shape["shape"]) == (1.9918, 4.1979, "right-skewed")
    d = PR.describe_numeric(df, ["x"]).first()
    s = pd.Series(vals)
    assert d["median"] == s.median() and d["std"] == round(s.std(), 4) and d["range"] == 99.0
    const = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    assert PR.describe_numeric(const, ["x"]).count() == 0


def test_iqr_and_zscore(spark):
    rng = np.random.default_rng(3)
    vals = list(rng.normal(size=500)) + [12.0, -9.0]
    df = spark.createDataFrame([(float(v),) for v in vals], "x double")
    row = OU.iqr_outliers(df, ["x"]).where("column_name = 'x'").first()
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert row["outliers"] == sum(1 for v in vals if v < lo or v > hi)
    z = OU.zscore_outliers(df, ["x"]).first()
    s = pd.Series(vals)
    assert z["outliers"] == int(((s - s.mean()).abs() / s.std() > 3).sum())


def test_pearson_and_spearman(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=100)
    y = 2 * x + rng.normal(0, 0.3, size=100)
    z = rng.normal(10, 5, size=100)
    pdf = pd.DataFrame({"x": x, "y": y, "z": z})
    pdf.loc[3, "y"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("y", F.nanvl("y", F.lit(None).cast("double")))
    m = {(r["column_a"], r["column_b"]): r["correlation"] for r in CR.correlation_matrix(df, ["x", "y", "z"]).collect()}
    assert m[("x", "y")] == round(pdf["x"].corr(pdf["y"]), 4) and m[("x", "y")] > 0.8
    s = {(r["column_a"], r["column_b"]): r["correlation"] for r in CR.spearman_matrix(df, ["x", "y", "z"]).collect()}

    def spearman(a, b):
        pair = pdf[[a, b]].dropna().rank(method="average")
        return round(pair[a].corr(pair[b]), 4)

    assert s[("x", "z")] == spearman("x", "z")
    assert s[("y", "x")] == spearman("x", "y")
    one = spark.createDataFrame([(float(i),) for i in range(5)], "only_col double")
    assert CR.correlation_matrix(one, ["only_col"]).count() == 0


def _kendall_brute(x, y):
    n = len(x)
    nc = nd = n1 = n2 = 0
    for i in range(n):
        for j in range(i + 1, n):
            dx, dy = np.sign(x[i] - x[j]), np.sign(y[i] - y[j])
            if dx == 0:
                n1 += 1
            if dy == 0:
                n2 += 1
            if dx * dy > 0:
                nc += 1
            elif dx * dy < 0:
                nd += 1
    n0 = n * (n - 1) / 2
    return (nc - nd) / np.sqrt((n0 - n1) * (n0 - n2))


def test_kendall_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(0, 12, 300).astype(float)            # many ties
    y = (x + rng.integers(0, 5, 300)).astype(float)
    z = rng.normal(size=300)
    pdf = pd.DataFrame({"x": x, "y": y, "z": z})
    pdf.loc[7, "z"] = np.nan
    df = spark.createDataFrame(pdf).withColumn("z", F.nanvl("z", F.lit(None).cast("double")))
    m = {(r["column_a"], r["column_b"]): r["correlation"] for r in CR.kendall_matrix(df, ["x", "y", "z"]).collect()}
    assert m[("x", "y")] == round(_kendall_brute(x, y), 4)
    keep = ~pdf["z"].isna()
    assert m[("z", "x")] == round(_kendall_brute(pdf["x"][keep].to_numpy(), pdf["z"][keep].to_numpy()), 4)
    assert m[("x", "x")] == 1.0


def test_discordant_pairs_within_and_between_ranges(spark):
    rng = np.random.default_rng(4)
    points = [(p, float(a), float(b), int(rng.integers(1, 4))) for p in range(2) for a in range(12) for b in range(9) if rng.random() < 0.6]
    cells = spark.createDataFrame(points, "pair int, a double, b double, w long")
    want = {p: sum(v * w for q, a, b, v in points for r, c, d, w in points if q == r == p and a < c and b > d) for p in range(2)}
    for ranges in (1, 7):
        assert {r["pair"]: r["nd"] for r in CR.discordant_pairs(cells, ranges).collect()} == want
