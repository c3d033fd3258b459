"""Shapiro-Wilk normality test per group (Royston 1995, algorithm AS R94).

Each group's values are tested in one ``applyInPandas`` call. Groups larger than
``sample_size`` are tested on a sample of that many rows fixed by a hash of the row
(a ranking window whose limit Spark applies before the shuffle), so a task never holds
more than ``sample_size`` values however large a group grows.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import q

_NORMAL = NormalDist()

# Polynomial coefficients of Royston's approximations (AS R94).
C1 = (0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056)
C2 = (0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633)
C3 = (0.5440, -0.39978, 0.025054, -6.714e-4)
C4 = (1.3822, -0.77857, 0.062767, -0.0020322)
C5 = (-1.5861, -0.31082, -0.083751, 0.0038915)
C6 = (-0.4803, -0.082676, 0.0030302)
G = (-2.273, 0.459)


def _poly(coef, x):
    return sum(c * x ** i for i, c in enumerate(coef))


def shapiro_wilk(values) -> tuple[float, float]:
    """(W, p-value) of the Shapiro-Wilk test for 3 or more values that are not all equal."""
    x = np.sort(np.asarray(values, dtype=float))
    n = len(x)
    if n < 3:
        raise ValueError("need at least 3 values")
    if n == 3:
        a = np.array([-math.sqrt(0.5), 0.0, math.sqrt(0.5)])
    else:
        m = np.array([_NORMAL.inv_cdf((i - 0.375) / (n + 0.25)) for i in range(1, n + 1)])
        m2 = float(np.sum(m * m))
        u = 1.0 / math.sqrt(n)
        an = -m[0] / math.sqrt(m2) + _poly(C1, u)
        a = m / math.sqrt(m2)
        if n > 5:
            an1 = -m[1] / math.sqrt(m2) + _poly(C2, u)
            phi = (m2 - 2 * m[0] ** 2 - 2 * m[1] ** 2) / (1 - 2 * an ** 2 - 2 * an1 ** 2)
            a = m / math.sqrt(phi)
            a[0], a[1], a[-1], a[-2] = -an, -an1, an, an1
        else:
            phi = (m2 - 2 * m[0] ** 2) / (1 - 2 * an ** 2)
            a = m / math.sqrt(phi)
            a[0], a[-1] = -an, an
    centered = x - x.mean()
    w = float(np.dot(a, x) ** 2 / np.dot(centered, centered))
    w = min(w, 1.0)
    if n == 3:
        p = 6.0 / math.pi * (math.asin(math.sqrt(w)) - math.asin(math.sqrt(0.75)))
        return w, max(p, 0.0)
    if n <= 11:
        gamma = _poly(G, n)
        y = -math.log(gamma - math.log1p(-w))
        mu, sigma = _poly(C3, n), math.exp(_poly(C4, n))
    else:
        ln = math.log(n)
        y = math.log1p(-w)
        mu, sigma = _poly(C5, ln), math.exp(_poly(C6, ln))
    return w, 1.0 - _NORMAL.cdf((y - mu) / sigma)


SCHEMA = "key long, n long, w_statistic double, p_value double, is_normal boolean, status string"


def normality_test(df: DataFrame, key: str, value_col: str, min_n: int = 8, max_n: int | None = 5000,
                   sample_size: int = 500, alpha: float = 0.05, row_id: list[str] | None = None) -> DataFrame:
    """(key, n, w_statistic, p_value, is_normal, status) per group of non-null values.

    Tested when ``min_n`` <= n <= ``max_n`` (any n when ``max_n`` is None) and the values are
    not all equal; otherwise status 'skipped'. W and p are rounded to 4 dp.
    """
    from tablescope.session import ship_package

    ship_package(df.sparkSession)
    ident = row_id or df.columns
    rows = df.where(q(value_col).isNotNull() & ~F.isnan(q(value_col).cast("double"))).select(
        q(key).cast("long").alias("key"), q(value_col).cast("double").alias("v"),
        F.xxhash64(*[q(c) for c in ident]).alias("_h"))
    counts = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("key").orderBy("_h", "v")
    sample = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= sample_size).drop("_r", "_h")
    data = sample.join(counts, "key")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        k = int(pdf["key"].iloc[0])
        n = int(pdf["n"].iloc[0])
        vals = pdf["v"].to_numpy(dtype=float)
        ok = n >= min_n and (max_n is None or n <= max_n) and np.ptp(vals) > 0
        if not ok:
            return pd.DataFrame([(k, n, None, None, None, "skipped")], columns=SCHEMA_COLS)
        wstat, p = shapiro_wilk(vals)
        return pd.DataFrame([(k, n, round(wstat, 4), round(p, 4), bool(p > alpha), "tested")], columns=SCHEMA_COLS)

    from tablescope.session import python_parallelism

    spread = data.repartition(python_parallelism(df.sparkSession), "key")
    out = spread.groupBy("key").applyInPandas(run, SCHEMA)
    return out.withColumnRenamed("key", key)


SCHEMA_COLS = ["key", "n", "w_statistic", "p_value", "is_normal", "status"]
