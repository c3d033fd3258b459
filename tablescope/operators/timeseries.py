"""Many time series at once: frequency inference, calendar resampling, positional gap
filling, seasonal period, and forecasts (Holt-Winters, Holt, least-squares line).

Preparation is plain DataFrame work keyed by the series: windows run per series over its
periods (bounded by the calendar), never over the whole table. Only the model fits cross
into Python, one short series per ``applyInPandas`` group.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import q

# Seasonal period of each frequency (yearly series have none).
SEASON_BY_FREQUENCY = {"D": 7, "W": 52, "MS": 12, "QS": 4}

HORIZON = 6


def _frequency(gap) -> F.Column:
    return (F.when(gap.isNull(), "D").when(gap <= 1, "D").when(gap <= 8, "W").when(gap <= 32, "MS")
            .when(gap <= 100, "QS").otherwise("YS"))


def infer_frequency(df: DataFrame, key: str, date_col: str, value_col: str) -> DataFrame:
    """(key, n_rows, median_gap_days, frequency) from the median whole-day gap between
    consecutive rows (repeated dates are zero gaps; the median of an even count is the mean
    of the middle two)."""
    rows = df.where(q(value_col).isNotNull() & q(date_col).isNotNull()).select(
        q(key).alias("_k"), F.to_date(q(date_col)).alias("_d"))
    days = rows.groupBy("_k", "_d").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("_k").orderBy("_d")
    gaps = days.withColumn("_gap", F.datediff(F.col("_d"), F.lag("_d").over(w)))
    per = gaps.groupBy("_k").agg(F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("_distinct"))
    pos = gaps.where(F.col("_gap").isNotNull()).select("_k", "_gap").withColumn(
        "_i", F.row_number().over(Window.partitionBy("_k").orderBy("_gap")) - 1)
    zeros = F.col("n_rows") - F.col("_distinct")
    m = F.col("n_rows") - 1
    idx_lo = F.floor((m - 1) / 2).cast("long")
    idx_hi = F.ceil((m - 1) / 2).cast("long")
    need = per.select("_k", "n_rows", zeros.alias("_z"), idx_lo.alias("_lo"), idx_hi.alias("_hi"))
    j = need.join(pos, "_k", "left")
    pick = j.groupBy("_k", "n_rows", "_z", "_lo", "_hi").agg(
        F.max(F.when(F.col("_i") == F.col("_lo") - F.col("_z"), F.col("_gap"))).alias("_glo"),
        F.max(F.when(F.col("_i") == F.col("_hi") - F.col("_z"), F.col("_gap"))).alias("_ghi"),
    )
    glo = F.when(F.col("_lo") < F.col("_z"), F.lit(0)).otherwise(F.col("_glo"))
    ghi = F.when(F.col("_hi") < F.col("_z"), F.lit(0)).otherwise(F.col("_ghi"))
    med = F.when(F.col("n_rows") >= 2, (glo + ghi) / 2.0)
    return pick.select(F.col("_k").alias(key), F.col("n_rows").cast("long").alias("n_rows"), med.alias("median_gap_days"),
                       _frequency(med).alias("frequency"))


def period_label(d, freq) -> F.Column:
    """Period of a date: weeks (Monday to Sunday) by their Sunday, months, quarters and years by their first day."""
    return (F.when(freq == "W", F.date_add(d, (F.lit(6) - F.weekday(d)).cast("int")))
            .when(freq == "MS", F.trunc(d, "month")).when(freq == "QS", F.trunc(d, "quarter"))
            .when(freq == "YS", F.trunc(d, "year")).otherwise(d))


def _months_per_step(freq) -> F.Column:
    return F.when(freq == "MS", 1).when(freq == "QS", 3).when(freq == "YS", 12)


def _days_per_step(freq) -> F.Column:
    return F.when(freq == "W", 7).otherwise(1)


def shift_period(start, freq, steps) -> F.Column:
    """The period ``steps`` periods after ``start``."""
    months = _months_per_step(freq)
    return F.when(months.isNotNull(), F.add_months(start, (steps * months).cast("int"))).otherwise(
        F.date_add(start, (steps * _days_per_step(freq)).cast("int")))


def steps_between(first, last, freq) -> F.Column:
    months = _months_per_step(freq)
    return F.when(months.isNotNull(), F.round(F.months_between(last, first) / months).cast("int")).otherwise(
        (F.datediff(last, first) / _days_per_step(freq)).cast("int"))


def resample(df: DataFrame, freqs: DataFrame, key: str, date_col: str, value_col: str) -> DataFrame:
    """(key, period, value, n_rows): mean per period on the series' regular calendar, empty periods kept as null."""
    rows = df.where(q(value_col).isNotNull() & q(date_col).isNotNull()).select(
        q(key).alias(key), F.to_date(q(date_col)).alias("_d"), q(value_col).cast("double").alias("_v"))
    f = freqs.select(key, "frequency")
    tagged = rows.join(f, key).withColumn("period", period_label(F.col("_d"), F.col("frequency")))
    means = tagged.groupBy(key, "period").agg(F.avg("_v").alias("value"), F.count(F.lit(1)).alias("n_rows"))
    bounds = means.groupBy(key).agg(F.min("period").alias("_first"), F.max("period").alias("_last")).join(f, key)
    n = steps_between(F.col("_first"), F.col("_last"), F.col("frequency"))
    cal = bounds.select(key, "_first", "frequency", F.explode(F.sequence(F.lit(0), n)).alias("_i")).select(
        key, shift_period(F.col("_first"), F.col("frequency"), F.col("_i")).alias("period"))
    out = cal.join(means, [key, "period"], "left")
    return out.select(key, "period", "value", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def interpolate_gaps(resampled: DataFrame, key: str) -> DataFrame:
    """(key, period, value, filled): linear fill by period position; edges take the nearest value."""
    w = Window.partitionBy(key).orderBy("period")
    s = resampled.withColumn("_pos", F.row_number().over(w))
    known = F.when(F.col("value").isNotNull(), F.struct(F.col("_pos").alias("p"), F.col("value").alias("v")))
    before = F.last(known, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.first(known, ignorenulls=True).over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    s = s.withColumn("_b", before).withColumn("_a", after)
    interp = F.col("_b.v") + (F.col("_a.v") - F.col("_b.v")) * (F.col("_pos") - F.col("_b.p")) / (F.col("_a.p") - F.col("_b.p"))
    val = (F.when(F.col("value").isNotNull(), F.col("value")).when(F.col("_b").isNull(), F.col("_a.v"))
           .when(F.col("_a").isNull(), F.col("_b.v")).otherwise(interp))
    return s.select(key, "period", val.alias("value"), F.col("value").isNull().alias("filled"))


def seasonal_period(freqs: DataFrame, filled: DataFrame, key: str) -> DataFrame:
    """(key, frequency, periods, seasonal_period, fits_seasonal): the lookup season when the
    series covers two seasons; the seasonal fit needs two seasons plus two periods."""
    periods = filled.groupBy(key).agg(F.count(F.lit(1)).alias("periods"))
    lookup = F.create_map(*[x for k, v in SEASON_BY_FREQUENCY.items() for x in (F.lit(k), F.lit(v))])
    j = freqs.select(key, "frequency").join(periods, key)
    m = lookup[F.col("frequency")]
    season = F.when(F.col("periods") >= 2 * m, m)
    return j.select(key, "frequency", F.col("periods").cast("long").alias("periods"), season.cast("int").alias("seasonal_period"),
                    F.coalesce(F.col("periods") >= 2 * season + 2, F.lit(False)).alias("fits_seasonal"))


# ---------------------------------------------------------------- model fits (NumPy, per series)

def holt_sse(y: np.ndarray, alphas: np.ndarray, betas: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum of squared one-step errors of Holt's linear trend for many (alpha, beta) at once.

    Start level y0 and trend y1 - y0. Returns (sse, final level, final trend) per candidate.
    """
    level = np.full(alphas.shape, y[0], dtype=float)
    trend = np.full(alphas.shape, y[1] - y[0], dtype=float)
    sse = np.zeros(alphas.shape)
    for t in range(1, len(y)):
        f = level + trend
        sse += (y[t] - f) ** 2
        new_level = alphas * y[t] + (1 - alphas) * f
        trend = betas * (new_level - level) + (1 - betas) * trend
        level = new_level
    return sse, level, trend


def _grid_search(score, dims: int, coarse: int = 11, rounds: int = 3):
    """Coarse-to-fine search on [0, 1]^dims minimising ``score`` (vectorised over candidates)."""
    lo = np.zeros(dims)
    hi = np.ones(dims)
    best = None
    best_val = np.inf
    for _ in range(rounds):
        axes = [np.linspace(lo[d], hi[d], coarse) for d in range(dims)]
        mesh = np.meshgrid(*axes, indexing="ij")
        cand = np.stack([m.ravel() for m in mesh], axis=1)
        vals = score(cand)
        vals = np.where(np.isfinite(vals), vals, np.inf)
        i = int(np.argmin(vals))
        if vals[i] <= best_val:
            best_val = float(vals[i])
            best = cand[i]
        width = (hi - lo) / (coarse - 1)
        lo = np.clip(best - width, 0, 1)
        hi = np.clip(best + width, 0, 1)
    return best, best_val


def fit_holt(y: np.ndarray, horizon: int = HORIZON, params: tuple[float, float] | None = None) -> np.ndarray:
    """Holt linear-trend forecasts; parameters fitted by least squares unless given."""
    if params is None:
        best, _ = _grid_search(lambda c: holt_sse(y, c[:, 0], c[:, 1])[0], 2, coarse=21)
        a, b = best
    else:
        a, b = params
    _, level, trend = holt_sse(y, np.array([a]), np.array([b]))
    return level[0] + trend[0] * np.arange(1, horizon + 1)


def holt_winters_run(y: np.ndarray, m: int, alphas, betas, gammas):
    """Additive Holt-Winters for many candidates: (sse, level, trend, season state)."""
    n_c = alphas.shape[0]
    first = y[:m].mean()
    second = y[m:2 * m].mean()
    slope = (second - first) / m
    # The first season without its trend; the level starts at that season's end.
    line = first + slope * (np.arange(m) - (m - 1) / 2)
    level = np.full(n_c, line[-1])
    trend = np.full(n_c, slope)
    season = np.tile(y[:m] - line, (n_c, 1))
    sse = np.zeros(n_c)
    for t in range(m, len(y)):
        s = season[:, t % m]
        f = level + trend + s
        sse += (y[t] - f) ** 2
        new_level = alphas * (y[t] - s) + (1 - alphas) * (level + trend)
        trend = betas * (new_level - level) + (1 - betas) * trend
        season[:, t % m] = gammas * (y[t] - new_level) + (1 - gammas) * s
        level = new_level
    return sse, level, trend, season


def fit_holt_winters(y: np.ndarray, m: int, horizon: int = HORIZON) -> np.ndarray:
    """Additive trend and season forecasts with alpha, beta, gamma fitted by least squares."""
    best, _ = _grid_search(lambda c: holt_winters_run(y, m, c[:, 0], c[:, 1], c[:, 2])[0], 3, coarse=11, rounds=4)
    _, level, trend, season = holt_winters_run(y, m, best[:1], best[1:2], best[2:3])
    n = len(y)
    return np.array([level[0] + h * trend[0] + season[0, (n + h - 1) % m] for h in range(1, horizon + 1)])


def fit_linear(y: np.ndarray, horizon: int = HORIZON) -> np.ndarray:
    """Least-squares line over positions 0..n-1, extended to n..n+horizon-1."""
    x = np.arange(len(y), dtype=float)
    slope, intercept = np.polyfit(x, y, 1)
    return intercept + slope * np.arange(len(y), len(y) + horizon)


def next_periods(last: pd.Timestamp, freq: str, horizon: int = HORIZON) -> list:
    step = {"W": pd.DateOffset(weeks=1), "MS": pd.DateOffset(months=1), "QS": pd.DateOffset(months=3),
            "YS": pd.DateOffset(years=1)}.get(freq, pd.DateOffset(days=1))
    return [(pd.Timestamp(last) + step * h).date() for h in range(1, horizon + 1)]


FORECAST_SCHEMA = "series_id long, period date, value double, method string"


def _fit_group(pdf: pd.DataFrame, mode: str) -> pd.DataFrame:
    pdf = pdf.sort_values("period")
    y = pdf["value"].to_numpy(dtype=float)
    sid = int(pdf["series_id"].iloc[0])
    freq = str(pdf["frequency"].iloc[0])
    season = pdf["seasonal_period"].iloc[0]
    fits_seasonal = bool(pdf["fits_seasonal"].iloc[0])
    method = None
    values = None
    try:
        if mode == "holt_winters" or (mode == "auto" and fits_seasonal):
            values = fit_holt_winters(y, int(season))
            method = "holt_winters_seasonal"
        elif mode in ("holt", "auto"):
            values = fit_holt(y)
            method = "holt_linear_trend"
        else:
            values = fit_linear(y)
            method = "linear_regression_fallback"
        if not np.all(np.isfinite(values)):
            raise FloatingPointError("non-finite forecast")
    except Exception:
        values = fit_linear(y)
        method = "linear_regression_fallback"
    periods = next_periods(pdf["period"].iloc[-1], freq)
    return pd.DataFrame({"series_id": sid, "period": periods, "value": np.round(values, 4), "method": method})


def forecast_per_series(filled: DataFrame, season: DataFrame, key: str, mode: str) -> DataFrame:
    """Forecast each series with ``mode`` in {"holt_winters", "holt", "linear", "auto"}.

    ``filled`` holds (key, period, value) from :func:`interpolate_gaps`; ``season`` the
    frequency and seasonal columns. Each series is one ``applyInPandas`` group.
    """
    from tablescope.session import ship_package

    ship_package(filled.sparkSession)
    data = filled.join(season.select(key, "frequency", "seasonal_period", "fits_seasonal"), key).select(
        F.col(key).cast("long").alias("series_id"), "period", "value", "frequency", "seasonal_period", "fits_seasonal")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_group(pdf, mode)

    from tablescope.functions.staging import stage
    from tablescope.session import python_parallelism

    spread = data.repartition(python_parallelism(filled.sparkSession), "series_id")
    # Fits are written once: their result feeds several branches downstream.
    return stage(spread.groupBy("series_id").applyInPandas(run, FORECAST_SCHEMA), "forecasts")


def linear_forecast(filled: DataFrame, key: str, freqs: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Least-squares line per series computed with Spark aggregates; future periods one step apart."""
    w = Window.partitionBy(key).orderBy("period")
    pos = filled.withColumn("_x", (F.row_number().over(w) - 1).cast("double"))
    fit = pos.groupBy(key).agg(
        F.regr_slope("value", "_x").alias("_slope"), F.regr_intercept("value", "_x").alias("_icpt"),
        F.count(F.lit(1)).alias("_n"), F.max("period").alias("_last"),
    ).join(freqs.select(key, "frequency"), key)
    h = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h")
    fut = fit.select(key, "_slope", "_icpt", "_n", "_last", "frequency", h)
    period = shift_period(F.col("_last"), F.col("frequency"), F.col("_h"))
    value = F.round(F.col("_icpt") + F.col("_slope") * (F.col("_n") - 1 + F.col("_h")), 4)
    return fut.select(F.col(key).cast("long").alias("series_id"), period.alias("period"), value.alias("value"),
                      F.lit("linear_regression_fallback").alias("method"))
