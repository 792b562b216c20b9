"""Additive time-series model fitted per series, predicted in the JVM.

The model follows the decomposable form of Taylor and Letham (2018):

    y(t) = m + k*t + sum_j delta_j * max(t - c_j, 0) + X_season(ds) . beta + noise

with ``t`` the history scaled to [0, 1], up to 25 changepoints ``c_j`` evenly
spaced over the first 80% of observations, and Fourier seasonality (period
365.25 with order 10, period 7 with order 3).  ``y`` is scaled by its largest
magnitude.  The MAP fit uses a Laplace prior (scale 0.05) on ``delta``, normal
priors (scale 10) on ``beta`` and (scale 5) on ``m`` and ``k``, solved by
iteratively reweighted ridge regression with the noise variance re-estimated
each round.

Scale design:

* Spark first reduces each series to one row per date with the count, sum and
  sum of squares of its observations.  These are sufficient statistics for
  the weighted least-squares fit, so repeated dates cost nothing and a group
  is bounded by the number of calendar days, however skewed the input is.
* ``applyInPandas`` fits every series in parallel and returns one
  coefficient row per series (too-short series get a status instead).
* Prediction is pure column arithmetic over those rows (``zip_with`` and
  ``aggregate``), so forecasts never leave the JVM.

Bounds are a deterministic 80% interval: ``yhat +- 1.2816 * y_scale *
sqrt(sigma^2 + 2*S*b^2*h^3/3)`` where the second term is the variance that
future slope changes (rate ``S`` per unit of scaled time, Laplace magnitude
``b`` = mean |delta|) add ``h`` scaled-time units past the end of history.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

YEARLY = (365.25, 10)
WEEKLY = (7.0, 3)
N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
DELTA_SCALE = 0.05
SEASON_SCALE = 10.0
TREND_SCALE = 5.0
Z80 = 1.2815515655446004  # two-sided 80% normal quantile

MODEL_SCHEMA = (
    "series string, status string, n_obs bigint, start_day int, span_days double, y_scale double, "
    "k double, m double, changepoints array<double>, deltas array<double>, beta array<double>, "
    "sigma double, delta_mean double, yearly boolean, weekly boolean"
)


# -- features (shared by Spark expressions and the numpy fit) -----------------------------
def fourier_column(day: Column, period: float, order: int) -> Column:
    """[sin(2 pi k t / P), cos(2 pi k t / P)] for k = 1..order, t = days since epoch."""
    t = day.cast("double")
    pairs = F.transform(
        F.sequence(F.lit(1), F.lit(order)),
        lambda k: F.array(
            F.sin(F.lit(2 * math.pi) * k * t / F.lit(period)),
            F.cos(F.lit(2 * math.pi) * k * t / F.lit(period)),
        ),
    )
    return F.flatten(pairs)


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        x = 2.0 * math.pi * k * days / period
        cols.append(np.sin(x))
        cols.append(np.cos(x))
    return np.column_stack(cols) if cols else np.zeros((len(days), 0))


# -- per-series fit --------------------------------------------------------------------
def _changepoints(days: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Changepoint days at evenly spaced observation ranks in the first 80%."""
    n_rows = int(counts.sum())
    hist = int(math.floor(n_rows * CHANGEPOINT_RANGE))
    n_cp = min(N_CHANGEPOINTS, hist - 1)
    if n_cp <= 0:
        return np.zeros(0)
    ranks = np.linspace(0, hist - 1, n_cp + 1).round().astype(np.int64)[1:]
    ends = np.cumsum(counts)
    return days[np.searchsorted(ends, ranks, side="right")].astype(float)


def fit_one(days, counts, sums, squares, max_abs, yearly: bool, weekly: bool) -> dict:
    """MAP fit of one series from per-date statistics (dates sorted ascending)."""
    days = np.asarray(days, dtype=float)
    counts = np.asarray(counts, dtype=float)
    n_obs = float(counts.sum())
    y_scale = float(np.max(max_abs)) if len(max_abs) else 0.0
    if y_scale == 0.0:
        y_scale = 1.0
    start = days[0]
    span = max(days[-1] - start, 1.0)
    t = (days - start) / span
    cps = (_changepoints(days, counts) - start) / span
    season = []
    if yearly:
        season.append(_fourier(days, *YEARLY))
    if weekly:
        season.append(_fourier(days, *WEEKLY))
    S = np.column_stack(season) if season else np.zeros((len(days), 0))
    hinge = np.maximum(t[:, None] - cps[None, :], 0.0) if len(cps) else np.zeros((len(days), 0))
    X = np.column_stack([np.ones_like(t), t, hinge, S])
    n_cp, n_s = hinge.shape[1], S.shape[1]
    xtwx = X.T @ (X * counts[:, None])
    xtws = X.T @ (sums / y_scale)
    sum_sq = float(np.sum(squares)) / (y_scale * y_scale)
    theta = np.zeros(X.shape[1])
    sigma2 = max(sum_sq / n_obs - (float(np.sum(sums)) / y_scale / n_obs) ** 2, 1e-4)
    delta_abs = np.full(n_cp, DELTA_SCALE)
    for _ in range(60):
        d = np.concatenate(
            [
                [sigma2 / TREND_SCALE**2, sigma2 / TREND_SCALE**2],
                sigma2 / (DELTA_SCALE * np.maximum(delta_abs, 1e-6)),
                np.full(n_s, sigma2 / SEASON_SCALE**2),
            ]
        )
        new = np.linalg.solve(xtwx + np.diag(d), xtws)
        rss = sum_sq - 2.0 * new @ xtws + new @ xtwx @ new
        sigma2 = max(rss / n_obs, 1e-6)
        delta_abs = np.abs(new[2 : 2 + n_cp])
        done = np.max(np.abs(new - theta)) < 1e-9
        theta = new
        if done:
            break
    deltas = theta[2 : 2 + n_cp]
    return {
        "n_obs": int(n_obs),
        "start_day": int(start),
        "span_days": float(span),
        "y_scale": y_scale,
        "m": float(theta[0]),
        "k": float(theta[1]),
        "changepoints": [float(c) for c in cps],
        "deltas": [float(x) for x in deltas],
        "beta": [float(x) for x in theta[2 + n_cp :]],
        "sigma": float(math.sqrt(sigma2)),
        "delta_mean": float(np.mean(np.abs(deltas))) + 1e-8 if n_cp else 0.0,
    }


def _fit_group_fn(yearly: bool, weekly: bool):
    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        series = pdf["series"].iloc[0]
        n_obs = int(pdf["n"].sum())
        row = {"series": series, "n_obs": n_obs, "yearly": yearly, "weekly": weekly}
        if n_obs < 2:
            row["status"] = "too_short"
        else:
            row.update(
                fit_one(
                    pdf["day"].to_numpy(), pdf["n"].to_numpy(), pdf["sy"].to_numpy(),
                    pdf["syy"].to_numpy(), pdf["max_abs"].to_numpy(), yearly, weekly,
                )
            )
            row["status"] = "ok"
        cols = [f.strip().split(" ", 1)[0] for f in MODEL_SCHEMA.split(", ")]
        return pd.DataFrame([{c: row.get(c) for c in cols}], columns=cols)

    return fit_group


def daily_statistics(observations: DataFrame) -> DataFrame:
    """(series, day, n, sy, syy, max_abs) from rows (series, ds, y) with y not NULL."""
    return (
        observations.where(F.col("y").isNotNull())
        .groupBy("series", F.unix_date("ds").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("y").alias("sy"),
            F.sum(F.col("y") * F.col("y")).alias("syy"),
            F.max(F.abs("y")).alias("max_abs"),
        )
    )


def fit_statistics(stats: DataFrame, yearly: bool = True, weekly: bool = False) -> DataFrame:
    """One model row per series of :func:`daily_statistics` rows; all fit in one job."""
    return stats.groupBy("series").applyInPandas(_fit_group_fn(yearly, weekly), MODEL_SCHEMA)


def fit_models(observations: DataFrame, yearly: bool = True, weekly: bool = False) -> DataFrame:
    """One model row per series of ``observations`` (series, ds, y); all fit in one job."""
    return fit_statistics(daily_statistics(observations), yearly, weekly)


# -- prediction in the JVM -----------------------------------------------------------
def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)


def predict(models: DataFrame, dates: DataFrame) -> DataFrame:
    """Predictions for rows (series, ds) joined to fitted models on series.

    Adds yhat, yhat_lower, yhat_upper, plus the noise and trend-change
    standard deviations (in units of y) behind the bounds.
    """
    day = F.unix_date("ds")
    t = (day - F.col("start_day")).cast("double") / F.col("span_days")
    hinges = F.transform("changepoints", lambda c: F.greatest(t - c, F.lit(0.0)))
    trend = F.col("m") + F.col("k") * t + _dot(hinges, F.col("deltas"))
    features = F.concat(
        F.when(F.col("yearly"), fourier_column(day, *YEARLY)).otherwise(F.array().cast("array<double>")),
        F.when(F.col("weekly"), fourier_column(day, *WEEKLY)).otherwise(F.array().cast("array<double>")),
    )
    seasonal = _dot(features, F.col("beta"))
    h = F.greatest(t - F.lit(1.0), F.lit(0.0))
    trend_var = F.lit(2.0) * F.size("changepoints") * F.col("delta_mean") ** 2 * h**3 / F.lit(3.0)
    scale = F.col("y_scale")
    yhat = (trend + seasonal) * scale
    half = F.lit(Z80) * scale * F.sqrt(F.col("sigma") ** 2 + trend_var)
    ok = models.where(F.col("status") == "ok")
    return dates.join(ok, "series").select(
        "series",
        "ds",
        yhat.alias("yhat"),
        (yhat - half).alias("yhat_lower"),
        (yhat + half).alias("yhat_upper"),
        (F.col("sigma") * scale).alias("noise_sd"),
        (F.sqrt(trend_var) * scale).alias("trend_sd"),
    )


def future_dates(observations: DataFrame, periods: int) -> DataFrame:
    """(series, ds, is_future): distinct history dates plus ``periods`` days after the last."""
    if periods < 0:
        raise ValueError("periods must not be negative")
    hist = observations.where(F.col("y").isNotNull()).select("series", "ds").distinct()
    out = hist.withColumn("is_future", F.lit(False))
    if periods == 0:
        return out
    last = hist.groupBy("series").agg(F.max("ds").alias("_last"))
    fut = last.select(
        "series",
        F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", periods))).alias("ds"),
        F.lit(True).alias("is_future"),
    )
    return out.unionByName(fut)


def statistics_horizon(stats: DataFrame, periods: int) -> DataFrame:
    """(series, ds): the ``periods`` days after each series' last day in ``stats``."""
    if periods < 0:
        raise ValueError("periods must not be negative")
    last = stats.groupBy("series").agg(F.date_from_unix_date(F.max("day")).alias("_last"))
    return last.select(
        "series", F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", periods))).alias("ds")
    ).where(F.lit(periods) > 0)


def horizon_dates(observations: DataFrame, periods: int) -> DataFrame:
    """Only the ``periods`` future days after each series' last observed date."""
    return future_dates(observations, periods).where("is_future").select("series", "ds")
