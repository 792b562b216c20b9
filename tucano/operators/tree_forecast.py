"""Forecasts for every node of a tree of places at once, whose parts add up to the whole.

All places share one calendar, so one linear model (a trend that may bend, a
yearly and a weekly season) has the same ``X'X`` for each of them.  It is solved
once; a place adds only its sums ``X'y``, which Spark gathers in one aggregation.
Since the fit is linear in the counts, the forecasts of a node's parts add up to
its own.  Small places can come out below 0, so forecasts are then shared out from
the top: each node splits its forecast among its parts in proportion to theirs,
with those below 0 taken as 0.
"""

from __future__ import annotations

import datetime as _dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tucano.operators.forecast_model import WEEKLY, YEARLY, fourier_column
from tucano.session import stored

EPOCH = _dt.date(1970, 1, 1)
#: The trend may bend at this many days, evenly spaced over the first 80% of history.
BENDS = 12
BEND_RANGE = 0.8
#: Weighs the squares of all coefficients but the constant, per day of history.
RIDGE = 0.001
#: Days of the calendar worked on at a time.
_CHUNK = 100_000


def _bends(first: int, last: int) -> list[float]:
    return [k * BEND_RANGE / BENDS for k in range(1, BENDS + 1)] if last - first > 2 * YEARLY[0] else []


def _features(days: np.ndarray, first: int, last: int) -> np.ndarray:
    """One row per day (counted from 1970): constant, trend, bends, seasons, as in ``_feature_columns``."""
    t = (days - first) / max(last - first, 1)
    waves = [f(2 * np.pi * k * days / period) for period, order in (YEARLY, WEEKLY) for k in range(1, order + 1) for f in (np.sin, np.cos)]
    return np.column_stack([np.ones(len(days)), t, *[np.maximum(t - b, 0) for b in _bends(first, last)], *waves])


def _feature_columns(day: Column, first: int, last: int) -> Column:
    t = (day - first) / F.lit(float(max(last - first, 1)))
    trend = [F.lit(1.0), t, *[F.greatest(t - b, F.lit(0.0)) for b in _bends(first, last)]]
    return F.concat(F.array(*trend), fourier_column(day, *YEARLY), fourier_column(day, *WEEKLY))


def _weights(first: int, last: int, periods: int) -> np.ndarray:
    """One row per future day: what each of a place's sums ``X'y`` counts in its forecast."""
    products = 0
    for start in range(first, last + 1, _CHUNK):
        x = _features(np.arange(start, min(start + _CHUNK, last + 1), dtype=float), first, last)
        products = products + x.T @ x
    penalty = np.full(len(products), RIDGE * (last - first + 1))
    penalty[0] = 0
    ahead = _features(last + np.arange(1, periods + 1, dtype=float), first, last)
    return np.linalg.solve(products + np.diag(penalty), ahead.T).T


def _shared_out(whole: DataFrame, parts: DataFrame, above: list[str], level: str) -> DataFrame:
    """``whole`` (one forecast per day and node ``above``) split among the nodes of ``level``."""
    keys = ["ds", *above]
    own = parts.groupBy(*keys, level).agg(F.greatest(F.sum("own"), F.lit(0.0)).alias("own"))
    together = own.groupBy(*keys).agg(F.sum("own").alias("together"), F.count(F.lit(1)).alias("n"))
    share = F.when(F.col("together") > 0, F.col("own") / F.col("together")).otherwise(1 / F.col("n"))
    return own.join(together.join(whole, keys), keys).select(*keys, level, (F.col("yhat") * share).alias("yhat"))


def forecast_tree(daily: DataFrame, levels: list[str], periods: int) -> DataFrame:
    """``level, *levels, ds, yhat`` for the ``periods`` days after the last date of ``daily``.

    ``daily`` holds ``ds, y`` and the columns ``levels``, from the widest place to the
    smallest, none of them NULL; days without a row count 0.  Levels below a node's own
    are NULL, and all are for the level ``total``.  Without rows there are no places.
    """
    spark = daily.sparkSession
    schema = ", ".join(["level string", *[f"{c} string" for c in levels], "ds date", "yhat double"])
    daily = stored(daily.groupBy(*levels, F.unix_date("ds").alias("day")).agg(F.sum("y").alias("y")), "places-daily")
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if first is None or periods == 0:
        return spark.createDataFrame([], schema)

    weights = _weights(first, last, periods)
    ahead = [(EPOCH + _dt.timedelta(days=last + 1 + i), row.tolist()) for i, row in enumerate(weights)]
    ahead = spark.createDataFrame(ahead, "ds date, weights array<double>")
    x = daily.withColumn("x", _feature_columns(F.col("day"), first, last))
    sums = x.groupBy(*levels).agg(F.array(*[F.sum(F.col("x")[i] * F.col("y")) for i in range(weights.shape[1])]).alias("sums"))
    future = F.sequence(F.date_from_unix_date(F.lit(last + 1)), F.date_from_unix_date(F.lit(last + periods)))
    own = F.aggregate(F.zip_with("weights", "sums", lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
    places = sums.withColumn("ds", F.explode(future)).join(F.broadcast(ahead), "ds").select(*levels, "ds", own.alias("own"))
    places = stored(places, "places-forecast")

    node = places.groupBy("ds").agg(F.greatest(F.sum("own"), F.lit(0.0)).alias("yhat"))
    found = node.withColumn("level", F.lit("total"))
    for i, level in enumerate(levels):
        node = _shared_out(node, places, levels[:i], level)
        found = found.unionByName(node.withColumn("level", F.lit(level)), allowMissingColumns=True)
    return found.select("level", *levels, "ds", "yhat")
