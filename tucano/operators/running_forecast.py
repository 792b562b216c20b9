"""A daily forecast model that learns new days without reading old ones.

Visitors per day are a trend that may bend at the start of each quarter plus a
yearly season: a linear model on a fixed grid, whose ridge fit needs only the
sums ``X'X`` and ``X'y`` over all observations.  These sums add up, so a stored
model of fixed size per series takes in new days whenever and in whatever order
they come, and equals one fit to everything.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPOCH = _dt.date(1970, 1, 1)
ORIGIN = _dt.date(2021, 1, 1)
YEAR = 365.25
HARMONICS = 10
#: First days of the quarters at which the trend may bend.
BENDS = tuple(_dt.date(y, m, 1) for y in range(2021, 2025) for m in (1, 4, 7, 10) if _dt.date(2021, 1, 1) < _dt.date(y, m, 1) <= _dt.date(2024, 1, 1))

MODEL = "series string, last_date date, products array<double>, targets array<double>"


def features(days: np.ndarray) -> np.ndarray:
    """One row per day (counted from 1970): constant, trend, bends, yearly season."""
    since = lambda date: (days - (date - EPOCH).days) / YEAR
    waves = 2 * np.pi * np.outer(days, np.arange(1, HARMONICS + 1)) / YEAR
    bends = [np.maximum(0, since(date)) for date in BENDS]
    return np.column_stack([np.ones(len(days)), since(ORIGIN), *bends, np.sin(waves), np.cos(waves)])


def learned(observations: DataFrame) -> DataFrame:
    """One model row per series from observations ``series, ds, y``; rows without a value don't count.

    Observations are first added up per day, so a series reaches its task as one row a day.
    """
    days = observations.where("y is not null").groupBy("series", "ds").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("total"))

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("day")
        x = features(rows["day"].to_numpy(float))
        products, targets = x.T @ (x * rows["n"].to_numpy(float)[:, None]), x.T @ rows["total"].to_numpy(float)
        last = EPOCH + _dt.timedelta(days=int(rows["day"].iloc[-1]))
        return pd.DataFrame({"series": [rows["series"].iloc[0]], "last_date": [last], "products": [products.ravel()], "targets": [targets]})

    return days.select("series", F.unix_date("ds").alias("day"), "n", "total").groupBy("series").applyInPandas(add_up, MODEL)


def merged(old: DataFrame, new: DataFrame) -> DataFrame:
    """The models of all observations behind ``old`` and ``new``, each with one row per series."""
    a, b = old.alias("a"), new.alias("b")

    def both(column: str):
        x, y = F.col(f"a.{column}"), F.col(f"b.{column}")
        return F.coalesce(F.zip_with(x, y, lambda p, q: p + q), x, y).alias(column)

    last = F.greatest("a.last_date", "b.last_date").alias("last_date")
    return a.join(b, F.col("a.series") == F.col("b.series"), "full").select(
        F.coalesce("a.series", "b.series").alias("series"), last, both("products"), both("targets")
    )


def forecast(models: DataFrame, periods: int, ridge: float = 1.0) -> DataFrame:
    """``series, ds, yhat`` for the ``periods`` days after each series' last observation.

    ``ridge`` weighs the squares of all coefficients but the constant.
    """

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                targets = np.asarray(row.targets)
                penalty = np.full(len(targets), ridge)
                penalty[0] = 0
                weights = np.linalg.solve(np.asarray(row.products).reshape(len(targets), -1) + np.diag(penalty), targets)
                days = (row.last_date - EPOCH).days + np.arange(1, periods + 1)
                dates = [EPOCH + _dt.timedelta(days=int(d)) for d in days]
                yield pd.DataFrame({"series": row.series, "ds": dates, "yhat": features(days.astype(float)) @ weights})

    return models.mapInPandas(solve, "series string, ds date, yhat double")
