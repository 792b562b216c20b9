"""Keep the forecast of every country current as new days arrive.

The warehouse holds the models as they stood after each delivery.  A delivery
reads the models of the one before and its own rows, never earlier history, and
learning it again replaces what it stored, so a stopped run is simply repeated.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.operators.running_forecast import forecast, learned, merged
from tucano.plans.forecasting import country_observations
from tucano.plans.warehouse import Warehouse
from tucano.session import new_run_folder
from tucano.sources.tables import read_table

MODELS = "analytics.daily_models"


def models_after(wh: Warehouse, delivery: str) -> DataFrame:
    """The models as they stood after a delivery; none if it was never learned."""
    return wh.read(MODELS).where(F.col("delivery") == delivery).drop("delivery")


def learn_delivery(wh: Warehouse, observations: DataFrame, delivery: str, previous: str | None) -> DataFrame:
    """Add a delivery's observations to the models left by ``previous`` (None: the first); returns the new models."""
    models = learned(observations)
    if previous is not None:
        models = merged(models_after(wh, previous), models)
    wh.replace_batch(MODELS, {"delivery": delivery}, models.withColumn("delivery", F.lit(delivery)))
    return models_after(wh, delivery)


def forecast_daily_refit(spark: SparkSession, tables_dir: str, periods: int = 90, first_month: _dt.date = _dt.date(2024, 10, 1)) -> DataFrame:
    """Forecast of each country after its history came in turn: all before ``first_month``, then month by month."""
    wh = Warehouse(spark, new_run_folder(spark, "daily-refit"))
    observations = country_observations(read_table(spark, tables_dir, "country_history"))
    month = F.trunc("ds", "month")
    later = [r.month for r in observations.where(F.col("ds") >= first_month).select(month.alias("month")).distinct().orderBy("month").collect()]
    models, previous = learn_delivery(wh, observations.where(F.col("ds") < first_month), "history", None), "history"
    for start in later:
        end = (start + _dt.timedelta(days=31)).replace(day=1)
        models = learn_delivery(wh, observations.where((F.col("ds") >= start) & (F.col("ds") < end)), f"{start:%Y-%m}", previous)
        previous = f"{start:%Y-%m}"
    return forecast(models, periods)
