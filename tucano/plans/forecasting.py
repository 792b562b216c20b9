"""Forecast queries: one metric, one country, every country, every region.

All of them share :mod:`tucano.operators.forecast_model`: observations are
rows ``(series, ds, y)``; models are fitted per series in one job and
predictions are column arithmetic joined back on the series key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.operators.forecast_model import (
    WEEKLY,
    YEARLY,
    daily_statistics,
    fit_models,
    fit_statistics,
    fourier_column,
    future_dates,
    horizon_dates,
    predict,
    statistics_horizon,
)
from tucano.operators.tree_forecast import forecast_tree
from tucano.plans.visitation import LOCATION, daily_by_region, flagged_events, load_visitation, sum_facts
from tucano.plans.warehouse import Warehouse
from tucano.session import new_run_folder, run_timestamp, stored
from tucano.sources.history_csv import read_history_csv
from tucano.sources.tables import read_table

# DuckDB statement stating what forecast_trend_fit returns.
FORECAST_TREND_FIT_SQL = """
WITH o AS (
  SELECT lower(country) AS series, CAST(date - DATE '2021-01-01' AS DOUBLE) AS x, visitors AS y
  FROM country_history WHERE visitors IS NOT NULL)
SELECT series, count(*) AS n,
       CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM o GROUP BY series
"""

# DuckDB statement stating what forecast_future_dates returns for periods = 90.
FORECAST_FUTURE_DATES_SQL = """
WITH h AS (
  SELECT DISTINCT lower(country) AS series, date AS ds FROM country_history WHERE visitors IS NOT NULL),
l AS (SELECT series, max(ds) AS last FROM h GROUP BY series)
SELECT series, ds, false AS is_future FROM h
UNION ALL
SELECT series, CAST(last + INTERVAL (i) DAY AS DATE) AS ds, true AS is_future
FROM l, range(1, 91) AS r(i)
"""

# DuckDB statement stating what country_history_profile returns.
COUNTRY_HISTORY_PROFILE_SQL = """
WITH h AS (SELECT lower(country) AS series, * FROM country_history),
d AS (SELECT series, date, count(*) AS n, count(visitors) AS nn FROM h GROUP BY 1, 2),
p AS (
  SELECT series, sum(n)::BIGINT AS rows, sum(n - nn)::BIGINT AS null_values,
         min(CASE WHEN nn > 0 THEN date END) AS first_date, max(CASE WHEN nn > 0 THEN date END) AS last_date,
         count_if(nn > 0) AS days, count_if(nn > 1) AS repeated_dates, sum(nn) AS obs
  FROM d GROUP BY series),
s AS (SELECT series, count(DISTINCT country) AS spellings FROM h GROUP BY series)
SELECT series, spellings, rows, null_values, first_date, last_date, days, repeated_dates,
       coalesce(CAST(last_date - first_date + 1 - days AS BIGINT), 0) AS missing_days, obs >= 2 AS fit_ok
FROM p JOIN s USING (series)
"""

# DuckDB statement stating what forecast_features returns for periods = 30.
FORECAST_FEATURES_SQL = """
WITH last AS (SELECT max(date) AS d FROM tourism_daily),
dates AS (
  SELECT date AS ds, false AS is_future FROM tourism_daily
  UNION ALL
  SELECT CAST(d + INTERVAL (i) DAY AS DATE), true FROM last, range(1, 31) AS r(i)),
t AS (SELECT ds, is_future, CAST(ds - DATE '1970-01-01' AS DOUBLE) AS t FROM dates)
SELECT ds,
       flatten(list_transform(range(1, 11), lambda k: [sin(2 * pi() * k * t / 365.25), cos(2 * pi() * k * t / 365.25)])) AS yearly,
       flatten(list_transform(range(1, 4), lambda k: [sin(2 * pi() * k * t / 7.0), cos(2 * pi() * k * t / 7.0)])) AS weekly,
       is_future
FROM t
"""

METRICS = ("visitors", "revenue")
TREND_ORIGIN = _dt.date(2021, 1, 1)


def _check_periods(periods: int) -> int:
    if isinstance(periods, bool) or not isinstance(periods, int) or periods < 0:
        raise ValueError(f"periods must be a non-negative integer, got {periods!r}")
    return periods


def country_observations(history: DataFrame) -> DataFrame:
    """Country history as observations keyed by lower(country), untrimmed."""
    return history.select(F.lower("country").alias("series"), F.col("date").alias("ds"), F.col("visitors").alias("y"))


def metric_observations(daily: DataFrame, metric: str) -> DataFrame:
    if metric not in METRICS or metric not in daily.columns:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return daily.select(
        F.lit(metric).alias("series"), F.col("date").alias("ds"), F.col(metric).cast("double").alias("y")
    ).where(F.col("y").isNotNull())


def _require_history(obs: DataFrame, what: str) -> None:
    n = obs.where(F.col("y").isNotNull()).limit(2).count()
    if n < 2:
        raise ValueError(f"{what} has fewer than two observations to fit")


def _forecast(obs: DataFrame, periods: int, yearly: bool, weekly: bool) -> DataFrame:
    models = fit_models(obs, yearly=yearly, weekly=weekly)
    return predict(models, horizon_dates(obs, periods))


# -- single-series queries -------------------------------------------------------------
def _day(c) -> "F.Column":
    return F.date_format(c, "yyyy-MM-dd")


def metric_forecast_rows(spark: SparkSession, tables_dir: str, metric: str, periods: int) -> DataFrame:
    _check_periods(periods)
    obs = metric_observations(read_table(spark, tables_dir, "tourism_daily"), metric)
    _require_history(obs, f"metric {metric}")
    fc = _forecast(obs, periods, yearly=True, weekly=True)
    return obs, fc


def forecast_metric(spark: SparkSession, tables_dir: str, metric: str = "visitors", periods: int = 30) -> DataFrame:
    """History and a forecast (yearly and weekly seasonality) of one daily metric, flat."""
    obs, fc = metric_forecast_rows(spark, tables_dir, metric, periods)
    history = obs.select(
        F.lit("history").alias("kind"), F.col("ds").alias("date"), F.col("y").alias("value"),
        F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
    )
    future = fc.select(
        F.lit("forecast").alias("kind"), F.col("ds").alias("date"), F.col("yhat").alias("value"),
        F.col("yhat_lower").alias("lower"), F.col("yhat_upper").alias("upper"),
    )
    return history.unionByName(future).orderBy("kind", "date")


def forecast_response_document(
    spark: SparkSession, tables_dir: str, metric: str = "visitors", periods: int = 30
) -> DataFrame:
    """One nested document: the metric's history and forecast arrays.

    A response covers one daily series, so its arrays are bounded by the
    calendar; each is built with a single aggregate.
    """
    obs, fc = metric_forecast_rows(spark, tables_dir, metric, periods)
    history = obs.agg(
        F.sort_array(F.collect_list(F.struct(_day("ds").alias("date"), F.col("y").alias("value")))).alias("history")
    )
    forecast = fc.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    _day("ds").alias("date"), F.col("yhat").alias("value"),
                    F.col("yhat_lower").alias("lower"), F.col("yhat_upper").alias("upper"),
                )
            )
        ).alias("forecast")
    )
    return (
        history.withColumn("metric", F.lit(metric))
        .join(forecast.withColumn("metric", F.lit(metric)), "metric")
        .select("metric", "history", "forecast")
    )


def most_observed_series(obs: DataFrame) -> str:
    """The series with the most non-NULL observations (ties: smallest key)."""
    row = (
        obs.where(F.col("y").isNotNull())
        .groupBy("series")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), "series")
        .first()
    )
    if row is None:
        raise ValueError("no series has observations")
    return row["series"]


def forecast_country(spark: SparkSession, tables_dir: str, country: str | None = None, periods: int = 90) -> DataFrame:
    """Forecast one country (case-insensitive match, yearly seasonality only).

    Without a ``country`` the most observed series is forecast.
    """
    _check_periods(periods)
    all_obs = country_observations(read_table(spark, tables_dir, "country_history"))
    if country is None:
        country = most_observed_series(all_obs)
    obs = all_obs.where(F.col("series") == F.lower(F.lit(country)))
    _require_history(obs, f"country {country!r}")
    fc = _forecast(obs, periods, yearly=True, weekly=False)
    return fc.select(
        F.date_format("ds", "yyyy-MM-dd").alias("ds"), "yhat", "yhat_lower", "yhat_upper"
    ).orderBy("ds")


def warehouse_daily_forecast(spark: SparkSession, tables_dir: str, periods: int = 30) -> DataFrame:
    """Total daily visitors of the loaded visitation star, and a forecast beside them.

    The daily totals are stored first and both parts read that small table;
    dates without a count are left out.
    """
    _check_periods(periods)
    wh = Warehouse(spark, new_run_folder(spark, "warehouse-forecast"))
    load_visitation(wh, read_table(spark, tables_dir, "visit_raw"), run_timestamp())
    totals = wh.read("dw.fact_visitation").groupBy(F.col("date_id").alias("date")).agg(F.sum("visitors").alias("visitors"))
    daily = wh.write_report("fact_tourism_daily", totals.where("visitors is not null"))
    obs = metric_observations(daily, "visitors")
    _require_history(obs, "the visitation warehouse")
    fc = _forecast(obs, periods, yearly=True, weekly=True)
    future = fc.select(F.col("ds").alias("date"), "yhat", "yhat_lower", "yhat_upper")
    return daily.unionByName(future, allowMissingColumns=True).orderBy("date")


def import_country_history(spark: SparkSession, path: str) -> DataFrame:
    """Store the CSV history at ``path`` as the table that country forecasts read; returns it."""
    return stored(read_history_csv(spark, path), "country-history")


# -- many-series queries ------------------------------------------------------------------
def _report_short(spark: SparkSession, models: DataFrame, folder: str) -> DataFrame:
    short = models.where(F.col("status") != "ok").select("series", "n_obs", "status")
    path = f"{folder}/too_short_series"
    short.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def forecast_many(spark: SparkSession, obs: DataFrame, periods: int, yearly: bool, weekly: bool, label: str) -> DataFrame:
    """Fit every series of ``obs`` in one job; short series are reported, not fitted.

    ``obs`` is reduced once to per-day statistics, which are written and read
    back: the fit and the horizon dates both read that small table, so an
    expensive input (typed raw events) is computed a single time.
    """
    _check_periods(periods)
    folder = new_run_folder(spark, label)
    daily_statistics(obs).write.mode("overwrite").parquet(f"{folder}/daily_statistics")
    stats = spark.read.parquet(f"{folder}/daily_statistics")
    fit_statistics(stats, yearly=yearly, weekly=weekly).write.mode("overwrite").parquet(f"{folder}/models")
    models = spark.read.parquet(f"{folder}/models")
    _report_short(spark, models, folder)
    return predict(models, statistics_horizon(stats, periods))


def forecast_all_countries(spark: SparkSession, tables_dir: str, periods: int = 90) -> DataFrame:
    """Forecast every country series 90 days ahead in one job."""
    obs = country_observations(read_table(spark, tables_dir, "country_history"))
    fc = forecast_many(spark, obs, periods, yearly=True, weekly=False, label="forecast-countries")
    return fc.select("series", "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_region_daily(spark: SparkSession, tables_dir: str, periods: int = 30) -> DataFrame:
    """Forecast daily visitors of every region of the visitation star in one job."""
    flagged = flagged_events(read_table(spark, tables_dir, "visit_raw"))
    daily = daily_by_region(flagged).select(
        F.col("region").alias("series"), F.col("date").alias("ds"), F.col("visitors").cast("double").alias("y")
    )
    fc = forecast_many(spark, daily, periods, yearly=True, weekly=True, label="forecast-regions")
    return fc.select(F.col("series").alias("region"), "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_location_tree(spark: SparkSession, tables_dir: str, periods: int = 30) -> DataFrame:
    """Forecast daily visitors of every city, region and country and in total, so that the parts add up."""
    _check_periods(periods)
    flagged = flagged_events(read_table(spark, tables_dir, "visit_raw"))
    daily = sum_facts(flagged, [F.col("event_date").alias("ds"), *LOCATION]).where("visitors is not null")
    return forecast_tree(daily.withColumnRenamed("visitors", "y"), LOCATION, periods)


def forecast_fit_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit every country series and store one model row per series for later use."""
    obs = country_observations(read_table(spark, tables_dir, "country_history"))
    models = fit_models(obs, yearly=True, weekly=False)
    path = f"{new_run_folder(spark, 'forecast-models')}/models"
    models.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def forecast_interval_bounds(spark: SparkSession, tables_dir: str, periods: int = 90) -> DataFrame:
    """Per country series and future day: yhat, 80% bounds and the noise/trend spread behind them."""
    obs = country_observations(read_table(spark, tables_dir, "country_history"))
    fc = forecast_many(spark, obs, periods, yearly=True, weekly=False, label="forecast-bounds")
    last = obs.where(F.col("y").isNotNull()).groupBy("series").agg(F.max("ds").alias("_last"))
    return fc.join(last, "series").select(
        "series", "ds", F.datediff("ds", "_last").alias("horizon_days"), "yhat", "yhat_lower", "yhat_upper",
        "noise_sd", "trend_sd",
    )


def forecast_backtest(
    spark: SparkSession, tables_dir: str, horizon: int = 30, origins: int = 3, step_days: int = 90
) -> DataFrame:
    """Rolling-origin backtest of the country forecaster.

    For each series, cut-offs are placed ``step_days`` apart before its last
    date; each (series, cut-off) is fitted on the days up to the cut-off, in
    the same single job, and scored on the following ``horizon`` days.
    One row per (series, horizon day): origins scored, mean absolute error,
    mean absolute percentage error and the share of actuals inside the bounds.
    """
    obs = country_observations(read_table(spark, tables_dir, "country_history")).where(F.col("y").isNotNull())
    last = obs.groupBy("series").agg(F.max("ds").alias("_last"))
    cuts = last.select(
        "series",
        F.explode(
            F.transform(F.sequence(F.lit(1), F.lit(origins)), lambda i: F.date_sub("_last", i * step_days + horizon - step_days))
        ).alias("cutoff"),
    )
    keyed = obs.join(cuts, "series")
    train = keyed.where(F.col("ds") <= F.col("cutoff")).select(
        F.concat_ws("|", "series", F.col("cutoff").cast("string")).alias("series"), "ds", "y"
    )
    held = keyed.where((F.col("ds") > F.col("cutoff")) & (F.col("ds") <= F.date_add("cutoff", horizon))).select(
        F.concat_ws("|", "series", F.col("cutoff").cast("string")).alias("key"),
        F.col("series").alias("country"), "cutoff", "ds", "y",
    )
    models = fit_models(train, yearly=True, weekly=False)
    dates = held.select(F.col("key").alias("series"), "ds").distinct()
    pred = predict(models, dates).withColumnRenamed("series", "key")
    scored = held.join(pred, ["key", "ds"]).select(
        F.col("country").alias("series"),
        F.datediff("ds", "cutoff").alias("horizon_day"),
        F.abs(F.col("y") - F.col("yhat")).alias("abs_error"),
        F.when(F.col("y") != 0, F.abs(F.col("y") - F.col("yhat")) / F.abs("y")).alias("ape"),
        ((F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))).cast("double").alias("inside"),
        "cutoff",
    )
    return scored.groupBy("series", "horizon_day").agg(
        F.countDistinct("cutoff").alias("origins"),
        F.avg("abs_error").alias("mae"),
        F.avg("ape").alias("mape"),
        F.avg("inside").alias("coverage"),
    )


# -- checkable building blocks ----------------------------------------------------------
def forecast_features(spark: SparkSession, tables_dir: str, periods: int = 30) -> DataFrame:
    """Yearly and weekly Fourier features of every daily-table date and the horizon."""
    daily = read_table(spark, tables_dir, "tourism_daily").select(
        F.lit("daily").alias("series"), F.col("date").alias("ds"), F.lit(1.0).alias("y")
    )
    dates = future_dates(daily, periods)
    day = F.unix_date("ds")
    return dates.select(
        "ds",
        fourier_column(day, *YEARLY).alias("yearly"),
        fourier_column(day, *WEEKLY).alias("weekly"),
        "is_future",
    )


def forecast_future_dates(spark: SparkSession, tables_dir: str, periods: int = 90) -> DataFrame:
    """Per country series: distinct history dates plus the ``periods`` following days."""
    _check_periods(periods)
    obs = country_observations(read_table(spark, tables_dir, "country_history"))
    return future_dates(obs, periods).select("series", "ds", "is_future")


def forecast_trend_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordinary least-squares line of visitors on days since 2021-01-01, per series."""
    obs = country_observations(read_table(spark, tables_dir, "country_history")).where(F.col("y").isNotNull())
    x = F.datediff("ds", F.lit(TREND_ORIGIN)).cast("double")
    fitted = obs.groupBy("series").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", x).alias("_slope"),
        F.regr_intercept("y", x).alias("_intercept"),
        (F.min(x) < F.max(x)).alias("_spread"),
    )
    return fitted.select(
        "series",
        "n",
        F.when(F.col("_spread"), F.col("_slope")).alias("slope"),
        F.when(F.col("_spread"), F.col("_intercept")).alias("intercept"),
    )


def country_history_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country series: spellings, rows, NULLs, span, gaps, repeats and fitness to fit.

    Rows are first reduced to one row per (series, date), so every later
    step works on calendar-bounded data whatever the repetition.
    """
    hist = read_table(spark, tables_dir, "country_history").withColumn("series", F.lower("country"))
    per_day = hist.groupBy("series", "date").agg(
        F.count(F.lit(1)).alias("n"), F.count("visitors").alias("nn")
    )
    observed = F.col("nn") > 0
    profile = per_day.groupBy("series").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum(F.col("n") - F.col("nn")).cast("bigint").alias("null_values"),
        F.min(F.when(observed, F.col("date"))).alias("first_date"),
        F.max(F.when(observed, F.col("date"))).alias("last_date"),
        F.count_if(observed).alias("days"),
        F.count_if(F.col("nn") > 1).alias("repeated_dates"),
        F.sum("nn").alias("_observations"),
    )
    spellings = hist.groupBy("series").agg(F.countDistinct("country").alias("spellings"))
    span = F.datediff("last_date", "first_date") + 1
    return profile.join(spellings, "series").select(
        "series",
        "spellings",
        "rows",
        "null_values",
        "first_date",
        "last_date",
        "days",
        "repeated_dates",
        F.coalesce(span - F.col("days"), F.lit(0)).cast("bigint").alias("missing_days"),
        (F.col("_observations") >= 2).alias("fit_ok"),
    )
