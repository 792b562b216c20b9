"""Forecasting: recover a made-up signal, bounds, horizons and short series."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tucano.operators.forecast_model import fit_models, future_dates, horizon_dates, predict
from tucano.plans import forecasting

OBS = "series string, ds date, y double"
START = dt.date(2021, 1, 1)


def _signal(i: int) -> float:
    return 100 + 0.1 * i + 20 * math.sin(2 * math.pi * i / 365.25)


def _history(spark, weekly: bool = False):
    rows = []
    for i in range(1095):
        d = START + dt.timedelta(days=i)
        y = _signal(i) + (5 * math.sin(2 * math.pi * i / 7) if weekly else 0.0)
        rows.append(("brasil", d, y))
        if i % 100 == 0:
            rows.append(("brasil", d, y))  # a repeated date stays a separate observation
    rows += [("short", START, 3.0), ("other", START, 1.0), ("other", START + dt.timedelta(days=9), 2.0)]
    return spark.createDataFrame(rows, OBS)


def test_recovers_a_yearly_signal(spark):
    obs = _history(spark)
    models = fit_models(obs, yearly=True, weekly=False)
    status = {r.series: r.status for r in models.collect()}
    assert status == {"brasil": "ok", "short": "too_short", "other": "ok"}
    fc = predict(models, horizon_dates(obs, 90)).where(F.col("series") == "brasil").orderBy("ds").collect()
    assert len(fc) == 90
    assert fc[0].ds == dt.date(2024, 1, 1) and fc[-1].ds == dt.date(2024, 3, 30)
    for k, r in enumerate(fc):
        truth = _signal(1095 + k)
        assert abs(r.yhat - truth) < 0.05 * truth
        assert r.yhat_lower <= r.yhat <= r.yhat_upper
    widths = [r.yhat_upper - r.yhat_lower for r in fc]
    assert widths[-1] >= widths[0]


def test_weekly_terms_follow_the_week(spark):
    obs = _history(spark, weekly=True).where(F.col("series") == "brasil")
    models = fit_models(obs, yearly=True, weekly=True)
    fc = predict(models, horizon_dates(obs, 14)).orderBy("ds").collect()
    for k, r in enumerate(fc):
        i = 1095 + k
        truth = _signal(i) + 5 * math.sin(2 * math.pi * i / 7)
        assert abs(r.yhat - truth) < 3.0


def test_future_dates(spark):
    obs = _history(spark)
    rows = future_dates(obs, 0).collect()
    assert not any(r.is_future for r in rows)
    fut = future_dates(obs, 3).where("is_future").where(F.col("series") == "other").orderBy("ds").collect()
    assert [r.ds for r in fut] == [START + dt.timedelta(days=d) for d in (10, 11, 12)]
    with pytest.raises(ValueError):
        future_dates(obs, -1)


def test_metric_forecast_shape(spark, small_dir):
    rows = forecasting.forecast_metric(spark, small_dir, "revenue", 30).collect()
    history = [r for r in rows if r.kind == "history"]
    forecast = [r for r in rows if r.kind == "forecast"]
    daily = spark.read.parquet(f"{small_dir}/tourism_daily.parquet").where("revenue IS NOT NULL")
    assert len(history) == daily.count()
    last = max(r.date for r in history)
    assert [r.date for r in forecast] == [last + dt.timedelta(days=k) for k in range(1, 31)]
    tail = [r.value for r in sorted(history, key=lambda r: r.date)[-365:]]
    for r in forecast:
        assert r.lower <= r.value <= r.upper
        assert 0.5 * min(tail) <= r.value <= 1.5 * max(tail)
    with pytest.raises(ValueError):
        forecasting.forecast_metric(spark, small_dir, "date; DROP TABLE x", 30)
    with pytest.raises(ValueError):
        forecasting.forecast_metric(spark, small_dir, "visitors", -1)


def test_country_forecast_and_errors(spark, small_dir):
    rows = forecasting.forecast_country(spark, small_dir, "ZOMICAPELI", 90).collect()
    assert len(rows) == 90 and all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in rows)
    with pytest.raises(ValueError):
        forecasting.forecast_country(spark, small_dir, "Atlantis", 90)


def test_all_countries_cover_every_fit_series(spark, small_dir):
    fc = forecasting.forecast_all_countries(spark, small_dir)
    per = {r.series: r["count"] for r in fc.groupBy("series").count().collect()}
    profile = {r.series: r.fit_ok for r in forecasting.country_history_profile(spark, small_dir).collect()}
    assert set(per) == {s for s, ok in profile.items() if ok}
    assert set(per.values()) == {90}


def test_response_document_shape(spark, small_dir):
    doc = forecasting.forecast_response_document(spark, small_dir, "visitors", 30).first()
    assert doc.metric == "visitors" and len(doc.forecast) == 30
    dates = [h.date for h in doc.history]
    assert dates == sorted(dates)
    assert all(f.lower <= f.value <= f.upper for f in doc.forecast)


def test_held_out_days_beat_naive_forecasts(spark, small_dir):
    """Fit on all but the last 60 days of each country series and score those days.

    The model must beat both the training mean and the same day a year
    earlier by a wide margin, and its 80% bounds must cover most held-out days.
    """
    obs = forecasting.country_observations(spark.read.parquet(f"{small_dir}/country_history.parquet")).where(
        "y IS NOT NULL"
    )
    keyed = obs.join(obs.groupBy("series").agg(F.max("ds").alias("last")), "series")
    train = keyed.where(F.col("ds") <= F.date_sub("last", 60)).select("series", "ds", "y")
    held = keyed.where(F.col("ds") > F.date_sub("last", 60)).select("series", "ds", "y")
    long_enough = train.groupBy("series").count().where("count >= 365").select("series")
    train, held = train.join(long_enough, "series"), held.join(long_enough, "series")
    pred = predict(fit_models(train, yearly=True, weekly=False), held.select("series", "ds").distinct())
    mean = train.groupBy("series").agg(F.avg("y").alias("mean"))
    year_ago = train.select("series", F.date_add("ds", 364).alias("ds"), F.col("y").alias("year_ago"))
    scored = held.join(pred, ["series", "ds"]).join(mean, "series").join(year_ago, ["series", "ds"])
    rows = scored.groupBy("series").agg(
        F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("model"),
        F.avg(F.abs(F.col("y") - F.col("mean"))).alias("mean"),
        F.avg(F.abs(F.col("y") - F.col("year_ago"))).alias("year_ago"),
        F.sum(((F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))).cast("int")).alias("inside"),
        F.count(F.lit(1)).alias("n"),
    ).collect()
    assert rows
    for r in rows:
        assert r.model < 0.5 * min(r.mean, r.year_ago)
    coverage = sum(r.inside for r in rows) / sum(r.n for r in rows)
    assert 0.6 <= coverage <= 0.98
