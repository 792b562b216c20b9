"""Registered jobs and reports over the smallest landed tables.

Each query runs over whole tables and is checked by a law it must keep, an
exact round trip, or a brute-force count taken independently (DuckDB or plain
Python over the same Parquet files).
"""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from tucano.plans import arrivals_star, feeds, forecasting, pipeline, staging, visitation
from tucano.plans.warehouse import Warehouse
from tucano.session import run_timestamp

TABLES = ["visit_raw", "raw_log", "feed_responses", "arrival_lines", "staged_arrivals", "country_history", "tourism_daily"]
SERIES_HOST = "https://stats.example.invalid/"
CATALOG_HOST = "https://catalog.example.invalid/"


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con


def _table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_lake_documents_equal_the_latest_json_bodies(spark, small_dir):
    docs = feeds.etl_lake_landing(spark, small_dir).collect()
    rows = _table(spark, small_dir, "feed_responses").where("status = 200").collect()
    latest = {}
    for r in rows:
        try:
            json.loads(r.body)
        except (TypeError, ValueError):
            continue
        if r.url not in latest or r.fetched_at > latest[r.url].fetched_at:
            latest[r.url] = r
    assert {d.url for d in docs} == set(latest)
    assert len({d.object_name for d in docs}) == len(docs)
    for d in docs:
        assert json.loads(d.payload) == json.loads(latest[d.url].body)
        assert d.fetched_at == latest[d.url].fetched_at


def test_staging_to_star_loads_distinct_rows_of_one_origin(spark, small_dir, duck):
    facts = arrivals_star.etl_staging_to_star(spark, small_dir).collect()
    expected = duck.execute(
        "SELECT DISTINCT reference_date, visitors FROM staged_arrivals WHERE origin = 'Brasil'"
    ).fetchall()

    def key(t):
        return (t[0], t[1] is None, t[1] or 0)

    assert sorted(((r.reference_date, r.visitors) for r in facts), key=key) == sorted(expected, key=key)
    assert all(r.date_id == r.reference_date.year * 10000 + r.reference_date.month * 100 + r.reference_date.day for r in facts)


def test_origin_merge_keeps_ids_and_numbers_new_members_above(spark, small_dir):
    merged = arrivals_star.origin_dimension_merge(spark, small_dir).collect()
    staged = _table(spark, small_dir, "staged_arrivals")
    early = {r.origin for r in staged.where(F.col("created_at") < dt.datetime(2024, 7, 1)).select("origin").distinct().collect()}
    every = {r.origin for r in staged.select("origin").distinct().collect()}
    assert {r.origin for r in merged} == every
    assert {r.origin for r in merged if not r.is_new} == early
    assert len({r.origin_id for r in merged}) == len(merged)
    old_top = max((r.origin_id for r in merged if not r.is_new), default=0)
    assert all(r.origin_id > old_top for r in merged if r.is_new)


def test_fact_keys_have_no_orphans(spark, small_dir):
    rows = staging.fact_orphan_check(spark, small_dir).collect()
    assert len(rows) == 5
    assert all(r.orphans == 0 for r in rows)


def test_full_load_rerun_with_the_same_batch_changes_nothing(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    first = {r.table_name: r.rows for r in pipeline.load_all(spark, small_dir, wh, "b1", run_timestamp()).collect()}
    again = {r.table_name: r.rows for r in pipeline.load_all(spark, small_dir, wh, "b1", run_timestamp()).collect()}
    assert first == again
    assert first["dw.fact_visitation"] > 0 and first["dw.fact_tourism"] > 0


# -- visitation ---------------------------------------------------------------------------
def test_unprocessed_rows_are_those_landed_after_the_cut(spark, small_dir):
    got = {r.id for r in visitation.visitation_unprocessed(spark, small_dir).collect()}
    raw = _table(spark, small_dir, "visit_raw")
    assert got == {r.id for r in raw.where(F.col("extracted_at") >= dt.datetime(2023, 1, 1)).select("id").collect()}


def test_distinct_location_estimates_are_close(spark, small_dir):
    approx = {r.month: r for r in visitation.approx_distinct_locations_monthly(spark, small_dir).collect()}
    facts = visitation.flagged_events(visitation._raw(spark, small_dir)).where("_fact")
    exact = {
        r.month: r
        for r in facts.groupBy(F.trunc("event_date", "month").alias("month")).agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("country", "region", "city").alias("locations"),
            F.countDistinct("source").alias("sources"),
        ).collect()
    }
    assert set(approx) == set(exact)
    close = sum(
        abs(approx[m].locations - e.locations) <= 0.05 * e.locations and abs(approx[m].sources - e.sources) <= 0.05 * e.sources
        for m, e in exact.items()
    )
    assert all(approx[m].events == e.events for m, e in exact.items())
    assert close >= 0.95 * len(exact)


# -- forecasting ------------------------------------------------------------------------------
def test_region_forecasts_cover_every_fitted_region(spark, small_dir):
    fc = forecasting.forecast_region_daily(spark, small_dir).collect()
    daily = visitation.visitation_daily_by_region(spark, small_dir).where("visitors IS NOT NULL")
    fit = {r.region for r in daily.groupBy("region").count().where("count >= 2").collect()}
    assert {r.region for r in fc} == fit
    assert len(fc) == 30 * len(fit)
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in fc)


def test_stored_models_and_bounds(spark, small_dir):
    models = forecasting.forecast_fit_coefficients(spark, small_dir).collect()
    profile = {r.series: r for r in forecasting.country_history_profile(spark, small_dir).collect()}
    assert {m.series for m in models} == set(profile)
    for m in models:
        assert (m.status == "ok") == profile[m.series].fit_ok
    bounds = forecasting.forecast_interval_bounds(spark, small_dir).collect()
    assert {b.series for b in bounds} == {m.series for m in models if m.status == "ok"}
    assert all(1 <= b.horizon_days <= 90 for b in bounds)
    assert all(b.yhat_lower <= b.yhat <= b.yhat_upper and b.noise_sd >= 0 and b.trend_sd >= 0 for b in bounds)


def test_backtest_scores_held_out_days(spark, small_dir):
    rows = forecasting.forecast_backtest(spark, small_dir).collect()
    assert rows
    for r in rows:
        assert 1 <= r.horizon_day <= 30 and 1 <= r.origins <= 3
        assert r.mae >= 0 and 0 <= r.coverage <= 1
