"""KPI window boundaries and the JSON document."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tucano.plans import kpis
from tucano.plans.arrivals_star import star_dates, star_facts

STAGED = "id bigint, reference_date date, visitors int, origin string, created_at timestamp_ntz"
T0 = dt.datetime(2024, 1, 1)


def _staged(spark, rows):
    return spark.createDataFrame([(i, d, v, o, T0) for i, (d, v, o) in enumerate(rows)], STAGED)


def test_window_is_inclusive_with_month_end_clamping(spark):
    months = [dt.date(2022 + (m // 12), m % 12 + 1, 1) for m in range(24)]
    staged = _staged(spark, [(d, 1, "x") for d in months])
    daily = kpis.trailing_daily(star_facts(staged), star_dates(staged), 12).orderBy("date").collect()
    assert len(daily) == 13 and daily[0].date == dt.date(2022, 12, 1)
    clamp = _staged(spark, [(dt.date(2024, 3, 31), 1, "x"), (dt.date(2024, 2, 29), 2, "x"), (dt.date(2024, 2, 28), 4, "x")])
    rows = kpis.trailing_daily(star_facts(clamp), star_dates(clamp), 1).collect()
    assert sorted(r.visitors for r in rows) == [1, 2]


def test_empty_star_and_bad_months(spark):
    empty = _staged(spark, [])
    assert kpis.trailing_daily(star_facts(empty), star_dates(empty), 12).count() == 0
    assert kpis.anchor_frame(star_dates(empty), 12).first().max_date is None
    for bad in [0, 61, -1, 1.5]:
        with pytest.raises(ValueError):
            kpis.trailing_daily(star_facts(empty), star_dates(empty), bad)


def test_placeholders_count_as_zero_and_move_the_anchor(spark):
    staged = _staged(spark, [(dt.date(2024, 1, 1), 5, "a"), (dt.date(2024, 1, 1), 5, "a"), (dt.date(2025, 6, 30), None, "org")])
    rows = kpis.trailing_daily(star_facts(staged), star_dates(staged), 12).orderBy("date").collect()
    assert [(r.date, r.visitors) for r in rows] == [(dt.date(2025, 6, 30), 0)]


def test_json_document_round_trips(spark, small_dir):
    doc = kpis.kpi_timeseries_json(spark, small_dir).first()
    rows = kpis.kpi_timeseries(spark, small_dir).collect()
    parsed = json.loads(doc.document)
    assert doc.records == len(rows) == len(parsed)
    assert [(p["date"], p["visitors"]) for p in parsed] == [(r.date.isoformat(), r.visitors) for r in rows]
    assert all(list(p) == ["date", "visitors"] for p in parsed)


def test_monthly_equals_daily_by_month(spark, small_dir):
    rows = kpis.monthly_daily_consistency(spark, small_dir).collect()
    assert rows and all(r.equal for r in rows)


def test_by_origin_sums_to_total(spark, small_dir):
    by_origin = kpis.kpi_timeseries_by_origin(spark, small_dir).groupBy("date").agg(F.sum("visitors").alias("v"))
    total = {r.date: r.visitors for r in kpis.kpi_timeseries(spark, small_dir).collect()}
    assert {r.date: r.v for r in by_origin.collect()} == total
