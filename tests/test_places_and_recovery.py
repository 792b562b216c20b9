"""Recovered rejects, seasonal adjustment and forecasts that add up.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tucano.operators.tree_forecast import forecast_tree
from tucano.plans.seasonal import every_month, seasonally_adjusted

NOW = dt.datetime(2025, 6, 30)
TABLES = ["staging.visitation_events", "staging.visitation_rejects", "dw.fact_visitation", "dw.dim_location", "dw.dim_source", "dw.dim_calendar"]


def raw_events(spark, cells):
    rows = [(i, "feed", json.dumps({"date": d, "country": "Peru", "region": "Sul", "city": c, "visitors": v})) for i, d, c, v in cells]
    return spark.createDataFrame([*rows, (99, "feed", "[]")], "id long, source string, payload string")


CELLS = [
    (1, "2024-01-05", "Lima", 3), (2, "05/01/2024", "Cusco", "12.0"), (3, "20240229", None, "+7.000 "), (4, "30/02/2024", "Lima", 1),
    (5, " 20240105", "Lima", 1), (6, "5/1/2024", "Lima", 1), (7, "2024-01-06", "Lima", "6.5"), (8, "2024-01-06", "Lima", "8 .0"),
    (9, "2024-01-06", "Lima", ".0"), (10, "2024-01-06", "Lima", 3000000000.0), (11, "٢٠٢٤٠١٠٥", "Lima", 1), (12, "06/01/2024", "Lima", None),
]


def months_of(spark, values):
    rows = [(r, dt.date(2020 + i // 12, i % 12 + 1, 1), v) for r, vs in values.items() for i, v in enumerate(vs) if v is not None]
    return spark.createDataFrame(rows, "region string, month date, visitors long")


def test_a_steady_season_is_taken_out(spark):
    swing = [30, -10, 0, 5, -25, 0, 12, -12, 40, -40, 7, -7]
    steady = [1000 + 6 * i + swing[i % 12] for i in range(41)]
    found = seasonally_adjusted(every_month(months_of(spark, {"a": steady, "b": [None] * 3 + [5]}))).orderBy("region", "month").collect()
    assert [r.adjusted for r in found[:41]] == pytest.approx([1000 + 6 * i for i in range(41)])
    assert [r.trend is None for r in found[:41]] == [i < 6 or i > 34 for i in range(41)]
    assert len(found) == 82 and [r.visitors for r in found[41:]] == [0, 0, 0, 5, *[0] * 37]
    short = seasonally_adjusted(every_month(months_of(spark, {"a": steady[:23]}))).collect()
    assert len(short) == 23 and all(r.adjusted is None for r in short)
    assert every_month(months_of(spark, {"a": steady}).limit(0)).isEmpty()


def test_forecasts_of_places_add_up(spark):
    places = {("Peru", "Sul", "Lima"): 50, ("Peru", "Sul", "Cusco"): 9, ("Peru", "Norte", "Lima"): 4, ("Chile", "Sul", "Lima"): 20}
    day = lambda i: dt.date(2022, 1, 1) + dt.timedelta(days=i)
    rows = [(*p, day(i), n + n * (day(i).weekday() == 5)) for p, n in places.items() for i in range(900)]
    # A place that fell silent, whose own forecast is below 0 on some days.
    rows += [("Chile", "Sul", "Arica", day(i), 400 - i) for i in range(400)]
    schema = "country string, region string, city string, ds date, y long"
    found = forecast_tree(spark.createDataFrame(rows, schema), ["country", "region", "city"], 14)
    yhat = {(r.level, r.country, r.region, r.city, r.ds): r.yhat for r in found.collect()}
    assert len(yhat) == 14 * (1 + 2 + 3 + 5) and min(yhat.values()) >= 0
    for i in range(900, 914):
        whole = yhat["total", None, None, None, day(i)]
        for level in ("country", "region", "city"):
            assert sum(v for k, v in yhat.items() if k[0] == level and k[4] == day(i)) == pytest.approx(whole)
        south = sum(v for k, v in yhat.items() if k[0] == "city" and k[1:3] == ("Chile", "Sul") and k[4] == day(i))
        assert yhat["region", "Chile", "Sul", None, day(i)] == pytest.approx(south)
        assert whole == pytest.approx(83 * (1 + (day(i).weekday() == 5)), rel=0.25)


def test_short_and_absent_histories_have_forecasts_or_no_places(spark):
    one = spark.createDataFrame([("Peru", dt.date(2024, 1, 1), 5), ("Peru", dt.date(2024, 1, 1), 2)], "country string, ds date, y long")
    found = forecast_tree(one, ["country"], 2).orderBy("level", "ds").collect()
    assert [(r.level, r.country) for r in found] == [("country", "Peru")] * 2 + [("total", None)] * 2
    assert all(0 <= r.yhat < 50 for r in found)
    assert forecast_tree(one.limit(0), ["country"], 2).isEmpty() and forecast_tree(one, ["country"], 0).isEmpty()
