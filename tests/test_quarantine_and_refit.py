"""Rows set aside during a load, and forecasts that learn delivery by delivery.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tucano.operators.running_forecast import features, forecast
from tucano.plans.daily_models import learn_delivery, models_after
from tucano.plans.quarantine import load_checked
from tucano.plans.warehouse import Warehouse

NOW = dt.datetime(2025, 6, 30)
DAY = dt.date(2024, 1, 1)


def test_broken_rows_are_set_aside_and_good_ones_loaded(spark, scratch_dir):
    rows = [(1, DAY, 5, "Peru", NOW), (2, DAY, 5, "Peru", NOW), (3, DAY, 7, "Chile", NOW), (3, DAY, 8, "Chile", NOW), (None, None, None, None, None),
            (None, DAY, 1, "Peru", NOW), (4, DAY, None, "é" * 50, NOW), (5, DAY, 1, "é" * 51, NOW), (6, DAY, 1, "  ", NOW)]
    staged = spark.createDataFrame(rows, "id long, reference_date date, visitors int, origin string, created_at timestamp_ntz").withColumn("is_good", F.lit("clash"))
    wh = Warehouse(spark, scratch_dir)
    state = lambda: [sorted(map(str, wh.read(t).collect())) for t in ("staging.cleaned_tourism", "staging.quarantine", "dw.fact_tourism", "dw.dim_origin")]
    assert load_checked(wh, staged, "b1", NOW) == {"read": 9, "good": 2, "quarantined": 7}
    before = state()
    assert load_checked(wh, staged, "b1", NOW)["quarantined"] == 7 and state() == before
    broken = sorted((r.id or 0, r.broken) for r in wh.read("staging.quarantine").collect())
    assert broken == [
        (0, ["id_not_null"]),
        (0, ["id_not_null", "reference_date_not_null", "visitors_not_null", "origin_not_null", "created_at_not_null"]),
        (3, ["id_unique"]), (3, ["id_unique"]), (4, ["visitors_not_null"]), (5, ["origin_max_50"]), (6, ["origin_not_blank"]),
    ]
    assert [(r.date_id, r.visitors) for r in wh.read("dw.fact_tourism").collect()] == [(20240101, 5)]
    assert load_checked(wh, staged.limit(0), "b2", NOW) == {"read": 0, "good": 0, "quarantined": 0}


def whole_fit(rows, periods):
    """Ridge fit of one series to all its rows, by least squares over penalty rows."""
    days = np.array([(d - dt.date(1970, 1, 1)).days for d, y in rows if y is not None], float)
    x, y = features(days), np.array([y for _, y in rows if y is not None])
    penalty = np.eye(x.shape[1])[1:]
    weights = np.linalg.lstsq(np.vstack([x, penalty]), np.append(y, np.zeros(len(penalty))), rcond=None)[0]
    return features(days.max() + np.arange(1, periods + 1)) @ weights


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1]])
def test_models_learned_in_turn_equal_one_fit(spark, scratch_dir, order):
    draw, history = random.Random(7), {"a": [], "b": [(dt.date(2024, 6, 1), 40.0)], "c": []}
    for i in range(1200):
        day = dt.date(2021, 3, 1) + dt.timedelta(days=i)
        value = float(500 + i / 3 + 90 * np.sin(i / 58) + draw.gauss(0, 20))
        history["a"] += [(day, value)] * (2 if i % 50 == 0 else 1) + ([(day, None)] if i % 90 == 0 else [])
        if i > 1100:
            history["c"].append((day, value / 10))
    rows = spark.createDataFrame([(s, *r) for s, rows in history.items() for r in rows], "series string, ds date, y double")
    parts = [rows.where("ds < '2023-01-01'"), rows.where("ds >= '2023-01-01' and ds < '2024-05-01'"), rows.where("ds >= '2024-05-01'")]
    wh, previous = Warehouse(spark, scratch_dir), None
    for part in order:
        learn_delivery(wh, parts[part], f"d{part}", previous)
        models = learn_delivery(wh, parts[part], f"d{part}", previous)
        previous = f"d{part}"
    found = {}
    for r in forecast(models, 30).orderBy("series", "ds").collect():
        found.setdefault(r.series, []).append(r.yhat)
    assert found.keys() == history.keys()
    for series, values in found.items():
        assert np.allclose(values, whole_fit(history[series], 30), rtol=1e-7)
    assert models_after(wh, "never").isEmpty() and forecast(models.limit(0), 30).isEmpty()
