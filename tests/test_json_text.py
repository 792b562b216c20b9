"""JSON texts that Spark's readers take although they are none; all are made up and broken on purpose."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tucano.functions.json import is_object_text
from tucano.plans.visitation import normalize_events
from tucano.sources.responses import with_kind

OBJECTS = {
    '{"date": "2024-01-02", "city": "Santa Rita D\'Oeste"}': True,
    "{'date': '2024-01-02'}": False,
    "{'date': \"D'Oeste\"}": False,
    '{"a": "x\ty"}': False,
    '{"a": "x\ty", "b": "z"}': False,
    '{\n\t"a": "it\'s \\"quoted\\" \\\\"\r\n}': True,
    '{"a": 1, "a": "\'"}': True,
    '{"a": 1} x': False,
    "[]": False,
    "{}": True,
    "": False,
}


def payload(series: object = (), results: object = None) -> str:
    return json.dumps([{"id": 1, "resultados": [{"series": series}] if results is None else results}])


SNAPSHOTS = [
    (payload(), None),
    (payload([{"serie": {"202001": "1"}}]), None),
    (payload("[]"), "no_series"),
    (payload({}), "no_series"),
    (payload(None), "no_series"),
    (payload(results="[1]"), "no_results"),
    (payload(results=[]), "no_results"),
    (payload(results=[None]), "no_series"),
    (payload(results={}), "no_results"),
    ("[1]", "no_results"),
    ("[]", "empty"),
    ("{}", "not_array"),
    (payload().replace('"', "'"), "not_array"),
    (payload() + "x", "not_array"),
]


def test_only_strict_objects_count(spark):
    rows = spark.createDataFrame([(t,) for t in OBJECTS], "text string").select("text", is_object_text(F.col("text")).alias("ok"))
    assert {r.text: r.ok for r in rows.collect()} == OBJECTS


def test_events_in_broken_text_are_rejected_as_payloads(spark):
    broken = ["{'date': '2024-01-02', 'visitors': 1}", '{"date": "2024-01-02\t", "visitors": 1}', '{"date": "2024-01-02"']
    raw = spark.createDataFrame([(i, "api", t) for i, t in enumerate(broken)], "id long, source string, payload string")
    raw = raw.withColumn("extracted_at", F.lit("2024-02-01").cast("timestamp_ntz"))
    assert [r.reject for r in normalize_events(raw).collect()] == ["payload"] * len(broken)


def test_bodies_are_checked_a_few_at_a_time(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 10_000)
    try:
        with_kind(spark.createDataFrame([("[]",)], "body string"))
        assert int(spark.conf.get(setting)) <= 500
    finally:
        spark.conf.set(setting, before)
