"""Scalar column functions on small hand-built rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from plain_typing import iso_date as py_iso_date
from plain_typing import strict_int as py_strict_int
from plain_typing import title_words as py_title_words
from tucano.functions.dates import date_key, iso_date, month_name_padded, period_month_start
from tucano.functions.json import json_kind
from tucano.functions.numbers import strict_int
from tucano.functions.text import title_words, url_host, upper_stripped


def _one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_title_words_matches_plain_python(spark):
    cities = [
        "embu-guaçu", " santa bárbara d'oeste", "SÃO QUIFARÁ", "barra-y  ", "", None, "\tnatal",
        "vila 3 irmãos", "o'higgins--x", "ÁGUA BRANCA",
    ]
    got = [r[0] for r in _one_col(spark, cities).select(title_words(F.col("v"))).collect()]
    assert got == [py_title_words(c) for c in cities]
    assert got[0] == "Embu-Guaçu"
    assert got[1] == " Santa Bárbara D'Oeste"


def test_title_words_is_idempotent(spark):
    df = _one_col(spark, ["embu-guaçu", "SANTA X D'OESTE", "a-b-c"])
    once = df.select(title_words(F.col("v")).alias("v"))
    twice = once.select(title_words(F.col("v")).alias("v"))
    assert once.collect() == twice.collect()


def test_strict_int_accepts_only_plain_integers(spark):
    values = ["12", " 7 ", "-3", "+7", "007", "12.0", "1.234", "1_000", "n/d", "", None, "3000000000",
              "2147483647", "-2147483648", "99999999999999999999", "\t5", "1e3"]
    got = [r[0] for r in _one_col(spark, values).select(strict_int(F.col("v"))).collect()]
    assert got == [py_strict_int(v) for v in values]


def test_iso_date_is_strict(spark):
    values = ["2021-01-01", "2021-04-31", "2024-02-29", "2023-02-29", "2021-01-01T10:00:00", "2021-01-01 10:00",
              "14/02/2019", "20230105", "2023", " 2021-01-01", "2021-1-1", None]
    got = [r[0] for r in _one_col(spark, values).select(iso_date(F.col("v"))).collect()]
    assert got == [py_iso_date(v) for v in values]


def test_period_and_calendar_helpers(spark):
    df = _one_col(spark, ["202301", "202313", "2019", "209901", "20230"])
    got = [r[0] for r in df.select(period_month_start(F.col("v"))).collect()]
    assert got == [dt.date(2023, 1, 1), None, None, dt.date(2099, 1, 1), None]
    days = spark.createDataFrame([(dt.date(2021, 5, 1),), (dt.date(2021, 9, 30),)], "d date")
    rows = days.select(month_name_padded(F.col("d")), date_key(F.col("d"))).collect()
    assert rows[0][0] == "May      " and len(rows[1][0]) == 9 and rows[1][0] == "September"
    assert rows[0][1] == 20210501


def test_upper_stripped_keeps_tabs(spark):
    got = [r[0] for r in _one_col(spark, [" brasil ", "Brasil\t", "BRASIL"]).select(upper_stripped(F.col("v"))).collect()]
    assert got == ["BRASIL", "BRASIL\t", "BRASIL"]


def test_json_kind(spark):
    # Made-up response bodies, including broken ones.
    values = ['{"a":1,"a":2}', " [0] ", "[1,2", "0", "0.0", '"s"', "null", "false", "", "<html>", '{"a":1} x',
              "NaN", "[]", "{}", '""', None]
    got = [r[0] for r in _one_col(spark, values).select(json_kind(F.col("v"))).collect()]
    assert got == ["object", "array", "invalid", "zero", "zero", "string", "null", "false", "invalid", "invalid",
                   "invalid", "invalid", "empty_array", "empty_object", "empty_string", None]


def test_url_host(spark):
    got = [r[0] for r in _one_col(spark, ["https://Stats.Example.invalid/api?x", "http://a.b", "nourl"]).select(
        url_host(F.col("v"))).collect()]
    assert got == ["stats.example.invalid", "a.b", ""]


def test_text_after_a_value_is_not_ignored(spark):
    from tucano.functions.dates import iso_date, period_month_start
    from tucano.functions.json import is_object_text
    from tucano.functions.numbers import strict_int
    from tucano.functions.text import title_words

    rows = spark.createDataFrame([("12\n", "2021-03-03\n", "202302\n", '{"a":1} x', "ßa"), ("12", "2021-03-03T99:99", "202302", '{"a":1}', "ana")], "n string, d string, p string, j string, t string")
    found = rows.select(strict_int(rows.n), iso_date(rows.d), period_month_start(rows.p).isNotNull(), is_object_text(rows.j), title_words(rows.t)).collect()
    assert [tuple(r) for r in found] == [(None, None, False, False, "ßa"), (12, None, True, True, "Ana")]
