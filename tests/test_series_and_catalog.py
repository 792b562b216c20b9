"""Series and catalog feeds from small made-up responses and raw rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from tucano.sources.responses import ok_responses

RAW = "id bigint, source string, extracted_at timestamp_ntz, payload string"
RESP = "url string, status int, fetched_at timestamp_ntz, body string"
T0 = dt.datetime(2025, 1, 1)

# A made-up series snapshot: a year-only key, a bad value and a second result.
SNAPSHOT = (
    '[{"resultados": ['
    '{"series": [{"localidade": {"id": "1"}, "serie": {"202301": "10", "202302": "20", "202303": "...", "2023": "5"}},'
    '            {"serie": {"202301": "10", "202302": "25"}}]},'
    '{"series": [{"serie": {"209901": "1"}}]}]}]'
)


def _raw(spark, rows):
    return spark.createDataFrame([(i, s, t, p) for i, s, t, p in rows], RAW)


def test_response_ok_filter(spark):
    # Made-up responses of every kind the filter must keep or drop.
    rows = [("u1", 200, T0, "[0]"), ("u2", 200, T0, "[]"), ("u3", 200, T0, "{}"), ("u4", 200, T0, "null"),
            ("u5", 500, T0, "[0]"), ("u6", None, T0, "[0]"), ("u7", 200, T0, "[1,"), ("u8", 200, T0, " {\"a\": 1} "),
            ("u9", 200, T0, None), ("u1", 200, T0, "[0]"), ("u10", 200, T0, "0"), ("u11", 200, T0, '""')]
    got = sorted(r.url for r in ok_responses(spark.createDataFrame(rows, RESP)).collect())
    assert got == ["u1", "u8"]


def _plain_locality_latest(rows):
    """Plain-Python statement of the newest accepted value per (locality, month)."""
    import json
    import re

    def text(v):
        return v if isinstance(v, str) or v is None else json.dumps(v)

    found = {}
    for rid, source, ts, payload in rows:
        if source != "IBGE":
            continue
        try:
            doc = json.loads(payload)
        except ValueError:
            continue
        if not isinstance(doc, list) or not doc or not isinstance(doc[0], dict):
            continue
        results = doc[0].get("resultados")
        if not isinstance(results, list) or not results or not isinstance(results[0], dict):
            continue
        elements = results[0].get("series")
        if not isinstance(elements, list):
            continue
        for pos, element in enumerate(elements):
            if not isinstance(element, dict) or not isinstance(element.get("serie"), dict):
                continue
            place = element.get("localidade")
            loc = text(place.get("id")) if isinstance(place, dict) else None
            for period, value in element["serie"].items():
                value = text(value)
                if not re.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2])", period):
                    continue
                if value is None or not re.fullmatch(r"[+-]?[0-9]+", value) or not -2**31 <= int(value) < 2**31:
                    continue
                month = dt.date(int(period[:4]), int(period[4:]), 1)
                found.setdefault((loc, month), []).append((ts, rid, -pos, int(value)))
    out = {}
    for key, seen in found.items():
        newest, oldest = max(seen), min(seen)
        out[key] = (newest[3], newest[1], oldest[3], len({s[1] for s in seen}), len({s[3] for s in seen}))
    return out
