"""Plain-Python statements of the typing rules, used as brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
import re

_INT = re.compile(r"^ *[+-]?[0-9]+ *$")
_ISO = re.compile(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)
_RUNS = re.compile(r"[^\W_]+|(?:[\W_])+", re.UNICODE)


def strict_int(text):
    if text is None or not _INT.match(text):
        return None
    v = int(text.strip(" "))
    return v if -(2**31) <= v < 2**31 else None


def iso_date(text):
    if text is None or not _ISO.match(text):
        return None
    try:
        return dt.date(int(text[0:4]), int(text[5:7]), int(text[8:10]))
    except ValueError:
        return None


def title_words(text):
    if text is None:
        return None
    out = []
    for run in re.findall(r"[^\W_]+|[\W_]+", text):
        if run[0].isalnum():
            out.append(run[0].upper() + run[1:].lower())
        else:
            out.append(run)
    return "".join(out)


def field_text(obj, key):
    if key not in obj:
        return None
    v = obj[key]
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":")) if isinstance(v, (list, dict)) else json.dumps(v)


def normalize(raw_id, source, payload):
    try:
        obj = json.loads(payload)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (raw_id, None, None, None, None, None, source, "payload")
    date_text = field_text(obj, "date")
    vis_text = field_text(obj, "visitors")
    event_date = iso_date(date_text)
    visitors = strict_int(vis_text)
    country = field_text(obj, "country")
    region = field_text(obj, "region")
    city = field_text(obj, "city")
    country = country.strip(" ").upper() if country is not None else None
    region = region.strip(" ").upper() if region is not None else None
    city = title_words(city)
    if event_date is None:
        reject = "date"
    elif vis_text is not None and visitors is None:
        reject = "visitors"
    else:
        reject = None
    return (raw_id, event_date, country, region, city, visitors, source, reject)
