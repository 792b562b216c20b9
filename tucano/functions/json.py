"""JSON helpers.

Field extraction runs in the JVM (``from_json`` into an all-string struct,
which keeps the last of repeated keys and gives numbers as their JSON text).
Deciding whether a text is *exactly one* complete JSON value needs a real
parser: Spark's JSON readers accept trailing garbage, and variant parsing
rejects repeated keys.  That one check is an Arrow-batched pandas UDF over the
standard library parser.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Workers may not have this package installed: ship the UDF bodies by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Kinds returned by json_kind; the ``empty_`` kinds, 'zero', 'false' and
# 'null' are the falsy values a feed extractor discards.
FALSY_KINDS = ("empty_array", "empty_object", "empty_string", "zero", "false", "null")


def _kind_of_text(text):
    import json

    if text is None:
        return None

    def _no_constants(name):
        raise ValueError(name)

    try:
        value = json.loads(text, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return "invalid"
    if isinstance(value, dict):
        return "object" if value else "empty_object"
    if isinstance(value, list):
        return "array" if value else "empty_array"
    if isinstance(value, str):
        return "string" if value else "empty_string"
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "true" if value else "false"
    return "number" if value != 0 else "zero"


@F.pandas_udf(T.StringType())
def _json_kind_udf(texts: pd.Series) -> pd.Series:
    return texts.map(_kind_of_text, na_action="ignore").astype(object)


def json_kind(c: Column) -> Column:
    """Kind of the single JSON value a text holds, or 'invalid'; NULL for NULL.

    One of object, empty_object, array, empty_array, string, empty_string,
    number, zero, true, false, null, invalid.  Whitespace around the value is
    allowed; anything after it makes the text invalid.
    """
    return _json_kind_udf(c)


def is_json_value(kind: Column) -> Column:
    return kind.isNotNull() & (kind != F.lit("invalid"))


def is_truthy_json(kind: Column) -> Column:
    """A complete JSON value that is not empty, null, false, 0 or ''."""
    return is_json_value(kind) & ~kind.isin(*FALSY_KINDS)


#: A JSON string: no control characters, and quotes only behind a backslash.
_STRING = r'"(?:[^"\\\x00-\x1f]|\\.)*+"'


def has_strict_strings(c: Column) -> Column:
    """Whether each string of a JSON text is written as the standard demands.

    Spark's readers also take strings in single quotes and some with line breaks or
    tabs in them.  Without its proper strings such a text has a quote left over.
    Most texts hold neither character and are not looked at closely.
    """
    return ~c.rlike(r"['\x00-\x1f]") | ~F.regexp_replace(c, _STRING, "").rlike("[\"']")


def is_alone(c: Column) -> Column:
    """Whether a text that starts with a JSON value holds nothing else, strictly written."""
    # The value is the first of two array elements only if nothing follows it.
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2
    return F.coalesce(has_strict_strings(c) & alone, F.lit(False))


def is_object_text(c: Column) -> Column:
    """JVM-side test that a text is one JSON object and nothing else (repeated keys allowed)."""
    return F.json_object_keys(c).isNotNull() & is_alone(c)


def text_fields(payload: Column, names: list[str]) -> Column:
    """Struct of the named top-level fields as text.

    A JSON string comes back as is, a number (or any other value) as its JSON
    text, null or absent as NULL; with a repeated key the last one wins.
    """
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return F.from_json(payload, schema)
