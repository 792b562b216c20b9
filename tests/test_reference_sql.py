"""Queries whose result SQL can state are compared with DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from tucano.plans import  visitation

TABLES = ["visit_raw", "raw_log", "feed_responses", "arrival_lines", "staged_arrivals", "country_history", "tourism_daily", "stored_arrivals", "stored_dates", "stored_origins"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    """The mid-size tables, and the small copy with NULLs, repeated rows and repeated keys."""
    from conftest import data_root

    folder = os.path.join(data_root(), request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{request.param} tables are not present")
    return folder


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize(
    "query,id_col,keys,sql",
    [
        (
            visitation.location_dimension,
            "location_id",
            ["country", "region", "city"],
            visitation.VISITATION_TYPED_SQL
            + "SELECT country, region, city, count(*) AS n_events FROM events WHERE reject IS NULL GROUP BY ALL",
        ),
        (
            visitation.source_dimension,
            "source_id",
            ["source_name"],
            visitation.VISITATION_TYPED_SQL
            + "SELECT source AS source_name, count(*) AS n_events FROM events WHERE reject IS NULL GROUP BY ALL",
        ),
    ],
    ids=["location_dimension", "source_dimension"],
)
def test_dimension_members_match_reference_sql(spark, data_dir, duck, query, id_col, keys, sql):
    """Surrogate ids are free, so members and counts are compared and ids checked for uniqueness."""
    rows = query(spark, data_dir).collect()
    assert len({r[id_col] for r in rows}) == len(rows)
    got = _rows(tuple(r[k] for k in keys) + (r["n_events"],) for r in rows)
    assert got == _rows(duck.execute(sql).fetchall())
