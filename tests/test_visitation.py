"""Visitation star: typing, incremental load, dimensions and reports."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import plain_typing as R
from tucano.plans import visitation
from tucano.plans.warehouse import Warehouse

RAW_SCHEMA = "id bigint, source string, extracted_at timestamp_ntz, payload string"
T0 = dt.datetime(2024, 1, 1)


def _raw(spark, rows):
    return spark.createDataFrame([(i, s, T0, p) for i, s, p in rows], RAW_SCHEMA)


# Four made-up raw events: two spellings of one city, a padded city, a NULL region.
EVENTS = [
    (1, "api", '{"date": "2021-01-01", "country": " brasil ", "region": "sudeste", "city": "EMBU-GUAÇU", "visitors": 10}'),
    (2, "api", '{"date": "2021-01-01", "country": "BRASIL", "region": "Sudeste ", "city": "embu-guaçu", "visitors": "5"}'),
    (3, "survey", '{"date": "2024-12-30", "country": "Brasil", "region": "Sudeste", "city": " santa bárbara d\'oeste", "visitors": 7}'),
    (4, "survey", '{"date": "2024-05-01", "country": "Brasil", "region": null, "city": "natal", "visitors": 3}'),
]

# Made-up odd payloads: repeated keys, non-objects, bad dates and counts.
ODD = [
    (10, "api", '{"date": "2021-04-31", "visitors": 1}'),
    (11, "api", "[]"),
    (12, "api", "null"),
    (13, "api", '"a string"'),
    (14, "api", '{"date": "2021-03-03", "visitors": "12.5", "city": "x"}'),
    (15, "api", '{"date": "2021-03-03", "visitors": 1, "visitors": "n/d"}'),
    (16, "api", '{"date": "2021-03-03", "visitors": "n/d", "visitors": 4, "city": "a", "region": "", "country": "B"}'),
    (17, "API", '{"date": "14/02/2019", "visitors": 3}'),
    (18, "api", '{"date": "2021-03-03T10:00:00", "visitors": 3000000000}'),
    (19, "api", '{}'),
    (20, "api", '{"date": "2022-02-02 08:30", "country": "X", "region": "Y", "city": "Z"}'),
]


def test_normalize_matches_plain_python_on_odd_rows(spark):
    raw = _raw(spark, EVENTS + ODD)
    got = {r[0]: tuple(r) for r in visitation.normalize_events(raw).select(*visitation.EVENT_COLUMNS).collect()}
    for i, s, p in EVENTS + ODD:
        assert got[i] == R.normalize(i, s, p), i


def test_normalize_matches_plain_python_on_landed_table(spark, small_dir):
    rows = pq.read_table(f"{small_dir}/visit_raw.parquet").to_pylist()
    expected = {r["id"]: R.normalize(r["id"], r["source"], r["payload"]) for r in rows}
    got = {r[0]: tuple(r) for r in visitation.normalize_visitation(spark, small_dir).collect()}
    assert got == expected


def test_load_builds_the_star_and_is_idempotent(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir).setup()
    raw = _raw(spark, EVENTS)
    added = visitation.load_visitation(wh, raw, T0)
    assert added["staging.visitation_events"] == 4
    assert added["dw.dim_calendar"] == 3
    assert added["dw.dim_location"] == 3
    assert added["dw.dim_source"] == 2
    assert added["dw.fact_visitation"] == 3
    facts = visitation.star_facts_with_keys(wh)
    assert facts.agg(F.sum("visitors")).first()[0] == 22
    assert 4 not in [r.raw_id for r in facts.collect()]
    cities = sorted(r.city for r in wh.read("dw.dim_location").collect())
    assert cities == [" Santa Bárbara D'Oeste", "Embu-Guaçu", "Natal"]
    cal = wh.read("dw.dim_calendar").orderBy("date_id").collect()
    assert [c.week for c in cal] == [53, 18, 1]
    assert all(len(c.month_name) == 9 for c in cal)
    again = visitation.load_visitation(wh, raw, T0)
    assert sum(again.values()) == 0


def test_a_load_stopped_before_any_write_is_completed_by_the_next(spark, tmp_path):
    whole = Warehouse(spark, str(tmp_path / "whole"))
    visitation.load_visitation(whole, _raw(spark, EVENTS), T0)
    expected = {k: sorted(map(str, v.collect())) for k, v in visitation._natural(whole).items()}

    class Stopping(Warehouse):
        left = 0

        def append(self, name, df):
            if not self.left:
                raise InterruptedError(name)
            self.left -= 1
            return super().append(name, df)

    for writes in range(8):
        wh = Stopping(spark, str(tmp_path / f"stopped-{writes}"))
        wh.left = writes
        with pytest.raises(InterruptedError):
            visitation.load_visitation(wh, _raw(spark, EVENTS), T0)
        wh = Warehouse(spark, wh.root)
        visitation.load_visitation(wh, _raw(spark, EVENTS), T0)
        assert {k: sorted(map(str, v.collect())) for k, v in visitation._natural(wh).items()} == expected, writes
        assert sum(visitation.load_visitation(wh, _raw(spark, EVENTS), T0).values()) == 0


def test_handled_ids_are_never_broadcast(spark, scratch_dir):
    wh, raw = Warehouse(spark, scratch_dir), _raw(spark, EVENTS + ODD)
    visitation.load_visitation(wh, raw.where("id < 12"), T0)
    new = visitation.unprocessed_ids(raw, wh)
    assert "Broadcast" not in new._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in new.collect()) == list(range(12, 21))


def test_location_ids_survive_new_members(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir).setup()
    visitation.load_visitation(wh, _raw(spark, EVENTS[:2]), T0)
    before = {(r.country, r.region, r.city): r.location_id for r in wh.read("dw.dim_location").collect()}
    visitation.load_visitation(wh, _raw(spark, EVENTS), T0)
    after = {(r.country, r.region, r.city): r.location_id for r in wh.read("dw.dim_location").collect()}
    assert all(after[k] == v for k, v in before.items())
    assert len(set(after.values())) == len(after)


def test_dropped_events_and_reject_summary_cover_input(spark, small_dir):
    raw_count = spark.read.parquet(f"{small_dir}/visit_raw.parquet").count()
    summary = visitation.visitation_reject_summary(spark, small_dir)
    assert summary.agg(F.sum("rows")).first()[0] == raw_count
    dropped = visitation.visitation_dropped_events(spark, small_dir)
    assert dropped.where(F.col("missing") == "").count() == 0


def test_reports_agree_with_each_other(spark, small_dir):
    daily = visitation.visitation_daily_by_region(spark, small_dir)
    monthly = visitation.visitation_monthly_by_city(spark, small_dir)
    assert daily.agg(F.sum("events")).first()[0] == monthly.agg(F.sum("events")).first()[0]
    assert daily.agg(F.sum("visitors")).first()[0] == monthly.agg(F.sum("visitors")).first()[0]
    rollup = visitation.visitation_calendar_rollup(spark, small_dir)
    assert rollup.agg(F.sum("events")).first()[0] == daily.agg(F.sum("events")).first()[0]


def test_quantiles_are_exact_on_small_data(spark, small_dir):
    facts = visitation.visitation_facts(spark.read.parquet(f"{small_dir}/visit_raw.parquet")).where(
        F.col("visitors").isNotNull()
    )
    by_region = {}
    for r in facts.select("region", "visitors").collect():
        by_region.setdefault(r.region, []).append(r.visitors)
    got = {r.region: r for r in visitation.approx_visitor_quantiles_by_region(spark, small_dir).collect()}
    for region, values in by_region.items():
        values.sort()
        n = len(values)
        assert got[region].events == n
        import math

        assert got[region].p50 == values[math.ceil(0.5 * n) - 1]
        assert got[region].p90 == values[math.ceil(0.9 * n) - 1]


def test_resume_after_stop_equals_single_run(spark, small_dir):
    rows = visitation.visitation_resume_after_stop(spark, small_dir).collect()
    assert len(rows) == 6
    for r in rows:
        assert r.same and r.rows_two_step == r.rows_one_step, r


def test_tables_are_compared_with_their_copies_in_one_pass(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a")], "id int, city string")
    assert visitation._compared(rows, rows) == (3, 3, True)
    assert visitation._compared(rows, rows.distinct()) == (3, 2, False)
    assert visitation._compared(rows.limit(0), rows.limit(0)) == (0, 0, True)


def test_city_title_case_reads_only_string_cities(spark, tmp_path):
    raw = _raw(spark, [(1, "a", '{"city": "x-y"}'), (2, "a", '{"city": 5}'), (3, "a", '{"city": 5, "city": "X-Y"}'),
                       (4, "a", "[]"), (5, "a", '{"city": "x-y"}')])
    folder = str(tmp_path)
    raw.write.parquet(f"{folder}/visit_raw.parquet")
    got = {r.raw_city: (r.city, r.n_rows) for r in visitation.city_title_case(spark, folder).collect()}
    assert got == {"x-y": ("X-Y", 2), "X-Y": ("X-Y", 1)}


def test_region_year_over_year_uses_the_same_month(spark):
    # Made-up events: region A has Jan 2021, Jan 2022 and Feb 2022; the NULL region has two Januaries.
    rows = [
        (1, "api", '{"date": "2021-01-05", "country": "B", "region": "a", "city": "x", "visitors": 10}'),
        (2, "api", '{"date": "2022-01-09", "country": "B", "region": "A ", "city": "x", "visitors": 15}'),
        (3, "api", '{"date": "2022-02-01", "country": "B", "region": "a", "city": "x", "visitors": 4}'),
        (4, "api", '{"date": "2021-01-01", "country": "B", "region": null, "city": "x", "visitors": 2}'),
        (5, "api", '{"date": "2022-01-01", "country": "B", "region": "", "city": "x", "visitors": 3}'),
    ]
    got = {
        (r.month, r.region): (r.visitors, r.previous_visitors, r.growth)
        for r in visitation.region_year_over_year(visitation.flagged_events(_raw(spark, rows))).collect()
    }
    assert got == {
        (dt.date(2021, 1, 1), "A"): (10, None, None),
        (dt.date(2022, 1, 1), "A"): (15, 10, 0.5),
        (dt.date(2022, 2, 1), "A"): (4, None, None),
        (dt.date(2022, 1, 1), ""): (3, None, None),
    }


def test_region_year_over_year_agrees_with_daily_report(spark, small_dir):
    yoy = visitation.visitation_region_yoy(spark, small_dir)
    daily = visitation.visitation_daily_by_region(spark, small_dir)
    monthly = daily.groupBy(F.trunc("date", "month").alias("month"), "region").agg(
        F.sum("visitors").alias("visitors"), F.sum("events").alias("events")
    )
    assert yoy.select("month", "region", "visitors", "events").exceptAll(monthly).count() == 0
    assert monthly.exceptAll(yoy.select("month", "region", "visitors", "events")).count() == 0


def test_landing_delay_matches_plain_python(spark, small_dir):
    import math

    raw = spark.read.parquet(f"{small_dir}/visit_raw.parquet").collect()
    delays = {}
    for r in raw:
        _, event_date, *_, reject = R.normalize(r.id, r.source, r.payload)
        if event_date is None or reject not in (None, "visitors"):
            continue
        delays.setdefault(r.source, []).append((r.extracted_at.date() - event_date).days)
    got = {r.source: r for r in visitation.visitation_landing_delay(spark, small_dir).collect()}
    assert set(got) == set(delays)
    for source, values in delays.items():
        values.sort()
        n, row = len(values), got[source]
        assert (row.events, row.late, row.max_delay_days) == (n, sum(v > 30 for v in values), values[-1])
        assert row.landed_early == sum(v < 0 for v in values)
        assert row.p50_delay_days == values[math.ceil(0.5 * n) - 1]
        assert row.p90_delay_days == values[math.ceil(0.9 * n) - 1]


def test_reports_from_a_loaded_star_equal_reports_from_raw(spark, small_dir, scratch_dir):
    raw = spark.read.parquet(f"{small_dir}/visit_raw.parquet")
    wh = Warehouse(spark, scratch_dir)
    visitation.load_visitation(wh, raw, T0)
    from_star = visitation.warehouse_events(wh)
    from_raw = visitation.flagged_events(raw)
    for report in (visitation.daily_by_region, visitation.region_year_over_year):
        a, b = report(from_star), report(from_raw)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    keys = [F.trunc("event_date", "month").alias("month"), "country", "region", "city"]
    a, b = visitation.sum_facts(from_star, keys), visitation.sum_facts(from_raw, keys)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
