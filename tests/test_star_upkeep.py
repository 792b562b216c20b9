"""Loads and answers of the arrivals star touch only the years and months that they concern.

All rows are made up for the tests.  Files that must not be read are overwritten with
text that no Parquet reader accepts, so reading one fails the test.
"""

from __future__ import annotations

import datetime as dt
import glob
import itertools

from pyspark.sql import functions as F

from tucano.plans.arrivals_star import held_facts, keyed_facts, load_staging_into_star, refresh_monthly
from tucano.plans.kpis import loaded_daily
from tucano.plans.stored_star import Star, load_in_turn
from tucano.plans.warehouse import Warehouse

NOW = dt.datetime(2025, 6, 30)


def staged(spark, years, visitors=1):
    rows = [(dt.date(y, m, 1), visitors * m, o) for y in years for m in (1, 7, 12) for o in ("Peru", "Chile")]
    return spark.createDataFrame(rows, "reference_date date, visitors int, origin string")


def spoil(wh: Warehouse, table: str, keep: tuple[int, ...]) -> int:
    files = [f for f in glob.glob(f"{wh.path(table)}/**/part-*", recursive=True) if not any(f"year={y}" in f for y in keep)]
    for f in files:
        crc = f.rsplit("/", 1)
        with open(f, "w") as file, open(f"{crc[0]}/.{crc[1]}.crc", "w"):
            file.write("no table")
    return len(files)


def test_kpis_and_repeat_loads_open_only_their_years(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    load_staging_into_star(wh, staged(spark, range(2018, 2025)), None, "b1", NOW)
    assert spoil(wh, "dw.fact_tourism", keep=(2023, 2024)) >= 5
    assert {(r.date, r.visitors) for r in loaded_daily(wh, 12).collect()} == {(dt.date(2023, 12, 1), 24), (dt.date(2024, 1, 1), 2), (dt.date(2024, 7, 1), 14), (dt.date(2024, 12, 1), 24)}
    keyed = keyed_facts(wh, staged(spark, [2024]))
    plan = held_facts(wh, keyed)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == keyed._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert held_facts(wh, keyed).count() == 6


def test_a_batch_gives_up_years_that_it_no_longer_has(spark, scratch_dir):
    wh, batch = Warehouse(spark, scratch_dir), {"load": "x", "batch_id": "b'1"}
    facts = spark.createDataFrame([(1, 20230101, 1, 5), (2, 20240101, 1, 6)], "fact_id long, date_id int, origin_id long, visitors int")
    facts = facts.withColumns({"created_at": F.lit(NOW).cast("timestamp_ntz"), **{k: F.lit(v) for k, v in batch.items()}})
    wh.replace_batch("dw.fact_tourism", batch, facts)
    wh.replace_batch("dw.fact_tourism", {**batch, "batch_id": "b2"}, facts.withColumn("batch_id", F.lit("b2")))
    wh.replace_batch("dw.fact_tourism", batch, facts.where("date_id > 20240000"))
    assert sorted((r.batch_id, r.year) for r in wh.read("dw.fact_tourism").collect()) == [("b'1", 2024), ("b2", 2023), ("b2", 2024)]
    wh.replace_batch("dw.fact_tourism", batch, facts.where("false"))
    assert wh.read("dw.fact_tourism").where(F.col("batch_id") == "b'1").isEmpty()


def test_monthly_totals_follow_any_order_of_loads(spark, scratch_dir):
    dates = spark.createDataFrame([(9, dt.date(2023, 1, 1)), (4, dt.date(2023, 2, 1)), (5, dt.date(2024, 2, 1))], "date_id long, date_value date")
    rows = [(1, 9, 1, 10), (2, 9, 1, 10), (3, 4, 1, None), (4, 5, 2, -3), (5, 5, 2, 8), (6, 77, 1, 100), (7, None, 1, 100)]
    facts = spark.createDataFrame([(*r, NOW) for r in rows], "fact_id long, date_id long, origin_id long, visitors int, created_at timestamp_ntz")
    loads = [F.col("fact_id") < 3, F.col("fact_id").isin(3, 4), F.col("fact_id") > 4, F.lit(False)]
    for n, order in enumerate([loads, loads[::-1]]):
        wh = Warehouse(spark, f"{scratch_dir}/{n}")
        found = {(r.year, r.month): (r.total_visitors, r.last_load) for r in load_in_turn(wh, Star(facts, dates, None), order).collect()}
        assert {k: v[0] for k, v in found.items()} == {(2023, 1): 20, (2023, 2): None, (2024, 2): 5}
        assert [found[k][1] for k in sorted(found)] == ([1, 2, 3] if n == 0 else [4, 3, 3])
        before = wh.read("analytics.monthly_visitors").collect()
        refresh_monthly(wh)
        assert sorted(map(str, before)) == sorted(map(str, wh.read("analytics.monthly_visitors").collect()))


def test_a_load_leaves_other_months_as_stored(spark, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    load_staging_into_star(wh, staged(spark, [2022, 2023]), None, "b1", NOW)
    files = lambda: {f for f in glob.glob(f"{wh.path('analytics.monthly_visitors')}/**/part-*", recursive=True)}
    before = files()
    load_staging_into_star(wh, staged(spark, [2023], visitors=2).where("month(reference_date) = 7"), None, "b2", NOW)
    assert len(before - files()) == 1 and all("year=2023/month=7" in f for f in before ^ files())
    totals = {(r.year, r.month): r.total_visitors for r in wh.read("analytics.monthly_visitors").collect()}
    assert totals == {k: v for y, m in itertools.product((2022, 2023), (1, 7, 12)) for k, v in {(y, m): 2 * m + (28 if (y, m) == (2023, 7) else 0)}.items()}
