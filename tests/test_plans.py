"""Physical plans keep the properties the queries rely on at scale.

Each test reads the executed or planned physical plan: filters and column
pruning reach the scan, aggregates combine partially before their shuffle,
unused typing is pruned, the raw log is parsed once, and an incremental load
filters the raw log with a broadcast semi-join instead of shuffling payloads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tucano.plans import kpis, nowcast, visitation
from tucano.plans.warehouse import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return _plan(df)


def test_kpi_window_reaches_the_scan_with_pruned_columns(spark, small_dir):
    plan = _plan(kpis.kpi_timeseries(spark, small_dir))
    assert "PushedFilters: [IsNotNull(reference_date), GreaterThanOrEqual(reference_date,ScalarSubquery" in plan
    assert "ReadSchema: struct<reference_date:date,visitors:int,origin:string>" in plan


def test_rollups_combine_partially_before_the_shuffle(spark, small_dir):
    plan = _plan(visitation.visitation_monthly_by_city(spark, small_dir))
    assert "partial_sum" in plan and "partial_count" in plan
    assert plan.index("Exchange hashpartitioning(_groupingexpression") < plan.rindex("partial_sum")


def test_reports_without_the_city_skip_its_typing(spark, small_dir):
    assert "regexp_extract_all" not in _plan(visitation.visitation_daily_by_region(spark, small_dir))
    assert "regexp_extract_all" in _plan(visitation.visitation_monthly_by_city(spark, small_dir))


def test_visitation_kpi_parses_the_log_once(spark, small_dir):
    assert _plan(visitation.kpi_visitation_timeseries(spark, small_dir)).count("from_json(") == 1


def test_nowcast_reads_stored_months_instead_of_the_log(spark, small_dir):
    plan = _plan(nowcast.visitation_nowcast(spark, small_dir))
    assert "from_json(" not in plan and "landing-months" in plan


def test_incremental_load_semi_joins_new_ids_by_broadcast(spark, small_dir, scratch_dir):
    raw = spark.read.parquet(f"{small_dir}/visit_raw.parquet")
    wh = Warehouse(spark, scratch_dir)
    visitation.load_visitation(wh, raw.where(F.col("extracted_at") < dt.datetime(2023, 1, 1)), dt.datetime(2024, 1, 1))
    todo, ids_path = visitation.unprocessed(raw.select("id", "source", "payload"), wh)
    plan = _final_plan(todo)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert "SortMergeJoin" not in plan
    wh.drop_work(ids_path)


def test_a_small_delta_reads_neither_all_staged_rows_nor_the_fact(spark, scratch_dir):
    event = '{"date": "2023-05-01", "country": "Brasil", "region": "SP", "city": "Santos", "visitors": 3}'
    old = spark.createDataFrame([(i, "api", event) for i in range(5)], "id bigint, source string, payload string")
    new = spark.createDataFrame([(1 << 30, "api", event)], old.schema)
    read = []

    class Recording(Warehouse):
        def read(self, name):
            read.append(name)
            return super().read(name)

    wh = Recording(spark, scratch_dir)
    visitation.load_visitation(wh, old, dt.datetime(2024, 1, 1))
    plan = _plan(visitation.unprocessed_ids(old.union(new), wh))
    assert f"GreaterThanOrEqual(raw_id,{1 << 30})" in plan
    read.clear()
    assert visitation.load_visitation(wh, old.union(new), dt.datetime(2024, 1, 2))["dw.fact_visitation"] == 1
    assert "dw.fact_visitation" not in read
    assert "PartitionFilters: [isnotnull(year" in _plan(wh.read("dw.fact_visitation").where("year = 2023"))
