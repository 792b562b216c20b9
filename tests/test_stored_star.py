"""A loaded arrivals star: answers, later loads and merged origins."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tucano.plans import forecasting, stored_star
from tucano.plans.arrivals_star import load_staging_into_star
from tucano.plans.visitation import visitation_facts
from tucano.plans.warehouse import Warehouse
from tucano.sources.tables import TABLE_SCHEMAS, read_table

NOW = dt.datetime(2025, 1, 1)
JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


@pytest.fixture()
def star(spark):
    facts = [(1, 7, 1, 5), (2, 7, 1, 5), (3, 7, 2, None), (4, 9, 3, 8), (5, None, 1, 1), (6, 99, 1, 1), (7, 7, 55, 2), (8, 7, None, 3)]
    return stored_star.Star(
        spark.createDataFrame([(*f, NOW) for f in facts], TABLE_SCHEMAS["stored_arrivals"]),
        spark.createDataFrame([(7, JAN, 2024, 1, 1), (9, FEB, 2024, 2, 1)], TABLE_SCHEMAS["stored_dates"]),
        spark.createDataFrame([(1, "Norte"), (2, " norte"), (3, "Sul"), (4, "SUL ")], TABLE_SCHEMAS["stored_origins"]),
    )


def test_update_adds_only_what_the_star_lacks(spark, star, scratch_dir):
    rows = [(JAN, 5, "Norte"), (JAN, 0, " norte"), (JAN, 6, "Norte"), (JAN, 6, "Norte"), (MAR, None, "Leste"), (MAR, 0, "Leste")]
    staged = spark.createDataFrame(rows, "reference_date date, visitors int, origin string")
    wh = Warehouse(spark, scratch_dir)
    grown, added = stored_star.add_staged(wh, star, staged, NOW)
    got = {(r.reference_date, r.origin, r.visitors): r for r in added.collect()}
    assert set(got) == {(JAN, "Norte", 6), (MAR, "Leste", 0)} and added.count() == 2
    assert (got[JAN, "Norte", 6].date_id, got[JAN, "Norte", 6].origin_id) == (7, 1)
    assert got[MAR, "Leste", 0].date_id > 9 and got[MAR, "Leste", 0].origin_id > 4
    assert min(r.fact_id for r in got.values()) > 8
    assert grown.facts.count() == 10 and grown.dates.where(F.col("date_value") == MAR).first().month == 3
    assert stored_star.add_staged(wh, grown, staged, NOW)[1].count() == 0


def test_merge_keeps_the_most_used_spelling_and_every_fact(spark, star, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    merged, merges = stored_star.merge_origins(wh, star)
    assert {(r.origin_id, r.kept_id, r.facts) for r in merges.collect()} == {(1, 1, 4), (2, 1, 1), (3, 3, 1), (4, 3, 0)}
    assert {r.fact_id: r.origin_id for r in merged.facts.collect()} == {1: 1, 2: 1, 3: 1, 4: 3, 5: 1, 6: 1, 7: 55, 8: None}
    assert {r.origin for r in merged.origins.collect()} == {"Norte", "Sul"}
    assert all(r.kept_id == r.origin_id for r in stored_star.origin_merges(merged).collect())


def test_monthly_history_changes_only_with_a_refresh(spark, star, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    monthly = stored_star.refresh_monthly_history(wh, star)
    assert {(r.month, r.total_visitors) for r in monthly.collect()} == {(1, 15), (2, 8)}
    grown = stored_star.Star(star.facts.union(star.facts), star.dates, star.origins)
    assert {(r.month, r.total_visitors) for r in wh.read("analytics.monthly_visitors").collect()} == {(1, 15), (2, 8)}
    assert {r.total_visitors for r in stored_star.refresh_monthly_history(wh, grown).collect()} == {30, 16}


def test_update_of_the_landed_star_matches_reference_sql(spark, mid_dir):
    con = duckdb.connect()
    for t in ("staged_arrivals", "stored_arrivals", "stored_dates", "stored_origins"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{mid_dir}/{t}.parquet')")
    rows = stored_star.stored_star_update(spark, mid_dir).collect()
    assert sorted(tuple(r)[:3] for r in rows) == sorted((d, o, v) for d, o, v in con.execute(stored_star.STORED_STAR_UPDATE_SQL).fetchall())
    assert len({r.fact_id for r in rows}) == len(rows)


def test_history_is_read_by_header_name_and_kept_as_written(spark, tmp_path):
    file = tmp_path / "history.csv"
    file.write_text('note,visitors,country,date\nx,1.5," Sul, ""A""\nB ",2024-01-01\n,,norte ,2024-01-02\n,,norte ,2024-01-02\n')
    rows = forecasting.import_country_history(spark, str(file)).collect()
    second = (dt.date(2024, 1, 2), "norte ", None)
    assert sorted(map(tuple, rows)) == [(JAN, ' Sul, "A"\nB ', 1.5), second, second]
    with pytest.raises(Exception, match="does not exist"):
        forecasting.import_country_history(spark, str(tmp_path / "none.csv"))
    file.write_text("date,visitors\n")
    with pytest.raises(ValueError, match="country"):
        forecasting.import_country_history(spark, str(file))


def test_warehouse_forecast_stands_beside_the_history(spark, small_dir):
    rows = forecasting.warehouse_daily_forecast(spark, small_dir, periods=5).collect()
    history, future = [r for r in rows if r.yhat is None], [r for r in rows if r.yhat is not None]
    assert [r.date for r in future] == [history[-1].date + dt.timedelta(days=k + 1) for k in range(5)]
    assert all(r.visitors is None and r.yhat_lower <= r.yhat <= r.yhat_upper for r in future)
    facts = visitation_facts(read_table(spark, small_dir, "visit_raw"))
    assert sum(r.visitors for r in history) == facts.agg(F.sum("visitors")).first()[0]


def test_a_second_staging_load_adds_no_facts(spark, small_dir, scratch_dir):
    wh = Warehouse(spark, scratch_dir)
    staged = read_table(spark, small_dir, "staged_arrivals")
    assert load_staging_into_star(wh, staged, "Brasil", "b1", NOW).count() == wh.count("dw.fact_tourism") > 0
    assert load_staging_into_star(wh, staged, "Brasil", "b2", NOW).count() == 0
