"""The whole warehouse load, in dependency order, as one entry point.

Order: validate inputs, set up tables, land the series feed, run the catalog
and arrival feeds, stage the landed arrival rows and the existing staging
table, stage the newest series snapshot (after landing, so the newest wins),
load star A for every staged origin, refresh the monthly table, then load
star B.  Every step only adds what is missing or replaces its own batch, so
running the load again with the same batch id changes no table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.operators.keys import current_max, unique_row_ids
from tucano.plans.arrivals import load_arrivals, type_arrivals
from tucano.plans.arrivals_star import load_staging_into_star, refresh_monthly
from tucano.plans.catalog import load_catalog
from tucano.plans.series import land_series, stage_latest
from tucano.plans.visitation import load_visitation
from tucano.plans.warehouse import Warehouse
from tucano.session import new_run_folder, run_timestamp, time_literal
from tucano.sources.tables import TABLE_SCHEMAS, read_table

INPUTS = ["visit_raw", "raw_log", "feed_responses", "arrival_lines", "staged_arrivals"]
CATALOG_RUN_DATE = _dt.date(2025, 6, 30)


def validate_inputs(spark: SparkSession, tables_dir: str, names: list[str] = INPUTS) -> None:
    """Fail before any write when an input table or one of its columns is missing."""
    for name in names:
        present = set(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet").columns)
        needed = {part.strip().split(" ", 1)[0] for part in TABLE_SCHEMAS[name].split(",")}
        missing = needed - present
        if missing:
            raise ValueError(f"input table {name} lacks columns {sorted(missing)}")


def _stage(wh: Warehouse, rows: DataFrame, feed: str, batch_id: str, run_ts: _dt.datetime) -> None:
    start = current_max(wh.read("staging.cleaned_tourism"), "id")
    wh.replace_batch(
        "staging.cleaned_tourism",
        {"feed": feed, "batch_id": batch_id},
        unique_row_ids(rows, "id", start).select(
            "id", "reference_date", "visitors", "origin", time_literal(run_ts).alias("created_at"),
            F.lit(feed).alias("feed"), F.lit(batch_id).alias("batch_id"),
        ),
    )


def load_all(
    spark: SparkSession,
    tables_dir: str,
    wh: Warehouse,
    batch_id: str,
    run_ts: _dt.datetime,
    catalog_run_date: _dt.date = CATALOG_RUN_DATE,
    series_origin: str = "Brasil",
) -> DataFrame:
    """Run every load into ``wh``; returns the row count of each table."""
    validate_inputs(spark, tables_dir)
    wh.setup()
    log = read_table(spark, tables_dir, "raw_log").withColumns({"url": F.lit(None).cast("string"), "feed": F.lit("LOG"), "batch_id": F.lit(batch_id)})
    wh.replace_batch("raw.tourism_data", {"feed": "LOG", "batch_id": batch_id}, log)
    responses = read_table(spark, tables_dir, "feed_responses")
    land_series(wh, responses, batch_id, run_ts)
    load_catalog(wh, responses, catalog_run_date, batch_id, run_ts)
    load_arrivals(wh, responses, batch_id, run_ts)
    lines = type_arrivals(read_table(spark, tables_dir, "arrival_lines")).where(F.col("reason").isNull())
    _stage(wh, lines, "EMBRATUR", f"{batch_id}-lines", run_ts)
    landed = read_table(spark, tables_dir, "staged_arrivals")
    _stage(wh, landed, "LANDED", batch_id, run_ts)
    stage_latest(wh, wh.read("raw.tourism_data"), series_origin, batch_id, run_ts)
    load_staging_into_star(wh, wh.read("staging.cleaned_tourism"), None, batch_id, run_ts)
    refresh_monthly(wh)
    load_visitation(wh, read_table(spark, tables_dir, "visit_raw"), run_ts)
    return wh.sizes()


def full_warehouse_load(spark: SparkSession, tables_dir: str, batch_id: str = "b1") -> DataFrame:
    """Run the full load into a fresh warehouse and report every table's size."""
    wh = Warehouse(spark, new_run_folder(spark, "full-load"))
    return load_all(spark, tables_dir, wh, batch_id, run_timestamp())
