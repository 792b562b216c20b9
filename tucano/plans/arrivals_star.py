"""Star A: arrivals per date and origin.

Staging rows ``(reference_date, visitors, origin)`` are collapsed to distinct
triples (the star loader reads each distinct triple once), the date and origin
dimensions gain unseen members, and one fact is kept per distinct triple.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.functions.dates import date_key
from tucano.operators.dimensions import attach_keys, bounded_broadcast, merge_members
from tucano.operators.keys import assign_dense_ids, current_max, null_safe_condition, unique_row_ids
from tucano.plans.warehouse import Warehouse
from tucano.session import new_run_folder, run_timestamp, time_literal
from tucano.sources.tables import read_table

# DuckDB statement stating what staging_distinct returns.
STAGING_DISTINCT_SQL = """
SELECT reference_date, visitors, origin, count(*) AS copies
FROM staged_arrivals GROUP BY reference_date, visitors, origin
"""

# DuckDB statement stating what date_dimension returns.
DATE_DIMENSION_SQL = """
SELECT DISTINCT reference_date AS date_value,
       CAST(year(reference_date) * 10000 + month(reference_date) * 100 + day(reference_date) AS INT) AS date_id,
       CAST(year(reference_date) AS INT) AS year, CAST(month(reference_date) AS INT) AS month,
       CAST(day(reference_date) AS INT) AS day
FROM staged_arrivals
"""

# DuckDB statement stating what monthly_view_refresh stores.
MONTHLY_VIEW_REFRESH_SQL = """
WITH facts AS (SELECT DISTINCT reference_date, visitors, origin FROM staged_arrivals)
SELECT CAST(year(reference_date) AS INT) AS year, CAST(month(reference_date) AS INT) AS month,
       CAST(sum(coalesce(visitors, 0)) AS BIGINT) AS total_visitors
FROM facts GROUP BY 1, 2
"""

# DuckDB statement stating what etl_staging_to_star returns for origin 'Brasil'.
ETL_STAGING_TO_STAR_SQL = """
SELECT DISTINCT reference_date, origin, visitors,
       CAST(year(reference_date) * 10000 + month(reference_date) * 100 + day(reference_date) AS INTEGER) AS date_id
FROM staged_arrivals WHERE origin = 'Brasil'
"""

TRIPLE = ["reference_date", "visitors", "origin"]


# -- pure building blocks ---------------------------------------------------
def distinct_triples(staged: DataFrame) -> DataFrame:
    """Distinct (reference_date, visitors, origin) with how many rows repeat it.

    Grouping treats NULL visitors as one value, matching SELECT DISTINCT.
    """
    return staged.groupBy(*TRIPLE).agg(F.count(F.lit(1)).alias("copies"))


def date_members(dates: DataFrame, date_col: str = "reference_date") -> DataFrame:
    """Arrivals date dimension rows for the distinct dates of ``dates``."""
    d = F.col("date_value")
    return (
        dates.select(F.col(date_col).alias("date_value"))
        .where(d.isNotNull())
        .distinct()
        .select(
            "date_value",
            date_key(d).alias("date_id"),
            F.year(d).alias("year"),
            F.month(d).alias("month"),
            F.dayofmonth(d).alias("day"),
        )
    )


def star_facts(staged: DataFrame) -> DataFrame:
    """Facts of a star built from staging: distinct triples, NULL count as 0.

    Catalog placeholders stage a NULL count; the star stores 0 for them.
    """
    return (
        staged.select(*TRIPLE)
        .distinct()
        .select(
            F.col("reference_date").alias("date_value"),
            "origin",
            F.coalesce(F.col("visitors"), F.lit(0)).cast("bigint").alias("visitors"),
        )
    )


def star_dates(staged: DataFrame) -> DataFrame:
    """Dates of the star: every distinct staged reference_date."""
    return staged.select(F.col("reference_date").alias("date_value")).distinct()


def monthly_totals(facts: DataFrame) -> DataFrame:
    """(year, month, total_visitors) over star facts with a ``date_value``."""
    return facts.groupBy(
        F.year("date_value").alias("year"), F.month("date_value").alias("month")
    ).agg(F.sum("visitors").cast("bigint").alias("total_visitors"))


# -- queries over the landed staging table -----------------------------------
def staging_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct staging triples as the star loader reads them, with copy counts."""
    return distinct_triples(read_table(spark, tables_dir, "staged_arrivals"))


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals date dimension loaded into a fresh warehouse from all staged dates."""
    wh = Warehouse(spark, new_run_folder(spark, "date-dimension"))
    staged = read_table(spark, tables_dir, "staged_arrivals")
    insert_dates(wh, staged)
    return wh.read("dw.dim_date").select("date_value", "date_id", "year", "month", "day")


def origin_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dense surrogate id per distinct (exact) staged origin text."""
    staged = read_table(spark, tables_dir, "staged_arrivals")
    members = staged.select("origin").where(F.col("origin").isNotNull()).distinct()
    return assign_dense_ids(members, ["origin"], "origin_id").select("origin", "origin_id")


def origin_dimension_merge(
    spark: SparkSession, tables_dir: str, cutoff: _dt.datetime = _dt.datetime(2024, 7, 1)
) -> DataFrame:
    """Upsert all staged origins into a dimension built from rows before ``cutoff``.

    The merge runs twice; the second run must add nothing, and ids of members
    present before the merge never change.
    """
    wh = Warehouse(spark, new_run_folder(spark, "origin-merge"))
    staged = read_table(spark, tables_dir, "staged_arrivals")
    insert_origins(wh, staged.where(F.col("created_at") < time_literal(cutoff)))
    before = wh.read("dw.dim_origin").select("origin", F.col("origin_id").alias("old_id"))
    before_max = current_max(wh.read("dw.dim_origin"), "origin_id")
    insert_origins(wh, staged)
    if insert_origins(wh, staged) != 0:
        raise AssertionError("a repeated merge added origins")
    merged = wh.read("dw.dim_origin").join(before, "origin", "left")
    if merged.where(F.col("old_id").isNotNull() & (F.col("old_id") != F.col("origin_id"))).limit(1).count():
        raise AssertionError("an existing origin changed id")
    if merged.where(F.col("old_id").isNull() & (F.col("origin_id") <= F.lit(before_max))).limit(1).count():
        raise AssertionError("a new origin reused an old id")
    out = merged.select("origin", "origin_id", F.col("old_id").isNull().alias("is_new"))
    return out


# -- warehouse steps -------------------------------------------------------------
def insert_dates(wh: Warehouse, rows: DataFrame, date_col: str = "reference_date") -> int:
    """Add dates not yet in dw.dim_date; returns how many were added."""
    existing = wh.read("dw.dim_date")
    fresh = date_members(rows, date_col).join(existing.select("date_value"), "date_value", "left_anti")
    return wh.append("dw.dim_date", fresh)


def insert_origins(wh: Warehouse, rows: DataFrame) -> int:
    """Add origins not yet in dw.dim_origin (exact text); returns how many."""
    existing = wh.read("dw.dim_origin")
    fresh = merge_members(rows.where(F.col("origin").isNotNull()), existing, ["origin"], "origin_id")
    return wh.append("dw.dim_origin", fresh)


def keyed_facts(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Swap natural keys for surrogate keys (dimensions must already hold them)."""
    dates = wh.read("dw.dim_date").select(F.col("date_value").alias("reference_date"), "date_id")
    origins = wh.read("dw.dim_origin")
    return attach_keys(attach_keys(rows, dates, ["reference_date"]), origins, ["origin"])


def fact_months(facts: DataFrame) -> DataFrame:
    """(year, month, total_visitors) of the star's facts; a date's id holds its year and month."""
    month = F.expr("date_id div 100 % 100").cast("int")
    return facts.groupBy("year", month.alias("month")).agg(F.sum("visitors").cast("bigint").alias("total_visitors"))


def refresh_monthly(wh: Warehouse) -> None:
    """Replace analytics.monthly_visitors with totals over the whole star."""
    wh.overwrite("analytics.monthly_visitors", fact_months(wh.read("dw.fact_tourism")))


def update_months(wh: Warehouse, added: DataFrame) -> None:
    """Renew the stored totals of the months that facts were added to; other months stay as stored.

    ``added`` holds the ``date_id`` of the new facts.  Only the years they fall in
    are read.  Doing it again, or after later loads, gives the same totals.
    """
    months = [r.month for r in added.select(F.expr("date_id div 100").cast("int").alias("month")).distinct().collect()]
    if months:
        touched = F.col("year").isin(sorted({m // 100 for m in months})) & F.expr("date_id div 100").cast("int").isin(months)
        wh.replace_parts("analytics.monthly_visitors", fact_months(wh.read("dw.fact_tourism").where(touched)))


def held_facts(wh: Warehouse, keyed: DataFrame) -> DataFrame:
    """The star's (date_id, origin_id, visitors) among those of ``keyed``.

    Only the years of ``keyed`` are read, and the new rows go to the stored facts,
    which stay where they are unless a load is too large to broadcast.
    """
    triple = ["date_id", "origin_id", "visitors"]
    years = [r.year for r in keyed.select(F.expr("date_id div 10000").cast("int").alias("year")).distinct().collect()]
    stored, new = wh.read("dw.fact_tourism").where(F.col("year").isin(years)).select(*triple), bounded_broadcast(keyed.select(*triple))
    return stored.join(new, null_safe_condition(stored, new, triple), "left_semi")


def load_staging_into_star(
    wh: Warehouse,
    staged: DataFrame,
    origin: str | None,
    batch_id: str,
    run_ts: _dt.datetime,
) -> DataFrame:
    """Load one origin's (or every origin's) distinct staging triples into star A.

    Dimensions are written first; facts already present with the same
    (date_id, origin_id, visitors) are not added again.  Returns the new facts
    with their natural keys.
    """
    rows = staged if origin is None else staged.where(F.col("origin") == F.lit(origin))
    triples = rows.select(*TRIPLE).distinct()
    insert_dates(wh, triples)
    insert_origins(wh, triples)
    keyed = keyed_facts(wh, triples)
    keyed, _ = wh.materialize(keyed, "star-a-keyed")
    existing = held_facts(wh, keyed).distinct()
    cond = (
        (keyed["date_id"] == existing["date_id"])
        & (keyed["origin_id"] == existing["origin_id"])
        & keyed["visitors"].eqNullSafe(existing["visitors"])
    )
    new, work = wh.materialize(keyed.join(existing, cond, "left_anti"), "star-a-facts")
    start = current_max(wh.read("dw.fact_tourism"), "fact_id")
    facts = (
        unique_row_ids(new, "fact_id", start)
        .withColumn("created_at", time_literal(run_ts))
        .withColumn("load", F.lit("staging"))
        .withColumn("batch_id", F.lit(batch_id))
    )
    wh.append("dw.fact_tourism", facts)
    # All months of the load, so that a load taken up again renews what a stopped one left.
    update_months(wh, keyed)
    return new.select("reference_date", "origin", "visitors", "date_id")


def etl_staging_to_star(spark: SparkSession, tables_dir: str, origin: str = "Brasil") -> DataFrame:
    """Load one origin's distinct staging rows into a fresh arrivals star; return its facts."""
    wh = Warehouse(spark, new_run_folder(spark, "staging-to-star"))
    staged = read_table(spark, tables_dir, "staged_arrivals")
    load_staging_into_star(wh, staged, origin, "b1", run_timestamp())
    dates = wh.read("dw.dim_date").select(F.col("date_id"), F.col("date_value").alias("reference_date"))
    origins = wh.read("dw.dim_origin")
    return (
        wh.read("dw.fact_tourism").join(bounded_broadcast(dates), "date_id")
        .join(bounded_broadcast(origins), "origin_id")
        .select("reference_date", "origin", "visitors", "date_id")
    )


def monthly_view_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole staging table into star A and replace the monthly table.

    Catalog placeholders stage NULL counts; the star stores them as 0.
    Readers see the stored table newest month first.
    """
    wh = Warehouse(spark, new_run_folder(spark, "monthly-refresh"))
    staged = read_table(spark, tables_dir, "staged_arrivals").withColumn(
        "visitors", F.coalesce(F.col("visitors"), F.lit(0))
    )
    load_staging_into_star(wh, staged, None, "b1", run_timestamp())
    return wh.read("analytics.monthly_visitors").select("year", "month", "total_visitors").orderBy(F.desc("year"), F.desc("month"))
