"""Answer from, add to and clean an arrivals star that earlier loads left behind.

The star is three tables: facts ``(fact_id, date_id, origin_id, visitors,
created_at)`` and the dates and origins that their ids name.  Nothing is rebuilt
from staging.  Stored files are never rewritten in place: what a load adds is
written beside them, and a clean-up writes the new version of the tables that
it changes.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tucano.functions.dates import date_key
from tucano.operators.dimensions import bounded_broadcast, merge_members
from tucano.operators.keys import current_max, unique_row_ids
from tucano.plans.arrivals_star import monthly_totals, update_months
from tucano.plans.kpis import trailing_daily
from tucano.plans.warehouse import Warehouse
from tucano.session import new_run_folder, run_timestamp, time_literal
from tucano.sources.tables import read_table

# DuckDB statement stating what stored_star_kpi returns for months = 12.
STORED_STAR_KPI_SQL = """
SELECT date_value AS date, CAST(sum(visitors) AS BIGINT) AS visitors
FROM stored_arrivals JOIN stored_dates USING (date_id)
WHERE date_value >= (SELECT CAST(max(date_value) - INTERVAL 12 MONTH AS DATE) FROM stored_dates)
GROUP BY 1 ORDER BY 1
"""

# DuckDB statement stating what stored_monthly_history returns.
STORED_MONTHLY_HISTORY_SQL = """
SELECT CAST(date_trunc('month', date_value) AS DATE) AS date, CAST(sum(visitors) AS BIGINT) AS visitors
FROM stored_arrivals JOIN stored_dates USING (date_id) GROUP BY 1 ORDER BY 1
"""

# DuckDB statement stating which facts stored_star_update adds, without their ids.
STORED_STAR_UPDATE_SQL = """
SELECT reference_date, origin, coalesce(visitors, 0) AS visitors FROM staged_arrivals
EXCEPT
SELECT date_value, origin, coalesce(visitors, 0)
FROM stored_arrivals JOIN stored_dates USING (date_id) JOIN stored_origins USING (origin_id)
"""

# DuckDB statement stating what stored_origin_merge returns.
STORED_ORIGIN_MERGE_SQL = """
WITH counted AS (
  SELECT o.origin_id, o.origin, count(f.fact_id) AS facts
  FROM stored_origins o LEFT JOIN stored_arrivals f USING (origin_id) GROUP BY 1, 2)
SELECT origin_id, origin,
       first_value(origin_id) OVER (PARTITION BY lower(trim(origin, ' ')) ORDER BY facts DESC, origin_id) AS kept_id, facts
FROM counted
"""

# DuckDB statement stating what monthly_totals_upkeep returns.
MONTHLY_TOTALS_UPKEEP_SQL = """
SELECT year(date_value)::INT AS year, month(date_value)::INT AS month, sum(visitors)::BIGINT AS total_visitors,
       max(CASE WHEN created_at < TIMESTAMP '2025-01-01' THEN 1 WHEN date_value >= DATE '2024-01-01' THEN 2 ELSE 3 END)::INT AS last_load
FROM stored_arrivals JOIN stored_dates USING (date_id) GROUP BY 1, 2
"""


@dataclass(frozen=True)
class Star:
    """A loaded star's tables."""

    facts: DataFrame
    dates: DataFrame
    origins: DataFrame


def stored_star(spark: SparkSession, tables_dir: str) -> Star:
    return Star(*[read_table(spark, tables_dir, f"stored_{t}") for t in ("arrivals", "dates", "origins")])


def dated_facts(star: Star) -> DataFrame:
    """``date_value, visitors`` of each fact whose date the star knows."""
    dates = star.dates.select("date_id", "date_value")
    return star.facts.select("date_id", "visitors").join(bounded_broadcast(dates), "date_id").drop("date_id")


def refresh_monthly_history(wh: Warehouse, star: Star) -> DataFrame:
    """Replace the warehouse's monthly table by the star's totals; returns it read back."""
    wh.overwrite("analytics.monthly_visitors", monthly_totals(dated_facts(star)))
    return wh.read("analytics.monthly_visitors")


def add_staged(wh: Warehouse, star: Star, staged: DataFrame, run_ts: _dt.datetime) -> tuple[Star, DataFrame]:
    """Add the distinct staged triples that the star lacks; returns the grown star and the new facts.

    Missing counts are 0 on both sides.  A date or origin held under several ids
    gets its new facts under the smallest.  New dates and origins are written
    before the facts, so a load that stops half-way leaves no fact without them.
    """
    count = F.coalesce("visitors", F.lit(0)).alias("visitors")
    triples = staged.select("reference_date", "origin", count).distinct()
    # Each stored combination once: facts that were loaded often don't weigh on the joins.
    held = star.facts.select("date_id", "origin_id", count).distinct()
    held = held.join(bounded_broadcast(star.dates.select("date_id", F.col("date_value").alias("reference_date"))), "date_id")
    held = held.join(bounded_broadcast(star.origins.select("origin_id", "origin")), "origin_id")
    new, _ = wh.materialize(triples.join(held, ["reference_date", "origin", "visitors"], "left_anti"), "new-triples")

    day = F.col("date_value")
    dates = merge_members(new.select(F.col("reference_date").alias("date_value")), star.dates, ["date_value"], "date_id")
    dates = dates.select("date_id", "date_value", F.year(day).alias("year"), F.month(day).alias("month"), F.day(day).alias("day"))
    dates = star.dates.unionByName(wh.materialize(dates, "new-dates")[0])
    origins, _ = wh.materialize(merge_members(new, star.origins, ["origin"], "origin_id"), "new-origins")
    origins = star.origins.unionByName(origins)

    date_ids = dates.groupBy(F.col("date_value").alias("reference_date")).agg(F.min("date_id").alias("date_id"))
    origin_ids = origins.groupBy("origin").agg(F.min("origin_id").alias("origin_id"))
    keyed = new.join(bounded_broadcast(date_ids), "reference_date").join(bounded_broadcast(origin_ids), "origin")
    keyed = unique_row_ids(keyed, "fact_id", current_max(star.facts, "fact_id"))
    added, _ = wh.materialize(keyed.withColumn("created_at", time_literal(run_ts)), "new-facts")
    return Star(star.facts.unionByName(added.select(*star.facts.columns)), dates, origins), added


def origin_merges(star: Star) -> DataFrame:
    """Each origin with its ``facts`` and ``kept_id``, the id that its spelling variants merge into.

    Spellings that differ in case or outer blanks are one origin; the variant
    with most facts stays, the smallest id among equals.
    """
    facts = star.facts.groupBy("origin_id").agg(F.count(F.lit(1)).alias("facts"))
    counted = star.origins.join(facts, "origin_id", "left").withColumn("facts", F.coalesce("facts", F.lit(0)))
    variants = Window.partitionBy(F.lower(F.trim("origin"))).orderBy(F.desc("facts"), "origin_id")
    return counted.select("origin_id", "origin", F.first("origin_id").over(variants).alias("kept_id"), "facts")


def merge_origins(wh: Warehouse, star: Star) -> tuple[Star, DataFrame]:
    """Merge spelling variants of origins and repoint their facts; returns the new star and the merges.

    Facts without an origin, or with one that the star does not know, stay as they are.
    """
    merges, _ = wh.materialize(origin_merges(star), "origin-merges")
    moved = merges.where("origin_id <> kept_id").select("origin_id", "kept_id")
    facts = star.facts.join(bounded_broadcast(moved), "origin_id", "left").withColumn("origin_id", F.coalesce("kept_id", "origin_id"))
    facts, _ = wh.materialize(facts.select(*star.facts.columns), "merged-facts")
    origins, _ = wh.materialize(star.origins.join(moved, "origin_id", "left_anti").select(*star.origins.columns), "merged-origins")
    return Star(facts, star.dates, origins), merges


def load_in_turn(wh: Warehouse, star: Star, loads: list[Column]) -> DataFrame:
    """Load the star's facts part by part, keeping the monthly totals current after each.

    ``loads`` picks the facts of each load, also by their ``date_value``.  Facts of
    unknown dates don't count.  Returns ``year, month, total_visitors`` as stored and
    ``last_load``, the number of the last load with a fact for the month.
    """
    dates = star.dates.select("date_id", "date_value")
    dated = star.facts.join(bounded_broadcast(dates), "date_id").withColumn("date_id", date_key(F.col("date_value")))
    for n, chosen in enumerate(loads, 1):
        batch = {"load": "stored", "batch_id": str(n)}
        wh.replace_batch("dw.fact_tourism", batch, dated.where(chosen).withColumns({k: F.lit(v) for k, v in batch.items()}))
        update_months(wh, wh.read("dw.fact_tourism").where((F.col("load") == "stored") & (F.col("batch_id") == str(n))))
    month = F.expr("date_id div 100 % 100").cast("int").alias("month")
    last = wh.read("dw.fact_tourism").groupBy("year", month).agg(F.max(F.col("batch_id").cast("int")).alias("last_load"))
    return wh.read("analytics.monthly_visitors").join(last, ["year", "month"]).select("year", "month", "total_visitors", "last_load")


# -- queries ------------------------------------------------------------------
def stored_star_kpi(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Visitors per date over the trailing ``months`` of the loaded star."""
    star = stored_star(spark, tables_dir)
    return trailing_daily(dated_facts(star), star.dates, months).orderBy("date")


def stored_monthly_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded star's whole monthly history, answered from the refreshed monthly table."""
    wh = Warehouse(spark, new_run_folder(spark, "monthly-history"))
    monthly = refresh_monthly_history(wh, stored_star(spark, tables_dir))
    return monthly.select(F.make_date("year", "month", F.lit(1)).alias("date"), F.col("total_visitors").alias("visitors")).orderBy("date")


def monthly_totals_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly totals kept current over three loads: facts up to 2024, later ones of recent months, then the rest."""
    wh = Warehouse(spark, new_run_folder(spark, "monthly-upkeep"))
    early, recent = F.col("created_at") < time_literal("2025-01-01 00:00:00"), F.col("date_value") >= F.lit("2024-01-01").cast("date")
    return load_in_turn(wh, stored_star(spark, tables_dir), [early, ~early & recent, ~early & ~recent])


def stored_star_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts that all staged rows add to the loaded star, with the ids they got."""
    wh = Warehouse(spark, new_run_folder(spark, "star-update"))
    grown, added = add_staged(wh, stored_star(spark, tables_dir), read_table(spark, tables_dir, "staged_arrivals"), run_timestamp())
    refresh_monthly_history(wh, grown)
    return added.select("reference_date", "origin", "visitors", "fact_id", "date_id", "origin_id")


def stored_origin_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which origin each stored origin merges into, after the merge has been written."""
    wh = Warehouse(spark, new_run_folder(spark, "origin-merge"))
    return merge_origins(wh, stored_star(spark, tables_dir))[1]
