"""Estimate what recent months will come to once their late events have landed.

The chain-ladder method of claims reserving: how much months grew from one
landing month to the next, over all months old enough to tell, is what younger
months are expected to grow by.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tucano.plans.visitation import VISITATION_TYPED_SQL, flagged_events
from tucano.session import stored
from tucano.sources.tables import read_table

# DuckDB statement stating what visitation_nowcast returns for as_of December 2024.
VISITATION_NOWCAST_SQL = VISITATION_TYPED_SQL + """
, f AS (
  SELECT CAST(date_trunc('month', f.event_date) AS DATE) AS month, f.visitors,
         date_diff('month', f.event_date, DATE '2024-12-01') AS age,
         date_diff('month', CAST(r.extracted_at AS DATE), DATE '2024-12-01') AS landed
  FROM facts f JOIN visit_raw r ON r.id = f.raw_id),
k AS (SELECT month, age, visitors, greatest(age - landed, 0) AS lag FROM f WHERE age >= 0 AND landed >= 0),
steps AS (SELECT unnest(range(0, (SELECT max(age) FROM k))) AS j),
factors AS (
  SELECT j, coalesce(sum(visitors) FILTER (lag <= j + 1) / nullif(sum(visitors) FILTER (lag <= j), 0), 1) AS factor
  FROM steps LEFT JOIN k ON age >= j + 1 GROUP BY j)
SELECT month, CAST(coalesce(sum(visitors), 0) AS BIGINT) AS known,
       CAST(coalesce(sum(visitors), 0) * coalesce((SELECT product(factor) FROM factors WHERE j >= k.age), 1) AS DOUBLE) AS estimate,
       (SELECT CAST(coalesce(sum(visitors), 0) AS BIGINT) FROM f WHERE f.month = k.month) AS final
FROM k GROUP BY month, age
"""


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def completed_months(facts: DataFrame, as_of: _dt.date) -> DataFrame:
    """``month, known, estimate, final`` per event month with a fact known by the end of the month ``as_of``.

    ``facts`` holds ``event_date, extracted_at, visitors``; rows without a date don't count.
    They are added up per event month and landing month at once, and that small table is
    stored.  All later steps read it, so their filters never reach the facts.
    """
    now = as_of.year * 12 + as_of.month - 1
    age, landed = F.lit(now) - _month_number(F.col("event_date")), F.lit(now) - _month_number(F.col("extracted_at"))
    known = (F.col("age") >= 0) & (F.col("landed") >= 0)
    cells = facts.groupBy(age.alias("age"), landed.alias("landed")).agg(F.coalesce(F.sum("visitors"), F.lit(0)).alias("visitors"))
    cells = stored(cells, "landing-months").where("age is not null")
    cells = cells.select("age", F.greatest(F.col("age") - F.col("landed"), F.lit(0)).alias("lag"), "visitors", known.alias("known"))
    months = cells.groupBy("age").agg(
        F.coalesce(F.sum(F.when(F.col("known"), F.col("visitors"))), F.lit(0)).alias("known"), F.sum("visitors").alias("final"), F.bool_or("known").alias("seen")
    ).where("seen")

    by_lag = Window.partitionBy("age").orderBy("lag")
    landed_at = cells.where("known").groupBy("age", "lag").agg(F.sum("visitors").alias("visitors"))
    steps = months.select("age", F.explode(F.sequence(F.lit(0), "age")).alias("lag")).join(landed_at, ["age", "lag"], "left")
    so_far = steps.select("age", "lag", F.sum(F.coalesce("visitors", F.lit(0))).over(by_lag).alias("so_far"))
    grown = so_far.withColumn("next", F.lead("so_far").over(by_lag)).where("next is not null")
    factors = grown.groupBy("lag").agg(F.coalesce(F.try_divide(F.sum("next"), F.sum("so_far")), F.lit(1.0)).alias("factor"))
    # One row per month of age: what a month of that age still grows by.
    growth = factors.select(F.col("lag").alias("age"), F.product("factor").over(Window.orderBy(F.desc("lag"))).alias("growth"))
    month = F.lit(now) - F.col("age")
    return months.join(growth, "age", "left").select(
        F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        "known", (F.col("known") * F.coalesce("growth", F.lit(1.0))).alias("estimate"), "final",
    )


def visitation_nowcast(spark: SparkSession, tables_dir: str, as_of: _dt.date = _dt.date(2024, 12, 1)) -> DataFrame:
    """Visitors per event month as known by ``as_of``, what they should come to, and what they came to."""
    events = flagged_events(read_table(spark, tables_dir, "visit_raw"), carry=("extracted_at",))
    seen = F.when(F.col("_fact"), F.col("event_date")).alias("event_date")
    return completed_months(events.select(seen, "extracted_at", "visitors"), as_of)
