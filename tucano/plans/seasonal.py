"""Monthly visitors with the usual seasonal swing taken out, so that months can be compared.

Classical additive decomposition: the trend is a centred twelve-month average,
and a calendar month's swing is how far it usually lies from the trend.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tucano.plans.visitation import VISITATION_TYPED_SQL, flagged_events, sum_facts
from tucano.sources.tables import read_table

# DuckDB statement stating what visits_seasonally_adjusted returns.
VISITS_SEASONALLY_ADJUSTED_SQL = VISITATION_TYPED_SQL + """
, span AS (SELECT date_trunc('month', min(event_date)) AS a, date_trunc('month', max(event_date)) AS b FROM facts),
months AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
m AS (
  SELECT r.region, month, (SELECT coalesce(sum(visitors), 0) FROM facts f WHERE f.region = r.region AND date_trunc('month', f.event_date) = month) AS v
  FROM (SELECT DISTINCT region FROM facts) r, months),
t AS (
  SELECT a.region, a.month, a.v,
         CASE WHEN count(*) = 13
              THEN sum(b.v * CASE WHEN abs(date_diff('month', a.month, b.month)) = 6 THEN 0.5 ELSE 1 END) / 12 END AS trend
  FROM m a JOIN m b ON a.region = b.region AND abs(date_diff('month', a.month, b.month)) <= 6 GROUP BY ALL),
s AS (SELECT region, month(month) AS moy, avg(v - trend) AS mean FROM t GROUP BY ALL)
SELECT t.region, t.month, CAST(v AS BIGINT) AS visitors, CAST(trend AS DOUBLE) AS trend,
       CASE WHEN (SELECT count(*) FROM months) >= 24
            THEN CAST(v - (s.mean - (SELECT avg(mean) FROM s x WHERE x.region = t.region)) AS DOUBLE) END AS adjusted
FROM t JOIN s ON s.region = t.region AND s.moy = month(t.month)
"""

#: Two years are needed to tell each calendar month's swing from the trend.
LEAST_MONTHS = 24


def every_month(monthly: DataFrame) -> DataFrame:
    """``region, month, visitors`` for each month between the first and last of any region, 0 where there is no row.

    A region's months are gathered in one map, which the calendar bounds.
    """
    everywhere = Window.partitionBy()
    regions = monthly.groupBy("region").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.coalesce("visitors", F.lit(0))))).alias("seen"),
        F.min("month").alias("first"), F.max("month").alias("last"),
    )
    regions = regions.withColumns({"first": F.min("first").over(everywhere), "last": F.max("last").over(everywhere)})
    months = regions.select("region", "seen", F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    return months.select("region", "month", F.coalesce(F.try_element_at("seen", "month"), F.lit(0)).cast("bigint").alias("visitors"))


def seasonally_adjusted(months: DataFrame) -> DataFrame:
    """``months`` (of ``every_month``) with ``trend`` and ``adjusted``.

    The trend is NULL in the first and last six months; with fewer than 24 months
    nothing is adjusted.  A region's twelve swings add up to 0.
    """
    region = Window.partitionBy("region")
    in_order = region.orderBy("month")
    ends = F.lag("visitors", 6).over(in_order) + F.lead("visitors", 6).over(in_order)
    trend = (F.sum("visitors").over(in_order.rowsBetween(-5, 5)) + ends / 2) / 12
    off = months.withColumn("trend", trend).withColumn("off", F.col("visitors") - F.col("trend"))
    same_month = Window.partitionBy("region", F.month("month"))
    usual = off.withColumns({"usual": F.avg("off").over(same_month), "years": F.count("off").over(same_month)})
    # Each calendar month weighs the same in the region's mean, however many years it has a trend in.
    swing = F.col("usual") - F.sum(F.col("off") / F.col("years")).over(region) / 12
    enough = F.count(F.lit(1)).over(region) >= LEAST_MONTHS
    return usual.select("region", "month", "visitors", "trend", F.when(enough, F.col("visitors") - swing).alias("adjusted"))


def visits_seasonally_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly visitors per region, their trend, and the visitors without the seasonal swing."""
    flagged = flagged_events(read_table(spark, tables_dir, "visit_raw"))
    return seasonally_adjusted(every_month(sum_facts(flagged, ["region", F.trunc("event_date", "month").alias("month")])))
