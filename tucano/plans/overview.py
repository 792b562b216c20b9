"""Monthly figures of all feeds side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.plans import arrivals, series, visitation
from tucano.sources.tables import read_table

# DuckDB statement stating what monthly_feed_overview returns.
MONTHLY_FEED_OVERVIEW_SQL = f"""
SELECT month, CAST(max(arrivals) AS BIGINT) AS arrivals, CAST(max(guests) AS BIGINT) AS guests, CAST(max(visits) AS BIGINT) AS visits
FROM (
  SELECT reference_date AS month, sum(visitors) AS arrivals, NULL AS guests, NULL AS visits
  FROM ({arrivals.ARRIVALS_MONTHLY_BY_ORIGIN_SQL}) GROUP BY 1
  UNION ALL
  SELECT reference_date, NULL, sum(visitors), NULL
  FROM ({series.ETL_SERIES_STAGING_SQL}) WHERE reject IS NULL GROUP BY 1
  UNION ALL
  SELECT CAST(date_trunc('month', date) AS DATE), NULL, NULL, sum(visitors)
  FROM ({visitation.VISITATION_DAILY_BY_REGION_SQL}) GROUP BY 1)
GROUP BY month
"""


def monthly_feed_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals, hotel guests and visits per month; NULL where a feed has nothing.

    Each feed is summed by month first, so only a few rows per feed meet.
    """
    month = F.col("reference_date").alias("month")
    total = F.sum("visitors").cast("bigint")
    lines = arrivals.parse_arrival_lines(spark, tables_dir).where("reason is null")
    latest = series.latest_snapshot(read_table(spark, tables_dir, "raw_log"))
    guests = series.entries(latest.where(series.validity(F.col("payload"))[0])).where("reject is null")
    events = visitation.flagged_events(read_table(spark, tables_dir, "visit_raw"))
    visits = visitation.sum_facts(events, [F.trunc("event_date", "month").alias("month")])
    feeds = lines.groupBy(month).agg(total.alias("arrivals"))
    feeds = feeds.unionByName(guests.groupBy(month).agg(total.alias("guests")), allowMissingColumns=True)
    feeds = feeds.unionByName(visits.select("month", F.col("visitors").alias("visits")), allowMissingColumns=True)
    return feeds.groupBy("month").agg(*[F.max(c).alias(c) for c in ("arrivals", "guests", "visits")])
