"""KPI queries over star A: trailing-months daily series and monthly history.

The anchor is the latest date of the date dimension (not of the facts, and not
today); the window starts ``months`` calendar months earlier, inclusive, with
month-end clamping.  The anchor is a scalar subquery, so the date bound is a
single lazy plan that Spark pushes into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.functions.dates import check_months, minus_months
from tucano.operators.dimensions import bounded_broadcast
from tucano.plans.arrivals_star import monthly_totals, star_dates, star_facts
from tucano.plans.warehouse import Warehouse
from tucano.session import new_run_folder, run_timestamp
from tucano.sources.tables import read_table

# DuckDB statement stating what kpi_anchor returns for months = 12.
KPI_ANCHOR_SQL = """
SELECT max(reference_date) AS max_date,
       CAST(max(reference_date) - INTERVAL 12 MONTH AS DATE) AS start_date
FROM staged_arrivals
"""

# DuckDB statement stating what kpi_timeseries returns for months = 12.
KPI_TIMESERIES_SQL = """
WITH facts AS (
  SELECT DISTINCT reference_date, visitors, origin FROM staged_arrivals),
anchor AS (
  SELECT CAST(max(reference_date) - INTERVAL 12 MONTH AS DATE) AS start_date FROM staged_arrivals)
SELECT reference_date AS date, CAST(sum(coalesce(visitors, 0)) AS BIGINT) AS visitors
FROM facts, anchor
WHERE reference_date >= anchor.start_date
GROUP BY 1 ORDER BY 1
"""

# DuckDB statement stating what kpi_monthly returns.
KPI_MONTHLY_SQL = """
WITH facts AS (SELECT DISTINCT reference_date, visitors, origin FROM staged_arrivals)
SELECT CAST(date_trunc('month', reference_date) AS DATE) AS date,
       CAST(sum(coalesce(visitors, 0)) AS BIGINT) AS visitors
FROM facts GROUP BY 1 ORDER BY 1
"""

# DuckDB statement stating what kpi_timeseries_by_origin returns for months = 12.
KPI_TIMESERIES_BY_ORIGIN_SQL = """
WITH facts AS (
  SELECT DISTINCT reference_date, visitors, origin FROM staged_arrivals),
anchor AS (
  SELECT CAST(max(reference_date) - INTERVAL 12 MONTH AS DATE) AS start_date FROM staged_arrivals)
SELECT reference_date AS date, origin, CAST(sum(coalesce(visitors, 0)) AS BIGINT) AS visitors
FROM facts, anchor
WHERE reference_date >= anchor.start_date
GROUP BY 1, 2
"""


# DuckDB statement stating what kpi_timeseries_json returns for months = 12.
KPI_TIMESERIES_JSON_SQL = (
    "SELECT coalesce(CAST(to_json(list({'date': strftime(date, '%Y-%m-%d'), 'visitors': visitors} ORDER BY date)) "
    "AS VARCHAR), '[]') AS document, count(*) AS records FROM ("
    + KPI_TIMESERIES_SQL
    + ")"
)


# DuckDB statement stating what monthly_daily_consistency returns.
MONTHLY_DAILY_CONSISTENCY_SQL = """
WITH facts AS (SELECT DISTINCT reference_date, visitors, origin FROM staged_arrivals),
monthly AS (
  SELECT CAST(year(reference_date) AS INT) AS year, CAST(month(reference_date) AS INT) AS month,
         CAST(sum(coalesce(visitors, 0)) AS BIGINT) AS monthly
  FROM facts GROUP BY 1, 2),
anchor AS (SELECT CAST(max(reference_date) - INTERVAL 60 MONTH AS DATE) AS start_date FROM staged_arrivals),
daily AS (
  SELECT CAST(year(reference_date) AS INT) AS year, CAST(month(reference_date) AS INT) AS month,
         CAST(sum(coalesce(visitors, 0)) AS BIGINT) AS daily
  FROM facts, anchor WHERE reference_date >= anchor.start_date GROUP BY 1, 2)
SELECT year, month, monthly.monthly, daily.daily, monthly.monthly IS NOT DISTINCT FROM daily.daily AS equal
FROM daily LEFT JOIN monthly USING (year, month)
ORDER BY year, month
"""


def window_start(dates: DataFrame, months: int, date_col: str = "date_value"):
    """Scalar-subquery Column: latest date minus ``months`` months (clamped)."""
    return dates.agg(minus_months(F.max(date_col), months).alias("start_date")).scalar()


def anchor_frame(dates: DataFrame, months: int, date_col: str = "date_value") -> DataFrame:
    """One row: the latest dimension date and the trailing window start."""
    check_months(months)
    latest = F.max(date_col)
    return dates.agg(latest.alias("max_date"), minus_months(latest, months).alias("start_date"))


def trailing_daily(facts: DataFrame, dates: DataFrame, months: int, by: list[str] | None = None) -> DataFrame:
    """Visitors per date (and optional extra keys) on or after the window start."""
    check_months(months)
    keys = [F.col("date_value").alias("date")] + [F.col(k) for k in (by or [])]
    return (
        facts.where(F.col("date_value") >= window_start(dates, months))
        .groupBy(*keys)
        .agg(F.sum("visitors").cast("bigint").alias("visitors"))
    )


def loaded_daily(wh: Warehouse, months: int) -> DataFrame:
    """Visitors per date over the trailing ``months`` of a loaded warehouse; only the years of the window are read."""
    check_months(months)
    dates = wh.read("dw.dim_date")
    # The start is known before the facts are planned, so that old years' folders are never listed for reading.
    start = anchor_frame(dates, months).first()["start_date"]
    window = dates.where(F.col("date_value") >= F.lit(start)).select("date_id", "date_value")
    facts = wh.read("dw.fact_tourism").where(F.col("year") >= F.year(F.lit(start))).select("date_id", "visitors")
    return facts.join(bounded_broadcast(window), "date_id").groupBy(F.col("date_value").alias("date")).agg(F.sum("visitors").cast("bigint").alias("visitors"))


def kpi_anchor(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Latest date of the arrivals star and the start of the trailing window."""
    staged = read_table(spark, tables_dir, "staged_arrivals")
    return anchor_frame(star_dates(staged), months)


def kpi_timeseries(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Visitors per date over the trailing ``months`` of the arrivals star."""
    staged = read_table(spark, tables_dir, "staged_arrivals")
    return trailing_daily(star_facts(staged), star_dates(staged), months).orderBy("date")


def kpi_timeseries_by_origin(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Trailing-months visitors per date and origin (one anchor for all origins)."""
    staged = read_table(spark, tables_dir, "staged_arrivals")
    daily = trailing_daily(star_facts(staged), star_dates(staged), months, by=["origin"])
    return daily.select("date", "origin", "visitors").orderBy("date", "origin")


def kpi_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole monthly history as (first day of month, visitors), oldest first."""
    staged = read_table(spark, tables_dir, "staged_arrivals")
    return (
        monthly_totals(star_facts(staged))
        .select(F.make_date("year", "month", F.lit(1)).alias("date"), F.col("total_visitors").alias("visitors"))
        .orderBy("date")
    )


def kpi_timeseries_json(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """The trailing-months KPI as the API's JSON record list (one row).

    The series is bounded by the look-back (at most 60 months of dates), so
    gathering it into one document is a bounded step.
    """
    daily = kpi_timeseries(spark, tables_dir, months)
    records = F.sort_array(F.collect_list(F.struct(F.date_format("date", "yyyy-MM-dd").alias("date"), "visitors")))
    return daily.agg(records.alias("r")).select(
        F.to_json("r").alias("document"), F.size("r").cast("bigint").alias("records")
    )


def monthly_daily_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the stored monthly table with 60-month daily KPI totals per month."""
    wh = Warehouse(spark, new_run_folder(spark, "monthly-consistency"))
    staged = read_table(spark, tables_dir, "staged_arrivals")
    from tucano.plans.arrivals_star import load_staging_into_star

    load_staging_into_star(
        wh, staged.withColumn("visitors", F.coalesce(F.col("visitors"), F.lit(0))), None, "b1", run_timestamp()
    )
    daily = kpi_timeseries(spark, tables_dir, 60)
    by_month = daily.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("visitors").cast("bigint").alias("daily")
    )
    monthly = wh.read("analytics.monthly_visitors").select(
        "year", "month", F.col("total_visitors").alias("monthly")
    )
    return (
        by_month.join(monthly, ["year", "month"], "left")
        .select("year", "month", "monthly", "daily", F.col("monthly").eqNullSafe(F.col("daily")).alias("equal"))
        .orderBy("year", "month")
    )
