"""Feed monitoring and the object-lake copy of fetched JSON responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tucano.functions.json import is_json_value, json_kind
from tucano.functions.text import source_feed, url_host
from tucano.plans.warehouse import Warehouse
from tucano.session import new_run_folder
from tucano.sources.lake import land_documents
from tucano.sources.responses import distinct_rows, latest_per_url, with_kind
from tucano.sources.tables import read_table

# DuckDB statement stating what feed_fetch_health returns.
FEED_FETCH_HEALTH_SQL = """
WITH f AS (
  SELECT DISTINCT url, status, fetched_at, body FROM feed_responses),
c AS (
  SELECT url, lower(regexp_extract(url, '^[^:]*://([^/]*)', 1)) AS host,
         CASE WHEN status IS NULL THEN 'no_connection'
              WHEN status BETWEEN 200 AND 299 THEN 'ok'
              WHEN status BETWEEN 300 AND 399 THEN 'redirect'
              WHEN status BETWEEN 400 AND 499 THEN 'client_error'
              WHEN status BETWEEN 500 AND 599 THEN 'server_error' ELSE 'other' END AS status_class
  FROM f),
ok AS (SELECT url, bool_or(coalesce(status < 400, false)) AS ok FROM f GROUP BY url)
SELECT host, status_class, count(*) AS fetches, count(DISTINCT c.url) AS urls,
       count(DISTINCT CASE WHEN NOT ok.ok THEN c.url END) AS failed_urls
FROM c JOIN ok USING (url) GROUP BY 1, 2
"""


# DuckDB statement stating what raw_feed_inventory returns.
RAW_FEED_INVENTORY_SQL = """
SELECT CASE WHEN strpos(source, ':') > 0 THEN substr(source, 1, strpos(source, ':') - 1) ELSE source END AS feed,
       count(*) AS rows, count(DISTINCT source) AS sources, min(extracted_at) AS first_at, max(extracted_at) AS last_at,
       count_if(NOT coalesce(json_valid(payload), false)) AS invalid_json
FROM raw_log GROUP BY 1
"""


def raw_feed_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw feed: rows, distinct sources, landing time range and invalid JSON payloads."""
    raw = read_table(spark, tables_dir, "raw_log")
    return (
        raw.select(
            source_feed(F.col("source")).alias("feed"),
            "source",
            "extracted_at",
            (~is_json_value(json_kind(F.col("payload")))).alias("_bad"),
        )
        .groupBy("feed")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("source").alias("sources"),
            F.min("extracted_at").alias("first_at"),
            F.max("extracted_at").alias("last_at"),
            F.count_if(F.col("_bad")).alias("invalid_json"),
        )
    )


def status_class(status):
    return (
        F.when(status.isNull(), F.lit("no_connection"))
        .when(status.between(200, 299), F.lit("ok"))
        .when(status.between(300, 399), F.lit("redirect"))
        .when(status.between(400, 499), F.lit("client_error"))
        .when(status.between(500, 599), F.lit("server_error"))
        .otherwise(F.lit("other"))
    )


def feed_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host and status class: fetches, urls, and urls that never succeeded.

    Repeated fetches are told by a hash of the body, so no body is moved; a URL
    is a few rows, one per status class, before its classes meet.
    """
    body = F.when(F.col("body").isNotNull(), F.xxhash64("body")).alias("body")
    fetches = read_table(spark, tables_dir, "feed_responses").select("url", "status", "fetched_at", body).distinct()
    per_class = fetches.groupBy("url", status_class(F.col("status")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("fetches"), F.max(F.coalesce(F.col("status") < 400, F.lit(False))).alias("_ok")
    )
    per_url = per_class.withColumn("_ok", F.max("_ok").over(Window.partitionBy("url")))
    return per_url.groupBy(url_host(F.col("url")).alias("host"), "status_class").agg(
        F.sum("fetches").alias("fetches"), F.count(F.lit(1)).alias("urls"), F.count_if(~F.col("_ok")).alias("failed_urls")
    )


def etl_lake_landing(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Copy the latest JSON response of every URL to the lake, one document per URL.

    Candidates are status-200 responses whose body is one complete JSON value
    (empty arrays and null included).  Bodies that are not JSON are counted in
    a side report written beside the documents.  ``_manifest`` beside the
    documents lists each written URL with its fetch time and body.
    """
    root = lake_root or new_run_folder(spark, "lake")
    checked = with_kind(distinct_rows(read_table(spark, tables_dir, "feed_responses"))).where(
        F.col("status") == 200
    )
    # The JSON check and de-duplication run once: the checked responses and
    # then the latest body per URL are written and read back, so the report,
    # the documents and the returned rows all read stored results.
    checked.select("url", "fetched_at", "body", "kind").write.mode("overwrite").parquet(f"{root}/_work/checked")
    checked = spark.read.parquet(f"{root}/_work/checked")
    checked.where(~is_json_value(F.col("kind"))).groupBy(url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("non_json_bodies")
    ).write.mode("overwrite").parquet(f"{root}/_reports/non_json_bodies")
    latest_per_url(checked.where(is_json_value(F.col("kind"))), ["body"]).write.mode("overwrite").parquet(
        f"{root}/_manifest"
    )
    Warehouse(spark, root).drop_work(f"{root}/_work/checked")
    return land_documents(spark, spark.read.parquet(f"{root}/_manifest"), f"{root}/documents")
