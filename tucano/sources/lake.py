"""The object lake: one UTF-8 document per object name under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def object_name(url) -> F.Column:
    """A stable object name per URL (hex digest plus the .json suffix)."""
    return F.concat(F.sha2(url, 256), F.lit(".json"))


def land_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write each ``(url, fetched_at, body)`` row as its own document; read them back.

    Each object is a folder ``object_name=<name>`` holding the UTF-8 text.
    ``docs`` has one row per URL, so every object folder receives exactly one
    file, written whole by the task that holds its row (the writer sorts
    rows by partition value, so a task keeps one file open at a time).
    The returned ``payload`` is the text read back from the lake.
    """
    named = docs.select("url", "fetched_at", object_name(F.col("url")).alias("object_name"), "body")
    named.select("object_name", F.col("body").alias("value")).write.mode("overwrite").partitionBy(
        "object_name"
    ).text(root)
    stored = spark.read.text(root, wholetext=True).select(
        "object_name", F.regexp_replace("value", r"\n\z", "").alias("payload")
    )
    return named.select("url", "fetched_at", "object_name").join(stored, "object_name").select(
        "url", "fetched_at", "object_name", "payload"
    )
