"""Fetched feed responses: selection by feed, de-duplication and JSON checks.

Responses are rows ``(url, status, fetched_at, body)``; a NULL status is a
connection failure.  Which URLs belong to which feed is configuration.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tucano.functions.json import is_json_value, is_truthy_json, json_kind
from tucano.session import few_rows_a_batch


@dataclass(frozen=True)
class FeedUrls:
    """URL prefixes of the feeds (and the suffix of arrival CSV downloads)."""

    series: str = "https://stats.example.invalid/"
    catalog: str = "https://catalog.example.invalid/"
    arrivals: str = "https://files.example.invalid/arrivals/"
    arrivals_suffix: str = ".csv"


FEEDS = FeedUrls()


def distinct_rows(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Identical logged fetches count once; ``keep`` names further columns."""
    return responses.select("url", "status", "fetched_at", "body", *keep).distinct()


def with_kind(responses: DataFrame) -> DataFrame:
    """Add ``kind``: the JSON kind of the body (see ``json_kind``)."""
    few_rows_a_batch(responses.sparkSession)
    return responses.withColumn("kind", json_kind(F.col("body")))


def ok_condition() -> Column:
    """Status 200 and a body that is one complete, non-empty JSON value."""
    return (F.col("status") == 200) & is_truthy_json(F.col("kind"))


def reject_reason() -> Column:
    """Why a response fails the OK filter: 'status', 'invalid_json' or 'empty'."""
    return (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("status"))
        .when(~is_json_value(F.col("kind")), F.lit("invalid_json"))
        .when(~is_truthy_json(F.col("kind")), F.lit("empty"))
    )


def ok_responses(responses: DataFrame) -> DataFrame:
    """Distinct responses that passed, with their body unchanged."""
    return with_kind(distinct_rows(responses)).where(ok_condition()).select("url", "fetched_at", "body")


def latest_per_url(responses: DataFrame, cols: list[str]) -> DataFrame:
    """For each url the row with the latest fetched_at (ties: the larger values).

    A max over a struct is an ordinary partial aggregate, so a URL fetched very
    many times never gathers its rows in one task.
    """
    packed = F.max(F.struct("fetched_at", *cols)).alias("_latest")
    return responses.groupBy("url").agg(packed).select("url", "_latest.fetched_at", *[f"_latest.{c}" for c in cols])


def is_arrivals_url(feeds: FeedUrls = FEEDS) -> Column:
    """Whether ``url`` is a download of an arrivals CSV."""
    return F.col("url").startswith(feeds.arrivals) & F.col("url").endswith(feeds.arrivals_suffix)


def arrivals_files(responses: DataFrame, feeds: FeedUrls = FEEDS) -> DataFrame:
    """Latest successful download of each arrival CSV url: (url, fetched_at, body)."""
    files = responses.where((F.col("status") == 200) & is_arrivals_url(feeds))
    return latest_per_url(files, ["body"])
