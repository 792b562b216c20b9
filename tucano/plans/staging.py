"""Arrivals staging: union of the three feeds, constraint checks and spelling audit."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.functions.text import strip_blanks
from tucano.operators.quality import orphan_counts, rule_counts
from tucano.plans.arrivals import PARSE_ARRIVAL_LINES_SQL, type_arrivals
from tucano.plans.catalog import CATALOG_USABLE_RESOURCES_SQL, placeholders, usable_resources
from tucano.plans.series import LATEST_SERIES_SNAPSHOT_SQL, SERIES_FLATTEN_SQL, entries, latest_snapshot, validate
from tucano.plans.warehouse import Warehouse
from tucano.session import new_run_folder, run_timestamp
from tucano.sources.tables import read_table

# DuckDB statement stating what staging_constraint_check returns.
STAGING_CONSTRAINT_CHECK_SQL = """
SELECT 'id_not_null' AS rule, count_if(id IS NULL) AS violations FROM staged_arrivals
UNION ALL SELECT 'id_unique', coalesce(sum(n), 0)::BIGINT
  FROM (SELECT id, count(*) AS n FROM staged_arrivals WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'reference_date_not_null', count_if(reference_date IS NULL) FROM staged_arrivals
UNION ALL SELECT 'visitors_not_null', count_if(visitors IS NULL) FROM staged_arrivals
UNION ALL SELECT 'origin_not_null', count_if(origin IS NULL) FROM staged_arrivals
UNION ALL SELECT 'origin_max_50', count_if(length(origin) > 50) FROM staged_arrivals
UNION ALL SELECT 'origin_not_blank', count_if(trim(origin, ' ') = '') FROM staged_arrivals
UNION ALL SELECT 'created_at_not_null', count_if(created_at IS NULL) FROM staged_arrivals
"""

# DuckDB statement stating what origin_spelling_report returns.
ORIGIN_SPELLING_REPORT_SQL = """
SELECT lower(trim(origin, ' ')) AS normal, list_sort(list(DISTINCT origin)) AS spellings,
       count(*) AS rows, CAST(sum(visitors) AS BIGINT) AS visitors
FROM staged_arrivals GROUP BY 1 HAVING count(DISTINCT origin) > 1
"""

# DuckDB statement stating what staging_union_feeds returns: accepted arrival rows,
# accepted entries of the newest series snapshot (none when it is malformed) and
# one catalog placeholder per usable resource, dated 2025-06-30.
STAGING_UNION_FEEDS_SQL = (
    "SELECT 'EMBRATUR' AS feed, reference_date, visitors, origin FROM ("
    + PARSE_ARRIVAL_LINES_SQL
    + ") WHERE reason IS NULL UNION ALL "
    + "SELECT 'IBGE', reference_date, visitors, 'Brasil' FROM ("
    + SERIES_FLATTEN_SQL
    + ") WHERE reject IS NULL AND raw_id = (SELECT id FROM ("
    + LATEST_SERIES_SNAPSHOT_SQL
    + ")) UNION ALL "
    + "SELECT 'DADOS_GOV', DATE '2025-06-30', CAST(NULL AS INTEGER), substring(organization, 1, 50) FROM ("
    + CATALOG_USABLE_RESOURCES_SQL
    + ")"
)

CATALOG_RUN_DATE = _dt.date(2025, 6, 30)
STAGING = ["reference_date", "visitors", "origin"]


def feed_rows(spark: SparkSession, tables_dir: str, origin: str = "Brasil", run_date: _dt.date = CATALOG_RUN_DATE) -> DataFrame:
    """Accepted rows of the three feeds, tagged with their feed (bag union)."""
    arrivals = type_arrivals(read_table(spark, tables_dir, "arrival_lines")).where(F.col("reason").isNull())
    raw = read_table(spark, tables_dir, "raw_log")
    latest = latest_snapshot(raw)
    valid = validate(latest).where("valid").select(F.col("id").alias("raw_id"))
    series = entries(latest).join(valid, "raw_id", "left_semi").where(F.col("reject").isNull())
    catalog = placeholders(usable_resources(read_table(spark, tables_dir, "feed_responses")), run_date)
    return (
        arrivals.select(F.lit("EMBRATUR").alias("feed"), *STAGING)
        .unionByName(series.select(F.lit("IBGE").alias("feed"), "reference_date", "visitors", F.lit(origin).alias("origin")))
        .unionByName(catalog.select(F.lit("DADOS_GOV").alias("feed"), *STAGING))
    )


def staging_union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All feeds' accepted rows as one arrivals staging relation, duplicates kept."""
    return feed_rows(spark, tables_dir)


def row_rules() -> dict[str, Column]:
    """The staging constraints that one row alone can break, each true where it is broken."""
    return {
        "id_not_null": F.col("id").isNull(),
        "reference_date_not_null": F.col("reference_date").isNull(),
        "visitors_not_null": F.col("visitors").isNull(),
        "origin_not_null": F.col("origin").isNull(),
        "origin_max_50": F.length("origin") > 50,
        "origin_not_blank": strip_blanks(F.col("origin")) == F.lit(""),
        "created_at_not_null": F.col("created_at").isNull(),
    }


def repeated_ids(staged: DataFrame) -> DataFrame:
    """Each ``id`` held by several rows, with their number ``_n``."""
    return staged.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("id").isNotNull() & (F.col("_n") > 1))


def staging_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of each declared staging constraint, counted without failing."""
    staged = read_table(spark, tables_dir, "staged_arrivals")
    dup_rows = repeated_ids(staged).agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit("id_unique").alias("rule"), "violations"
    )
    return rule_counts(staged, row_rules()).unionByName(dup_rows)


def origin_spelling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal forms (blank-stripped, lower-cased) covering several origin spellings."""
    staged = read_table(spark, tables_dir, "staged_arrivals")
    normal = F.lower(strip_blanks(F.col("origin")))
    return (
        staged.groupBy(normal.alias("normal"))
        .agg(
            F.sort_array(F.collect_set("origin")).alias("spellings"),
            F.count(F.lit(1)).alias("rows"),
            F.sum("visitors").cast("bigint").alias("visitors"),
        )
        .where(F.size("spellings") > 1)
    )


def fact_orphan_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both stars into a fresh warehouse and count dangling fact keys."""
    from tucano.plans.arrivals_star import load_staging_into_star
    from tucano.plans.visitation import load_visitation

    wh = Warehouse(spark, new_run_folder(spark, "orphans"))
    ts = run_timestamp()
    load_staging_into_star(wh, read_table(spark, tables_dir, "staged_arrivals"), None, "b1", ts)
    load_visitation(wh, read_table(spark, tables_dir, "visit_raw"), ts)
    checks = [
        ("dw.fact_tourism", "date_id", "dw.dim_date", "date_id"),
        ("dw.fact_tourism", "origin_id", "dw.dim_origin", "origin_id"),
        ("dw.fact_visitation", "date_id", "dw.dim_calendar", "date_id"),
        ("dw.fact_visitation", "location_id", "dw.dim_location", "location_id"),
        ("dw.fact_visitation", "source_id", "dw.dim_source", "source_id"),
    ]
    out = None
    for fact, key, dim, dim_key in checks:
        part = orphan_counts(wh.read(fact), wh.read(dim), key, dim_key, fact.split(".", 1)[1])
        out = part if out is None else out.unionByName(part)
    return out
