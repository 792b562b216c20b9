"""Star B: visitation events by calendar day, location and source.

Raw events are JSON payloads in an append-only log.  Typing follows the
warehouse's strict rules (ISO dates only, plain integers only, country and
region blank-stripped and upper-cased, city title-cased per word run); a row
that fails goes to a reject table with the first failing reason.  Loads are
incremental: only raw ids that are neither staged nor rejected are typed, and
dimensions gain only unseen members, so re-running a load adds nothing.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tucano.functions.dates import iso_date, month_name_padded
from tucano.functions.json import is_object_text, text_fields
from tucano.functions.numbers import strict_int
from tucano.functions.text import title_words, upper_stripped
from tucano.operators.dimensions import attach_keys, bounded_broadcast, merge_members
from tucano.plans.warehouse import Warehouse
from tucano.session import new_run_folder, run_timestamp, time_literal
from tucano.sources.tables import read_table

LOAD_LOG = "log.visitation_loads"
#: Loads of events that an earlier load rejected start with this; their ids were logged then.
RECOVERY = "recovery-"
Reading = Callable[[Column], Column]
#: The log of loads summarises handled raw ids in blocks of about a million neighbours.
ID_BLOCK_BITS = 20

# DuckDB statement stating what raw_replay_report returns.
RAW_REPLAY_REPORT_SQL = """
SELECT source, payload, count(*) AS copies, min(id) AS first_id, max(id) AS last_id,
       min(extracted_at) AS first_at, max(extracted_at) AS last_at
FROM visit_raw GROUP BY source, payload HAVING count(*) > 1
"""

# DuckDB statements stating what the visitation queries return.  They share a
# prefix that types visit_raw by the warehouse rules: each field is the last
# occurrence of its key, strings unquoted, numbers and other values as JSON
# text; `events` holds every typed row and `facts` the rows that get a fact.
VISITATION_TYPED_SQL = r"""
WITH objects AS (
  SELECT id, payload FROM visit_raw WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
kv AS (
  SELECT o.id, j.key, j.type,
         CASE WHEN j.type = 'VARCHAR' THEN j.value ->> '$' WHEN j.type = 'NULL' THEN NULL ELSE CAST(j.value AS VARCHAR) END AS txt,
         row_number() OVER (PARTITION BY o.id, j.key ORDER BY j.id DESC) AS nth_from_end
  FROM objects o, json_each(o.payload) j),
fields AS (
  SELECT id,
         max(txt) FILTER (WHERE key = 'date') AS f_date,
         max(txt) FILTER (WHERE key = 'country') AS f_country,
         max(txt) FILTER (WHERE key = 'region') AS f_region,
         max(txt) FILTER (WHERE key = 'city') AS f_city,
         max(txt) FILTER (WHERE key = 'visitors') AS f_visitors
  FROM kv WHERE nth_from_end = 1 GROUP BY id),
cells AS (
  SELECT r.id AS raw_id, r.source,
         coalesce(json_valid(r.payload) AND json_type(r.payload) = 'OBJECT', false) AS is_object,
         CASE WHEN regexp_full_match(f.f_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
              THEN CAST(try_strptime(substr(f.f_date, 1, 10), '%Y-%m-%d') AS DATE) END AS event_date,
         upper(trim(f.f_country, ' ')) AS country,
         upper(trim(f.f_region, ' ')) AS region,
         array_to_string(list_transform(regexp_extract_all(f.f_city, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'),
                                        lambda w: upper(w[1]) || lower(w[2:])), '') AS city,
         f.f_visitors,
         CASE WHEN regexp_full_match(f.f_visitors, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f.f_visitors, ' ') AS INTEGER) END
           AS visitors
  FROM visit_raw r LEFT JOIN fields f ON r.id = f.id),
events AS (
  SELECT raw_id, event_date, country, region, city, visitors, source,
         CASE WHEN NOT is_object THEN 'payload' WHEN event_date IS NULL THEN 'date'
              WHEN f_visitors IS NOT NULL AND visitors IS NULL THEN 'visitors' END AS reject
  FROM cells),
facts AS (
  SELECT * FROM events
  WHERE reject IS NULL AND country IS NOT NULL AND region IS NOT NULL AND city IS NOT NULL AND source IS NOT NULL)
"""

NORMALIZE_VISITATION_SQL = VISITATION_TYPED_SQL + """
SELECT raw_id, event_date, country, region, city, visitors, source, reject FROM events
"""

CALENDAR_DIMENSION_SQL = VISITATION_TYPED_SQL + """
SELECT DISTINCT event_date AS date_id, CAST(year(event_date) AS INT) AS year, CAST(quarter(event_date) AS INT) AS quarter,
       CAST(month(event_date) AS INT) AS month, rpad(monthname(event_date), 9, ' ') AS month_name,
       CAST(weekofyear(event_date) AS INT) AS week, CAST(day(event_date) AS INT) AS day
FROM events WHERE reject IS NULL
"""

CITY_TITLE_CASE_SQL = VISITATION_TYPED_SQL + r"""
SELECT txt AS raw_city,
       array_to_string(list_transform(regexp_extract_all(txt, '[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+'),
                                      lambda w: upper(w[1]) || lower(w[2:])), '') AS city,
       count(*) AS n_rows
FROM kv WHERE key = 'city' AND nth_from_end = 1 AND type = 'VARCHAR' GROUP BY txt
"""

VISITATION_DAILY_BY_REGION_SQL = VISITATION_TYPED_SQL + """
SELECT event_date AS date, region, CAST(sum(visitors) AS BIGINT) AS visitors, count(*) AS events
FROM facts GROUP BY 1, 2
"""

VISITATION_MONTHLY_BY_SOURCE_SQL = VISITATION_TYPED_SQL + """
SELECT CAST(year(event_date) AS INT) AS year, CAST(month(event_date) AS INT) AS month, source,
       CAST(sum(visitors) AS BIGINT) AS visitors, count(*) AS events
FROM facts GROUP BY 1, 2, 3
"""

VISITATION_MONTHLY_BY_CITY_SQL = VISITATION_TYPED_SQL + """
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, country, region, city,
       CAST(sum(visitors) AS BIGINT) AS visitors, count(*) AS events
FROM facts GROUP BY 1, 2, 3, 4
"""

VISITATION_CALENDAR_ROLLUP_SQL = VISITATION_TYPED_SQL + """
SELECT CAST(year(event_date) AS INT) AS year, CAST(quarter(event_date) AS INT) AS quarter,
       CAST(weekofyear(event_date) AS INT) AS week, CAST(sum(visitors) AS BIGINT) AS visitors,
       count(*) AS events, count(DISTINCT event_date) AS days
FROM facts GROUP BY 1, 2, 3
"""

KPI_VISITATION_TIMESERIES_SQL = VISITATION_TYPED_SQL + """
, anchor AS (SELECT CAST(max(event_date) - INTERVAL 12 MONTH AS DATE) AS start_date FROM events WHERE reject IS NULL)
SELECT event_date AS date, CAST(sum(visitors) AS BIGINT) AS visitors, count(*) AS events
FROM facts, anchor WHERE event_date >= anchor.start_date GROUP BY 1 ORDER BY 1
"""

VISITATION_REJECT_SUMMARY_SQL = VISITATION_TYPED_SQL + """
SELECT source, coalesce(reject, 'accepted') AS outcome, count(*) AS rows FROM events GROUP BY 1, 2
"""

VISITATION_DROPPED_EVENTS_SQL = VISITATION_TYPED_SQL + """
SELECT raw_id, event_date, country, region, city, source, visitors,
       concat_ws(',', CASE WHEN country IS NULL THEN 'country' END, CASE WHEN region IS NULL THEN 'region' END,
                 CASE WHEN city IS NULL THEN 'city' END, CASE WHEN source IS NULL THEN 'source' END) AS missing
FROM events
WHERE reject IS NULL AND (country IS NULL OR region IS NULL OR city IS NULL OR source IS NULL)
"""

VISITATION_REGION_YOY_SQL = VISITATION_TYPED_SQL + """
, monthly AS (
  SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, region,
         CAST(sum(visitors) AS BIGINT) AS visitors, count(*) AS events
  FROM facts GROUP BY 1, 2)
SELECT m.month, m.region, m.visitors, m.events, p.visitors AS previous_visitors, p.events AS previous_events,
       CASE WHEN p.visitors <> 0 THEN (m.visitors - p.visitors) / p.visitors END AS growth
FROM monthly m LEFT JOIN monthly p
  ON p.month = CAST(m.month - INTERVAL 12 MONTH AS DATE) AND p.region IS NOT DISTINCT FROM m.region
"""

# DuckDB statement stating what visitation_landing_delay returns for lag 30 (the
# percentiles are the values of rank ceil(q * n)).
VISITATION_LANDING_DELAY_SQL = VISITATION_TYPED_SQL + """
, d AS (
  SELECT e.source, CAST(CAST(r.extracted_at AS DATE) - e.event_date AS INTEGER) AS delay
  FROM events e JOIN visit_raw r ON r.id = e.raw_id
  WHERE e.event_date IS NOT NULL AND (e.reject IS NULL OR e.reject = 'visitors'))
SELECT source, count(*) AS events, count_if(delay > 30) AS late, count_if(delay > 30) / count(*) AS late_share,
       list_sort(list(delay))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS p50_delay_days,
       list_sort(list(delay))[CAST(ceil(0.9 * count(*)) AS BIGINT)] AS p90_delay_days,
       max(delay) AS max_delay_days, count_if(delay < 0) AS landed_early
FROM d GROUP BY source
"""

# DuckDB statement stating what visitation_unprocessed returns for the default
# cut: a first load handles every row landed before it, so the rest remain.
VISITATION_UNPROCESSED_SQL = """
SELECT id, extracted_at, payload FROM visit_raw WHERE extracted_at >= TIMESTAMP '2023-01-01 00:00:00'
"""

# DuckDB statement stating what visitation_resume_after_stop returns: both
# procedures end with the rows a single load defines.
VISITATION_RESUME_AFTER_STOP_SQL = VISITATION_TYPED_SQL + """
, counts AS (
  SELECT 'staging' AS target, count_if(reject IS NULL) AS n FROM events
  UNION ALL SELECT 'rejects', count_if(reject IS NOT NULL) FROM events
  UNION ALL SELECT 'dim_calendar', count(DISTINCT event_date) FROM events WHERE reject IS NULL
  UNION ALL SELECT 'dim_location', count(*) FROM (SELECT DISTINCT country, region, city FROM events WHERE reject IS NULL)
  UNION ALL SELECT 'dim_source', count(DISTINCT source) FROM events WHERE reject IS NULL
  UNION ALL SELECT 'fact', count(*) FROM facts)
SELECT target, n AS rows_two_step, n AS rows_one_step, true AS same FROM counts
"""

PAYLOAD_FIELDS = ["date", "country", "region", "city", "visitors"]
LOCATION = ["country", "region", "city"]
STAR_TABLES = ["staging.visitation_events", "staging.visitation_rejects", "dw.dim_calendar", "dw.dim_location", "dw.dim_source", "dw.fact_visitation"]
EVENT_COLUMNS = ["raw_id", "event_date", "country", "region", "city", "visitors", "source", "reject"]


# -- typing -----------------------------------------------------------------
def _typed_events(raw: DataFrame, carry: list[str], date: Reading = iso_date, count: Reading = strict_int) -> DataFrame:
    """Typed fields plus helper columns: ``_obj``, ``_visitors_text`` and ``_has_<part>``.

    ``_has_<part>`` says whether a location part is present; a typed part is
    NULL exactly when its field is, so flags built on them let the optimizer
    drop the typing of parts a query does not output (title-casing a city is
    the costliest step of the projection).
    """
    # Parse each payload once: the struct is its own column, so the field
    # extractions below do not re-run the JSON parser inside CASE branches.
    parsed = raw.select(
        F.col("id").alias("raw_id"),
        "source",
        *carry,
        is_object_text(F.col("payload")).alias("_obj"),
        text_fields(F.col("payload"), PAYLOAD_FIELDS).alias("_f"),
    )

    def field(name: str) -> Column:
        return F.when(F.col("_obj"), F.col("_f").getField(name))

    return parsed.select(
        "raw_id",
        "source",
        *carry,
        "_obj",
        date(field("date")).alias("event_date"),
        field("visitors").alias("_visitors_text"),
        count(field("visitors")).alias("visitors"),
        upper_stripped(field("country")).alias("country"),
        upper_stripped(field("region")).alias("region"),
        title_words(field("city")).alias("city"),
        *[field(part).isNotNull().alias(f"_has_{part}") for part in LOCATION],
    )


def _reject() -> Column:
    return (
        F.when(~F.col("_obj"), F.lit("payload"))
        .when(F.col("event_date").isNull(), F.lit("date"))
        .when(F.col("_visitors_text").isNotNull() & F.col("visitors").isNull(), F.lit("visitors"))
    )


def normalize_events(
    raw: DataFrame, carry: list[str] | None = None, date: Reading = iso_date, count: Reading = strict_int
) -> DataFrame:
    """Type raw visitation rows; one output row per input row, with ``reject``.

    reject is NULL for a valid row, else the first of 'payload' (not a JSON
    object), 'date' (no real YYYY-MM-DD date) and 'visitors' (present but not
    a plain integer within int range).  Fields that fail are NULL.  Columns
    named in ``carry`` are passed through unchanged.  ``date`` and ``count`` read
    the two checked fields from their texts.
    """
    carry = list(carry or [])
    typed = _typed_events(raw, carry, date, count)
    return typed.select(
        "raw_id",
        "event_date",
        "country",
        "region",
        "city",
        "visitors",
        "source",
        _reject().alias("reject"),
        *carry,
    )


def accepted_events(raw: DataFrame) -> DataFrame:
    return normalize_events(raw).where(F.col("reject").isNull())


def complete(events: DataFrame) -> DataFrame:
    """Events whose location parts and source are all present (they get a fact)."""
    return events.where(
        F.col("country").isNotNull()
        & F.col("region").isNotNull()
        & F.col("city").isNotNull()
        & F.col("source").isNotNull()
    )


def visitation_facts(raw: DataFrame) -> DataFrame:
    """Facts of star B with their natural keys, typed straight from the raw log.

    Every complete event matches its location and source members (the
    dimensions are built from the same events), so reports can aggregate these
    rows without joining the dimensions back.
    """
    return complete(accepted_events(raw)).select(
        "raw_id", F.col("event_date").alias("date_id"), "visitors", *LOCATION, "source"
    )


def flagged_events(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed events with ``_accepted`` (no reject) and ``_fact`` (gets a fact) flags, and the ``carry`` columns of ``raw``.

    Reports aggregate these rows with conditional aggregates and drop empty
    groups afterwards instead of filtering rows first: a row filter on typed
    columns would be rewritten by the optimizer into the scan with the JSON
    parsing inlined into every branch, while a projection parses each payload
    once.
    """
    typed = _typed_events(raw, list(carry))
    accepted = _reject().isNull()
    fact = (
        accepted
        & F.col("_has_country")
        & F.col("_has_region")
        & F.col("_has_city")
        & F.col("source").isNotNull()
    )
    return typed.select(
        "raw_id", "event_date", "country", "region", "city", "visitors", "source",
        _reject().alias("reject"), accepted.alias("_accepted"), fact.alias("_fact"), *carry,
    )


def warehouse_events(wh: Warehouse) -> DataFrame:
    """Flagged events read from a loaded star B instead of typing the raw log.

    The staging table holds every accepted event already typed, so reports
    built on flagged events (``daily_by_region``, ``sum_facts``,
    ``region_year_over_year``) run on plain columns with no JSON parsing:
    the path dashboards take once a load has run.  Rejected rows are absent,
    which changes no report (they never count).
    """
    staged = wh.read("staging.visitation_events")
    fact = (
        F.col("country").isNotNull()
        & F.col("region").isNotNull()
        & F.col("city").isNotNull()
        & F.col("source").isNotNull()
    )
    return staged.select(
        "raw_id", "event_date", "country", "region", "city", "visitors", "source",
        F.lit(None).cast("string").alias("reject"), F.lit(True).alias("_accepted"), fact.alias("_fact"),
    )


def sum_facts(flagged: DataFrame, keys: list) -> DataFrame:
    """Visitors (NULL when all NULL) and fact counts per key, groups with facts only."""
    return (
        flagged.groupBy(*keys)
        .agg(
            F.sum(F.when(F.col("_fact"), F.col("visitors"))).cast("bigint").alias("visitors"),
            F.count_if(F.col("_fact")).alias("events"),
        )
        .where(F.col("events") > 0)
    )


def calendar_rows(dates: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Calendar members: quarter, padded English month name and ISO week."""
    d = F.col("date_id")
    return (
        dates.select(F.col(date_col).alias("date_id"))
        .where(d.isNotNull())
        .distinct()
        .select(
            "date_id",
            F.year(d).alias("year"),
            F.quarter(d).alias("quarter"),
            F.month(d).alias("month"),
            month_name_padded(d).alias("month_name"),
            F.weekofyear(d).alias("week"),
            F.dayofmonth(d).alias("day"),
        )
    )


# -- incremental load -----------------------------------------------------------
def _id_blocks(ids: DataFrame) -> DataFrame:
    """Number and combined hash of the ``id`` values in each block of neighbouring ids."""
    return (
        ids.where(F.col("id").isNotNull())
        .groupBy(F.shiftright("id", ID_BLOCK_BITS).alias("id_block"))
        .agg(F.count(F.lit(1)).alias("n_ids"), F.bit_xor(F.xxhash64("id")).alias("ids_hash"))
    )


def unprocessed_ids(raw: DataFrame, wh: Warehouse) -> DataFrame:
    """Ids of raw rows that are neither staged nor rejected.

    Finished loads leave a count and a hash per block of ids they handled.
    Blocks of ``raw`` that agree with them are done; ids are compared one by
    one only in the range of the others, which in an append-only log is its
    end.  The filter on that range reaches the scans of the handled ids.  These
    can be as many as the log has rows, so they are merged, never broadcast.
    """
    done = wh.read(LOAD_LOG).where(F.col("id_block").isNotNull())
    done = done.groupBy("id_block").agg(F.sum("n_ids").alias("n_done"), F.bit_xor("ids_hash").alias("hash_done"))
    agrees = F.col("n_ids").eqNullSafe(F.col("n_done")) & F.col("ids_hash").eqNullSafe(F.col("hash_done"))
    open_blocks = _id_blocks(raw.select("id")).join(done, "id_block", "left").where(~agrees)
    span = open_blocks.agg(F.min("id_block").alias("low"), F.max("id_block").alias("high")).first()
    ids = raw.select("id")
    if span["low"] is None:
        return ids.where(F.lit(False))
    low, high = span["low"] << ID_BLOCK_BITS, ((span["high"] + 1) << ID_BLOCK_BITS) - 1
    ids = ids.where(F.col("id").between(low, high))
    for table in ("staging.visitation_events", "staging.visitation_rejects"):
        handled = wh.read(table).where(F.col("raw_id").between(low, high)).select(F.col("raw_id").alias("id"))
        ids = ids.join(handled.hint("merge"), "id", "left_anti")
    return ids


def unprocessed(raw: DataFrame, wh: Warehouse) -> tuple[DataFrame, str | None]:
    """Raw rows whose id is neither staged nor rejected, and the work table of their ids.

    The new ids are written once and joined back with a left semi-join.  In
    an incremental run they are a small delta, broadcast after their size is
    measured, so the raw log is filtered where it lies instead of being
    shuffled with its payloads; a large delta falls back to a shuffle join.
    Before the first load every row is new, so ``raw`` is returned as it is
    and no work table is made (None).  The caller drops the work table when
    it is done.
    """
    if wh.read(LOAD_LOG).isEmpty():
        return raw, None
    ids, path = wh.materialize(unprocessed_ids(raw, wh), "visitation-new-ids")
    return raw.join(bounded_broadcast(ids), "id", "left_semi"), path


def _insert(wh: Warehouse, table: str, rows: DataFrame) -> int:
    return wh.append(table, rows)


def _log_load(wh: Warehouse, load_ids: list[str], finished: bool, blocks: DataFrame | None = None) -> None:
    """Note that loads began or finished, in one file so that the note is whole or absent."""
    rows = wh.spark.createDataFrame([(x, finished, None, 0, 0) for x in load_ids], wh.spec(LOAD_LOG).schema)
    if blocks is not None:
        rows = rows.unionByName(blocks.withColumns({"load_id": F.lit(load_ids[-1]), "finished": F.lit(finished)}))
    wh.append(LOAD_LOG, rows.coalesce(1))


def load_visitation(wh: Warehouse, raw: DataFrame, run_ts: _dt.datetime) -> dict:
    """One incremental load of star B from ``raw``; returns rows added per table.

    Order: staging and rejects, then the three dimensions (written and read
    back), then facts.  Every row is tagged with its load, and a load is marked
    finished at its end, so dimensions and facts are built from this load's
    rows alone.  A load stopped at any point is completed by the next one,
    which takes up the rows of unfinished loads as well and leaves out the facts
    that those already have.  Loads into one warehouse run one at a time.
    """
    added = dict.fromkeys(STAR_TABLES, 0)
    ended = wh.read(LOAD_LOG).groupBy("load_id").agg(F.bool_or("finished").alias("finished"))
    stopped = [r["load_id"] for r in ended.where(~F.col("finished")).collect()]
    todo, ids_path = unprocessed(raw.select("id", "source", "payload"), wh)
    # Type once, write twice: the typed batch is written as a work table.
    typed, batch_path = wh.materialize(normalize_events(todo), "visitation-batch")
    if stopped or not typed.isEmpty():
        load_id = f"{run_ts:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        added = add_typed_load(wh, typed, load_id, stopped, run_ts)
    wh.drop_work(batch_path)
    if ids_path is not None:
        wh.drop_work(ids_path)
    return added


def add_typed_load(wh: Warehouse, typed: DataFrame, load_id: str, stopped: list[str], run_ts: _dt.datetime) -> dict:
    """Stage typed events, then bring dimensions and facts up to date for this and all stopped loads.

    Returns the rows added per table.
    """
    _log_load(wh, [load_id], finished=False)
    added, stamp = dict.fromkeys(STAR_TABLES, 0), time_literal(run_ts)
    tags = {"created_at": stamp, "load_id": F.lit(load_id)}
    accepted = typed.where(F.col("reject").isNull())
    added["staging.visitation_events"] = _insert(wh, "staging.visitation_events", accepted.withColumns(tags))
    rejected = typed.where(F.col("reject").isNotNull()).select("raw_id", F.col("reject").alias("reason"), "source")
    added["staging.visitation_rejects"] = _insert(wh, "staging.visitation_rejects", rejected.withColumns(tags))

    ours = F.col("load_id").isin([*stopped, load_id])
    staged = wh.read("staging.visitation_events").where(ours)
    calendar = calendar_rows(staged).join(wh.read("dw.dim_calendar").select("date_id"), "date_id", "left_anti")
    added["dw.dim_calendar"] = _insert(wh, "dw.dim_calendar", calendar)
    added["dw.dim_location"] = _insert(
        wh, "dw.dim_location", merge_members(staged, wh.read("dw.dim_location"), LOCATION, "location_id", null_safe=True)
    )
    sources = staged.where(F.col("source").isNotNull()).select(F.col("source").alias("source_name"))
    added["dw.dim_source"] = _insert(
        wh, "dw.dim_source", merge_members(sources, wh.read("dw.dim_source"), ["source_name"], "source_id")
    )
    pending = complete(staged)
    if stopped:
        loaded = wh.read("dw.fact_visitation").where(F.col("load_id").isin(stopped)).select("raw_id")
        pending = pending.join(loaded.hint("merge"), "raw_id", "left_anti")
    facts = attach_keys(pending, wh.read("dw.dim_location"), LOCATION)
    facts = attach_keys(facts, wh.read("dw.dim_source").withColumnRenamed("source_name", "source"), ["source"])
    facts = facts.select(
        "raw_id", F.col("event_date").alias("date_id"), "location_id", "source_id", "visitors",
        stamp.alias("created_at"), "load_id", F.year("event_date").alias("year"),
    )
    added["dw.fact_visitation"] = _insert(wh, "dw.fact_visitation", facts)
    handled = staged.where(~F.col("load_id").startswith(RECOVERY)).select(F.col("raw_id").alias("id"))
    handled = handled.union(wh.read("staging.visitation_rejects").where(ours).select("raw_id"))
    _log_load(wh, [*stopped, load_id], finished=True, blocks=_id_blocks(handled))
    return added


def star_facts_with_keys(wh: Warehouse) -> DataFrame:
    """The visitation fact with its natural keys, as the load returns it."""
    loc = wh.read("dw.dim_location")
    src = wh.read("dw.dim_source")
    return (
        wh.read("dw.fact_visitation")
        .join(bounded_broadcast(loc), "location_id")
        .join(bounded_broadcast(src), "source_id")
        .select(
            "raw_id", "date_id", "location_id", "source_id", "visitors", *LOCATION,
            F.col("source_name").alias("source"),
        )
    )


# -- queries ------------------------------------------------------------------
def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "visit_raw")


def normalize_visitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw visitation row typed for staging, with its reject reason."""
    return normalize_events(_raw(spark, tables_dir)).select(*EVENT_COLUMNS)


def calendar_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar dimension of a fresh warehouse built from all accepted events."""
    wh = Warehouse(spark, new_run_folder(spark, "calendar"))
    dates = (
        flagged_events(_raw(spark, tables_dir))
        .groupBy("event_date")
        .agg(F.count_if("_accepted").alias("_n"))
        .where(F.col("_n") > 0)
    )
    cal = calendar_rows(dates)
    _insert(wh, "dw.dim_calendar", cal.join(wh.read("dw.dim_calendar").select("date_id"), "date_id", "left_anti"))
    return wh.read("dw.dim_calendar")


def location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension of a fresh warehouse, with event counts per member.

    Event counts are aggregated first and written once, so the hot city is a
    single row by the time members are numbered.  Members are inserted only
    when absent (NULL parts compare equal), then the dimension is read back
    and its ids joined to the counts.
    """
    wh = Warehouse(spark, new_run_folder(spark, "location-dimension"))
    flagged = flagged_events(_raw(spark, tables_dir))
    counted = flagged.groupBy(*LOCATION).agg(F.count_if("_accepted").alias("n_events")).where(F.col("n_events") > 0)
    counted, _ = wh.materialize(counted, "location-members")
    _insert(wh, "dw.dim_location", merge_members(counted, wh.read("dw.dim_location"), LOCATION, "location_id", null_safe=True))
    dim = wh.read("dw.dim_location")
    cond = None
    for part in LOCATION:
        term = dim[part].eqNullSafe(counted[part])
        cond = term if cond is None else cond & term
    return dim.join(counted, cond).select(*[dim[p] for p in LOCATION], dim["location_id"], counted["n_events"])


def source_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source dimension of a fresh warehouse (exact source text), with event counts."""
    wh = Warehouse(spark, new_run_folder(spark, "source-dimension"))
    flagged = flagged_events(_raw(spark, tables_dir))
    counted = (
        flagged.where(F.col("source").isNotNull())
        .groupBy(F.col("source").alias("source_name"))
        .agg(F.count_if("_accepted").alias("n_events"))
        .where(F.col("n_events") > 0)
    )
    counted, _ = wh.materialize(counted, "source-members")
    _insert(wh, "dw.dim_source", merge_members(counted, wh.read("dw.dim_source"), ["source_name"], "source_id"))
    return wh.read("dw.dim_source").join(counted, "source_name").select("source_name", "source_id", "n_events")


def city_title_case(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw city spelling (JSON string values only) and its stored form."""
    raw = _raw(spark, tables_dir)
    city = F.from_json(F.col("payload"), "city variant").getField("city")
    spelled = raw.where(is_object_text(F.col("payload"))).select(
        F.when(F.schema_of_variant(city) == F.lit("STRING"), F.variant_get(city, "$", "string")).alias("raw_city")
    )
    return (
        spelled.where(F.col("raw_city").isNotNull())
        .groupBy("raw_city")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("raw_city", title_words(F.col("raw_city")).alias("city"), "n_rows")
    )


def etl_visitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all raw visitation events into a fresh star B; return its facts."""
    wh = Warehouse(spark, new_run_folder(spark, "visitation"))
    load_visitation(wh, _raw(spark, tables_dir), run_timestamp())
    return star_facts_with_keys(wh)


def visitation_unprocessed(
    spark: SparkSession, tables_dir: str, cutoff: _dt.datetime = _dt.datetime(2023, 1, 1)
) -> DataFrame:
    """Raw events a first load (of rows landed before ``cutoff``) left unhandled."""
    wh = Warehouse(spark, new_run_folder(spark, "unprocessed"))
    raw = _raw(spark, tables_dir)
    load_visitation(wh, raw.where(F.col("extracted_at") < time_literal(cutoff)), run_timestamp())
    return raw.join(unprocessed_ids(raw, wh).hint("merge"), "id", "left_semi").select("id", "extracted_at", "payload")


# Natural-key projections used to compare two warehouses, ignoring surrogate ids.
def _natural(wh: Warehouse) -> dict:
    loc = wh.read("dw.dim_location")
    src = wh.read("dw.dim_source")
    fact = (
        wh.read("dw.fact_visitation")
        .join(bounded_broadcast(loc), "location_id", "left")
        .join(bounded_broadcast(src), "source_id", "left")
        .select("raw_id", "date_id", "visitors", *LOCATION, "source_name")
    )
    return {
        "staging": wh.read("staging.visitation_events").drop("created_at", "load_id"),
        "rejects": wh.read("staging.visitation_rejects").drop("created_at", "load_id"),
        "dim_calendar": wh.read("dw.dim_calendar"),
        "dim_location": loc.select(*LOCATION),
        "dim_source": src.select("source_name"),
        "fact": fact,
    }


def _compared(a: DataFrame, b: DataFrame) -> tuple[int, int, bool]:
    """How many rows each table has, and whether both hold the same rows equally often, in one pass."""
    sides = a.select("*", F.lit(1).alias("_a"), F.lit(0).alias("_b")).union(b.select(*a.columns, F.lit(0), F.lit(1)))
    copies = sides.groupBy(*a.columns).agg(F.sum("_a").alias("_a"), F.sum("_b").alias("_b"))
    found = copies.agg(F.sum("_a").alias("a"), F.sum("_b").alias("b"), F.bool_and(F.col("_a") == F.col("_b")).alias("same")).first()
    return found.a or 0, found.b or 0, found.same is not False


def visitation_resume_after_stop(
    spark: SparkSession, tables_dir: str, cutoff: _dt.datetime = _dt.datetime(2022, 1, 1)
) -> DataFrame:
    """Two loads split at ``cutoff`` versus one load: per-table counts and equality."""
    raw = _raw(spark, tables_dir)
    two = Warehouse(spark, new_run_folder(spark, "resume-two-step"))
    load_visitation(two, raw.where(F.col("extracted_at") < time_literal(cutoff)), run_timestamp())
    load_visitation(two, raw, run_timestamp())
    one = Warehouse(spark, new_run_folder(spark, "resume-one-step"))
    load_visitation(one, raw, run_timestamp())
    a, b = _natural(two), _natural(one)
    rows = [(k, *_compared(a[k], b[k])) for k in a]
    third = load_visitation(two, raw, run_timestamp())
    if any(third.values()):
        raise AssertionError(f"a third load added rows: {third}")
    return spark.createDataFrame(rows, "target string, rows_two_step bigint, rows_one_step bigint, same boolean")


def visitation_dropped_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted events that get no fact because a location part or the source is NULL."""
    events = accepted_events(_raw(spark, tables_dir))
    names = ["country", "region", "city", "source"]
    missing = F.concat_ws(",", *[F.when(F.col(n).isNull(), F.lit(n)) for n in names])
    return events.where(" OR ".join(f"{n} IS NULL" for n in names)).select(
        "raw_id", "event_date", "country", "region", "city", "source", "visitors", missing.alias("missing")
    )


def visitation_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (landed source, outcome), outcome being the reject or 'accepted'."""
    typed = normalize_events(_raw(spark, tables_dir))
    return typed.groupBy("source", F.coalesce(F.col("reject"), F.lit("accepted")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def daily_by_region(flagged: DataFrame) -> DataFrame:
    """Visitors and fact counts per (event date, region) from flagged events."""
    return sum_facts(flagged, [F.col("event_date").alias("date"), "region"])


def visitation_daily_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors and fact counts per event date and region."""
    return daily_by_region(flagged_events(_raw(spark, tables_dir)))


def visitation_monthly_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors and fact counts per (year, month, source)."""
    flagged = flagged_events(_raw(spark, tables_dir))
    return sum_facts(flagged, [F.year("event_date").alias("year"), F.month("event_date").alias("month"), "source"])


def visitation_monthly_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors and fact counts per month and location.

    The hot city is one group among many; partial aggregation combines its
    rows inside each task before the shuffle, so no task receives its events.
    """
    flagged = flagged_events(_raw(spark, tables_dir))
    return sum_facts(flagged, [F.trunc("event_date", "month").alias("month"), *LOCATION])


def visitation_calendar_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors, facts and distinct days per (year, quarter, ISO week).

    The calendar attributes are functions of the date, so they are derived
    in the same pass as the calendar dimension defines them.
    """
    flagged = flagged_events(_raw(spark, tables_dir))
    d = F.col("event_date")
    return (
        flagged.groupBy(F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.weekofyear(d).alias("week"))
        .agg(
            F.sum(F.when(F.col("_fact"), F.col("visitors"))).cast("bigint").alias("visitors"),
            F.count_if(F.col("_fact")).alias("events"),
            F.countDistinct(F.when(F.col("_fact"), d)).alias("days"),
        )
        .where(F.col("events") > 0)
    )


def kpi_visitation_timeseries(spark: SparkSession, tables_dir: str, months: int = 12) -> DataFrame:
    """Trailing-months visitors per day of star B, anchored at its latest calendar date.

    Events are summed per date in one pass over the raw log; the anchor (the
    latest date with an accepted event) is then a window over that per-date
    table, which the calendar bounds, so the log is typed only once.
    """
    from tucano.functions.dates import check_months, minus_months

    check_months(months)
    daily = flagged_events(_raw(spark, tables_dir)).groupBy(F.col("event_date").alias("date")).agg(
        F.sum(F.when(F.col("_fact"), F.col("visitors"))).cast("bigint").alias("visitors"),
        F.count_if(F.col("_fact")).alias("events"),
        F.count_if(F.col("_accepted")).alias("_accepted"),
    )
    latest = F.max(F.when(F.col("_accepted") > 0, F.col("date"))).over(Window.partitionBy())
    return (
        daily.withColumn("_start", minus_months(latest, months))
        .where((F.col("events") > 0) & (F.col("date") >= F.col("_start")))
        .select("date", "visitors", "events")
        .orderBy("date")
    )


def approx_visitor_quantiles_by_region(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of visitors per event, per region (rank error 1/accuracy)."""
    flagged = flagged_events(_raw(spark, tables_dir))
    counted = F.col("_fact") & F.col("visitors").isNotNull()
    q = F.percentile_approx(F.when(counted, F.col("visitors")), [0.5, 0.9], accuracy)
    return (
        flagged.groupBy("region")
        .agg(F.count_if(counted).alias("events"), q.alias("q"))
        .where(F.col("events") > 0)
        .select("region", "events", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))
    )


def approx_distinct_locations_monthly(spark: SparkSession, tables_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Per month: exact fact count, HyperLogLog estimates of distinct locations and sources.

    The sketches are DataSketches HLL (``hll_sketch_agg``) with 2^lg_config_k
    buckets: relative standard error 1.04 / sqrt(2^k), 0.8% at k = 14, exact
    while a month's distinct count is small.  They aggregate partially inside
    every task and merge after the shuffle, so a hot city or month never
    gathers its events in one place, and the same binary sketches can be
    stored and unioned (``hll_union_agg``) to roll months up without a recount.
    """
    flagged = flagged_events(_raw(spark, tables_dir))
    fact = F.col("_fact")
    return (
        flagged.groupBy(F.trunc("event_date", "month").alias("month"))
        .agg(
            F.count_if(fact).alias("events"),
            F.hll_sketch_agg(F.when(fact, F.xxhash64(*LOCATION)), lg_config_k).alias("_locations"),
            F.hll_sketch_agg(F.when(fact, F.col("source")), lg_config_k).alias("_sources"),
        )
        .where(F.col("events") > 0)
        .select(
            "month",
            "events",
            F.hll_sketch_estimate("_locations").alias("locations"),
            F.hll_sketch_estimate("_sources").alias("sources"),
        )
    )


def raw_replay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads landed more than once under different ids, per exact (source, payload).

    Candidates are found on a 64-bit hash first, so only the few replayed
    payload texts (not the whole log) are shuffled for the exact grouping.
    """
    raw = _raw(spark, tables_dir)
    h = F.xxhash64("source", "payload")
    repeated = raw.groupBy(h.alias("_h")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_h")
    candidates = raw.withColumn("_h", h).join(repeated, "_h", "left_semi")
    return (
        candidates.groupBy("source", "payload")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.min("extracted_at").alias("first_at"),
            F.max("extracted_at").alias("last_at"),
        )
        .where(F.col("copies") > 1)
    )


def region_year_over_year(flagged: DataFrame) -> DataFrame:
    """Monthly visitors per region beside the same month a year earlier.

    Months are summed per region first; the previous year's month is then an
    equi-join of that small monthly table with itself on the month shifted by
    twelve, so a region with a missing month gets NULL rather than the value
    of whatever month came before.  A NULL region is its own series.
    """
    monthly = sum_facts(flagged, [F.trunc("event_date", "month").alias("month"), "region"])
    previous = monthly.select(
        F.add_months("month", 12).alias("month"),
        F.col("region").alias("_region"),
        F.col("visitors").alias("previous_visitors"),
        F.col("events").alias("previous_events"),
    )
    joined = monthly.join(
        previous,
        (monthly["month"] == previous["month"]) & monthly["region"].eqNullSafe(previous["_region"]),
        "left",
    )
    prev = F.col("previous_visitors")
    return joined.select(
        monthly["month"],
        monthly["region"],
        monthly["visitors"],
        monthly["events"],
        prev,
        F.col("previous_events"),
        F.when(prev != 0, (F.col("visitors") - prev) / prev).alias("growth"),
    )


def visitation_region_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly visitors per region with the same month of the previous year and the growth."""
    return region_year_over_year(flagged_events(_raw(spark, tables_dir)))


def landing_delay_profile(raw: DataFrame, lag_days: int = 30) -> DataFrame:
    """Per landed source: how long events take to land, to size stream watermarks.

    Events with a real date count (a bad visitors value does not hide when
    the event happened).  delay = landing date minus event date, in days.
    Reports events, late events (delay above ``lag_days``), their share, the
    exact median and 90th percentile delay (the values of rank ceil(q * n)),
    the largest delay and events landed before their own date.

    Delays are whole days in a bounded range, so events are first counted per
    (source, delay), a partial aggregate however many events there are; the
    percentiles are then read from running totals over that histogram, whose
    size per source is the number of distinct delays, not of events.
    """
    events = normalize_events(raw, carry=["extracted_at"])
    dated = F.col("event_date").isNotNull() & (F.col("reject").isNull() | (F.col("reject") == F.lit("visitors")))
    delay = F.datediff(F.to_date("extracted_at"), F.col("event_date"))
    histogram = events.where(dated).groupBy("source", delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("n"))
    by_source = Window.partitionBy("source")
    running = F.sum("n").over(by_source.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = histogram.select("source", "delay_days", "n", running.alias("_upto"), F.sum("n").over(by_source).alias("_all"))

    def percentile(q: float) -> Column:
        return F.min(F.when(F.col("_upto") >= F.ceil(F.lit(q) * F.col("_all")), F.col("delay_days")))

    return (
        ranked.groupBy("source")
        .agg(
            F.sum("n").cast("bigint").alias("events"),
            F.coalesce(F.sum(F.when(F.col("delay_days") > F.lit(lag_days), F.col("n"))), F.lit(0)).cast("bigint").alias("late"),
            percentile(0.5).alias("p50_delay_days"),
            percentile(0.9).alias("p90_delay_days"),
            F.max("delay_days").alias("max_delay_days"),
            F.coalesce(F.sum(F.when(F.col("delay_days") < 0, F.col("n"))), F.lit(0)).cast("bigint").alias("landed_early"),
        )
        .select(
            "source",
            "events",
            "late",
            (F.col("late") / F.col("events")).alias("late_share"),
            "p50_delay_days",
            "p90_delay_days",
            "max_delay_days",
            "landed_early",
        )
    )


def visitation_landing_delay(spark: SparkSession, tables_dir: str, lag_days: int = 30) -> DataFrame:
    """How late visitation events land, per source: counts, late share and exact delay percentiles."""
    return landing_delay_profile(read_table(spark, tables_dir, "visit_raw"), lag_days)
