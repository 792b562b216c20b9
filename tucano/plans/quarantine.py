"""Load staged arrivals while setting aside the rows that break a staging constraint.

One pass checks every row and writes it to the good or to the broken part of a
work table, counting both.  Good rows are staged and loaded into the star;
broken ones wait in ``staging.quarantine`` with the names of the rules they break.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tucano.operators.dimensions import bounded_broadcast
from tucano.plans.arrivals_star import load_staging_into_star
from tucano.plans.staging import repeated_ids, row_rules
from tucano.plans.warehouse import Warehouse
from tucano.session import new_run_folder, run_timestamp
from tucano.sources.tables import read_table

# DuckDB statement stating what staging_quarantine_load returns.
STAGING_QUARANTINE_LOAD_SQL = """
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY id) AS n FROM staged_arrivals),
checked AS (
  SELECT id, reference_date, visitors, origin, list_filter([
    CASE WHEN id IS NULL THEN 'id_not_null' END,
    CASE WHEN id IS NOT NULL AND n > 1 THEN 'id_unique' END,
    CASE WHEN reference_date IS NULL THEN 'reference_date_not_null' END,
    CASE WHEN visitors IS NULL THEN 'visitors_not_null' END,
    CASE WHEN origin IS NULL THEN 'origin_not_null' END,
    CASE WHEN length(origin) > 50 THEN 'origin_max_50' END,
    CASE WHEN trim(origin, ' ') = '' THEN 'origin_not_blank' END,
    CASE WHEN created_at IS NULL THEN 'created_at_not_null' END], lambda r: r IS NOT NULL) AS broken
  FROM counted)
SELECT * FROM checked WHERE len(broken) > 0
"""

FEED = "staged"


def with_broken_rules(staged: DataFrame, repeated: DataFrame) -> DataFrame:
    """``staged`` with ``broken``, the names of the rules that each row breaks.

    ``repeated`` holds every ``id`` that several rows share.
    """
    rules = row_rules()
    first = {"id_not_null": rules.pop("id_not_null"), "id_unique": F.col("_repeated")}
    names = [F.when(broken, F.lit(name)) for name, broken in (first | rules).items()]
    marked = staged.join(bounded_broadcast(repeated.select("id", F.lit(True).alias("_repeated"))), "id", "left")
    return marked.withColumn("broken", F.array_compact(F.array(*names))).drop("_repeated")


def load_checked(wh: Warehouse, staged: DataFrame, batch_id: str, run_ts: _dt.datetime) -> dict[str, int]:
    """Stage and load the good rows of a batch and set aside the others; returns how many were read, good and quarantined.

    The batch replaces what was staged and set aside under its id before, and the
    star gains only facts that it lacks, so loading a batch again changes nothing.
    """
    repeated, ids_path = wh.materialize(repeated_ids(staged), "repeated-ids")
    good, seen = F.size("broken") == 0, Observation("checked_rows")
    checked = with_broken_rules(staged.select("id", "reference_date", "visitors", "origin", "created_at"), repeated)
    checked = checked.observe(seen, F.count(F.lit(1)).alias("read"), F.count_if(good).alias("good"))
    checked, rows_path = wh.materialize(checked.withColumn("is_good", good.cast("int")), "checked-rows", by=("is_good",))

    batch = {"batch_id": F.lit(batch_id)}
    wh.replace_batch("staging.quarantine", {"batch_id": batch_id}, checked.where("is_good = 0").withColumns(batch))
    sound = checked.where("is_good = 1")
    wh.replace_batch("staging.cleaned_tourism", {"feed": FEED, "batch_id": batch_id}, sound.withColumns({"feed": F.lit(FEED), **batch}))
    load_staging_into_star(wh, sound, None, batch_id, run_ts)
    for path in (ids_path, rows_path):
        wh.drop_work(path)
    counts = {"read": int(seen.get["read"]), "good": int(seen.get["good"])}
    return counts | {"quarantined": counts["read"] - counts["good"]}


def staging_quarantine_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all staged arrivals into a fresh warehouse; returns the rows set aside and the rules they break."""
    wh = Warehouse(spark, new_run_folder(spark, "quarantine"))
    counts = load_checked(wh, read_table(spark, tables_dir, "staged_arrivals"), "b1", run_timestamp())
    wh.write_report("checked_rows", spark.createDataFrame([tuple(counts.values())], ", ".join(f"{c} bigint" for c in counts)))
    return wh.read("staging.quarantine").select("id", "reference_date", "visitors", "origin", "broken")
