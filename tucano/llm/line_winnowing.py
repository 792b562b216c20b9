"""Delete runs of lines that already stand earlier in the corpus.

Each text becomes a sequence of line hashes (lines without a word are passed
over).  Every pair of neighbouring lines is a fingerprint, and so is every line of
``LONG_LINE`` words or more.  Where a fingerprint stands earlier, by ``doc_id`` and
then line, its lines are deleted.

All pairs of a run that stands earlier stand earlier too.  So every such run of two
lines or more goes whole, whichever text holds it, and the first place of every
line stays.

Everything runs in the JVM; a fingerprint shared by many texts costs one row
per place, never one per pair of places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.session import stored
from tucano.sources.tables import table_path

#: Words from which a repeated line is deleted by itself; shorter ones, such as headings, only in a run.
LONG_LINE = 10

_WORD = r"[^\x20\x09-\x0D]"
_LONG = rf"^[\x20\x09-\x0D]*+(?:{_WORD}++[\x20\x09-\x0D]++){{{LONG_LINE - 1}}}{_WORD}"


def _fingerprints(lines: Column) -> Column:
    """``(print, first, last)`` of every pair of neighbouring lines and every long line."""
    entry = lambda key, i, last: F.struct(key.alias("print"), i.alias("first"), last.alias("last"))
    pairs = F.transform(lines, lambda x, i: F.when(i + 1 < F.size(lines), entry(F.xxhash64(x["hash"], F.get(lines, i + 1)["hash"]), x["line"], F.get(lines, i + 1)["line"])))
    single = F.transform(lines, lambda x: F.when(x["long"], entry(F.xxhash64(x["hash"]), x["line"], x["line"])))
    return F.filter(F.concat(pairs, single), lambda x: x.isNotNull())


def _runs(places: Column) -> Column:
    """``(first, last)`` of each gapless run in sorted distinct ``places``."""
    first = F.filter(places, lambda x, i: F.coalesce(F.get(places, i - 1) < x - 1, F.lit(True)))
    last = F.filter(places, lambda x, i: F.coalesce(F.get(places, i + 1) > x + 1, F.lit(True)))
    return F.zip_with(first, last, lambda x, y: F.struct(x.alias("first"), y.alias("last")))


def repeated_runs(lines: DataFrame) -> DataFrame:
    """``key`` and ``runs``, the ``(first, last)`` places to delete, of each text with repeated lines.

    ``lines`` has a sortable ``key`` per text and its ``lines`` that hold a word, each
    with its ``hash``, its number ``line`` in the text and whether it is ``long``.
    Lines without a word may stand within a run.
    """
    places = stored(lines.select("key", F.explode(_fingerprints(F.col("lines"))).alias("x")).select("x.*", "key"), "fingerprints")
    first = places.groupBy("print").agg(F.min(F.struct("key", "first")).alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    later = places.join(first, "print").where(F.struct("key", "first") > F.col("earliest"))
    gone = later.groupBy("key").agg(F.flatten(F.collect_list(F.sequence("first", "last"))).alias("places"))
    return gone.select("key", F.transform(F.array(F.sort_array(F.array_distinct("places"))), _runs)[0].alias("runs"))


def without_repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``text`` left, ``n_lines`` and ``n_removed`` of each row.

    An empty or missing text stays as it is.  Rows equal in id and text count as
    one text and keep or lose the same lines.  Rows without an id come first in
    order.  Other columns are ignored.
    """
    key = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64("doc_id", "text").alias("hash"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", key.alias("key"))
    split = F.split("text", "\n")
    worded = F.filter(F.transform(split, lambda x, i: F.struct(F.when(x.rlike(_WORD), F.xxhash64(x)).alias("hash"), i.alias("line"), x.rlike(_LONG).alias("long"))), lambda x: x["hash"].isNotNull())
    lines = rows.where("text is not null").select("key", worded.alias("lines")).where(F.size("lines") > 0)
    runs = repeated_runs(stored(lines.dropDuplicates(["key"]), "line-hashes"))

    # Runs grow with the corpus, so they meet the texts by hash at every size and are never sent to all tasks.
    marked = rows.join(stored(runs, "line-runs").hint("merge"), "key", "left")
    gone = lambda n: F.exists("runs", lambda r: (r["first"] <= n) & (n <= r["last"]))
    kept = F.when(F.col("runs").isNull(), split).otherwise(F.filter(split, lambda x, i: ~(gone(i) & x.rlike(_WORD))))
    out = marked.select("doc_id", "text", kept.alias("kept"), F.size(split).alias("n_lines"), F.col("runs").isNull().alias("whole"))
    text = F.when(F.col("whole"), F.col("text")).otherwise(F.array_join("kept", "\n"))
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines"))
    return out.select("doc_id", text.alias("text"), n_lines.alias("n_lines"), F.when(F.col("whole"), 0).otherwise(F.col("n_lines") - F.size("kept")).alias("n_removed"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    return without_repeated_runs(spark.read.parquet(table_path(tables_dir, "documents")))
