"""Session-level helpers: where a job may write, and the run clock.

Jobs that write (warehouse loads, lake copies, stored intermediate tables,
streaming checkpoints) need a folder every executor can reach: the one named by
``spark.checkpoint.dir``.  A session on one machine that names none gets a
temporary folder; a cluster session without the setting stops with an error,
because its executors could not see each other's files.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for what jobs write."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tucano-checkpoints-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """The path of a fresh, unique folder for one job run; Spark's writers create it."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/tucano/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table once and read it back, so later steps restart from files.

    A lost executor then costs the tasks it was running, not the whole lineage.
    Such tables often hold whole texts, so they are packed more tightly than usual.
    """
    spark = df.sparkSession
    path = f"{new_run_folder(spark, label)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def few_rows_a_batch(spark: SparkSession, rows: int = 500, size: str = "4m") -> None:
    """Send Python workers few rows at a time from now on, for rows that hold whole texts.

    The default batches would hold tens of megabytes of text in the executor and
    again in each of its workers.  A lower number of rows already set stays.
    """
    now = int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch"))
    if not 0 < now <= rows:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """List and read small files in a few tasks each, for the steps inside.

    By default Spark lists up to 10,000 paths in a task each and counts every file as
    4 MB, so tasks, and what they report to the driver, grow with the number of files.
    """
    few = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64", "spark.sql.files.openCostInBytes": "64k"}
    before = {k: spark.conf.get(k) for k in few}
    try:
        for k, v in few.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def run_timestamp() -> _dt.datetime:
    """The run clock: current UTC time without zone, to the microsecond."""
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def time_literal(when: _dt.datetime | str) -> Column:
    """A zone-less timestamp column that no session or process zone shifts."""
    return F.lit(str(when)).cast("timestamp_ntz")


def new_run_date() -> _dt.date:
    """Today's UTC date, used to date catalog placeholders."""
    return _dt.datetime.now(_dt.timezone.utc).date()
