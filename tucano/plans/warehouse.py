"""The warehouse: four layers of Parquet tables under one root folder.

``raw`` holds landed documents, ``staging`` typed rows, ``dw`` the two star
schemas and ``analytics`` the stored monthly totals.  Tables are plain Parquet
folders (any Hadoop-compatible file system), so no metastore is needed.  All
writes of a job go through this class, which keeps the order rules in one
place: dimensions are written and re-read before facts are built, and a batch
rewrite replaces the whole ``batch_id`` partition.
"""

from __future__ import annotations

import functools
import re
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """``derived`` names a column that is worked out from the others while writing, and how."""

    schema: str
    partitions: tuple = ()
    sort_by: tuple = ()
    derived: tuple = ()


TABLES = {
    "raw.tourism_data": TableSpec(
        "id bigint, source string, extracted_at timestamp_ntz, payload string, url string, file string, feed string, batch_id string",
        ("feed", "batch_id"),
    ),
    "staging.cleaned_tourism": TableSpec(
        "id bigint, reference_date date, visitors int, origin string, created_at timestamp_ntz, file string, feed string, batch_id string",
        ("feed", "batch_id"),
        ("reference_date",),
    ),
    "staging.arrival_rejects": TableSpec(
        "url string, line_no bigint, reason string, created_at timestamp_ntz, file string, batch_id string",
        ("batch_id",),
    ),
    "staging.series_rejects": TableSpec(
        "raw_id bigint, series_pos int, period string, reason string, created_at timestamp_ntz, batch_id string",
        ("batch_id",),
    ),
    "staging.visitation_events": TableSpec(
        "raw_id bigint, event_date date, country string, region string, city string, visitors int, source string, created_at timestamp_ntz, load_id string",
        ("load_id",),
        ("load_id", "event_date"),
    ),
    "staging.visitation_rejects": TableSpec(
        "raw_id bigint, reason string, source string, created_at timestamp_ntz, load_id string",
        ("load_id",),
    ),
    "dw.dim_date": TableSpec("date_id int, date_value date, year int, month int, day int"),
    "dw.dim_origin": TableSpec("origin_id bigint, origin string"),
    "dw.fact_tourism": TableSpec(
        "fact_id bigint, date_id int, origin_id bigint, visitors int, created_at timestamp_ntz, load string, batch_id string, year int",
        ("load", "batch_id", "year"),
        ("year", "date_id"),
        ("year", "date_id div 10000"),
    ),
    "dw.dim_calendar": TableSpec(
        "date_id date, year int, quarter int, month int, month_name string, week int, day int"
    ),
    "dw.dim_location": TableSpec("location_id bigint, country string, region string, city string"),
    "dw.dim_source": TableSpec("source_id bigint, source_name string"),
    "dw.fact_visitation": TableSpec(
        "raw_id bigint, date_id date, location_id bigint, source_id bigint, visitors int, created_at timestamp_ntz, load_id string, year int",
        ("year",),
        ("year", "date_id"),
    ),
    "analytics.monthly_visitors": TableSpec("total_visitors bigint, year int, month int", ("year", "month")),
}
#: Columns that a load may leave out: the file that a row stems from.
OPTIONAL = ("file",)
#: Beside the layers: rows set aside, learned models, which files were read, which loads began and ended, and the raw ids they handled.
LOGS = {
    "staging.quarantine": TableSpec(
        "id bigint, reference_date date, visitors int, origin string, created_at timestamp_ntz, broken array<string>, batch_id string",
        ("batch_id",),
    ),
    "analytics.daily_models": TableSpec(
        "series string, last_date date, products array<double>, targets array<double>, delivery string", ("delivery",)
    ),
    "log.feed_files": TableSpec(
        "file string, url string, fetched_at timestamp_ntz, is_arrivals boolean, run int, batch_id string", ("batch_id",)
    ),
    "log.visitation_loads": TableSpec("load_id string, finished boolean, id_block bigint, n_ids bigint, ids_hash bigint"),
}


def _struct(schema: str) -> T.StructType:
    return T.StructType.fromDDL(schema)


def _escaped(value: str) -> str:
    """A partition value as Spark writes it in a folder name."""
    return re.sub(r"[\x00-\x1f\"#%'*/:=?\\\x7f{\[\]^]", lambda c: f"%{ord(c[0]):02X}", value)


class Warehouse:
    """Layered Parquet tables under ``root``; ``setup`` is safe to repeat."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- layout ---------------------------------------------------------
    def path(self, name: str) -> str:
        layer, table = name.split(".", 1)
        return f"{self.root}/{layer}/{table}"

    def spec(self, name: str) -> TableSpec:
        return TABLES.get(name) or LOGS[name]

    def setup(self) -> "Warehouse":
        """Create every layer and empty table that does not exist yet."""
        for name, spec in TABLES.items():
            empty = self.spark.createDataFrame([], _struct(spec.schema))
            writer = empty.write.mode("ignore")
            if spec.partitions:
                writer = writer.partitionBy(*spec.partitions)
            writer.parquet(self.path(name))
        return self

    # -- reads ----------------------------------------------------------
    def exists(self, path: str) -> bool:
        """Whether ``path`` exists on its (Hadoop-compatible) file system."""
        jvm = self.spark.sparkContext._jvm
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))

    def read(self, name: str) -> DataFrame:
        """The table's rows; a table that was never written reads as empty.

        Existence is checked first so that an unwritten table never becomes a
        failed query (which would also trip the session's query listeners).
        """
        spec = self.spec(name)
        if not self.exists(self.path(name)):
            return self.spark.createDataFrame([], _struct(spec.schema))
        try:
            return self.spark.read.schema(_struct(spec.schema)).parquet(self.path(name))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], _struct(spec.schema))

    def count(self, name: str) -> int:
        return self.read(name).count()

    # -- writes ---------------------------------------------------------
    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        spec = self.spec(name)
        fields = _struct(spec.schema).fields
        if spec.derived:
            df = df.withColumn(spec.derived[0], F.expr(spec.derived[1]))
        missing = [c for c in OPTIONAL if c not in df.columns]
        out = df.select(*[(F.lit(None) if f.name in missing else F.col(f.name)).cast(f.dataType).alias(f.name) for f in fields])
        if spec.sort_by:
            out = out.sortWithinPartitions(*spec.sort_by)
        return out

    def append(self, name: str, df: DataFrame) -> int:
        """Append rows; returns how many were written (counted during the write)."""
        spec = self.spec(name)
        seen = Observation(f"append_{name}")
        counted = self._conform(name, df).observe(seen, F.count(F.lit(1)).alias("rows"))
        writer = counted.write.mode("append")
        if spec.partitions:
            writer = writer.partitionBy(*spec.partitions)
        writer.parquet(self.path(name))
        return int(seen.get.get("rows", 0))

    # -- work tables ------------------------------------------------------
    def work_path(self, label: str) -> str:
        """A fresh folder for an intermediate result of this run."""
        return f"{self.root}/_work/{label}-{uuid.uuid4().hex[:12]}"

    def materialize(self, df: DataFrame, label: str, by: tuple = ()) -> tuple[DataFrame, str]:
        """Write ``df`` to a work table, in a folder for each value of ``by``, and read it back (cuts lineage)."""
        path = self.work_path(label)
        df.write.mode("overwrite").partitionBy(*by).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), path

    def drop_work(self, path: str) -> None:
        """Delete a work table this run created (no-op where the file system is not reachable)."""
        if "/_work/" not in path:
            raise ValueError("only work tables can be dropped")
        try:
            jvm = self.spark.sparkContext._jvm
            hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
            fs = hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            fs.delete(hadoop_path, True)
        except Exception:
            pass

    def replace_batch(self, name: str, batch: dict[str, str], df: DataFrame) -> None:
        """Make ``df`` all that the table holds of a batch, also when it has no rows.

        ``batch`` names the value of each leading partition column, which every row
        of ``df`` has.
        """
        spec = self.spec(name)
        finer = spec.partitions[len(batch) :]
        if tuple(batch) != spec.partitions[: len(batch)]:
            raise ValueError(f"{name} is partitioned by {spec.partitions}, not by {tuple(batch)}")
        at = self.path(name) + "".join(f"/{c}={_escaped(v)}" for c, v in batch.items())
        held = [()] if not finer else []
        if finer and self.exists(at):
            own = self.read(name).where(self._of(batch))
            held = [tuple(r) for r in own.select(*finer).distinct().collect()]
        # Overwriting by partition leaves a partition without new rows as it was, so those are counted.
        rows = [F.count_if(F.struct(*finer) == F.struct(*map(F.lit, part)) if finer else F.lit(True)).alias(f"part{i}") for i, part in enumerate(held)]
        seen = Observation(f"replace_{name}")
        counted = self._conform(name, df).observe(seen, F.count(F.lit(1)).alias("rows"), *rows)
        counted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*spec.partitions).parquet(self.path(name))
        for i, part in enumerate(held):
            folder = at + "".join(f"/{c}={_escaped(str(v))}" for c, v in zip(finer, part, strict=True))
            if not seen.get.get(f"part{i}", 0) and self.exists(folder):
                self._conform(name, df).limit(0).drop(*spec.partitions).write.mode("overwrite").parquet(folder)

    @staticmethod
    def _of(batch: dict[str, str]) -> Column:
        """Whether a row belongs to the batch."""
        return functools.reduce(lambda a, b: a & b, [F.col(c) == F.lit(v) for c, v in batch.items()])

    def replace_parts(self, name: str, df: DataFrame) -> None:
        """Replace the partitions that ``df`` has rows for; all others stay as stored.  ``df`` must not read the table."""
        writer = self._conform(name, df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.spec(name).partitions).parquet(self.path(name))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace a whole table; ``df`` must not read the same table."""
        spec = self.spec(name)
        writer = self._conform(name, df).write.mode("overwrite")
        if spec.partitions:
            writer = writer.partitionBy(*spec.partitions)
        writer.parquet(self.path(name))

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Store a side report of a job run under ``reports/`` and return it read back."""
        path = f"{self.root}/reports/{name}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def sizes(self) -> DataFrame:
        """Row count of every table, one row per table."""
        rows = [(name, self.count(name)) for name in TABLES]
        return self.spark.createDataFrame(rows, "table_name string, rows bigint")
