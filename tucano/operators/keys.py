"""Surrogate keys.

Dimension members get dense ids from a deterministic, distributed numbering:
members are hashed into a fixed number of buckets, numbered inside each bucket
by a window partitioned on the bucket, and each bucket is shifted by the sizes
of the buckets before it.  Only the bucket sizes (at most ``buckets`` rows)
pass through a single task, so the numbering never funnels members into one
partition, and re-running on the same members gives the same ids.

Fact-sized tables use ``monotonically_increasing_id`` on top of the previous
maximum: ids are unique (the partition index is in the high bits even when a
task is retried) though not dense; such rows are written once and read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def current_max(df: DataFrame, id_col: str) -> int:
    """Largest id already used (0 for an empty table); a one-number action."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def assign_dense_ids(
    members: DataFrame,
    key_cols: list[str],
    id_col: str,
    start_after: int = 0,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Give each (distinct) member an id in ``start_after + 1 ...`` without gaps."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets)).cast("int")
    order = [F.col(c).asc_nulls_first() for c in key_cols]
    ranked = members.withColumn("_bucket", bucket).withColumn(
        "_rank", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    )
    sizes = ranked.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # At most `buckets` rows: a prefix sum over them is a bounded single-task step.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_bucket", "_offset")
    return (
        ranked.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_col, (F.lit(int(start_after)) + F.col("_offset") + F.col("_rank")).cast("bigint"))
        .drop("_bucket", "_rank", "_offset")
    )


def unique_row_ids(df: DataFrame, id_col: str, start_after: int = 0) -> DataFrame:
    """Unique (not dense) bigint ids above ``start_after`` for fact-sized rows."""
    return df.withColumn(id_col, F.lit(int(start_after) + 1) + F.monotonically_increasing_id())


def null_safe_condition(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond
