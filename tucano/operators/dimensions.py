"""Dimension maintenance: insert members that are not present yet.

Loads follow insert-if-absent rules (``INSERT ... ON CONFLICT DO NOTHING``): existing
members keep their ids, unseen members are added once.  Here that is a
distinct, a (null-safe) anti-join against the current members, and dense ids
numbered after the current maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tucano.operators.keys import assign_dense_ids, current_max

# Dimensions whose estimated size is above this many bytes are joined with a
# shuffle (adaptive execution splits skewed partitions) rather than broadcast.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Per-row cost beyond the text itself: fixed-width slots and hash-table entry.
_ROW_OVERHEAD_BYTES = 64


def new_members(candidates: DataFrame, existing: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Distinct candidate keys that the existing dimension does not hold."""
    distinct = candidates.select(*keys).distinct()
    if null_safe:
        # <=> keys plan as a hash join on (coalesce(k), isnull(k)) pairs.
        cond = None
        for k in keys:
            term = distinct[k].eqNullSafe(existing[k])
            cond = term if cond is None else cond & term
        return distinct.join(existing.select(*keys), cond, "left_anti")
    return distinct.join(existing.select(*keys), keys, "left_anti")


def merge_members(
    candidates: DataFrame,
    existing: DataFrame,
    keys: list[str],
    id_col: str,
    null_safe: bool = False,
) -> DataFrame:
    """New members with ids above every existing id (existing rows untouched)."""
    start = current_max(existing, id_col)
    fresh = new_members(candidates, existing, keys, null_safe)
    return assign_dense_ids(fresh, keys, id_col, start)


def estimated_bytes(dim: DataFrame) -> int:
    """Size of a table once built into a broadcast hash relation, from one aggregate.

    Counts rows and sums the UTF-8 length of every string column, adding a
    fixed per-column and per-row cost; a measured bound, not a statistics guess.
    """
    strings = [f.name for f in dim.schema.fields if isinstance(f.dataType, T.StringType)]
    text = sum((F.coalesce(F.octet_length(c), F.lit(0)).cast("bigint") for c in strings), F.lit(0).cast("bigint"))
    row = dim.agg(F.count(F.lit(1)).alias("n"), F.sum(text).alias("text")).first()
    n, text_bytes = int(row["n"]), int(row["text"] or 0)
    return text_bytes + n * (8 * len(dim.columns) + _ROW_OVERHEAD_BYTES)


def bounded_broadcast(dim: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast a dimension only when its measured size is within the bound.

    A larger one is merged: left to itself, Spark goes by the size of compressed
    files and may still send millions of rows through the driver.
    """
    return F.broadcast(dim) if estimated_bytes(dim) <= max_bytes else dim.hint("merge")


def attach_keys(facts: DataFrame, dim: DataFrame, keys: list[str], null_safe: bool = False) -> DataFrame:
    """Inner-join facts to a dimension on natural keys, keeping the dimension id columns."""
    side = bounded_broadcast(dim)
    if null_safe:
        cond = None
        for k in keys:
            term = facts[k].eqNullSafe(side[k])
            cond = term if cond is None else cond & term
        joined = facts.join(side, cond, "inner")
        return joined.drop(*[side[k] for k in keys])
    return facts.join(side, keys, "inner")
