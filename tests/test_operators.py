"""Dimension operators: size-checked broadcasts, null-safe member merges and dense ids."""

from __future__ import annotations

from pyspark.sql import functions as F

from tucano.operators.dimensions import attach_keys, bounded_broadcast, estimated_bytes, merge_members
from tucano.operators.keys import assign_dense_ids


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_estimated_bytes_counts_text_and_rows(spark):
    dim = spark.createDataFrame([("ab", 1), ("cde", 2), (None, 3)], "name string, id bigint")
    assert estimated_bytes(dim) == 5 + 3 * (8 * 2 + 64)


def test_broadcast_only_within_the_bound(spark):
    dim = spark.createDataFrame([("a", 1), ("b", 2)], "name string, id bigint")
    assert _hinted(bounded_broadcast(dim))
    assert not _hinted(bounded_broadcast(dim, max_bytes=10))


def test_a_dimension_beyond_the_bound_is_not_broadcast_by_its_file_size_either(spark):
    facts, dim = spark.range(9), spark.range(5)
    joined = facts.join(bounded_broadcast(dim, max_bytes=10), "id")
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 5


def test_null_safe_merge_keeps_ids_and_adds_new_members(spark):
    existing = spark.createDataFrame([(1, "X", None), (2, "X", "a")], "loc_id bigint, country string, region string")
    candidates = spark.createDataFrame(
        [("X", None), ("X", "a"), ("X", ""), ("Y", None), ("Y", None)], "country string, region string"
    )
    fresh = merge_members(candidates, existing, ["country", "region"], "loc_id", null_safe=True).collect()
    assert sorted((r.country, r.region) for r in fresh) == [("X", ""), ("Y", None)]
    assert sorted(r.loc_id for r in fresh) == [3, 4]


def test_dense_ids_are_gapless_and_repeatable(spark):
    members = spark.range(1000).select((F.col("id") * 7).cast("string").alias("k"))
    first = {r.k: r.i for r in assign_dense_ids(members, ["k"], "i", start_after=10, buckets=16).collect()}
    again = {r.k: r.i for r in assign_dense_ids(members, ["k"], "i", start_after=10, buckets=16).collect()}
    assert sorted(first.values()) == list(range(11, 1011))
    assert first == again


def test_attach_keys_matches_null_parts(spark):
    facts = spark.createDataFrame([(1, "X", None), (2, "X", "a"), (3, "Z", "a")], "raw_id int, country string, region string")
    dim = spark.createDataFrame([(10, "X", None), (11, "X", "a")], "loc_id bigint, country string, region string")
    got = sorted((r.raw_id, r.loc_id) for r in attach_keys(facts, dim, ["country", "region"], null_safe=True).collect())
    assert got == [(1, 10), (2, 11)]
