"""The corpus pipeline on small landed tables."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tucano.llm import key_counts
from tucano.session import stored


def test_each_stage_keeps_the_columns_and_works_on_what_is_left(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, small_dir), "stage")
        sizes.append(docs.count())
        assert name == "sharding" or docs.columns == columns
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0.5 * sizes[0]
    assert sizes[4] == sizes[5] == docs.select("shard", "slot").distinct().count()
    assert docs.columns == [*columns, "shard", "slot"] and docs.where("text is not null").count() > 0


ODD = "doc_id long, text string, lang string, source string, n_chars long, domain string, leaks string, copies string, rate string, doc string, number string, row string, _copy string, score string"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_takes_odd_rows(spark, small_dir, name, stage):
    """Missing, empty and repeated rows stay but for copies; own columns keep their values; an empty table gives one."""
    text = "una frase limpia sobre el museo de la ciudad y sus jardines antiguos"
    rows = [(1, text), (1, text), (2, ""), (3, None), (None, None), (None, "short"), (4, "word " * 30_000)]
    docs = spark.createDataFrame([(i, t, *(["es", "web", 7] if i else [None] * 3), *"abcdefghi") for i, t in rows], ODD)
    out = stored(stage(spark, docs, small_dir), "stage")
    found = out.collect()
    assert set(docs.columns) <= set(out.columns) and all(tuple(r)[5:14] == tuple("abcdefghi") for r in found)
    assert {(r.doc_id, r.text) for r in found} == set(rows) or name == "mixing"
    assert stored(stage(spark, docs.where("false"), small_dir), "stage").isEmpty()


def test_blocks_stay_small_whatever_the_corpus(spark, monkeypatch):
    """A larger corpus has more blocks, not larger ones."""
    monkeypatch.setattr(key_counts, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(key_counts, "LEAST_BLOCKS", 2)
    for n in (100, 3000):
        docs = spark.range(n).selectExpr("id as doc_id", "repeat('x', 100) as text")
        blocks, _ = key_counts.in_blocks(docs)
        assert max(r["count"] for r in blocks.groupBy("block").count().collect()) < 60
