"""Exact Jaccard self-join on word shingles, skipping work by relations between sets.

Two texts link when their sets of distinct five-word shingles have a Jaccard
similarity of at least 80%.  The join never lists all pairs of a group:

* A shingle found in one document only cannot be shared.  A set with fewer
  shared shingles than 80% of its size links with nothing and leaves at once.
* Equal sets are joined once, as one set.
* An index lists, for the rest, the rare end of each set (any similar pair
  meets there) with the positions of the shingles, and skips entries whose
  position or size leaves too little room for the overlap needed.
* Answers are derived from a similar set's answer: each index list is first
  compared with a single hub.  Sets found to belong together are one
  component from then on, and lists within one component are never read
  again.  Only entries of one list in different components are still compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.llm.byte_text import Slices, codes, mix, word_hashes
from tucano.llm.components import components
from tucano.llm.key_counts import in_blocks, in_order, key_totals, leading, texts
from tucano.session import stored
from tucano.sources.tables import table_path

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Rounds in which each index list is compared with one hub before the rest is compared in full.
HUB_ROUNDS = 2

_SETS = "doc_id long, row_key long, n_shingles long, node long, shingles binary, prefix array<long>, spread double"


def row_key() -> Column:
    """A hash that tells rows apart by id and text; repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word runs; a shorter text is one run, an empty one none."""
    hashes = word_hashes(codes(text, lower=True))
    return np.unique(Slices(hashes).windows(min(words, len(hashes)))) if len(hashes) else hashes


def _needed(size: int, percent: int) -> int:
    """Least overlap of a set of this size with any set similar to it."""
    return -(-size * percent // 100)


def similar_sets(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Size of each document's shingle set; for sets that may link also its hash, shingles and rare end."""
    blocks, bits = in_blocks(docs.select("doc_id", "text", row_key().alias("row_key")), "row_key")

    def counted(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        sets = [np.unique(leading(shingle_set(x, words), bits)) for x in texts(rows)]
        return np.unique(np.concatenate(sets), return_counts=True)

    def kept(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        sets = [shingle_set(x, words) for x in texts(rows)]
        keys, found = np.unique(leading(np.concatenate(sets), bits)) if sets else np.zeros(0, np.uint64), in_order(totals)[0]
        out = []
        for doc_id, row, own in zip(rows["doc_id"], rows["row_key"], sets, strict=True):
            n = len(own)
            holders = found[np.searchsorted(keys, leading(own, bits))]
            row = [None if pd.isna(doc_id) else int(doc_id), row, n, None, None, None, None]
            if n and np.count_nonzero(holders > 1) >= _needed(n, percent):
                order = np.lexsort((own, holders))[: n - _needed(n, percent) + 1]
                row[3:] = int(mix(own).sum().astype(np.int64)), own.tobytes(), own[order].astype(np.int64), np.log(holders).mean()
            out.append(row)
        return pd.DataFrame(out, columns=["doc_id", "row_key", "n_shingles", "node", "shingles", "prefix", "spread"]).astype({"doc_id": "Int64", "node": "Int64"})

    totals = key_totals(blocks, bits, counted, np.uint32)
    return blocks.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(kept, _SETS)


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar, by their exact overlap."""

    def check(batches):
        for rows in batches:
            keep = []
            for x, y in zip(rows["of_a"], rows["of_b"], strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield rows.loc[keep, ["a", "b"]]

    # Only the sets that are compared move; few pairs are sent to them, many meet them by hash.
    sets = sets.join(pairs.select(F.explode(F.array("a", "b")).alias("node")), "node", "left_semi")
    a, b = (sets.select(F.col("node").alias(k), F.col("shingles").alias(f"of_{k}")) for k in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "of_a", "of_b").mapInPandas(check, "a long, b long")


def _room(a: str, b: str, percent: int):
    """Whether the entries' sizes and positions leave room for the overlap a similar pair has."""
    most = F.least(F.expr(f"{a}.size - {a}.position"), F.expr(f"{b}.size - {b}.position"))
    return (100 + percent) * most >= percent * F.expr(f"{a}.size + {b}.size")


def linked_components(sets: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``node, component`` of distinct sets: connected components of the similarity links."""
    unique = stored(sets.where("node is not null").groupBy("node").agg(F.first("shingles").alias("shingles"), F.first("prefix").alias("prefix"), F.first("spread").alias("spread")), "distinct-sets")
    entries = unique.select("node", "spread", (F.octet_length("shingles") / 8).cast("int").alias("size"), F.posexplode("prefix").alias("position", "shingle"))
    entries = stored(entries, "index")
    labels = unique.select("node", F.col("node").alias("component"))
    links: DataFrame | None = None
    for turn in range(HUB_ROUNDS + 1):
        entry = F.struct("component", "node", "size", "position")
        # The text that others were copied from has the most widely held shingles; later hubs are drawn.
        rank = F.col("spread") if turn == 0 else F.xxhash64("node", F.lit(turn)).cast("double")
        lists = entries.join(labels, "node").select("shingle", rank.alias("rank"), entry.alias("x"))
        hub = F.max(F.struct("rank", "x"))["x"]
        hubs = lists.groupBy("shingle").agg(hub.alias("y"), F.min("x.component").alias("low"), F.max("x.component").alias("high"))
        hubs = hubs.where("low < high").select("shingle", "y")
        if turn == HUB_ROUNDS:
            hubs = lists.join(hubs.select("shingle"), "shingle", "left_semi").select("shingle", F.col("x").alias("y"))
        pairs = lists.join(hubs, "shingle").where("x.component <> y.component").where(_room("x", "y", percent))
        pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
        pairs = stored(pairs, "candidates")
        found = stored(_similar(pairs, unique, percent), "links")
        if found.isEmpty():
            continue
        links = found if links is None else links.union(found)
        merged = components(links)
        labels = unique.select("node").join(merged, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
        labels = stored(labels, "labels")
    return labels


def jaccard_components(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  A text without words (or no text) has an empty
    set and links with nothing.  Repeated rows each give a row; a null
    ``doc_id`` takes part but names a component only by its other members.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    sets = stored(similar_sets(docs, words, percent), "shingle-sets")
    members = sets.select("doc_id", "n_shingles", "node").where("node is not null").join(linked_components(sets, percent), "node")
    smallest = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    linked = members.join(smallest, "component").select("doc_id", "n_shingles", "component_id")
    return linked.union(sets.where("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """``docs`` with one row of each component of similar texts, the one with the smallest ``doc_id``.

    Rows without words stay.  All columns are kept.
    """
    sets = stored(similar_sets(docs, words, percent), "shingle-sets")
    members = sets.select("doc_id", "row_key", "node").where("node is not null").join(linked_components(sets, percent), "node")
    members = members.groupBy("component", "row_key").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))["row_key"]
    stays = members.groupBy("component").agg(first.alias("row_key"))
    # A row that stays and occurs once is left alone; the others leave, and one of each repeated row returns.
    once = members.where("n = 1").join(stays.select("row_key"), "row_key", "left_semi")
    leave = stored(members.select("row_key").join(once, "row_key", "left_anti"), "repeated-rows")
    back = stored(members.where("n > 1").join(stays.select("row_key"), "row_key", "left_semi").select("row_key"), "returning-rows")
    marked = docs.select(F.struct(*docs.columns).alias("row"), row_key().alias("row_key"))
    returning = marked.join(back, "row_key", "left_semi").groupBy("row_key").agg(F.first("row").alias("row"))
    return marked.join(leave, "row_key", "left_anti").select("row.*").union(returning.select("row.*"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return jaccard_components(spark.read.parquet(table_path(tables_dir, "documents")))
