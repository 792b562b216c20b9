"""Nearest neighbours by inner product over hierarchical navigable small-world graphs.

The vectors are dealt into shards, and each shard gets a graph of its own, built by
one task and stored as a row of flat arrays.  A query searches every shard; its
results are merged.

* Nodes are the distinct vectors of a shard, so copies can't crowd a node's
  neighbours.  Nodes are ordered by the highest layer they reach: layer ``l`` holds
  the first ``sizes[l]`` nodes, and its neighbours are one array of that many lines.
* One more component gives all vectors of a shard the same length, which makes the
  largest inner product the smallest distance, so the graph serves any lengths.
* Nodes are inserted, and queries answered, many at a time: each step expands one
  node for every query that is still searching.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tucano.llm.vector_blocks import dealt, is_finite, matrix, meet
from tucano.session import stored
from tucano.sources.tables import table_path

NEAREST = 20
#: Neighbours that a node chooses in a layer; the lowest layer keeps twice as many.
LINKS = 16
#: Candidates held while a node is inserted, and while a query is answered.
BUILD_WIDTH = 64
SEARCH_WIDTH = 160
#: Vectors per graph.
SHARD_ROWS = 8192
#: Nodes inserted, or queries answered, at a time.
BATCH = 512


@dataclass
class Graph:
    """Nodes by descending layer, and for each layer its nodes' neighbours (-1: none), the lowest layer first."""

    nodes: np.ndarray
    layers: list[np.ndarray]


def _search(nodes: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``width`` near nodes of each query in one layer, nearest first (-1: none), and their inner products."""
    n = len(queries)
    seen = np.zeros((n, len(links) + 1), bool)
    seen[:, -1] = True  # where missing neighbours (-1) point
    lines = np.arange(n)
    found = np.full((n, width), -1, np.int32)
    found[:, : entries.shape[1]] = entries[:, :width]
    near = np.where(found >= 0, np.einsum("qwd,qd->qw", nodes[found], queries), -np.inf).astype(np.float32)
    seen[lines[:, None], found] = True
    closed = found < 0
    while len(lines):
        best = np.where(closed[lines], -np.inf, near[lines]).argmax(axis=1)
        go = ~closed[lines, best]
        lines, best = lines[go], best[go]
        closed[lines, best] = True
        ahead = links[found[lines, best]]
        fresh = ~seen[lines[:, None], ahead]
        seen[lines[:, None], ahead] = True
        scores = np.where(fresh, np.matmul(nodes[ahead], queries[lines, :, None])[:, :, 0], -np.inf)
        # Keep the best; those dropped are farther than all that is kept.
        both = np.concatenate([near[lines], scores], axis=1)
        keep = np.argpartition(-both, width - 1, axis=1)[:, :width]
        near[lines] = np.take_along_axis(both, keep, 1)
        found[lines] = np.take_along_axis(np.concatenate([found[lines], ahead], axis=1), keep, 1)
        closed[lines] = np.take_along_axis(np.concatenate([closed[lines], ~fresh], axis=1), keep, 1)
    order = np.argsort(-near, axis=1, kind="stable")
    near = np.take_along_axis(near, order, 1)
    return np.where(near > -np.inf, np.take_along_axis(found, order, 1), -1), near


def _chosen(nodes: np.ndarray, of: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
    """Neighbours of each node of ``of``: near candidates (nearest first) that lie nearer to it than to one already chosen.

    Places left over go to the nearest of the rest.
    """
    there = candidates >= 0
    vectors = nodes[candidates]
    own = np.where(there, np.einsum("qcd,qd->qc", vectors, nodes[of]), -np.inf)
    between = np.matmul(vectors, vectors.transpose(0, 2, 1))
    taken = np.zeros(candidates.shape, bool)
    count = np.zeros(len(of), np.int64)
    for c in range(candidates.shape[1]):
        shadowed = (taken & (between[:, c] > own[:, c, None])).any(axis=1)
        taken[:, c] = there[:, c] & ~shadowed & (count < most)
        count += taken[:, c]
    # Chosen ones first, then the rest, each in the given order.
    order = np.argsort(np.where(taken, 0, np.where(there, 1, 2)), axis=1, kind="stable")[:, :most]
    out = np.full((len(of), most), -1, np.int32)
    out[:, : order.shape[1]] = np.take_along_axis(candidates, order, 1)
    return out


def _by_nearness(nodes: np.ndarray, of: np.ndarray, candidates: np.ndarray, most: int) -> np.ndarray:
    """The nearest distinct candidates of each node, itself left out."""
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == of[:, None]] = -1
    near = np.where(candidates >= 0, np.einsum("qcd,qd->qc", nodes[candidates], nodes[of]), -np.inf)
    return np.take_along_axis(candidates, np.argsort(-near, axis=1, kind="stable")[:, :most], 1)


def _insert(nodes: np.ndarray, links: np.ndarray, new: np.ndarray, candidates: np.ndarray, most: int) -> None:
    """Link new nodes with near candidates, both ways; a full node chooses anew."""
    chosen = _chosen(nodes, new, candidates, most)
    links[new, :most] = chosen
    back_to, back_from = chosen.ravel(), np.repeat(new, most).astype(np.int32)
    back_to, back_from = back_to[back_to >= 0], back_from[back_to >= 0]
    order = np.argsort(back_to, kind="stable")
    back_to, back_from = back_to[order], back_from[order]
    hit, first, times = np.unique(back_to, return_index=True, return_counts=True)
    place = np.arange(len(back_to)) - np.repeat(first, times)
    room = links.shape[1]
    while len(hit):  # a node that many new ones chose takes them up in turns
        now = place < room
        offered = np.full((len(hit), room), -1, np.int32)
        offered[np.searchsorted(hit, back_to[now]), place[now]] = back_from[now]
        for at in range(0, len(hit), BATCH):
            some = hit[at : at + BATCH]
            near = _by_nearness(nodes, some, np.concatenate([links[some], offered[at : at + BATCH]], axis=1), 2 * room)
            links[some] = _chosen(nodes, some, near, room)
        back_to, back_from, place = back_to[~now], back_from[~now], place[~now] - room
        hit = np.unique(back_to)


def build(vectors: np.ndarray, seed: int = 1) -> tuple[Graph, np.ndarray]:
    """The graph of distinct vectors, and the order of its nodes among them."""
    n = len(vectors)
    heights = np.floor(-np.log(1 - np.random.default_rng(seed).random(n)) / np.log(LINKS)).astype(int)
    order = np.argsort(-heights, kind="stable")
    nodes = level_lengths(vectors[order])
    sizes = [int((heights >= layer).sum()) for layer in range(heights.max(initial=0) + 1)]
    layers: list[np.ndarray] = []
    for layer, size in reversed(list(enumerate(sizes))):  # from the top, so that all upper layers are complete
        room = LINKS if layer else 2 * LINKS
        links = np.full((size, room), -1, np.int32)
        for at in range(0, size, BATCH):
            new = np.arange(at, min(at + BATCH, size))
            among = np.broadcast_to(new.astype(np.int32), (len(new), len(new)))
            if at:
                entries = _descend(nodes, layers, nodes[new])
                before, _ = _search(nodes, links[:at], nodes[new], np.where(entries < at, entries, 0), BUILD_WIDTH)
                among = np.concatenate([before, among], axis=1)
            _insert(nodes, links, new, _by_nearness(nodes, new, among, BUILD_WIDTH), LINKS)
        layers.insert(0, links)
    return Graph(nodes, layers), order


def level_lengths(vectors: np.ndarray) -> np.ndarray:
    """The vectors with one more component that gives all the length of the longest."""
    squares = (vectors**2).sum(axis=1)
    return np.column_stack([vectors, np.sqrt(squares.max(initial=0) - squares)]).astype(np.float32)


def _descend(nodes: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where each query enters the layer below ``layers``: the nearest node found in each layer above."""
    at = np.zeros((len(queries), 1), np.int32)
    for links in reversed(layers):
        at = _search(nodes, links, queries, at, 4)[0][:, :1]
    return at


def search(graph: Graph, queries: np.ndarray, width: int) -> np.ndarray:
    """Up to ``width`` near nodes of each query, nearest first (-1: none)."""
    longest = np.sqrt((queries**2).sum(axis=1, keepdims=True))
    asked = np.column_stack([queries / np.where(longest > 0, longest, 1), np.zeros(len(queries))]).astype(np.float32)
    return _search(graph.nodes, graph.layers[0], asked, _descend(graph.nodes, graph.layers[1:], asked), width)[0]


_INDEX = "block int, width int, ids binary, starts binary, vectors binary, layers array<binary>"


def index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, int]:
    """One row per shard with its graph as flat arrays, stored; and the number of shards.

    ``ids`` holds the rows of node ``i`` from ``starts[i]`` to ``starts[i + 1]``, by id.
    """
    rows = vectors.where(F.col(key).isNotNull() & is_finite(F.col(vector)) & F.exists(vector, lambda x: x != 0))
    rows, shards = dealt(rows.select(F.col(key).cast("long").alias("row_id"), F.col(vector).alias("vector"), F.size(vector).alias("width")), "block", "row_id", shard_rows)

    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        own = matrix(rows["vector"]) + 0.0  # no negative zeros, so that equal vectors are equal bytes
        distinct, of = np.unique(own, axis=0, return_inverse=True)
        graph, order = build(distinct)
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        node, ids = place[of.ravel()], rows["row_id"].to_numpy()
        by_node = np.lexsort((ids, node))
        starts = np.searchsorted(node[by_node], np.arange(len(order) + 1))
        arrays = [ids[by_node].tobytes(), starts.tobytes(), distinct[order].tobytes(), [x.tobytes() for x in graph.layers]]
        return pd.DataFrame([[rows["block"].iloc[0], rows["width"].iloc[0], *arrays]], columns=[x.split(" ")[0] for x in _INDEX.split(", ")])

    return stored(rows.groupBy("block", "width").applyInPandas(shard, _INDEX), "graphs"), shards


def _answers(most: int, width: int):
    def answer(shards: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = []
        for shard in shards.itertuples():
            ids, starts = np.frombuffer(shard.ids, np.int64), np.frombuffer(shard.starts, np.int64)
            vectors = np.frombuffer(shard.vectors, np.float64).reshape(len(starts) - 1, -1)
            layers = [np.frombuffer(x, np.int32) for x in shard.layers]
            layers = [x.reshape(-1, LINKS * (2 if i == 0 else 1)) for i, x in enumerate(layers)]
            graph = Graph(level_lengths(vectors), layers)
            for at in range(0, len(queries), BATCH):
                some = queries.iloc[at : at + BATCH]
                query_ids, asked = some["query_id"].to_numpy(), matrix(some["vector"])
                found = search(graph, asked, width)
                line, column = np.nonzero(found >= 0)
                node = found[line, column]
                score = np.einsum("nd,nd->n", vectors[node], asked[line])
                # One row more than asked for of each node: the query's own may be among them.
                times = np.minimum(starts[node + 1] - starts[node], most + 1)
                copy = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                line, score, row = np.repeat(line, times), np.repeat(score, times), ids[np.repeat(starts[node], times) + copy]
                other = row != query_ids[line]
                line, score, row = line[other], score[other], row[other]
                order = np.lexsort((row, -score, line))
                line, score, row = line[order], score[order], row[order]
                first = np.arange(len(line)) - np.searchsorted(line, line) < most
                out.append(pd.DataFrame({"query_id": query_ids[line[first]], "vec_id": row[first], "score": score[first]}))
        return pd.concat(out)

    return answer


def nearest(
    vectors: DataFrame, is_query: Column, most: int = NEAREST, width: int = SEARCH_WIDTH, key: str = "vec_id", vector: str = "embedding", shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the rows found nearest to each query by inner product, ``most`` at most.

    ``is_query`` picks the queries among the rows; a row is no candidate of its own
    query.  Equal scores go by the smaller id.  Rows without an id or vector, with a
    component that is missing or not finite, or with zeros only, take no part, and
    vectors of different lengths never meet.  Of queries that share an id one is
    used; other repeated rows each count.  An empty table gives no rows.  Other
    columns are ignored.  The search is approximate: a larger ``width`` finds more.
    """
    graphs, shards = index(vectors, key, vector, shard_rows)
    usable = vectors.where(is_query & F.col(key).isNotNull() & is_finite(F.col(vector)) & F.exists(vector, lambda x: x != 0))
    queries = usable.groupBy(F.col(key).cast("long").alias("query_id")).agg(F.min(vector).alias("vector"))
    asked = dealt(queries.withColumn("width", F.size("vector")), "part", "query_id")
    found = meet((graphs, shards), asked, _answers(most, max(width, most + 1)), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(table_path(tables_dir, "embeddings")), F.col("vec_id") % 20 == 0)
