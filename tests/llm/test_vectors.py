"""Hard negatives and nearest neighbours against brute force over all pairs; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tucano.llm import small_world
from tucano.llm.hard_negatives import hard_negatives, packed, unpacked

ROWS = "vec_id long, embedding array<double>, label int, score string, block string, rank string"


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors of several lengths, many copies of one, equal scores, and rows that take no part."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(6, 12))
    out = [(i, (centres[i % 6] + draw.normal(scale=0.6, size=12)).tolist(), i % 3) for i in range(900)]
    out += [(i, out[5][1], 1 + i % 2) for i in range(900, 1000)]
    out += [(1000 + i, [float(k == i) for k in range(12)], 0) for i in range(12)]
    odd = [(2000, None, 1), (2001, [1.0] * 11 + [None], 1), (2002, [float("nan")] * 12, 1), (2003, [float("inf")] * 12, 1), (None, [1.0] * 12, 1)]
    odd += [(2010, [1.0] * 12, None), (2020, [0.0] * 12, 2), (2025, [1.0, 2.0], 1), (2026, [1.0, 1.0], 1), (2027, [1.0, 1.5], 0)]
    return out + odd


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], ROWS).repartition(5)


def usable(rows):
    return [r for r in rows if r[0] is not None and r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]


def test_hard_negatives_match_brute_force(vectors, rows):
    own = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label in usable(rows) if label is not None]
    wanted = set()
    for anchor, v, label in own:
        if anchor % 25:
            continue
        ranked = sorted((-int(v @ w), i, other) for i, w, other in own if i != anchor and len(w) == len(v))
        for score, positive, _ in [x for x in ranked if x[2] == label][:5]:
            inside = [x for x in ranked if x[2] != label and 50 * -score <= 100 * -x[0] <= 95 * -score][:3]
            wanted |= {(anchor, positive, rank, x[1], -score, -x[0]) for rank, x in enumerate(inside, 1)}
    found = [tuple(r) for r in hard_negatives(vectors, F.col("vec_id") % 25 == 0).collect()]
    assert len(found) == len(wanted) > 100 and set(found) == wanted


def test_packed_keys_sort_by_anchor_then_falling_score():
    keys = [(a, s, n, i) for a in (-3, 0, 7) for s in (-5, 0, 1 << 40) for n in (False, True) for i in (-1, 0, 1 << 50)]
    assert [unpacked(k) for k in sorted(packed(*k) for k in keys)] == sorted(keys, key=lambda k: (k[0], -k[1], k[2], k[3]))


@pytest.mark.parametrize("shard_rows", [200, 8192])
def test_nearest_rows_are_found(vectors, rows, shard_rows):
    own = [(i, np.array(v)) for i, v, _ in usable(rows) if any(v)]
    found = {}
    for r in small_world.nearest(vectors, F.col("vec_id") % 5 == 0, most=20, shard_rows=shard_rows).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = total = 0
    for query, v in own:
        if query % 5:
            continue
        scores = {i: float(v @ w) for i, w in own if i != query and len(w) == len(v)}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:20]
        got = found.pop(query)
        assert [x[0] for x in got] == list(range(1, len(best) + 1))
        assert all(abs(scores[i] - s) < 1e-9 for _, i, s in got) and [x[2] for x in got] == sorted((x[2] for x in got), reverse=True)
        # Nodes with equal scores may stand for each other.
        hits += sum(s >= scores[best[-1]] - 1e-9 for _, _, s in got)
        total += len(best)
    assert not found and hits >= 0.95 * total


def test_empty_tables_give_no_rows(vectors):
    none = vectors.where("false")
    assert hard_negatives(none, F.lit(True)).isEmpty() and small_world.nearest(none, F.lit(True)).isEmpty()
    assert hard_negatives(vectors, F.lit(False)).isEmpty() and small_world.nearest(vectors, F.lit(False)).isEmpty()
