"""Hard negatives for contrastive training, streamed from sorted pair scores.

An anchor's positives are its nearest rows of the same label.  A hard negative
of a positive is a row of another label that scores a little below it: close
enough to teach something, far enough not to be a mislabelled positive.

* Scores are inner products of vectors rounded down to a grid, so they are whole
  numbers and every order is exact.
* Each block of rows first offers its best positives of every anchor.  With the
  anchor's positives known, each block then offers, for each of them, only its
  best rows in the window below: a combine before the shuffle that loses nothing.
* Every offer is packed into one key of anchor, descending score and id.
  Partitioned by anchor and sorted within partitions, the keys stream by once: a
  positive opens a window, and rows that fall into it leave as its negatives.  No
  anchor's rows are ever held together.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tucano.llm.vector_blocks import dealt, is_finite, matrix, meet
from tucano.session import stored

POSITIVES = 5
NEGATIVES = 3
#: The window of a positive with score p: negatives score from LOW to HIGH percent of p.
LOW_PERCENT = 50
HIGH_PERCENT = 95
#: Grid steps per unit of a vector's components.
GRID = 256

#: Anchor, inverted score, whether the row is a negative, id: as bytes they sort in the order the stream needs.
_KEY = struct.Struct(">QQBQ")
_HALF = 1 << 63
#: Anchors scored at once against a block.
_SLICE = 64
_NONE = np.iinfo(np.int64).min

FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def packed(anchor: int, score: int, negative: bool, row: int) -> bytes:
    """A key that sorts by anchor, descending score, positives first, then id."""
    return _KEY.pack(anchor + _HALF, _HALF - 1 - score, negative, row + _HALF)


def unpacked(key: bytes) -> tuple[int, int, bool, int]:
    anchor, score, negative, row = _KEY.unpack(key)
    return anchor - _HALF, _HALF - 1 - score, bool(negative), row - _HALF


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered vectors, exact wherever they fit 64 bits."""
    largest = np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * max(1, anchors.shape[1])
    if largest < 1 << 53:
        return (anchors @ rows.T).astype(np.int64)
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def _best(scores: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Line and column of each line's best scores, best first; ties go to the first column."""
    lines = np.arange(len(scores))
    for _ in range(min(most, scores.shape[1])):
        at = scores.argmax(axis=1)
        there = scores[lines, at] != _NONE
        yield lines[there], at[there]
        scores[lines, at] = _NONE


def _compared(rows: pd.DataFrame, anchors: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, pd.DataFrame, np.ndarray, np.ndarray]]:
    """Some anchors at a time: themselves, the rows by id, all scores, and where the labels are equal."""
    rows = rows.sort_values("row_id", kind="stable")
    grid, labels = np.floor(GRID * matrix(rows["vector"])), rows["label"].to_numpy()
    for at in range(0, len(anchors), _SLICE):
        some = anchors.iloc[at : at + _SLICE]
        scores = _scores(np.floor(GRID * matrix(some["vector"])), grid)
        yield some, rows, scores, some["label"].to_numpy()[:, None] == labels


def _own_positives(most: int):
    def offer(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        for some, by_id, scores, alike in _compared(rows, anchors):
            anchor, row = some["anchor_id"].to_numpy(), by_id["row_id"].to_numpy()
            open_to = np.where(alike & (anchor[:, None] != row), scores, _NONE)
            out += [np.stack([anchor[i], row[j], scores[i, j]]) for i, j in _best(open_to, most)]
        return pd.DataFrame(np.concatenate(out, axis=1).T, columns=["anchor_id", "positive_id", "score"])

    return offer


def _own_negatives(most: int, low: int, high: int):
    def offer(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        keys: set[bytes] = set()
        for some, by_id, scores, alike in _compared(rows, anchors):
            anchor, row = some["anchor_id"].to_numpy(), by_id["row_id"].to_numpy()
            others = np.where(alike, _NONE, scores)
            # Whole-number bounds of 100 * score within low * p and high * p.
            bounds = [[(-(-low * p // 100), high * p // 100) for p in map(int, x)] for x in some["positive_scores"]]
            for k in range(max(map(len, bounds))):
                least, largest = np.array([b[k] if k < len(b) else (1, 0) for b in bounds], np.int64).T[:, :, None]
                inside = np.where((others >= least) & (others <= largest), others, _NONE)
                for i, j in _best(inside, most):
                    keys.update(packed(*x) for x in zip(anchor[i].tolist(), scores[i, j].tolist(), [True] * len(i), row[j].tolist(), strict=True))
        return pd.DataFrame({"key": list(keys)})

    return offer


def negatives_in_order(keys: Iterable[bytes], most: int = NEGATIVES, low: int = LOW_PERCENT, high: int = HIGH_PERCENT) -> Iterator[tuple]:
    """Rows of :data:`FOUND` from sorted keys; holds the open positives of one anchor only."""
    current, opened = None, []
    for key in keys:
        anchor, score, negative, row = unpacked(key)
        if anchor != current:
            current, opened = anchor, []
        if not negative:
            opened.append([row, score, 0])
            continue
        for window in opened:
            positive, own, found = window
            if found < most and low * own <= 100 * score <= high * own:
                window[2] += 1
                yield anchor, positive, found + 1, row, own, score


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    low: int = LOW_PERCENT,
    high: int = HIGH_PERCENT,
) -> DataFrame:
    """The best ``negatives`` of each of the ``positives`` nearest rows of every anchor, as :data:`FOUND`.

    ``is_anchor`` picks the anchors among the rows.  Rows without id, label or
    vector, or with a component that is missing or not finite, take no part;
    vectors of different lengths never meet.  Equal scores go by the smaller id.
    Of anchors that share an id one is used, and rows with the anchor's id are
    no candidates; other repeated rows each count.  An anchor without positives,
    and a positive without rows in its window, gives no row; so does an empty
    table.  Other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & is_finite(F.col(vector)))
    columns = [F.col(key).cast("long").alias("row_id"), F.col(label).alias("label"), F.col(vector).alias("vector"), F.size(vector).alias("width")]
    rows = dealt(usable.select(*columns), "block", "row_id")
    anchors = usable.where(is_anchor).select(*columns).groupBy("row_id").agg(F.min(F.struct("width", "label", "vector")).alias("own"))
    anchors, parts = dealt(anchors.select(F.col("row_id").alias("anchor_id"), "own.*"), "part", "anchor_id")

    offered = meet(rows, (anchors, parts), _own_positives(positives), "anchor_id long, positive_id long, score long")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    chosen = stored(offered.withColumn("place", F.row_number().over(first)).where(F.col("place") <= positives), "positives")

    scores = chosen.groupBy("anchor_id").agg(F.collect_set("score").alias("positive_scores"))
    keys = meet(rows, (anchors.join(scores, "anchor_id"), parts), _own_negatives(negatives, low, high), "key binary")
    pairs = keys.rdd.map(lambda r: (bytes(r.key), None))
    pairs = pairs.union(chosen.rdd.map(lambda r: (packed(r.anchor_id, r.score, False, r.positive_id), None)))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = pairs.repartitionAndSortWithinPartitions(partitions, lambda k: zlib.crc32(k[:8]))
    found = in_order.mapPartitions(lambda part: negatives_in_order((k for k, _ in part), negatives, low, high))
    return spark.createDataFrame(found, FOUND, verifySchema=False)
