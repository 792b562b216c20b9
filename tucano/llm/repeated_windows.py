"""Remove every byte of text covered by a long string that also stands elsewhere.

All suffixes of all texts are sorted only as deep as the threshold, by
most-significant-digit passes; a group that is still equal after the last pass is
exactly a repeated window.  Any digits that are a function of the window will do,
so the first ones are chosen to be shared by neighbouring windows:

1. The leading digit of a window is the place of its least 16-byte hash.  Windows
   in a row mostly agree on it and form a run, about one per 120 bytes.  A run
   found twice is settled whole.
2. Within a run, windows go by 48 offsets to that place; the bytes common to all
   48 are the next digit.  Where no other run has them, nothing can repeat.
3. Only what is left is ordered by whole windows.

Digits are compared as 64-bit hashes by :mod:`key_counts`, so a passage that a
third of all documents share costs one entry per block of documents.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.llm.byte_text import Slices, codes, mix, sliding_minimum
from tucano.llm.key_counts import in_blocks, in_order, key_totals, texts
from tucano.session import stored
from tucano.sources.tables import table_path

THRESHOLD_BYTES = 400
_GRAM = 16
_OFFSETS = 48
_PLACE = np.uint64(0xFFFFFFFF)


class Runs:
    """The runs of neighbouring windows of one text that share their leading digit."""

    def __init__(self, text: str | None, size: int):
        self.raw, self.size = codes(text), size
        self.hashes = Slices(self.raw)
        grams = self.hashes.windows(min(_GRAM, size))
        least = sliding_minimum((grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64), size - min(_GRAM, size) + 1)
        cuts = np.flatnonzero(np.diff(least)) + 1
        self.first = np.append(np.zeros(min(1, len(least)), np.int64), cuts)
        self.last = np.append(cuts - 1, np.full(min(1, len(least)), len(least) - 1))
        place = (least[self.first] & _PLACE).astype(np.int64)
        self.whole = mix(self.hashes(self.first, self.last + size) + np.uint64(1))
        # One entry per run and group of offsets that has windows in it.
        low, high = (place - self.last) // _OFFSETS, (place - self.first) // _OFFSETS
        self.run = np.repeat(np.arange(len(place)), high - low + 1)
        group = np.arange(len(self.run)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[self.run]
        self.to = np.minimum(self.last[self.run], place[self.run] - group * _OFFSETS)
        self.since = np.maximum(self.first[self.run], place[self.run] - group * _OFFSETS - _OFFSETS + 1)
        start = place[self.run] - group * _OFFSETS
        common = self.hashes(start, np.maximum(start, start + size - _OFFSETS + 1))
        self.common = mix(common + np.uint64(2) + group.astype(np.uint64))

    def windows(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows of the given entries."""
        counts = self.to[entries] - self.since[entries] + 1
        starts = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - self.since[entries], counts)
        return starts, mix(self.hashes(starts, starts + self.size) + np.uint64(3))


def _keys(runs: list[Runs]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([x for r in runs for x in (r.whole, r.common)] or [np.zeros(0, np.uint64)]), return_counts=True)


def _open(runs: list[Runs], totals: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per text: runs found twice, and entries to be ordered by whole windows."""
    (keys, _), (found, leads), out, sent = _keys(runs), in_order(totals), [], set()
    for r in runs:
        whole, common = np.searchsorted(keys, r.whole), np.searchsorted(keys, r.common)
        # Of equal runs one stands for all.
        speaks = leads[whole]
        for k in np.flatnonzero(speaks & (found[whole] > 1)):
            speaks[k] = (key := int(r.whole[k])) not in sent
            sent.add(key)
        out.append((found[whole] > 1, np.flatnonzero((found[common] > found[whole][r.run]) & speaks[r.run])))
    return out


def without_repeats(docs: DataFrame, size: int = THRESHOLD_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, the removed ``spans`` (start, end) and the ``kept`` bytes of each row.

    A byte goes if a string of ``size`` bytes over it also starts anywhere else,
    in the same text or another; all are judged on the input, so no copy stays.
    Texts shorter than ``size``, empty or missing ones keep all they have.
    Repeated rows are copies of each other.  Other columns are ignored.
    """
    blocks, bits = in_blocks(docs)

    def leading(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return _keys([Runs(x, size) for x in texts(rows)])

    def rest(rows: pd.DataFrame, totals: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        runs = [Runs(x, size) for x in texts(rows)]
        windows = [r.windows(entries)[1] for r, (_, entries) in zip(runs, _open(runs, totals), strict=True)]
        return np.unique(np.concatenate(windows or [np.zeros(0, np.uint64)]), return_counts=True)

    def cut(rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        runs = [Runs(x, size) for x in texts(rows)]
        opened = _open(runs, totals[totals["turn"] == 0])
        windows = [r.windows(entries) for r, (_, entries) in zip(runs, opened, strict=True)]
        keys, found = np.unique(np.concatenate([h for _, h in windows] or [np.zeros(0, np.uint64)])), in_order(totals[totals["turn"] == 1])[0]
        out = []
        for doc_id, r, (settled, _), (starts, hashes) in zip(rows["doc_id"], runs, opened, windows, strict=True):
            edges = np.zeros(len(r.raw) + 1, np.int64)
            starts = starts[found[np.searchsorted(keys, hashes)] > 1] if len(starts) else starts
            np.add.at(edges, np.append(r.first[settled], starts), 1)
            np.add.at(edges, np.append(r.last[settled], starts) + size, -1)
            gone = np.cumsum(edges[:-1]) > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]])))
            spans = [{"start": int(a), "end": int(b)} for a, b in zip(turns[::2], turns[1::2], strict=True)]
            out.append((None if pd.isna(doc_id) else int(doc_id), len(r.raw), spans, r.raw[~gone].tobytes()))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "spans", "kept"]).astype({"doc_id": "Int64"})

    first = stored(key_totals(blocks, bits, leading), "window-runs").withColumn("turn", F.lit(0))
    second = key_totals(blocks, bits, rest, known=first).withColumn("turn", F.lit(1))
    kind = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary"
    return blocks.groupBy("block").cogroup(first.union(second).groupBy("block")).applyInPandas(cut, kind)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What goes from every document, and a digest of what stays."""
    out = without_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
