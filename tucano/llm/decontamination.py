"""Find benchmark items that leaked into documents, also with a few words changed.

Texts are compared as sequences of lower-cased words.  An item leaks where a
stretch of a document is within an edit distance of 20% of the item's words.

1. An edit breaks at most three of the item's runs of three words, so such a
   stretch still shares 40% of them, less two.  Where a document shares that
   many, the shared runs give the windows, each as long as its item.
2. A random walk embeds windows and items so that few edits become few
   differing coordinates (Chakraborty, Goldenberg and Koucky): at each step the
   current word is written out, and a coin drawn from the step and the word
   decides whether to go on to the next.
3. Coordinates sampled from the embedding, several times over with fresh coins,
   are bucket keys; a window goes on with the items it meets in any bucket.
4. The exact edit distance over the place decides.

The benchmark is read in parts of bounded size, each sent to all tasks; every
document is searched whole and stays where it is.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.llm.byte_text import Slices, codes, mix, word_hashes
from tucano.sources.tables import table_path

EDIT_PERCENT = 20
#: Words in a row that are looked up first; shorter items are looked up as a whole.
ANCHOR_WORDS = 3
#: Coordinates sampled from each repetition of the embedding, one after the other:
#: walks that came together again stay so up to the next edit.
SAMPLED = 3
#: Repetitions of the embedding.
REPETITIONS = 40
#: Items sent to the tasks at once.
PART_ITEMS = 20_000
#: Windows of a text embedded at once.
PART_WINDOWS = 4096

_LEAKS = "array<struct<item_id: long, start: int, words: int, distance: int>>"


def embed_keys(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Bucket keys of the windows ``words[start : start + size]``: one row per window, one column per repetition."""
    rng, turns = np.random.default_rng(size), REPETITIONS
    # A walk moves on every other step on average, so early steps are reached by all windows.
    steps = rng.integers(0, max(1, 3 * size // 2), (turns, 1)) + np.arange(SAMPLED)
    at = np.zeros((len(starts), turns), np.int64)
    keys = np.zeros((len(starts), turns), np.uint64)
    coins = rng.integers(0, 1 << 63, turns, dtype=np.uint64)
    padded = np.append(words, np.uint64(0))
    for step in range(int(steps.max()) + 1):
        symbol = np.where(at < size, padded[np.minimum(starts[:, None] + at, len(words))], np.uint64(0))
        taken = (steps == step).sum(axis=1)
        for _ in range(taken.max()):
            keys = np.where(taken > 0, mix(keys * np.uint64(31) + symbol + np.uint64(1)), keys)
            taken = taken - 1
        at += (mix(symbol ^ coins ^ np.uint64(step)) >> np.uint64(63)).astype(np.int64)
    return mix(keys ^ coins)


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Least edit distance of ``item`` to any stretch of ``text``, with its start and end."""
    columns = np.arange(len(text) + 1)
    row, origin = np.zeros(len(text) + 1, np.int64), columns.copy()
    for i, word in enumerate(item):
        change = row[:-1] + (text != word)
        drop = row[1:] + 1
        new = np.append(i + 1, np.minimum(change, drop))
        source = np.append(0, np.where(change <= drop, origin[:-1], origin[1:]))
        # Words inserted in the text: the least value to the left plus the distance to it.
        shifted = (new - columns) * (len(text) + 1) + columns
        least = np.minimum.accumulate(shifted) % (len(text) + 1)
        row, origin = new[least] + columns - least, source[least]
    end = int(row.argmin())
    return int(row[end]), int(origin[end]), end


def _runs(places: list[int], gap: int) -> Iterator[tuple[int, int]]:
    """First and last of the ascending ``places`` in each run without a step above ``gap``."""
    first = last = places[0]
    for place in places[1:]:
        if place - last > gap:
            yield first, last
            first = place
        last = place
    yield first, last


class Items:
    """Benchmark items with their anchors and buckets."""

    def __init__(self, items: list[tuple[int, str]], percent: int):
        self.percent, self.words, self.ids = percent, [], []
        grams, self.buckets = defaultdict(list), defaultdict(list)
        for item_id, text in items:
            words = word_hashes(codes(text, lower=True))
            if not len(words):
                continue
            k = len(self.words)
            self.ids.append(item_id)
            self.words.append(words)
            for offset, gram in enumerate(Slices(words).windows(min(ANCHOR_WORDS, len(words)))):
                grams[int(gram)].append((k, offset))
            for turn, key in enumerate(embed_keys(words, np.zeros(1, np.int64), len(words))[0]):
                self.buckets[len(words), turn, int(key)].append(k)
        self.grams = dict(grams)
        self.sizes = sorted({min(ANCHOR_WORDS, len(w)) for w in self.words})
        self.seen = np.zeros(1 << 20, bool)
        self.seen[np.array([g >> 44 for g in self.grams], np.int64)] = True

    def leaks(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """``(item_id, first word, words, distance)`` of each item in the text, its best place only."""
        words = word_hashes(codes(text, lower=True))
        shared = defaultdict(list)
        for size in self.sizes:
            grams = Slices(words).windows(size)
            for place in np.flatnonzero(self.seen[(grams >> np.uint64(44)).astype(np.int64)]):
                for k, offset in self.grams.get(int(grams[place]), ()):
                    shared[k].append((offset, max(0, int(place) - offset)))
        windows = defaultdict(set)
        for k, places in shared.items():
            length = len(self.words[k])
            runs = length - min(ANCHOR_WORDS, length) + 1
            if len({offset for offset, _ in places}) >= runs - ANCHOR_WORDS * (length * self.percent // 100):
                windows[length].update(start for _, start in places)
        found: dict[int, tuple[int, int, int]] = {}
        for length, starts in windows.items():
            starts = np.array(sorted(starts), np.int64)
            met = defaultdict(list)
            for part in range(0, len(starts), PART_WINDOWS):
                some = starts[part : part + PART_WINDOWS]
                for start, keys in zip(some, embed_keys(words, some, length), strict=True):
                    for k in {k for turn, key in enumerate(keys) for k in self.buckets.get((length, turn, int(key)), ())}:
                        met[k].append(int(start))
            room = length * self.percent // 100
            for k, places in met.items():
                # Windows that overlap are one stretch of text, compared once.
                for first, last in _runs(places, length):
                    low = max(0, first - room)
                    distance, start, end = best_match(self.words[k], words[low : last + length + room])
                    if distance <= room and (k not in found or distance < found[k][2]):
                        found[k] = (low + start, end - start, distance)
        return [(self.ids[k], *place) for k, place in sorted(found.items())]


def _search(items: list[tuple[int, str]], percent: int):
    """A pandas UDF from text to its leaks."""

    @F.pandas_udf(_LEAKS)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = Items(items, percent)
        for batch in batches:
            yield pd.Series([[dict(zip(("item_id", "start", "words", "distance"), x, strict=True)) for x in index.leaks(t)] for t in batch], dtype=object)

    return search


def with_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = EDIT_PERCENT, column: str = "leaks") -> DataFrame:
    """``docs`` with the benchmark items found in each text, as an array in ``column``.

    Items without words match nothing, repeated items are found each under its
    id, and texts that are empty or missing hold none.  A column of that name in
    ``docs`` is replaced; other columns are kept.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null and item_id is not null").distinct()
    parts = -(-items.count() // PART_ITEMS)
    found = F.array().cast(_LEAKS)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        known = [(r["item_id"], r["text"]) for r in rows.orderBy("item_id", "text").collect()]
        found = F.concat(found, _search(known, percent)("text")) if parts > 1 else _search(known, percent)("text")
    return docs.withColumn(column, found)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document: ``doc_id, item_id``, place in words and edit distance."""
    docs, benchmark = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark"))
    return with_leaks(docs.select("doc_id", "text"), benchmark).select("doc_id", F.inline("leaks"))
