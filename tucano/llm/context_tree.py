"""Score texts by context-tree weighting, beside a smoothed word-frequency score.

The model predicts a lower-cased text byte by byte, each byte as eight binary
choices.  Every choice has a node per context depth, from no context to the four
bytes before, each with the Krichevsky-Trofimov estimate of its counts.
Context-tree weighting mixes all depths: a node's weight is the posterior
probability, given the training text, that the source's tree ends there.  The
code length per byte is ``-score * log2(10) / (n_bytes + 1)``.

Blocks of documents send their distinct byte windows and words with counts; sums
and tree are built by context in parallel, and each block gets back the
probabilities of its own windows.  Neither the model nor the vocabulary needs to
fit in one task.  Only the nodes of the first two depths, 65,536 at most, pass
through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tucano.llm.byte_text import codes, mix, word_hashes
from tucano.llm.key_counts import FIRST, in_blocks, in_order, key_totals
from tucano.session import stored
from tucano.sources.tables import table_path

#: Every so many ids (by checksum) one document is held out from training.
HELD_OUT_IN = 10
_EDGE = np.full(4, 255, np.uint8)  # stands before and after a text; no UTF-8 text holds it
_END_OF_TEXT = np.uint64(1)
_BITS = np.arange(8)
_CHUNK = 2_000_000


def byte_windows(text: str | None) -> np.ndarray:
    """For each byte and the end: the four bytes before, last first, then the byte itself, as one number."""
    raw = np.concatenate([_EDGE, codes(text, lower=True), _EDGE[:1]]).astype(np.uint64)
    return sum(raw[3 - k : len(raw) - 1 - k] << np.uint64(32 - 8 * k) for k in range(4)) | raw[4:]


def tokens(text: str | None) -> np.ndarray:
    """Hashes of the words and of the end."""
    return np.append(mix(word_hashes(codes(text, lower=True))), _END_OF_TEXT)


def tally(parts: Iterable[tuple[np.ndarray, bool]]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values of all parts, and how often each stands in parts that count."""
    done: list[tuple[np.ndarray, np.ndarray]] = []
    open_: dict[bool, list[np.ndarray]] = {True: [], False: []}

    def close(counts: bool) -> None:
        values, n = np.unique(np.concatenate(open_[counts]), return_counts=True)
        done.append((values, n * counts))
        open_[counts] = []

    for values, counts in parts:
        open_[bool(counts)].append(values)
        if sum(map(len, open_[bool(counts)])) > _CHUNK:
            close(bool(counts))
    for counts in (True, False):
        if open_[counts]:
            close(counts)
    if not done:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    values, same = np.unique(np.concatenate([v for v, _ in done]), return_inverse=True)
    return values, np.bincount(same, np.concatenate([n for _, n in done]), len(values)).astype(np.int64)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after moving small arguments up by eight."""
    up = x + 8
    series = 1 / (12 * up) - 1 / (360 * up**3) + 1 / (1260 * up**5)
    return (up - 0.5) * np.log(up) - up + 0.5 * np.log(2 * np.pi) + series - sum(np.log(x + k) for k in range(8))


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives these counts."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - np.log(np.pi)


def weigh(own: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A node's weighted log probability, and the weight of its own estimate in it."""
    both = np.logaddexp(own, below) - np.log(2)
    return both, np.exp(own - np.log(2) - both)


class Subtree:
    """The nodes of depths two to four below one pair of last bytes, from windows' last three bytes."""

    def __init__(self, windows: np.ndarray, counts: np.ndarray):
        symbol = (windows & np.uint64(255)).astype(np.int64)[:, None]
        self.choice = (1 << _BITS) | (symbol >> (8 - _BITS))
        self.bit = (symbol >> (7 - _BITS)) & 1
        self.at, self.counts, self.stop = [], [], []
        below = None
        for shift in (8, 16, 24):  # depths four, three and two
            nodes = ((windows.astype(np.int64) >> shift)[:, None] << 8 | self.choice).ravel()
            nodes, at = np.unique(nodes, return_inverse=True)
            at = at.reshape(self.choice.shape)
            count = np.stack([np.bincount(at.ravel(), (counts[:, None] * (self.bit == b)).ravel(), len(nodes)) for b in (0, 1)])
            own = estimate(*count)
            if below is None:
                weighted, stop = own, np.ones(len(nodes))
            else:
                parent = np.zeros(len(below), np.int64)
                parent[self.at[-1]] = at
                weighted, stop = weigh(own, np.bincount(parent, below, len(nodes)))
            self.at.append(at)
            self.counts.append(count)
            self.stop.append(stop)
            below = weighted
        self.nodes, self.weighted = nodes & 255, below

    def log10(self, top: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Log probability of each window's last byte; ``top`` has counts and weights by choice for depths one and zero."""
        levels = [(count[:, at], stop[at]) for count, stop, at in zip(self.counts, self.stop, self.at, strict=True)]
        levels += [(count[:, self.choice], stop[self.choice]) for count, stop in top]
        chance = np.full(self.choice.shape, 0.5)
        seen = np.zeros(self.choice.shape, bool)
        for (zeros, ones), stop in levels:
            own = (np.where(self.bit == 1, ones, zeros) + 0.5) / (zeros + ones + 1)
            # A context that training never reached says nothing.
            chance = np.where(seen, stop * own + (1 - stop) * chance, own)
            seen |= zeros + ones > 0
        return np.log10(chance).sum(axis=1)


def _top(nodes: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts and weights of the nodes at depths one (by last byte) and zero."""
    sums = nodes.groupBy("last", "node").agg(F.sum("weighted").alias("w"), F.sum("zeros").alias("z"), F.sum("ones").alias("o")).toPandas()
    count, below = np.zeros((2, 256, 256)), np.zeros((256, 256))
    count[0, sums["last"], sums["node"]], count[1, sums["last"], sums["node"]], below[sums["last"], sums["node"]] = sums["z"], sums["o"], sums["w"]
    weighted, stop = weigh(estimate(*count), below)
    return count, stop, count.sum(axis=1), weigh(estimate(*count.sum(axis=1)), weighted.sum(axis=0))[1]


def window_scores(blocks: DataFrame) -> DataFrame:
    """Log probabilities of each block's distinct windows: ``block, part, totals`` (float32), parts in order."""

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        windows, counts = tally((byte_windows(x), t) for x, t in zip(rows["text"], rows["training"], strict=True))
        pair, start = np.unique(windows >> np.uint64(24), return_index=True)
        spans = list(zip(start, np.append(start[1:], len(windows)), strict=True))
        low = (windows & np.uint64(0xFFFFFF)).astype(np.uint32)
        return pd.DataFrame({
            "part": pair.astype(np.int32), "block": rows["block"].iloc[0],
            "windows": [low[a:b].tobytes() for a, b in spans], "counts": [counts[a:b].astype(np.uint32).tobytes() for a, b in spans],
        })

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        windows, same = np.unique(np.frombuffer(b"".join(rows["windows"]), np.uint32), return_inverse=True)
        counts = np.bincount(same, np.frombuffer(b"".join(rows["counts"]), np.uint32))
        return pd.DataFrame({"part": rows["part"].iloc[:1], "windows": [windows.tobytes()], "counts": [counts.astype(float).tobytes()]})

    def subtree(row) -> Subtree:
        return Subtree(np.frombuffer(row.windows, np.uint32).astype(np.uint64), np.frombuffer(row.counts, float))

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for row in rows.itertuples():
                tree = subtree(row)
                yield pd.DataFrame({"last": row.part >> 8, "node": tree.nodes, "weighted": tree.weighted, "zeros": tree.counts[-1][0], "ones": tree.counts[-1][1]})

    sent = stored(blocks.groupBy("block").applyInPandas(send, "part int, block int, windows binary, counts binary"), "byte-windows")
    known = stored(sent.groupBy("part").applyInPandas(merge, "part int, windows binary, counts binary"), "window-counts")
    count1, stop1, count0, stop0 = _top(known.mapInPandas(nodes, "last int, node int, weighted double, zeros double, ones double"))

    def answer(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        row = next(known.itertuples())
        last, windows = row.part >> 8, np.frombuffer(row.windows, np.uint32)
        scores = subtree(row).log10([(count1[:, last], stop1[last]), (count0, stop0)]).astype(np.float32)
        found = [scores[np.searchsorted(windows, np.frombuffer(x, np.uint32))].tobytes() for x in rows["windows"]]
        return pd.DataFrame({"block": rows["block"], "part": rows["part"], "totals": found})

    return sent.groupBy("part").cogroup(known.groupBy("part")).applyInPandas(answer, "block int, part int, totals binary")


def _corpus_counts(totals: DataFrame) -> tuple[int, int]:
    """Number of training tokens and of distinct ones, counting each where its first block holds it."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = np.frombuffer(b"".join(rows["totals"]), np.uint32)
            found = found[found >= FIRST] & (FIRST - 1)
            yield pd.DataFrame({"n": [int(found.sum(dtype=np.int64))], "distinct": [int(np.count_nonzero(found))]})

    row = totals.select("totals").mapInPandas(add, "n long, distinct long").agg(F.sum("n"), F.sum("distinct")).first()
    return row[0] or 0, row[1] or 0


def text_scores(docs: DataFrame, training: str = "training") -> DataFrame:
    """Word and context-tree scores of each row, learnt from rows whose ``training`` is true.

    An empty or missing text has its end as the only token.  Repeated rows each
    count and are scored alike.  Columns other than ``doc_id``, ``text`` and
    ``training`` are ignored.
    """
    blocks, bits = in_blocks(docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training")), "training")

    def words(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return tally((tokens(x), t) for x, t in zip(rows["text"], rows["training"], strict=True))

    totals = stored(key_totals(blocks, bits, words), "word-totals")
    n_train, distinct = _corpus_counts(totals)
    whole = np.log10(n_train + 0.1 * (distinct + 1))

    def score(rows: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        vocabulary = tally((tokens(x), False) for x in rows["text"])[0]
        counts = in_order(known[known["kind"] == 0])[0]
        logs = np.log10(counts + 0.1) - whole
        windows = tally((byte_windows(x), False) for x in rows["text"])[0]
        chances = np.frombuffer(b"".join(known[known["kind"] == 1].sort_values("part")["totals"]), np.float32)
        out = []
        for doc_id, text in zip(rows["doc_id"], rows["text"], strict=True):
            at = np.searchsorted(vocabulary, tokens(text))
            model = chances[np.searchsorted(windows, byte_windows(text))].sum(dtype=float)
            out.append((None if pd.isna(doc_id) else int(doc_id), len(at), np.count_nonzero(counts[at]), n_train, logs[at].sum(), model))
        return pd.DataFrame(out, columns=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]).astype({"doc_id": "Int64"})

    known = totals.withColumn("kind", F.lit(0)).union(window_scores(blocks).withColumn("kind", F.lit(1)))
    kind = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(score, kind)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document, learnt from nine tenths of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    left = lambda: F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(HELD_OUT_IN))
    scored = text_scores(docs.select("doc_id", "text", (F.coalesce(left(), F.lit(1)) != 0).alias("training")))
    return scored.select("doc_id", (F.coalesce(left(), F.lit(1)) == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
