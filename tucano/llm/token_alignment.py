"""Align the tokens that two tokenizers make of the same text.

Both token sequences cover the same bytes.  Wherever a token of each side ends at
the same byte, the text is cut; the tokens between two cuts form a group, and every
token of a group is linked with every token of its other side.

Most groups hold one token a side, so the arrays of token ends are equal over long
stretches when one is read at a constant shift to the other.  Exponential probing
compares the two at the current shift in windows of doubling length and jumps whole
stretches.  Where they differ, the irregular group is resolved by stepping through
its own tokens, and the shift changes by the difference of its two sizes.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tucano.operators.dimensions import BROADCAST_MAX_BYTES, estimated_bytes
from tucano.session import stored
from tucano.sources.tables import table_path

#: How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
#: Groups with more links than this are counted by distinct tokens instead of link by link.
WIDE_GROUP = 1 << 16
TEXTS_AT_ONCE = 256
#: Token ends compared one by one before windows of doubling length.
SINGLE_STEPS = 8
#: Copies of the counts of token pairs, when they are too large to broadcast: a pair in every text is split over this many keys.
SPREAD = 64


@dataclass
class Alignment:
    """Token ids of both sides, and where each group starts in them; the last start is the end."""

    a: np.ndarray
    b: np.ndarray
    a_starts: np.ndarray
    b_starts: np.ndarray


class Tokenizer:
    """Encodes texts; ``sizes`` holds the number of bytes of each id."""

    def __init__(self, tokens: dict[int, bytes], encode: Callable[[str], list[int]]):
        self._tokens, self._encode = tokens, encode
        self.sizes = np.zeros(max(tokens) + 1, np.int64)
        self.sizes[list(tokens)] = [len(x) for x in tokens.values()]

    def encode(self, text: str, whole: bytes) -> np.ndarray | None:
        """The ids of a space and the text, whose bytes are ``whole``; None if their tokens don't give these back."""
        ids = self._encode(text)
        same = b"".join(map(self._tokens.__getitem__, ids)) == whole
        return np.fromiter(ids, np.int64, len(ids)) if same else None


def byte_ranks(path: str) -> Tokenizer:
    """Byte-level pair encoding from a file of base64 tokens and their ranks."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer({rank: token for token, rank in ranks.items()}, lambda text: encoding.encode_ordinary(" " + text))


def pieces(path: str) -> Tokenizer:
    """Pieces of a sentencepiece model, which puts the space before the text itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = map(model.id_to_piece, range(model.get_piece_size()))
    tokens = {i: bytes([int(x[3:-1], 16)]) if model.is_byte(i) else x.replace("\u2581", " ").encode() for i, x in enumerate(names)}
    return Tokenizer(tokens, lambda text: model.encode(text, num_threads=1))


@functools.lru_cache(maxsize=4)
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, loaded once per Python worker."""
    return pieces(path) if path.endswith(".model") else byte_ranks(path)


def group_starts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each group starts on both sides, closed by the numbers of tokens; both arrays end at the same byte."""
    # The marks at the ends differ, so that no stretch reaches over them.
    a_ends, b_ends = np.append(a_ends, -1), np.append(b_ends, -2)
    a, b, width = a_ends.tolist(), b_ends.tolist(), a_ends.itemsize
    raw_a, raw_b = a_ends.tobytes(), b_ends.tobytes()
    runs_a, runs_b, runs = [], [], []
    i = j = 0
    while True:
        start, probe = i, i + SINGLE_STEPS
        runs_a.append(i)
        runs_b.append(j)
        while a[i] == b[j]:
            i += 1
            j += 1
            if i == probe:
                step = SINGLE_STEPS
                while raw_a[i * width : (i + step) * width] == raw_b[j * width : (j + step) * width]:
                    i += step
                    j += step
                    step *= 2
                while step > 1:  # the first difference lies within the last window
                    step //= 2
                    if raw_a[i * width : (i + step) * width] == raw_b[j * width : (j + step) * width]:
                        i += step
                        j += step
        runs.append(i - start)
        x, y = a[i], b[j]
        if x < 0:
            break
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i += 1
        j += 1
    length = np.array(runs) + 1  # the group after a stretch starts where the stretch ends
    within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    return np.repeat(runs_a, length) + within, np.repeat(runs_b, length) + within


def aligned(text: str | None, a: Tokenizer, b: Tokenizer) -> Alignment | None:
    """The alignment of a space and the text; None without text, or where tokens don't give back these bytes."""
    if not text:
        return None
    whole = b" " + text.encode("utf-8", "surrogatepass")
    of_a, of_b = a.encode(text, whole), b.encode(text, whole)
    if of_a is None or of_b is None:
        return None
    return Alignment(of_a, of_b, *group_starts(np.cumsum(a.sizes[of_a]), np.cumsum(b.sizes[of_b])))


def links(found: Alignment) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked id pairs, each as ``a << 32 | b``, and how often each is linked."""
    n_a, n_b = np.diff(found.a_starts), np.diff(found.b_starts)
    n = n_a * n_b
    group = np.flatnonzero(n <= WIDE_GROUP)
    of = np.repeat(group, n[group])
    at = np.arange(len(of)) - np.repeat(np.cumsum(n[group]) - n[group], n[group])
    pairs, times = np.unique(found.a[found.a_starts[of] + at // n_b[of]] << 32 | found.b[found.b_starts[of] + at % n_b[of]], return_counts=True)
    wide = [(pairs, times)]
    for g in np.flatnonzero(n > WIDE_GROUP):
        a, often_a = np.unique(found.a[found.a_starts[g] : found.a_starts[g + 1]], return_counts=True)
        b, often_b = np.unique(found.b[found.b_starts[g] : found.b_starts[g + 1]], return_counts=True)
        wide.append(((a[:, None] << 32 | b).ravel(), (often_a[:, None] * often_b).ravel()))
    if len(wide) > 1:
        pairs, where = np.unique(np.concatenate([x for x, _ in wide]), return_inverse=True)
        times = np.bincount(where, np.concatenate([x for _, x in wide])).astype(np.int64)
    return pairs, times


@functools.lru_cache(maxsize=4)
def _written(size: int) -> np.ndarray:
    """Each id in decimal digits before a comma, then all before a bar, then all before a semicolon."""
    return np.array([b"%d%c" % (i, mark) for mark in b",|;" for i in range(size)], object)


def groups_text(found: Alignment) -> bytes:
    """All groups in order: ids of one side between commas, a bar between the sides, a semicolon between groups."""
    n_a, n_b = np.diff(found.a_starts), np.diff(found.b_starts)
    size = int(max(found.a.max(), found.b.max())) + 1
    size = 1 << size.bit_length()
    codes = np.empty(len(found.a) + len(found.b), np.int64)
    marks = np.zeros(len(found.a), np.int64), np.zeros(len(found.b), np.int64)
    marks[0][found.a_starts[1:] - 1], marks[1][found.b_starts[1:] - 1] = size, 2 * size
    codes[np.arange(len(found.a)) + np.repeat(found.b_starts[:-1], n_a)] = found.a + marks[0]
    codes[np.arange(len(found.b)) + np.repeat(found.a_starts[1:], n_b)] = found.b + marks[1]
    return b"".join(_written(size)[codes].tolist())[:-1]


def _files(folder: str | None) -> tuple[str, str]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_RANKS), os.path.join(folder, PIECES)


def _each(docs: DataFrame, folder: str | None, schema: str, describe: Callable[[Alignment | None], list]) -> DataFrame:
    """``doc_id`` and what ``describe`` makes of each text's alignment, a few texts at a time."""
    files, names = _files(folder), ["doc_id", *(x.strip().split(" ")[0] for x in schema.split(","))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = map(tokenizer, files)
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.iloc[at : at + TEXTS_AT_ONCE]
                rows = [[doc_id, *describe(aligned(text, a, b))] for doc_id, text in zip(some["doc_id"], some["text"], strict=True)]
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(run, f"doc_id long, {schema}")


def aligned_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id``, the token ids ``a`` and ``b``, and the group starts ``a_starts`` and ``b_starts`` of each text.

    ``folder`` holds the tokenizer files on every machine and defaults to the
    environment's TOKENIZER_DIR.  A missing or empty text, and one that a
    tokenizer can't give back, has NULL arrays.  Repeated rows each give a row.
    """
    schema = "a array<long>, b array<long>, a_starts array<long>, b_starts array<long>"
    return _each(docs, folder, schema, lambda found: [None] * 4 if found is None else [found.a, found.b, found.a_starts, found.b_starts])


def _summary(found: Alignment | None) -> list:
    if found is None:
        return [0, 0, 0, 0, "", [], []]
    pairs, times = links(found)
    return [len(found.a), len(found.b), len(found.a_starts) - 1, times.sum(), hashlib.sha256(groups_text(found)).hexdigest(), pairs, times]


_SUMMARY = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def pair_counts(linked: DataFrame) -> DataFrame:
    """For each pair linked anywhere: the texts that link it, and whether no other partner of its first id has more."""
    counts = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("texts"))
    # An id has no more partners than the other vocabulary has ids.
    most = F.max("texts").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "texts", (F.col("texts") == most).alias("best"))


def alignment_summary(docs: DataFrame, folder: str | None = None, broadcast_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """One row per text: how its tokens align, and how well its links agree with the corpus.

    ``n_best`` counts the links whose pair is the commonest of its first id over
    all texts, ties included; ``count_sum`` adds up, over the links, in how many
    texts the pair is linked.  A missing or empty text, and one that a tokenizer
    can't give back, has zeros and an empty digest.  Repeated rows each count and
    each give a row.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    linked = stored(_each(docs, folder, _SUMMARY, _summary).withColumn("row", F.monotonically_increasing_id()), "alignments")
    counts = stored(pair_counts(linked), "pair-counts")
    own = linked.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    if estimated_bytes(counts) <= broadcast_bytes:
        met = own.join(F.broadcast(counts), "pair")
    else:
        copies = counts.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        met = own.withColumn("copy", F.pmod(F.xxhash64("row"), F.lit(SPREAD)).cast("int")).join(copies, ["pair", "copy"])
    sums = met.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("texts")).alias("count_sum"))
    zero = F.lit(0).cast("long")
    return linked.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256"
    )


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary align in every document."""
    return alignment_summary(spark.read.parquet(table_path(tables_dir, "documents")))
