"""Count 64-bit keys over a whole corpus by exchanging arrays instead of a row per key.

Documents are dealt into blocks by hash.  Each block sends its sorted distinct
keys, cut by key range, as packed arrays; one task per range adds up the counts
of all blocks and returns to every block the totals of its own keys, in order.
A key that a third of all documents hold therefore costs one entry per block,
never one per document, and no task sees more than its range.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text per block, whatever the size of the corpus.  A block is held by one task at a time.
BLOCK_BYTES = 8 << 20
#: Text per range of keys.  There are fewer ranges than blocks, so that blocks send them longer arrays.
RANGE_BYTES = 16 << 20
LEAST_BLOCKS = 128
#: The bit of a total that marks one block among those that hold the key.
FIRST = np.uint32(1 << 31)


def in_blocks(docs: DataFrame, *more: str) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` and the named columns with each row's block; log2 of the number of key ranges."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, bits = max(LEAST_BLOCKS, -(-size // BLOCK_BYTES)), max(LEAST_BLOCKS, size // RANGE_BYTES).bit_length() - 1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *more, block.alias("block")), bits


def key_totals(
    blocks: DataFrame, bits: int, counted: Callable[..., tuple[np.ndarray, np.ndarray]], width: type = np.uint64, known: DataFrame | None = None
) -> DataFrame:
    """Totals over all blocks of what ``counted`` finds in each, as ``block, part, totals``.

    ``counted`` returns a block's sorted distinct keys and their counts.  Joined
    in the order of ``part``, a block's ``totals`` (uint32) line up with its
    keys.  With ``width`` uint32 only the leading ``bits + 32`` bits of a key
    are compared (see :func:`leading`), for uses where a rare merged key is harmless.
    ``known`` holds earlier totals; ``counted`` then gets the block's as well.
    """

    def send(*rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = counted(*rows)
        parts, cuts = np.unique(keys >> np.uint64(64 - bits), return_index=True)
        if width is np.uint32:
            keys = (keys << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
        spans = list(zip(cuts, np.r_[cuts, len(keys)][1:], strict=True))
        return pd.DataFrame({
            "part": parts.astype(np.int32),
            "block": np.int32(rows[0]["block"].iloc[0]) if len(rows[0]) else np.int32(0),
            "keys": [keys[a:b].tobytes() for a, b in spans],
            "counts": [counts[a:b].astype(np.uint32).tobytes() for a, b in spans],
        })

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = [len(x) // 4 for x in rows["counts"]]
        _, first, same = np.unique(np.frombuffer(b"".join(rows["keys"]), width), return_index=True, return_inverse=True)
        sums = np.bincount(same, np.frombuffer(b"".join(rows["counts"]), np.uint32))
        totals = np.minimum(sums, FIRST - 1).astype(np.uint32)[same]
        totals[first] |= FIRST
        cuts = np.cumsum(sizes)[:-1]
        return pd.DataFrame({"block": rows["block"], "part": rows["part"], "totals": [x.tobytes() for x in np.split(totals, cuts)]})

    kind, grouped = "part int, block int, keys binary, counts binary", blocks.groupBy("block")
    if known is None:
        sent = grouped.applyInPandas(lambda rows: send(rows), kind)
    else:
        sent = grouped.cogroup(known.groupBy("block")).applyInPandas(lambda rows, more: send(rows, more), kind)
    return sent.groupBy("part").applyInPandas(add, "block int, part int, totals binary")


def leading(keys: np.ndarray, bits: int) -> np.ndarray:
    """Keys cut to the bits that :func:`key_totals` compares at width uint32."""
    return keys >> np.uint64(32 - bits) << np.uint64(32 - bits)


def in_order(totals: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """A block's totals, aligned with its sorted keys, and whether the block is the first of a key's holders."""
    both = np.frombuffer(b"".join(totals.sort_values("part")["totals"]), np.uint32)
    return both & (FIRST - 1), both >= FIRST


def texts(rows: pd.DataFrame) -> Iterator[str | None]:
    return (x if isinstance(x, str) else None for x in rows["text"])
