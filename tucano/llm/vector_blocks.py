"""Let a set of query vectors meet every vector of a table, block by block.

Rows and queries are dealt into blocks by hash.  Each block of rows meets each
block of queries in one task, which holds no more than the two blocks, whatever
the size of the table and however often a vector or label repeats.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors per block of rows and per block of queries.
BLOCK_ROWS = 16384


def is_finite(vector: Column) -> Column:
    """Whether the vector is there and each of its components is a finite number."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))), F.lit(False))


def dealt(rows: DataFrame, name: str, key: str, size: int = BLOCK_ROWS) -> tuple[DataFrame, int]:
    """``rows`` with the number of each row's block as ``name``, and how many blocks there are."""
    blocks = max(1, -(-rows.count() // size))
    return rows.withColumn(name, F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")), blocks


def meet(
    rows: tuple[DataFrame, int], queries: tuple[DataFrame, int], work: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """What ``work`` returns for each pair of blocks.

    Both sides are dealt (see :func:`dealt`), rows as ``block`` and queries as
    ``part``, and have a column ``width``: vectors of different lengths never meet.
    """
    (rows, n_blocks), (queries, n_parts) = rows, queries
    everywhere = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
    asked = queries.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    keys = ["block", "part", "width"]
    names = [x.strip().split(" ")[0] for x in schema.split(",")]

    def both(some: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        return work(some, asking) if len(some) and len(asking) else pd.DataFrame(columns=names)

    return everywhere.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(both, schema)


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of doubles."""
    return np.stack(vectors.to_numpy()).astype(np.float64)
