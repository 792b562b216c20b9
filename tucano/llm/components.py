"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tucano.session import stored


def components(edges: DataFrame) -> DataFrame | None:
    """``node, component`` for every node of ``edges`` (longs ``a, b``); None without edges.

    Each round renames every node to the neighbour (or itself) that comes first
    in an order drawn anew for the round, then keeps only the edges between
    different names.  A fixed share of the names goes each round, so a
    component of n nodes needs about log n rounds whatever its shape.  Groups
    are only reduced to their minimum, which Spark combines before the shuffle.
    """
    left = stored(edges.where("a <> b").distinct(), "edges")
    names: DataFrame | None = None
    turn = 0
    while not left.isEmpty():
        both = left.union(left.select("b", "a"))
        first = F.min(F.struct(F.xxhash64("b", F.lit(turn)).alias("rank"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a", F.lit(turn)).alias("rank"), F.col("a").alias("node"))
        renamed = both.groupBy("a").agg(first.alias("first")).select("a", F.least("first", own)["node"].alias("name"))
        renamed = stored(renamed, "names")
        if names is None:
            names = renamed.select(F.col("a").alias("node"), F.col("name").alias("component"))
        else:
            names = names.join(renamed, names["component"] == renamed["a"], "left")
            names = names.select("node", F.coalesce("name", "component").alias("component"))
        names = stored(names, "components")
        to = renamed.select(F.col("a").alias("b"), F.col("name").alias("name_b"))
        left = left.join(renamed, "a").join(to, "b").select(F.col("name").alias("a"), F.col("name_b").alias("b"))
        left = stored(left.where("a <> b").distinct(), "edges")
        turn += 1
    return names
