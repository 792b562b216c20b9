"""Shards of even size that keep linked documents together, by balanced label propagation.

Documents with the same link value (here: the same text) are neighbours.  Every
row starts in a shard drawn by hash.  In each round a link group moves to the
shard that holds most of it, as far as the shards' quotas of free places allow.
Groups still scattered then share out the places that the others leave, each whole.
Large groups are placed first, one by one, and fill shards of their own where they
must be split.  A last step levels the shards to within one row of each other, taking rows
without neighbours first so that it cuts as few links as possible.

Everything is DataFrame arithmetic.  Propagation runs on one row per link group
and shard, never on pairs of documents, so a group that holds a third of the
corpus is a few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tucano.session import stored
from tucano.sources.tables import table_path

SHARDS = 24
ROUNDS = 4
#: Groups beyond this part of a shard are placed one by one; there are at most ``shards`` times as many.
_LARGE_PART = 32
#: Rows numbered together within a shard, on average.
_BUCKET_ROWS = 50_000
_MOST_BUCKETS = 4096


def _place_large(pieces: list[tuple[int, int, int]], target: int, shards: int) -> tuple[list[tuple[int, int, int]], list[int]]:
    """``(group, shard, home)`` of ``(group, shard, n)`` pieces, largest group first, and the rows of each home."""
    groups, load, homes = {}, [0] * shards, []
    for group, shard, n in sorted(pieces):
        groups.setdefault(group, []).append((shard, n))
    for group, parts in sorted(groups.items(), key=lambda x: (-sum(n for _, n in x[1]), x[0])):
        home = load.index(min(load))
        for shard, n in parts:
            if load[home] + (n + 1) // 2 > target:
                home = load.index(min(load))
            load[home] += n
            homes.append((group, shard, home))
    return homes, load


def _propagate(groups: DataFrame, target: int, rounds: int, shards: int) -> DataFrame:
    """Where each linked row's group sends it: ``link, shard, home`` by label propagation.

    ``groups`` has the rows of each link group per starting ``shard`` in ``n``.
    Rows without neighbours can be moved later at no cost, so a shard has room
    for linked rows up to ``target``.
    """
    large = groups.groupBy("link").agg(F.sum("n").alias("all")).where(F.col("all") * _LARGE_PART > target).select("link")
    large = stored(groups.join(large, "link", "left_semi"), "large-groups")
    pieces = [tuple(r) for r in large.select(F.xxhash64("link"), "shard", "n").collect()]
    placed, taken = _place_large(pieces, target, shards)
    placed = groups.sparkSession.createDataFrame(placed, "group long, shard int, home int")
    placed = large.withColumn("group", F.xxhash64("link")).join(F.broadcast(placed), ["group", "shard"]).select("link", "shard", "home")

    state = groups.join(large.select("link").distinct(), "link", "left_anti").withColumn("home", F.col("shard"))
    for turn in range(rounds):
        held = state.groupBy("link", "home").agg(F.sum("n").alias("n"))
        draw = F.xxhash64("link", "home", F.lit(turn))
        best = held.groupBy("link").agg(F.max(F.struct("n", draw.alias("draw"), F.col("home").alias("to")))["to"].alias("to"), F.sum("n").alias("all"))
        load = {r["home"]: r["n"] for r in held.groupBy("home").agg(F.sum("n").alias("n")).collect()}
        moves = held.join(best, "link").where("home <> to")
        wanted = {r["to"]: r["n"] for r in moves.groupBy("to").agg(F.sum("n").alias("n")).collect()}
        if not wanted:
            break
        # A shard takes the share of the wanted moves that its free places allow, group by group.
        quota = {k: min(1.0, max(0, target - taken[k] - load.get(k, 0)) / n) for k, n in wanted.items()}
        share = F.coalesce(F.element_at(_literal_map(quota), F.col("to")), F.lit(0.0))
        chance = F.pmod(F.xxhash64("link", F.lit(turn), F.lit("move")), F.lit(1 << 20)) / F.lit(float(1 << 20))
        chosen = best.where(chance < share).select("link", "to")
        state = stored(state.join(chosen, "link", "left").withColumn("home", F.coalesce("to", "home")).drop("to"), "shard-groups")

    scattered = state.groupBy("link").agg(F.min("home").alias("low"), F.max("home").alias("high")).where("low <> high").select("link")
    scattered = stored(scattered, "scattered-groups")
    settled = state.join(scattered, "link", "left_anti").groupBy("home").agg(F.sum("n").alias("n")).collect()
    for r in settled:
        taken[r["home"]] += r["n"]
    free = [max(0, target - n) for n in taken]
    # A group draws one of the free places, so shards fill up evenly.
    draw = F.pmod(F.xxhash64("link", F.lit("settle")), F.lit(max(1, sum(free))))
    to = F.lit(shards - 1)
    for k in reversed(range(shards - 1)):
        to = F.when(draw < sum(free[: k + 1]), k).otherwise(to)
    state = state.join(scattered.withColumn("to", to), "link", "left").withColumn("home", F.coalesce("to", "home"))
    return state.select("link", "shard", "home").union(placed)


def _literal_map(values: dict[int, float | int]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])


def balanced_shards(rows: DataFrame, link: list[str], shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot``, each row's gapless place in its shard.

    Rows equal in the ``link`` columns are neighbours; a row with a null there
    has none.  Shard sizes differ by one row at most, also when one group is
    larger than a shard, which is then split.  Equal rows are interchangeable.
    An empty table gives an empty one.  The columns ``shard`` and ``slot`` of
    ``rows`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    key = F.when(F.greatest(*[F.col(c).isNull().cast("int") for c in link], F.lit(0)) == 0, F.struct(*link))
    order = F.xxhash64(*[F.col(c) for c in rows.columns])
    start = F.pmod(F.xxhash64(order, F.lit("start")), F.lit(shards)).cast("int")
    placed = stored(rows.select(F.struct(*rows.columns).alias("row"), key.alias("link"), order.alias("order"), start.alias("shard")), "shard-rows")

    per_shard = placed.where("link is not null").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
    linked = per_shard.groupBy("link").agg(F.sum("n").alias("all")).where("all > 1").select("link")
    groups = stored(per_shard.join(linked, "link", "left_semi"), "shard-groups")
    total = placed.count()
    target = -(-total // shards)
    homes = _propagate(groups, target, rounds, shards)

    buckets = min(_MOST_BUCKETS, 1 + total // (shards * _BUCKET_ROWS))
    # Rows without neighbours stand last, so that levelling takes them first.
    bucket = F.pmod("order", F.lit(buckets)).cast("int") + F.when(F.col("home").isNull(), buckets).otherwise(0)
    moved = placed.join(homes, ["link", "shard"], "left").withColumn("bucket", bucket)
    moved = stored(moved.select("row", "order", F.coalesce("home", "shard").alias("shard"), "bucket"), "shard-homes")
    sizes = moved.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

    have = {r["shard"]: r["n"] for r in sizes.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
    due = {k: total // shards + (k < total % shards) for k in range(shards)}
    number = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("order")) - 1
    ranked = moved.withColumn("rank", number).join(F.broadcast(offsets), ["shard", "bucket"]).withColumn("rank", F.col("rank") + F.col("offset"))

    # Rows beyond a shard's due are numbered over all shards; each number has one free place.
    spare, spares, places, place = {}, 0, [], 0
    for k in range(shards):
        spare[k] = spares - due[k]
        spares += max(0, have.get(k, 0) - due[k])
        if have.get(k, 0) < due[k]:
            places.append((place, k, have.get(k, 0) - place))
            place += due[k] - have.get(k, 0)
    number = F.col("rank") + F.element_at(_literal_map(spare), F.col("shard"))
    to_shard, to_slot = F.col("shard"), F.col("rank")
    for first, k, shift in places:
        to_shard, to_slot = F.when(number >= first, k).otherwise(to_shard), F.when(number >= first, number + shift).otherwise(to_slot)
    stays = F.col("rank") < F.element_at(_literal_map(due), F.col("shard"))
    shard = F.when(stays, F.col("shard")).otherwise(to_shard).cast("int")
    return ranked.select("row.*", shard.alias("shard"), F.when(stays, F.col("rank")).otherwise(to_slot).cast("long").alias("slot"))


def text_facts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the bytes a document takes, and two independent hashes of its text."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"),
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place, equal texts together, with row counts at most one apart."""
    facts = text_facts(spark.read.parquet(table_path(tables_dir, "documents")))
    return balanced_shards(facts, ["size", "text_crc32", "text_hash"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
