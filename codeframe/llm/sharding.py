"""Shards of a corpus by balanced label propagation.

Documents linked to each other should land in the same shard, and shards must hold
equally many documents.  Every linked document starts in some shard; in each round
it asks to join the shard where most of its neighbours of smaller id are, and the
requests are granted as far as capacities allow: as many move from shard i to j as
move back, plus what free room j has.  Labels only flow from smaller to larger ids,
so linked documents never swap past each other.  Documents without links fill the
room that is left, which makes the counts exact.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.llm.ranks import number_rows
from codeframe.llm.tables import materialize, one_row_per_id, read_table

SHARDS = 8
ROUNDS = 6
HUBS = 256


def capacities(rows: int, n_shards: int) -> list[int]:
    """Documents each shard takes; any two differ by one at most."""
    return [rows // n_shards + (s < rows % n_shards) for s in range(n_shards)]


def move_limits(wanted: dict[tuple[int, int], int], load: list[int], capacity: list[int]) -> dict[tuple[int, int], int]:
    """How many documents may move from shard i to j: swaps in equal number, and a share of j's free room."""
    limits = {}
    for j in range(len(load)):
        swaps = {i: min(n, wanted.get((j, i), 0)) for (i, to), n in wanted.items() if to == j}
        rest = {i: wanted[i, j] - n for i, n in swaps.items()}
        free, asked = capacity[j] - load[j], sum(rest.values())
        for i, n in swaps.items():
            limits[i, j] = n + (min(rest[i], free * rest[i] // asked) if asked else 0)
    return limits


def propagate(nodes: DataFrame, links: DataFrame, n_shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Place each ``id`` of ``nodes`` in a shard; ``links`` has pairs ``src``, ``dst`` of ids.

    Returns ``id``, ``shard``; shard sizes differ by one document at most.  Links to
    unknown ids and of a document to itself are ignored, repeated links count
    repeatedly, and without nodes the result is empty.  Only counts per pair of shards
    reach Spark's driver.
    """
    flat = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where("src <> dst")
    flat = materialize(flat.join(nodes.select(F.col("id").alias("src")), "src", "left_semi")
                       .join(nodes.select(F.col("id").alias("dst")), "dst", "left_semi"), "shard_links")
    linked = flat.select(F.col("src").alias("id")).union(flat.select("dst")).distinct()
    linked = materialize(linked, "linked")
    start = number_rows(linked, [], F.xxhash64("id"), "place")
    state = materialize(start.select("id", F.pmod("place", F.lit(n_shards)).cast("int").alias("shard")), "shards")
    capacity = capacities(nodes.count(), n_shards)
    for _ in range(rounds):
        votes = (flat.join(state.select(F.col("id").alias("dst"), "shard"), "dst")
                 .groupBy("src", "shard").agg(F.count("*").alias("votes")))
        best = votes.groupBy(F.col("src").alias("voter")).agg(F.max(F.struct("votes", (-F.col("shard")).alias("preferred"))).alias("best"))
        asks = materialize(
            state.join(best, F.col("id") == F.col("voter"), "left")
            .select("id", "shard", F.coalesce(-F.col("best.preferred"), "shard").alias("to")), "asks")
        load, wanted = [0] * n_shards, {}
        for r in asks.groupBy("shard", "to").count().collect():
            load[r["shard"]] += r["count"]
            if r["shard"] != r["to"]:
                wanted[r["shard"], r["to"]] = r["count"]
        limits = move_limits(wanted, load, capacity)
        if not any(limits.values()):
            break
        limit = F.get(F.array(*[F.lit(limits.get((i, j), 0)) for i in range(n_shards) for j in range(n_shards)]),
                      F.col("shard") * n_shards + F.col("to"))
        queue = number_rows(asks, ["shard", "to"], F.xxhash64("id"), "rank")
        state = materialize(queue.select("id", F.when(F.col("rank") < limit, F.col("to"))
                                         .otherwise(F.col("shard")).alias("shard")), "shards")
    load = {r["shard"]: r["count"] for r in state.groupBy("shard").count().collect()}
    single = materialize(nodes.select("id").join(linked, "id", "left_anti"), "singles")
    bounds = list(accumulate(capacity[s] - load.get(s, 0) for s in range(n_shards)))
    place = number_rows(single, [], F.xxhash64("id"), "place")
    filled = place.select("id", F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("place"))).alias("shard"))
    return state.unionByName(filled)


def equal_text_links(docs: DataFrame, text_key: list[str]) -> DataFrame:
    """Links ``src``, ``dst`` that join documents of equal text as a tree two levels deep.

    Each document is linked to the first of its part of the group, and that one to the
    first of the group; a group is cut into ``HUBS`` parts, so no document gets the
    links of a very large group alone.
    """
    parts = docs.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(HUBS)))
    firsts = materialize(parts.groupBy(*text_key, "part").agg(F.min("id").alias("hub"), F.count("*").alias("n")), "hubs")
    roots = firsts.groupBy(*text_key).agg(F.min("hub").alias("root"), F.sum("n").alias("n")).where("n > 1")
    upper = firsts.drop("n").join(roots.drop("n"), text_key).where("hub <> root")
    lower = parts.join(firsts.where("n > 1").drop("n"), [*text_key, "part"]).where("id <> hub")
    return (upper.select(F.col("hub").alias("src"), F.col("root").alias("dst"))
            .union(lower.select(F.col("id").alias("src"), F.col("hub").alias("dst"))))


def text_size(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def shard_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document in one of eight shards of equal document counts, equal texts together.

    A null text counts as an empty one; of rows that repeat a doc_id one is placed.
    """
    docs = read_table(spark, base, "documents").select(
        "doc_id", text_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    docs = materialize(one_row_per_id(docs, "doc_id", "size", "text_crc32", "text_hash"), "documents")
    nodes = docs.withColumnRenamed("doc_id", "id")
    placed = propagate(nodes, equal_text_links(nodes, ["size", "text_crc32", "text_hash"]))
    placed = materialize(docs.join(placed, F.col("doc_id") == F.col("id"))
                         .select("doc_id", "size", "text_crc32", "shard"), "placed")
    slots = number_rows(placed, ["shard"], F.xxhash64("doc_id"), "slot")
    return slots.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
