"""The prefix trie of conversations: which openings many of them share, and what sharing them saves.

Every distinct turn gets a number, so a conversation is a short list of numbers.  The lists are dealt in order to range
shards, and each shard builds a ternary search tree of its own, inserting the middle list first.  One pass over its nodes,
children before parents, adds up members, leaves and savings.  Only the nodes on a shard's first and last list can
continue in a neighbouring shard; they are handed on as chains and merged the same way, group by group, up to the root.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codeframe.llm.tables import materialize

WORD = r"[^\x20\x09-\x0D]+"
# Turns that one shard holds, and shards whose open nodes are merged by one task.
SHARD_TURNS = 500_000
MERGE_SHARDS = 500
NO_ID = 2**63 - 1
NO_ENDS = hashlib.sha256().hexdigest()

# Per depth of a list: members, smallest member, finished children, their leaves and savings, and the hash of its own members.
CHAIN = {"path": "array<long>", "words": "array<long>", "members": "array<long>", "lowest": "array<long>",
         "children": "array<long>", "leaves": "array<long>", "saved": "array<long>", "ends": "array<string>"}
NODE = {"conv_id": "long", "depth": "long", "parent_conv_id": "long", "n_convs": "long", "n_children": "long",
        "n_leaves": "long", "saved_tokens": "long", "ends_sha256": "string", "name": "string", "parent": "string"}
SCHEMA = ", ".join(f"{name} {kind}" for name, kind in {**NODE, "shard": "long", **CHAIN}.items())
ARROW = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()),
                           "array<string>": pa.list_(pa.string())}[kind])
                   for name, kind in {**NODE, "shard": "long", **CHAIN}.items()])


class Trie:
    """A ternary search tree over lists of turn numbers; node 0 is the root, and parents precede their children."""

    def __init__(self):
        self.turn, self.below, self.above, self.first = [0], [0], [0], [0]
        self.parent, self.depth, self.words = [-1], [0], [0]
        self.members, self.lowest, self.children, self.leaves, self.saved = [0], [NO_ID], [0], [0], [0]
        self.ends: list[str | None] = [None]

    def _child(self, node: int, turn: int, words: int) -> int:
        at, link, owner = self.first[node], self.first, node
        while at:
            if turn == self.turn[at]:
                return at
            owner, link = at, self.below if turn < self.turn[at] else self.above
            at = link[at]
        link[owner] = new = len(self.turn)
        for column, value in ((self.turn, turn), (self.below, 0), (self.above, 0), (self.first, 0), (self.parent, node),
                              (self.depth, self.depth[node] + 1), (self.words, words), (self.members, 0), (self.lowest, NO_ID),
                              (self.children, 0), (self.leaves, 0), (self.saved, 0), (self.ends, None)):
            column.append(value)
        return new

    def insert(self, chain: dict) -> list[int]:
        """Add a chain's figures to the nodes along its path, and return these nodes."""
        node, nodes = 0, [0]
        for turn, words in zip(chain["path"], chain["words"]):
            node = self._child(node, turn, words)
            nodes.append(node)
        for at, members, lowest, children, leaves, saved, ends in zip(
                nodes, *(chain[c] for c in ("members", "lowest", "children", "leaves", "saved", "ends"))):
            self.members[at] += members
            self.lowest[at] = min(self.lowest[at], lowest)
            self.children[at] += children
            self.leaves[at] += leaves
            self.saved[at] += saved
            self.ends[at] = self.ends[at] or ends
        return nodes

    def names(self) -> list[str]:
        """A name for every node that is the same in every shard: a digest of the turns that lead to it."""
        names = [hashlib.blake2b(digest_size=16).hexdigest()]
        for turn, parent in zip(self.turn[1:], self.parent[1:]):
            names.append(hashlib.blake2b(f"{names[parent]} {turn}".encode(), digest_size=16).hexdigest())
        return names


def middle_first(size: int) -> list[int]:
    """The numbers below ``size``, each range's middle before its halves."""
    order, ranges = [], [(0, size)]
    for lo, hi in ranges:
        if lo < hi:
            middle = (lo + hi) // 2
            order.append(middle)
            ranges += [(lo, middle), (middle + 1, hi)]
    return order


def fold(chains: list[dict], shard: int, merging: bool, last: bool):
    """Finished nodes, and chains of those that neighbouring shards may continue, from the ordered chains of one shard.

    With ``last`` there are no neighbours, and every node is finished.  Nodes finished while ``merging`` carry their names,
    since their children may have been finished before them.
    """
    trie, paths = Trie(), {}
    for i in middle_first(len(chains)):
        nodes = trie.insert(chains[i])
        if i in (0, len(chains) - 1):
            paths[i] = nodes
    names = trie.names()
    is_open = set() if last else {node for nodes in paths.values() for node in nodes}
    for node in range(len(trie.turn) - 1, -1, -1):
        if node in is_open:
            continue
        parent = trie.parent[node]
        leaves = trie.leaves[node] if trie.children[node] else 1
        saved = trie.saved[node] + (trie.members[node] - 1) * trie.words[node]
        if parent >= 0:
            trie.children[parent] += 1
            trie.leaves[parent] += leaves
            trie.saved[parent] += saved
        known = parent >= 0 and parent not in is_open
        yield {"conv_id": trie.lowest[node], "depth": trie.depth[node], "parent_conv_id": trie.lowest[parent] if known else None,
               "n_convs": trie.members[node], "n_children": trie.children[node], "n_leaves": leaves, "saved_tokens": saved,
               "ends_sha256": trie.ends[node] or NO_ENDS, "name": names[node] if merging else None,
               "parent": names[parent] if parent >= 0 and not known else None}
    told = set()
    for nodes in paths.values() if not last else ():
        new = [node not in told for node in nodes]
        told.update(nodes)
        yield {"shard": shard, "path": [trie.turn[n] for n in nodes[1:]], "words": [trie.words[n] for n in nodes[1:]],
               "lowest": [trie.lowest[n] if own else NO_ID for n, own in zip(nodes, new)],
               "ends": [trie.ends[n] if own else None for n, own in zip(nodes, new)],
               **{c: [getattr(trie, c)[n] if own else 0 for n, own in zip(nodes, new)]
                  for c in ("members", "children", "leaves", "saved")}}


def _fold_shards(merging: bool, last: bool):
    """Fold the rows of each shard; they come sorted by shard and path, and a shard's rows may span batches."""

    def shards(batches):
        shard, chains = None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    if chains:
                        yield shard, chains
                    shard, chains = row["shard"], []
                chains.append(row)
        if chains:
            yield shard, chains

    def run(batches):
        rows = []
        for shard, chains in shards(batches):
            for row in fold(chains, shard, merging, last):
                rows.append(row)
                if len(rows) == 5_000:
                    yield pa.RecordBatch.from_pylist(rows, ARROW)
                    rows = []
        yield pa.RecordBatch.from_pylist(rows, ARROW)

    return run


def number_turns(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, and the numbers (``path``) and words of its turns in order of ``turn``.

    Only digests of roles and texts are shuffled, never the texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    slim = materialize(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")), "turns")
    dictionary = materialize(slim.select("digest").distinct().withColumn("number", F.monotonically_increasing_id()), "dictionary")
    # Of turns with the same place the digest decides, so equal conversations get equal paths.
    entry = F.struct("turn", "digest", "number", "words")
    rows = slim.join(dictionary, "digest").groupBy("conv_id").agg(F.array_sort(F.collect_list(entry)).alias("t"))
    return rows.select("conv_id", F.col("t.number").alias("path"), F.col("t.words").alias("words"))


def distinct_paths(conversations: DataFrame) -> DataFrame:
    """Each distinct path with its words, members, smallest member and the hash of its members' ids in order.

    The hash runs over the sorted rows as they stream by, so a path that very many conversations share takes no memory.
    """
    schema = "path array<long>, words array<long>, n long, low long, ends string"

    def combine(batches):
        path, words, n, low, ends = None, None, 0, None, None

        def done():
            return pa.RecordBatch.from_arrays([
                pa.array([path], pa.list_(pa.int64())), pa.array([words], pa.list_(pa.int64())), pa.array([n], pa.int64()),
                pa.array([low], pa.int64()), pa.array([ends.hexdigest()])], ["path", "words", "n", "low", "ends"])

        ready = []
        for batch in batches:
            for conv_id, next_path, next_words in zip(*(c.to_pylist() for c in batch.columns)):
                if next_path != path:
                    if n:
                        ready.append(done())
                    path, words, n, low, ends = next_path, next_words, 0, conv_id, hashlib.sha256()
                ends.update(f",{conv_id}".encode() if n else str(conv_id).encode())
                n += 1
            if ready:
                yield from pa.Table.from_batches(ready).combine_chunks().to_batches()
                ready = []
        if n:
            yield done()

    rows = conversations.select("conv_id", "path", "words")
    return rows.repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(combine, schema)


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, shard_turns: int = SHARD_TURNS,
                merge_shards: int = MERGE_SHARDS) -> DataFrame:
    """Every opening that conversations share, one row per node of their trie.

    ``turns`` has conv_id, turn, role and text; ``members`` may name further conversations (conv_id), those without turns.
    A node at depth d stands for a distinct sequence of d first turns, ordered by ``turn``, null first; a null role or text is
    empty, rows without a conv_id are left out, and of rows with the same ``turn`` the order is fixed by their content.

    Columns: conv_id (smallest conversation that starts so), depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens
    (words that need not be read again, in the whole subtree) and ends_sha256 (hash of the ids of the conversations that end
    here, joined by commas).  Without conversations there are no nodes.  The numbers of one conversation must fit into a task.
    """
    conversations = number_turns(turns)
    if members is not None:
        every = members.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        none = F.array().cast("array<long>")
        conversations = every.join(conversations, "conv_id", "full").select(
            "conv_id", *[F.coalesce(c, none).alias(c) for c in ("path", "words")])
    paths = materialize(distinct_paths(conversations), "paths")

    total = paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0
    shards = max(1, -(-total // shard_turns))
    size = F.size("path") + 1
    rows = paths.repartitionByRange(shards, "path").sortWithinPartitions("path").select(
        F.spark_partition_id().cast("long").alias("shard"), "path", "words",
        F.array_repeat("n", size).alias("members"), F.array_repeat("low", size).alias("lowest"),
        *[F.array_repeat(F.lit(0).cast("long"), size).alias(c) for c in ("children", "leaves", "saved")],
        F.concat(F.array_repeat(F.lit(None).cast("string"), size - 1), F.array("ends")).alias("ends"))
    level = materialize(rows.mapInArrow(_fold_shards(merging=False, last=False), SCHEMA), "trie")
    levels = [level]
    while True:
        chains = level.where("path is not null")
        left = chains.select("shard").distinct().count()
        if not left:
            break
        merged = chains.withColumn("shard", F.floor(F.col("shard") / merge_shards)).select("shard", *CHAIN)
        merged = merged.repartition("shard").sortWithinPartitions("shard", "path")
        last = chains.agg(F.max("shard")).first()[0] < merge_shards
        level = materialize(merged.mapInArrow(_fold_shards(merging=True, last=last), SCHEMA), "trie")
        levels.append(level)
    return _with_parents(levels)


def _with_parents(levels: list[DataFrame]) -> DataFrame:
    """All finished nodes; those finished before their parent get its conv_id by its name."""
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.union(level)
    nodes = nodes.where("path is null")
    columns = [c for c in NODE if c not in ("name", "parent")]
    parents = nodes.where("name is not null").select(F.col("name").alias("parent"), F.col("conv_id").alias("found"))
    apart = nodes.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("found"))
    return nodes.where("parent is null").select(*columns).union(apart.select(*columns))
