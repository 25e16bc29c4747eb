"""The prefix trie against one built from plain dictionaries, on made-up chat turns."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from codeframe.llm import conversations

TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(told: dict[int, tuple]):
    """Nodes of the trie of ``told``: the (role, text) turns of each conversation."""
    members, ending = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(told.items()):
        ending[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, who in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(who) - 1) * words
    return sorted((who[0], len(p), members[p[:-1]][0] if p else -1, len(who), children[p], leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, ending[p])).encode()).hexdigest()) for p, who in members.items())


def found(trie):
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.collect())


@pytest.mark.parametrize("shard_turns, merge_shards", [(500_000, 500), (30, 100), (20, 2)])
def test_equals_a_plain_trie(spark, shard_turns, merge_shards):
    rng = np.random.default_rng(8)
    told = {}
    for conv_id in range(300):  # made-up turns, few enough for openings to repeat
        told[conv_id] = tuple(("user" if d % 2 == 0 else "assistant", "so " * int(rng.integers(0, 3)) + "on")
                              for d in range(int(rng.integers(0, 7))))
    for conv_id in range(300, 360):  # copies of one conversation, and one far longer than the others
        told[conv_id] = told[7]
    told[999] = tuple(("user", f"line {d}") for d in range(700))
    rows = [(c, d, *turn) for c, turns in told.items() for d, turn in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in told], "conv_id long")
    trie = conversations.prefix_trie(spark.createDataFrame(rows, TURNS), ids, shard_turns, merge_shards)
    assert found(trie) == plain_trie(told)


def test_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (2, 5, "user", "first"), (2, 9, "", ""), (None, 0, "user", "lost"),
            (3, 1, "user", "b"), (3, 1, "user", "b"), (4, 1, "userb", "")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as path", "'x' as words", "2 as shard")
    told = {1: (("user", "first"), ("", "")), 3: (("user", "b"), ("user", "b")), 4: (("userb", ""),)}
    told[2] = told[1]
    assert found(conversations.prefix_trie(turns)) == plain_trie(told)


def test_equal_conversations_with_tied_turns_share_a_path(spark):
    rows = [(c, 1, "user", text) for c, texts in ((1, "xyz"), (2, "zyx"), (3, "yzx")) for text in texts]
    nodes = found(conversations.prefix_trie(spark.createDataFrame(rows, TURNS)))
    assert len(nodes) == 4 and all(n[0] == 1 and n[3] == 3 for n in nodes)


def test_without_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert found(conversations.prefix_trie(none)) == []
    ids = spark.createDataFrame([(5,), (3,), (None,), (3,)], "conv_id long")
    assert found(conversations.prefix_trie(none, ids)) == plain_trie({5: (), 3: ()})
