"""Ranked search against a plain scan of all documents, on small made-up rows and on the sample tables."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from codeframe.llm import search
from codeframe.llm.tables import read_table

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def scan(docs, items, top=20):
    """The ranking computed document by document."""
    counted = [(i, Counter(TERM.findall((text or "").translate(LOWER)))) for i, text in docs if i is not None]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    n, total = len(counted), sum(size for *_, size in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    out = []
    for item, text in items:
        asked = Counter(TERM.findall((text or "").translate(LOWER)))
        scores = []
        for i, c, size in counted:
            m = 75 + 25 * size * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                        for t, times in asked.items() if t in c)
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top])]
    return sorted(out)


def ranked(spark, docs, items, **options):
    found = search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                  spark.createDataFrame(items, "item_id long, text string"), **options)
    return sorted(tuple(r) for r in found.collect())


@pytest.fixture
def small_segments(monkeypatch):
    """Many segments and blocks, so that lists are clustered and skipped on few rows."""
    monkeypatch.setattr(search, "SEGMENT_ROWS", 64)
    monkeypatch.setattr(search, "BLOCK_ROWS", 4)


def test_equals_a_scan_with_ties_and_common_words(spark, small_segments):
    rng = np.random.default_rng(2)
    words = [f"w{i}" for i in range(60)]
    share = 1 / np.arange(1, 61)
    docs = [(int(i), " ".join(rng.choice(words, int(rng.integers(1, 60)), p=share / share.sum()))) for i in rng.permutation(900)]
    docs += [(1000 + i, docs[5][1]) for i in range(60)]  # a group of copies, which all score alike
    items = [(i, " ".join(rng.choice(words, 12))) for i in range(15)] + [(99, docs[5][1])]
    assert ranked(spark, docs, items) == scan(docs, items)
    assert ranked(spark, docs, items, top=3, query_block=4) == scan(docs, items, 3)


def test_bounds_hold_and_skip_blocks(small_segments):
    rng = np.random.default_rng(4)
    numbers = [np.unique(rng.integers(0, 30, 8)).tolist() for _ in range(64)]
    batch = pa.RecordBatch.from_arrays(
        [pa.array(range(64)), pa.array([len(n) for n in numbers]), pa.array(numbers, pa.list_(pa.int32())),
         pa.array([[1] * len(n) for n in numbers], pa.list_(pa.int64()))], ["doc_id", "length", "terms", "counts"])
    segment = search.Segment(batch, search.Corpus(64, sum(map(len, numbers))), 30)
    query = search.Query(1, np.arange(10), np.arange(1, 11))
    ids, scores = segment.search(query, 0)
    for least in np.sort(scores)[[0, len(scores) // 2, -1]]:
        found, _ = segment.search(query, int(least))
        assert sorted(found) == sorted(ids[scores >= least])
    for column in range(segment.matrix.shape[1]):
        rows, starts = segment.blocks(column)
        assert sorted(rows) == np.flatnonzero(segment.matrix[:, column]).tolist() and (len(rows) < 9 or len(starts) > 1)


def test_odd_rows(spark):
    docs = [(1, "Über ÜBER über x1"), (2, None), (3, ""), (4, "... --- !"), (None, "über"), (5, "über"), (5, "über"), (6, "z" * 100_000 + " über"),
            (7, "other"), (8, "more"), (9, "rows")]
    items = [(1, "über"), (1, "zzz"), (2, None), (3, "?!"), (None, "über"), (4, "X1 Ü")]
    # Item 1 is there twice, and "zzz", which no document holds, is the smaller of its texts.
    assert ranked(spark, docs, items) == scan(docs, [(1, "zzz"), (4, "X1 Ü")])
    assert ranked(spark, docs, [(1, "über")]) == scan(docs, [(1, "über")])


def test_empty_tables(spark):
    assert ranked(spark, [], [(1, "a")]) == [] and ranked(spark, [(1, "a")], []) == [] and ranked(spark, [(1, None)], [(1, "a")]) == []


def test_whole_tables_equal_a_scan(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs, items = ([tuple(r) for r in read_table(spark, base, name).select(key, "text").collect()]
                   for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert sorted(tuple(r) for r in search.search_benchmark(spark, base).collect()) == scan(docs, items)
