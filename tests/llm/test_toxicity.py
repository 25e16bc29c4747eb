"""The toxicity classifier on made-up texts: held-out accuracy, ratios counted by hand, and odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from codeframe.llm import toxicity

# Invented insults, so that no real text is judged here.
INSULTS = ("zorkbrain", "you vile gloop", "miserable quxhead")


def texts(n: int, start: int = 0):
    """Made-up texts; every third holds an insult somewhere."""
    rng = np.random.default_rng(n + start)
    words = ["river", "table", "window", "seven", "garden", "letter", "music", "stone", "market", "evening"]
    rows = []
    for i in range(start, start + n):
        said = list(rng.choice(words, int(rng.integers(5, 400))))
        if i % 3 == 0:
            said.insert(int(rng.integers(0, len(said))), INSULTS[i // 3 % 3].upper() if i % 2 else INSULTS[i // 3 % 3])
        rows.append((i, " ".join(said), int(i % 3 == 0)))
    return rows


@pytest.fixture(scope="module")
def classifier(spark):
    rows = spark.createDataFrame(texts(600), "doc_id long, text string, label int")
    return toxicity.fit(toxicity.training_texts(rows, rows.select("doc_id", "label")))


def test_held_out_texts_are_told_apart(spark, classifier):
    rows = texts(300, start=10_000)
    found = {r["doc_id"]: r["score"] for r in toxicity.score(
        spark.createDataFrame(rows, "doc_id long, text string, label int"), classifier).collect()}
    wrong = [i for i, _, label in rows if (found[i] >= toxicity.THRESHOLD) != bool(label)]
    assert len(wrong) <= 3


def test_one_insult_counts_in_a_very_long_text(spark, classifier):
    long = "river table " * 200_000
    rows = [(1, long), (2, long + INSULTS[0] + " " + long), (3, None), (4, ""), (5, "zo"), (2, "again")]
    found = [(r["doc_id"], r["score"]) for r in toxicity.score(spark.createDataFrame(rows, "doc_id long, text string"), classifier).collect()]
    score = dict(found[:5])
    assert len(found) == 6 and score[2] > score[1] and score[3] == score[4] and all(0 <= s <= 1 for _, s in found)


def test_counts_are_of_texts_not_occurrences(spark):
    rows = spark.createDataFrame([(0, "abcde abcde"), (0, "xyz"), (1, "ABCDE")], "label int, text string")
    counts = toxicity.ngram_counts(rows)
    # " abcde " has 5 + 4 + 3 n-grams of 3 to 5 bytes; those across the blank in the middle are further ones.
    shared = set(np.concatenate(list(toxicity.hashed_ngrams(b"abcde"))).tolist())
    assert len(shared) == 12 and all(counts[0, b] == counts[1, b] == 1 for b in shared) and counts[1].sum() == 12


def test_pieces_of_a_text_give_all_ngrams_once(monkeypatch):
    raw = bytes(np.random.default_rng(3).integers(97, 110, 1000, dtype=np.uint8))
    whole = np.sort(np.concatenate(list(toxicity.hashed_ngrams(raw))))
    monkeypatch.setattr(toxicity, "PIECE_BYTES", 64)
    parts = np.unique(np.concatenate(list(toxicity.hashed_ngrams(raw))))
    assert np.array_equal(np.unique(whole), parts)


def test_labels_of_one_kind_or_none_give_the_prior(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    for labels, want in (([(1, 1), (1, 0)], 0.25), ([], 0.5)):
        rows = labels + [(2, None), (None, 1), (2, 7)]
        known = spark.createDataFrame(rows, "doc_id long, label int")
        model = toxicity.fit(toxicity.training_texts(docs, known))
        assert len(model.buckets) == 0
        assert [r["score"] for r in toxicity.score(docs, model).collect()] == pytest.approx([want] * 2)
        assert math.isfinite(model.intercept)


def test_extra_columns_and_empty_tables(spark, classifier):
    docs = spark.createDataFrame([(1, "river", "x", 2.0)], "doc_id long, text string, label string, score double")
    assert toxicity.score(docs, classifier).columns == ["doc_id", "score"]
    assert toxicity.score(docs.limit(0), classifier).count() == 0
