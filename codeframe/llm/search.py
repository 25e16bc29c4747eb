"""Ranked lexical search of a set of stated queries over all documents.

The documents lie in segments of some thousand rows.  Within a segment every term's posting list is clustered by
document similarity into blocks, and a block keeps the largest contribution of each term among its documents.  That
summary bounds the score of every document in the block, so a block is skipped only when its bound is below a score
that enough documents are known to reach.  Posting lists of terms that even together cannot lift a document to that
score are not opened at all.  Scores are whole numbers, so bounds and ties are exact.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeframe.llm.ranks import number_rows
from codeframe.llm.tables import materialize, one_row_per_id, read_table

TOP = 20
SEGMENT_ROWS = 4_096
BLOCK_ROWS = 16
SKETCH = 16
# Share of the documents searched first, to learn which scores are out of reach for the rest.
SEED_SHARE = 0.02
# Queries answered in one pass over the documents.
QUERY_BLOCK = 2_000
SEED = 5

# Letters and digits of ASCII, and every other character beyond it, as UTF-8 bytes.
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def terms(text: bytes) -> list[bytes]:
    return TERM.findall(text.translate(LOWER))


class Query(NamedTuple):
    """A query's terms (numbers in the vocabulary, ascending) and the weight of each times its repeats."""

    item_id: int
    terms: np.ndarray
    weights: np.ndarray


class Corpus(NamedTuple):
    """Documents with a term, and all their terms with repeats."""

    documents: int
    terms: int


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``length`` (all terms with repeats), and the numbers and counts of the vocabulary's terms in a text.

    Rows without a doc_id are left out; a null text has no terms.
    """

    def count(batches):
        for batch in batches:
            lengths, numbers, counts = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                found = terms(text.as_py() or b"")
                number = np.array([n for n in map(vocabulary.get, found) if n is not None], np.int32)
                each, times = np.unique(number, return_counts=True)
                lengths.append(len(found))
                numbers.append(each.tolist())
                counts.append(times.tolist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(numbers, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int64()))], ["doc_id", "length", "terms", "counts"])

    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<long>")


def term_weights(counted: DataFrame, size: int) -> tuple[Corpus, np.ndarray]:
    """The corpus size and, for every term of the vocabulary, floor(1000 * ln((2N + 2) / (2df + 1)))."""
    total = counted.where("length > 0").agg(F.count("*").alias("n"), F.sum("length").alias("terms")).first()
    corpus = Corpus(total["n"], total["terms"] or 0)
    holding = np.zeros(size, np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    ratio = [(2 * corpus.documents + 2) / (2 * int(df) + 1) for df in holding]
    return corpus, np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def contributions(counts: np.ndarray, lengths: np.ndarray, corpus: Corpus) -> np.ndarray:
    """What a term adds to a score before its weight, from its count in a document and the document's length."""
    m = 75 + (25 * lengths * corpus.documents) // corpus.terms
    return (1_000_000_000 * counts) // (1_000 * counts + 12 * m)


class Segment:
    """Some thousand documents with a matrix of contributions, and posting lists cut into blocks of similar documents."""

    def __init__(self, batch: pa.RecordBatch, corpus: Corpus, size: int):
        self.ids = np.array(batch.column("doc_id"))
        numbers = batch.column("terms")
        rows = np.repeat(np.arange(len(self.ids)), np.diff(np.array(numbers.offsets)))
        numbers, counts = np.array(numbers.flatten()), np.array(batch.column("counts").flatten())
        present = np.unique(numbers)
        self.column = np.full(size, -1)
        self.column[present] = np.arange(len(present))
        # Contributions are below a million, which single precision holds exactly.
        self.matrix = np.zeros((len(self.ids), len(present)), np.float32)
        self.matrix[rows, self.column[numbers]] = contributions(counts, np.array(batch.column("length"))[rows], corpus)
        self.highest = self.matrix.max(axis=0, initial=0)
        sketch = self.matrix @ np.random.default_rng(SEED).normal(size=(len(present), SKETCH)).astype(np.float32)
        self.sketch = sketch / np.maximum(np.linalg.norm(sketch, axis=1, keepdims=True), 1)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def blocks(self, column: int) -> tuple[np.ndarray, np.ndarray]:
        """The posting list of a term, block by block, and where each block starts."""
        if column not in self.lists:
            rows = np.flatnonzero(self.matrix[:, column])
            centres = self.sketch[rows[::BLOCK_ROWS]]
            nearest = (self.sketch[rows] @ centres.T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            self.lists[column] = rows[order], np.flatnonzero(np.diff(nearest[order], prepend=-1))
        return self.lists[column]

    def search(self, query: Query, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the documents that score at least ``least`` (and above 0)."""
        columns = self.column[query.terms]
        columns, weights = columns[columns >= 0], query.weights[columns >= 0].astype(np.float64)
        # Float sums are exact below 2^53, far above any score of a query of fewer than a hundred thousand terms.
        reach = self.highest[columns] * weights
        order = np.argsort(reach, kind="stable")
        opened = order[np.cumsum(reach[order]) >= max(least, 1)]
        found = [np.empty(0, np.int64)]
        for column in columns[opened]:
            rows, starts = self.blocks(column)
            summary = np.maximum.reduceat(self.matrix[np.ix_(rows, columns)], starts, axis=0)
            alive = summary @ weights >= least
            found.append(rows[np.repeat(alive, np.diff(starts, append=len(rows)))])
        rows = np.unique(np.concatenate(found))
        scores = self.matrix[np.ix_(rows, columns)] @ weights
        good = scores >= max(least, 1)
        return self.ids[rows[good]], scores[good].astype(np.int64)


def best_documents(counted: DataFrame, queries: list[Query], corpus: Corpus, size: int, top: int,
                   least: dict[int, int] | None = None) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of each task's best documents, among them the best of all.

    ``least`` holds, for some queries, a score that ``top`` documents are known to reach.
    """
    known = least or {}

    def search(batches):
        floor = [known.get(q.item_id, 0) for q in queries]
        none = np.empty(0, np.int64)
        best = [(none, none) for _ in queries]
        for batch in batches:
            for lo in range(0, len(batch), SEGMENT_ROWS):
                segment = Segment(batch.slice(lo, SEGMENT_ROWS), corpus, size)
                for i, query in enumerate(queries):
                    ids, scores = segment.search(query, floor[i])
                    if len(ids):
                        ids, scores = np.concatenate([best[i][0], ids]), np.concatenate([best[i][1], scores])
                        order = np.lexsort((ids, -scores))[:top]
                        best[i] = ids[order], scores[order]
                        if len(order) == top:
                            floor[i] = max(floor[i], int(scores[order[-1]]))
        items = np.repeat([q.item_id for q in queries], [len(ids) for ids, _ in best]).astype(np.int64)
        ids, scores = (np.concatenate([none, *column]) for column in zip((none, none), *best))
        yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

    return counted.where(F.size("terms") > 0).mapInArrow(search, "item_id long, doc_id long, score long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``top`` documents (doc_id, text) of each item (item_id, text): item_id, rank from 1, doc_id and score.

    Equal scores rank by doc_id, and documents that share no term of weight with an item are none of its results.  Rows that
    repeat a doc_id are documents of their own.  Of rows that repeat an item_id the smallest text counts; items without an
    id or a term have no results.  The items reach the tasks in blocks of ``query_block``, each a pass over the documents.
    """
    items = materialize(one_row_per_id(items.where("item_id is not null and text is not null"), "item_id", "text"), "items")
    ids = number_rows(items.select("item_id"), [], F.xxhash64("item_id"), "number")
    ids = materialize(ids.select("item_id", F.floor(F.col("number") / query_block).alias("part")), "item_numbers")
    answers = None
    for part in range((ids.agg(F.max("part")).first()[0] or 0) + 1):
        rows = items.join(ids.where(F.col("part") == part), "item_id").select("item_id", "text").orderBy("item_id").collect()
        found = _rank_block(docs, [(int(r["item_id"]), terms(r["text"].encode())) for r in rows], top)
        answers = found if answers is None else answers.union(found)
    return answers


def _rank_block(docs: DataFrame, items: list[tuple[int, list[bytes]]], top: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, found in items for t in found}))}
    counted = materialize(count_terms(docs, vocabulary), "term_counts")
    corpus, weights = term_weights(counted, len(vocabulary))
    queries = []
    for item_id, found in items:
        each, times = np.unique([vocabulary[t] for t in found], return_counts=True)
        queries.append(Query(item_id, each.astype(np.int64), weights[each.astype(np.int64)] * times))
    queries = [q for q in queries if len(q.terms)]
    seeds = best_documents(counted.sample(SEED_SHARE, SEED), queries, corpus, len(vocabulary), top)
    least = _ranked(seeds, top).where(F.col("rank") == top).select("item_id", "score").collect()
    found = best_documents(counted, queries, corpus, len(vocabulary), top, {r["item_id"]: r["score"] for r in least})
    return _ranked(found, top).select("item_id", "rank", "doc_id", "score")


def search_benchmark(spark: SparkSession, base: str) -> DataFrame:
    """The documents most like each benchmark item, to find passages of it that leaked into the corpus."""
    return rank_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
