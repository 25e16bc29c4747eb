"""Toxicity scores from a linear classifier over character n-grams.

Texts become sets of hashed n-grams of 3 to 5 bytes, upper-case ASCII letters and blanks made alike.  From labelled
texts each n-gram gets its naive Bayes log-count ratio: how much likelier it is in toxic texts than in others.  N-grams
whose ratio is within chance are left out, the rest are features scaled by their ratio, and logistic regression weighs
them.  Presence counts, not frequency, so one insult in a long text weighs as much as in a short one.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.llm.tables import materialize, one_row_per_id, read_table

SIZES = (3, 4, 5)
HASH_BITS = 20
PIECE_BYTES = 1 << 20
# Labelled texts the classifier is fitted on, at most, of each class.
TRAIN_ROWS = 15_000
TRAIN_PARTS = 32
# Least distance of a log-count ratio from zero, in standard errors, for its n-gram to be a feature.
MIN_ERRORS = 4.0
PENALTY = 1e-4
THRESHOLD = 0.7
COUNT_ROWS = 1 << 12

FOLD = np.arange(256, dtype=np.uint64)
FOLD[ord("A"):ord("Z") + 1] += 32
FOLD[9:14] = 32


class Classifier(NamedTuple):
    """Hashed n-grams, what each adds to the log-odds of a text that holds it, and the log-odds without any."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float


def hashed_ngrams(raw: bytes):
    """The buckets of a text's n-grams, repeats included, one array for each size and piece of the text."""
    data = np.frombuffer(b" " + raw + b" ", np.uint8)
    longest = max(SIZES)
    for lo in range(0, max(len(data) - longest + 1, 1), PIECE_BYTES):
        piece = FOLD[data[lo:lo + PIECE_BYTES + longest - 1]]
        number = piece
        for n in range(2, longest + 1):
            if len(piece) < n:
                break
            number = number[:-1] * np.uint64(0x100000001B3) + piece[n - 1:]
            if n in SIZES:
                mixed = (number + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)
                yield (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int32)


def _present(raw: bytes, feature: np.ndarray) -> np.ndarray:
    """The features of a text, each once; ``feature`` holds the feature of every bucket, or -1."""
    found = [hit[hit >= 0] for hit in (feature[b] for b in hashed_ngrams(raw))]
    return np.unique(np.concatenate(found)) if found else np.empty(0, np.int32)


def _texts(column: pa.Array):
    for text in column.cast(pa.binary()):
        yield text.as_py() or b""


def ngram_counts(labelled: DataFrame) -> np.ndarray:
    """How many texts of each label (0 and 1) hold each hashed n-gram: an array of two rows.

    Every task adds up its texts and hands on one count for each bucket, so what reaches Spark's driver has a fixed size.
    """

    def count(batches):
        counts = np.zeros((2, 1 << HASH_BITS), np.int64)
        for batch in batches:
            for label, raw in zip(batch.column(0).to_pylist(), _texts(batch.column(1))):
                seen = np.concatenate([*hashed_ngrams(raw), np.empty(0, np.int32)])
                counts[label, np.unique(seen)] += 1
        for label, block in np.argwhere(counts.reshape(2, -1, COUNT_ROWS).any(axis=2)):
            part = counts[label].reshape(-1, COUNT_ROWS)[block]
            yield pa.RecordBatch.from_arrays([pa.array([label], pa.int32()), pa.array([block], pa.int32()),
                                              pa.array([part.tolist()], pa.list_(pa.int64()))], ["label", "block", "counts"])

    def add(parts):
        total = np.array(parts.column("counts").combine_chunks().flatten()).reshape(-1, COUNT_ROWS).sum(axis=0)
        return pa.table({"label": parts.column("label")[:1], "block": parts.column("block")[:1],
                         "counts": pa.array([total.tolist()], pa.list_(pa.int64()))})

    schema = "label int, block int, counts array<long>"
    sums = labelled.select("label", "text").mapInArrow(count, schema).groupBy("label", "block").applyInArrow(add, schema)
    out = np.zeros((2, 1 << HASH_BITS), np.int64)
    for row in sums.toLocalIterator():
        out[row["label"], row["block"] * COUNT_ROWS:(row["block"] + 1) * COUNT_ROWS] = row["counts"]
    return out


def fit(labelled: DataFrame, min_errors: float = MIN_ERRORS) -> Classifier:
    """A classifier from ``labelled`` (label 0 or 1, text, weight), a written table of bounded size.

    With one label alone, or no telling n-gram, every text gets the (smoothed) share of toxic texts as its score.
    """
    sizes = {r["label"]: (r["n"], r["weight"]) for r in labelled.groupBy("label").agg(
        F.count("*").alias("n"), F.sum("weight").alias("weight")).collect()}
    (n0, w0), (n1, w1) = sizes.get(0, (0, 0.0)), sizes.get(1, (0, 0.0))
    prior = Classifier(np.empty(0, np.int64), np.empty(0), float(np.log((w1 + 0.5) / (w0 + 0.5))))
    if not n0 or not n1:
        return prior
    other, toxic = ngram_counts(labelled) + 1.0
    ratio = np.log((toxic / (n1 + 2)) / (other / (n0 + 2)))
    buckets = np.flatnonzero(np.abs(ratio) >= min_errors * np.sqrt(1 / toxic + 1 / other))
    if not len(buckets):
        return prior
    ratios, size = ratio[buckets], len(buckets)

    def present(batches):
        feature = _feature_table(buckets)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([_present(raw, feature).tolist() for raw in _texts(batch.column(2))],
                                                            pa.list_(pa.int32()))], ["label", "weight", "present"])

    scaled = F.udf(lambda at: SparseVector(size, at, ratios[at]), VectorUDT())
    rows = materialize(labelled.select("label", "weight", "text").mapInArrow(
        present, "label int, weight double, present array<int>"), "toxicity_features")
    model = LogisticRegression(regParam=PENALTY, standardization=False, maxIter=100, weightCol="weight").fit(
        rows.select(F.col("label").cast("double").alias("label"), "weight", scaled("present").alias("features")))
    return Classifier(buckets, model.coefficients.toArray() * ratios, float(model.intercept))


def _feature_table(buckets: np.ndarray) -> np.ndarray:
    feature = np.full(1 << HASH_BITS, -1, np.int32)
    feature[buckets] = np.arange(len(buckets))
    return feature


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and the ``score`` (0 to 1) of every whole text; a null text is empty."""

    def scores(batches):
        feature = _feature_table(classifier.buckets)
        for batch in batches:
            odds = np.array([classifier.weights[_present(raw, feature)].sum() for raw in _texts(batch.column(1))], np.float64)
            chance = 1 / (1 + np.exp(-np.clip(odds + classifier.intercept, -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chance)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scores, "doc_id long, score double")


def training_texts(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> DataFrame:
    """At most ``rows`` texts of each label, picked by a hash of their id; weights restore the labels' shares.

    ``labels`` has doc_id and label.  Of rows that repeat a doc_id the smaller label counts; other labels than 0 and 1 are
    none.  Only the picked ids are sent to the tasks that read the texts.
    """
    known = materialize(one_row_per_id(labels.where("doc_id is not null and label in (0, 1)"), "doc_id", "label"), "labels")
    order = F.xxhash64("doc_id")
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    picked = [known.where(F.col("label") == label).orderBy(order, "doc_id").limit(rows)
              .withColumn("weight", F.lit(max(1.0, total / rows))) for label, total in sorted(totals.items())]
    ids = reduce(DataFrame.unionAll, picked) if picked else known.withColumn("weight", F.lit(1.0))
    texts = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    texts = texts.select(F.col("label").cast("int").alias("label"), "weight", "text")
    return materialize(texts.repartition(TRAIN_PARTS), "labelled_texts")


def score_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its toxicity, learned from two thirds of the labelled ones; the rest is held out."""
    docs = read_table(spark, base, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, base, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    found = score(docs, fit(training_texts(docs, labels)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
