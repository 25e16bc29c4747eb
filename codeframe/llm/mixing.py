"""Mixing sources by temperature.

Each source's share of tokens is raised to an exponent between 0 (all sources alike) and 1 (as they come)
and normalised.  The exponent is bisected: it is the largest that reaches a target entropy, raised if
a source would then be repeated more often than allowed.  The weights become budgets: the largest source is read once, others as
often as their weight asks, and the last pass over a source may be partial.  Every pass is its own
permutation, and the passes are dealt into blocks that each hold the sources in their target weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.llm.ranks import running_sum
from codeframe.llm.tables import materialize, one_row_per_id, read_table

ENTROPY_SHARE = 0.95
MAX_REPEATS = 2.0
BLOCK_TOKENS = 1_000_000
HALVINGS = 20
STEPS_PER_JOB = 5


def _bisect(sources: DataFrame, measure, holds, growing: bool) -> float:
    """An exponent in [0, 1] where ``holds(measure)`` turns true, to 2**-HALVINGS.

    ``growing``: it holds for large exponents and the smallest is wanted; otherwise it holds for small ones
    and the largest is wanted.  One job evaluates all midpoints of the next ``STEPS_PER_JOB`` halvings.
    """
    low, high = 0.0, 1.0
    for _ in range(HALVINGS // STEPS_PER_JOB):
        n = 1 << STEPS_PER_JOB
        points = [low + (high - low) * i / n for i in range(1, n)]
        row = sources.agg(*[measure(a).alias(f"m{i}") for i, a in enumerate(points)]).first()
        for _ in range(STEPS_PER_JOB):
            middle = (low + high) / 2
            i = min(range(n - 1), key=lambda k: abs(points[k] - middle))
            if holds(row[i]) == growing:
                high = middle
            else:
                low = middle
    return high if growing else low


def temperature(sources: DataFrame, entropy_share: float = ENTROPY_SHARE, max_repeats: float = MAX_REPEATS) -> float:
    """The exponent for ``sources`` (tokens per source)."""
    top, total, n = sources.agg(F.max("tokens"), F.sum("tokens"), F.count("*")).first()
    if n < 2:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))

    def entropy(a):
        powered = F.pow(share, F.lit(a))
        return F.log(F.sum(powered)) - F.sum(powered * F.log(powered)) / F.sum(powered)

    def repeats(a):
        return F.max(F.pow(F.lit(float(top)) / F.col("tokens"), F.lit(1 - a)))

    wanted = _bisect(sources, entropy, lambda h: h >= entropy_share * math.log(n), growing=False)
    allowed = _bisect(sources, repeats, lambda r: r <= max_repeats, growing=True)
    return max(wanted, allowed)


def mix(docs: DataFrame, entropy_share: float = ENTROPY_SHARE, max_repeats: float = MAX_REPEATS,
        block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Schedule documents: one row per reading of a document.

    ``docs`` has ``doc_id``, ``source`` and ``tokens`` and should be a written table.  Returns these with
    ``weight`` (the source's share of the mixture), ``pass`` (0 for the first reading), ``block`` and ``position``
    (gapless from 0 in the block).  Every document is read at least once.  A null source is a source of its
    own; a document without tokens counts as one token.
    """
    docs = docs.withColumn("tokens", F.greatest(F.coalesce("tokens", F.lit(0)), F.lit(1)).cast("long"))
    sources = materialize(docs.groupBy("source").agg(F.sum("tokens").alias("tokens")), "sources")
    power = temperature(sources, entropy_share, max_repeats)
    top = sources.agg(F.max("tokens")).first()[0] or 1
    # Reading the largest source once gives every other one tokens * (top / tokens) ** (1 - power).
    readings = F.pow(F.lit(float(top)) / F.col("tokens"), F.lit(1 - power))
    budgets = sources.select(F.col("source").alias("of"), F.col("tokens").alias("source_tokens"), readings.alias("readings"),
                             (F.col("tokens") * readings).alias("budget"))
    total = budgets.agg(F.sum("budget")).first()[0] or 0.0
    blocks = max(1, math.ceil(total / block_tokens))
    planned = docs.join(budgets, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    passes = materialize(planned.withColumn("pass", F.explode(F.sequence(F.lit(0), (F.ceil("readings") - 1).cast("int")))), "passes")
    order = F.xxhash64("doc_id", "pass", F.lit("pass"))
    before = running_sum(passes, ["source", "pass"], order, F.col("tokens"), "before")
    read = before.where(F.col("pass") * F.col("source_tokens") + F.col("before") < F.col("budget"))
    spot = (F.col("pass") * F.col("source_tokens") + F.col("before")) / F.col("budget")
    dealt = materialize(read.select("doc_id", "source", "tokens", (F.col("budget") / F.lit(total or 1.0)).alias("weight"), "pass",
                                    F.least(F.floor(spot * blocks), F.lit(blocks - 1)).cast("long").alias("block")), "dealt")
    return running_sum(dealt, ["block"], F.xxhash64("doc_id", "pass", F.lit("block")), F.lit(1), "position")


def count_tokens(text: Column) -> Column:
    """Words and marks of a text, close to its number of tokens."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[\p{L}\p{M}\p{N}]++|[^\s\p{L}\p{M}\p{N}]"))


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """The reading schedule of all documents with their sources in target weights."""
    docs = read_table(spark, base, "documents").select("doc_id", "source", count_tokens(F.col("text")).cast("long").alias("tokens"))
    return mix(materialize(one_row_per_id(docs, "doc_id", "source", "tokens"), "documents"))
