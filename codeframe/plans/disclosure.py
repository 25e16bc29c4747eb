"""Disclosure risk: which cases a few personal traits are enough to single out.

Cases with the same traits are counted once as a group, and only groups enter the search over combinations of traits.
Each combination is one grouped count, and a count of one names the only case that has these values.  Groups are moved once
per trait, not once per combination.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.operators.variables import broadcast_if_small, q
from codeframe.plans.dictionary import materialize
from codeframe.plans.lake import latest_case_rows
from codeframe.session import run_dir
from codeframe.sources.lake import Lake

TRAITS = ("region", "urban", "sex", "age", "educ", "employed", "hh_size")
# The order in which traits place the groups; those with many values first.
PLACING = ("age", "educ", "hh_size", "region")
GROUPS_PER_TASK = 50_000
WORD = 64


def _has(combination: Column, trait: int) -> Column:
    return F.shiftright(combination, trait).bitwiseAND(1) == 1


def _mask(word: int, holds: Callable[[int], bool]) -> Column:
    """The combinations of one word of a set for which ``holds``, as bits."""
    bits = sum(1 << c for c in range(WORD) if holds(word * WORD + c))
    return F.lit(bits - (1 << WORD) if bits >> (WORD - 1) else bits).cast("long")


def smallest_sets(words: list[Column], n_traits: int) -> list[Column]:
    """Of a set of combinations, one bit each, those that are not another one with more traits.

    The set must hold with a combination all that contain it, so one trait less is all there is to look for.
    """
    larger = [F.lit(0).cast("long") for _ in words]
    for i in range(n_traits):
        for w, word in enumerate(words):
            if 1 << i < WORD:
                larger[w] = larger[w].bitwiseOR(F.shiftleft(word.bitwiseAND(_mask(w, lambda c: not c >> i & 1)), 1 << i))
            elif w & (1 << i) // WORD:
                larger[w] = larger[w].bitwiseOR(words[w - (1 << i) // WORD])
    return [word.bitwiseAND(F.bitwise_not(more)) for word, more in zip(words, larger)]


def combinations_alone(groups: DataFrame, traits: tuple[str, ...], n_groups: int) -> DataFrame:
    """(file_id, case_id, combination) where no other case of the file has the same values in the combination's traits.

    Groups go to a task by file and the value of one trait, which counts all combinations with this trait there.  Then the
    trait is dropped, groups that became alike are merged, and the next trait places them.
    """
    found, left = None, [t for t in PLACING if t in traits] + [t for t in traits if t not in PLACING]
    tasks = max(groups.sparkSession.sparkContext.defaultParallelism, -(-n_groups // GROUPS_PER_TASK))
    total = [F.sum("same_traits").alias("same_traits"), F.min("case_id").alias("case_id")]
    while left:
        placing, *left = left
        bits = sum(1 << traits.index(t) for t in left)
        own = 1 << traits.index(placing)
        asked = F.filter(F.array(*[F.lit(c) for c in range(1 << len(traits)) if c & own and not c & ~(bits | own)]),
                         lambda c: c.bitwiseAND(F.col("declared")) == c)
        picked = [F.when(_has(F.col("combination"), traits.index(t)), q(t)).alias(t) for t in left]
        counted = groups.repartition(tasks, "file_id", placing).select("*", F.explode(asked).alias("combination")).select(
            "file_id", placing, "combination", "same_traits", "case_id", *picked).groupBy(
            "file_id", placing, "combination", *left).agg(*total)
        alone = counted.where("same_traits = 1").select("file_id", "case_id", "combination")
        found = alone if found is None else found.unionByName(alone)
        groups = groups.groupBy("file_id", "declared", *left).agg(*total)
    return found


def singled_out(cases: DataFrame, headers: DataFrame, path: str, traits: tuple[str, ...] = TRAITS) -> DataFrame:
    """Per case: same_traits, smallest and n_minimal; see ``disclosure_risk``.

    ``cases`` has one row per file_id and case_id.  Groups of like cases are written under ``path``.  All combinations of
    the traits are counted, 2 ** n - 1 of n.
    """
    bit = F.coalesce(*[F.when(F.col("name") == t, 1 << i) for i, t in enumerate(traits)])
    declared = headers.where(F.col("name").isin(*traits)).groupBy("file_id").agg(F.bit_or(bit).alias("declared"))
    rows = cases.select("file_id", "case_id", *traits).join(broadcast_if_small(declared, bound=headers), "file_id", "left")
    rows = rows.withColumn("declared", F.coalesce("declared", F.lit(0)))
    values = [F.when(_has(F.col("declared"), i), F.lower(F.trim(q(t).cast("string")))).alias(t) for i, t in enumerate(traits)]
    rows = materialize(rows.select("file_id", "case_id", "declared", *values), f"{path}/cases")

    groups = materialize(rows.groupBy("file_id", "declared", *traits).agg(
        F.count(F.lit(1)).alias("same_traits"), F.min("case_id").alias("case_id")), f"{path}/groups")
    alone = combinations_alone(groups, traits, groups.count())
    words = [f"w{w}" for w in range(max(1, (1 << len(traits)) // WORD))]
    one = F.lit(1).cast("long")
    found = alone.groupBy("file_id", "case_id").agg(*[
        F.bit_or(F.when(F.floor(F.col("combination") / WORD) == w, F.call_function("shiftleft", one, F.col("combination") % WORD))
                 .otherwise(F.lit(0).cast("long"))).alias(name) for w, name in enumerate(words)])
    found = found.select("file_id", "case_id", *[c.alias(w) for c, w in zip(smallest_sets([F.col(w) for w in words], len(traits)), words)])
    of_size = [F.when(reduce(Column.__or__, [F.col(name).bitwiseAND(_mask(w, lambda c: c.bit_count() == size)) != 0
                                             for w, name in enumerate(words)]), size) for size in range(1, len(traits) + 1)]
    found = found.select("file_id", "case_id", F.coalesce(*of_size).cast("int").alias("smallest"),
                         reduce(Column.__add__, [F.bit_count(w) for w in words]).cast("int").alias("n_minimal"))
    like = F.to_json(F.array(*[q(t) for t in traits])).alias("like")
    return rows.select("file_id", "case_id", like).join(groups.select("file_id", like, "same_traits"), ["file_id", "like"]).join(
        found, ["file_id", "case_id"], "left").select(
        "file_id", "case_id", "same_traits", "smallest", F.coalesce("n_minimal", F.lit(0)).alias("n_minimal"))


def disclosure_risk(spark: SparkSession, base: str) -> DataFrame:
    """How easily each case is singled out within its file before the microdata are published.

    ``same_traits`` counts the cases with equal traits, ``n_minimal`` the smallest sets of traits that no other case shares
    (none of their parts would do), and ``smallest`` is the size of the smallest such set.
    """
    lake = Lake(spark, base)
    return singled_out(latest_case_rows(lake.survey_records), lake.var_headers, run_dir(spark, "disclosure_risk"))
