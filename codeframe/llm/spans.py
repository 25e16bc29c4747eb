"""Positions of pattern matches in whole texts, with built-in expressions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT = 40
SPAN = "struct<start:bigint,finish:bigint,value:string,left:string,right:string>"


def in_blocks(values: Column, rows: int = 300) -> Column:
    """An array cut into arrays of at most ``rows``.

    Each step of an aggregation copies what it has gathered, so long arrays are built block by block.
    """
    return F.transform(F.array(values), lambda v: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(v), F.lit(1)), F.lit(rows)), lambda first: F.slice(v, first, rows)))[0]


def find_spans(text: Column, pattern: str, context: int = CONTEXT) -> Column:
    """All matches of a pattern, leftmost first and not overlapping, as an array of ``SPAN``.

    Positions count code points from 0, ``finish`` is exclusive; ``left`` and ``right`` are up to ``context``
    characters up to the neighbouring match.  The text is cut at its matches, and the lengths of the parts are added up.
    """
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    after = F.slice(gaps, 2, F.size(hits) + 1)
    parts = F.zip_with(F.slice(gaps, 1, F.size(hits)), F.zip_with(
        hits, after, lambda h, a: F.struct(h.alias("hit"), F.substring(a, 1, context).alias("right"))),
        lambda g, h: F.struct(F.char_length(g).cast("long").alias("gap"), F.right(g, F.lit(context)).alias("left"),
                              h["hit"].alias("hit"), h["right"].alias("right")))
    none = F.array().cast(f"array<{SPAN}>")

    def add(done: Column, part: Column) -> Column:
        begin = done["at"] + part["gap"]
        end = begin + F.char_length(part["hit"])
        span = F.struct(begin.alias("start"), end.alias("finish"), part["hit"].alias("value"),
                        part["left"].alias("left"), part["right"].alias("right"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(span)).alias("found"))

    def add_block(done: Column, block: Column) -> Column:
        return F.aggregate(block, F.struct(done["at"].alias("at"), none.alias("found")), add, lambda b: F.struct(
            b["at"].alias("at"), F.concat(done["found"], F.array(b["found"])).alias("found")))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<array<{SPAN}>>").alias("found"))
    return F.aggregate(in_blocks(parts), start, add_block, lambda done: F.flatten(done["found"]))


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")
