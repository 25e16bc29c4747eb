"""Line-first cleaning of documents.

Every line is judged by itself: too many marks or symbols, rows of navigation items, mostly boilerplate phrases,
or long stretches without any punctuation.  Failing lines are removed, and a document that loses too much
of its text, or that is too short or repeats itself too much, is rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.llm.tables import read_table

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEATED_PERCENT = 20
MAX_MARKS_PER_WORD = 0.3
MIN_UNPUNCTUATED_WORDS = 40
MIN_KEPT_SHARE = 0.5
MIN_BOILERPLATE_SHARE = 0.2

# Phrases of page furniture.  Running text may mention one, so a line fails only if they make up much of its words.
BOILERPLATE = ("all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
               "accept cookies", "uses cookies", "enable javascript", "click here to", "sign up for our newsletter",
               "skip to content", "lorem ipsum", "powered by wordpress")


def line_passes(line: Column) -> Column:
    """Whether a line stays; lines without words do."""
    words = F.regexp_count(line, F.lit(WORD))
    marks = F.regexp_count(line, F.lit(r"[!?#*$%&<>]++"))
    items = F.regexp_count(line, F.lit(r"[|»•·]"))
    bare = (words >= MIN_UNPUNCTUATED_WORDS) & ~line.rlike(r"[.,;:!?…。、，！？؟،।]")
    lower = F.lower(line)
    furniture = F.when(lower.rlike("|".join(BOILERPLATE)), sum(
        n * F.regexp_count(lower, F.lit("|".join(p for p in BOILERPLATE if len(p.split()) == n)))
        for n in sorted({len(p.split()) for p in BOILERPLATE}))).otherwise(0)
    return ~((marks > words * MAX_MARKS_PER_WORD) | ((items >= 3) & (items > words * MAX_MARKS_PER_WORD)) | bare
             | ((furniture > 0) & (furniture >= words * MIN_BOILERPLATE_SHARE)))


def judge(docs: DataFrame, text: str = "text", name: str = "judged") -> DataFrame:
    """Add a struct column with the measures and the verdict of every text.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and clean_text (the
    lines that stay).  A null text has no words and fails.  Everything is computed within the row.  Write the result before
    filtering on it: Spark would push the condition down and compute the measures once more for it.
    """
    own = [F.col(f"`{c}`") for c in docs.columns]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    t = docs.select(F.struct(*own).alias("row"), body.alias("body"))
    t = t.withColumns({"words": F.array_remove(F.split("body", BLANKS), ""), "lines": F.split("body", "\n")})
    w = F.col("words")
    windows = F.when(F.size(w) >= WINDOW_WORDS, F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW_WORDS),
        lambda i: F.xxhash64(*[w[i + k] for k in range(WINDOW_WORDS)]))).otherwise(F.array().cast("array<bigint>"))
    filled = F.filter("lines", lambda x: x.rlike(WORD))
    t = t.select(
        "row", "body", F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"), filled.alias("filled"),
        F.filter("lines", line_passes).alias("staying"), windows.alias("windows"))
    repeated = F.size("windows") > F.size(F.array_distinct("windows"))
    t = t.withColumns({
        "n_dup_lines": (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long"),
        "ordered": F.when(repeated, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))})
    o = F.col("ordered")
    twice = F.filter(F.transform(o, lambda x, k: F.when(
        F.coalesce(F.get(o, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False)),
        x["i"])), lambda i: i.isNotNull())
    covered = F.size(F.array_distinct(F.flatten(F.transform(twice, lambda i: F.sequence(i, i + WINDOW_WORDS - 1)))))
    t = t.withColumn("n_repeat_words", F.when(o.isNull(), 0).otherwise(covered).cast("long"))
    t = t.withColumn("clean_text", F.array_join("staying", "\n"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    enough = F.char_length("clean_text") >= MIN_KEPT_SHARE * F.char_length("body")
    verdict = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       failed.alias("base_failed"), (~failed & enough).alias("kept"), "clean_text")
    return t.select(*[F.col("row").getField(c).alias(c) for c in docs.columns], verdict.alias(name))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Measures and verdict for every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judge(docs).select("doc_id", *[f"judged.{f}" for f in fields])
