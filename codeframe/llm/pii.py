"""Personal data in texts: fixed patterns, and further spans chosen by boosted trees.

Four validated patterns always count.  Besides, broad generators propose anything shaped like a handle
or a long number.  Gradient-boosted trees learn from the proposals themselves which ones look like validated
findings, by their format and the text around them, and thresholds calibrated on all proposals that the trees
were not fitted on select the further spans to redact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.llm.spans import find_spans, in_blocks, no_spans
from codeframe.llm.tables import materialize, read_table

# A match may start where the last one ended, or where no character of its first part precedes it; the
# possessive repeats keep long texts without blanks linear and never change what is matched.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")

# Broad shapes that propose candidates: name@place in any alphabet, and seven or more digits in any grouping.
HANDLE = r"(?<![^\s@])[^\s@]++@[^\s@]++"
NUMBER = r"(?<![0-9])[+(]?[0-9](?:[\x20()./-]{0,2}+[0-9]){6,}+"
PROPOSED = ("handle", "number")

TRAIN_ROWS = 4_000
TREES = 10
DEPTH = 4
MIN_PRECISION = 0.98


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    back = F.split(F.reverse(number), "")
    doubled = F.transform(F.filter(back, lambda d: d != ""), lambda d, i: F.when(
        i % 2 == 1, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.char_length(digits(value))
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$")
    if kind == "card":
        return (n >= 14) & (n <= 19) & F.when((n >= 14) & (n <= 19), luhn(digits(value))).otherwise(False)
    if kind == "phone":
        return (n >= 10) & (n <= 15)
    return F.lit(True)


def _named(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(rank).alias("rank"), s["finish"].alias("finish"), F.lit(kind).alias("kind"),
        s["value"].alias("value"), s["left"].alias("left"), s["right"].alias("right")))


def _span_columns(text: Column) -> tuple[list[Column], list[Column]]:
    """Validated spans per kind, and proposals per generator; texts without an @ or a digit are not searched."""
    has = {"email": F.contains(text, F.lit("@")), "handle": F.contains(text, F.lit("@")),
           "ip": text.rlike(r"[0-9]\.[0-9]"), "phone": text.rlike(r"\+[0-9]")}
    long_number = text.rlike(r"[0-9][\x20()./-]{0,2}[0-9][\x20()./-]{0,2}[0-9]")

    def spans(kind, pattern):
        return F.when(has.get(kind, long_number), find_spans(text, pattern)).otherwise(no_spans())

    def valid(kind, pattern):
        return F.filter(spans(kind, pattern), lambda s: _valid(kind, s["value"]))

    base = [_named(valid(k, p), i, k) for i, (k, p) in enumerate(zip(KINDS, (EMAIL, IP, CARD, PHONE)))]
    more = [_named(spans(k, p), len(KINDS) + i, k) for i, (k, p) in enumerate(zip(PROPOSED, (HANDLE, NUMBER)))]
    return base, more


def _features() -> dict[str, Column]:
    """Format and context of a proposal as numbers."""
    v, left, right = F.col("value"), F.col("left"), F.col("right")
    size = F.char_length(v)
    return {
        "size": size, "digit_share": F.char_length(digits(v)) / size, "n_digits": F.char_length(digits(v)),
        "groups": F.regexp_count(v, F.lit("[0-9]++")), "dots": F.regexp_count(v, F.lit(r"\.")),
        "hyphens": F.regexp_count(v, F.lit("-")), "plus": v.startswith("+").cast("int"),
        "brackets": F.regexp_count(v, F.lit(r"[()]")), "at": F.regexp_count(v, F.lit("@")),
        "checksum": F.when(F.char_length(digits(v)) > 0, luhn(digits(v))).otherwise(False).cast("int"),
        "word_before": left.rlike(r"\p{L}$").cast("int"), "word_after": right.rlike(r"^\p{L}").cast("int"),
        "digits_near": F.regexp_count(F.concat(left, right), F.lit("[0-9]")),
        "named": F.lower(left).rlike(r"mail|phone|tel|call|fax|card|account|address|contact|\bip\b").cast("int"),
    }


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["finish"]) & (b["start"] < a["finish"])


def select_proposals(proposals: DataFrame, train_rows: int = TRAIN_ROWS) -> DataFrame | None:
    """The proposals to redact besides the validated spans, or None if nothing can be learned.

    ``proposals`` has ``known`` (overlaps a validated span) and the columns of a span, and should be a written table.
    The trees are fitted on at most ``train_rows`` proposals, in hash order and as many of each generator, known and not,
    as there are up to a quarter of that.  All others set, for each generator, the lowest threshold at which
    ``MIN_PRECISION`` of the accepted ones are known.
    """
    features = _features()

    def measured(df: DataFrame) -> DataFrame:
        return df.withColumns({f: c.cast("double") for f, c in features.items()})

    # Equal proposals have the same mark, so none is both fitted on and counted; half of the marks are never fitted on.
    marked = proposals.withColumn("mark", F.xxhash64("value", "left"))
    pool, order = marked.where("pmod(mark, 2) = 0"), F.xxhash64("doc_id", "start", "kind")
    groups = [(F.col("kind") == k) & (F.col("known") == known) for k in PROPOSED for known in (True, False)]
    picked = [pool.where(g).orderBy(order, "doc_id", "start").limit(train_rows // len(groups)) for g in groups]
    fit = measured(reduce(DataFrame.unionAll, picked)).select("mark", F.col("known").cast("double").alias("label"), *features)
    fit = materialize(fit, "sample")
    if fit.select("label").distinct().count() < 2:
        return None
    vector = VectorAssembler(inputCols=list(features), outputCol="features")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, checkpointInterval=-1).fit(vector.transform(fit.coalesce(1)))
    model = PipelineModel([vector, trees])

    score = F.floor(vector_to_array("probability")[1] * 100).cast("int")
    scored = materialize(model.transform(measured(marked)).select("doc_id", "start", "rank", "finish", "kind", "known", "mark",
                                                      score.alias("score")), "scored")
    held = scored.join(F.broadcast(fit.select("mark").distinct()), "mark", "left_anti")
    held = held.groupBy("kind", "score").agg(F.sum(F.col("known").cast("long")).alias("right"), F.count("*").alias("n"))
    limits, sums = {}, {}
    for r in sorted(held.collect(), key=lambda r: -r["score"]):
        right, n = sums.get(r["kind"], (0, 0))
        sums[r["kind"]] = right, n = right + r["right"], n + r["n"]
        if right >= MIN_PRECISION * n:
            limits[r["kind"]] = r["score"]
    accepted = reduce(lambda a, b: a | b, [(F.col("kind") == k) & (F.col("score") >= s) for k, s in limits.items()], F.lit(False))
    return scored.where("not known").where(accepted).select("doc_id", "start", "rank", "finish", "kind")


SPANS = "array<struct<start:bigint,rank:int,finish:bigint,kind:string>>"


def personal_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (validated spans) and ``spans`` (those and the chosen proposals), in order of start.

    A null text is empty, and texts without personal data have empty arrays.  doc_id must name a text; rows that repeat
    one are reported as often as they occur.
    """
    base, more = _span_columns(F.coalesce("text", F.lit("")))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.array_sort(F.concat(*base)).alias("base"),
                        F.concat(*more).alias("more"))
    slim = F.transform("base", lambda s: F.struct(*[s[f].alias(f) for f in ("start", "rank", "finish", "kind")]))
    found = materialize(found.select("doc_id", slim.alias("base"), F.transform("more", lambda s: F.struct(
        s.alias("span"), F.exists("base", lambda b: _overlaps(b, s)).alias("known"))).alias("more")), "spans")
    proposals = found.select("doc_id", F.explode("more").alias("p")).select("doc_id", "p.known", "p.span.*").distinct()
    chosen = select_proposals(materialize(proposals, "proposals"))
    if chosen is None:
        return found.select("doc_id", "base", F.col("base").alias("spans"))
    further = chosen.groupBy("doc_id").agg(F.collect_list(F.struct("start", "rank", "finish", "kind")).alias("further"))
    both = F.array_sort(F.concat("base", F.coalesce("further", F.array().cast(SPANS))))
    return found.join(materialize(further, "further_spans"), "doc_id", "left").select("doc_id", "base", both.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in square brackets; overlapping spans become one."""
    none = F.array().cast("array<string>").alias("parts")

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(done["text"], (done["at"] - done["origin"]).cast("int") + 1, (s["start"] - done["at"]).cast("int"))
        new = F.concat(done["parts"], F.array(gap, F.concat(F.lit("["), s["kind"], F.lit("]"))))
        return F.struct(F.greatest(done["at"], s["finish"]).alias("at"), done["origin"].alias("origin"), done["text"].alias("text"),
                        F.when(s["start"] >= done["at"], new).otherwise(done["parts"]).alias("parts"))

    def add_block(done: Column, block: Column) -> Column:
        # Finding a place means counting from the start of the text, so each block looks at its own part only.
        size = F.array_max(F.transform(block, lambda s: s["finish"])) - done["at"]
        part = F.coalesce(F.substring(text, done["at"].cast("int") + 1, size.cast("int")), F.lit(""))
        start = F.struct(done["at"].alias("at"), done["at"].alias("origin"), part.alias("text"), none)
        return F.aggregate(block, start, add, lambda b: F.struct(
            b["at"].alias("at"), F.concat(done["parts"], F.array(F.array_join(b["parts"], ""))).alias("parts")))

    return F.aggregate(in_blocks(spans), F.struct(F.lit(0).cast("long").alias("at"), none), add_block, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"].cast("int") + 1, F.lit(2**31 - 1))))


def listed(spans: Column) -> Column:
    """Spans as text, kind:start:end joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["finish"].cast("string"))), ",")


def find_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its counts of personal data and where it stands."""
    found = personal_spans(read_table(spark, base, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
