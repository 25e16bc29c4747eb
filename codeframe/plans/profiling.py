"""Per-variable profiling jobs over every survey file in the lake.

Each job reads ``var_headers`` (the declared variables) and ``survey_records``
(the stacked case records) from ``base`` and returns one long table.  Unless a
job says otherwise, declared missing codes are nulled first, NaN and
infinities are null, and copies of records count as rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeframe.functions.text import DECIMAL_PATTERN, LETTER_PATTERN, LETTERS_PATTERN, TAG_PATTERN
from codeframe.operators.labels import attach_labels, category_key, label_entries
from codeframe.operators.profile import (
    CATEGORY_LIMIT, COUNTABLE_KINDS, DISCRETE_KINDS, SurveyProfile,
)
from codeframe.operators.variables import (
    BOOLEAN, DOUBLE, INTEGER, NUMERIC_KINDS, TEXT, is_code, q,
)
from codeframe.session import cut_lineage
from codeframe.sources.lake import Lake

# Distinct values kept for a variable forced to be categorical.
TOP_CATEGORY_LIMIT = 1000
# Variables forced to be categorical by the top-categories job.
FORCED_CATEGORICAL = ("region", "educ", "income", "age")


def survey_profile(spark: SparkSession, base: str, **options) -> SurveyProfile:
    lake = Lake(spark, base)
    return SurveyProfile(lake.survey_records, lake.var_headers, **options)


def valid_invalid_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid (non-null) and invalid counts of every declared variable after codes."""
    f = survey_profile(spark, base).facts
    return f.select("file_id", "name", "n_valid", "n_invalid")


def numeric_summary(spark: SparkSession, base: str) -> DataFrame:
    """Min, max, mean and sample deviation of every numeric variable after codes."""
    f = survey_profile(spark, base).facts
    return f.where(F.col("kind").isin(*NUMERIC_KINDS)).select(
        "file_id", "name", "min", "max", "mean", "stdev")


def valid_range(spark: SparkSession, base: str) -> DataFrame:
    """Valid count with min and max (numeric variables only), codes excluded."""
    f = survey_profile(spark, base).facts
    numeric = F.col("kind").isin(*NUMERIC_KINDS)
    return f.select("file_id", "name", "n_valid",
                    F.when(numeric, F.col("min")).alias("min"),
                    F.when(numeric, F.col("max")).alias("max"))


def approx_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct count of every variable (1% relative error), a cheap screen."""
    p = survey_profile(spark, base)
    f = p.headers.select("file_id", "name").join(p.approx_distinct(), ["file_id", "name"], "left")
    return f.select("file_id", "name",
                    F.coalesce(F.col("approx_distinct"), F.lit(0)).cast("double").alias("approx_distinct"))


def top_value(counts: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """Per group: distinct count, most frequent value (ties to the smallest) and its count."""
    return counts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_unique"),
        F.min(F.struct((-F.col("freq")).alias("neg"), F.col(value).alias("v"))).alias("__top"),
    ).select(*keys, "n_unique", F.col("__top.v").alias("top"), (-F.col("__top.neg")).alias("top_freq"))


def string_summary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct count, most frequent value and its count for every text variable."""
    p = survey_profile(spark, base)
    text = p.facts.where(F.col("kind") == TEXT).select("file_id", "name")
    counts = p.value_counts(names=p.variables.named(TEXT), only=text)
    tops = top_value(counts, ["file_id", "name"], "txt")
    return text.join(tops, ["file_id", "name"], "left").select(
        "file_id", "name", F.coalesce("n_unique", F.lit(0)).cast("bigint").alias("n_unique"),
        "top", F.col("top_freq").cast("bigint").alias("top_freq"))


def discrete_variables(p: SurveyProfile) -> DataFrame:
    """Declared variables of discrete type: integer, boolean, text, or whole-valued double."""
    declared = p.headers.where(p.variables.kind_column(F.col("name")).isin(INTEGER, BOOLEAN, TEXT, DOUBLE))
    declared = declared.select("file_id", "name").distinct()
    if not p.variables.named(DOUBLE):
        return declared
    return declared.join(p.lookup(p.fractional()), ["file_id", "name"], "left_anti")


def frequencies(spark: SparkSession, base: str) -> DataFrame:
    """Count of each observed non-null value of every discrete-typed variable."""
    p = survey_profile(spark, base)
    counts = p.value_counts(only=discrete_variables(p))
    return counts.select("file_id", "name", "value", "freq")


def counted_variables(p: SurveyProfile) -> DataFrame:
    """Per declared variable: kind, has_labels, n_distinct, min, max, and whether it holds whole numbers only.

    All of it comes from the counts of distinct values, so the records are read once.
    """
    counts = p.value_counts(names=p.variables.named(*COUNTABLE_KINDS))
    number = F.coalesce("num", F.when(F.col("kind") == INTEGER, F.col("lng").cast("double")))
    found = counts.groupBy("file_id", "name").agg(
        F.count(F.lit(1)).alias("n_distinct"), F.min(number).alias("min"), F.max(number).alias("max"),
        F.coalesce(F.bool_and(number == F.rint(number)), F.lit(False)).alias("integer_like"))
    declared = p.headers.select("file_id", "name", F.coalesce(F.size("value_labels") > 0, F.lit(False)).alias("has_labels"),
                                p.variables.kind_column(F.col("name")).alias("kind"))
    return declared.join(found, ["file_id", "name"], "left").withColumns({
        "n_distinct": F.coalesce("n_distinct", F.lit(0)).cast("bigint"), "integer_like": F.coalesce("integer_like", F.lit(False))})


def detect_categorical(spark: SparkSession, base: str) -> DataFrame:
    """Categorical when labelled, or integer-valued with 1 to 100 distinct values (exact)."""
    n = F.col("n_distinct")
    return counted_variables(survey_profile(spark, base)).select(
        "file_id", "name", "has_labels", "integer_like", n,
        (F.col("has_labels") | (F.col("integer_like") & n.between(1, CATEGORY_LIMIT))).alias("is_categorical"))


# Second categorical heuristic: text with few values, or numbers with few values
# that are either rare relative to the rows or span a short integer range.
PROFILE_DISTINCT_LIMIT = 50
PROFILE_RATIO_LIMIT = 0.05
PROFILE_RANGE_LIMIT = 20


def categorical_profile(spark: SparkSession, base: str) -> DataFrame:
    """Distinct count, distinct ratio and row count per variable, with the second heuristic."""
    p = survey_profile(spark, base)
    rows = p.records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"))
    f = counted_variables(p).join(p.lookup(rows), "file_id", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)).cast("bigint"))
    n = F.col("n_distinct")
    ratio = F.try_divide(n.cast("double"), F.col("n_rows").cast("double"))
    ratio = F.when(F.col("n_rows") > 0, ratio)
    numeric = F.col("kind").isin(*NUMERIC_KINDS)
    small_range = F.col("integer_like") & ((F.col("max") - F.col("min")) <= PROFILE_RANGE_LIMIT)
    rule = (F.when(F.col("has_labels"), True)
            .when(F.col("kind") == TEXT, n <= PROFILE_DISTINCT_LIMIT)
            .when(numeric, (n <= PROFILE_DISTINCT_LIMIT)
                  & (F.coalesce(ratio <= PROFILE_RATIO_LIMIT, F.lit(False)) | small_range))
            .otherwise(False))
    return f.select("file_id", "name", F.col("n_rows"), n.alias("n_distinct"),
                    ratio.alias("ratio"), rule.alias("is_categorical"))


def reads_as_number() -> Column:
    return F.trim("txt").rlike(DECIMAL_PATTERN)


def sort_number(mixed: Column) -> Column:
    """The number a category sorts by; of text only where number-like and other values mix."""
    return (F.when(F.col("kind") == TEXT, F.when(mixed & reads_as_number(), F.trim("txt").try_cast("double")))
            .otherwise(F.coalesce(F.col("lng").cast("double"), F.col("num"))))


def numeric_text_mix(cats: DataFrame) -> DataFrame:
    """Adds ``__sort_num``: the number a text category reads as, used first when a
    text variable mixes number-like and other values."""
    w = Window.partitionBy("file_id", "name")
    reads = reads_as_number().cast("int")
    return cats.withColumn("__sort_num", sort_number((F.max(reads).over(w) == 1) & (F.min(reads).over(w) == 0)))


def native_order(prefix: list | None = None) -> list:
    """Sort keys of native value order: numbers by value, text by code point,
    number-like text first when mixed (after :func:`numeric_text_mix`)."""
    return (prefix or []) + [F.col("__sort_num").asc_nulls_last(), F.col("lng").asc_nulls_last(),
                             F.col("num").asc_nulls_last(), F.col("txt").asc_nulls_last()]


def ordered(cats: DataFrame) -> DataFrame:
    w = Window.partitionBy("file_id", "name").orderBy(*native_order())
    return numeric_text_mix(cats).withColumn("ord", F.row_number().over(w).cast("int"))


def ordered_categories(spark: SparkSession, base: str) -> DataFrame:
    """Categories of each categorical variable numbered in native value order (2 before 10)."""
    p = survey_profile(spark, base)
    return ordered(p.categories()).select("file_id", "name", "value", "ord", "freq")


def top_categories(spark: SparkSession, base: str,
                   forced: tuple[str, ...] = FORCED_CATEGORICAL,
                   limit: int = TOP_CATEGORY_LIMIT) -> DataFrame:
    """For variables forced categorical: the ``limit`` most frequent values, in native order.

    Ranks are by frequency, ties to the smallest value; the rank filter runs
    as a per-variable top-k (window group limit) before the final ordering.
    """
    p = survey_profile(spark, base)
    names = [n for n in forced if n in p.variables.kinds]
    present = p.facts.where(F.col("name").isin(*names)).select("file_id", "name")
    counts = cut_lineage(p.value_counts(names=names, only=present))
    mixed = counts.groupBy("file_id", "name").agg(
        (F.bool_or(reads_as_number()) & ~F.bool_and(reads_as_number())).alias("mixed"))
    rank_w = Window.partitionBy("file_id", "name").orderBy(
        F.col("freq").desc(), F.col("lng").asc_nulls_last(), F.col("num").asc_nulls_last(),
        F.col("txt").asc_nulls_last())
    top = counts.withColumn("__rank", F.row_number().over(rank_w)).where(F.col("__rank") <= limit)
    top = top.join(mixed, ["file_id", "name"]).withColumn("__sort_num", sort_number(F.col("mixed")))
    ord_w = Window.partitionBy("file_id", "name").orderBy(*native_order())
    return top.withColumn("ord", F.row_number().over(ord_w).cast("int")).select(
        "file_id", "name", "value", "freq", "ord")


def measurement_level(spark: SparkSession, base: str) -> DataFrame:
    """Interval of each variable: discrete with categories or labels, else by declared measure."""
    p = survey_profile(spark, base)
    f = p.facts.select("file_id", "name", "measure").join(
        p.categorical.select("file_id", "name", "is_categorical"), ["file_id", "name"], "left")
    interval = (F.when(F.coalesce(F.col("is_categorical"), F.lit(False)), "discrete")
                .when(F.lower(F.trim("measure")).isin("nominal", "ordinal"), "discrete")
                .otherwise("contin"))
    return f.select("file_id", "name", interval.alias("interval"))


INT64_LIMIT = 9.223372036854775807e18


def narrow_types(spark: SparkSession, base: str) -> DataFrame:
    """Narrowest type of each variable from its values after codes (whole doubles -> bigint)."""
    return _narrow(survey_profile(spark, base, text_parse=True))


def _narrow(p: SurveyProfile) -> DataFrame:
    f = p.facts
    src = p.variables.type_column(F.col("name"))
    has_codes = F.coalesce(F.size("missing_codes") > 0, F.lit(False))
    promoted = has_codes & (F.col("n_valid") > 0) & (F.col("n_parse") == F.col("n_valid"))
    fits = (F.greatest(F.abs("min"), F.abs("max")) < INT64_LIMIT)
    target = (F.when(F.col("kind") == INTEGER, "bigint")
              .when(F.col("kind") == DOUBLE,
                    F.when((F.col("n_valid") > 0) & F.coalesce(F.col("all_whole"), F.lit(False)) & fits,
                           "bigint").otherwise("double"))
              .when(F.col("kind") == TEXT,
                    F.when(promoted & F.coalesce(F.col("parse_whole"), F.lit(False)), "bigint")
                    .when(promoted, "double").otherwise("string"))
              .otherwise(src))
    return f.select("file_id", "name", src.alias("source_type"), target.alias("target_type"))


def promote_numeric(spark: SparkSession, base: str) -> DataFrame:
    """Whether a text variable with missing codes becomes numeric: all remaining values parse."""
    p = survey_profile(spark, base, text_parse=True)
    f = p.facts.where((F.col("kind") == TEXT) & (F.size("missing_codes") > 0))
    n_parse = F.coalesce(F.col("n_parse"), F.lit(0)).cast("bigint")
    promoted = (F.col("n_valid") > 0) & (n_parse == F.col("n_valid"))
    return f.select("file_id", "name", F.col("n_valid").alias("n_nonnull"), n_parse.alias("n_parse"),
                    promoted.alias("promoted"),
                    (promoted & F.coalesce(F.col("parse_whole"), F.lit(True))).alias("integer"))


def label_categories(spark: SparkSession, base: str) -> DataFrame:
    """Each category of a categorical variable with its declared value label."""
    lake = Lake(spark, base)
    p = SurveyProfile(lake.survey_records, lake.var_headers)
    labelled = attach_labels(p.categories(), lake.var_headers)
    return labelled.select("file_id", "name", "value", "freq", "label")


def flag_missing_categories(spark: SparkSession, base: str) -> DataFrame:
    """Categories with codes kept in the data, flagged when they are declared missing codes."""
    p = survey_profile(spark, base, apply_codes=False)
    fc = p.codes
    cats = p.categories().join(p.lookup(fc.table), "file_id", "left")
    flags = None
    for n, k in p.variables.kinds.items():
        if k not in (INTEGER, DOUBLE, TEXT):
            continue
        value = F.coalesce(F.col("lng").cast("double"), F.col("num")) if k != TEXT else F.col("txt")
        hit = is_code(value, k, fc.codes(n), fc.ranges(n))
        flags = F.when(F.col("name") == n, hit) if flags is None else flags.when(F.col("name") == n, hit)
    flag = F.coalesce(flags.otherwise(False), F.lit(False)) if flags is not None else F.lit(False)
    return cats.select("file_id", "name", "value", "freq", flag.alias("is_missing"))


def value_label_table(spark: SparkSession, base: str) -> DataFrame:
    """Every declared value label, with whether the code is observed in the file's records."""
    lake = Lake(spark, base)
    headers = lake.var_headers
    p = SurveyProfile(lake.survey_records, headers, apply_codes=False)
    labelled = headers.where(F.size("value_labels") > 0).select("file_id", "name")
    counts = p.value_counts(names=p.variables.named(*DISCRETE_KINDS), only=labelled)
    seen = counts.select("file_id", "name", category_key(F.col("kind"), F.coalesce(F.col("lng").cast("double"), F.col("num")), F.col("txt"))
                         .alias("key")).distinct().withColumn("seen", F.lit(True))
    kind = p.variables.kind_column(F.col("name"))
    entries = label_entries(headers).withColumn("key", category_key(kind, F.col("code_num"), F.col("code")))
    return entries.join(seen, ["file_id", "name", "key"], "left").select(
        "file_id", "name", "ord", "code", "label", F.coalesce("seen", F.lit(False)).alias("observed"))


def tagged_missing_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count of one-letter lower-case tags in each text variable, and whether each is declared."""
    lake = Lake(spark, base)
    headers = lake.var_headers
    p = SurveyProfile(lake.survey_records, headers, apply_codes=False)
    text = p.facts.where(F.col("kind") == TEXT).select("file_id", "name", "missing_codes")
    counts = p.value_counts(names=p.variables.named(TEXT), only=text,
                            where=F.col("txt").rlike(TAG_PATTERN))
    return counts.join(text, ["file_id", "name"]).select(
        "file_id", "name", F.col("txt").alias("tag"), F.col("freq").alias("n"),
        F.coalesce(F.array_contains("missing_codes", F.col("txt")), F.lit(False)).alias("declared"))


def check_residual_tags(spark: SparkSession, base: str) -> DataFrame:
    """After letter-only missing codes are nulled, count single-letter values left per text variable."""
    lake = Lake(spark, base)
    headers = lake.var_headers
    p = SurveyProfile(lake.survey_records, headers, apply_codes=False)
    text_vars = p.variables.named(TEXT)
    fc = p.codes
    joined = p.joined()
    aggs = []
    for n in text_vars:
        letter_codes = F.filter(fc.codes(n), lambda x: x.rlike(LETTERS_PATTERN))
        left = q(n).rlike(LETTER_PATTERN) & ~F.coalesce(F.array_contains(letter_codes, q(n)), F.lit(False))
        aggs.append(F.count_if(fc.declared(n) & left).alias(n))
    wide = joined.groupBy("file_id").agg(*aggs)
    long = wide.select("file_id", F.inline(F.array(*[
        F.struct(F.lit(n).alias("name"), F.col(f"`{n}`").alias("n_residual")) for n in text_vars])))
    text = p.facts.where(F.col("kind") == TEXT).select("file_id", "name")
    out = text.join(long, ["file_id", "name"], "left")
    n_res = F.coalesce(F.col("n_residual"), F.lit(0)).cast("bigint")
    return out.select("file_id", "name", n_res.alias("n_residual"), (n_res == 0).alias("ok"))


def dataset_shape(spark: SparkSession, base: str) -> DataFrame:
    """Row and variable counts of every file that has a header."""
    lake = Lake(spark, base)
    cols = lake.var_headers.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_columns"))
    rows = lake.survey_records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return cols.join(rows, "file_id", "left").select(
        "file_id", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("n_columns").cast("bigint"))


# Files with more rows than this get an advisory type report from a sample.
SAMPLE_ABOVE_ROWS = 20_000
SAMPLE_ROWS = 5_000
SAMPLE_SEED = 20240101


def sampled_type_report(spark: SparkSession, base: str) -> DataFrame:
    """Advisory narrowest type per variable, from a random sample of about 5,000 rows
    of each file with over 20,000 rows (all rows of smaller files).

    The sample is a per-row Bernoulli draw at each file's own rate, so no file is
    gathered into one task; the report is advisory only and never drives a cast.
    """
    lake = Lake(spark, base)
    records = lake.survey_records
    sizes = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_rows"))
    rate = F.when(F.col("n_rows") > SAMPLE_ABOVE_ROWS, F.lit(float(SAMPLE_ROWS)) / F.col("n_rows")).otherwise(1.0)
    sample = (records.join(sizes, "file_id").where(F.rand(SAMPLE_SEED) < rate).drop("n_rows"))
    p = SurveyProfile(sample, lake.var_headers, text_parse=True)
    types = _narrow(p)
    return types.join(sizes, "file_id", "left").select(
        "file_id", "name", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        (F.coalesce(F.col("n_rows"), F.lit(0)) > SAMPLE_ABOVE_ROWS).alias("sampled"),
        "source_type", "target_type")
