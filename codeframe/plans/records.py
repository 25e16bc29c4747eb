"""Record-level recodes of survey records: one output row per input row, copies kept.

Each job joins the records to their file's header codes (a per-file lookup,
broadcast after a size check) and rewrites columns in a single projection, so
nothing is shuffled.  A column the row's file does not declare is null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.functions.text import (
    LETTERS_PATTERN, decimal_value, render_integer_like,
)
from codeframe.operators.variables import (
    DOUBLE, INTEGER, TEXT, Variables, is_code, non_finite_to_null, q,
)
from codeframe.operators.profile import SurveyProfile
from codeframe.sources.lake import Lake

MISSING_CODE_COLUMNS = ("sex", "age", "hours", "wave", "educ", "income")
NON_FINITE_COLUMNS = ("gpa", "hours", "wt", "wt_alt")
MIXED_COLUMNS = ("educ", "income")


def _profile(spark: SparkSession, base: str) -> SurveyProfile:
    lake = Lake(spark, base)
    records = lake.survey_records
    return SurveyProfile(records, lake.var_headers, variables=Variables.of(records))


def _joined(p: SurveyProfile) -> DataFrame:
    return p.joined()


def _declared(p: SurveyProfile, name: str, c: Column) -> Column:
    return F.when(p.codes.declared(name), c).alias(name)


def apply_missing_codes(p: SurveyProfile, names: tuple[str, ...]) -> list[Column]:
    """Columns with their file's declared codes (and numeric ranges) nulled; all else unchanged."""
    out = []
    fc = p.codes
    for n in names:
        k = p.variables.kinds[n]
        coded = k in (INTEGER, DOUBLE, TEXT) and n in (fc.coded | fc.ranged)
        c = F.when(is_code(q(n), k, fc.codes(n), fc.ranges(n)), None).otherwise(q(n)) if coded else q(n)
        out.append(_declared(p, n, c))
    return out


def apply_missings(spark: SparkSession, base: str) -> DataFrame:
    """Records with each variable's declared user-missing codes turned into null."""
    p = _profile(spark, base)
    return _joined(p).select("file_id", "case_id", *apply_missing_codes(p, MISSING_CODE_COLUMNS))


def null_non_finite(spark: SparkSession, base: str) -> DataFrame:
    """Records with NaN and infinities of the floating columns replaced by null."""
    p = _profile(spark, base)
    cols = [_declared(p, n, non_finite_to_null(q(n))) for n in NON_FINITE_COLUMNS]
    return _joined(p).select("file_id", "case_id", *cols)


def render_mixed(spark: SparkSession, base: str) -> DataFrame:
    """Tagged text variables rendered for CSV output: integer-looking text as plain integers."""
    p = _profile(spark, base)
    cols = [_declared(p, n, render_integer_like(q(n))) for n in MIXED_COLUMNS]
    return _joined(p).select("file_id", "case_id", *cols)


def split_mixed(spark: SparkSession, base: str) -> DataFrame:
    """Text variables with codes split into a number and a tag, for non-CSV export."""
    p = _profile(spark, base)
    cols = []
    for n in MIXED_COLUMNS:
        num = decimal_value(q(n))
        codes = p.codes.codes(n)
        tag = F.when(num.isNull() & F.coalesce(F.array_contains(codes, q(n)), F.lit(False)), q(n))
        cols += [_declared(p, n, num).alias(f"{n}_num"), _declared(p, n, tag).alias(f"{n}_tag")]
    return _joined(p).select("file_id", "case_id", *cols)


def letter_codes(codes: Column) -> Column:
    return F.filter(codes, lambda x: x.rlike(LETTERS_PATTERN))


def kept_codes(codes: Column) -> Column:
    """Declared codes that are not made only of letters, in declared order; null when none."""
    kept = F.filter(codes, lambda x: ~F.coalesce(x.rlike(LETTERS_PATTERN), F.lit(False)))
    return F.when(F.size(kept) > 0, kept)


def null_tagged_missings(spark: SparkSession, base: str) -> DataFrame:
    """For SPSS targets: alphabetic missing codes nulled, other codes kept and listed."""
    p = _profile(spark, base)
    cols = []
    for n in MIXED_COLUMNS:
        hit = F.coalesce(F.array_contains(letter_codes(p.codes.codes(n)), q(n)), F.lit(False))
        cols.append(_declared(p, n, F.when(~hit, q(n))))
    return _joined(p).select("file_id", "case_id", *cols,
                             kept_codes(p.codes.codes("income")).alias("kept_codes"))
