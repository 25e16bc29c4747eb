"""Column expressions over header attributes: storage class, date formats, intervals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stata date and time display formats, matched case-sensitively on the raw format.
STATA_DATE_PREFIXES = ("%td", "%tm", "%tq", "%tw", "%th", "%tc", "%ty")
# SPSS and SAS date and time formats, matched on the trimmed, upper-cased format.
SPSS_SAS_DATE_PREFIXES = (
    "DATE", "ADATE", "EDATE", "SDATE", "JDATE", "DATETIME", "TIME", "DTIME", "WKDAY", "MONTH",
    "YYMMDD", "MMDDYY", "DDMMYY", "TOD", "DT", "DTDATE", "WEEKDATE", "WORDDATE",
)
# Storage types classed as numeric (besides every type starting with "int").
NUMERIC_STORAGE = ("double", "float", "byte", "long")
# Declared measures that make a variable without categories discrete.
DISCRETE_MEASURES = ("nominal", "ordinal")


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds)


def classify_format(storage_type: Column) -> Column:
    """'numeric', 'character' or 'unknown' from a storage type."""
    st = F.lower(storage_type)
    return (F.when(st.isin(*NUMERIC_STORAGE) | st.startswith("int"), "numeric")
            .when((st == "string") | st.startswith("str"), "character")
            .otherwise("unknown"))


def is_date_format(display_format: Column) -> Column:
    """True for Stata, SPSS and SAS date or time display formats; false when null."""
    stata = _any([display_format.startswith(p) for p in STATA_DATE_PREFIXES])
    norm = F.upper(F.trim(display_format))
    other = _any([norm.startswith(p) for p in SPSS_SAS_DATE_PREFIXES])
    return F.coalesce(stata | other, F.lit(False))


def interval(has_categories: Column, measure: Column) -> Column:
    """'discrete' with categories or a nominal/ordinal measure, else 'contin'."""
    return (F.when(F.coalesce(has_categories, F.lit(False)), "discrete")
            .when(F.lower(F.trim(measure)).isin(*DISCRETE_MEASURES), "discrete")
            .otherwise("contin"))
