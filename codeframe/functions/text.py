"""Column expressions for text values: number patterns, tags and renderings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optionally a point and more digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# A decimal number that may also start or end at the point, with an optional exponent.
FLOAT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optional sign followed by ASCII digits only.
SIGNED_INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# An optional minus followed by ASCII digits only.
MINUS_INTEGER_PATTERN = r"^-?[0-9]+$"
# Digits, a point and only zeros after it, as in "18.0".
ZERO_FRACTION_PATTERN = r"^[0-9]+\.0+$"
# A tagged missing value: exactly one lower-case letter.
TAG_PATTERN = r"^[a-z]$"
# A single letter of either case.
LETTER_PATTERN = r"^[a-zA-Z]$"
# Only letters.
LETTERS_PATTERN = r"^[a-zA-Z]+$"

INT64_MAX_TEXT = "9223372036854775807"


def is_decimal_text(c: Column) -> Column:
    """True when the trimmed text is a plain decimal number (sign, digits, point)."""
    return F.trim(c).rlike(DECIMAL_PATTERN)


def decimal_value(c: Column) -> Column:
    """The value of plain decimal text as a double, else null."""
    return F.when(is_decimal_text(c), F.trim(c).try_cast("double"))


def is_number_text(c: Column) -> Column:
    """True when the trimmed text reads as a number, exponent allowed."""
    return F.trim(c).rlike(FLOAT_PATTERN)


def number_value(c: Column) -> Column:
    return F.when(is_number_text(c), F.trim(c).try_cast("double"))


def int64_text(c: Column) -> Column:
    """The 64-bit integer of text that is an optional '-' and ASCII digits, in range."""
    return F.when(c.rlike(MINUS_INTEGER_PATTERN), c.try_cast("bigint"))


def whole_number_text(d: Column) -> Column:
    """A double rendered as text, whole numbers in plain digits (no exponent, no '.0')."""
    whole = (d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18))
    return F.when(d.isNull(), None).when(whole, d.cast("bigint").cast("string")).otherwise(d.cast("string"))


def plain_number(x: Column) -> Column:
    """The shortest decimal that reads back as the same double, without exponent or trailing zeros."""
    text = x.cast("string")
    size = F.regexp_replace(text, "^-", "")
    digits = F.regexp_replace(F.substring_index(size, "E", 1), r"\.", "")
    power = F.substring_index(size, "E", -1).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    whole = F.rpad(digits, F.greatest(power + 1, F.char_length(digits)), F.lit("0"))
    large = F.concat(F.substring(whole, F.lit(1), power + 1), F.lit("."), F.substring(whole, power + 2, F.char_length(whole)))
    shifted = F.concat(F.when(text.startswith("-"), "-").otherwise(""), F.when(power < 0, small).otherwise(large))
    d = F.when(text.contains("E"), shifted).otherwise(text)
    return F.regexp_replace(F.regexp_replace(d, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def whole_digits(c: Column) -> Column:
    """Text that is a sign and digits as a plain integer of any length: '+007' -> '7', '-0' -> '0'."""
    return F.regexp_replace(c, r"^(?:\+|-(?=0+$))?(-?)0*(?=[0-9])", "$1")


def render_integer_like(c: Column) -> Column:
    """For CSV output: '007' -> '7', '-0' -> '0', '18.0' -> '18'; other text, '-18.0' too, unchanged."""
    plain = c.rlike(MINUS_INTEGER_PATTERN)
    zero_fraction = c.rlike(ZERO_FRACTION_PATTERN)
    return F.when(plain | zero_fraction, whole_digits(F.regexp_replace(c, r"\.0+$", ""))).otherwise(c)


def is_tag(c: Column) -> Column:
    return c.rlike(TAG_PATTERN)
