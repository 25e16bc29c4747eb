"""Per-variable statistics and value counts of stacked survey records.

Two aggregates carry every profile:

* **variable statistics**: one wide aggregate grouped by file over all
  variables at once (counts, min, max, mean, sample deviation, whether all
  values are whole, a lower bound of the distinct count), reshaped to one row per
  (file, variable).  Spark combines it map-side, so a very large file costs no
  more shuffle than a small one.
* **value counts**: one ``explode`` of the discrete variables into
  (file, variable, value) and one grouped count.  Only variables that can be
  categorical enter it when categories are wanted: identifier-like columns are
  screened out by a proof that they have too many distinct values, and all
  others are counted exactly.

Values are carried in three slots: ``lng`` (integer and boolean columns, exact
64-bit), ``num`` (double columns) and ``txt`` (text columns).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeframe.functions.text import DECIMAL_PATTERN, TAG_PATTERN, whole_number_text
from codeframe.session import cut_lineage
from codeframe.operators.variables import (
    BOOLEAN, BROADCAST_ROW_LIMIT, DATE, DOUBLE, INTEGER, NUMERIC_KINDS, TEXT, TIMESTAMP,
    Variables,
    FileCodes, bounded_rows, clean_column, q,
)

# Most distinct values an unlabelled integer variable may have to be categorical.
CATEGORY_LIMIT = 100
# Values of a variable are hashed to this many bits.  More than CATEGORY_LIMIT bits set
# prove more than that many distinct values; all other variables are counted exactly.
SCREEN_BITS = 256
# Relative standard error of reported approximate distinct counts.
APPROX_RSD = 0.01
DISCRETE_KINDS = (INTEGER, DOUBLE, TEXT, BOOLEAN)
COUNTABLE_KINDS = DISCRETE_KINDS + (DATE, TIMESTAMP)


def value_slots(name: str, kind: str, c: Column) -> Column:
    """One (name, lng, num, txt) struct for a variable's value."""
    lng = num = txt = None
    if kind == INTEGER:
        lng = c.cast("bigint")
    elif kind == BOOLEAN:
        lng = c.cast("int").cast("bigint")
    elif kind == DOUBLE:
        num = c.cast("double")
    elif kind == TEXT:
        txt = c
    elif kind == DATE:
        lng = F.unix_date(c).cast("bigint")
    elif kind == TIMESTAMP:
        lng = F.unix_micros(c)
    return F.struct(
        F.lit(name).alias("name"),
        (lng if lng is not None else F.lit(None).cast("bigint")).alias("lng"),
        (num if num is not None else F.lit(None).cast("double")).alias("num"),
        (txt if txt is not None else F.lit(None).cast("string")).alias("txt"),
    )


def value_text(kind: Column, lng: Column, num: Column, txt: Column) -> Column:
    """A value written as text: whole numbers in plain digits, booleans true/false."""
    return (
        F.when(kind == BOOLEAN, F.when(lng == 1, "true").when(lng == 0, "false"))
        .when(kind == DATE, F.date_from_unix_date(lng.cast("int")).cast("string"))
        .when(kind == TIMESTAMP, F.timestamp_micros(lng).cast("string"))
        .when(lng.isNotNull(), lng.cast("string"))
        .when(num.isNotNull(), whole_number_text(num))
        .otherwise(txt)
    )


def value_number(lng: Column, num: Column, txt: Column) -> Column:
    """The value as a double: numbers as they are, text only when it reads as a decimal."""
    return F.coalesce(lng.cast("double"), num,
                      F.when(F.trim(txt).rlike(DECIMAL_PATTERN), F.trim(txt).try_cast("double")))


def least_distinct(c: Column) -> Column:
    """Aggregate: a number of distinct values that ``c`` has at least (values hashed to bits)."""
    bit = F.pmod(F.xxhash64(c), F.lit(SCREEN_BITS)).cast("int")
    words = [F.bit_or(F.when(c.isNotNull() & (F.floor(bit / 64) == i), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit % 64)))
             for i in range(SCREEN_BITS // 64)]
    return sum((F.coalesce(F.bit_count(w), F.lit(0)) for w in words), F.lit(0)).cast("bigint")


class SurveyProfile:
    """Statistics and categories of every declared variable of every file.

    ``apply_codes`` nulls declared missing codes first; ``tags_missing`` also
    treats one-letter lower-case text values as missing (used when codes are
    not applied); ``text_parse`` adds, for text variables, how many values read
    as decimal numbers and whether those are whole (for type promotion).
    Without ``screen`` distinct values are not estimated, which categories need
    and plain statistics do not.
    """

    def __init__(self, records: DataFrame, headers: DataFrame, apply_codes: bool = True,
                 tags_missing: bool = False, variables: Variables | None = None,
                 text_parse: bool = False, screen: bool = True):
        self.records = records
        self.headers = headers
        self.apply_codes = apply_codes
        self.tags_missing = tags_missing
        self.text_parse = text_parse
        self.screen = screen
        self.variables = variables or Variables.of(records, exclude=("received_ts",))

    # -- lookups --------------------------------------------------------

    @cached_property
    def small_headers(self) -> bool:
        """Whether header-derived lookups (per file or per variable) may be broadcast."""
        return bounded_rows(self.headers) <= BROADCAST_ROW_LIMIT

    def lookup(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.small_headers else df

    @cached_property
    def codes(self) -> FileCodes:
        """Per-file codes lookup (one row per file), joined by every plan of the profile."""
        return FileCodes(self.headers, self.variables)

    def joined(self) -> DataFrame:
        """Records joined to their file's row of the codes lookup."""
        return self.records.join(self.lookup(self.codes.table), "file_id", "left")

    # -- cleaned records ------------------------------------------------

    def clean(self, keep: tuple[str, ...] = (), extra: list[Column] | None = None) -> DataFrame:
        """Cleaned records: ``file_id``, ``keep`` columns as they are, ``extra``
        expressions over the records joined to their file's codes, then every
        variable cleaned."""
        joined = self.joined()
        cols = [F.col("file_id")] + [q(k) for k in keep] + list(extra or [])
        for n, k in self.variables.kinds.items():
            c = clean_column(self.codes, n, k, self.apply_codes)
            if self.tags_missing and k == TEXT:
                c = F.when(~F.coalesce(c.rlike(TAG_PATTERN), F.lit(False)), c).alias(n)
            cols.append(c)
        return joined.select(*cols)

    # -- variable statistics -------------------------------------------

    @cached_property
    def stats(self) -> DataFrame:
        """One row per (file_id, name) of the records' variables, checkpointed: it is small
        (one row per file and variable), every profile plan reads it several times, and
        cutting its lineage keeps the plans built on it small.

        Columns: n_rows, n_valid, min, max, mean, stdev, all_whole, least_distinct.
        """
        clean = self.clean()
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for n, k in self.variables.kinds.items():
            c = q(n)
            aggs.append(F.count(c).alias(f"{n}__n"))
            if k in NUMERIC_KINDS:
                d = c.cast("double")
                aggs += [F.min(d).alias(f"{n}__min"), F.max(d).alias(f"{n}__max"),
                         F.avg(d).alias(f"{n}__mean"), F.stddev_samp(d).alias(f"{n}__sd")]
                whole = F.lit(True) if k == INTEGER else F.bool_and(d == F.rint(d))
                aggs.append(whole.alias(f"{n}__whole"))
            if self.text_parse and k == TEXT:
                parses = F.trim(c).rlike(DECIMAL_PATTERN)
                aggs.append(F.count_if(parses).alias(f"{n}__parse"))
                pv = F.when(parses, F.trim(c).try_cast("double"))
                aggs.append(F.bool_and(F.when(parses, pv == F.rint(pv))).alias(f"{n}__pwhole"))
            if self.screen and k in NUMERIC_KINDS:
                # Only integer-valued variables are screened: text, boolean and
                # date variables are categorical only when labelled.
                aggs.append(least_distinct(c).alias(f"{n}__least"))
        wide = clean.groupBy("file_id").agg(*aggs)

        present = set(wide.columns)
        fields = (("n", "BIGINT", "n_valid"), ("min", "DOUBLE", "min"), ("max", "DOUBLE", "max"),
                  ("mean", "DOUBLE", "mean"), ("sd", "DOUBLE", "stdev"), ("whole", "BOOLEAN", "all_whole"),
                  ("least", "BIGINT", "least_distinct"), ("parse", "BIGINT", "n_parse"),
                  ("pwhole", "BOOLEAN", "parse_whole"))

        def value(n: str, suffix: str, cast: str) -> str:
            col = f"{n}__{suffix}"
            return f"CAST(`{col}` AS {cast})" if col in present else f"CAST(NULL AS {cast})"

        def row(n: str) -> str:
            name = n.replace("'", "\\'")
            parts = ", ".join(f"'{alias}', {value(n, suffix, cast)}" for suffix, cast, alias in fields)
            return f"named_struct('name', '{name}', {parts})"

        # The reshape is written as one SQL expression: one call instead of one
        # per field, which keeps plan construction cheap for wide tables.
        rows = ", ".join(row(n) for n in self.variables.kinds)
        return cut_lineage(wide.selectExpr("file_id", "`__rows` AS n_rows", f"inline(array({rows}))"))

    @cached_property
    def facts(self) -> DataFrame:
        """Per declared variable (header row): header columns joined to its statistics.

        Adds kind, has_labels, integer_like and the screen flag ``maybe_categorical``.
        A header naming a column the records lack gets zero valid values.
        """
        h = self.headers.select(
            "file_id", "name", "position", "label", "storage_type", "display_format",
            "measure", "display_width", "missing_codes", "missing_ranges", "value_labels")
        rows = self.stats.select("file_id", F.col("n_rows").alias("file_rows")).dropDuplicates(["file_id"])
        joined = (h.join(self.stats, ["file_id", "name"], "left")
                  .join(rows, "file_id", "left"))
        kind = self.variables.kind_column(F.col("name"))
        n_valid = F.coalesce(F.col("n_valid"), F.lit(0)).cast("bigint")
        n_rows = F.coalesce(F.col("file_rows"), F.lit(0)).cast("bigint")
        has_labels = F.coalesce(F.size("value_labels") > 0, F.lit(False))
        integer_like = (kind == INTEGER) | ((kind == DOUBLE) & F.coalesce(F.col("all_whole"), F.lit(False)))
        integer_like = integer_like & (n_valid > 0)
        maybe = has_labels | (integer_like & (F.col("least_distinct") <= CATEGORY_LIMIT))
        return joined.select(
            "file_id", "name", "position", "label", "storage_type", "display_format", "measure",
            "display_width", "missing_codes", "missing_ranges", "value_labels",
            kind.alias("kind"), n_rows.alias("n_rows"), n_valid.alias("n_valid"),
            (n_rows - n_valid).alias("n_invalid"), "min", "max", "mean", "stdev",
            F.col("all_whole"), F.col("least_distinct"), "n_parse", "parse_whole",
            has_labels.alias("has_labels"), integer_like.alias("integer_like"),
            maybe.alias("maybe_categorical"),
        )

    def fractional(self) -> DataFrame:
        """(file_id, name) of the double variables that hold a value with a fraction."""
        names = self.variables.named(DOUBLE)
        flags = self.clean().groupBy("file_id").agg(*[F.bool_or(q(n) != F.rint(q(n))).alias(n) for n in names])
        long = flags.select("file_id", F.inline(F.array(*[
            F.struct(F.lit(n).alias("name"), q(n).alias("fraction")) for n in names])))
        return long.where("fraction").select("file_id", "name")

    # -- value counts ---------------------------------------------------

    def value_counts(self, names: list[str] | None = None, only: DataFrame | None = None,
                     where: Column | None = None) -> DataFrame:
        """(file_id, name, kind, lng, num, txt, value, freq) of observed non-null values.

        ``names`` limits the variables exploded; ``only`` is a (file_id, name)
        table restricting which variables of which files enter the shuffle.
        """
        names = names or self.variables.named(*DISCRETE_KINDS)
        clean = self.clean()
        slots = [value_slots(n, self.variables.kinds[n], q(n)) for n in names]
        exploded = clean.select("file_id", F.inline(F.array(*slots)))
        exploded = exploded.where(F.col("lng").isNotNull() | F.col("num").isNotNull()
                                  | F.col("txt").isNotNull())
        if where is not None:
            exploded = exploded.where(where)
        if only is not None:
            exploded = exploded.join(self.lookup(only.select("file_id", "name")),
                                     ["file_id", "name"], "left_semi")
        counts = exploded.groupBy("file_id", "name", "lng", "num", "txt").agg(
            F.count(F.lit(1)).alias("freq"))
        kind = self.variables.kind_column(F.col("name"))
        return counts.select(
            "file_id", "name", kind.alias("kind"), "lng", "num", "txt",
            value_text(kind, F.col("lng"), F.col("num"), F.col("txt")).alias("value"),
            "freq",
        )

    @cached_property
    def candidate_counts(self) -> DataFrame:
        """Value counts of the variables that pass the categorical screen, checkpointed:
        their size is bounded by the screen except for labelled variables."""
        if not self.screen:
            raise ValueError("categories need a profile with screen=True")
        cand = self.facts.where("maybe_categorical").select("file_id", "name")
        return cut_lineage(self.value_counts(only=cand))

    @cached_property
    def categorical(self) -> DataFrame:
        """Per declared variable: exact category decision over screened candidates
        (checkpointed, one row per variable).

        Columns: file_id, name, has_labels, integer_like, is_categorical.
        """
        distinct = (self.candidate_counts.groupBy("file_id", "name")
                    .agg(F.count(F.lit(1)).alias("n_exact")))
        n_exact = F.coalesce(F.col("n_exact"), F.lit(0))
        out = self.facts.join(distinct, ["file_id", "name"], "left").select(
            "file_id", "name", "has_labels", "integer_like",
            (F.col("has_labels") | (F.col("integer_like") & F.col("maybe_categorical")
                                    & n_exact.between(1, CATEGORY_LIMIT))).alias("is_categorical"),
        )
        return cut_lineage(out)

    def approx_distinct(self, rsd: float = APPROX_RSD) -> DataFrame:
        """(file_id, name, approx_distinct) of every countable variable, one sketch per variable."""
        names = self.variables.named(*COUNTABLE_KINDS)
        slots = [value_slots(n, self.variables.kinds[n], q(n)) for n in names]
        long = self.clean().select("file_id", F.inline(F.array(*slots)))
        key = F.coalesce(F.col("lng").cast("string"), F.col("num").cast("string"), F.col("txt"))
        return long.groupBy("file_id", "name").agg(
            F.approx_count_distinct(key, rsd).alias("approx_distinct"))

    def categories(self) -> DataFrame:
        """Value counts of categorical variables only."""
        cats = self.categorical.where("is_categorical").select("file_id", "name")
        return self.candidate_counts.join(F.broadcast(cats) if self.small_headers else cats,
                                          ["file_id", "name"], "left_semi")
