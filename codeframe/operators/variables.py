"""Variables of stacked survey records and the cleaning every profile starts from.

Survey files arrive stacked in one records table keyed by ``file_id``; each
file's header (one row per declared variable) says which columns it has, which
codes are user-missing, and which codes carry value labels.  Cleaning is one
projection over the records joined to a per-file pivot of the headers:

* a column the file does not declare becomes null;
* NaN and infinities become null;
* optionally, declared missing codes become null: numerically on numeric
  columns (plus every ``lo <= value <= hi`` missing range), identically on text.

The pivot has one row per file, so it is broadcast after its row count is
checked; above the limit the join falls back to a shuffle join, where adaptive
execution splits the partition of a very large file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from codeframe.functions.text import FLOAT_PATTERN

# Largest number of rows a lookup table may have to be broadcast to every task.
BROADCAST_ROW_LIMIT = 200_000

INTEGER, DOUBLE, TEXT, BOOLEAN, DATE, TIMESTAMP, OTHER = (
    "integer", "double", "text", "boolean", "date", "timestamp", "other",
)
NUMERIC_KINDS = (INTEGER, DOUBLE)
KEY_COLUMNS = ("file_id",)


def kind_of(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return INTEGER
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return DOUBLE
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return TEXT
    if isinstance(dtype, T.BooleanType):
        return BOOLEAN
    if isinstance(dtype, T.DateType):
        return DATE
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return TIMESTAMP
    return OTHER


def sql_type_name(dtype: T.DataType) -> str:
    """Short SQL name of a column type: bigint, int, double, string, boolean, date, timestamp."""
    if isinstance(dtype, T.LongType):
        return "bigint"
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return dtype.simpleString()


@dataclass(frozen=True)
class Variables:
    """Profiled columns of a records DataFrame, with their kinds, in schema order."""

    kinds: dict[str, str]
    types: dict[str, T.DataType]

    @classmethod
    def of(cls, records: DataFrame, keys: tuple[str, ...] = KEY_COLUMNS,
           exclude: tuple[str, ...] = ()) -> "Variables":
        kinds, types = {}, {}
        for field in records.schema.fields:
            if field.name in keys or field.name in exclude:
                continue
            kinds[field.name] = kind_of(field.dataType)
            types[field.name] = field.dataType
        return cls(kinds, types)

    def named(self, *kinds: str) -> list[str]:
        return [n for n, k in self.kinds.items() if k in kinds]

    @property
    def numeric(self) -> list[str]:
        return self.named(INTEGER, DOUBLE)

    def kind_column(self, name_col: Column) -> Column:
        """The kind of the variable named by ``name_col`` (a small CASE over the schema)."""
        expr = None
        for name, kind in self.kinds.items():
            expr = (F.when(name_col == name, kind) if expr is None
                    else expr.when(name_col == name, kind))
        return expr.otherwise(OTHER) if expr is not None else F.lit(OTHER)

    def type_column(self, name_col: Column) -> Column:
        expr = None
        for name, dtype in self.types.items():
            t = sql_type_name(dtype)
            expr = F.when(name_col == name, t) if expr is None else expr.when(name_col == name, t)
        return expr if expr is not None else F.lit(None).cast("string")


def q(name: str) -> Column:
    """A column by name, safe for names holding dots or spaces."""
    return F.col(f"`{name}`")


def numeric_codes(codes: Column) -> Column:
    """The codes of a list that read as numbers, as doubles."""
    return F.transform(
        F.filter(codes, lambda x: F.trim(x).rlike(FLOAT_PATTERN)),
        lambda x: F.trim(x).try_cast("double"),
    )


class FileCodes:
    """Per-file lookup of declared variables, missing codes and ranges (one row per file).

    Which variables a file declares is packed into bit masks (``__mask0``,
    ``__mask1`` ... with 62 variables each), and code lists are carried only for
    variables that declare codes or ranges in some header, so a record joined
    to its file's row carries a few small arrays rather than one per variable.
    """

    BITS = 62

    def __init__(self, headers: DataFrame, variables: Variables):
        self.variables = variables
        self.index = {n: i for i, n in enumerate(variables.kinds)}
        probe = headers.where(F.col("name").isin(*variables.kinds)).groupBy("name").agg(
            F.max(F.coalesce(F.size("missing_codes") > 0, F.lit(False))).alias("c"),
            F.max(F.coalesce(F.size("missing_ranges") > 0, F.lit(False))).alias("r"),
        ).collect()
        self.coded = {r["name"] for r in probe if r["c"] and variables.kinds[r["name"]] in (INTEGER, DOUBLE, TEXT)}
        self.ranged = {r["name"] for r in probe if r["r"] and variables.kinds[r["name"]] in NUMERIC_KINDS}
        self.table = self._table(headers)

    def _table(self, headers: DataFrame) -> DataFrame:
        h = headers.where(F.col("name").isin(*self.variables.kinds))
        n_masks = max(1, (len(self.index) + self.BITS - 1) // self.BITS)
        aggs = []
        for m in range(n_masks):
            bit = None
            for n, i in self.index.items():
                if i // self.BITS != m:
                    continue
                v = F.lit(1 << (i % self.BITS)).cast("bigint")
                bit = F.when(F.col("name") == n, v) if bit is None else bit.when(F.col("name") == n, v)
            bit = bit.otherwise(F.lit(0).cast("bigint")) if bit is not None else F.lit(0).cast("bigint")
            aggs.append(F.bit_or(bit).alias(f"__mask{m}"))
        wanted = sorted(self.coded | self.ranged)
        if wanted:
            entry = F.struct(F.col("missing_codes").alias("codes"),
                             numeric_codes(F.col("missing_codes")).alias("num_codes"),
                             F.col("missing_ranges").alias("ranges"))
            keep = F.col("name").isin(*wanted)
            aggs.append(F.map_from_entries(F.collect_list(F.when(keep, F.struct(F.col("name"), entry))))
                        .alias("__codes"))
        per_file = h.groupBy("file_id").agg(*aggs)
        cols = [F.col("file_id")] + [F.col(f"__mask{m}") for m in range(n_masks)]
        for n in wanted:
            v = F.col("__codes").getItem(n)
            kind = self.variables.kinds[n]
            if n in self.coded:
                cols.append(v.getField("num_codes" if kind in NUMERIC_KINDS else "codes").alias(f"{n}__codes"))
            if n in self.ranged:
                cols.append(v.getField("ranges").alias(f"{n}__ranges"))
        return per_file.select(*cols)

    def declared(self, name: str) -> Column:
        i = self.index[name]
        mask = F.col(f"__mask{i // self.BITS}")
        return F.shiftright(mask, i % self.BITS).bitwiseAND(1) == 1

    def codes(self, name: str) -> Column:
        if name in self.coded:
            return F.col(f"`{name}__codes`")
        elem = "double" if self.variables.kinds[name] in NUMERIC_KINDS else "string"
        return F.lit(None).cast(f"array<{elem}>")

    def ranges(self, name: str) -> Column | None:
        if name in self.ranged:
            return F.col(f"`{name}__ranges`")
        return None


def broadcast_if_small(df: DataFrame, bound: DataFrame | None = None,
                       limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its size is proven small, else leave it to a shuffle join.

    ``bound`` is a table with at least as many rows as ``df`` that is cheap to
    count (for a per-file lookup: the file listing or the header rows); without
    it ``df`` itself is counted.  The count never runs over case records.
    """
    return F.broadcast(df) if bounded_rows(bound if bound is not None else df, limit) <= limit else df


def bounded_rows(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> int:
    """Row count of ``df`` up to ``limit + 1``, remembered on the DataFrame object."""
    known = df.__dict__.get("_bounded_rows", {})
    if limit not in known:
        known[limit] = df.limit(limit + 1).count()
        df.__dict__["_bounded_rows"] = known
    return known[limit]


def non_finite_to_null(c: Column) -> Column:
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None)).otherwise(c)


def is_code(value: Column, kind: str, codes: Column, ranges: Column | None) -> Column:
    """True when ``value`` equals a declared code (or lies in a missing range)."""
    if kind in NUMERIC_KINDS:
        x = value.cast("double")
        hit = F.coalesce(F.array_contains(codes, x), F.lit(False))
        if ranges is not None:
            hit = hit | F.coalesce(F.exists(ranges, lambda r: (x >= r["lo"]) & (x <= r["hi"])), F.lit(False))
        return hit
    if kind == TEXT:
        return F.coalesce(F.array_contains(codes, value), F.lit(False))
    return F.lit(False)


def clean_column(fc: FileCodes, name: str, kind: str, apply_codes: bool = True) -> Column:
    """The cleaned value of one variable over records joined to ``fc.table``."""
    c = q(name)
    if kind == DOUBLE:
        c = non_finite_to_null(c)
    if apply_codes and name in (fc.coded | fc.ranged):
        c = F.when(is_code(c, kind, fc.codes(name), fc.ranges(name)), F.lit(None)).otherwise(c)
    return F.when(fc.declared(name), c).alias(name)
