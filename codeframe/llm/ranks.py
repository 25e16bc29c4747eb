"""Running sums and gapless numbers over tables of any size, without one task seeing a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024


def running_sum(df: DataFrame, keys: list[str], order: Column, value: Column, name: str,
                buckets: int = BUCKETS) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its group, as ``name``.

    Rows are dealt to ``buckets`` by the top of the hash ``order`` (a long, unique
    within a group up to ties of equal rows), summed per bucket, and summed again
    within each bucket, so a group holding a third of all rows is spread over
    ``buckets`` tasks.  ``df`` is read twice and should be a written table.
    """
    bucket = F.pmod(F.shiftright(order, 20), F.lit(buckets)).cast("int")
    rows = df.withColumns({"__order": order, "__bucket": bucket, "__value": value.cast("long")})
    totals = rows.groupBy(*keys, "__bucket").agg(F.sum("__value").alias("__total"))
    before = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("__bucket").alias("__b"),
                            F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset"))
    same = F.col("__bucket") == F.col("__b")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
    inside = (Window.partitionBy(*keys, "__bucket").orderBy("__order", *[c for c in df.columns if c not in keys])
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.join(offsets, same).select(
        *df.columns, (F.col("__offset") + F.sum("__value").over(inside) - F.col("__value")).alias(name))


def number_rows(df: DataFrame, keys: list[str], order: Column, name: str, buckets: int = BUCKETS) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in the order of a hash."""
    return running_sum(df, keys, order, F.lit(1), name, buckets)
