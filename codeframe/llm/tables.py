"""Reading corpus tables, and writing intermediate ones where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.session import run_dir


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` into the shared work folder and read it back.

    The lineage is cut by files that outlive any executor, Spark knows their size
    when it picks a join, and both sides of a join on written tables are plain
    exchanges, whose skewed partitions adaptive execution can split.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def one_row_per_id(df: DataFrame, key: str, *values: str) -> DataFrame:
    """One row for each key: of rows that repeat a key, the one with the smallest values."""
    picked = df.groupBy(key).agg(F.min(F.struct(*values)).alias("picked"))
    return picked.select(key, *[F.col("picked").getField(v).alias(v) for v in values])
