"""Dictionary statistics that grow with the records: new arrivals are added without reading the old ones.

The statistics of each stretch of arrival time are stored once per file and variable, in a form that can be merged:
counts, extremes, mean and the sum of squared distances from it.  The dictionary of all records is the merger of the
stored stretches.  A stretch is stored whole or not at all, so a run that stopped is repeated, and a refresh without new
arrivals changes nothing.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codeframe.operators.profile import SurveyProfile
from codeframe.operators.variables import NUMERIC_KINDS
from codeframe.session import finished_folders, run_dir
from codeframe.sources.lake import Lake

STATE = ("file_id long, name string, n_rows long, n_valid long, min double, max double, mean double, squares double")
KEYS = ["file_id", "name"]
# The first dictionary covers all records that arrived before this time.
FIRST_UNTIL = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _micros(time: dt.datetime) -> int:
    """Microseconds since 1970; a time without a zone is UTC."""
    time = time if time.tzinfo else time.replace(tzinfo=dt.timezone.utc)
    return (time - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def covered(spark: SparkSession, store: str) -> list[int]:
    """The ends of the stored stretches, in order, as microseconds; each begins where the one before ended."""
    ends = [re.fullmatch(r"until=(-?\d+)", name) for name in finished_folders(spark, store)]
    return sorted(int(end[1]) for end in ends if end)


def extend(records: DataFrame, headers: DataFrame, store: str, until: dt.datetime | None = None) -> bool:
    """Store the statistics of records that arrived since the last stretch and before ``until`` (else all); whether any did.

    Missing codes apply as the headers declare them now; earlier stretches keep the codes of their time.
    """
    ends = covered(records.sparkSession, store)
    arrived = F.unix_micros("received_ts")
    new = records.where(F.col("received_ts") >= F.timestamp_micros(F.lit(ends[-1]))) if ends else records
    if until is None:
        latest = new.agg(F.max(arrived)).first()[0]
        end = None if latest is None else latest + 1
    else:
        end = _micros(until)
    if end is None or ends and end <= ends[-1]:
        return False
    facts = SurveyProfile(new.where(F.col("received_ts") < F.timestamp_micros(F.lit(end))), headers).facts
    numeric = F.col("kind").isin(*NUMERIC_KINDS) & (F.col("n_valid") > 0)
    squares = F.coalesce(F.col("stdev") * F.col("stdev") * (F.col("n_valid") - 1), F.lit(0.0))
    facts.select(*KEYS, "n_rows", "n_valid", "min", "max", F.when(numeric, F.col("mean")).alias("mean"),
                 F.when(numeric, squares).alias("squares")).write.mode("overwrite").parquet(f"{store}/until={end}")
    return True


def stretches(spark: SparkSession, store: str) -> DataFrame:
    """The stored statistics of all stretches, with the end of each as ``until``."""
    parts = [spark.read.schema(STATE).parquet(f"{store}/until={end}").withColumn("until", F.lit(end)) for end in covered(spark, store)]
    found = spark.createDataFrame([], f"{STATE}, until long")
    for part in parts:
        found = found.unionByName(part)
    return found


def merged(parts: DataFrame, *others: Column) -> DataFrame:
    """One row per file and variable with the statistics of all its parts, as one run over all records gives them."""
    every = Window.partitionBy(*KEYS)
    weight = F.when(F.col("mean").isNotNull(), F.col("n_valid"))
    centre = F.sum(F.col("mean") * weight).over(every) / F.sum(weight).over(every)
    apart = F.col("squares") + weight * (F.col("mean") - F.col("centre")) * (F.col("mean") - F.col("centre"))
    n = F.sum("n_valid")
    return parts.withColumn("centre", centre).groupBy(*KEYS).agg(
        n.alias("n_valid"), (F.sum("n_rows") - n).alias("n_invalid"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.first("centre").alias("mean"), F.when(n > 1, F.sqrt(F.sum(apart) / (n - 1))).alias("stdev"), *others)


def dictionary_refresh(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Statistics of every declared variable from a first run and a refresh with all later arrivals.

    ``n_before`` and ``mean_before`` are the first run's, ``n_new`` counts what came since.
    """
    lake = Lake(spark, base)
    store = store or run_dir(spark, "dictionary_refresh")
    if not covered(spark, store):
        extend(lake.survey_records, lake.var_headers, store, FIRST_UNTIL)
    extend(lake.survey_records, lake.var_headers, store)
    first = F.col("until") == covered(spark, store)[0]
    found = merged(stretches(spark, store), F.sum(F.when(first, F.col("n_valid")).otherwise(0)).alias("n_before"),
                   F.sum(F.when(first, 0).otherwise(F.col("n_valid"))).alias("n_new"), F.max(F.when(first, F.col("mean"))).alias("mean_before"))
    return found.select("file_id", "name", "n_before", "n_new", "n_valid", "n_invalid", "min", "max", "mean", "stdev", "mean_before")
