"""Weighted survey indicators per file and region, with standard errors for cases that share households."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.operators.profile import SurveyProfile
from codeframe.operators.variables import broadcast_if_small, q
from codeframe.plans.dictionary import materialize
from codeframe.plans.lake import latest_case_rows
from codeframe.session import run_dir
from codeframe.sources.lake import Lake

INDICATORS = ("employed", "age", "hours", "gpa", "hh_size")
KEYS = ["file_id", "indicator", "region"]


def household_sums(cases: DataFrame, headers: DataFrame, indicators: tuple[str, ...] = INDICATORS) -> DataFrame:
    """Per file, indicator, region (null for the whole file) and household: cases, sum of weights and of weighted values."""
    profile = SurveyProfile(cases, headers)

    def declared(name):
        return F.when(profile.codes.declared(name), q(name))

    rows = profile.clean(keep=("case_id",), extra=[
        declared("wt").alias("__weight"), F.lower(F.trim(declared("region"))).alias("__region"),
        F.coalesce(F.concat(F.lit("h"), declared("hh_id")), F.concat(F.lit("c"), q("case_id"))).alias("__household")])
    rows = rows.where((F.col("__weight") > 0) & (F.col("__weight") < float("inf")))
    where = F.when(F.col("__region") != "", F.array(F.lit(None), "__region")).otherwise(F.array(F.lit(None).cast("string")))
    values = F.array(*[F.struct(F.lit(i).alias("indicator"), q(i).cast("double").alias("x")) for i in indicators])
    rows = rows.select("file_id", "__household", "__weight", where.alias("regions"), F.inline(values)).where("x is not null")
    return rows.select("*", F.explode("regions").alias("region")).groupBy(*KEYS, F.col("__household").alias("household")).agg(
        F.count(F.lit(1)).alias("cases"), F.sum("__weight").alias("weight"), F.sum(F.col("__weight") * F.col("x")).alias("value"))


def estimates(households: DataFrame) -> DataFrame:
    """Estimates from household sums, a written table: the mean first, then how far the households lie from it."""
    totals = households.groupBy(*KEYS).agg(
        F.sum("cases").alias("n_cases"), F.count(F.lit(1)).alias("n_households"), F.sum("weight").alias("total"),
        (F.sum("value") / F.sum("weight")).alias("estimate"))
    means = broadcast_if_small(totals.select(*[F.col(k).alias(f"of_{k}") for k in KEYS], "estimate", "total", "n_households", "n_cases"))
    same = (F.col("file_id") == F.col("of_file_id")) & (F.col("indicator") == F.col("of_indicator")) & F.col("region").eqNullSafe(F.col("of_region"))
    apart = (F.col("value") - F.col("estimate") * F.col("weight")) / F.col("total")
    h = F.col("n_households")
    found = households.join(means, same).groupBy(*KEYS, "n_cases", h, "estimate").agg(F.sum(apart * apart).alias("spread"))
    return found.select(*KEYS, "n_cases", "n_households", "estimate",
                        F.when(h > 1, F.sqrt(h / (h - 1) * F.col("spread"))).alias("std_error"))


def survey_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Employment, age, hours, grades and household size per file and region, with standard errors."""
    lake = Lake(spark, base)
    sums = household_sums(latest_case_rows(lake.survey_records), lake.var_headers)
    return estimates(materialize(sums, run_dir(spark, "survey_indicators")))
