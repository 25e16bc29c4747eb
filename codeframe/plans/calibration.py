"""Survey weights adjusted so that totals by region and by sex match the census."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from codeframe.operators.profile import SurveyProfile
from codeframe.operators.requests import latest_by_key, path_key
from codeframe.operators.variables import broadcast_if_small
from codeframe.plans.dictionary import materialize
from codeframe.plans.lake import latest_case_rows
from codeframe.session import run_dir
from codeframe.sources.lake import Lake

CENSUS_PATH = "/lake/census/2025/national_census_2025.dta"
MAX_ROUNDS = 100
TOLERANCE = 1e-6
MAX_WEIGHT = 1e6
CELL = ["file_id", "region", "sex"]


def rake(weight: np.ndarray, by_row: np.ndarray, by_column: np.ndarray, rounds: int = MAX_ROUNDS,
         tolerance: float = TOLERANCE) -> np.ndarray | None:
    """Factors that bring the totals of a table of weights to targets by row and by column.

    Each round scales the rows to their targets, then the columns, until the rows still hold afterwards.
    None if ``rounds`` don't suffice, as when people are wanted where there is no weight.
    """
    factor = np.ones_like(weight)
    for _ in range(rounds):
        for axis, target in ((1, by_row), (0, by_column)):
            total = (weight * factor).sum(axis=axis)
            ratio = np.divide(target, total, out=np.zeros(len(target)), where=total > 0)
            factor = factor * np.expand_dims(ratio, axis)
        if (np.abs((weight * factor).sum(axis=1) - by_row) <= tolerance * by_row).all():
            return factor
    return None


def _rake_file(cells: pd.DataFrame) -> pd.DataFrame:
    """One file's factors; ``cells`` has a row for each of its regions with each of its sexes."""
    cells = cells.sort_values(["region", "sex"], ignore_index=True)
    shape = cells["region"].nunique(), cells["sex"].nunique()
    people = cells["people"].to_numpy(float).reshape(shape)
    factor = rake(cells["weight"].to_numpy(float).reshape(shape), people.sum(axis=1), people.sum(axis=0))
    return cells[CELL].assign(factor=None if factor is None else factor.ravel())


def calibrate(cases: DataFrame, census: DataFrame) -> DataFrame:
    """``cases`` (file_id, case_id, region, sex, wt) with ``calibrated``, null where a file can't be matched.

    ``census`` counts ``people`` per region and sex.  Cases of a region or sex that the census lacks are left out.
    A target counts the people whose region and sex both occur in the file.  Cases meet in sums per region
    and sex before any file is put together, so the rounds work on a few numbers however many cases a file has.
    """
    regions, sexes = census.select("region").distinct(), census.select("sex").distinct()
    known = cases.join(broadcast_if_small(regions), "region", "left_semi").join(broadcast_if_small(sexes), "sex", "left_semi")
    sums = materialize(known.groupBy(*CELL).agg(F.sum("wt").alias("weight")), run_dir(cases.sparkSession, "weight_sums"))
    pairs = sums.select("file_id", "region").distinct().join(sums.select("file_id", "sex").distinct(), "file_id")
    cells = pairs.join(sums, CELL, "left").join(census, ["region", "sex"], "left").na.fill(0, ["weight", "people"])
    factors = cells.groupBy("file_id").applyInPandas(_rake_file, "file_id long, region string, sex long, factor double")
    factors = materialize(factors, run_dir(cases.sparkSession, "weight_factors"))
    return known.join(broadcast_if_small(factors), CELL).select(
        "file_id", "case_id", "wt", (F.col("wt") * F.col("factor")).alias("calibrated"))


def calibrate_weights(spark: SparkSession, base: str, census_path: str = CENSUS_PATH) -> DataFrame:
    """The person weights of every survey file, adjusted to the regions and sexes of the census file at ``census_path``."""
    lake = Lake(spark, base)
    profile = SurveyProfile(latest_case_rows(lake.survey_records), lake.var_headers)

    def declared(name):
        return F.when(profile.codes.declared(name), F.col(name))

    rows = profile.clean(extra=[
        F.col("case_id").alias("__case"), F.lower(F.trim(declared("region"))).alias("__region"), declared("wt").alias("__weight")])
    rows = rows.select("file_id", F.col("__case").alias("case_id"), F.col("__region").alias("region"), F.col("sex").cast("long").alias("sex"),
                       F.col("__weight").alias("wt")).where("region <> '' and sex is not null")
    rows = materialize(rows, run_dir(spark, "weighted_cases"))
    wanted = latest_by_key(lake.lake_files).where(F.col("path_key") == path_key(F.lit(census_path))).select("file_id")
    census = rows.join(F.broadcast(wanted), "file_id", "left_semi").groupBy("region", "sex").agg(F.count("*").alias("people"))
    census = materialize(census, run_dir(spark, "census_counts"))
    others = rows.where((F.col("wt") > 0) & (F.col("wt") < MAX_WEIGHT)).join(F.broadcast(wanted), "file_id", "left_anti")
    return calibrate(others, census)
