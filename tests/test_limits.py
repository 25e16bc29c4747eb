"""Results that must not depend on size or magnitude: headers, parts, weights, distinct values."""

from __future__ import annotations

import csv
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from codeframe.operators.profile import CATEGORY_LIMIT, least_distinct


def read_parts(folder: str) -> list[list[str]]:
    parts = sorted(glob.glob(os.path.join(folder, "part-*")))
    return [open(p, encoding="utf-8").read().splitlines() for p in parts]


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_the_screen_never_exceeds_the_distinct_count(spark):
    for n in (0, 1, CATEGORY_LIMIT, CATEGORY_LIMIT + 1, 5000):
        df = spark.range(3 * n).select(F.when(F.col("id") % 3 > 0, F.floor(F.col("id") / 3)).alias("v"))
        least = df.agg(least_distinct(F.col("v"))).first()[0]
        assert least <= n
    assert least > CATEGORY_LIMIT
