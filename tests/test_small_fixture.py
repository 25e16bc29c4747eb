"""Hand-computed expectations on a small survey of eight cases (made up for the test).

Missing codes: sex 9, age 206, income 'a' and 'b'; sex is labelled 1..3 and 9.
Weights: sex and gpa by wt.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from codeframe.operators.profile import SurveyProfile
from codeframe.sources.lake import SCHEMAS

ROWS = [
    (1, 1, 20, "100", "north", 3.2, 1.5),
    (2, 2, 30, "200", "south", 3.7, 2.25),
    (3, 1, 206, "a", "north", 2.5, 1.0),
    (4, 2, 40, "300", "east", 3.2, 0.5),
    (5, 9, 50, "b", None, None, 2.0),
    (6, 1, None, "400", "south", 2.5, None),
    (7, 2, 60, None, "north", 4.0, 3.0),
    (8, None, 40, "500", "east", 3.7, 1.25),
]


@pytest.fixture(scope="module")
def survey(spark):
    records = spark.createDataFrame(
        [(1,) + r for r in ROWS],
        "file_id bigint, case_id bigint, sex bigint, age bigint, income string, region string, gpa double, wt double")
    label = "struct<code:string,label:string>"
    headers = spark.createDataFrame([
        (1, 0, "case_id", None, None, None),
        (1, 1, "sex", ["9"], None, [("1", "Male"), ("2", "Female"), ("3", "Other"), ("9", "Not stated")]),
        (1, 2, "age", ["206"], None, None),
        (1, 3, "income", ["a", "b"], None, None),
        (1, 4, "region", None, None, None),
        (1, 5, "gpa", None, None, None),
        (1, 6, "wt", None, None, None),
    ], f"file_id bigint, position int, name string, missing_codes array<string>, "
       f"missing_ranges {SCHEMAS['var_headers']['missing_ranges'].dataType.simpleString()}, value_labels array<{label}>")
    headers = headers.select(
        "file_id", "position", "name", F.lit(None).cast("string").alias("label"),
        F.lit("double").alias("storage_type"), F.lit(None).cast("string").alias("display_format"),
        F.lit(None).cast("string").alias("measure"), F.lit(None).cast("int").alias("display_width"),
        "missing_codes", "missing_ranges", "value_labels")
    return SurveyProfile(records, headers, text_parse=True)


def test_counts_and_moments(survey):
    f = {r.name: r for r in survey.facts.collect()}
    assert (f["sex"].n_valid, f["sex"].n_invalid, f["sex"].min, f["sex"].max) == (6, 2, 1, 2)
    assert f["sex"].mean == pytest.approx(1.5) and f["sex"].stdev == pytest.approx(0.547723, abs=1e-6)
    assert (f["age"].n_valid, f["age"].n_invalid, f["age"].min, f["age"].max) == (6, 2, 20, 60)
    assert f["age"].mean == pytest.approx(40) and f["age"].stdev == pytest.approx(14.142136, abs=1e-6)
    assert (f["gpa"].n_valid, f["gpa"].n_invalid, f["gpa"].min, f["gpa"].max) == (7, 1, 2.5, 4.0)
    assert f["gpa"].mean == pytest.approx(3.257143, abs=1e-6)
    assert f["gpa"].stdev == pytest.approx(0.591205, abs=1e-6)
    assert (f["income"].n_valid, f["income"].n_invalid) == (5, 3)
    assert (f["income"].n_parse, f["income"].parse_whole) == (5, True)
    assert (f["region"].n_valid, f["region"].n_invalid) == (7, 1)


def test_categories(survey):
    cats = {r.name: r for r in survey.categorical.collect()}
    assert cats["sex"].is_categorical and cats["age"].is_categorical
    assert not cats["gpa"].is_categorical and not cats["region"].is_categorical
    sex = sorted((r.value, r.freq) for r in survey.categories().collect() if r.name == "sex")
    assert sex == [("1", 3), ("2", 3)]
    region = sorted((r.value, r.freq) for r in survey.value_counts(names=["region"]).collect())
    assert region == [("east", 2), ("north", 3), ("south", 2)]
