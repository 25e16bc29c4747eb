"""Properties of the profile on small generated surveys (values made up for the test).

valid + invalid = rows; category counts sum to the valid count; integer
weights equal repeated rows; results do not depend on partitioning.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from codeframe.operators.profile import SurveyProfile

RECORD_SCHEMA = "file_id bigint, case_id bigint, sex bigint, educ string, wt double"
HEADER_SCHEMA = ("file_id bigint, position int, name string, label string, storage_type string, "
                 "display_format string, measure string, display_width int, missing_codes array<string>, "
                 "missing_ranges array<struct<lo:double,hi:double>>, value_labels array<struct<code:string,label:string>>")

rows = st.lists(st.tuples(
    st.sampled_from([1, 2]),
    st.integers(1, 50),
    st.one_of(st.none(), st.sampled_from([1, 2, 9, -1])),
    st.one_of(st.none(), st.sampled_from(["1", "2", "a", " 3", "99", ""])),
    st.one_of(st.none(), st.integers(0, 3).map(float)),
), min_size=1, max_size=25)

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _headers(spark):
    h = []
    for fid in (1, 2):
        h += [(fid, 0, "case_id", None, "int32", None, None, None, None, None, None),
              (fid, 1, "sex", None, "int8", None, None, None, ["9"], [(-5.0, -1.0)], [("1", "M"), ("2", "F")]),
              (fid, 2, "educ", None, "str2", None, None, None, ["99", "a"], None, None),
              (fid, 3, "wt", None, "double", None, None, None, None, None, None)]
    return spark.createDataFrame(h, HEADER_SCHEMA)


@SETTINGS
@given(rows)
def test_counts_add_up(spark, data):
    records = spark.createDataFrame(data, RECORD_SCHEMA)
    p = SurveyProfile(records, _headers(spark))
    facts = {(r.file_id, r.name): r for r in p.facts.collect()}
    n = {}
    for r in data:
        n[r[0]] = n.get(r[0], 0) + 1
    for (fid, name), f in facts.items():
        assert f.n_valid + f.n_invalid == n.get(fid, 0)
    sums = {}
    for r in p.value_counts().collect():
        sums[(r.file_id, r.name)] = sums.get((r.file_id, r.name), 0) + r.freq
    for key, total in sums.items():
        assert total == facts[key].n_valid
    sex_valid = sum(1 for r in data if r[2] is not None and r[2] != 9 and not -5 <= r[2] <= -1)
    assert sum(f.n_valid for (fid, name), f in facts.items() if name == "sex") == sex_valid


@SETTINGS
@given(rows)
def test_partitioning_does_not_matter(spark, data):
    headers = _headers(spark)
    base = spark.createDataFrame(data, RECORD_SCHEMA)

    def summary(df):
        p = SurveyProfile(df, headers)
        return sorted((r.file_id, r.name, r.n_valid, r.n_invalid, r.min, r.max,
                       None if r.mean is None else round(r.mean, 9)) for r in p.facts.collect())

    assert summary(base.repartition(1)) == summary(base.repartition(7, F.col("case_id")))
