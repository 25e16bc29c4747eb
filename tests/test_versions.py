"""Header comparisons on invented headers, and the pooling index against plain Python on the sample tables."""

from __future__ import annotations

import datetime as dt

import pytest

from codeframe.plans import versions
from codeframe.sources.lake import SCHEMAS, Lake


def header(file_id, position, name, label=None, storage="double", codes=None, ranges=None, labels=None, width=8):
    return (file_id, position, name, label, storage, "%9.0g", "scale", width, codes, ranges, labels)


def lake_of(spark, **tables):
    return Lake(spark, "", {n: spark.createDataFrame(list(tables.get(n, ())), s) for n, s in SCHEMAS.items()})


def record(file_id, **values):
    return tuple(values.get(f.name, file_id if f.name == "file_id" else None) for f in SCHEMAS["survey_records"].fields)


def test_changes_between_versions(spark):
    day = dt.datetime(2025, 1, 1)
    files = [(1, "/a.dta", 1, day, day, None, "api"), (2, "/a.dta", 1, day, day, None, "api"),
             (3, "/a.dta", 1, day, day - dt.timedelta(1), None, "api"), (4, "/a.dta", 1, day, day + dt.timedelta(9), None, "api"),
             (5, "/A.dta", 1, day, day, None, "api"), (6, "/b.dta", 1, day, day, None, "api")]
    labels = [("1", "Yes"), ("2", None)]
    headers = [
        header(3, 0, "older"),
        header(1, 0, "age", codes=["9", "99"], ranges=[(1.0, 2.0), (0.0, 0.5)], labels=labels), header(1, 1, "sex", "Sex"),
        header(1, 2, "gone"), header(1, 3, "gpa", codes=[]), header(1, 4, "educ", storage="str9"), header(1, 5, "gpa", "second"),
        header(2, 4, "age", codes=["99", "9"], ranges=[(0.0, 0.5), (1.0, 2.0)], labels=labels[::-1], width=1),
        header(2, 0, "sex", "sex"), header(2, 1, "hours"), header(2, 2, "gpa"), header(2, 3, "educ", storage="str9", codes=["a"]),
        header(5, 0, "age"), header(6, 0, "age")]
    records = [record(1, case_id=1, age=9, gpa=float("nan"), educ=""), record(1, case_id=1, age=9, gpa=float("inf"), sex=1),
               record(2, case_id=1, gpa=1.0, hours=2.0), record(6, case_id=1, age=1)]
    found = versions.compare_versions(lake_of(spark, lake_files=files, var_headers=headers, survey_records=records)).collect()
    assert {r["path"] for r in found} == {"/a.dta"} and {(r["old_file_id"], r["new_file_id"]) for r in found} == {(1, 2)}
    assert {r["name"]: tuple(r[4:]) for r in found} == {
        "age": ("same", 2, 0), "sex": ("changed", 1, 0), "gone": ("removed", 0, None), "hours": ("added", None, 1),
        "gpa": ("same", 0, 1), "educ": ("changed", 1, 0)}


def test_pooling_conflicts_of_invented_headers(spark):
    headers = [
        header(1, 0, "a", labels=[("1", " Yes"), ("2", "No"), ("3", None), (None, "x")], codes=["9", None]),
        header(2, 0, "a", labels=[("1", "YES "), ("2", "Nope"), ("3", "Maybe"), ("3", " ")], codes=["9", "9", "8"]),
        header(1, 1, "b", storage="int8"), header(2, 1, "b", storage="strL"), header(2, 2, "b", storage="int16"),
        header(3, 0, "B", codes=["z"])]
    found = versions.pooling_conflicts(spark.createDataFrame(headers, SCHEMAS["var_headers"])).collect()
    assert {r["name"]: tuple(r[1:]) for r in found} == {
        "a": (2, ["numeric"], ["2"], ["8"], False), "b": (2, ["character", "numeric"], [], [], False), "B": (1, ["numeric"], [], [], True)}


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_pooling_conflicts_of_the_sample(spark, request, scale):
    base = request.getfixturevalue(scale)
    by_name = {}
    for h in Lake(spark, base).var_headers.collect():
        by_name.setdefault(h["name"], []).append(h)
    want = {}
    for name, rows in by_name.items():
        labels, missing = {}, {}
        for h in rows:
            for e in h["value_labels"] or []:
                if e["code"] is not None and (e["label"] or "").strip(" "):
                    labels.setdefault(e["code"], set()).add(e["label"].strip(" ").lower())
            for code in set(h["missing_codes"] or []) - {None}:
                missing.setdefault(code, set()).add(h["file_id"])
        files = {h["file_id"] for h in rows}
        want[name] = (len(files), sorted(c for c, told in labels.items() if len(told) > 1), sorted(c for c, f in missing.items() if f != files))
    found = {r["name"]: (r["n_files"], r["label_conflicts"], r["missing_conflicts"]) for r in versions.pooling_check(spark, base).collect()}
    assert found == want
