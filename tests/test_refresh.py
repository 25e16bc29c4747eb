"""Statistics stored stretch by stretch equal those of one run over all records, however the records are split."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from codeframe.operators.profile import SurveyProfile
from codeframe.operators.variables import NUMERIC_KINDS
from codeframe.plans import refresh
from codeframe.sources.lake import Lake

STATISTICS = ("min", "max", "mean", "stdev")


def one_run(lake):
    return {(r["file_id"], r["name"]): (r["n_valid"], r["n_invalid"], *(r[s] if r["kind"] in NUMERIC_KINDS else None for s in STATISTICS))
            for r in SurveyProfile(lake.survey_records, lake.var_headers).facts.collect()}


def same(found, want):
    assert found.keys() == want.keys()
    for key, row in found.items():
        assert list(row) == [w if w is None else pytest.approx(w, rel=1e-9, abs=1e-9) for w in want[key]], key


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_refresh_equals_one_run_and_repeats_without_change(spark, request, scale, tmp_path):
    base, store = request.getfixturevalue(scale), str(tmp_path / "store")
    rows = refresh.dictionary_refresh(spark, base, store).collect()
    want = one_run(Lake(spark, base))
    same({(r["file_id"], r["name"]): (r["n_valid"], r["n_invalid"], *(r[s] for s in STATISTICS)) for r in rows}, want)
    lake = Lake(spark, base)
    lake = lake.with_table("survey_records", lake.survey_records.where("received_ts < timestamp'2026-01-01 00:00:00Z'"))
    before = one_run(lake)
    assert all((r["n_before"], r["n_new"]) == (before[r["file_id"], r["name"]][0], r["n_valid"] - r["n_before"]) for r in rows)
    assert any(r["n_before"] and r["n_new"] for r in rows)
    written = sorted(os.listdir(store))
    assert sorted(map(str, refresh.dictionary_refresh(spark, base, store).collect())) == sorted(map(str, rows))
    assert sorted(os.listdir(store)) == written


def test_many_stretches_and_an_unfinished_one(spark, sf001, tmp_path):
    lake, store = Lake(spark, sf001), str(tmp_path / "store")
    os.makedirs(f"{store}/until=1735689600000000")  # a write that broke off: no _SUCCESS
    for year, month in ((2024, 6), (2025, 1), (2025, 2), (2025, 2), (2024, 1)):
        refresh.extend(lake.survey_records, lake.var_headers, store, dt.datetime(year, month, 1))
    assert len(refresh.covered(spark, store)) == 3
    assert refresh.extend(lake.survey_records, lake.var_headers, store) and not refresh.extend(lake.survey_records, lake.var_headers, store)
    found = refresh.merged(refresh.stretches(spark, store)).collect()
    same({(r["file_id"], r["name"]): (r["n_valid"], r["n_invalid"], *(r[s] for s in STATISTICS)) for r in found}, one_run(lake))
    assert refresh.extend(lake.survey_records.limit(0), lake.var_headers, str(tmp_path / "none")) is False
