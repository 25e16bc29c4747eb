"""Profiling jobs against independent DuckDB SQL over the same tables.

Runs on the 0.01 scale tables and on the odd copy (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from codeframe.plans import profiling
from codeframe.plans import profiling_sql as S

from conftest import assert_same, duck

CASES = [
    ("valid_invalid_counts", S.VALID_INVALID_COUNTS_SQL),
    ("numeric_summary", S.NUMERIC_SUMMARY_SQL),
    ("valid_range", S.VALID_RANGE_SQL),
    ("string_summary", S.STRING_SUMMARY_SQL),
    ("frequencies", S.FREQUENCIES_SQL),
    ("detect_categorical", S.DETECT_CATEGORICAL_SQL),
    ("categorical_profile", S.CATEGORICAL_PROFILE_SQL),
    ("ordered_categories", S.ORDERED_CATEGORIES_SQL),
    ("label_categories", S.LABEL_CATEGORIES_SQL),
    ("top_categories", S.TOP_CATEGORIES_SQL),
    ("measurement_level", S.MEASUREMENT_LEVEL_SQL),
    ("dataset_shape", S.DATASET_SHAPE_SQL),
    ("tagged_missing_summary", S.TAGGED_MISSING_SUMMARY_SQL),
    ("promote_numeric", S.PROMOTE_NUMERIC_SQL),
    ("check_residual_tags", S.CHECK_RESIDUAL_TAGS_SQL),
    ("value_label_table", S.VALUE_LABEL_TABLE_SQL),
    ("flag_missing_categories", S.FLAG_MISSING_CATEGORIES_SQL),
    ("narrow_types", S.NARROW_TYPES_SQL),
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, scale, name, sql):
    base = request.getfixturevalue(scale)
    assert_same(getattr(profiling, name)(spark, base), duck(base), sql)
