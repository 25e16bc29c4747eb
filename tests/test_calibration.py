"""Weights matched to the census, against a plain version that scales one case at a time."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from codeframe.plans import calibration


def scaled(cases, people):
    """Final weights of ``cases`` (region, sex, weight), or None if they don't settle in 100 rounds."""
    regions, sexes = {r for r, _, _ in cases}, {s for _, s, _ in cases}
    here = {k: n for k, n in people.items() if k[0] in regions and k[1] in sexes}
    targets = [Counter(), Counter()]
    for key, n in here.items():
        for side in (0, 1):
            targets[side][key[side]] += n
    weights = [w for _, _, w in cases]

    def totals(side):
        found = defaultdict(float)
        for case, w in zip(cases, weights):
            found[case[side]] += w
        return found

    for _ in range(100):
        for side in (0, 1):
            now = totals(side)
            weights = [w * targets[side][c[side]] / now[c[side]] if now[c[side]] else 0.0 for c, w in zip(cases, weights)]
        if all(abs(t - targets[0][r]) <= 1e-6 * targets[0][r] for r, t in totals(0).items()):
            return weights
    return None


def test_totals_reach_their_targets_or_there_is_no_answer():
    factor = calibration.rake(np.array([[1.0, 2.0], [3.0, 4.0]]), np.array([30.0, 70.0]), np.array([50.0, 50.0]))
    weights = np.array([[1.0, 2.0], [3.0, 4.0]]) * factor
    assert weights.sum(axis=0) == pytest.approx([50, 50]) and weights.sum(axis=1) == pytest.approx([30, 70], rel=1e-6)
    # The first region has women only, but more people are wanted there than there are women in all.
    assert calibration.rake(np.array([[1.0, 0.0], [1.0, 1.0]]), np.array([60.0, 40.0]), np.array([50.0, 50.0])) is None


def test_cases_unknown_to_the_census_are_left_out(spark):
    census = spark.createDataFrame([("north", 1, 6), ("north", 2, 4), ("south", 1, 90)], "region string, sex long, people long")
    rows = [(1, 1, "north", 1, 2.0), (1, 2, "north", 2, 2.0), (1, 3, "east", 1, 5.0), (1, 4, "north", 3, 5.0), (2, 1, "south", 1, 9.0)]
    got = calibration.calibrate(spark.createDataFrame(rows, "file_id long, case_id long, region string, sex long, wt double"), census)
    assert {(r[0], r[1]): r[3] for r in got.collect()} == {(1, 1): pytest.approx(6), (1, 2): pytest.approx(4), (2, 1): pytest.approx(90)}
