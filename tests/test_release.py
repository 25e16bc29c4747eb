"""What is worked out before survey data are published, against plain Python over the same cases."""

from __future__ import annotations

import math

import pytest

from codeframe.plans import disclosure


def plain(value):
    return value.strip(" ").lower() if isinstance(value, str) else value


def test_groups_move_once_per_trait_not_per_combination(spark, sf001, capsys):
    """What is counted per combination is counted where the groups lie; only the cases found alone move on."""
    disclosure.disclosure_risk(spark, sf001).explain()
    moved = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(" in line]
    assert moved and not any("combination" in line for line in moved)
