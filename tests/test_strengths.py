"""Attack and defence values, and the goals that follow from them."""

from __future__ import annotations

import pytest

from meridian.operators.strengths import expected_goals, team_strengths


def test_one_pair_of_teams_expects_its_mean(spark):
    # Scores made up for the test.
    played = spark.createDataFrame([("a", "b", 3, 0), ("a", "b", 1, 0)], "home_team string, away_team string, home_goals int, away_goals int")
    rows = expected_goals(played, team_strengths(played)).collect()
    assert [(r.expected_home, r.expected_away) for r in rows] == [(pytest.approx(2), 0), (pytest.approx(2), 0)]
