"""Jobs that must leave tables or files behind do so."""

from __future__ import annotations

import os

from meridian.plans import friends, groups, tournaments
from meridian.session import fresh_dir
from tests.conftest import data_dir

FOLDER = data_dir("sf0.001")


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def parts(path: str) -> list[str]:
    return sorted(f for f in os.listdir(local(path)) if f.startswith("part-"))


def test_mutual_friend_lines_land_in_one_part_file(spark):
    out = fresh_dir(spark, "lines-test")
    lines = friends.mutual_friends_lines(spark, FOLDER, out_dir=out)
    assert len(parts(f"{out}/lines")) == 1
    with open(os.path.join(local(f"{out}/lines"), parts(f"{out}/lines")[0])) as f:
        assert sum(1 for _ in f) == lines.count() > 0


def test_tournament_view_is_registered(spark):
    tournaments.tournament_table_load(spark, FOLDER, view="tournament_export")
    n = spark.sql("SELECT count(*) FROM tournament_export WHERE goals_scored IS NOT NULL").first()[0]
    assert n > 0
