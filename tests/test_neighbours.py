"""Separation, communities and core numbers against plain Python on small graphs."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from meridian.plans import friends

SCHEMA = "src string, dst string"


def graphs():
    rng = random.Random(3)
    hub = [("hub", f"{n}") for n in range(60)] + [(f"{rng.randrange(80)}", f"{rng.randrange(80)}") for _ in range(90)]
    chain = [(f"c{n}", f"c{n + 1}") for n in range(12)] + [("", "07"), ("07", "7"), ("7", ""), ("x", "x")]
    return {"hub": hub + [("0", "hub"), ("1", "1")] * 2, "chain": chain, "empty": [], "loop": [("x", "x")]}


def linked(edges) -> dict[str, set[str]]:
    near: dict[str, set[str]] = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    return near


@pytest.fixture(params=graphs())
def graph(request, spark):
    edges = graphs()[request.param]
    return spark.createDataFrame(edges, SCHEMA), linked(edges)


def test_edge_lists_in_text_files(spark, tmp_path):
    (tmp_path / "edges.txt").write_text("A B\nB C\nC A extra\nA D\nD\n\nE\tF\n")
    found = {tuple(row) for row in friends.cores_of_text(spark, str(tmp_path)).collect()}
    assert found == {("A", 2), ("B", 2), ("C", 2), ("D", 1)}
    assert {row.id for row in friends.communities_of_text(spark, str(tmp_path)).collect()} == set("ABCD")
