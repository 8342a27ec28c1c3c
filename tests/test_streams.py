"""Streaming jobs: replay equals batch, restarts lose and repeat nothing."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from tests.conftest import data_dir

FOLDER = data_dir("sf0.001")


def counts(df, key="word"):
    return {r[key]: r.n for r in df.collect()}


def test_parse_edge_lines_can_fail(spark):
    from pyspark.errors import PySparkException

    from meridian.sources.edges import parse_edge_lines

    lines = spark.createDataFrame([(0, "1 2"), (1, "3")], "line_id long, line string")
    edges, _ = parse_edge_lines(lines, on_error="fail")
    with pytest.raises(PySparkException):
        edges.collect()
