"""Inputs in unusual shapes: stored as folders, quoted text, odd JSON and odd names."""

from __future__ import annotations

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from meridian.functions.text import json_text
from meridian.operators.tables import crosstab_long


def test_only_one_whole_json_object_has_a_text(spark):
    texts = {
        '{"text":"a"}': "a",
        ' {"text": 5, "x": [1]} ': "5",
        '{"text":"a"} trailing': None,
        '{"text":"a"}{"text":"b"}': None,
        '{"text":"a"},{"text":"b"}': None,
        "{'text':'a'}": None,
        '[{"text":"a"}]': None,
        '{"text":"a"': None,
        "": None,
    }
    rows = spark.createDataFrame([(text,) for text in texts], "payload string")
    assert {row.payload: row.text for row in rows.select("payload", json_text("payload").alias("text")).collect()} == texts


def test_crosstab_takes_any_name_and_any_number_of_them(spark):
    pairs = [("A", "Korea D.P.R."), ("A", "Brazil"), ("B", "BRAZIL"), ("B", "round"), (None, "Brazil")]
    found = crosstab_long(spark.createDataFrame(pairs, "round string, team string"), "round", "team")
    cells = {(row.round, row.team): row.n for row in found.collect()}
    assert len(cells) == 12 and sum(cells.values()) == 5 and cells["null", "Brazil"] == 1 and cells["A", "round"] == 0
    many = spark.range(10_001).select(F.lit("A").alias("round"), F.col("id").cast("string").alias("team"))
    assert crosstab_long(many, "round", "team").count() == 10_001
