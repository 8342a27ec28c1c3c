"""Hard negatives against brute force, and Strassen's product against numpy's."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from meridian.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, embedding array<double>, row string, place int"


@pytest.mark.parametrize("shape", [(70, 65, 130), (1, 40, 33), (64, 3, 64), (33, 33, 33)])
def test_products_are_exact(shape):
    rng = np.random.default_rng(3)
    for size in (300, 2**28):  # Small numbers are multiplied as doubles, large ones as integers.
        left, right = rng.integers(-size, size, shape[:2]), rng.integers(-size, size, shape[1:])
        assert (hn.strassen(left, right) == left @ right).all()


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    # Several blocks, so that heaps of different tasks have to merge.
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", 8)
    monkeypatch.setattr(hn, "OTHER_BLOCK", 20)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(3, 6))
    rows = [(n, n % 4 % 3, (centres[n % 3] + rng.normal(size=6) * 0.4).round(1).tolist()) for n in range(90)]
    rows += [(100 + n, n % 3, rows[n % 2][2]) for n in range(12)]  # the same vectors again: ties
    odd = [(200, None, [1.0] * 6), (205, 1, None), (210, 1, [float("nan")] * 6), (215, 1, [None] * 6), (220, 1, []), (225, 1, [2e6] * 6), (None, 1, [1.0] * 6)]
    frame = spark.createDataFrame([(*row, "x", 1) for row in rows + odd + rows[:3]], SCHEMA)
    found = hn.hard_negatives(spark, frame, F.col("vec_id") % 5 == 0)

    ids, labels = np.array([row[0] for row in rows]), np.array([row[1] for row in rows])
    whole = np.floor(np.array([row[2] for row in rows]) * 256).astype(np.int64)
    expected = set()
    for anchor in np.flatnonzero(ids % 5 == 0):
        scores = whole @ whole[anchor]
        order = np.lexsort((ids, -scores))
        for positive in [n for n in order if labels[n] == labels[anchor] and n != anchor][:5]:
            score = scores[positive]
            inside = [n for n in order if labels[n] != labels[anchor] and 50 * score <= 100 * scores[n] <= 95 * score]
            expected |= {(ids[anchor], ids[positive], rank, ids[n], score, scores[n]) for rank, n in enumerate(inside[:3], 1)}
    assert len(expected) > 50
    result = [tuple(row) for row in found.collect()]
    assert set(result) == expected and len(result) == len(expected)


def test_no_rows_without_anchors_or_partners(spark):
    frame = spark.createDataFrame([(1, 0, [1.0, 2.0], "x", 1)], SCHEMA)
    for rows in (frame, frame.limit(0)):
        for anchor in (F.lit(True), F.lit(False)):
            assert hn.hard_negatives(spark, rows, anchor).count() == 0
