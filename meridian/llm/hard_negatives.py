"""Hard negatives: rows of another label that score close to an anchor's positives.

Scores are inner products of whole numbers. Anchors are compared with all rows in
tiles, and Strassen's recursion multiplies each tile: seven products of half the size
replace eight, and since all additions are exact, so is the result.

Of a tile, every anchor only keeps small heaps: its best positives first, and in a second
pass, for every positive, the best negatives in the window that the positive's score
opens. Heaps of different tiles merge in any order, so no anchor's scores are ever
gathered, however many rows share a label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.vectors import as_matrix, usable
from meridian.operators.tables import top_k_per_group
from meridian.session import fresh_dir

POSITIVES = 5
NEGATIVES = 3
#: A negative scores between these hundredths of the positive's score.
WINDOW = (50, 95)
SCALE = 256
#: Rows of a group's two sides, and of the tiles that it is multiplied in.
ANCHOR_BLOCK, OTHER_BLOCK = 4096, 8192
ANCHOR_TILE, OTHER_TILE = 1024, 4096
#: Strassen's recursion ends at this size.
LEAF = 32
EMPTY = -(2**62)
NOBODY = 2**63 - 1


def strassen(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, if its entries fit into 64 bits.

    Sums inside may overflow: they wrap around, and wrap back in the result.
    """
    if min(*left.shape, right.shape[1]) <= LEAF:
        return _multiply(left, right)
    rows, columns = left.shape[0], right.shape[1]
    (a, b, c, d), (e, f, g, h) = _quarters(left), _quarters(right)
    sums, first, last = strassen(a + d, e + h), strassen(a, f - h), strassen(d, g - e)
    low, high = strassen(c + d, e), strassen(a + b, h)
    out = np.block(
        [[sums + last - high + strassen(b - d, g + h), first + high], [low + last, sums - low + first + strassen(c - a, e + f)]]
    )
    return out[:rows, :columns]


def _quarters(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    """The four quarters of a matrix, after zeros make both sides even."""
    rows, columns = (side + side % 2 for side in matrix.shape)
    if (rows, columns) != matrix.shape:
        matrix = np.pad(matrix, ((0, rows - matrix.shape[0]), (0, columns - matrix.shape[1])))
    rows, columns = rows // 2, columns // 2
    return matrix[:rows, :columns], matrix[:rows, columns:], matrix[rows:, :columns], matrix[rows:, columns:]


def _multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The plain product; doubles are faster, and exact as long as no sum reaches 2**53."""
    size = [max(abs(int(side.min(initial=0))), int(side.max(initial=0))) for side in (left, right)]
    if size[0] * size[1] * left.shape[1] < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64)).astype(np.int64)
    return left @ right


def best_of(scores: np.ndarray, ids: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A heap for each row of a tile: its ``size`` highest scores and their ids.

    ``ids`` ascend, so that the first of equal scores has the smallest id. Entries of
    ``scores`` that are taken are overwritten.
    """
    rows, kept = np.arange(len(scores)), []
    for _ in range(min(size, len(ids))):
        at = scores.argmax(axis=1)
        kept.append((scores[rows, at], ids[at]))
        scores[rows, at] = EMPTY
    return np.stack([score for score, _ in kept], axis=1), np.stack([key for _, key in kept], axis=1)


def merged(one: tuple[np.ndarray, np.ndarray] | None, other: tuple[np.ndarray, np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The heaps that hold the best ``size`` entries of two."""
    if one is None:
        return other
    scores, ids = (np.concatenate(sides, axis=1) for sides in zip(one, other))
    order = np.lexsort((ids, -scores), axis=1)[:, :size]
    return np.take_along_axis(scores, order, axis=1), np.take_along_axis(ids, order, axis=1)


class _Group:
    """The anchors and the other rows of one group, as arrays in ascending order of ids."""

    def __init__(self, table: pa.Table):
        for name, side in (("anchor", table.filter(table["anchor"])), ("other", table.filter(pa.compute.invert(table["anchor"])))):
            side = side.sort_by("vec_id")
            setattr(self, name, side)
            setattr(self, f"{name}_ids", side["vec_id"].to_numpy())
            setattr(self, f"{name}_labels", side["label"].to_numpy())

    def tiles(self):
        """(slice of the anchors, slice of the other rows, their scores) for all tiles, one row of tiles after the other."""
        if not len(self.anchor_ids) or not len(self.other_ids):
            return
        left, right = as_matrix(self.anchor["vector"]), as_matrix(self.other["vector"]).T
        for top in range(0, left.shape[0], ANCHOR_TILE):
            for start in range(0, right.shape[1], OTHER_TILE):
                rows, columns = slice(top, top + ANCHOR_TILE), slice(start, start + OTHER_TILE)
                yield rows, columns, strassen(left[rows], right[:, columns])

    def same(self, rows: slice, columns: slice) -> np.ndarray:
        """Which pairs of a tile share a label."""
        return self.anchor_labels[rows, None] == self.other_labels[None, columns]


FOUND = pa.schema([(name, pa.int64()) for name in ("anchor_id", "place", "other_id", "score")])


def _rows(heaps: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]], anchors: np.ndarray) -> pa.Table:
    """The entries of all heaps, which are keyed by (first anchor, place)."""
    parts = [[], [], [], []]
    for (top, place), (scores, ids) in heaps.items():
        row, column = np.nonzero(scores > EMPTY)
        for part, values in zip(parts, (anchors[top + row], np.full(len(row), place), ids[row, column], scores[row, column])):
            part.append(values)
    return pa.table([np.concatenate(part) if part else np.zeros(0, np.int64) for part in parts], schema=FOUND)


def _positives(table: pa.Table, size: int) -> pa.Table:
    """The best ``size`` rows with its own label for every anchor of a group."""
    group, heaps = _Group(table), {}
    for rows, columns, scores in group.tiles():
        ids = group.other_ids[columns]
        scores[~group.same(rows, columns) | (group.anchor_ids[rows, None] == ids)] = EMPTY
        heaps[rows.start, 0] = merged(heaps.get((rows.start, 0)), best_of(scores, ids, size), size)
    return _rows(heaps, group.anchor_ids)


def _negatives(table: pa.Table, size: int, window: tuple[int, int]) -> pa.Table:
    """The best ``size`` rows with another label in the window of every positive of a group's anchors.

    ``positives`` holds each anchor's positive scores, from the highest on.
    """
    group, heaps = _Group(table), {}
    targets = group.anchor["positives"].to_pylist()
    for rows, columns, scores in group.tiles():
        scores[group.same(rows, columns)] = EMPTY
        for place in range(max(map(len, targets[rows]))):
            known = [int(own[place]) if place < len(own) else None for own in targets[rows]]
            low = np.array([NOBODY if score is None else -(-window[0] * score // 100) for score in known])
            high = np.array([EMPTY if score is None else window[1] * score // 100 for score in known])
            inside = np.where((scores <= high[:, None]) & (scores >= low[:, None]), scores, EMPTY)
            heap = best_of(inside, group.other_ids[columns], size)
            heaps[rows.start, place] = merged(heaps.get((rows.start, place)), heap, size)
    return _rows(heaps, group.anchor_ids)


def hard_negatives(
    spark: SparkSession,
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """The best negatives in the window of every anchor's best positives.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks the anchors
    by ``vec_id``. Other columns are not read. Components are rounded down to multiples of
    1/256. Rows take no part if their id, label or vector is null, if the vector is empty,
    or if a component is null, not finite, or a million or more in size. Rows with another
    number of dimensions don't score with each other. Of rows with the same id, the one with
    the smallest label (then vector) takes part. Equal scores go by ascending id.

    Returns anchor_id, positive_id, rank (of the negative, from 1), negative_id,
    positive_score, negative_score; no rows where nothing lies in the window.
    """
    work = fresh_dir(spark, "hard-negatives")
    values = F.col("embedding").cast("array<double>")
    whole = F.transform(values, lambda x: F.floor(x * SCALE))
    rows = vectors.where(usable(values, 1e6) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    rows = rows.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"))
    rows = rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    rows.withColumn("chosen", F.coalesce(is_anchor, F.lit(False))).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    anchors = rows.where("chosen")
    counts = rows.agg(F.count_if("chosen").alias("anchors"), F.count("*").alias("others")).first()
    blocks = -(-counts["anchors"] // ANCHOR_BLOCK), -(-counts["others"] // OTHER_BLOCK)

    def groups(chosen: DataFrame) -> DataFrame:
        """Every block of anchors beside every block of all rows."""
        own = [F.pmod(F.xxhash64("vec_id"), F.lit(max(count, 1))).cast("int") for count in blocks]
        every = [F.explode(F.sequence(F.lit(0), F.lit(max(count, 1) - 1))) for count in blocks]
        columns = ["vec_id", "label", "vector", F.size("vector").alias("dimensions")]
        left = chosen.select(*columns, "positives", F.lit(True).alias("anchor"), own[0].alias("i"), every[1].alias("j"))
        none = F.lit(None).cast("array<long>").alias("positives")
        right = rows.select(*columns, none, F.lit(False).alias("anchor"), every[0].alias("i"), own[1].alias("j"))
        return left.unionByName(right).groupBy("dimensions", "i", "j")

    schema = "anchor_id long, place long, other_id long, score long"
    found = groups(anchors.withColumn("positives", F.lit(None).cast("array<long>"))).applyInArrow(
        lambda table: _positives(table, positives), schema
    )
    order = [F.desc("score"), F.asc("other_id")]
    top_k_per_group(found, ["anchor_id"], order, positives).write.parquet(f"{work}/positives")
    best = spark.read.parquet(f"{work}/positives")
    own = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list("score"), asc=False).alias("positives"))
    found = groups(anchors.join(own.withColumnRenamed("anchor_id", "vec_id"), "vec_id")).applyInArrow(
        lambda table: _negatives(table, negatives, window), schema
    )
    found = top_k_per_group(found, ["anchor_id", "place"], order, negatives)
    pair = best.select("anchor_id", (F.col("rank") - 1).cast("long").alias("place"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pair.join(found, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
