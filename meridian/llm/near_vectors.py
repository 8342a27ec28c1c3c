"""Near-duplicate vectors: an exact range join in a metric space.

On unit vectors, a cosine of at least ``c`` is a distance of at most
``sqrt(2 - 2c)``. Pivots split the space into cells, one per nearest pivot. By the
triangle inequality, a vector can have a partner in another cell only if it lies
close enough to the boundary and to the cell's own vectors, so exactly those vectors
are replicated into that cell. Every vector then finds all its partners in its own
cell, and the cells are joined independently.

Equal vectors are joined once, as one vector with a count. Large cells are cut into
blocks, and every pair of blocks is a group of its own, so no cell has to fit into a
task. A group returns its vectors' numbers of links and a forest that connects
linked vectors, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.components import connected_components
from meridian.session import fresh_dir, table_path

COSINE = 0.95
#: Pivots change the amount of work, not the result. They come from a bounded sample.
PIVOTS = 8
SAMPLE = 2048
BLOCK = 16_384
TILE = 1024
#: Single precision decides pairs further than this from the limit; double the others.
CLOSE = 1e-5


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> dict[int, np.ndarray]:
    """Unit vectors far from each other, for every number of dimensions, from ``SAMPLE`` rows."""
    rows = vectors.select("unit").orderBy(F.xxhash64("unit")).limit(SAMPLE).collect()
    by_size: dict[int, list] = {}
    for row in rows:
        by_size.setdefault(len(row["unit"]), []).append(row["unit"])
    chosen = {}
    for size, found in by_size.items():
        sample = np.array(found)
        picks = [0]
        nearest = sample @ sample[0]
        while len(picks) < min(pivots, len(sample)) and nearest.min() < 0.999:
            picks.append(int(nearest.argmin()))
            nearest = np.maximum(nearest, sample @ sample[picks[-1]])
        chosen[size] = sample[picks]
    return chosen


def cells_of(units: np.ndarray, pivots: np.ndarray, reach: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For every cell: (cell, indexes of the vectors it needs, whether the cell is their own).

    The distance of ``x`` to the boundary between pivots p and q is
    ``x.(p - q) / |p - q|``, so a partner beyond it is at least that far away.
    """
    near = units @ pivots.T
    own = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-12))
    boundary = (near[np.arange(len(units)), own][:, None] - near) / apart[own]
    for cell in range(len(pivots)):
        needed = np.flatnonzero((own == cell) | (boundary[:, cell] <= reach + CLOSE))
        yield cell, needed, own[needed] == cell


def join_block(frame: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links of a group's own vectors with all its vectors: vec, links, centre.

    ``links`` counts partners with their copies; ``centre`` is the smallest vector
    that links inside the group lead to.
    """
    home = frame[frame["home"]].reset_index(drop=True)
    away = frame[~frame["home"]].reset_index(drop=True)
    left, right = (np.stack(side["unit"]) if len(side) else np.zeros((0, 1)) for side in (home, away))
    ids, copies = away["vec"].to_numpy(), away["copies"].to_numpy()
    if not len(home) or not len(away):
        return pd.DataFrame({"vec": [], "links": [], "centre": []}).astype("int64")
    links, pairs = np.zeros(len(home), np.int64), []
    quick = right.astype(np.float32).T
    for start in range(0, len(home), TILE):
        part = left[start : start + TILE]
        row, column = np.nonzero(part.astype(np.float32) @ quick >= cosine - CLOSE)
        other = home["vec"].to_numpy()[start + row] != ids[column]
        row, column = row[other], column[other]
        for at in range(0, len(row), 1 << 18):
            some = slice(at, at + (1 << 18))
            exact = np.einsum("ij,ij->i", part[row[some]], right[column[some]]) >= cosine
            kept_row, kept_column = row[some][exact], column[some][exact]
            links += np.bincount(start + kept_row, copies[kept_column], len(home)).astype(np.int64)
            pairs.append(_forest(home["vec"].to_numpy()[start + kept_row], ids[kept_column]))
    linked = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)
    ends = _forest(linked[:, 0], linked[:, 1])
    counted = pd.DataFrame({"vec": home["vec"], "links": links, "centre": home["vec"]})
    return pd.concat([counted[links > 0], pd.DataFrame({"vec": ends[:, 0], "links": 0, "centre": ends[:, 1]})])


def _forest(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Pairs (node, smallest node it reaches) for the links a-b, one for each node."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = index[: len(a)], index[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        for side in (a, b):
            np.minimum.at(after, side, low)
            np.minimum.at(after, label[side], low)
        after = after[after]
        if (after == label).all():
            return np.stack([nodes, nodes[label]], axis=1)
        label = after


def near_vectors(
    spark: SparkSession, vectors: DataFrame, cosine: float = COSINE, pivots: int = PIVOTS, block: int = BLOCK
) -> DataFrame:
    """Links between vectors with at least the given cosine: vec_id, n_links, component_id, kept.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read. One row
    is returned for each row. Vectors that are null, empty or zero, or hold a null or a
    non-finite number, link with nothing, nor do vectors of different dimensions.
    ``component_id`` is the smallest id that links lead to, and is kept.
    """
    work = fresh_dir(spark, "near-vectors")
    values = F.col("embedding").cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    norm = F.sqrt(F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x))
    usable = F.coalesce(~bad & (norm > 0) & F.col("vec_id").isNotNull(), F.lit(False))
    key = F.when(usable, F.struct(F.xxhash64(values), F.xxhash64(F.reverse(values))))
    rows = vectors.select("vec_id", key.alias("key"), F.when(usable, F.transform(values, lambda x: x / norm)).alias("unit"))
    distinct = (
        rows.where("key is not null")
        .groupBy("key")
        .agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"), F.first("unit").alias("unit"))
    )
    distinct.write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")
    chosen = choose_pivots(distinct, pivots)
    reach = float(np.sqrt(2 - 2 * cosine))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for size, part in frame.groupby(frame["unit"].map(len)):
                part = part.reset_index(drop=True)
                places = chosen.get(size, np.eye(1, size))
                for cell, needed, own in cells_of(np.stack(part["unit"]), places, reach):
                    yield part.iloc[needed].assign(size=size, cell=cell, own=own)

    schema = "vec long, copies long, unit array<double>"
    dealt = distinct.select("vec", "copies", "unit").mapInPandas(deal, f"{schema}, size int, cell int, own boolean")
    dealt.write.parquet(f"{work}/cells")
    dealt = spark.read.parquet(f"{work}/cells")
    blocks = dealt.groupBy("size", "cell").agg(
        F.ceil(F.count_if("own") / block).cast("int").alias("own_blocks"), F.ceil(F.count("*") / block).cast("int").alias("all_blocks")
    )
    sized = dealt.join(F.broadcast(blocks), ["size", "cell"]).where("own_blocks > 0")
    mine, theirs = (F.pmod(F.xxhash64("vec"), F.col(name)) for name in ("own_blocks", "all_blocks"))
    columns = ["size", "cell", "vec", "copies", "unit"]
    home = sized.where("own").select(
        *columns, F.lit(True).alias("home"), mine.alias("i"), F.explode(F.expr("sequence(0L, all_blocks - 1L)")).alias("j")
    )
    away = sized.select(
        *columns, F.lit(False).alias("home"), F.explode(F.expr("sequence(0L, own_blocks - 1L)")).alias("i"), theirs.alias("j")
    )
    found = home.unionByName(away).groupBy("size", "cell", "i", "j").applyInPandas(
        lambda frame: join_block(frame, cosine), "vec long, links long, centre long"
    )
    found.write.parquet(f"{work}/found")
    found = spark.read.parquet(f"{work}/found")
    links = found.groupBy("vec").agg(F.sum("links").alias("links"))
    components = connected_components(spark, found.select(F.col("vec").alias("a"), F.col("centre").alias("b")))
    known = (
        distinct.select("key", "vec", "copies")
        .join(links, "vec", "left")
        .join(components.withColumnRenamed("node", "vec"), "vec", "left")
        .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("first"))
    )
    component = F.coalesce("first", "vec_id").alias("component_id")
    result = rows.select("vec_id", "key").join(known, "key", "left")
    return result.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component).withColumn(
        "kept", F.col("vec_id") == F.col("component_id")
    )


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate links among all rows of ``embeddings`` at a cosine of 0.95 or more."""
    return near_vectors(spark, spark.read.parquet(table_path(tables_dir, "embeddings")))
