"""Near-duplicate texts by MinHash, confirmed on full sets of word runs.

One hash function serves all bins of a signature: the sorted hashes of a text are cut
into equal ranges, and each bin keeps its smallest. An empty bin borrows from a bin
chosen by a fixed random order, the same for all texts, which keeps the estimate
unbiased. Bins form bands, and texts with an equal band share a bucket.

A bucket of m texts gives m - 1 candidate edges: a star around its smallest id. Texts
that these edges connect form a family, and two similar texts are always in the same one.
Each family is then compared on the full sets, by stars again: one text is counted against
all others through the runs they share, what is similar joins its group, and the next
centre comes from outside the largest group. That goes on until only one group is left
or every text was a centre, so a group of copies costs a star, and no link is lost.

Texts with equal sets are handled as one.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.llm.batches import per_text
from meridian.llm.shingles import mixed, shingles, word_hashes
from meridian.operators.components import connected_components
from meridian.session import fresh_dir, table_path

BINS = 128
#: The chance that a pair at exactly the limit shares no bucket.
MISS = 1e-6
#: Runs in a block of texts that are compared in one task; larger families have more blocks.
BLOCK = 1 << 20
#: For every bin, the order in which an empty one looks for a value.
BORROW = np.random.default_rng(2).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def band_rows(similarity: float) -> int:
    """The most bins per band that keep the chance of a missed pair below ``MISS``."""
    fits = [rows for rows in range(1, 17) if (1 - similarity**rows) ** (BINS // rows) <= MISS]
    return max(fits, default=1)


def bucket_ids(found: np.ndarray, rows: int) -> np.ndarray:
    """The bucket of each band, for a sorted set of hashes."""
    first = np.searchsorted(found, np.arange(BINS, dtype=np.uint64) << np.uint64(57))
    full = np.diff(first, append=len(found)) > 0
    signature = np.zeros(BINS, np.uint64)
    signature[full] = found[first[full]]
    lender = BORROW[np.arange(BINS), full[BORROW].argmax(axis=1)]
    signature = np.where(full, signature, signature[lender])
    bands = signature[: BINS // rows * rows].reshape(-1, rows)
    ids = np.arange(len(bands), dtype=np.uint64)
    for column in bands.T:
        ids = mixed(ids * np.uint64(0x9E3779B97F4A7C15) + column)
    return ids.view(np.int64)


def _sketches(documents: DataFrame, words: int, rows: int) -> DataFrame:
    """doc_id, n_shingles, a digest of the whole set, and its buckets."""
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("buckets", pa.list_(pa.int64()))]
    )

    def sketch(doc_id, text):
        found = shingles(word_hashes((text or "").encode()), words)
        if not len(found):
            return [(doc_id, 0, None, None)]
        return [(doc_id, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), bucket_ids(found, rows))]

    return per_text(documents, sketch, schema)


def _full_sets(documents: DataFrame, words: int) -> DataFrame:
    schema = pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())])
    return per_text(documents, lambda key, text: [(key, shingles(word_hashes((text or "").encode()), words).tobytes())], schema)


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set of its group: those that links of enough similarity connect."""
    sizes = np.array([len(found) for found in sets])
    _, places = np.unique(np.concatenate(sets), return_inverse=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(places, kind="stable")]
    firsts = np.concatenate([[0], np.cumsum(np.bincount(places))])
    own = np.split(places, np.cumsum(sizes)[:-1])
    groups, waiting = np.arange(len(sets)), np.ones(len(sets), bool)
    while True:
        left = groups[waiting]
        if not len(left) or (left == left[0]).all():
            return groups
        outside = waiting & (groups != np.bincount(left).argmax())
        centre = int(outside.argmax())
        both = np.bincount(np.concatenate([holders[firsts[p] : firsts[p + 1]] for p in own[centre]]), minlength=len(sets))
        linked = np.unique(groups[100 * both >= percent * (sizes + sizes[centre] - both)])
        groups[np.isin(groups, linked)] = linked[0]
        waiting[centre] = False


def near_texts(spark: SparkSession, documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Groups of texts that share at least ``percent`` % of their distinct runs of ``words`` words.

    Returns a row for each row: doc_id, n_shingles, component_id (the smallest doc_id that
    links lead to) and kept (whether that is the document itself). A text without words is
    linked with nothing, a text shorter than a run is a run of its own. Rows without an id
    take part and are not kept if they have a partner. Only doc_id and text are read.
    """
    work = fresh_dir(spark, "near-texts")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{work}/{name}")

    sketches = stored(_sketches(documents, words, band_rows(percent / 100)), "sketches")
    distinct = stored(
        sketches.where("digest is not null and doc_id is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc"), F.first("n_shingles").alias("n"), F.first("buckets").alias("buckets")),
        "distinct",
    )
    spread = distinct.select("doc", F.explode("buckets").alias("bucket"))
    centres = spread.groupBy("bucket").agg(F.min("doc").alias("b"), F.count("*").alias("size")).where("size > 1")
    edges = spread.join(centres, "bucket").where("doc > b").select(F.col("doc").alias("a"), "b").distinct()
    families = connected_components(spark, edges)
    families = families.union(families.select("component", "component").distinct()).toDF("doc_id", "family")
    # Always by a shuffle, so that the plan is the same for few and for many candidates.
    texts = documents.join(families.select("doc_id").hint("merge"), "doc_id", "left_semi")
    sets = stored(_full_sets(texts, words).join(families, "doc_id"), "sets")
    sizes = sets.groupBy("family").agg(F.ceil(F.sum(F.length("shingles")) / (8 * BLOCK)).cast("int").alias("blocks"))
    # Every pair of blocks is a group; a block meets itself where the two are equal.
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    other = F.explode(F.expr("sequence(0, blocks - 1)"))
    placed = sets.join(sizes, "family").withColumn("block", block).withColumn("other", other)
    pairs = placed.select("doc_id", "shingles", "family", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        ids = frame["doc_id"].to_numpy()
        groups = similar_groups([np.frombuffer(found, np.uint64) for found in frame["shingles"]], percent)
        return pd.DataFrame({"a": ids, "b": ids[groups]}).query("a != b")

    links = stored(pairs.groupBy("family", "i", "j").applyInPandas(compare, "a long, b long"), "links")
    labels = connected_components(spark, links)
    groups = distinct.join(labels.withColumnRenamed("node", "doc"), "doc", "left").select("digest", F.coalesce("component", "doc").alias("group"))
    result = sketches.join(groups, "digest", "left").withColumn("component_id", F.coalesce("group", "doc_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return result.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))


def near_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate ``documents``: 85 % of their distinct runs of three words in common."""
    return near_texts(spark, spark.read.parquet(table_path(tables_dir, "documents")), words=3, percent=85)


def one_of_each(spark: SparkSession, documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents`` without near-duplicates: one of each group stays, unchanged.

    It is the one with the smallest doc_id. Among rows that share an id, or have none, one
    of each text stays.
    """
    groups = near_texts(spark, documents, words, percent)
    kept = documents.join(groups.where("not kept").select("doc_id").distinct().hint("merge"), "doc_id", "left_anti")
    repeated = documents.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("again"))
    if repeated.isEmpty():
        return kept.select(documents.columns)
    same = F.col("doc_id").eqNullSafe(F.col("again"))
    once, again = kept.join(repeated, same, "left_anti"), kept.join(repeated, same, "left_semi").dropDuplicates(["text"])
    return once.unionByName(again).select(documents.columns)
