"""Topics of texts: word distributions whose mixtures explain every text.

Probabilistic latent semantic analysis (Hofmann, 1999) by expectation-maximisation. Only the
topics are kept between rounds, as a table with a row for each word; the best mix for a text
is found again in each round, next to its words.

Texts are dealt into blocks that stay where they are. A round sends each block the topics of
the different words in it, and gets one sum back for each of them. So what moves grows with
the vocabulary of the blocks, not with the length of the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meridian.operators.words import words
from meridian.session import stored

# Part of every word that is dealt evenly to all topics, so that none runs empty.
EVEN_PART = 1e-6
MIX_STEPS = 10
# Different words of texts, summed over the texts of a block.
BLOCK_ROWS = 500_000
CACHED_ROWS = 20_000


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, values.ravel())


def _mixes(seen: pa.Table, known: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts of a block with the best mix for each, and how much of each of their words every topic explains.

    ``seen`` has the counts of the texts' words, ``known`` the chances of all these words. The
    words are returned as places in ``known``.
    """
    rows = seen.column("row").to_numpy()
    order = np.argsort(rows, kind="stable")
    rows, n = rows[order], seen.column("n").to_numpy()[order].astype(float)
    place = pc.index_in(seen.column("word"), value_set=known.column("word").combine_chunks()).to_numpy()[order]
    table = known.column("chances").combine_chunks().flatten().to_numpy().reshape(known.num_rows, -1)
    starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
    ends = np.r_[starts[1:], len(rows)]
    mix, parts = np.full((len(starts), table.shape[1]), 1 / table.shape[1]), np.empty((len(rows), table.shape[1]))
    # Some texts at a time, so that their numbers stay in the processor's cache.
    cuts = np.unique(np.r_[np.searchsorted(starts, np.arange(0, len(rows), CACHED_ROWS)), len(starts)])
    for first, last in zip(cuts[:-1], cuts[1:]):
        own = slice(starts[first], ends[last - 1])
        begins, counts, chances = starts[first:last] - own.start, n[own], table[place[own]]
        text = np.repeat(np.arange(last - first), ends[first:last] - starts[first:last])
        total, shares = np.add.reduceat(counts, begins)[:, None], mix[first:last]
        for _ in range(MIX_STEPS):
            explained = shares[text] * chances
            explained *= (counts / explained.sum(axis=1))[:, None]
            shares = np.add.reduceat(explained, begins) / total
        mix[first:last], parts[own] = shares, explained
    return rows[starts], mix, place, parts


def _text_shares(seen: pa.Table, known: pa.Table) -> pa.Table:
    rows, mix, _, _ = _mixes(seen, known)
    return pa.table({"row": rows, "shares": _lists(mix)})


def _word_parts(seen: pa.Table, known: pa.Table) -> pa.Table:
    _, _, place, parts = _mixes(seen, known)
    sums = np.stack([np.bincount(place, part, known.num_rows) for part in parts.T], axis=1)
    return pa.table({"word": known.column("word"), "parts": _lists(sums)})


def _probabilities(weights: DataFrame, topics: int) -> DataFrame:
    """``(word, chances)`` from ``(word, n, w0, w1, ...)``: each topic's weights, made to sum to one."""
    even = EVEN_PART / topics * F.col("n")
    weights = stored(weights.select("word", *[(F.col(f"w{i}") + even).alias(f"w{i}") for i in range(topics)]), "topics")
    totals = weights.agg(*[F.sum(f"w{i}") for i in range(topics)]).first()
    return weights.select("word", F.array(*[F.col(f"w{i}") / (totals[i] or 1.0) for i in range(topics)]).alias("chances"))


def text_topics(texts: DataFrame, topics: int = 10, rounds: int = 15) -> tuple[DataFrame, DataFrame]:
    """Topics ``(topic, word, probability)``, and the shares of the topics in every text.

    ``texts`` has a unique ``row`` and ``text``; words are parted by single spaces. The second
    table has ``row`` and an array ``shares`` that sums to one; a text without words has even
    shares. The topics start as the word counts of texts dealt by their hash, with a little
    noise, which tells them apart even if all texts fall to one of them.
    """
    dealt = texts.select("row", "text", F.pmod(F.xxhash64("text"), F.lit(topics)).alias("start"))
    counts = words(dealt, keep=["row", "start"]).where("word != ''").groupBy("row", "start", "word").agg(F.count("*").alias("n"))
    counts = stored(counts, "text-words")

    def started(i: int) -> Column:
        noise = F.pmod(F.xxhash64("word", F.lit(i)), F.lit(100)) / 1000
        return F.sum(F.when(F.col("start") == i, F.col("n")).otherwise(0) + noise * F.col("n")).alias(f"w{i}")

    chances = _probabilities(counts.groupBy("word").agg(F.sum("n").alias("n"), *[started(i) for i in range(topics)]), topics)

    tasks = counts.sparkSession.sparkContext.defaultParallelism
    blocks = max(tasks, -(-counts.count() // BLOCK_ROWS))
    dealt = counts.select(F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"), "row", "word", "n")
    vocabulary = stored(dealt.select("block", "word").distinct(), "block-words")
    dealt = dealt.repartition(blocks, "block").sortWithinPartitions("block").persist(StorageLevel.MEMORY_AND_DISK)

    def by_block(function, schema: str) -> DataFrame:
        """``function`` of each block's word counts and the chances of its words."""
        known = vocabulary.join(chances, "word")
        return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(function, schema)

    try:
        for _ in range(rounds):
            sums = [F.sum(F.get("parts", F.lit(i))).alias(f"w{i}") for i in range(topics)]
            explained = by_block(_word_parts, "word string, parts array<double>").groupBy("word").agg(*sums)
            chances = _probabilities(explained.withColumn("n", sum(F.col(f"w{i}") for i in range(topics))), topics)
        mixed = stored(by_block(_text_shares, "row long, shares array<double>"), "text-shares")
    finally:
        dealt.unpersist()

    even = F.array_repeat(F.lit(1 / topics), topics)
    shares = texts.select("row").join(mixed, "row", "left").select("row", F.coalesce("shares", even).alias("shares"))
    found = chances.select(F.posexplode("chances").alias("topic", "probability"), "word").where("probability > 0")
    return found.select("topic", "word", "probability"), shares
