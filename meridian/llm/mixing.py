"""Mixing sources to target weights, with whole documents.

Every source gets a target in words, and every document of it an expected number of
copies, which grows with the logarithm of its length up to a limit. The whole part of that
number is allocated for certain. The rest is the document's chance of one more copy, and
is settled by Pareto order sampling: documents are ranked by random odds divided by
inclusion odds, and the first ones are taken until they fill the source's target.

Documents of a source are never gathered: they are sorted by range, and running totals
over all partitions tell which of them fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.session import fresh_dir, table_path

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2
#: A source's mix is done when it lacks less than this part of its target, or nothing more fits.
CLOSE = 0.0005


class _Tables:
    """Tables in a folder of the run, to cut lineage and to read results more than once."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder, self.number = spark, fresh_dir(spark, "mixing"), 0

    def keep(self, frame: DataFrame) -> DataFrame:
        self.number += 1
        frame.write.parquet(f"{self.folder}/{self.number}")
        return self.spark.read.schema(frame.schema).parquet(f"{self.folder}/{self.number}")


def running_total(tables: _Tables, rows: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column) -> DataFrame:
    """Adds ``total``: the sum of ``value`` over the row and those before it with equal keys.

    Keys must not be null. Rows are sorted by range, so equal keys spread over many tasks;
    only one number for each partition and key is summed up across partitions.
    """
    part = F.spark_partition_id().alias("part")
    rows = tables.keep(rows.repartitionByRange(*keys, *order).select("*", part, value.alias("value")))
    sums = rows.groupBy("part", *keys).agg(F.sum("value").alias("sum"))
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sums.select("part", *keys, F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("first"))
    inside = F.sum("value").over(Window.partitionBy("part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    summed = rows.withColumn("inside", inside).join(firsts, ["part", *keys])
    return summed.withColumn("total", F.col("first") + F.col("inside")).drop("part", "value", "first", "inside")


def source_targets(tables: _Tables, sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Adds ``target`` to rows of source number ``place`` and ``source_size``.

    Sources share ``share`` times all sizes by weight. What would exceed ``most`` times a
    source's size is shared again among the others, until none exceeds it.
    """
    weight = F.get(F.lit(list(weights)), ((F.col("place") - 1) % len(weights)).cast("int"))
    limit, level, before = most * F.col("source_size"), 0.0, None
    while level != before:
        full, before = limit <= level * weight, level
        sums = sizes.agg(F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, weight))).first()
        level = (share * (sums[0] or 0) - (sums[1] or 0)) / sums[2] if sums[2] else level
    return sizes.withColumn("target", F.least(limit, level * weight))


def mix(
    spark: SparkSession,
    documents: DataFrame,
    share: float = SHARE,
    weights: Sequence[int] = WEIGHTS,
    most: int = MOST_COPIES,
) -> DataFrame:
    """How often each document goes into a mix of all sources.

    ``documents`` has ``doc_id``, ``source`` and ``text``; other columns are not read. Sources
    are ordered by code point, null last, and weighted in that order. Sizes are words, so
    empty and null texts have size 0 and add nothing. Repeated rows are documents of their
    own, and equal ones may get different numbers of copies. The same table always gives the
    same mix.

    Returns doc_id, size, source_size, target (of the source, in words), taken (size times copies).
    A source can only miss its target by less than its smallest document that is not yet
    taken to the limit, or by less than one in two thousand words.
    """
    tables = _Tables(spark)
    size = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    # From 0 to 1, both excluded.
    chance = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**52)) + 0.5) / 2**52
    rows = tables.keep(
        documents.select(
            "doc_id",
            F.struct(F.col("source").isNull().alias("unknown"), F.coalesce("source", F.lit("")).alias("name")).alias("source"),
            F.coalesce(size, F.lit(0)).cast("long").alias("size"),
            chance.alias("chance"),
        )
    )
    # Lengths fall into few classes, whose number is their weight.
    length = F.ceil(F.log2(F.col("size") + 1)).cast("int")
    rows = rows.withColumn("length", length)
    classes = tables.keep(rows.groupBy("source", "length").agg(F.sum("size").alias("words")))
    sources = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    numbered = running_total(tables, sources, [], [F.col("source")], F.lit(1)).withColumnRenamed("total", "place")
    targets = tables.keep(source_targets(tables, tables.keep(numbered), weights, share, most).drop("place"))
    # Copies are the class number times a level, up to the limit. If the longest classes are
    # at the limit, the others decide the level; the true one is the highest of these.
    longer = Window.partitionBy("source").orderBy(F.desc("length"))
    every = Window.partitionBy("source")
    full = F.coalesce(F.sum("words").over(longer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * F.col("length")).over(longer.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(rest > 0, (F.col("target") - most * full) / rest)
    copies = classes.join(targets, "source").withColumn("level", level)
    copies = copies.withColumn("copies", F.least(F.lit(float(most)), F.coalesce(F.max("level").over(every), F.lit(0.0)) * F.col("length")))
    gap = F.col("target") - F.sum(F.floor("copies") * F.col("words")).over(every)
    copies = copies.select(
        "source", "length", "source_size", "target", gap.alias("gap"), F.floor("copies").alias("copies"), (F.col("copies") % 1).alias("part")
    )
    odds = F.col("chance") / (1 - F.col("chance")) * (1 - F.col("part")) / F.nullif("part", F.lit(0.0))
    last = F.lit(float("inf"))
    waiting = rows.join(tables.keep(copies), ["source", "length"]).withColumn("rank", F.coalesce(odds, last)).drop("length", "part")
    done = []
    while True:
        # A gap only shrinks, so what doesn't fit now never will.
        fits = (F.col("gap") > CLOSE * F.col("target")) & F.col("size").between(1, F.col("gap")) & (F.col("copies") < most)
        done.append(waiting.where(~fits))
        order = [F.col(name) for name in ("rank", "chance", "doc_id", "size")]
        ranked = running_total(tables, waiting.where(fits), ["source"], order, F.col("size"))
        chosen = F.col("total") <= F.col("gap")
        once_more = {"copies": F.col("copies") + chosen.cast("long"), "rank": F.when(chosen, last).otherwise(F.col("rank"))}
        ranked = tables.keep(ranked.withColumns({"words": F.when(chosen, F.col("size")).otherwise(0), **once_more}).drop("total"))
        if ranked.isEmpty():
            break
        used = tables.keep(ranked.groupBy("source").agg(F.sum("words").alias("used")))
        waiting = ranked.join(used, "source").withColumn("gap", F.col("gap") - F.col("used")).drop("words", "used")
    mixed = done[0]
    for rows in done[1:]:
        mixed = mixed.unionByName(rows)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of all ``documents``, half as large again as the table: doc_id, size, source_size, target, taken."""
    return mix(spark, spark.read.parquet(table_path(tables_dir, "documents")))
