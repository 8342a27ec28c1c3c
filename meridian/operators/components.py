"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators.skew import spread_join
from meridian.session import fresh_dir, stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node``, ``component``.

    ``links`` has two id columns, ``a`` and ``b``; direction, repeats and links of a
    node to itself don't matter. Nodes without links, and nulls, are not returned.

    Stars are rebuilt around ever smaller centres until nothing changes, which takes
    about as many rounds as the logarithm of the longest chain. The links of a node with
    very many of them are spread over tasks, and counted and reduced to the smallest
    neighbour before they are shuffled. Every round is a table in the checkpoint folder.
    """
    work, number, before = fresh_dir(spark, "components"), 0, None
    pairs = links.dropna(subset=["a", "b"]).select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("centre"))
    stars = pairs.where("node > centre").distinct()
    while True:
        stars.write.parquet(f"{work}/{number}")
        stars = spark.read.parquet(f"{work}/{number}")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "centre").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.withColumnRenamed("centre", "component")
        before, number = state, number + 1
        # Link every larger neighbour of a node to the node's smallest neighbour.
        both = stars.union(stars.select("centre", "node")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("centre"))
        larger = spread_join(both.where("other > node"), smallest, "node", "other", state[0])
        stars = stored(larger.select(F.col("other").alias("node"), "centre").distinct(), "components")
        # Link every smaller neighbour, and the node itself, to the smallest one.
        smallest = stars.groupBy("node").agg(F.min("centre").alias("least"))
        moved = spread_join(stars, smallest, "node", "centre", state[0]).where("centre > least")
        stars = moved.select(F.col("centre").alias("node"), "least").union(smallest).toDF("node", "centre").distinct()
