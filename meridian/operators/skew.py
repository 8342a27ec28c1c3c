"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, values: DataFrame, key: str, by: str, total: int) -> DataFrame:
    """``rows`` with the columns of the one row in ``values`` that has the same ``key``.

    ``total`` is the number of ``rows``. A key with more than half a task's share of them is
    hot: its rows are dealt into buckets by the column ``by``, and its row of ``values`` is
    copied for each bucket. At most two hot keys for each task are possible, which bounds
    the broadcast table that lists them.
    """
    share = max(1, total // (2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    counts = rows.groupBy(key).agg(F.count("*").alias("_rows")).where(F.col("_rows") > share)
    hot = F.broadcast(counts.select(key, F.ceil(F.col("_rows") / share).alias("_buckets")))
    buckets = F.coalesce("_buckets", F.lit(1))
    dealt = rows.join(hot, key, "left").withColumn("_bucket", F.pmod(F.xxhash64(by), buckets)).drop("_buckets")
    copies = values.join(hot, key, "left").withColumn("_bucket", F.explode(F.sequence(F.lit(0), buckets - 1))).drop("_buckets")
    return dealt.join(copies, [key, "_bucket"]).drop("_bucket")
