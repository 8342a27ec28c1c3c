"""Sessions of activity: rows of one author without a long silence between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPANS = "author LONG, session_start TIMESTAMP, session_end TIMESTAMP, messages LONG"


def activity_spans(rows: DataFrame, silence: int) -> DataFrame:
    """Rows of ``author`` and ``received_at`` summed up in spans of at most ``silence`` seconds.

    Rows in one stretch of that length can't be parted by a longer silence. So an author
    with very many rows is combined before the shuffle to one span for each stretch.
    """
    stretch = F.floor(F.unix_micros("received_at") / (silence * 1_000_000)).alias("stretch")
    at = F.col("received_at")
    spans = rows.groupBy("author", stretch).agg(
        F.min(at).alias("session_start"), F.max(at).alias("session_end"), F.count("*").alias("messages")
    )
    return spans.drop("stretch")


def merge_spans(spans: DataFrame, silence: int) -> DataFrame:
    """Sessions from spans in any order: those at most ``silence`` seconds apart become one."""
    in_order = Window.partitionBy("author").orderBy("session_start", "session_end")
    heard = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.unix_micros("session_start") - F.unix_micros(heard) > silence * 1_000_000, F.lit(True))
    numbered = spans.withColumn("starts", starts.cast("int"))
    numbered = numbered.withColumn("number", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = numbered.groupBy("author", "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("messages").alias("messages")
    )
    return sessions.drop("number")
