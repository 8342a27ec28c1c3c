"""Table operators: ranked top-k, summary statistics, long-form crosstab."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total ``order``, numbered ``1..k`` in ``rank_col``.

    The limit runs first as a per-partition top-k plus merge, so the
    numbering window only ever sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered in ``rank_col``.

    A ``row_number() <= k`` filter lets Spark cut each group to ``k`` rows
    before the shuffle, so a hot group does not land whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def summary(df: DataFrame, col: str) -> DataFrame:
    """One row: non-null count ``n``, ``mean``, sample ``stddev``, ``min``, ``max``.

    Typed counterpart of ``describe``: the standard deviation is NULL for
    fewer than two values.
    """
    c = F.col(col)
    return df.agg(
        F.count(c).alias("n"),
        F.avg(c).alias("mean"),
        F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"),
        F.max(c).alias("max"),
    )


def crosstab_long(df: DataFrame, row: str, col: str, null_label: str = "null") -> DataFrame:
    """Counts of every (row value, column value) combination, zeros included.

    The long form of ``crosstab``: NULL values are labelled ``null_label``. The result has a
    row for every pair of distinct values, so its size is their product by definition.
    """
    counts = (
        df.select(
            F.coalesce(F.col(row), F.lit(null_label)).alias("_row"), F.coalesce(F.col(col), F.lit(null_label)).alias("_col")
        )
        .groupBy("_row", "_col")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cells = counts.select("_row").distinct().crossJoin(counts.select("_col").distinct())
    filled = cells.join(counts, ["_row", "_col"], "left").na.fill(0, ["n"])
    return filled.select(F.col("_row").alias(row), F.col("_col").alias(col), "n")


def approx_quantiles(
    df: DataFrame, col: str, probs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """``(p, value)`` per probability, from Spark's Greenwald-Khanna sketch.

    The rank error is at most ``1 / accuracy`` of the row count.
    """
    q = df.agg(F.percentile_approx(col, list(probs), accuracy).alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probs]).alias("p"), F.col("_q").alias("value"))
    return q.select(F.inline(pairs))
