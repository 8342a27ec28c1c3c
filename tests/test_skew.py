"""Hot keys are spread over tasks, and results don't change."""

from __future__ import annotations

from pyspark.sql import functions as F

from meridian.operators.components import connected_components
from meridian.operators.skew import spread_join


def test_a_hot_key_is_spread(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key"), F.col("id").alias("other"))
    values = rows.select("key").distinct().withColumn("value", F.col("key") * 2)
    # Without broadcasts and adaptive changes, the join shows how rows are dealt.
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in plain.items():
        spark.conf.set(name, value)
    try:
        joined = spread_join(rows, values, "key", "other", 20_000)
        assert joined.count() == 20_000 and joined.where("value != 2 * key").count() == 0
        sizes = joined.select(F.spark_partition_id().alias("task"), "value").groupBy("task").count().collect()
    finally:
        for name in plain:
            spark.conf.unset(name)
    assert max(row["count"] for row in sizes) < 2 * 20_000 / 8


def test_components_of_a_star_and_chains(spark):
    star = [(10**6, n) for n in range(500, 3000)]
    chain = [(n, n + 1) for n in range(0, 40)] + [(41 + n % 2, 43) for n in range(4)] + [(50, 50), (None, 1)]
    found = connected_components(spark, spark.createDataFrame(star + chain, "a long, b long")).collect()
    expected = {n: 500 for n in range(501, 3000)} | {10**6: 500} | {n: 0 for n in range(1, 41)} | {42: 41, 43: 41}
    result = {row.node: row.component for row in found if row.node != row.component}
    assert result == expected
