"""PageRank run to convergence by propagating rank changes.

This is the delta form of PageRank with a tolerance:

1. Each edge ``src -> dst`` weighs ``1 / outdegree(src)``; parallel edges
   count separately and self-loops stay.
2. Every vertex starts at ``rank = delta = reset``.
3. Each round, every vertex with ``delta > tol`` sends ``delta * weight``
   along each out-edge.
4. Each vertex's ``delta`` becomes ``(1 - reset) * received`` (0 if nothing
   arrived) and is added to its ``rank``.
5. The run stops in the first round in which no vertex sends.

Ranks are not rescaled unless asked (``normalize``).

A vertex's rank is the sum of its deltas over all rounds, so a round only
touches the vertices that received something: the senders (the vertices of
the last round whose delta exceeds the tolerance) are joined to the edges and
the messages summed per destination. Each round's deltas are written as a
Parquet table under the run folder, which cuts the lineage and makes the run
resumable: started again with the same ``work_dir``, it continues after the
last completed round. The weighted edges are written once, then read back
hash-partitioned on ``(src, salt)`` and cached, so only the shrinking sender
set moves each round. ``salt`` is 0 except for sources holding more than half
a partition's share of the edges: their edges are spread over several
buckets by destination and their message is replicated once per bucket, so a
source with a third of all edges still splits evenly across tasks.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from meridian.claims import Claim
from meridian.session import fresh_dir, path_exists, stored, write_bytes

_DONE = "_SUCCESS"
_FINISHED = "finished"
# Version of the stored rounds (layout and rule); part of resumable folder
# names, so state written under another version is never picked up.
STATE_VERSION = 2
#: Fewer, larger partitions send less in each round: a vertex gets one sum from each of them.
ROWS_PER_PARTITION = 4_000_000


@dataclass
class PageRankResult:
    """Final ranks ``(id, pagerank)`` and the number of rounds that sent messages."""

    ranks: DataFrame
    rounds: int


def edge_weights(edges: DataFrame) -> DataFrame:
    """Each edge with ``weight = 1 / outdegree(src)``, parallel edges counted apart.

    The out-degree is aggregated (with map-side combining) and joined back,
    rather than counted in a window, so a source with a huge out-degree is not
    sorted inside a single task.
    """
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    return edges.join(out, "src").withColumn("weight", 1.0 / F.col("_out")).drop("_out")


def edge_partitions(n_edges: int, cores: int, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Enough partitions for every core, and about ``rows_per_partition`` edges in each at most."""
    return max(cores, -(-n_edges // rows_per_partition))


def _round_path(work_dir: str, k: int) -> str:
    return f"{work_dir}/delta/round={k:05d}"


def _last_round(spark: SparkSession, work_dir: str) -> int:
    """Highest round whose deltas were completely written, or -1."""
    k = -1
    while path_exists(spark, f"{_round_path(work_dir, k + 1)}/{_DONE}"):
        k += 1
    return k


def delta_pagerank(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame,
    reset: float = 0.15,
    tol: float = 0.01,
    max_rounds: int = 1000,
    normalize: bool = False,
    work_dir: str | None = None,
    rows_per_partition: int = ROWS_PER_PARTITION,
) -> PageRankResult:
    """Run PageRank to convergence.

    ``vertices`` has an ``id`` column with unique ids; ``edges`` has ``src``
    and ``dst`` columns whose ends are all vertices. Raises ``RuntimeError``
    when more than ``max_rounds`` rounds would send messages.

    With ``work_dir``, a run that was stopped part-way on the same vertices and
    edges continues from its last round. Other input, or a run that finished
    before, starts from the beginning, and so does a run on a graph that another
    application is working on.
    """
    vertices = stored(vertices.select("id"), "vertices")  # read for the digest and for the first round
    base = f"{work_dir}/{_content(vertices, edges)}" if work_dir else fresh_dir(spark, "pagerank")
    work_dir, claim = _claimed_run(spark, base)
    try:
        result = _run_rounds(
            spark, vertices, edges, reset, tol, max_rounds, normalize, work_dir, rows_per_partition, claim
        )
        write_bytes(spark, f"{work_dir}/{_FINISHED}", b"")
        return result
    finally:
        claim.release()


def _content(vertices: DataFrame, edges: DataFrame) -> str:
    """A digest of all vertices and edges, whatever their order."""
    parts = []
    for rows in (vertices.select("id"), edges.select("src", "dst")):
        hashed = F.xxhash64(*rows.columns).cast("decimal(38,0)")
        parts += rows.agg(F.count(F.lit(1)), F.sum(hashed), F.sum(hashed % 1_000_003 * hashed)).first()
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def _claimed_run(spark: SparkSession, folder: str) -> tuple[str, Claim]:
    """The first run below ``folder`` that has neither finished nor is at work elsewhere."""
    number = 0
    while True:
        run = f"{folder}/{number}"
        if not path_exists(spark, f"{run}/{_FINISHED}") and (claim := Claim.take(spark, run)):
            return run, claim
        number += 1


def _run_rounds(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame,
    reset: float,
    tol: float,
    max_rounds: int,
    normalize: bool,
    work_dir: str,
    rows_per_partition: int,
    claim: Claim,
) -> PageRankResult:
    edges_path = f"{work_dir}/edges"
    if not path_exists(spark, f"{edges_path}/{_DONE}"):
        pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_n"))
        out = pairs.groupBy("src").agg(
            F.sum("_n").alias("_out"), F.count(F.lit(1)).alias("fanout")
        )
        weighted = pairs.join(out, "src").select(
            "src", "dst", (F.col("_n") / F.col("_out")).alias("weight"), "fanout"
        )
        weighted.write.mode("overwrite").parquet(edges_path)
    id_type = vertices.schema["id"].dataType
    delta_schema = StructType([StructField("id", id_type), StructField("delta", DoubleType())])
    edge_schema = StructType(
        [
            StructField("src", id_type),
            StructField("dst", id_type),
            StructField("weight", DoubleType()),
            StructField("fanout", LongType()),
        ]
    )
    # Known schemas spare every read a footer scan.
    wedges = spark.read.schema(edge_schema).parquet(edges_path)
    n_edges = wedges.count()
    parts = edge_partitions(n_edges, spark.sparkContext.defaultParallelism, rows_per_partition)
    # A source with more than half a partition's share of edges is spread over
    # several buckets, so no source fills one task by itself. Hot sources
    # number at most twice the partition count, which bounds the broadcast.
    share = max(1, -(-n_edges // (2 * parts)))
    buckets = F.greatest(F.lit(1), F.ceil(F.col("fanout") / F.lit(share))).cast("int")
    hot = (
        wedges.where(F.col("fanout") > share)
        .select("src", buckets.alias("buckets"))
        .distinct()
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    any_hot = hot.limit(1).count() > 0
    wedges = (
        wedges.withColumn("salt", F.pmod(F.xxhash64("dst"), buckets.cast("long")).cast("int"))
        .drop("fanout")
        .repartition(parts, "src", "salt")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    keep = 1.0 - reset
    k = _last_round(spark, work_dir)
    if k < 0:
        vertices.select("id", F.lit(reset).alias("delta")).write.mode("overwrite").parquet(
            _round_path(work_dir, 0)
        )
        k = 0
    # Row and sender counts of each round come from metrics observed while the
    # round is written, so checking for convergence costs no extra job.
    if k == 0:
        rows, senders_left = 1, int(reset > tol)
    else:
        last = spark.read.schema(delta_schema).parquet(_round_path(work_dir, k))
        stats = last.agg(F.count(F.lit(1)), F.count(F.when(F.col("delta") > tol, 1))).first()
        rows, senders_left = stats[0], stats[1]
    try:
        while True:
            if k > 0 and rows == 0:
                rounds = k - 1  # round k sent nothing
                break
            if senders_left == 0:
                rounds = k  # round k sent, but nobody is left to send
                break
            senders = (
                spark.read.schema(delta_schema).parquet(_round_path(work_dir, k))
                .where(F.col("delta") > tol)
                .select(F.col("id").alias("src"), "delta")
            )
            if any_hot:
                # Replicate a hot sender once per bucket of its edges.
                salts = F.sequence(F.lit(0), F.coalesce("buckets", F.lit(1)) - 1)
                senders = senders.join(F.broadcast(hot), "src", "left").select(
                    "src", "delta", F.explode(salts).alias("salt")
                )
            else:
                senders = senders.withColumn("salt", F.lit(0))
            received = (
                senders.join(wedges, ["src", "salt"])
                .groupBy("dst")
                .agg((F.sum(F.col("delta") * F.col("weight")) * keep).alias("delta"))
                .select(F.col("dst").alias("id"), "delta")
            )
            seen = Observation(f"round{k + 1}")
            received = received.observe(
                seen,
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(F.col("delta") > tol, 1)).alias("senders"),
            )
            claim.check()
            received.write.mode("overwrite").parquet(_round_path(work_dir, k + 1))
            rows, senders_left = seen.get["rows"], seen.get["senders"]
            k += 1
            if rows > 0 and k > max_rounds:
                raise RuntimeError(f"PageRank did not converge within {max_rounds} rounds")
    finally:
        wedges.unpersist()
        hot.unpersist()
    paths = [_round_path(work_dir, i) for i in range(k + 1)]
    deltas = spark.read.schema(delta_schema).parquet(*paths)
    ranks = deltas.groupBy("id").agg(F.sum("delta").alias("pagerank"))
    if normalize:
        ranks = normalize_ranks(ranks)
    return PageRankResult(ranks=ranks, rounds=rounds)


def normalize_ranks(ranks: DataFrame) -> DataFrame:
    """Rescale ``pagerank`` so that the ranks sum to the number of vertices."""
    scale = ranks.agg(F.count(F.lit(1)) / F.sum("pagerank")).scalar()
    return ranks.select("id", (F.col("pagerank") * scale).alias("pagerank"))
