"""PageRank: closed-form example, weights, resume and the round guard."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meridian.operators.pagerank import delta_pagerank, edge_partitions, edge_weights, normalize_ranks
from meridian.session import fresh_dir


def graph(spark, links):
    edges = spark.createDataFrame(links, "src long, dst long")
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return vertices, edges


def test_small_graph_ranks(spark):
    vertices, edges = graph(spark, [(1, 2), (2, 3), (4, 5), (5, 4)])
    result = delta_pagerank(spark, vertices, edges)
    got = {r.id: round(r.pagerank, 6) for r in result.ranks.collect()}
    assert got == {1: 0.15, 2: 0.2775, 3: 0.385875, 4: 0.946354, 5: 0.946354}
    # The 4-5 cycle keeps sending until 0.15 * 0.85^k drops to the tolerance.
    assert result.rounds == 17


def test_isolated_vertex_keeps_reset(spark):
    vertices = spark.createDataFrame([(1,), (2,)], "id long")
    edges = spark.createDataFrame([], "src long, dst long")
    result = delta_pagerank(spark, vertices, edges)
    assert {r.id: r.pagerank for r in result.ranks.collect()} == {1: 0.15, 2: 0.15}
    assert result.rounds == 0


def test_normalized_ranks_sum_to_vertex_count(spark):
    vertices, edges = graph(spark, [(1, 2), (2, 3), (3, 1), (3, 4)])
    ranks = normalize_ranks(delta_pagerank(spark, vertices, edges).ranks)
    assert abs(ranks.agg(F.sum("pagerank")).first()[0] - 4.0) < 1e-9


def test_a_stopped_run_continues_and_a_finished_one_starts_again(spark):
    vertices = spark.createDataFrame([(i,) for i in range(6)], "id long")
    edges = spark.createDataFrame([(i, (i + 1) % 6) for i in range(6)] + [(0, 3)], "src long, dst long")
    work = fresh_dir(spark, "resume")
    whole = delta_pagerank(spark, vertices, edges)
    with pytest.raises(RuntimeError):
        delta_pagerank(spark, vertices, edges, max_rounds=3, work_dir=work)
    (run,) = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "part-*").load(
        work
    ).select(F.regexp_extract("path", "(.*)/delta/", 1).alias("run")).where("run != ''").distinct().collect()
    before = spark.read.parquet(f"{run.run}/delta/round=00002").inputFiles()
    resumed = delta_pagerank(spark, vertices, edges, work_dir=work)
    assert spark.read.parquet(f"{run.run}/delta/round=00002").inputFiles() == before
    assert resumed.rounds == whole.rounds and ranks_of(resumed) == pytest.approx(ranks_of(whole))
    again = delta_pagerank(spark, vertices, edges, work_dir=work)
    assert not set(again.ranks.inputFiles()) & set(resumed.ranks.inputFiles())


def test_changed_links_give_new_ranks_in_the_same_folder(spark):
    vertices = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    work = fresh_dir(spark, "changed")
    for target in (2, 3):
        edges = spark.createDataFrame([(1, target)], "src long, dst long")
        ranks = ranks_of(delta_pagerank(spark, vertices, edges, work_dir=work))
        assert max(ranks, key=ranks.get) == target


def ranks_of(result):
    return {row.id: row.pagerank for row in result.ranks.collect()}


def test_round_limit_raises(spark):
    vertices, edges = graph(spark, [(1, 2), (2, 1)])
    with pytest.raises(RuntimeError, match="did not converge"):
        delta_pagerank(spark, vertices, edges, max_rounds=3)


def test_edge_weights_sum_to_one_per_source(spark):
    edges = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 3), (3, 3)], "src long, dst long")
    sums = edge_weights(edges).groupBy("src").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-12 for r in sums)


def test_hot_source_is_split_and_ranks_unchanged(spark):
    # One source links to most vertices; a small partition size makes it hot.
    links = [(0, i) for i in range(1, 60)] + [(i, 0) for i in range(1, 60, 7)] + [(5, 6), (6, 7)]
    vertices, edges = graph(spark, links)
    small = delta_pagerank(spark, vertices, edges, rows_per_partition=10)
    plain = delta_pagerank(spark, vertices, edges)
    assert small.rounds == plain.rounds
    a = {r.id: round(r.pagerank, 12) for r in small.ranks.collect()}
    b = {r.id: round(r.pagerank, 12) for r in plain.ranks.collect()}
    assert a == b


def test_concurrent_runs_do_not_share_a_folder(spark):
    from concurrent.futures import ThreadPoolExecutor

    vertices, edges = graph(spark, [(1, 2), (2, 3), (4, 5), (5, 4)])
    work = fresh_dir(spark, "pagerank-shared")
    with ThreadPoolExecutor(2) as pool:
        runs = list(pool.map(lambda _: delta_pagerank(spark, vertices, edges, work_dir=work), range(2)))
    want = {1: 0.15, 2: 0.2775, 3: 0.385875, 4: 0.946354, 5: 0.946354}
    for run in runs:
        assert {r.id: round(r.pagerank, 6) for r in run.ranks.collect()} == want
        assert run.rounds == 17


def test_more_edges_than_cores_hold_do_not_split_the_sums_at_once():
    # Every partition sends a sum to each vertex that it links to.
    assert edge_partitions(3_000_000, cores=12) == edge_partitions(33_000_000, cores=12) == 12
    assert edge_partitions(200_000_000, cores=12) == 50
