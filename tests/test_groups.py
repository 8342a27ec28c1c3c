"""The capped group graph."""

from __future__ import annotations

from collections import Counter

import pytest

from meridian.plans.groups import group_graph_capped_edge_weights


def test_weights_of_the_capped_graph_sum_to_one_per_group(spark, tables_dir):
    rows = group_graph_capped_edge_weights(spark, tables_dir).collect()
    links = Counter(row.group1 for row in rows)
    assert rows and all(row.weight == pytest.approx(1 / links[row.group1]) for row in rows)


def test_clusters_match_a_search_from_every_group(spark, tmp_path):
    from meridian.plans.groups import group_weakly_connected_components

    links = [(1, 2), (2, 3), (3, 3), (5, 4), (5, 4), (6, None), (6, 99), (7, 8), (9, 8), (9, 10), (10, 11)]
    ids = [*range(1, 13), 12]
    rows = [(i, "g", "c", "x", i, None) for i in ids]
    schema = "group_id long, group_name string, category string, city string, members long, created_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/interest_groups.parquet")
    edges = spark.createDataFrame([(*link, 1) for link in links], "group1 long, group2 long, shared_members long")
    edges.write.parquet(f"{tmp_path}/group_edges.parquet")

    def cluster(start):
        seen, todo = {start}, [start]
        while todo:
            at = todo.pop()
            new = {b for pair in links for a, b in (pair, pair[::-1]) if a == at and b in ids} - seen
            seen |= new
            todo += new
        return seen

    expected = {(i, min(cluster(i)), len(cluster(i))) for i in ids}
    found = group_weakly_connected_components(spark, str(tmp_path)).collect()
    assert len(found) == 12 and {tuple(row) for row in found} == expected
