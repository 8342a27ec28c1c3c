"""Friend-graph operators: golden cases, brute-force checks and properties."""

from __future__ import annotations
from hypothesis import strategies as st
from pyspark.sql import functions as F
from meridian.sources.edges import parse_edge_lines

# A 15-edge sample friend list, grouped by source.
SAMPLE = {"A": "BCDEF", "B": "CDA", "C": "ABE", "D": "AEF", "F": "D"}


def edges_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "src string, dst string")


def sample_edges(spark):
    return edges_df(spark, [(s, d) for s, ds in SAMPLE.items() for d in ds])


def as_dict(df, value="mutual"):
    return {(r["a"], r["b"]): list(r[value]) for r in df.collect()}


def test_parse_keeps_odd_tokens(spark):
    # Made-up raw lines covering the odd shapes of an edge export.
    raw = ["1 2", "1 2", "07 7", "3  4", "5\t6", "", "9", "8 9 10", "4 4", "# export x"]
    lines = spark.createDataFrame(list(enumerate(raw)), "line_id long, line string")
    edges, rejects = parse_edge_lines(lines)
    got = sorted((r.line_id, r.src, r.dst) for r in edges.collect())
    assert got == [
        (0, "1", "2"), (1, "1", "2"), (2, "07", "7"), (3, "3", ""), (7, "8", "9"),
        (8, "4", "4"), (9, "#", "export"),
    ]
    assert sorted(r.line_id for r in rejects.collect()) == [4, 5, 6]


def brute_mutual(pairs):
    nb = {}
    for s, d in pairs:
        if s != d:
            nb.setdefault(s, set()).add(d)
            nb.setdefault(d, set()).add(s)
    out = {}
    for a, b in {(min(s, d), max(s, d)) for s, d in pairs if s != d}:
        common = nb[a] & nb[b]
        if common:
            out[(a, b)] = sorted(common)
    return out


ids = st.sampled_from([str(i) for i in range(12)] + ["07", "7", "10", "9"])


def brute_degrees(pairs):
    d = {(s, t) for s, t in pairs if s != t}
    ids = {x for e in d for x in e}
    nb = {i: set() for i in ids}
    for s, t in d:
        nb[s].add(t)
        nb[t].add(s)
    return {
        i: (sum(1 for s, _ in d if s == i), sum(1 for _, t in d if t == i), len(nb[i])) for i in ids
    }


def test_approximate_user_count_is_within_two_percent(spark):
    from meridian.plans import friends
    from tests.conftest import data_dir

    lines = spark.read.parquet(f"{data_dir('sf0.01')}/friend_lines.parquet")
    ends = lines.selectExpr("split(line, ' ', -1) AS t").where("size(t) >= 2").selectExpr("explode(slice(t, 1, 2)) AS id")
    exact = ends.distinct().count()
    assert abs(friends.approx_friend_user_count(spark, data_dir("sf0.01")).first()[0] - exact) <= 0.02 * exact
