"""Interest-group graph jobs over ``interest_groups`` and ``group_edges``.

Vertices are the distinct non-null ``group_id`` values; an id repeated with
other values is still one vertex. Edges are whole-row distinct links whose
two ends are vertices. Links that differ only in ``shared_members`` stay as
parallel edges and self-loops stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meridian.operators.components import connected_components
from meridian.operators.pagerank import (
    STATE_VERSION,
    PageRankResult,
    delta_pagerank,
    edge_weights,
    normalize_ranks,
)
from meridian.session import fresh_dir, resumable_dir, stored, table_path
from meridian.sources.sinks import read_table, write_table

LINK_COLUMNS = ("group1", "group2", "shared_members")


def interest_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "interest_groups"))


def group_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "group_edges"))


def vertices_of(groups: DataFrame) -> DataFrame:
    """``id``: the distinct non-null group ids."""
    return groups.where(F.col("group_id").isNotNull()).select(F.col("group_id").alias("id")).distinct()


def resolve_links(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """Whole-row distinct links whose ``group1`` and ``group2`` are both vertices.

    Two semi-joins; a heavily linked target only skews the streamed side,
    which adaptive execution splits.
    """
    src = vertices.select(F.col("id").alias("group1"))
    dst = vertices.select(F.col("id").alias("group2"))
    return (
        links.select(*LINK_COLUMNS)
        .distinct()
        .join(src, "group1", "left_semi")
        .join(dst, "group2", "left_semi")
        .select(*LINK_COLUMNS)
    )


def group_weakly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, component, size)``: the cluster of each group, links followed in both directions.

    ``component`` is the smallest group id in the cluster and ``size`` its number of
    groups. A group without links to others is a cluster of its own.
    """
    vertices = vertices_of(interest_groups(spark, tables_dir))
    links = resolve_links(vertices, group_links(spark, tables_dir))
    found = connected_components(spark, links.select(F.col("group1").alias("a"), F.col("group2").alias("b")))
    placed = vertices.join(found.withColumnRenamed("node", "id"), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
    sizes = placed.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return placed.join(sizes, "component").select("id", "component", "size")


def as_edges(links: DataFrame) -> DataFrame:
    return links.select(F.col("group1").alias("src"), F.col("group2").alias("dst"))


def run_group_pagerank(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> PageRankResult:
    """Group PageRank (reset 0.15, tolerance 0.01) with its round count.

    A job stopped part-way resumes from its last round if the graph is still the same.
    """
    name = f"group_pagerank-v{STATE_VERSION}-r0.15-t0.01"
    work_dir = work_dir or resumable_dir(spark, name)
    vertices = vertices_of(interest_groups(spark, tables_dir))
    links = resolve_links(vertices, group_links(spark, tables_dir))
    return delta_pagerank(spark, vertices, as_edges(links), work_dir=work_dir)


def group_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, pagerank)`` of every group, run to convergence, not rescaled."""
    return run_group_pagerank(spark, tables_dir).ranks


def group_pagerank_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, pagerank)`` rescaled so that the ranks sum to the vertex count."""
    return normalize_ranks(run_group_pagerank(spark, tables_dir).ranks)


def pagerank_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row ``rounds``: how many rounds of the group PageRank sent messages."""
    rounds = run_group_pagerank(spark, tables_dir).rounds
    return spark.createDataFrame([(rounds,)], "rounds INT")


def pagerank_top_groups(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """``(position, id, pagerank)``: the ``k`` highest-ranked groups, ties by id."""
    order = [F.desc("pagerank"), F.asc("id")]
    top = group_pagerank(spark, tables_dir).orderBy(*order).limit(k)
    # The window runs over the k rows left by the limit only.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "id", "pagerank")


def pagerank_edge_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(group1, group2, shared_members, weight)``: resolved links with ``1 / outdegree``."""
    vertices = vertices_of(interest_groups(spark, tables_dir))
    links = resolve_links(vertices, group_links(spark, tables_dir))
    weighted = edge_weights(links.withColumn("src", F.col("group1")))
    return weighted.select(*LINK_COLUMNS, "weight")


def group_edges_unresolved(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Links that cannot enter the graph, one row per input row, with a ``reason``.

    ``null_endpoint`` for a missing ``group2``, else ``unknown_src``,
    ``unknown_dst`` or ``unknown_both``. Written to ``<out>/quarantine``.
    """
    out = out_dir or fresh_dir(spark, "group_edges_unresolved")
    vertices = vertices_of(interest_groups(spark, tables_dir))
    known_src = vertices.select(F.col("id").alias("group1"), F.lit(True).alias("_s"))
    known_dst = vertices.select(F.col("id").alias("group2"), F.lit(True).alias("_d"))
    flagged = (
        group_links(spark, tables_dir)
        .join(known_src, "group1", "left")
        .join(known_dst, "group2", "left")
    )
    s, d = F.col("_s").isNotNull(), F.col("_d").isNotNull()
    reason = (
        F.when(F.col("group2").isNull() | F.col("group1").isNull(), "null_endpoint")
        .when(~s & ~d, "unknown_both")
        .when(~s, "unknown_src")
        .when(~d, "unknown_dst")
    )
    rejects = flagged.select(*LINK_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())
    write_table(rejects, f"{out}/quarantine")
    return read_table(spark, f"{out}/quarantine")


def group_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, out_degree, in_degree)`` over resolved links, zeros included.

    One aggregation over vertices and both link ends, combined map-side, so
    the heavily linked target costs one row per map task.
    """
    vertices = vertices_of(interest_groups(spark, tables_dir))
    links = resolve_links(vertices, group_links(spark, tables_dir))
    one, zero = F.lit(1), F.lit(0)
    rows = (
        vertices.select("id", zero.alias("o"), zero.alias("i"))
        .unionByName(links.select(F.col("group1").alias("id"), one.alias("o"), zero.alias("i")))
        .unionByName(links.select(F.col("group2").alias("id"), zero.alias("o"), one.alias("i")))
    )
    return rows.groupBy("id").agg(
        F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree")
    )


def group_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(group_id, versions)``: ids that appear with two or more distinct rows."""
    return (
        interest_groups(spark, tables_dir)
        .distinct()
        .groupBy("group_id")
        .agg(F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") > 1)
    )


def capped_graph(
    spark: SparkSession, tables_dir: str, max_groups: int = 100, max_links: int = 500
) -> tuple[DataFrame, DataFrame]:
    """Vertices and links of a small capped graph, stored so that several reports can read them.

    Vertices come from the first ``max_groups`` group rows in ascending order
    of all columns (nulls first), edges from the first ``max_links`` links in
    ascending ``(group1, group2, shared_members)``; both are deduplicated and
    edges are kept only when both ends are vertices. The ordered limits are
    top-k selections, not full sorts.
    """
    groups = interest_groups(spark, tables_dir)
    first_groups = groups.orderBy(*[F.asc_nulls_first(c) for c in groups.columns]).limit(max_groups)
    vertices = stored(vertices_of(first_groups.distinct()), "capped_groups")
    links = group_links(spark, tables_dir).select(*LINK_COLUMNS)
    first_links = links.orderBy(*[F.asc_nulls_first(c) for c in LINK_COLUMNS]).limit(max_links)
    return vertices, stored(resolve_links(vertices, first_links), "capped_links")


def group_graph_capped_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, pagerank)`` over the first 100 groups and 500 links."""
    vertices, links = capped_graph(spark, tables_dir)
    return delta_pagerank(spark, vertices, as_edges(links)).ranks


def group_graph_capped_edge_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(group1, group2, shared_members, weight)`` of the links in the same graph."""
    _, links = capped_graph(spark, tables_dir)
    return edge_weights(links.withColumn("src", F.col("group1"))).select(*LINK_COLUMNS, "weight")


_GRAPH_SQL = """
WITH RECURSIVE v AS (SELECT DISTINCT group_id AS id FROM interest_groups WHERE group_id IS NOT NULL),
l AS (SELECT DISTINCT group1, group2, shared_members FROM group_edges
      WHERE group1 IN (SELECT id FROM v) AND group2 IN (SELECT id FROM v)),
w AS (SELECT group1 AS src, group2 AS dst,
             1.0::DOUBLE / count(*) OVER (PARTITION BY group1) AS weight FROM l),
r(id, step, delta) AS (
  SELECT id, 0, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT w.dst, r.step + 1, 0.85::DOUBLE * sum(r.delta * w.weight)
  FROM r JOIN w ON w.src = r.id
  WHERE r.delta > 0.01
  GROUP BY w.dst, r.step
)
"""

GROUP_PAGERANK_SQL = _GRAPH_SQL + "SELECT id, sum(delta) AS pagerank FROM r GROUP BY id"

GROUP_PAGERANK_NORMALIZED_SQL = _GRAPH_SQL + """,
p AS (SELECT id, sum(delta) AS pagerank FROM r GROUP BY id)
SELECT id, pagerank * (SELECT count(*) FROM p) / (SELECT sum(pagerank) FROM p) AS pagerank FROM p
"""

PAGERANK_ROUNDS_SQL = _GRAPH_SQL + "SELECT CAST(max(step) AS INTEGER) AS rounds FROM r"

PAGERANK_TOP_GROUPS_SQL = _GRAPH_SQL + """,
p AS (SELECT id, sum(delta) AS pagerank FROM r GROUP BY id)
SELECT CAST(row_number() OVER (ORDER BY pagerank DESC, id) AS INTEGER) AS position, id, pagerank
FROM p ORDER BY pagerank DESC, id LIMIT 20
"""

PAGERANK_EDGE_WEIGHTS_SQL = """
WITH v AS (SELECT DISTINCT group_id AS id FROM interest_groups WHERE group_id IS NOT NULL),
l AS (SELECT DISTINCT group1, group2, shared_members FROM group_edges
      WHERE group1 IN (SELECT id FROM v) AND group2 IN (SELECT id FROM v))
SELECT group1, group2, shared_members,
       1.0::DOUBLE / count(*) OVER (PARTITION BY group1) AS weight
FROM l
"""

GROUP_EDGES_UNRESOLVED_SQL = """
WITH v AS (SELECT DISTINCT group_id AS id FROM interest_groups WHERE group_id IS NOT NULL),
f AS (SELECT group1, group2, shared_members,
             group1 IN (SELECT id FROM v) AS s, group2 IN (SELECT id FROM v) AS d
      FROM group_edges)
SELECT group1, group2, shared_members,
       CASE WHEN group2 IS NULL THEN 'null_endpoint'
            WHEN NOT s AND NOT d THEN 'unknown_both'
            WHEN NOT s THEN 'unknown_src'
            ELSE 'unknown_dst' END AS reason
FROM f WHERE group2 IS NULL OR NOT s OR NOT d
"""

GROUP_DEGREES_SQL = """
WITH v AS (SELECT DISTINCT group_id AS id FROM interest_groups WHERE group_id IS NOT NULL),
l AS (SELECT DISTINCT group1, group2, shared_members FROM group_edges
      WHERE group1 IN (SELECT id FROM v) AND group2 IN (SELECT id FROM v))
SELECT v.id,
       (SELECT count(*) FROM l WHERE l.group1 = v.id) AS out_degree,
       (SELECT count(*) FROM l WHERE l.group2 = v.id) AS in_degree
FROM v
"""

GROUP_ID_CONFLICTS_SQL = """
SELECT group_id, count(*) AS versions
FROM (SELECT DISTINCT * FROM interest_groups)
GROUP BY group_id HAVING count(*) > 1
"""

GROUP_GRAPH_CAPPED_PAGERANK_SQL = """
WITH RECURSIVE g AS (
  SELECT * FROM interest_groups
  ORDER BY group_id NULLS FIRST, group_name NULLS FIRST, category NULLS FIRST,
           city NULLS FIRST, members NULLS FIRST, created_at NULLS FIRST
  LIMIT 100),
v AS (SELECT DISTINCT group_id AS id FROM g WHERE group_id IS NOT NULL),
c AS (SELECT group1, group2, shared_members FROM group_edges
      ORDER BY group1 NULLS FIRST, group2 NULLS FIRST, shared_members NULLS FIRST LIMIT 500),
l AS (SELECT DISTINCT group1, group2, shared_members FROM c
      WHERE group1 IN (SELECT id FROM v) AND group2 IN (SELECT id FROM v)),
w AS (SELECT group1 AS src, group2 AS dst,
             1.0::DOUBLE / count(*) OVER (PARTITION BY group1) AS weight FROM l),
r(id, step, delta) AS (
  SELECT id, 0, 0.15::DOUBLE FROM v
  UNION ALL
  SELECT w.dst, r.step + 1, 0.85::DOUBLE * sum(r.delta * w.weight)
  FROM r JOIN w ON w.src = r.id
  WHERE r.delta > 0.01
  GROUP BY w.dst, r.step
)
SELECT id, sum(delta) AS pagerank FROM r GROUP BY id
"""
