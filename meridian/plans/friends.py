"""Friend-graph jobs over ``friend_lines`` (``line_id``, ``line``).

Each line is ``SRC DST``; later tokens are ignored and lines with fewer than
two tokens are rejects. Ids are the raw tokens: case-sensitive, untrimmed
strings compared in string order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.operators import graph, neighbours
from meridian.operators.pagerank import STATE_VERSION, delta_pagerank
from meridian.session import fresh_dir, resumable_dir, table_path
from meridian.sources.edges import parse_edge_lines
from meridian.sources.lines import read_text_lines
from meridian.sources.sinks import read_table, write_single_text, write_table


def friend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw edge lines."""
    return spark.read.parquet(table_path(tables_dir, "friend_lines"))


def friend_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed directed edges ``(src, dst)``, one per line with two tokens."""
    edges, _ = parse_edge_lines(friend_lines(spark, tables_dir).select("line"), id_col=None)
    return edges


def friend_edges_parse(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse edge lines into ``(line_id, src, dst)`` and quarantine the rest.

    Writes the parsed edges to ``<out>/edges`` and lines with fewer than two
    tokens, with their ``line_id``, to ``<out>/quarantine``.
    """
    out = out_dir or fresh_dir(spark, "friend_edges_parse")
    edges, rejects = parse_edge_lines(friend_lines(spark, tables_dir))
    write_table(rejects, f"{out}/quarantine")
    write_table(edges, f"{out}/edges")
    return read_table(spark, f"{out}/edges")


def friend_line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(n_tokens, lines)``: how many lines split into each number of tokens."""
    toks = F.size(F.split(F.col("line"), " ", -1))
    return (
        friend_lines(spark, tables_dir)
        .select(toks.alias("n_tokens"))
        .groupBy("n_tokens")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def friend_adjacency(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(src, friends, n_friends)``: each source's sorted distinct friends.

    Self-loops are kept. The table is written to ``<out>/adjacency``.
    """
    out = out_dir or fresh_dir(spark, "friend_adjacency")
    adj = graph.adjacency(friend_edges(spark, tables_dir))
    write_table(adj.withColumn("n_friends", F.size("friends")), f"{out}/adjacency")
    return read_table(spark, f"{out}/adjacency")


def friend_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, out_degree, in_degree, degree)`` of every linked user."""
    return graph.degrees(friend_edges(spark, tables_dir))


def friend_reciprocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: distinct directed edges, those listed both ways, and their share."""
    return graph.reciprocity(friend_edges(spark, tables_dir))


def friend_triangle_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: the number of triangles in the undirected friend graph."""
    return graph.triangle_count(friend_edges(spark, tables_dir))


def mutual_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(a, b, mutual)``: true common neighbours of each linked pair, ``a < b``."""
    return graph.mutual_friends(friend_edges(spark, tables_dir))


def mutual_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(a, b, n_mutual)``: the number of common neighbours of each linked pair."""
    return graph.mutual_friend_counts(friend_edges(spark, tables_dir))


def friend_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(a, b, common, jaccard)``: neighbourhood overlap of every linked pair."""
    return graph.pair_jaccard(friend_edges(spark, tables_dir))


def mutual_friends_as_listed(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None
) -> DataFrame:
    """``(a, b, mutual)`` as the list states friendships, also written as one text file.

    The result is written to ``<out>/pairs`` (Parquet) and rendered as lines
    ``('a,b', ['m1', 'm2'])`` into a single part file under ``<out>/lines``.
    Pairs of one lister repeat the same list, which zstd stores in little space.
    """
    out = out_dir or fresh_dir(spark, "mutual_friends_as_listed")
    lists = graph.listed_mutuals(friend_edges(spark, tables_dir))
    write_table(graph.listed_pairs(lists), f"{out}/pairs", compression="zstd")
    write_single_text(lists, f"{out}/lines", render=graph.format_listed_lines)
    return read_table(spark, f"{out}/pairs")


def mutual_friends_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The as-listed mutual friends as text lines in one part file, read back.

    The lists are found in parallel. The task that writes the file gets each of
    them once and repeats it for its pairs.
    """
    out = out_dir or fresh_dir(spark, "mutual_friends_lines")
    lists = graph.listed_mutuals(friend_edges(spark, tables_dir))
    write_single_text(lists, f"{out}/lines", render=graph.format_listed_lines)
    return spark.read.text(f"{out}/lines").withColumnRenamed("value", "line")


def friend_separation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(hops, pairs)``: about how many pairs of users are within one to six friendships of each other."""
    return neighbours.separation(spark, friend_edges(spark, tables_dir))


def edges_of_text(spark: SparkSession, lines_dir: str) -> DataFrame:
    """Parsed directed edges ``(src, dst)`` from a folder of text files, one edge per line."""
    edges, _ = parse_edge_lines(read_text_lines(spark, lines_dir), line_col="value", id_col=None)
    return edges


def communities_of_text(spark: SparkSession, lines_dir: str) -> DataFrame:
    """``(id, community, size)``: the community of every linked user of an edge list in text files."""
    return neighbours.communities(spark, edges_of_text(spark, lines_dir))


def cores_of_text(spark: SparkSession, lines_dir: str) -> DataFrame:
    """``(id, core)``: how deep every linked user of an edge list in text files sits in its core."""
    return neighbours.core_numbers(spark, edges_of_text(spark, lines_dir))


def friend_edges_clean(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(src, dst, lines, reciprocal)``: a clean distinct directed edge table.

    Drops edges with an empty id and self-loops; ``lines`` counts the lines
    giving each edge. Writes the table to ``<out>/edges`` and the rejected
    lines, with a ``reason``, to ``<out>/quarantine``.
    """
    out = out_dir or fresh_dir(spark, "friend_edges_clean")
    edges, short = parse_edge_lines(friend_lines(spark, tables_dir))
    empty = (F.col("src") == "") | (F.col("dst") == "")
    loop = F.col("src") == F.col("dst")
    dropped = edges.where(empty | loop).select(
        "line_id", F.when(empty, "empty_id").otherwise("self_loop").alias("reason")
    )
    quarantine = short.select("line_id", F.lit("too_few_tokens").alias("reason")).unionByName(dropped)
    write_table(quarantine, f"{out}/quarantine")
    good = edges.where(~(empty | loop))
    clean = graph.unfold_pairs(graph.directed_pairs(good), value="lines")
    write_table(clean, f"{out}/edges")
    return read_table(spark, f"{out}/edges")


def approx_friend_user_count(spark: SparkSession, tables_dir: str, rsd: float = 0.0075) -> DataFrame:
    """One row ``users``: HyperLogLog++ estimate of the distinct ids.

    ``rsd=0.0075`` gives 2^15 registers, a standard error of about 0.6%, so a
    2% error is more than three standard errors away; the state stays a few
    tens of kilobytes however many ids there are.
    """
    ids = friend_edges(spark, tables_dir).select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.agg(F.approx_count_distinct("id", rsd).alias("users"))


def friend_pagerank(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """``(id, pagerank)`` over the directed friend graph.

    Every parsed line is an edge (repeats counted apart, self-loops kept);
    every id seen is a vertex. Same rule as the group PageRank, and like it
    resumable from the last round of an unfinished run on the same edges.
    """
    name = f"friend_pagerank-v{STATE_VERSION}-r0.15-t0.01"
    work_dir = work_dir or resumable_dir(spark, name)
    edges = friend_edges(spark, tables_dir)
    result = delta_pagerank(spark, graph.vertex_ids(edges), edges, work_dir=work_dir)
    return result.ranks


# DuckDB statements computing the same results from the raw table by brute
# force; the tests compare the jobs with them.
_EDGES_SQL = """
WITH tok AS (SELECT line_id, string_split(line, ' ') AS t FROM friend_lines),
e AS (SELECT line_id, t[1] AS src, t[2] AS dst FROM tok WHERE len(t) >= 2)
"""

FRIEND_EDGES_PARSE_SQL = _EDGES_SQL + "SELECT line_id, src, dst FROM e"

FRIEND_LINE_TOKEN_COUNTS_SQL = """
SELECT CAST(len(string_split(line, ' ')) AS INTEGER) AS n_tokens, count(*) AS lines
FROM friend_lines GROUP BY 1
"""

FRIEND_ADJACENCY_SQL = _EDGES_SQL + """
SELECT src, list_sort(list(DISTINCT dst)) AS friends,
       CAST(count(DISTINCT dst) AS INTEGER) AS n_friends
FROM e GROUP BY src
"""

_UNDIRECTED_SQL = _EDGES_SQL + """,
u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
n AS (SELECT a AS x, b AS y FROM u UNION ALL SELECT b, a FROM u)
"""

MUTUAL_FRIENDS_SQL = _UNDIRECTED_SQL + """
SELECT u.a, u.b, list_sort(list(n1.y)) AS mutual
FROM u JOIN n n1 ON n1.x = u.a JOIN n n2 ON n2.x = u.b AND n2.y = n1.y
GROUP BY u.a, u.b
"""

MUTUAL_FRIEND_COUNTS_SQL = _UNDIRECTED_SQL + """
SELECT u.a, u.b, count(*) AS n_mutual
FROM u JOIN n n1 ON n1.x = u.a JOIN n n2 ON n2.x = u.b AND n2.y = n1.y
GROUP BY u.a, u.b
"""

FRIEND_JACCARD_SQL = _UNDIRECTED_SQL + """,
deg AS (SELECT x AS v, count(*) AS d FROM n GROUP BY x),
c AS (SELECT u.a, u.b, count(n2.y) AS common
      FROM u LEFT JOIN n n1 ON n1.x = u.a LEFT JOIN n n2 ON n2.x = u.b AND n2.y = n1.y
      GROUP BY u.a, u.b)
SELECT c.a, c.b, c.common, c.common / (da.d + db.d - c.common) AS jaccard
FROM c JOIN deg da ON da.v = c.a JOIN deg db ON db.v = c.b
"""

FRIEND_TRIANGLE_COUNT_SQL = _UNDIRECTED_SQL + """
SELECT count(*) AS triangles
FROM u u1 JOIN u u2 ON u2.a = u1.b JOIN u u3 ON u3.a = u1.a AND u3.b = u2.b
"""

FRIEND_DEGREES_SQL = _UNDIRECTED_SQL + """,
d AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
ids AS (SELECT x AS id FROM n GROUP BY x),
o AS (SELECT src AS id, count(*) AS c FROM d GROUP BY src),
i AS (SELECT dst AS id, count(*) AS c FROM d GROUP BY dst),
g AS (SELECT x AS id, count(*) AS c FROM n GROUP BY x)
SELECT ids.id, coalesce(o.c, 0) AS out_degree, coalesce(i.c, 0) AS in_degree,
       coalesce(g.c, 0) AS degree
FROM ids LEFT JOIN o USING (id) LEFT JOIN i USING (id) LEFT JOIN g USING (id)
"""

FRIEND_RECIPROCITY_SQL = _EDGES_SQL + """,
d AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
r AS (SELECT count(*) AS c FROM d JOIN d d2 ON d.src = d2.dst AND d.dst = d2.src)
SELECT (SELECT count(*) FROM d) AS edges, (SELECT c FROM r) AS reciprocal,
       CASE WHEN (SELECT count(*) FROM d) > 0
            THEN (SELECT c FROM r)::DOUBLE / (SELECT count(*) FROM d) END AS share
"""

FRIEND_EDGES_CLEAN_SQL = _EDGES_SQL + """,
c AS (SELECT src, dst, count(*) AS lines FROM e
      WHERE src <> '' AND dst <> '' AND src <> dst GROUP BY src, dst)
SELECT c.src, c.dst, c.lines,
       EXISTS (SELECT 1 FROM c c2 WHERE c2.src = c.dst AND c2.dst = c.src) AS reciprocal
FROM c
"""

MUTUAL_FRIENDS_AS_LISTED_SQL = _EDGES_SQL + """,
d AS (SELECT DISTINCT src, dst FROM e),
adj AS (SELECT src, list(DISTINCT dst) AS nb FROM d GROUP BY src),
f AS (SELECT d.src, d.dst,
             EXISTS (SELECT 1 FROM d d2 WHERE d2.src = d.dst AND d2.dst = d.src) AS rec
      FROM d),
r AS (
  SELECT least(f.src, f.dst) AS a, greatest(f.src, f.dst) AS b, list_sort(au.nb) AS mutual
  FROM f JOIN adj au ON au.src = f.src WHERE NOT f.rec
  UNION ALL
  SELECT f.src, f.dst, list_sort(list_intersect(au.nb, av.nb))
  FROM f JOIN adj au ON au.src = f.src JOIN adj av ON av.src = f.dst
  WHERE f.rec AND f.src <= f.dst
)
SELECT a, b, mutual FROM r WHERE len(mutual) > 0
"""

MUTUAL_FRIENDS_LINES_SQL = (
    "WITH m AS (" + MUTUAL_FRIENDS_AS_LISTED_SQL + """)
SELECT '(''' || a || ',' || b || ''', [' ||
       array_to_string(list_transform(mutual, lambda x: '''' || x || ''''), ', ') || '])' AS line
FROM m
"""
)

FRIEND_PAGERANK_SQL = """
WITH RECURSIVE tok AS (SELECT string_split(line, ' ') AS t FROM friend_lines),
e AS (SELECT t[1] AS src, t[2] AS dst FROM tok WHERE len(t) >= 2),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
w AS (SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS weight FROM e),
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
