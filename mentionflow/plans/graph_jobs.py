"""Analyses of the delivered edge list, one function per named analysis.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionflow.operators import components, degrees, edges as edge_ops, triangles
from mentionflow.plans.workspace import Workspace
from mentionflow.sources.catalog import append_table, create_table
from mentionflow.sources.tables import EDGES_SCHEMA, read_edges, read_watch_handles

IN_DEGREE_SQL = "SELECT dst AS node, count(src) AS in_degree FROM graph_edges GROUP BY dst"

OUT_DEGREE_SQL = "SELECT src AS node, count(dst) AS out_degree FROM graph_edges GROUP BY src"

MAX_DEGREES_SQL = """
SELECT i.m AS max_indegree, o.m AS max_outdegree
FROM (SELECT count(src) AS m FROM graph_edges GROUP BY dst ORDER BY m DESC LIMIT 1) i,
     (SELECT count(dst) AS m FROM graph_edges GROUP BY src ORDER BY m DESC LIMIT 1) o
"""

MAX_DEGREES_WITH_NODES_SQL = """
SELECT i.m AS max_indegree, i.node AS in_node, o.m AS max_outdegree, o.node AS out_node
FROM (SELECT dst AS node, count(src) AS m FROM graph_edges GROUP BY dst
      ORDER BY m DESC, node ASC NULLS LAST LIMIT 1) i,
     (SELECT src AS node, count(dst) AS m FROM graph_edges GROUP BY src
      ORDER BY m DESC, node ASC NULLS LAST LIMIT 1) o
"""

GRAPH_VERTICES_SQL = "SELECT src AS node FROM graph_edges UNION SELECT dst FROM graph_edges"

VERTEX_COUNT_SQL = f"SELECT count(*) AS n_vertices FROM ({GRAPH_VERTICES_SQL})"

USER_DEGREE_TABLE_SQL = """
SELECT node, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree
FROM (SELECT dst AS node, CASE WHEN src IS NULL THEN 0 ELSE 1 END AS i, 0 AS o FROM graph_edges
      UNION ALL
      SELECT src, 0, CASE WHEN dst IS NULL THEN 0 ELSE 1 END FROM graph_edges)
WHERE node IS NOT NULL GROUP BY node
"""

IN_DEGREE_HISTOGRAM_SQL = """
SELECT in_degree, count(*) AS n_nodes
FROM (SELECT dst, count(src) AS in_degree FROM graph_edges WHERE dst IS NOT NULL GROUP BY dst)
GROUP BY in_degree
"""

SINK_USERS_SQL = """
SELECT DISTINCT dst AS node FROM graph_edges
WHERE dst IS NOT NULL AND dst NOT IN (SELECT src FROM graph_edges WHERE src IS NOT NULL)
"""

MENTION_EDGE_WEIGHTS_SQL = """
SELECT src, dst, count(*) AS n_rows FROM graph_edges GROUP BY src, dst
"""

EDGE_TABLE_QUALITY_REPORT_SQL = f"""
SELECT r.n_rows, p.n_pairs, r.n_rows - p.n_pairs AS n_repeated, r.n_null_src, r.n_null_dst,
       r.n_self_loops, v.n_vertices
FROM (SELECT count(*) AS n_rows,
             count(*) FILTER (WHERE src IS NULL) AS n_null_src,
             count(*) FILTER (WHERE dst IS NULL) AS n_null_dst,
             count(*) FILTER (WHERE src = dst) AS n_self_loops FROM graph_edges) r,
     (SELECT count(*) AS n_pairs FROM (SELECT DISTINCT src, dst FROM graph_edges)) p,
     ({VERTEX_COUNT_SQL}) v
"""

ORIENT_EDGES_SQL = """
SELECT src, dst, dst > src AS ascending FROM graph_edges
WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst
"""

_PAIRS_CTE = """
WITH p AS (SELECT DISTINCT src, dst FROM graph_edges
           WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
c AS (SELECT a.src AS x1, b.src AS x2, c.src AS x3
      FROM p a JOIN p b ON a.dst = b.src JOIN p c ON b.dst = c.src AND c.dst = a.src
      WHERE a.src < b.src AND a.src < c.src)
"""

TRIANGLE_COUNT_SQL = _PAIRS_CTE + "SELECT count(*) AS n_triangles FROM c"

DIRECTED_TRIANGLES_SQL = _PAIRS_CTE + """
SELECT CASE WHEN x2 < x3 THEN x1 ELSE x2 END AS n1,
       CASE WHEN x2 < x3 THEN x2 ELSE x3 END AS n2,
       CASE WHEN x2 < x3 THEN x3 ELSE x1 END AS n3
FROM c
"""

UNIQUE_TRIANGLE_COUNT_SQL = _PAIRS_CTE + """
SELECT count(*) AS n_triangles
FROM (SELECT DISTINCT x1, least(x2, x3), greatest(x2, x3) FROM c)
"""

TRIANGLES_PER_USER_SQL = _PAIRS_CTE + """
SELECT node, count(*) AS n_triangles
FROM (SELECT x1 AS node FROM c UNION ALL SELECT x2 FROM c UNION ALL SELECT x3 FROM c)
GROUP BY node
"""

RECIPROCAL_MENTIONS_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM graph_edges
           WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT a.src AS user_a, a.dst AS user_b
FROM p a JOIN p b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst
"""

MENTION_RECIPROCITY_RATE_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM graph_edges
           WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT a.src AS node, count(*) AS n_targets, count(b.src) AS n_mutual,
       count(b.src) / count(*) AS reciprocity
FROM p a LEFT JOIN p b ON a.src = b.dst AND a.dst = b.src
GROUP BY a.src
"""

WATCH_COHORT_EDGES_SQL = """
SELECT src, dst FROM graph_edges WHERE src IN (SELECT twitter_username FROM watch_handles)
"""

GRAPH_EDGES_LOAD_SQL = "SELECT src, dst FROM graph_edges"


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return degrees.in_degree(read_edges(spark, data_dir))


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return degrees.out_degree(read_edges(spark, data_dir))


def max_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return degrees.max_degrees(read_edges(spark, data_dir))


def max_degrees_with_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return degrees.max_degrees(read_edges(spark, data_dir), with_nodes=True)


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_ops.graph_vertices(read_edges(spark, data_dir))


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_ops.vertex_count(read_edges(spark, data_dir))


def user_degree_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return degrees.degree_table(read_edges(spark, data_dir))


def in_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return degrees.in_degree_histogram(read_edges(spark, data_dir))


def sink_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return degrees.sink_users(read_edges(spark, data_dir))


def mention_edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_ops.edge_weights(read_edges(spark, data_dir))


def edge_table_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_ops.edge_quality_report(read_edges(spark, data_dir))


def orient_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_ops.orient_edges(read_edges(spark, data_dir))


def directed_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    return triangles.directed_triangles(read_edges(spark, data_dir))


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return triangles.triangle_count(read_edges(spark, data_dir))


def unique_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return triangles.triangle_count(read_edges(spark, data_dir), unique_triples=True)


def triangles_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return triangles.triangles_per_user(read_edges(spark, data_dir))


def reciprocal_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_ops.reciprocal_mentions(read_edges(spark, data_dir))


def mention_reciprocity_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per handle, the share of its distinct mention targets that mention it back."""
    return edge_ops.reciprocity(read_edges(spark, data_dir))


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each handle with the smallest handle of its weakly connected component."""
    return components.connected_components(read_edges(spark, data_dir))


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weakly connected component (named by its smallest handle) with its size."""
    return components.component_sizes(components.connected_components(read_edges(spark, data_dir)))


def watch_cohort_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_ops.cohort_edges(read_edges(spark, data_dir), read_watch_handles(spark, data_dir))


def graph_edges_load(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """Load the delivered edge list into a typed edge table and return it.

    The table is created when absent; loading appends, so loading the same
    delivery twice holds its rows twice.
    """
    ws = workspace or Workspace.fresh(spark, "edges_load")
    name = ws.name("graph_edges")
    create_table(spark, name, EDGES_SCHEMA)
    append_table(read_edges(spark, data_dir), name)
    return spark.table(name)
