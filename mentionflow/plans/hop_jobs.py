"""Hop-distance analyses over the delivered edge list.

Each function takes a session and the folder holding the tables and returns
a DataFrame; the searches run their rounds (each one an appended table
partition) before returning.  The ``*_SQL`` constants state the same results
in plain SQL over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators import traversal
from mentionflow.sources.tables import read_edges, read_watch_handles

# The handle the single-source searches start from.
START_HANDLE = "streamhub_live"


def hop_sql(start_select: str, n_iter: int, edges_from: str = "graph_edges") -> str:
    """SQL ending in CTE ``dist(node, distance)`` within ``n_iter`` hops."""
    return f"""
WITH RECURSIVE p AS (SELECT DISTINCT src, dst FROM {edges_from}
                     WHERE src IS NOT NULL AND dst IS NOT NULL),
s AS ({start_select}),
r(node, distance) AS (SELECT node, 0 FROM s
                      UNION
                      SELECT p.dst, r.distance + 1 FROM r JOIN p ON p.src = r.node
                      WHERE r.distance < {n_iter}),
dist AS (SELECT node, CAST(min(distance) AS BIGINT) AS distance FROM r GROUP BY node)
"""


EXPAND_FRONTIER_SQL = f"""
SELECT DISTINCT dst AS node, CAST(1 AS BIGINT) AS distance FROM graph_edges
WHERE src = '{START_HANDLE}' AND dst IS NOT NULL AND dst <> '{START_HANDLE}'
"""

BFS_DISTANCES_SQL = hop_sql(f"SELECT '{START_HANDLE}' AS node", 5) + "SELECT node, distance FROM dist"

BFS_HOP_HISTOGRAM_SQL = hop_sql(f"SELECT '{START_HANDLE}' AS node", 5) + (
    "SELECT distance, count(*) AS n_nodes FROM dist GROUP BY distance")

MULTI_SOURCE_BFS_SQL = hop_sql("SELECT DISTINCT twitter_username AS node FROM watch_handles", 5) + (
    "SELECT node, distance FROM dist")

BFS_UNBOUNDED_SQL = f"""
WITH RECURSIVE p AS (SELECT DISTINCT src, dst FROM graph_edges
                     WHERE src IS NOT NULL AND dst IS NOT NULL),
r(node, distance) USING KEY (node) AS (
  SELECT '{START_HANDLE}', CAST(0 AS BIGINT)
  UNION
  SELECT DISTINCT p.dst, r.distance + 1 FROM r JOIN p ON p.src = r.node
  WHERE p.dst NOT IN (SELECT node FROM recurring.r))
SELECT node, distance FROM r
"""

WATCH_REACH_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
h AS (SELECT DISTINCT twitter_username FROM watch_handles),
hop1 AS (SELECT DISTINCT h.twitter_username AS o, p.dst AS node
         FROM h JOIN p ON p.src = h.twitter_username WHERE p.dst <> h.twitter_username),
hop2 AS (SELECT DISTINCT h1.o, p.dst AS node FROM hop1 h1 JOIN p ON p.src = h1.node WHERE p.dst <> h1.o),
reach AS (SELECT o, node FROM hop1 UNION SELECT o, node FROM hop2)
SELECT h.twitter_username, coalesce(a.n, 0) AS n_reached, coalesce(b.n, 0) AS n_hop1
FROM h LEFT JOIN (SELECT o, count(*) AS n FROM reach GROUP BY o) a ON a.o = h.twitter_username
       LEFT JOIN (SELECT o, count(*) AS n FROM hop1 GROUP BY o) b ON b.o = h.twitter_username
"""


def expand_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One step from the start handle: the handles it mentions."""
    start = spark.range(1).select(F.lit(START_HANDLE).alias("node"),
                                  F.lit(0).cast("long").alias("distance"))
    return traversal.expand_frontier(read_edges(spark, data_dir), start, 0)


def bfs_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return traversal.bfs(read_edges(spark, data_dir), START_HANDLE, 5)


def bfs_hop_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return traversal.hop_histogram(traversal.bfs(read_edges(spark, data_dir), START_HANDLE, 5))


def bfs_unbounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return traversal.bfs(read_edges(spark, data_dir), START_HANDLE, None)


def multi_source_bfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from the nearest watched handle, within five hops."""
    handles = read_watch_handles(spark, data_dir).select(F.col("twitter_username").alias("node"))
    return traversal.bfs(read_edges(spark, data_dir), handles, 5)


def watch_reach_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return traversal.reach_counts(read_edges(spark, data_dir),
                                  read_watch_handles(spark, data_dir), 2)
