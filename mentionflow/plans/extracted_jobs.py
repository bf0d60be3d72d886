"""Analyses of the mention graph extracted from post texts.

These jobs first turn posts into a distinct (author, first mention) edge
table, save it, and then analyse the saved table, as a data team would keep
one edge table for many downstream reports.  Each function takes a session
and the folder holding the tables.  The ``*_SQL`` constants state the same
results in plain SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionflow.functions.text import MENTION_PATTERN
from mentionflow.operators import degrees, edges as edge_ops, engagement, ranking, traversal, triangles
from mentionflow.plans.hop_jobs import START_HANDLE, hop_sql
from mentionflow.plans.popularity_jobs import probability_sql
from mentionflow.plans.rank_sql import unrolled_rank_sql
from mentionflow.plans.workspace import Workspace
from mentionflow.sources.catalog import save_table
from mentionflow.sources.tables import read_recaptures, read_tweets


def extracted_edges_sql(table: str = "tweets") -> str:
    return (f"SELECT DISTINCT twitter_username AS src,"
            f" nullif(regexp_extract(text, '{MENTION_PATTERN}', 1), '') AS dst"
            f" FROM {table} WHERE strpos(text, '@') > 0")


_E = f"(SELECT * FROM ({extracted_edges_sql()}))"

BUILD_MENTION_GRAPH_SQL = extracted_edges_sql()

MENTION_EDGES_MATCHED_SQL = f"SELECT src, dst FROM {_E} WHERE dst IS NOT NULL"

TOP_MENTIONED_USERS_SQL = f"""
SELECT dst AS node, count(src) AS in_degree FROM {_E}
GROUP BY dst ORDER BY in_degree DESC, node ASC NULLS LAST LIMIT 10
"""

TWEETS_MAX_DEGREES_SQL = f"""
SELECT i.m AS max_indegree, o.m AS max_outdegree
FROM (SELECT count(src) AS m FROM {_E} GROUP BY dst ORDER BY m DESC LIMIT 1) i,
     (SELECT count(dst) AS m FROM {_E} GROUP BY src ORDER BY m DESC LIMIT 1) o
"""

TWEETS_TRIANGLE_COUNT_SQL = f"""
WITH p AS (SELECT src, dst FROM {_E} WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT count(*) AS n_triangles
FROM p a JOIN p b ON a.dst = b.src JOIN p c ON b.dst = c.src AND c.dst = a.src
WHERE a.src < b.src AND a.src < c.src
"""

TWEETS_POPULAR_MENTION_PROBABILITY_SQL = probability_sql(_E)

TWEETS_PAGERANK_TOP100_SQL = unrolled_rank_sql(_E) + (
    "SELECT node FROM ranks ORDER BY rank DESC, node ASC NULLS LAST LIMIT 100")

TWEETS_BFS_DISTANCES_SQL = hop_sql(f"SELECT '{START_HANDLE}' AS node", 5, _E) + (
    "SELECT node, distance FROM dist")

INCREMENTAL_MENTION_EDGES_SQL = (
    extracted_edges_sql("tweets") + " UNION " + extracted_edges_sql("tweet_recaptures"))


def saved_edges(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Extract the mention edges of the posts, save them, and read them back."""
    ws = ws or Workspace.fresh(spark, "mentions")
    name = ws.name("mention_edges")
    save_table(edge_ops.mention_edges(read_tweets(spark, data_dir)), name)
    return spark.table(name)


def build_mention_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The who-mentions-whom table, written as a new table (never overwritten)."""
    return saved_edges(spark, data_dir)


def mention_edges_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_ops.mention_edges(read_tweets(spark, data_dir), drop_unmatched=True)


def top_mentioned_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return degrees.top_in_degree(edge_ops.mention_edges(read_tweets(spark, data_dir)), 10)


def tweets_max_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return degrees.max_degrees(edge_ops.mention_edges(read_tweets(spark, data_dir)))


def tweets_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return triangles.triangle_count(saved_edges(spark, data_dir))


def tweets_popular_mention_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.popular_mention_probability(read_tweets(spark, data_dir),
                                                  saved_edges(spark, data_dir))


def tweets_pagerank_top100(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """As the ranks of the delivered edges; a stopped run goes on when given its ``workspace`` again."""
    ws = workspace or Workspace.fresh(spark, "mention_ranks")
    edges = ws.keep("mention_edges", edge_ops.mention_edges(read_tweets(spark, data_dir)))
    return ranking.top_ranked(ranking.pagerank(edges, workspace=ws), 100)


def tweets_bfs_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace.fresh(spark, "mention_hops")
    return traversal.bfs(saved_edges(spark, data_dir, ws), START_HANDLE, 5, workspace=ws)


def incremental_mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved edge table after adding the edges of a batch of recaptures.

    Only pairs not yet in the table are appended (NULL equals NULL), so a
    rerun with the same batch adds nothing.
    """
    ws = Workspace.fresh(spark, "mentions_incremental")
    table = ws.name("mention_edges")
    save_table(edge_ops.mention_edges(read_tweets(spark, data_dir)), table)
    batch = read_recaptures(spark, data_dir)
    edge_ops.append_new_pairs(spark, table, edge_ops.mention_edges(batch))
    return spark.table(table)


