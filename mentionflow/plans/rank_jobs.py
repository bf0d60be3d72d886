"""Rank analyses over the delivered edge list.

Each function takes a session and the folder holding the tables and returns
a DataFrame.  The iterative ones run their rounds before returning (each
round is a saved table) and return a lazy read of the result.  The ``*_SQL``
constants state the same results in plain SQL over views named after the
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators import ranking, search
from mentionflow.plans.rank_sql import rank_trace_sql, unrolled_rank_sql
from mentionflow.plans.workspace import Workspace
from mentionflow.sources.tables import read_edges, read_tweets

_V_D = """
WITH v AS (SELECT src AS node FROM graph_edges UNION SELECT dst FROM graph_edges),
d AS (SELECT src AS node, count(*) AS d FROM graph_edges WHERE src IS NOT NULL GROUP BY src)
"""

INITIAL_RANKS_SQL = _V_D + """
SELECT v.node, CASE WHEN v.node IS NOT NULL AND d.d > 0 THEN 1 / d.d END AS out_weight,
       CAST(1 / (SELECT count(*) FROM v) AS DOUBLE) AS rank
FROM v LEFT JOIN d ON v.node = d.node
"""

RANK_INFLOW_SQL = _V_D + """
SELECT g.dst AS node, sum((1 / (SELECT count(*) FROM v)) / d.d) AS inflow
FROM graph_edges g JOIN d ON g.src = d.node GROUP BY g.dst
"""

RANK_OUTFLOW_SQL = _V_D + """
SELECT g.src AS node, sum((1 / (SELECT count(*) FROM v)) / d.d) AS outflow
FROM graph_edges g JOIN d ON g.src = d.node GROUP BY g.src
"""

PAGERANK_ONE_ROUND_SQL = unrolled_rank_sql("graph_edges", 1) + """
SELECT r1.node, CASE WHEN r1.d > 0 THEN 1 / r1.d END AS out_weight, r1.rank FROM r1
UNION ALL SELECT NULL, NULL, CAST(1 / (SELECT count(*) FROM v) AS DOUBLE) FROM v WHERE node IS NULL
"""

PAGERANK_ALL_RANKS_SQL = unrolled_rank_sql() + "SELECT node, rank FROM ranks"

PAGERANK_RESUME_SQL = PAGERANK_ALL_RANKS_SQL

PAGERANK_TOP100_SQL = unrolled_rank_sql() + (
    "SELECT node FROM ranks ORDER BY rank DESC, node ASC NULLS LAST LIMIT 100")

TOP_RANKED_WITH_RANK_SQL = unrolled_rank_sql() + (
    "SELECT node, rank FROM ranks ORDER BY rank DESC, node ASC NULLS LAST LIMIT 100")

PAGERANK_FIXED_START_SQL = unrolled_rank_sql(start=ranking.FIXED_START_RANK) + (
    "SELECT node, rank FROM ranks")

RANK_LEAKAGE_AUDIT_SQL = unrolled_rank_sql() + """
SELECT count(*) AS n_vertices, sum(rank) AS rank_sum,
       max(CASE WHEN node IS NULL THEN rank END) AS null_rank
FROM ranks HAVING count(*) > 0
"""

PAGERANK_ROUND_TRACE_SQL = rank_trace_sql()

LIVE_STREAMER_RANKS_SQL = unrolled_rank_sql() + """
SELECT s.twitter_username, r.rank
FROM (SELECT DISTINCT twitter_username FROM tweets
      WHERE twitter_username IS NOT NULL
        AND strpos(text, 'going live') > 0 AND strpos(text, 'www.twitch') > 0) s
LEFT JOIN ranks r ON s.twitter_username = r.node
"""


def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.initial_ranks(read_edges(spark, data_dir))


def rank_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.rank_inflow(read_edges(spark, data_dir))


def rank_outflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.rank_outflow(read_edges(spark, data_dir))


def pagerank_one_round(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.pagerank_one_round(read_edges(spark, data_dir))


def pagerank_all_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.pagerank(read_edges(spark, data_dir))


def pagerank_top100(spark: SparkSession, data_dir: str, workspace: Workspace | None = None) -> DataFrame:
    """The hundred highest-ranked handles; a stopped run goes on when given its ``workspace`` again."""
    return ranking.top_ranked(ranking.pagerank(read_edges(spark, data_dir), workspace=workspace), 100)


def top_ranked_with_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.top_ranked(ranking.pagerank(read_edges(spark, data_dir)), 100, with_rank=True)


def pagerank_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.pagerank(read_edges(spark, data_dir), initial_rank=ranking.FIXED_START_RANK)


def rank_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.leakage_audit(ranking.pagerank(read_edges(spark, data_dir)))


def pagerank_round_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    job = ranking.RankJob(read_edges(spark, data_dir))
    job.run()
    return job.trace()


def pagerank_resume(spark: SparkSession, data_dir: str, stop_after: int = 7) -> DataFrame:
    """Rank passing stopped after ``stop_after`` rounds, then resumed.

    The second job opens the same workspace folder, finds the saved rounds
    and runs only the remaining ones.
    """
    edges = read_edges(spark, data_dir)
    ws = Workspace.fresh(spark, "rank_resume")
    ranking.RankJob(edges, ws, iterations=stop_after).run()
    return ranking.RankJob(edges, Workspace(spark, ws.location), iterations=20).run()


def live_streamer_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every author who announced a live stream (NULL if no vertex)."""
    names = search.streamers(read_tweets(spark, data_dir))
    ranks = ranking.pagerank(read_edges(spark, data_dir)).where(F.col("node").isNotNull())
    joined = names.join(ranks, names["twitter_username"] == ranks["node"], "left")
    return joined.select("twitter_username", "rank")
