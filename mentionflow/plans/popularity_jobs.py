"""Popularity analyses over posts and the delivered edge list.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.  The ``*_SQL`` constants state the same results in plain
SQL over views named after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionflow.operators import engagement
from mentionflow.sources.tables import read_edges, read_tweets


def classes_cte(edges_from: str) -> str:
    """SQL CTEs ``am``, ``ind``, ``bars`` and ``cls`` over an edge relation."""
    return f"""
WITH g AS (SELECT src, dst FROM {edges_from}),
am AS (SELECT twitter_username AS h, avg(like_num) AS m FROM tweets GROUP BY twitter_username),
ind AS (SELECT dst AS h, count(src) AS d FROM g GROUP BY dst),
bars AS (SELECT (SELECT avg(m) FROM am) AS lb, (SELECT avg(d) FROM ind) AS db),
cls AS (SELECT am.h,
               CASE WHEN am.m >= bars.lb AND ind.d >= bars.db THEN 'popular'
                    WHEN am.m < bars.lb AND ind.d < bars.db THEN 'unpopular'
                    ELSE 'neither' END AS class
        FROM am JOIN ind ON am.h = ind.h CROSS JOIN bars WHERE am.h IS NOT NULL)
"""


def probability_sql(edges_from: str) -> str:
    return classes_cte(edges_from) + """
SELECT CAST(count(*) FILTER (WHERE g.dst IN (SELECT h FROM cls WHERE class = 'popular')) AS DOUBLE)
       / nullif(count(*), 0) AS popular_unpopular
FROM g WHERE g.src IN (SELECT h FROM cls WHERE class = 'unpopular')
"""


POPULAR_USERS_SQL = classes_cte("graph_edges") + (
    "SELECT h AS twitter_username FROM cls WHERE class = 'popular'")

UNPOPULAR_USERS_SQL = classes_cte("graph_edges") + (
    "SELECT h AS twitter_username FROM cls WHERE class = 'unpopular'")

UNPOPULAR_COHORT_EDGES_SQL = classes_cte("graph_edges") + (
    "SELECT src, dst FROM g WHERE src IN (SELECT h FROM cls WHERE class = 'unpopular')")

POPULAR_MENTION_PROBABILITY_SQL = probability_sql("graph_edges")

POPULAR_MENTION_PROBABILITY_MATCHED_SQL = probability_sql(
    "(SELECT * FROM graph_edges WHERE dst IS NOT NULL)")

POPULARITY_MENTION_MATRIX_SQL = classes_cte("graph_edges") + """
SELECT coalesce(s.class, 'neither') AS src_class, coalesce(d.class, 'neither') AS dst_class,
       count(*) AS n_edges
FROM g LEFT JOIN cls s ON g.src = s.h LEFT JOIN cls d ON g.dst = d.h
GROUP BY 1, 2
"""

USER_ENGAGEMENT_PROFILE_SQL = classes_cte("graph_edges") + """,
facts AS (SELECT twitter_username AS h, 1 AS nt, like_num, 0 AS i, 0 AS o, false AS is_dst FROM tweets
          UNION ALL
          SELECT dst, 0, NULL, CASE WHEN src IS NULL THEN 0 ELSE 1 END, 0, true FROM g
          UNION ALL
          SELECT src, 0, NULL, 0, CASE WHEN dst IS NULL THEN 0 ELSE 1 END, false FROM g)
SELECT h AS twitter_username, CAST(sum(nt) AS BIGINT) AS n_tweets, avg(like_num) AS avg_likes,
       CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree,
       CASE WHEN bool_or(is_dst) AND avg(like_num) >= bars.lb AND sum(i) >= bars.db THEN 'popular'
            WHEN bool_or(is_dst) AND avg(like_num) < bars.lb AND sum(i) < bars.db THEN 'unpopular'
            ELSE 'neither' END AS class
FROM facts CROSS JOIN bars WHERE h IS NOT NULL GROUP BY h, bars.lb, bars.db
"""


def popular_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.popular_users(read_tweets(spark, data_dir), read_edges(spark, data_dir))


def unpopular_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.unpopular_users(read_tweets(spark, data_dir), read_edges(spark, data_dir))


def unpopular_cohort_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.unpopular_cohort_edges(read_tweets(spark, data_dir), read_edges(spark, data_dir))


def popular_mention_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.popular_mention_probability(
        read_tweets(spark, data_dir), read_edges(spark, data_dir))


def popular_mention_probability_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.popular_mention_probability(
        read_tweets(spark, data_dir), read_edges(spark, data_dir), drop_unmatched=True)


def popularity_mention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.popularity_mention_matrix(read_tweets(spark, data_dir), read_edges(spark, data_dir))


def user_engagement_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return engagement.engagement_profile(read_tweets(spark, data_dir), read_edges(spark, data_dir))


