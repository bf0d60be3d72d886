"""Approximate analyses: cheap estimates for very large inputs.

Each function takes a session and the folder holding the tables.  Results
are estimates within stated bounds, so there is no exact SQL for them; the
tests check the bounds against exact answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators import ranking, sketches, triangles
from mentionflow.sources.tables import read_edges, read_tweets

# Rounds are chained five at a time between saves.
APPROX_RANK_SAVE_EVERY = 5


def approx_vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_vertex_count(read_edges(spark, data_dir))


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct(read_tweets(spark, data_dir), "twitter_username").select(
        F.col("estimate").alias("n_authors_estimate"))


def approx_top_mentioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_mentioned(read_edges(spark, data_dir), 20)


def approx_weekday_median_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_weekday_median(read_tweets(spark, data_dir))


def approx_triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return triangles.approx_triangle_count(read_edges(spark, data_dir))


def approx_pagerank_top100(spark: SparkSession, data_dir: str) -> DataFrame:
    ranks = ranking.pagerank(read_edges(spark, data_dir), save_every=APPROX_RANK_SAVE_EVERY)
    return ranking.top_ranked(ranks, 100, with_rank=True)
