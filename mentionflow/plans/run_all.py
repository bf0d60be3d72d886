"""Run the whole set of post and graph analyses and save every result.

The saved tables land in one fresh workspace database; the returned
DataFrame lists each analysis with its table and row count, read back from
the saved tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.operators import degrees, edges as edge_ops, engagement, ranking, search, traversal, triangles
from mentionflow.plans.hop_jobs import START_HANDLE
from mentionflow.plans.workspace import Workspace
from mentionflow.sources.catalog import save_table
from mentionflow.sources.tables import read_edges, read_tweets


def analytics_run_all(spark: SparkSession, data_dir: str,
                      workspace: Workspace | None = None) -> DataFrame:
    ws = workspace or Workspace.fresh(spark, "analytics")
    tweets = read_tweets(spark, data_dir)
    edges = read_edges(spark, data_dir)
    mention_table = ws.name("mention_graph")
    save_table(edge_ops.mention_edges(tweets), mention_table)
    results = {
        "posts_preview": search.preview(tweets, 3),
        "live_stream_posts": search.keyword_search(tweets),
        "best_weekday": engagement.best_weekday(tweets, 1),
        "max_degrees": degrees.max_degrees(edges),
        "popular_mention_probability": engagement.popular_mention_probability(tweets, edges),
        "triangle_count": triangles.triangle_count(edges),
        "pagerank_top100": ranking.top_ranked(ranking.pagerank(edges, workspace=ws), 100,
                                              with_rank=True),
        "bfs_distances": traversal.bfs(edges, START_HANDLE, 5, workspace=ws),
    }
    for name, df in results.items():
        save_table(df, ws.name(name))
    names = ["mention_graph", *results]
    counts = [spark.table(ws.name(n)).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(n).alias("analysis"), F.lit(ws.name(n)).alias("table"), "n_rows") for n in names]
    return reduce(DataFrame.unionByName, counts)
