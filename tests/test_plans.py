"""Physical plans: pushdown, pruning, co-partitioned rounds, no Python UDFs."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from mentionflow.operators import ranking, search, traversal
from mentionflow.plans import adjacency, graph_jobs, popularity_jobs, post_jobs
from mentionflow.plans.workspace import Workspace
from mentionflow.sources.tables import read_edges, read_tweets


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@contextlib.contextmanager
def large_tables(spark):
    """Plans as for tables that are too large to broadcast."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        yield
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_search_pushes_filters_and_prunes_columns(spark, data_root):
    text = plan_text(search.keyword_search(read_tweets(spark, os.path.join(data_root, "sf0.001"))))
    assert "StringContains(text,going live)" in text
    assert "StringContains(text,www.twitch)" in text
    assert "ReadSchema: struct<id:bigint,text:string>" in text


def test_rank_round_reads_edges_without_shuffle(spark, data_root):
    edges = read_edges(spark, os.path.join(data_root, "sf0.001"))
    job = ranking.RankJob(edges, iterations=1)
    job.run()
    with large_tables(spark):
        text = plan_text(job._advance(job.state(1)))
    assert "Bucketed: true" in text and "SortMergeJoin" in text
    # the replicated rank rows and the combined contributions move; the edges stay in place
    assert text.count("Exchange hashpartitioning") == 2
    assert "hashpartitioning(__n" in text and "hashpartitioning(src" not in text


def test_buckets_follow_the_edges(spark):
    edges = spark.range(400).selectExpr("cast(id as string) as src", "cast(id % 7 as string) as dst")
    job = ranking.RankJob(edges, iterations=1, rows_per_bucket=20)
    job.run()
    assert job._setup["n_buckets"] == 20
    assert traversal.HopSearch(edges, rows_per_bucket=10).n_buckets == 40
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert adjacency.num_buckets(spark, 5) == least
    assert adjacency.num_buckets(spark, 10 ** 15) == 100_000


@pytest.mark.parametrize("job", [
    post_jobs.best_weekday_likes, post_jobs.user_avg_likes, graph_jobs.in_degree,
    graph_jobs.max_degrees, graph_jobs.triangle_count, graph_jobs.user_degree_table,
    popularity_jobs.popular_mention_probability, popularity_jobs.user_engagement_profile,
])
def test_no_python_in_plans(spark, data_root, job):
    text = plan_text(job(spark, os.path.join(data_root, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert marker not in text


def test_aggregations_combine_before_shuffle(spark, data_root):
    text = plan_text(graph_jobs.in_degree(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_count" in text


def test_search_step_combines_first_and_leaves_tables_in_place(spark, data_root):
    edges = read_edges(spark, os.path.join(data_root, "sf0.001"))
    search = traversal.HopSearch(edges)
    table = search.ws.name("distances_plan")
    start = spark.range(1).select(F.lit("").alias("origin"), F.lit("streamhub_live").alias("node"))
    search.run(start, 1, table=table)
    with large_tables(spark):
        text = plan_text(search.next_level(spark.table(table), 1))
    assert "LeftAnti" in text and "SortMergeJoin" in text and "partial_max" in text
    # neither the edges nor the vertices reached before are shuffled
    assert "hashpartitioning(__vo" not in text and "hashpartitioning(src" not in text


def test_few_hops_need_no_copy_of_the_edges(spark, data_root):
    from mentionflow.plans import hop_jobs

    text = plan_text(hop_jobs.watch_reach_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "graph_edges.parquet" in text and "Bucketed: true" not in text


def test_handles_share_the_rows_of_what_they_reach(spark, data_root):
    from mentionflow.plans import hop_jobs

    text = plan_text(hop_jobs.watch_reach_counts(spark, os.path.join(data_root, "sf0.001")))
    assert "partial_bit_or" in text and "hashpartitioning(origin" not in text


def test_search_index_shuffles_each_part_once(spark, monkeypatch):
    from mentionflow.operators.post_search import PostIndex

    plans, keep = {}, Workspace.keep
    monkeypatch.setattr(Workspace, "keep", lambda ws, label, df: plans.update({label: plan_text(df)}) or keep(ws, label, df))
    posts = spark.createDataFrame([(1, "a b a"), (1, "a b a"), (2, "b")], "id bigint, text string")
    PostIndex(Workspace.fresh(spark, "search"), posts)
    assert len(plans) == 3 and all(text.count("Exchange ") == 1 for text in plans.values())


def test_circles_are_searched_without_comparing_pairs_again(spark, monkeypatch):
    from mentionflow.operators import bowtie

    plans, write = [], traversal.write_bucketed
    monkeypatch.setattr(traversal, "write_bucketed", lambda df, *rest: plans.append(plan_text(df)) or write(df, *rest))
    edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("b", "a"), ("b", "c")], "src string, dst string")
    assert dict(map(tuple, bowtie.mention_bowtie(edges).collect())) == {"a": "core", "b": "core", "c": "out"}
    assert plans and not any("Aggregate" in text for text in plans)
