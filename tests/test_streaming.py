"""Streaming results equal the batch answers for any split into batches,
and a restart on the same checkpoint neither loses nor repeats input."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from mentionflow.operators import degrees, edges as edge_ops, engagement, ingest, search
from mentionflow.plans import ingest_jobs
from mentionflow.plans.workspace import Workspace
from mentionflow.sources.tables import read_edges, read_tweets
from mentionflow.streaming import jobs
from tests.conftest import rows
from tests.helpers import same_rows


@pytest.fixture(scope="module")
def split_dir(spark, data_root):
    """The sf0.001 tables rewritten as folders of several files each."""
    src = os.path.join(data_root, "sf0.001")
    out = tempfile.mkdtemp(prefix="split-")
    for name in ("tweets", "graph_edges", "tweet_recaptures"):
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        df.repartition(4).write.parquet(os.path.join(out, f"{name}.parquet"))
    return src, out


def test_multi_batch_results(spark, split_dir):
    src, out = split_dir
    tweets = read_tweets(spark, src)
    edges = read_edges(spark, src)
    ws = Workspace.fresh(spark, "stream_test")
    kw = dict(max_files_per_trigger=1, folder=True)
    assert same_rows(jobs.keyword_alerts(spark, out, ws, **kw).collect(),
                     search.keyword_search(tweets).collect())
    assert same_rows(jobs.mention_edge_stream(spark, out, ws, **kw).collect(),
                     edge_ops.mention_edges(tweets).collect())
    assert same_rows(jobs.in_degree_stream(spark, out, ws, **kw).collect(),
                     degrees.in_degree(edge_ops.mention_edges(tweets)).collect())
    assert same_rows(jobs.weekday_likes_stream(spark, out, ws, **kw).select("day", "avg_likes").collect(),
                     engagement.weekday_likes(tweets).collect())
    assert same_rows(jobs.tweet_dedup_stream(spark, out, ws, **kw).collect(),
                     ingest.best_per_id(tweets).collect())
    assert same_rows(jobs.graph_degrees_stream(spark, out, ws, **kw).collect(),
                     degrees.degree_table(edges).collect())


def test_restart_resumes(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    tweets = spark.read.parquet(os.path.join(src, "tweets.parquet"))
    live = tempfile.mkdtemp(prefix="live-")
    folder = os.path.join(live, "tweets.parquet")
    parts = tweets.randomSplit([1.0, 1.0], seed=7)
    ws = Workspace.fresh(spark, "stream_restart")
    parts[0].write.parquet(folder)
    first = jobs.user_avg_likes_stream(spark, live, ws, folder=True).count()
    assert first > 0
    parts[1].write.mode("append").parquet(folder)
    second = jobs.user_avg_likes_stream(spark, live, ws, folder=True)
    want = tweets.groupBy("twitter_username").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("like_num").alias("avg_likes"))
    assert same_rows(second.collect(), want.collect())
    # the append-only output is not duplicated by the restart either
    alerts_ws = Workspace.fresh(spark, "alerts_restart")
    jobs.keyword_alerts(spark, live, alerts_ws, folder=True)
    again = jobs.keyword_alerts(spark, live, alerts_ws, folder=True)
    assert rows(again) == rows(search.keyword_search(tweets))


def test_merging_streams_go_on_after_a_stop(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    live = tempfile.mkdtemp(prefix="merge-")
    tables = {n: spark.read.parquet(os.path.join(src, f"{n}.parquet")) for n in ("tweets", "tweet_recaptures")}
    tweets = tables["tweets"].randomSplit([1.0, 1.0], seed=3)
    captures = tables["tweet_recaptures"].randomSplit([1.0, 1.0], seed=3)
    ws = Workspace.fresh(spark, "dedup_restart")
    tweets[0].write.parquet(os.path.join(live, "tweets.parquet"))
    jobs.tweet_dedup_stream(spark, live, ws, folder=True)
    tweets[1].write.mode("append").parquet(os.path.join(live, "tweets.parquet"))
    for _ in range(2):  # the last start finds nothing new
        kept = jobs.tweet_dedup_stream(spark, live, ws, folder=True)
    assert same_rows(kept.collect(), ingest.best_per_id(tables["tweets"]).collect())

    ws = Workspace.fresh(spark, "recapture_restart")
    captures[0].write.parquet(os.path.join(live, "tweet_recaptures.parquet"))
    jobs.recapture_upsert_stream(spark, live, ws, folder=True)
    captures[1].write.mode("append").parquet(os.path.join(live, "tweet_recaptures.parquet"))
    for _ in range(2):
        merged = jobs.recapture_upsert_stream(spark, live, ws, folder=True)
    assert same_rows(merged.collect(), ingest_jobs.tweets_upsert_recaptures(spark, src).collect())
    assert not [t for t in spark.catalog.listTables(ws.database) if "stage" in t.name]


def test_changelog_compaction(spark):
    from mentionflow.streaming.sinks import Changelog

    ws = Workspace.fresh(spark, "changelog_test")
    log = Changelog(spark, ws.path("log_test"), ["k"])
    schema = "k string, v long"
    log.write_batch(spark.createDataFrame([("a", 1), ("b", 1), (None, 1)], schema), 0)
    log.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    log.write_batch(spark.createDataFrame([("a", 2)], schema), 1)  # a replayed batch
    assert rows(log.current()) == [(None, 1), ("a", 2), ("b", 1)]
    assert log.compact() == 1
    log.write_batch(spark.createDataFrame([("b", 5)], schema), 2)
    assert rows(log.current()) == [(None, 1), ("a", 2), ("b", 5)]


def test_tables_of_many_files_are_found(spark, split_dir):
    src, out = split_dir
    assert same_rows(jobs.stream_keyword_alerts(spark, out).collect(), search.keyword_search(read_tweets(spark, src)).collect())
    assert same_rows(jobs.stream_graph_degrees(spark, out).collect(), degrees.degree_table(read_edges(spark, src)).collect())


def test_no_posts_yet(spark, tmp_path):
    (tmp_path / "tweets.parquet").mkdir()
    edges = jobs.stream_mention_edges(spark, str(tmp_path))
    assert edges.columns == ["src", "dst"] and edges.count() == 0
    assert jobs.stream_keyword_alerts(spark, str(tmp_path)).count() == 0
