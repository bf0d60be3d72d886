"""Mentions over time agree with plain SQL, and with rows whose results are known."""

from __future__ import annotations

import os

import pytest

from mentionflow.operators.reactions import announcement_response, resolved_mentions, text_history
from mentionflow.plans import reaction_jobs
from mentionflow.plans.workspace import Workspace
from mentionflow.streaming import jobs as stream_jobs
from tests.helpers import duck, same_rows

POST = "id bigint, twitter_username string, create_time string, like_num bigint, text string"
JOBS = ["live_announcement_response", "rising_handles", "post_text_history", "mention_graph_resolved"]


@pytest.mark.parametrize("name", JOBS)
def test_jobs_against_sql(spark, data_root, name):
    for scale in ("sf0.01", "odd"):
        folder = os.path.join(data_root, scale)
        if os.path.isdir(folder):
            want = duck(folder).execute(getattr(reaction_jobs, name.upper() + "_SQL")).fetchall()
            assert want and same_rows([tuple(r) for r in getattr(reaction_jobs, name)(spark, folder).collect()], want)


def test_windows_around_an_announcement(spark):
    live = "going live www.twitch.example/a"
    rows = [(1, "a", "Tue Mar 05 12:00:00 +0000 2024", 0, live)] * 2
    mentions = ["2024-03-04T12:00:00.000Z", "2024-03-04T11:59:59.999Z", "2024-03-05T11:59:59.999Z", "2024-03-05T12:00:00.000Z",
                "2024-03-05T12:00:00.001Z", "2024-03-06T12:00:00.000Z", "2024-03-06T12:00:00.001Z", None, "2024-13-06T12:00:00.001Z"]
    rows += [(i, None if i % 2 else "b", t, 0, "hey @a") for i, t in enumerate(mentions, 2)] * 2
    rows += [(50, "a", "2024-03-05T13:00:00.000Z", 0, "me @a"), (51, "b", "2024-03-05T13:00:00.000Z", 0, "@c @a")]
    got = announcement_response(spark.createDataFrame(rows, POST)).select("id", "n_before", "n_after").collect()
    assert [tuple(r) for r in got] == [(1, 2, 2)]


def test_names_become_accounts(spark):
    texts = ["hi @Bob. and @BOB, @bob+- (@bOb)", "mail a@Bob.example or @nobody.Known...", "@. @ @Ann @ANN", None]
    rows = [(i, a, None, None, t) for a in ("Ann", "ANN", "Bob") for i, t in enumerate(texts)]
    got = {(r.src, r.dst): r.n_posts for r in resolved_mentions(spark.createDataFrame(rows, POST)).collect()}
    want = {"Bob": 1, "nobody.known": 1, "Ann": 1, "ANN": 1}
    assert got == {(a, d): n for a in ("Ann", "ANN", "Bob") for d, n in want.items()}


def test_the_graph_table_is_replaced(spark, data_root):
    ws = Workspace.fresh(spark, "resolved")
    first = reaction_jobs.mention_graph_resolved(spark, os.path.join(data_root, "sf0.01"), ws).count()
    second = reaction_jobs.mention_graph_resolved(spark, os.path.join(data_root, "sf0.001"), ws)
    assert 0 < second.count() < first


def test_versions(spark):
    captures = spark.createDataFrame([(1, "b", 3), (1, "b", 2), (1, None, 4), (1, None, 5), (1, "b", 6), (2, None, 1)],
                                     "id bigint, text string, s long").selectExpr("id", "text", "timestamp_seconds(s) captured_at")
    posts = spark.createDataFrame([(1, "x", None, None, "a"), (1, "x", None, 4, "b"), (1, "x", None, 4, "c")], POST)
    got = text_history(posts, captures).selectExpr("id", "version", "text", "unix_seconds(valid_from)", "unix_seconds(valid_to)")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == [
        (1, 1, "b", None, 4), (1, 2, None, 4, 6), (1, 3, "b", 6, None), (2, 1, None, 1, None)]


def test_alerts_come_once_across_restarts(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    posts = spark.read.parquet(f"{folder}/tweets.parquet")
    spark.read.parquet(f"{folder}/watch_handles.parquet").write.parquet(f"{tmp_path}/watch_handles.parquet")
    ws = Workspace.fresh(spark, "alerts")
    want = duck(folder).execute(stream_jobs.STREAM_WATCH_ALERTS_SQL).fetchall()
    posts.where("id % 2 = 0").repartition(3).write.parquet(f"{tmp_path}/tweets.parquet")
    first = stream_jobs.watch_alerts(spark, str(tmp_path), ws, max_files_per_trigger=1, folder=True).count()
    posts.repartition(2).write.mode("append").parquet(f"{tmp_path}/tweets.parquet")  # half of them for the second time
    got = stream_jobs.watch_alerts(spark, str(tmp_path), ws, folder=True).collect()
    assert 0 < first < len(got) and same_rows([tuple(r) for r in got], want)
