"""Small inputs on which rounding, emptiness or a second run once mattered."""

from __future__ import annotations

import pytest

from mentionflow.operators import engagement, ingest, ranking, sketches
from mentionflow.plans import ingest_jobs
from mentionflow.plans.workspace import Workspace
from tests.helpers import edges_df

POSTS = "id bigint, twitter_username string, create_time string, like_num bigint, text string"


def test_small_ranks_stay(spark):
    edges = edges_df(spark, [("a", "b"), ("b", "a")] + [("a", "s"), ("b", "s")] * 9)
    exact = {r.node: r["rank"] for r in ranking.pagerank(edges).collect()}
    chained = {r.node: r["rank"] for r in ranking.pagerank(edges, save_every=5).collect()}
    assert 0 < exact["a"] < 1e-19
    assert chained["a"] == pytest.approx(exact["a"], rel=0.01)


def test_workspace_of_other_edges_is_refused(spark):
    ws = Workspace.fresh(spark, "ranks")
    first = edges_df(spark, [("a", "b"), ("b", "a")])
    ranking.pagerank(first, 2, workspace=ws)
    assert ranking.pagerank(first, 3, workspace=ws).count() == 2
    with pytest.raises(ValueError):
        ranking.pagerank(edges_df(spark, [("x", "y"), ("y", "z")]), 2, workspace=ws)
    with pytest.raises(ValueError):
        ranking.pagerank(first, 2, initial_rank=1.0, workspace=ws)


def test_trace_has_every_round(spark):
    job = ranking.RankJob(edges_df(spark, [("a", None)]), iterations=3)
    job.run()
    rows = {r["round"]: r for r in job.trace().collect()}
    assert sorted(rows) == [0, 1, 2, 3]
    assert rows[3].l1_change == 0 and rows[3].rank_sum == pytest.approx(0.5)


def test_equality_with_the_bars_is_popular(spark):
    posts = spark.createDataFrame([(i, u, None, n, None) for i, (u, n) in enumerate(
        (u, n) for u in "abc" for n in [1] + [0] * 9)], POSTS)
    edges = edges_df(spark, [("a", "b"), ("b", "c"), ("c", "a")])
    assert {r[0] for r in engagement.popular_users(posts, edges).collect()} == {"a", "b", "c"}


def test_no_vertices(spark):
    assert sketches.approx_vertex_count(edges_df(spark, [])).first()[0] == 0


def test_smallest_like_number(spark):
    posts = spark.createDataFrame([(1, "a", None, -2 ** 63, "x"), (1, "a", None, 5, "y")], POSTS)
    assert ingest.best_per_id(posts).first().text == "y"


def test_merge_can_run_again(spark, data_root):
    ws = Workspace.fresh(spark, "upsert")
    folder = f"{data_root}/sf0.001"
    first = sorted(ingest_jobs.tweets_upsert_recaptures(spark, folder, ws).collect(), key=str)
    assert sorted(ingest_jobs.tweets_upsert_recaptures(spark, folder, ws).collect(), key=str) == first
    assert [t.name for t in spark.catalog.listTables(ws.database)] == ["posts"]
