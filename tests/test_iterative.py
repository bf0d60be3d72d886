"""Iterative jobs: resuming, salting and partitioning do not change results."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from mentionflow.operators import ranking, traversal
from mentionflow.plans import extracted_jobs, rank_jobs
from mentionflow.plans.workspace import Workspace, committed, list_names
from mentionflow.sources.tables import read_edges
from tests.helpers import as_dict, edges_df


@pytest.fixture(scope="module")
def edges(spark, data_root):
    return read_edges(spark, os.path.join(data_root, "sf0.001")).cache()


@pytest.fixture(scope="module")
def exact_ranks(edges):
    return as_dict(ranking.pagerank(edges))


def _close(a, b):
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-15)


def test_resume_after_stop(spark, edges, exact_ranks):
    ws = Workspace.fresh(spark, "resume_test")
    ranking.RankJob(edges, ws, iterations=6).run()
    reopened = Workspace(spark, ws.location)
    job = ranking.RankJob(edges, reopened, iterations=20)
    _close(as_dict(job.run()), exact_ranks)
    # rounds 1..6 were not recomputed: exactly one committed attempt each
    assert sorted(job._done) == list(range(21))
    again = ranking.RankJob(edges, Workspace(spark, ws.location), iterations=20)
    _close(as_dict(again.run()), exact_ranks)


def test_salted_adjacency_same_ranks(edges, exact_ranks):
    _close(as_dict(ranking.pagerank(edges, split_rows=3)), exact_ranks)


def test_salted_hops_same_distances(spark, data_root, edges):
    plain = as_dict(traversal.bfs(edges, "streamhub_live", 5), value="distance")
    salted = as_dict(traversal.bfs(edges, "streamhub_live", 5, split_rows=2), value="distance")
    assert plain == salted


def test_reach_counts(spark):
    edges = edges_df(spark, [("a", "b"), ("a", "b"), ("b", "a"), ("b", "c"), ("c", "d"), ("a", "a"),
                             ("a", None), (None, "b"), ("B", "c")])
    handles = spark.createDataFrame([("a",), ("a",), ("d",), ("B",), ("none",), (None,)], "h string")
    got = sorted(map(tuple, traversal.reach_counts(edges, handles, 2).collect()))
    assert got == [("B", 2, 1), ("a", 2, 1), ("d", 0, 0), ("none", 0, 0)]


def test_reach_counts_of_many_handles(spark):
    """More handles than one row has bits for, in a ring with a few shortcuts."""
    pairs = [(f"h{i}", f"h{(i + step) % 150}") for i in range(150) for step in (1, 149, *([7] if i % 3 else []))]
    after = defaultdict(set)
    for a, b in pairs:
        after[a].add(b)
    want = {a: (len({c for b in after[a] for c in after[b]} | after[a] - {a}) - 1, len(after[a])) for a in after}
    handles = spark.createDataFrame([(a,) for a in after], "h string")
    got = {r[0]: (r[1], r[2]) for r in traversal.reach_counts(edges_df(spark, pairs), handles, 2).collect()}
    assert got == want


def test_finished_ranks_leave_no_scratch(spark, edges, exact_ranks):
    ws = Workspace.fresh(spark, "scratch_test")
    ranking.RankJob(edges, ws, iterations=3).run()  # stopped after three rounds
    _close(as_dict(ranking.pagerank(edges, workspace=ws)), exact_ranks)
    setup, = list_names(spark, ws.path("rank_state"))
    kept = {r for r in list_names(spark, ws.path("rank_state", setup))
            if any(committed(spark, ws.path("rank_state", setup, r, a))
                   for a in list_names(spark, ws.path("rank_state", setup, r)))}
    assert kept == {"round=0", "round=1", "round=2", "round=3", "round=20"}  # only its own rounds went
    fresh = Workspace.fresh(spark, "scratch_test")
    ranking.pagerank(edges, workspace=fresh, iterations=4)
    assert not [t for t in spark.catalog.listTables(fresh.database) if "adjacency" in t.name]
    # more rounds than before: the edge copy is written anew
    _close(as_dict(ranking.pagerank(edges, workspace=fresh)), exact_ranks)


def test_top_ranks_go_on_after_a_stop(spark, data_root, edges):
    folder = os.path.join(data_root, "sf0.001")
    want = rank_jobs.pagerank_top100(spark, folder).collect()
    ws = Workspace.fresh(spark, "top_test")
    ranking.RankJob(edges, ws, iterations=5).run()
    assert rank_jobs.pagerank_top100(spark, folder, ws).collect() == want
    assert rank_jobs.pagerank_top100(spark, folder, ws).collect() == want
    posts = Workspace.fresh(spark, "top_posts_test")
    first = extracted_jobs.tweets_pagerank_top100(spark, folder, posts).collect()
    assert extracted_jobs.tweets_pagerank_top100(spark, folder, posts).collect() == first


def test_shuffle_partitions_do_not_change_ranks(spark, edges, exact_ranks):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        _close(as_dict(ranking.pagerank(edges)), exact_ranks)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_trace_matches_rounds(edges):
    job = ranking.RankJob(edges, iterations=4)
    job.run()
    trace = {r["round"]: r for r in job.trace().collect()}
    assert sorted(trace) == [0, 1, 2, 3, 4]
    assert trace[0]["l1_change"] is None
    prev = None
    for k in range(5):
        ranks = as_dict(job.ranks(k))
        assert trace[k]["rank_sum"] == pytest.approx(sum(ranks.values()), rel=1e-9)
        if prev is not None:
            l1 = sum(abs(ranks[n] - prev[n]) for n in ranks)
            assert trace[k]["l1_change"] == pytest.approx(l1, rel=1e-9, abs=1e-15)
        prev = ranks
