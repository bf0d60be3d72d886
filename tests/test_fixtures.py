"""Exact results on small hand-made inputs."""

from __future__ import annotations

from fractions import Fraction

import pytest

from mentionflow.operators import (
    degrees,
    edges as edge_ops,
    engagement,
    ranking,
    search,
    traversal,
    triangles,
)
from tests.conftest import rows
from tests.helpers import as_dict, edges_df

# The 8-vertex, 18-edge demonstration graph; D is the only sink.
DEMO_EDGES = [
    ("A", "B"), ("A", "E"), ("B", "C"), ("C", "D"), ("E", "F"), ("F", "D"),
    ("A", "F"), ("B", "E"), ("B", "F"), ("A", "G"), ("B", "G"), ("F", "G"),
    ("H", "A"), ("G", "H"), ("H", "C"), ("H", "D"), ("E", "H"), ("F", "H"),
]

# Made-up posts, one per case worth checking (NULL likes, bare '@', e-mail
# host, trailing dot, upper-case handle, NULL text, ...).
POSTS = [
    (1, "ann", "Mon Jan 01 2024", 10, "going live at www.twitch.tv/ann @bob"),
    (2, "ann", "Tue Jan 02 2024", 30, "@cat thanks, cc @dan"),
    (3, "bob", "Mon Jan 01 2024", 40, "@cat hello"),
    (4, "bob", "Wed Jan 03 2024", 20, "@ann Going Live www.twitch.tv/bob"),
    (5, "cat", "Tue Jan 02 2024", 50, "@ann www.twitch.tv/cat going live"),
    (6, "cat", "Wed Jan 03 2024", None, "@bob going live wwwXtwitch"),
    (7, "cat", "Sat Jan 06 2024", 10, "@cat note to self"),
    (8, "dan", "Mon Jan 01 2024", 1, "@ann hi"),
    (9, "dan", "Mon Jan 01 2024", 3, "@ann hi again"),
    (10, "dan", "Thu Jan 04 2024", 2, "meet @ noon"),
    (11, "dan", "Thu Jan 04 2024", 2, "bye @eve."),
    (12, "eve", "Fri Jan 05 2024", 0, "hi @ there @dan"),
    (13, "eve", "Sun Jan 07 2024", 0, "no mention"),
    (14, "fay", "Fri Jan 05 2024", 5, "mail fay@example.com"),
    (15, "fay", "Sat Jan 06 2024", 5, "@Ann hi"),
    (16, "gus", "Sun Jan 07 2024", 4, None),
]
POSTS_SCHEMA = "id bigint, twitter_username string, create_time string, like_num bigint, text string"


@pytest.fixture(scope="module")
def demo(spark):
    return edges_df(spark, DEMO_EDGES)


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame(POSTS, POSTS_SCHEMA)


@pytest.fixture(scope="module")
def post_edges(posts):
    return edge_ops.mention_edges(posts).cache()


def test_demo_degrees_and_triangles(demo):
    assert rows(degrees.max_degrees(demo)) == [(3, 4)]
    assert rows(triangles.directed_triangles(demo)) == [("A", "E", "H"), ("A", "F", "H"), ("A", "G", "H")]
    assert rows(triangles.triangle_count(demo)) == [(3,)]


def test_demo_ranks(demo):
    one = as_dict(ranking.pagerank(demo, iterations=1))
    expected = {"A": Fraction(1, 24), "B": Fraction(1, 32), "C": Fraction(7, 96), "D": Fraction(1, 3),
                "E": Fraction(1, 16), "F": Fraction(1, 8), "G": Fraction(5, 48), "H": Fraction(11, 48)}
    for node, value in expected.items():
        assert one[node] == pytest.approx(float(value), rel=1e-12)
    twenty = as_dict(ranking.pagerank(demo, iterations=20))
    expected20 = {"A": 0.000086808, "B": 0.000031392, "C": 0.000098190, "D": 0.999408564,
                  "E": 0.000042775, "F": 0.000073781, "G": 0.000078392, "H": 0.000180098}
    for node, value in expected20.items():
        assert twenty[node] == pytest.approx(value, abs=1e-9)


def test_demo_hops(spark, demo):
    hops = as_dict(traversal.bfs(demo, "A", 5), value="distance")
    assert hops == {"A": 0, "B": 1, "E": 1, "F": 1, "G": 1, "C": 2, "D": 2, "H": 2}
    assert as_dict(traversal.bfs(demo, "D", 5), value="distance") == {"D": 0}
    assert as_dict(traversal.bfs(demo, "C", 5), value="distance") == {"C": 0, "D": 1}
    assert as_dict(traversal.bfs(demo, "nobody", None), value="distance") == {"nobody": 0}


def test_keyword_search(posts):
    assert rows(search.keyword_search(posts), "id") == [(1,), (5,)]


def test_best_weekday(posts):
    assert rows(engagement.best_weekday(posts, 1)) == [("Tue", 40.0)]
    seven = [(r["day"], r["avg_likes"]) for r in
             engagement.best_weekday(posts, 7, with_rank=True).orderBy("rank").collect()]
    assert seven == [("Tue", 40.0), ("Wed", 20.0), ("Mon", 13.5), ("Sat", 7.5), ("Fri", 2.5),
                     ("Sun", 2.0), ("Thu", 2.0)]


def test_mention_edges(post_edges):
    assert rows(post_edges) == rows(post_edges.sparkSession.createDataFrame([
        ("ann", "bob"), ("ann", "cat"), ("bob", "ann"), ("bob", "cat"), ("cat", "ann"),
        ("cat", "bob"), ("cat", "cat"), ("dan", "ann"), ("dan", "eve."), ("dan", None),
        ("eve", "dan"), ("fay", "Ann"), ("fay", "example.com")], "src string, dst string"))


def test_post_degrees(post_edges):
    assert as_dict(degrees.in_degree(post_edges), value="in_degree") == {
        "ann": 3, "cat": 3, "bob": 2, "dan": 1, "eve.": 1, "Ann": 1, "example.com": 1, None: 1}
    assert as_dict(degrees.out_degree(post_edges), value="out_degree") == {
        "cat": 3, "ann": 2, "bob": 2, "dan": 2, "fay": 2, "eve": 1}
    assert rows(degrees.max_degrees(post_edges)) == [(3, 3)]


def test_popularity(posts, post_edges):
    likes = as_dict(engagement.user_avg_likes(posts), key="twitter_username", value="avg_likes")
    assert likes == {"ann": 20, "bob": 30, "cat": 30, "dan": 2, "eve": 0, "fay": 5, "gus": 4}
    assert rows(engagement.popular_users(posts, post_edges)) == [("ann",), ("bob",), ("cat",)]
    assert rows(engagement.unpopular_users(posts, post_edges)) == [("dan",)]
    p = engagement.popular_mention_probability(posts, post_edges).collect()[0][0]
    assert p == pytest.approx(1 / 3)
    q = engagement.popular_mention_probability(posts, post_edges, drop_unmatched=True).collect()[0][0]
    assert q == pytest.approx(1 / 2)


def test_post_triangles(post_edges):
    assert rows(triangles.directed_triangles(post_edges)) == [("ann", "bob", "cat"), ("cat", "bob", "ann")]
    assert rows(triangles.triangle_count(post_edges)) == [(2,)]
    assert rows(triangles.triangle_count(post_edges, unique_triples=True)) == [(1,)]


def test_post_vertices_and_ranks(post_edges):
    verts = rows(edge_ops.graph_vertices(post_edges))
    assert len(verts) == 10 and (None,) in verts and ("gus",) not in verts
    ranks = as_dict(ranking.pagerank(post_edges))
    expected = {"eve.": 1.666667, "cat": 1.571429, "Ann": 1.5, "example.com": 1.5, "ann": 1.047619,
                "bob": 1.047619, None: 1.0, "dan": 0.0, "eve": 0.0, "fay": 0.0}
    for node, value in expected.items():
        assert ranks[node] * 10 == pytest.approx(value, abs=1e-6)
    assert sum(ranks.values()) == pytest.approx(0.933333, abs=1e-6)


def test_post_hops(post_edges):
    assert as_dict(traversal.bfs(post_edges, "eve", 5), value="distance") == {
        "eve": 0, "dan": 1, "ann": 2, "eve.": 2, "bob": 3, "cat": 3}


def test_empty_graph(spark, posts):
    empty = edges_df(spark, [])
    assert degrees.max_degrees(empty).count() == 0
    assert ranking.pagerank(empty).count() == 0
    assert rows(triangles.triangle_count(empty)) == [(0,)]
    assert rows(engagement.popular_mention_probability(posts, empty)) == [(None,)]
    assert as_dict(traversal.bfs(empty, "a", 5), value="distance") == {"a": 0}
    assert rows(edge_ops.edge_quality_report(empty)) == [(0, 0, 0, 0, 0, 0, 0)]


def test_null_destination_wins_in_degree(spark):
    e = edges_df(spark, [("a", None), ("b", None), ("a", "b")])
    assert rows(degrees.max_degrees(e)) == [(2, 1)]


def test_transitive_triple_is_no_cycle(spark):
    assert rows(triangles.triangle_count(edges_df(spark, [("a", "b"), ("b", "c"), ("a", "c")]))) == [(0,)]
    assert rows(triangles.directed_triangles(edges_df(spark, [("c", "b"), ("b", "a"), ("a", "c")]))) == [
        ("c", "b", "a")]


def test_oscillating_ranks(spark):
    e = edges_df(spark, [("a", "b"), ("b", "a"), ("c", "a")])
    for n, want in [(1, (2 / 3, 1 / 3, 0)), (2, (1 / 3, 2 / 3, 0)), (3, (2 / 3, 1 / 3, 0))]:
        r = as_dict(ranking.pagerank(e, iterations=n))
        assert (r["a"], r["b"], r["c"]) == pytest.approx(want, abs=1e-12)


def test_repeated_edges_count_for_ranks(spark):
    e = edges_df(spark, [("a", "b"), ("a", "b"), ("a", "c")])
    assert as_dict(degrees.in_degree(e), value="in_degree")["b"] == 2
    r = as_dict(ranking.pagerank(e, iterations=1))
    assert (r["a"], r["b"], r["c"]) == pytest.approx((0, 5 / 9, 4 / 9), abs=1e-12)


def test_one_round_by_updates_matches_recurrence(demo):
    stepped = as_dict(ranking.pagerank_one_round(demo))
    direct = as_dict(ranking.pagerank(demo, iterations=1))
    for node in direct:
        assert stepped[node] == pytest.approx(direct[node], rel=1e-12)
