"""Random graphs: results agree with plain-Python brute force."""

from __future__ import annotations

from collections import Counter, deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mentionflow.operators import degrees, ranking, traversal, triangles
from tests.helpers import as_dict, edges_df

NAMES = st.sampled_from(["a", "b", "c", "d", "e", "A", "B", None])
GRAPHS = st.lists(st.tuples(NAMES, NAMES), min_size=0, max_size=25)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_cycles(pairs):
    e = {(s, d) for s, d in pairs if s is not None and d is not None and s != d}
    found = set()
    for a, b in e:
        for b2, c in e:
            if b2 == b and c != a and (c, a) in e:
                rot = min([(a, b, c), (b, c, a), (c, a, b)])
                found.add(rot)
    return len(found)


def brute_ranks(pairs, rounds):
    verts = {x for p in pairs for x in p}
    n = len(verts)
    rank = {v: 1.0 / n for v in verts}
    d = Counter(s for s, _ in pairs)
    for _ in range(rounds):
        new = {v: (rank[v] if d[v] == 0 else 0.0) for v in verts if v is not None}
        for s, t in pairs:
            if s is not None and t is not None:
                new[t] += rank[s] / d[s]
        if None in verts:
            new[None] = 1.0 / n
        rank = new
    return rank


def brute_hops(pairs, start, limit):
    adj = {}
    for s, t in pairs:
        if s is not None and t is not None:
            adj.setdefault(s, set()).add(t)
    dist = {start: 0}
    q = deque([start])
    while q:
        u = q.popleft()
        if limit is not None and dist[u] >= limit:
            continue
        for v in adj.get(u, ()):
            if v not in dist:
                dist[v] = dist[u] + 1
                q.append(v)
    return dist


@SETTINGS
@given(GRAPHS)
def test_triangles(spark, pairs):
    assert triangles.triangle_count(edges_df(spark, pairs)).first()[0] == brute_cycles(pairs)


@SETTINGS
@given(GRAPHS)
def test_ranks(spark, pairs):
    got = as_dict(ranking.pagerank(edges_df(spark, pairs), iterations=3, split_rows=2))
    want = brute_ranks(pairs, 3) if pairs else {}
    assert got.keys() == want.keys()
    for k in want:
        assert abs(got[k] - want[k]) <= 1e-12


@SETTINGS
@given(GRAPHS, st.sampled_from(["a", "b", "z"]))
def test_hops(spark, pairs, start):
    got = as_dict(traversal.bfs(edges_df(spark, pairs), start, 2), value="distance")
    assert got == brute_hops(pairs, start, 2)


@SETTINGS
@given(GRAPHS)
def test_degree_table(spark, pairs):
    got = {r["node"]: (r["in_degree"], r["out_degree"])
           for r in degrees.degree_table(edges_df(spark, pairs)).collect()}
    want = {}
    for s, t in pairs:
        if t is not None:
            i, o = want.get(t, (0, 0))
            want[t] = (i + (s is not None), o)
        if s is not None:
            i, o = want.get(s, (0, 0))
            want[s] = (i, o + (t is not None))
    assert got == want
