"""Connected components agree with a plain-Python union-find."""

from __future__ import annotations

import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mentionflow.operators.components import component_sizes, connected_components
from mentionflow.plans.workspace import checkpoint_root
from mentionflow.sources.tables import read_edges
from tests.helpers import as_dict, edges_df


def union_find(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in pairs:
        for x in (s, d):
            if x is not None:
                parent.setdefault(x, x)
        if s is not None and d is not None:
            a, b = find(s), find(d)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: min(members) for members in groups.values() for x in members}


def test_real_edges(spark, data_root):
    edges = read_edges(spark, os.path.join(data_root, "sf0.001"))
    pairs = [(r["src"], r["dst"]) for r in edges.collect()]
    got = as_dict(connected_components(edges), value="component")
    assert got == union_find(pairs)


def test_long_chain(spark):
    # labels must travel 30 hops, from the smallest handle at one end
    names = [f"h{i:02d}" for i in range(31)]
    pairs = list(zip(names[1:], names[:-1]))
    comps = connected_components(edges_df(spark, pairs))
    assert set(as_dict(comps, value="component").values()) == {"h00"}
    assert [tuple(r) for r in component_sizes(comps).collect()] == [("h00", 31)]


def test_rounds_grow_with_the_logarithm(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    names = [f"h{i:04d}" for i in range(1001)]
    comps = connected_components(edges_df(spark, list(zip(names[1:], names[:-1]))))
    assert comps.where("component <> 'h0000'").count() == 0
    [folder] = [d for d in set(os.listdir(root)) - before if d.startswith("components-")]
    assert len(os.listdir(os.path.join(root, folder))) <= 14


NAMES = st.sampled_from(["a", "b", "c", "d", "e", "f", "A", None])


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(NAMES, NAMES), max_size=15))
def test_random_graphs(spark, pairs):
    got = as_dict(connected_components(edges_df(spark, pairs)), value="component")
    assert got == union_find(pairs)


def test_component_sizes_job(spark, data_root):
    from mentionflow.plans import graph_jobs

    folder = os.path.join(data_root, "sf0.001")
    pairs = [(r["src"], r["dst"]) for r in read_edges(spark, folder).collect()]
    labels = union_find(pairs)
    want = {}
    for label in labels.values():
        want[label] = want.get(label, 0) + 1
    got = {r["component"]: r["n_nodes"] for r in graph_jobs.component_sizes(spark, folder).collect()}
    assert got == want
