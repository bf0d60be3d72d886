"""The largest circle and its surroundings agree with plain reachability."""

from __future__ import annotations

import os
import random

from mentionflow.operators.bowtie import mention_bowtie
from mentionflow.sources.tables import read_edges
from tests.helpers import as_dict, edges_df


def reach(neighbours, start):
    seen, todo = {start}, [start]
    while todo:
        for x in neighbours.get(todo.pop(), ()):
            if x not in seen:
                seen.add(x)
                todo.append(x)
    return seen


def plain_bowtie(pairs):
    ahead, behind = {}, {}
    for s, d in pairs:
        if s is not None and d is not None:
            ahead.setdefault(s, set()).add(d)
            behind.setdefault(d, set()).add(s)
    nodes = {x for p in pairs for x in p if x is not None}
    left, core = set(nodes), set()
    while left:
        first = min(left)
        circle = reach(ahead, first) & reach(behind, first)
        left -= circle
        if len(circle) > len(core):  # the first handle comes first, so ties stay with it
            core = circle
    if not nodes:
        return {}
    after, before = reach(ahead, min(core)), reach(behind, min(core))
    return {x: "core" if x in core else "in" if x in before else "out" if x in after else "apart" for x in nodes}


def check(spark, pairs):
    assert as_dict(mention_bowtie(edges_df(spark, pairs)), value="part") == plain_bowtie(pairs)


def test_real_edges(spark, data_root):
    pairs = [tuple(r) for r in read_edges(spark, os.path.join(data_root, "sf0.001")).collect()]
    check(spark, pairs)


def test_core_away_from_the_busiest_handle(spark):
    # the busiest handle sits in a circle of two; the core is a ring of five beyond it
    pairs = [("hub", f"x{i}") for i in range(9)] + [(f"y{i}", "hub") for i in range(9)] + [("hub", "z"), ("z", "hub")]
    ring = [(f"r{i}", f"r{(i + 1) % 5}") for i in range(5)]
    check(spark, pairs + ring + [("z", "r0"), ("a", None), (None, "b"), ("c", "c")])


def test_ties_and_graphs_without_circles(spark):
    check(spark, [("d", "c"), ("c", "d"), ("b", "a"), ("a", "b"), ("a", "c")])
    check(spark, [("b", "c"), ("c", "d"), ("a", "c")])
    check(spark, [(None, None)])


def test_random_graphs(spark):
    draw = random.Random(3)
    for n, m in ((12, 16), (30, 40)):
        names = [f"h{i:02d}" for i in range(n)]
        check(spark, [(draw.choice(names), draw.choice(names)) for _ in range(m)])
