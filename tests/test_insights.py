"""Distances, shared audiences and suggestions agree with plain counting."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mentionflow.operators.neighbours import audience_overlap, join_in_groups, recommendations
from tests.helpers import edges_df


def all_distances(pairs):
    """Number of ordered pairs of different handles with a path, and their mean distance."""
    ahead = {}
    for s, d in pairs:
        if s is not None and d is not None:
            ahead.setdefault(s, set()).add(d)
    found = []
    for start in ahead:
        seen, level, hops = {start}, {start}, 0
        while level:
            level = {y for x in level for y in ahead.get(x, ())} - seen
            seen |= level
            hops += 1
            found += [hops] * len(level)
    return len(found), sum(found) / len(found) if found else None


def most_joined(df):
    """Rows of the largest join of a table that was collected."""
    def of(plan):
        if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            plan = plan.executedPlan()
        if hasattr(plan, "plan") and plan.getClass().getSimpleName().endswith("QueryStageExec"):
            plan = plan.plan()
        own = plan.metrics().get("numOutputRows") if "Join" in plan.nodeName() else None
        children = plan.children()
        return max([own.get().value() if own is not None and own.isDefined() else 0, *(of(children.apply(i)) for i in range(children.size()))])

    return of(df._jdf.queryExecution().executedPlan())


def test_hubs_are_split_without_loss(spark):
    # everybody mentions the hub and the hub mentions everybody
    pairs = [(f"a{i}", "hub") for i in range(40)] + [("hub", f"b{i}") for i in range(30)]
    edges = edges_df(spark, pairs)
    got = recommendations(edges, k=100, pairs_per_group=50)
    assert {tuple(r) for r in got.collect()} == {(f"a{i}", f"b{j}", 1) for i in range(40) for j in range(30)}
    fans = edges_df(spark, [(f"f{i}", f"u{j}") for i in range(4) for j in range(25)])
    got = audience_overlap(fans, pairs_per_group=50)
    assert got.count() == 25 * 24 // 2 and got.where("n_shared = 4 and overlap = 1 and user_a < user_b").count() == 300
    joined = join_in_groups(edges.withColumnRenamed("src", "x"), edges.select("dst", F.col("src").alias("y")), ["dst"], 50)
    assert joined.count() == 40 * 40 + 30


def test_audiences_at_the_bounds(spark):
    def fans(user, first, last):
        return [(f"f{i:03d}", user) for i in range(first, last)]

    # one fifth exactly, just below it, and only two in common
    pairs = fans("all", 0, 25) + fans("five", 0, 5) + fans("four", 0, 4) + fans("x", 50, 53) + fans("y", 51, 54)
    got = {(r.user_a, r.user_b): (r.n_shared, r.overlap) for r in audience_overlap(edges_df(spark, pairs)).collect()}
    assert got == {("all", "five"): (5, 0.2), ("five", "four"): (4, 0.8)}
