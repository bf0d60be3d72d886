"""The core of a mention graph, and who talks towards it or is talked about from it.

Two handles are in one circle when each reaches the other.  The search for the
largest circle picks one well-connected handle in every part of the graph and
finds all that it reaches and all that reach it, in one go for both directions
and all parts.  What lies in both sets is its circle.  No other circle spans
two of the sets, so they are the parts of the next turn.  The search ends when
no part could hold a larger circle than the largest found; in graphs with a
clear core that is after the first turn.  A last search, over the whole graph,
starts from the core.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.operators.edges import simple_edges
from mentionflow.operators.traversal import bfs
from mentionflow.plans.workspace import Workspace


def mention_bowtie(edges: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """``node, part`` for every non-NULL handle: ``core``, ``in``, ``out`` or ``apart``.

    ``core`` is the circle with the most handles (on a tie the one that holds
    the first handle in binary order), ``in`` reaches it, ``out`` is reached
    from it.  NULL ends, repeated rows and self-loops connect nothing.
    """
    ws = workspace or Workspace.fresh(edges.sparkSession, "bowtie")
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).where("node is not null").distinct()
    whole = ws.keep("pairs", simple_edges(edges))
    pairs = whole.withColumn("part", F.lit(0).cast("long"))
    core = None
    for turn in range(1 << 30):
        pairs = ws.keep(f"ring-{turn}", _inner(pairs))
        ends = pairs.select(F.explode(F.array("src", "dst")).alias("node"), "part").distinct()
        largest = ends.groupBy("part").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0]
        if largest is None or (core and core.n > largest):
            break
        found = ws.keep(f"reached-{turn}", _both_ways(pairs, _pivots(pairs)))
        placed = ws.keep(f"parts-{turn}", ends.join(found, "node", "left").select(
            "node", "part", F.coalesce("after", F.lit(False)).alias("after"), F.coalesce("before", F.lit(False)).alias("before")))
        best = (placed.where("after and before").groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("first"))
                .orderBy(F.desc("n"), "first").first())
        if core is None or (-best.n, best.first) < (-core.n, core.first):
            core = best
        # equal hashes would only join two parts, which does no harm
        parts = placed.where("not (after and before)").select("node", F.xxhash64("part", "after", "before").alias("part"))
        pairs = _within(pairs, parts)
    if core is None:  # nobody reaches anybody who answers: each handle is a circle of its own
        start = nodes.agg(F.min("node").alias("node")).where("node is not null")
    else:
        start = edges.sparkSession.range(1).select(F.lit(core.first).alias("node"))
    reached = _both_ways(whole, start)
    part = (F.when(F.col("after") & F.col("before"), "core").when(F.col("before"), "in")
            .when(F.col("after"), "out").otherwise("apart"))
    return nodes.join(reached, "node", "left").select("node", part.alias("part"))


def _inner(pairs: DataFrame) -> DataFrame:
    """Pairs whose ends both have somebody before and after them; the others are in no circle with anybody."""
    for near, far in (("src", "dst"), ("dst", "src")):
        others = pairs.select(F.col(far).alias("__end")).distinct()
        pairs = pairs.join(others, pairs[near] == others["__end"], "left_semi")
    return pairs


def _pivots(pairs: DataFrame) -> DataFrame:
    """The handle of each part with the most pairs in its rarer direction, the last in binary order on a tie."""
    degrees = pairs.select("part", F.explode(F.array(
        F.struct(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i")),
        F.struct(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i")))).alias("x")).groupBy("part", "x.node").agg(
            F.least(F.sum("x.o"), F.sum("x.i")).alias("n"))
    return degrees.groupBy("part").agg(F.max(F.struct("n", "node"))["node"].alias("node")).select("node")


def _both_ways(pairs: DataFrame, starts: DataFrame) -> DataFrame:
    """``node, after, before``: whether a handle is reached from one of ``starts``, and whether it reaches one.

    Both directions are one search, in a graph that holds every handle twice.
    ``pairs`` has no repeated row.
    """
    after, before = F.lit(">"), F.lit("<")
    twice = pairs.select(F.explode(F.array(
        F.struct(F.concat(after, "src").alias("src"), F.concat(after, "dst").alias("dst")),
        F.struct(F.concat(before, "dst").alias("src"), F.concat(before, "src").alias("dst")))).alias("x")).select("x.*")
    found = bfs(twice, starts.select(F.explode(F.array(F.concat(after, "node"), F.concat(before, "node"))).alias("node")), None,
                distinct=True)
    return found.groupBy(F.expr("substr(node, 2)").alias("node")).agg(
        F.max(F.col("node").startswith(">")).alias("after"), F.max(F.col("node").startswith("<")).alias("before"))


def _within(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs with both ends in one of ``parts`` (``node, part``)."""
    of_src = parts.select(F.col("node").alias("src"), "part")
    of_dst = parts.select(F.col("node").alias("dst"), F.col("part").alias("other"))
    return pairs.drop("part").join(of_src, "src").join(of_dst, "dst").where("part = other").select("src", "dst", "part")
