"""Directed three-cycles of the mention graph.

A directed three-cycle is three different handles with edges a->b, b->c and
c->a over the distinct pairs that have both ends and are not loops.  A cycle
and its reverse are different cycles, so a fully mutual triple holds two.

Enumeration follows the degree ordering of Suri and Vassilvitskii ("Counting
Triangles and the Curse of the Last Reducer", WWW 2011): vertices are ordered
by (degree, handle), and each cycle is found once from its lowest vertex ``x``
as an out-edge ``x->y`` and an in-edge ``z->x`` toward higher vertices, closed
by a semi join on ``y->z``.  A vertex only pairs up neighbours that rank above
it, and a vertex has at most about sqrt(2E) such neighbours, so hubs never
produce an in-degree times out-degree blow-up and no task receives more than
O(E) candidate paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.operators.edges import simple_edges


def _ordered_edges(pairs: DataFrame) -> DataFrame:
    """Pairs annotated with the (degree, handle) order of both ends."""
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("node"))
    deg = ends.groupBy("node").agg(F.count(F.lit(1)).alias("deg"))
    ds = deg.select(F.col("node").alias("__s"), F.col("deg").alias("src_deg"))
    dd = deg.select(F.col("node").alias("__d"), F.col("deg").alias("dst_deg"))
    e = (pairs.join(ds, pairs["src"] == ds["__s"])
         .join(dd, pairs["dst"] == dd["__d"]))
    src_lower = (F.col("src_deg") < F.col("dst_deg")) | (
        (F.col("src_deg") == F.col("dst_deg")) & (F.col("src") < F.col("dst")))
    return e.select("src", "dst", src_lower.alias("src_lower"))


def cycles(edges: DataFrame, sample_fraction: float = 1.0, seed: int = 0) -> DataFrame:
    """Every directed three-cycle once as ``(x, y, z)``: x->y, y->z, z->x.

    ``x`` is the cycle's lowest vertex in degree order.  With
    ``sample_fraction`` below 1, only that share of the paths z->x->y, chosen
    by a hash, is looked up for its closing edge (used for estimates).
    """
    pairs = simple_edges(edges)
    e = _ordered_edges(pairs)
    up_out = e.where(F.col("src_lower")).select(F.col("src").alias("x"), F.col("dst").alias("y"))
    up_in = e.where(~F.col("src_lower")).select(F.col("dst").alias("x2"), F.col("src").alias("z"))
    wedges = up_out.join(up_in, up_out["x"] == up_in["x2"]).where(F.col("y") != F.col("z"))
    if sample_fraction < 1.0:
        wedges = wedges.where(F.pmod(F.xxhash64("x", "y", "z", F.lit(seed)), F.lit(1 << 30))
                              < int(sample_fraction * (1 << 30)))
    closing = pairs.select(F.col("src").alias("__y"), F.col("dst").alias("__z"))
    found = wedges.join(
        closing, (wedges["y"] == closing["__y"]) & (wedges["z"] == closing["__z"]), "left_semi")
    return found.select("x", "y", "z")


def directed_triangles(edges: DataFrame) -> DataFrame:
    """Each cycle once as ``(n1, n2, n3)`` with edges n1->n2->n3->n1.

    The row is the rotation whose handles are monotone: n1 < n2 < n3 when the
    cycle runs upward from its smallest handle, else n1 > n2 > n3.
    """
    c = cycles(edges)
    lo = F.least("x", "y", "z")
    hi = F.greatest("x", "y", "z")
    # successor of the smallest handle along the cycle
    succ_lo = F.when(F.col("x") == lo, F.col("y")).when(F.col("y") == lo, F.col("z")).otherwise(F.col("x"))
    mid = (F.when((F.col("x") != lo) & (F.col("x") != hi), F.col("x"))
           .when((F.col("y") != lo) & (F.col("y") != hi), F.col("y"))
           .otherwise(F.col("z")))
    upward = succ_lo == mid
    return c.select(
        F.when(upward, lo).otherwise(hi).alias("n1"),
        mid.alias("n2"),
        F.when(upward, hi).otherwise(lo).alias("n3"),
    )


def triangle_count(edges: DataFrame, unique_triples: bool = False) -> DataFrame:
    """One row: number of directed three-cycles.

    ``unique_triples`` counts handle triples carrying a cycle in either
    direction once.
    """
    c = cycles(edges)
    if unique_triples:
        c = c.select(F.sort_array(F.array("x", "y", "z")).alias("t")).distinct()
    return c.agg(F.count(F.lit(1)).alias("n_triangles"))


def triangles_per_user(edges: DataFrame) -> DataFrame:
    """Number of cycles through each handle that lies on at least one."""
    c = cycles(edges)
    return (c.select(F.explode(F.array("x", "y", "z")).alias("node"))
            .groupBy("node").agg(F.count(F.lit(1)).alias("n_triangles")))


def approx_triangle_count(edges: DataFrame, enough: int = 1500, seed: int = 0) -> DataFrame:
    """One row: an estimate of the number of directed three-cycles.

    A share of the candidate paths is looked up for its closing edge, eight
    times as many on each turn, until ``enough`` cycles are found: the error
    is then about one in the root of ``enough``.  A graph with fewer cycles
    ends with all paths, and so with the exact number.
    """
    fraction = 1 / 4096
    while True:
        found = cycles(edges, fraction, seed).count()
        if found >= enough or fraction == 1:
            return edges.sparkSession.range(1).select(F.lit(found / fraction).alias("n_triangles_estimate"))
        fraction = min(1.0, fraction * 8)
