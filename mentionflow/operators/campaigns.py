"""Handles that together reach as many different people as possible.

Each place goes to the handle that adds most people to those reached so far.
A handle never adds more than its whole audience, so only handles with large
audiences need to be looked at: while the best of them adds more people than
any other handle has, the choice is certain.  When it isn't, handles with
smaller audiences join in.  Few edges of a large graph are therefore read more
than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.operators.edges import simple_edges
from mentionflow.plans.workspace import Workspace, new_token


def campaign_partners(edges: DataFrame, k: int = 20, workspace: Workspace | None = None) -> DataFrame:
    """``place, node, n_new, n_total``: up to ``k`` handles, the one that adds most people first.

    A handle's audience is everyone else who mentions it.  Ties go to the first
    handle in binary order.  There are fewer places when nobody is left to add.
    Rows with a NULL end, repeated rows and self-loops change nothing.
    """
    spark = edges.sparkSession
    ws = workspace or Workspace.fresh(spark, "campaign")
    pairs = ws.keep("pairs", simple_edges(edges))
    sizes = ws.keep("sizes", pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("size")))
    bound = (sizes.agg(F.max("size")).first()[0] or 0) // 4
    chosen: list[tuple[int, str, int, int]] = []
    open_pairs = _open_pairs(ws, pairs, sizes, bound, chosen)
    while len(chosen) < k:
        best = open_pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "dst").first()
        if best is None and bound == 0:
            break
        if best is None or best.n <= bound:
            # a handle outside has at most ``bound`` people, and may add as many as the best one here
            bound = min(bound // 4, best.n - 1 if best else bound)
            open_pairs = _open_pairs(ws, pairs, sizes, bound, chosen)
            continue
        chosen.append((len(chosen) + 1, best.dst, best.n, best.n + (chosen[-1][3] if chosen else 0)))
        reached = open_pairs.where(F.col("dst") == best.dst).select("src")
        open_pairs = ws.keep(f"open-{new_token()}", open_pairs.join(reached, "src", "left_anti"))
    return spark.createDataFrame(chosen, "place bigint, node string, n_new bigint, n_total bigint")


def _open_pairs(ws: Workspace, pairs: DataFrame, sizes: DataFrame, bound: int, chosen: list) -> DataFrame:
    """Pairs of the handles with over ``bound`` people, without the people whom the ``chosen`` reach."""
    large = pairs.join(sizes.where(F.col("size") > bound).select("dst"), "dst", "left_semi")
    if chosen:
        reached = pairs.where(F.col("dst").isin([c[1] for c in chosen])).select("src").distinct()
        large = large.join(reached, "src", "left_anti")
    return ws.keep(f"open-{new_token()}", large)
