"""Weakly connected components of a graph of links.

Every node gets the smallest node of its component as its label.  Links are
rewired in alternating steps: first every node ties its larger neighbours to
its smallest one (large star), then its smaller neighbours and itself (small
star).  Both steps keep components whole, and each shortens the longest chain
of links by a constant factor, so the number of rounds grows with the
logarithm of a component's diameter.  In the end every component is a star
around its smallest node.  No step holds all links of a node in one task: the
smallest neighbour is a partial aggregate, and a node with many links meets it
in a join that adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mentionflow.plans.workspace import checkpoint_root, new_token


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component``: each non-NULL handle with its component's smallest handle.

    Rows with a NULL end connect nothing.
    """
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).where("node is not null").distinct()
    labels = component_labels(edges.select("src", "dst")).withColumnRenamed("node", "linked")
    return nodes.join(labels, nodes["node"] == labels["linked"], "left").select(
        "node", F.coalesce("component", "node").alias("component"))


def component_labels(links: DataFrame) -> DataFrame:
    """``node, component`` of every node that a row of the two-column table ``links`` ties to another one."""
    spark = links.sparkSession
    folder = f"{checkpoint_root(spark)}/components-{new_token()}"
    a, b = (F.col(c) for c in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near")).distinct()
    before, turn = None, 0
    while True:
        seen = Observation(f"links-{new_token()}")
        stars.observe(seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "near")).alias("hash")).write.parquet(
            f"{folder}/{turn}")
        stars = spark.read.parquet(f"{folder}/{turn}")
        if seen.get == before:
            return stars.withColumnRenamed("near", "component")
        before, turn = seen.get, turn + 1
        stars = _small_star(_large_star(stars))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("near", "node"))
    low = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("low"))
    return both.where("near > node").join(low, "node").select(F.col("near").alias("node"), F.col("low").alias("near")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    low = links.groupBy("node").agg(F.min("near").alias("low"))
    others = links.join(low, "node").where("near != low").select(F.col("near").alias("node"), F.col("low").alias("near"))
    return low.withColumnRenamed("low", "near").union(others).distinct()


def component_sizes(components: DataFrame) -> DataFrame:
    """``component, n_nodes`` for every component."""
    return components.groupBy("component").agg(F.count(F.lit(1)).alias("n_nodes"))
