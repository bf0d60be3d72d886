"""Degree statistics of the mention graph.

In-degree of a handle counts edge rows that point at it from a non-NULL
source; out-degree counts rows that leave it toward a non-NULL destination.
Repeated rows count each time.  All operators are single aggregations with
map-side partial counts, so a handle holding a large share of the rows costs
one partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_degree(edges: DataFrame) -> DataFrame:
    """``node, in_degree`` for every distinct ``dst`` (NULL is a value)."""
    return edges.groupBy(F.col("dst").alias("node")).agg(F.count("src").alias("in_degree"))


def out_degree(edges: DataFrame) -> DataFrame:
    """``node, out_degree`` for every distinct ``src`` (NULL is a value)."""
    return edges.groupBy(F.col("src").alias("node")).agg(F.count("dst").alias("out_degree"))


def _top1(df: DataFrame, value: str, node: str) -> DataFrame:
    # Sort-plus-limit plans as a top-k: each task keeps one candidate row.
    return df.orderBy(F.desc(value), F.asc_nulls_last(node)).limit(1)


def max_degrees(edges: DataFrame, with_nodes: bool = False) -> DataFrame:
    """One row with the largest in-degree and out-degree; none for no edges.

    ``with_nodes`` adds the handles holding them, ties going to the smallest
    non-NULL handle.
    """
    ind = _top1(in_degree(edges), "in_degree", "node").select(
        F.col("in_degree").alias("max_indegree"), F.col("node").alias("in_node"))
    outd = _top1(out_degree(edges), "out_degree", "node").select(
        F.col("out_degree").alias("max_outdegree"), F.col("node").alias("out_node"))
    both = ind.crossJoin(outd)
    if with_nodes:
        return both.select("max_indegree", "in_node", "max_outdegree", "out_node")
    return both.select("max_indegree", "max_outdegree")


def degree_table(edges: DataFrame) -> DataFrame:
    """In- and out-degree side by side for every non-NULL handle.

    Both counts come from one aggregation over the rows seen from both ends,
    instead of a full outer join of two aggregates.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("dst").alias("node"),
                         F.col("src").isNotNull().cast("long").alias("i"),
                         F.lit(0).cast("long").alias("o")),
                F.struct(F.col("src").alias("node"),
                         F.lit(0).cast("long").alias("i"),
                         F.col("dst").isNotNull().cast("long").alias("o")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        ends.where(F.col("node").isNotNull())
        .groupBy("node")
        .agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))
    )


def in_degree_histogram(edges: DataFrame) -> DataFrame:
    """How many non-NULL handles have each in-degree."""
    return (
        in_degree(edges).where(F.col("node").isNotNull())
        .groupBy("in_degree").agg(F.count(F.lit(1)).alias("n_nodes"))
    )


def sink_users(edges: DataFrame) -> DataFrame:
    """Non-NULL handles that are never the ``src`` of any row."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(True).alias("sends")),
                F.struct(F.col("dst").alias("node"), F.lit(False).alias("sends")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        ends.where(F.col("node").isNotNull())
        .groupBy("node").agg(F.max("sends").alias("sends"))
        .where(~F.col("sends"))
        .select("node")
    )


def top_in_degree(edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned values, ties to the smaller handle, NULL last."""
    return in_degree(edges).orderBy(F.desc("in_degree"), F.asc_nulls_last("node")).limit(k)


def ranked(df: DataFrame, order_cols) -> DataFrame:
    """Number the rows of a small, already limited frame from 1."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("long"))
