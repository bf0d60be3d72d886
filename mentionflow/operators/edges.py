"""Building and describing the mention graph's edge list.

Edges are ``(src, dst)`` string pairs.  The raw edge list may repeat pairs and
hold NULL ends; each operator says which rows it counts.  Distinct-pair
operators aggregate on both columns, so even a handle that sends or receives a
large share of all mentions spreads across many tasks, and Spark combines
duplicates map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import first_mention


def mention_edges(tweets: DataFrame, drop_unmatched: bool = False,
                  author: str = "twitter_username", text: str = "text") -> DataFrame:
    """Distinct (author, first mentioned handle) pairs.

    Only texts containing '@' take part.  A text with '@' but no handle gives
    a ``(src, NULL)`` edge unless ``drop_unmatched`` is set.  NULL authors are
    kept as their own value; repeated pairs collapse to one edge.
    """
    edges = (
        tweets.where(F.col(text).contains("@"))
        .select(F.col(author).alias("src"), first_mention(text).alias("dst"))
    )
    if drop_unmatched:
        edges = edges.where(F.col("dst").isNotNull())
    return edges.distinct()


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every distinct value found in ``src`` or ``dst``; NULL is one vertex."""
    return (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )


def vertex_count(edges: DataFrame) -> DataFrame:
    """One row: the number of vertices, NULL counted once if present."""
    return graph_vertices(edges).agg(F.count(F.lit(1)).alias("n_vertices"))


def edge_weights(edges: DataFrame) -> DataFrame:
    """Distinct pairs with the number of rows holding each (NULL equals NULL)."""
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_rows"))


def edge_quality_report(edges: DataFrame) -> DataFrame:
    """One row of counts that describe a delivered edge list."""
    rows = edges.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("src").isNull()).alias("n_null_src"),
        F.count_if(F.col("dst").isNull()).alias("n_null_dst"),
        F.count_if(F.col("src") == F.col("dst")).alias("n_self_loops"),
    )
    pairs = edges.select("src", "dst").distinct().agg(F.count(F.lit(1)).alias("n_pairs"))
    verts = vertex_count(edges)
    return (
        rows.crossJoin(pairs).crossJoin(verts)
        .select(
            "n_rows", "n_pairs",
            (F.col("n_rows") - F.col("n_pairs")).alias("n_repeated"),
            "n_null_src", "n_null_dst", "n_self_loops", "n_vertices",
        )
    )


def orient_edges(edges: DataFrame) -> DataFrame:
    """Edges with both ends, no self-loops, flagged by direction.

    ``ascending`` is true when ``dst`` sorts after ``src`` in binary string
    order.  Repeated rows stay repeated.
    """
    return (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                    & (F.col("src") != F.col("dst")))
        .select("src", "dst", (F.col("dst") > F.col("src")).alias("ascending"))
    )


def simple_edges(edges: DataFrame) -> DataFrame:
    """Distinct pairs with both ends present and different ends."""
    return (
        edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                    & (F.col("src") != F.col("dst")))
        .select("src", "dst").distinct()
    )


def reciprocal_mentions(edges: DataFrame) -> DataFrame:
    """Unordered pairs of different handles that mention each other.

    Each row is written with ``user_a < user_b``.  One aggregation on the
    unordered pair checks that both directions occur.
    """
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                    & (F.col("src") != F.col("dst")))
    return (
        e.select(
            F.least("src", "dst").alias("user_a"),
            F.greatest("src", "dst").alias("user_b"),
            (F.col("src") < F.col("dst")).alias("forward"),
        )
        .groupBy("user_a", "user_b")
        .agg(F.min("forward").alias("lo"), F.max("forward").alias("hi"))
        .where(F.col("lo") != F.col("hi"))
        .select("user_a", "user_b")
    )


def reciprocity(edges: DataFrame) -> DataFrame:
    """Per handle: distinct mention targets, how many mention it back, and the share.

    Counts distinct pairs with both ends present and different ends; handles
    without such an outgoing pair have no row.  Each unordered pair is
    aggregated once, then credited to both of its handles.
    """
    e = simple_edges(edges)
    pairs = (e.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
                      (F.col("src") < F.col("dst")).alias("forward"))
             .groupBy("a", "b")
             .agg(F.max(F.col("forward").cast("int")).alias("ab"),
                  F.max((~F.col("forward")).cast("int")).alias("ba")))
    mutual = (F.col("ab") + F.col("ba")) == 2
    per = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.col("ab").alias("t"), mutual.cast("int").alias("m")),
        F.struct(F.col("b").alias("node"), F.col("ba").alias("t"), mutual.cast("int").alias("m")),
    )).alias("x")).select("x.*").where(F.col("t") == 1)
    return per.groupBy("node").agg(
        F.count(F.lit(1)).alias("n_targets"), F.sum("m").cast("long").alias("n_mutual")
    ).select("node", "n_targets", "n_mutual",
             (F.col("n_mutual") / F.col("n_targets")).alias("reciprocity"))


def cohort_edges(edges: DataFrame, users: DataFrame, user_col: str = "twitter_username") -> DataFrame:
    """Edge rows whose ``src`` is one of ``users``; repeats kept.

    A semi join never multiplies rows, so users listed several times change
    nothing.
    """
    u = users.select(F.col(user_col).alias("__u"))
    return edges.join(u, edges["src"] == u["__u"], "left_semi")


def new_pairs(existing: DataFrame, candidate: DataFrame) -> DataFrame:
    """Distinct pairs of ``candidate`` that ``existing`` lacks (NULL equals NULL)."""
    c = candidate.select("src", "dst").distinct()
    e = existing.select(F.col("src").alias("__s"), F.col("dst").alias("__d"))
    return c.join(e, c["src"].eqNullSafe(e["__s"]) & c["dst"].eqNullSafe(e["__d"]), "left_anti")


def append_new_pairs(spark, table: str, candidate: DataFrame) -> None:
    """Append to edge table ``table`` only the pairs it does not hold yet."""
    new_pairs(spark.table(table), candidate).write.insertInto(table)
