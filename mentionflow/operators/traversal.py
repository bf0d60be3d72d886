"""Breadth-first hop distances over the mention graph.

Edges are followed from ``src`` to ``dst``; rows with a NULL end are never
followed and repeated rows change nothing.  The search is level-synchronous:
round ``k`` joins the vertices first reached at distance ``k`` (the
frontier) to the edge list and keeps the destinations not reached before.

``HopSearch`` lays the distinct edges out once as a salted, bucketed table
(see ``mentionflow.plans.adjacency``), so each round shuffles only the
frontier and the newly reached vertices, never the edge list, and a handle
with a huge out-list is split over many tasks.  Reached vertices are appended
to a distances table partitioned by distance and bucketed by (origin, node):
reading the frontier prunes to one partition, the check against vertices
reached before reads the table in place without a shuffle, and every round's
output is already saved, so lineage never grows.  Many searches can run at once, one per ``origin``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mentionflow.plans.adjacency import (
    DEFAULT_SPLIT_ROWS,
    ROWS_PER_BUCKET,
    buckets_for,
    num_buckets,
    replicate,
    salt_of,
    write_bucketed,
)
from mentionflow.plans.workspace import Workspace, checkpoint_root, new_token


def expand_frontier(edges: DataFrame, distances: DataFrame, level: int) -> DataFrame:
    """Vertices first reached from the ``level`` frontier, at ``level + 1``.

    ``distances`` holds ``node, distance`` of every vertex reached so far.
    """
    frontier = distances.where(F.col("distance") == F.lit(level)).select(F.col("node").alias("__f"))
    visited = distances.where(F.col("node").isNotNull()).select(F.col("node").alias("__v"))
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    reached = e.join(frontier, e["src"] == frontier["__f"], "left_semi").select(
        F.col("dst").alias("node")).distinct()
    fresh = reached.join(visited, reached["node"] == visited["__v"], "left_anti")
    return fresh.select("node", F.lit(level + 1).cast("long").alias("distance"))


class HopSearch:
    """Level-synchronous search over a bucketed copy of the distinct edges.

    ``distinct`` tells that ``edges`` has no repeated row and no NULL end, so
    that they needn't be compared with each other.
    """

    def __init__(self, edges: DataFrame, workspace: Workspace | None = None,
                 split_rows: int = DEFAULT_SPLIT_ROWS, rows_per_bucket: int = ROWS_PER_BUCKET, distinct: bool = False):
        self.spark: SparkSession = edges.sparkSession
        self.ws = workspace or Workspace.fresh(self.spark, "hops")
        token = new_token()
        pairs = edges.select("src", "dst")
        if not distinct:
            pairs = pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
        fan = pairs.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("n"))
        self.vertex_table = self.ws.name(f"hop_vertices_{token}")
        counted = Observation(f"hop_edges_{token}")
        (fan.observe(counted, F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
         .select("node", buckets_for(F.col("n"), split_rows).alias("buckets"))
         .write.saveAsTable(self.vertex_table))
        v = self.spark.table(self.vertex_table)
        vs = v.select(F.col("node").alias("__s"), F.col("buckets").alias("__b"))
        vd = v.select(F.col("node").alias("__t"), F.col("buckets").alias("__db"))
        adj = (pairs.join(vs, pairs["src"] == vs["__s"])
               .join(vd, pairs["dst"] == vd["__t"], "left")
               .select("src", salt_of("dst", "__b").alias("salt"), "dst",
                       F.coalesce("__db", F.lit(1)).alias("dst_buckets")))
        self.n_buckets = num_buckets(self.spark, counted.get["n"], rows_per_bucket)
        self.adjacency = write_bucketed(adj, self.ws.name(f"hop_adjacency_{token}"),
                                        self.n_buckets)

    def _start_rows(self, sources: DataFrame) -> DataFrame:
        """``origin, node, buckets, distance`` rows for the sources."""
        v = self.spark.table(self.vertex_table).select(F.col("node").alias("__n"), "buckets")
        s = sources.where(F.col("node").isNotNull()).select("origin", "node").distinct()
        return s.join(v, s["node"] == v["__n"], "left").select(
            "origin", "node", F.coalesce("buckets", F.lit(1)).alias("buckets"),
            F.lit(0).cast("long").alias("distance"))

    def next_level(self, distances: DataFrame, level: int) -> DataFrame:
        """Rows of the vertices first reached from those at distance ``level`` (lazy).

        A vertex reached over many edges is combined within each task first,
        so a heavily mentioned handle costs the shuffle one row per task.
        """
        frontier = distances.where(F.col("distance") == F.lit(level)).select("origin", "node", "buckets")
        rep = replicate(frontier).select(F.col("origin").alias("__o"), F.col("node").alias("__n"),
                                         F.col("salt").alias("__salt"))
        adj = self.adjacency
        step = adj.join(rep, (adj["src"] == rep["__n"]) & (adj["salt"] == rep["__salt"]))
        reached = (step.groupBy(F.col("__o").alias("origin"), F.col("dst").alias("node"))
                   .agg(F.max("dst_buckets").alias("buckets")))
        visited = distances.select(F.col("origin").alias("__vo"), F.col("node").alias("__vn"))
        fresh = reached.join(visited, (reached["origin"] == visited["__vo"])
                             & (reached["node"] == visited["__vn"]), "left_anti")
        return fresh.select("origin", "node", "buckets", F.lit(level + 1).cast("long").alias("distance"))

    def run(self, sources: DataFrame, n_iter: int | None = None,
            table: str | None = None) -> DataFrame:
        """Distances from ``sources`` (columns ``origin, node``).

        Returns ``origin, node, distance`` for every vertex reached within
        ``n_iter`` hops (no limit when None), sources included at 0.  The
        search stops early at a round that reaches nothing new.
        """
        name = table or self.ws.name(f"distances_{new_token()}")
        # partitioned by distance (a frontier read prunes to one folder) and
        # bucketed by (origin, node), so the visited check reads in place
        (self._start_rows(sources).repartition(self.n_buckets, "origin", "node")
         .write.mode("overwrite").partitionBy("distance")
         .bucketBy(self.n_buckets, "origin", "node").saveAsTable(name))
        level = 0
        while n_iter is None or level < n_iter:
            # the number of new vertices is observed while the rows are written
            seen = Observation(f"level_{level + 1}")
            (self.next_level(self.spark.table(name), level)
             .observe(seen, F.count(F.lit(1)).alias("n")).write.insertInto(name))
            level += 1
            if seen.get["n"] == 0:
                break
        return self.spark.table(name).select("origin", "node", "distance")


def _as_sources(spark: SparkSession, start) -> DataFrame:
    if isinstance(start, DataFrame):
        return start
    return spark.range(1).select(F.lit(str(start)).alias("node"))


def bfs(edges: DataFrame, start, n_iter: int | None = 5, workspace: Workspace | None = None,
        split_rows: int = DEFAULT_SPLIT_ROWS, distinct: bool = False) -> DataFrame:
    """``node, distance``: fewest hops from ``start`` within ``n_iter``.

    ``start`` is a handle or a one-column (``node``) DataFrame of handles; with
    several, the distance is from the nearest.  Each start has distance 0 even
    when it is in no edge; unreached vertices have no row.  ``distinct`` is that
    of :class:`HopSearch`.
    """
    search = HopSearch(edges, workspace, split_rows, distinct=distinct)
    srcs = _as_sources(edges.sparkSession, start)
    sources = srcs.select(F.lit("").alias("origin"), F.col(srcs.columns[0]).alias("node"))
    return search.run(sources, n_iter).select("node", "distance")


def hop_histogram(distances: DataFrame) -> DataFrame:
    """How many vertices lie at each distance."""
    return distances.groupBy("distance").agg(F.count(F.lit(1)).alias("n_nodes"))


def reach_counts(edges: DataFrame, handles: DataFrame, n_iter: int = 2) -> DataFrame:
    """Per handle: vertices reachable in 1..``n_iter`` hops, and in exactly one.

    Meant for few hops from few handles: each hop is a plain join with the
    edges as they are, without the copy that a :class:`HopSearch` makes.  A
    vertex has one bit for each handle that reaches it, so 64 handles share a
    row.  A handle absent from the edges gets zeros.
    """
    spark = edges.sparkSession
    path = f"{checkpoint_root(spark)}/reach-{new_token()}"
    named = handles.select(F.col(handles.columns[0]).alias("node")).where(F.col("node").isNotNull()).distinct()
    # saved, since a handle must keep its number
    named.withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    h = spark.read.parquet(path)
    e = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
    ends = h.select(F.expr("number div 64").alias("block"), F.col("node").alias("end"),
                    F.expr("shiftleft(1L, cast(number % 64 as int))").alias("bits"))
    found = None
    for hop in range(1, n_iter + 1):
        ends = ends.join(e, ends["end"] == e["src"]).groupBy("block", F.col("dst").alias("end")).agg(F.bit_or("bits").alias("bits"))
        level = ends.withColumn("first", F.col("bits") if hop == 1 else F.lit(0).cast("long"))
        found = level if found is None else found.unionByName(level)
    reached = found.groupBy("block", "end").agg(F.bit_or("bits").alias("bits"), F.bit_or("first").alias("first"))
    places = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("bits", i) == 1)
    pairs = reached.select("end", "block", "first", F.explode(places).alias("place")).select(
        "end", (F.col("block") * 64 + F.col("place")).alias("number"), F.getbit("first", "place").alias("first"))
    # a handle that reaches itself doesn't count, so its own row is told apart
    own = h.select(F.col("node").alias("end"), F.col("number").alias("own"))
    counts = pairs.join(own, "end", "left").where("own is null or own != number").groupBy("number").agg(
        F.count(F.lit(1)).alias("n_reached"), F.sum("first").alias("n_hop1"))
    return h.join(counts, "number", "left").select(
        F.col("node").alias("twitter_username"), F.coalesce("n_reached", F.lit(0)).cast("long").alias("n_reached"),
        F.coalesce("n_hop1", F.lit(0)).cast("long").alias("n_hop1"))
