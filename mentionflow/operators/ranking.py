"""Undamped rank passing over the mention graph.

Vertices are the distinct ``src`` and ``dst`` values, NULL being one vertex,
and every vertex starts at ``1/N``.  With ``d(u)`` the number of edge rows
leaving ``u`` (repeats and rows toward NULL included), one synchronous round
gives each non-NULL vertex ``v``::

    rank'(v) = sum over rows u->v with non-NULL u of rank(u) / d(u)
               + (rank(v) if d(v) = 0 else 0)

There is no damping, teleport or normalisation: a vertex with outgoing rows
hands on all its rank, a sink keeps what it receives, the share sent toward
NULL is lost, and the NULL vertex keeps its start rank.  This equals adding
each vertex's inflow to its rank and subtracting its outflow.

The iterative job (``RankJob``) keeps its state in a workspace database:

* the vertex table and a salted, bucketed adjacency table (see
  ``mentionflow.plans.adjacency``) are written once;
* each round reads the previous round's rank rows, replicates them per salt,
  joins them to the bucketed adjacency without shuffling the edges, sums the
  contributions per destination (partial sums are combined before the
  shuffle, so a heavily mentioned handle costs one row per task) and appends
  the new ranks as partition ``round=k`` of the rank table;
* a progress table records each finished round, so a stopped job resumes at
  the last fully saved round and never applies a round twice or half.

Vertices whose rank is exactly zero contribute nothing and are not carried
from round to round; they reappear with rank 0 in the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mentionflow.plans.adjacency import (
    DEFAULT_SPLIT_ROWS,
    ROWS_PER_BUCKET,
    buckets_for,
    num_buckets,
    replicate,
    salt_of,
    write_bucketed,
)
from mentionflow.plans.workspace import Workspace, committed, list_names, new_token, remove
from mentionflow.sources.catalog import save_table, update_from

# A fixed start rank of 1/779443 (a vertex count of 779443), for ranks that
# must be comparable with ones computed from that fixed count.
FIXED_START_RANK = 1.0 / 779443

RANKS_SCHEMA = T.StructType(
    [T.StructField("node", T.StringType()), T.StructField("rank", T.DoubleType())]
)


def vertex_stats(edges: DataFrame) -> DataFrame:
    """``node, d``: every vertex (NULL included) with its outgoing row count."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("node"), F.lit(1).cast("long").alias("s")),
                F.struct(F.col("dst").alias("node"), F.lit(0).cast("long").alias("s")),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("node").agg(F.sum("s").alias("d"))


def initial_ranks(edges: DataFrame, initial_rank: float | None = None) -> DataFrame:
    """``node, out_weight, rank``: the start state of rank passing.

    ``out_weight`` is ``1/d(node)``, NULL for sinks and for the NULL vertex;
    ``rank`` is ``initial_rank`` or ``1/N``.
    """
    v = vertex_stats(edges)
    if initial_rank is None:
        n = F.broadcast(v.agg(F.count(F.lit(1)).alias("__n")))
        v = v.crossJoin(n)
        start = F.lit(1.0) / F.col("__n")
    else:
        start = F.lit(float(initial_rank))
    weight = F.when(F.col("node").isNotNull() & (F.col("d") > 0), F.lit(1.0) / F.col("d"))
    return v.select("node", weight.alias("out_weight"), start.cast("double").alias("rank"))


def _flows(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    r = ranks.select(F.col("node").alias("__n"), "out_weight", "rank")
    return edges.join(r, edges["src"] == r["__n"]).select(
        "src", "dst", (F.col("out_weight") * F.col("rank")).alias("flow"))


def rank_inflow(edges: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """``node, inflow``: rank arriving at each destination value in one round."""
    ranks = ranks if ranks is not None else initial_ranks(edges)
    return _flows(edges, ranks).groupBy(F.col("dst").alias("node")).agg(
        F.sum("flow").alias("inflow"))


def rank_outflow(edges: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """``node, outflow``: rank leaving each non-NULL source in one round."""
    ranks = ranks if ranks is not None else initial_ranks(edges)
    return _flows(edges, ranks).groupBy(F.col("src").alias("node")).agg(
        F.sum("flow").alias("outflow"))


def apply_round(ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """One round as two per-key updates: add inflow, subtract outflow.

    ``ranks`` holds ``node, out_weight, rank``; vertices without inflow or
    outflow keep their rank, and inflow toward NULL matches no vertex.
    """
    inflow = rank_inflow(edges, ranks)
    outflow = rank_outflow(edges, ranks)
    added = update_from(ranks, inflow, "node", "rank", 1, "node", "inflow")
    return update_from(added, outflow, "node", "rank", -1, "node", "outflow")


def pagerank_one_round(edges: DataFrame, workspace: Workspace | None = None) -> DataFrame:
    """Save the start rank table, apply one round to it and return the result.

    The updated table is written next to the stored one, so the update reads
    a saved snapshot and never its own output.
    """
    spark = edges.sparkSession
    ws = workspace or Workspace.fresh(spark, "rank_round")
    token = new_token()
    start, after = ws.name(f"ranks_{token}_0"), ws.name(f"ranks_{token}_1")
    save_table(initial_ranks(edges), start)
    save_table(apply_round(spark.table(start), edges), after)
    return spark.table(after)


def top_ranked(ranks: DataFrame, k: int = 100, with_rank: bool = False) -> DataFrame:
    """The ``k`` highest-ranked vertices, ties to the smaller handle, NULL last."""
    top = ranks.orderBy(F.desc("rank"), F.asc_nulls_last("node")).limit(k)
    return top.select("node", "rank") if with_rank else top.select("node")


class RankJob:
    """Iterative, resumable rank passing with its state in a workspace.

    ``iterations`` is the total number of rounds, counted across runs: a job
    re-created on the same workspace continues from its last finished round.
    ``initial_rank`` replaces ``1/N``.  ``split_rows`` bounds the edges one
    (source, salt) group may hold.  ``save_every``
    chains that many rounds into one job between saves: fewer writes, but a
    restart resumes only from the last saved round.  ``trace`` needs every
    round saved (the default 1).

    Layout inside the workspace folder: ``rank_vertices_<setup>`` (vertices
    with out-row counts and share weights ``1/d``), table ``rank_adjacency_<setup>`` (bucketed edges),
    ``rank_state/setup=<setup>/round=<k>/attempt=<a>`` (rank rows after
    round k) and
    ``rank_setup/setup=<setup>`` (vertex count, start rank, bucket count,
    written last during setup).  A round or setup counts only once its write
    committed (the job commit leaves ``_SUCCESS``); an interrupted write is
    ignored and redone under a new attempt name.
    """

    STATE_SCHEMA = "node string, buckets int, rank double"

    def __init__(self, edges: DataFrame, workspace: Workspace | None = None,
                 iterations: int = 20, initial_rank: float | None = None,
                 split_rows: int = DEFAULT_SPLIT_ROWS, rows_per_bucket: int = ROWS_PER_BUCKET,
                 save_every: int = 1):
        self.edges = edges
        self.spark: SparkSession = edges.sparkSession
        self.ws = workspace or Workspace.fresh(self.spark, "ranks")
        self.iterations = int(iterations)
        self.initial_rank = initial_rank
        self.split_rows = int(split_rows)
        self.rows_per_bucket = int(rows_per_bucket)
        self.save_every = max(1, int(save_every))
        self._setup: dict | None = None
        self._done: dict[int, str] = {}
        self._fingerprint: str | None = None
        self._edge_table: str | None = None
        #: Folders of rounds, and the edge table, that this object wrote itself.
        self._own_rounds: dict[int, str] = {}
        self._own_edges: str | None = None

    # -- stored state -------------------------------------------------------
    def _load_progress(self) -> None:
        """Find the saved setup and every committed round."""
        setups = [n.split("=", 1)[1] for n in list_names(self.spark, self.ws.path("rank_setup"))
                  if n.startswith("setup=")
                  and committed(self.spark, self.ws.path("rank_setup", n))]
        if not setups:
            return
        info = self.spark.read.parquet(self.ws.path("rank_setup", f"setup={setups[0]}")).first()
        if info["input"] != self.fingerprint():
            raise ValueError(f"{self.ws.location} holds the ranks of other edges or of another start rank")
        self._setup = {"setup": setups[0], "n_vertices": info["n_vertices"],
                       "start_rank": info["start_rank"], "n_buckets": info["n_buckets"]}
        base = ("rank_state", f"setup={setups[0]}")
        for rdir in list_names(self.spark, self.ws.path(*base)):
            if not rdir.startswith("round="):
                continue
            rnd = int(rdir.split("=", 1)[1])
            for adir in sorted(list_names(self.spark, self.ws.path(*base, rdir))):
                if adir.startswith("attempt=") and committed(
                        self.spark, self.ws.path(*base, rdir, adir)):
                    self._done.setdefault(rnd, adir.split("=", 1)[1])

    def fingerprint(self) -> str:
        """Number and hash of the edge rows, whatever their order, and the start rank asked for."""
        if self._fingerprint is None:
            row = self.edges.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.pmod(
                F.xxhash64("src", "dst"), F.lit(1_000_003))), F.lit(0))).first()
            self._fingerprint = f"{row[0]}:{row[1]}:{self.initial_rank}"
        return self._fingerprint

    def _save_setup(self) -> None:
        s = self._setup
        self.spark.range(1).select(
            F.lit(int(s["n_vertices"])).cast("long").alias("n_vertices"),
            F.lit(float(s["start_rank"])).cast("double").alias("start_rank"),
            F.lit(int(s["n_buckets"])).cast("int").alias("n_buckets"),
            F.lit(self.fingerprint()).alias("input"),
        ).write.parquet(self.ws.path("rank_setup", f"setup={s['setup']}"))

    def _state_path(self, rnd: int, attempt: str) -> str:
        return self.ws.path("rank_state", f"setup={self._setup['setup']}", f"round={rnd}",
                            f"attempt={attempt}")

    def state(self, rnd: int) -> DataFrame:
        """Rank rows (``node, buckets, rank``) saved for round ``rnd``."""
        return self.spark.read.schema(self.STATE_SCHEMA).parquet(
            self._state_path(rnd, self._done[rnd]))

    def vertices(self) -> DataFrame:
        return self.spark.read.parquet(self.ws.path(f"rank_vertices_{self._setup['setup']}"))

    def adjacency(self) -> DataFrame:
        """The bucketed edges; written anew if an earlier run dropped them."""
        if self._edge_table is None:
            table = f"rank_adjacency_{self._setup['setup']}"
            if committed(self.spark, self.ws.path(table)):
                self._edge_table = table
            else:
                self._write_adjacency(f"{table}_{new_token()}")
        table = self._edge_table
        if not self.ws.exists(table):
            # a restarted application: register the saved bucketed files again
            self.spark.sql(
                f"CREATE TABLE {self.ws.name(table)} (src string, salt int, dst string, "
                f"dst_buckets int, w double) USING parquet CLUSTERED BY (src, salt) "
                f"INTO {self._setup['n_buckets']} BUCKETS LOCATION '{self.ws.path(table)}'")
        return self.spark.table(self.ws.name(table))

    # -- setup --------------------------------------------------------------
    def _build(self) -> bool:
        setup = new_token()
        vpath = self.ws.path(f"rank_vertices_{setup}")
        stats = vertex_stats(self.edges).select(
            "node", "d",
            F.when(F.col("node").isNotNull() & (F.col("d") > 0), F.lit(1.0) / F.col("d"))
            .alias("out_weight"),
            buckets_for(F.col("d") + 1, self.split_rows).alias("buckets"))
        counted = Observation(f"vertices_{setup}")
        stats.observe(counted, F.count(F.lit(1)).alias("n"),
                      F.coalesce(F.sum("d"), F.lit(0)).alias("rows")).write.parquet(vpath)
        vertices = self.spark.read.parquet(vpath)
        n = counted.get["n"]
        if n == 0:
            return False
        start = float(self.initial_rank) if self.initial_rank is not None else 1.0 / n
        self._setup = {"setup": setup, "n_vertices": n, "start_rank": start,
                       "n_buckets": num_buckets(self.spark, counted.get["rows"], self.rows_per_bucket)}
        self._write_adjacency(f"rank_adjacency_{setup}")

        attempt = new_token()
        self._own_rounds[0] = self._state_path(0, attempt)
        vertices.where(F.col("node").isNotNull()).select(
            "node", "buckets", F.lit(start).alias("rank")).write.parquet(self._own_rounds[0])
        self._done[0] = attempt
        self._save_setup()
        return True

    def _write_adjacency(self, table: str) -> None:
        vertices = self.vertices()
        pairs = (self.edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
                 .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("c")))
        vs = vertices.select(F.col("node").alias("__s"), F.col("d").alias("__d"),
                             F.col("buckets").alias("__b"))
        vd = vertices.select(F.col("node").alias("__t"), F.col("buckets").alias("dst_buckets"))
        passing = (pairs.join(vs, pairs["src"] == vs["__s"])
                   .join(vd, pairs["dst"] == vd["__t"])
                   .select("src", salt_of("dst", "__b").alias("salt"), "dst", "dst_buckets",
                           (F.col("c") / F.col("__d")).alias("w")))
        # a sink keeps its own rank: a weight-1 edge back to itself
        keeping = vertices.where(F.col("node").isNotNull() & (F.col("d") == 0)).select(
            F.col("node").alias("src"), salt_of("node", "buckets").alias("salt"),
            F.col("node").alias("dst"), F.col("buckets").alias("dst_buckets"),
            F.lit(1.0).alias("w"))
        write_bucketed(passing.unionByName(keeping), self.ws.name(table), self._setup["n_buckets"])
        self._edge_table = self._own_edges = table

    # -- rounds -------------------------------------------------------------
    def _advance(self, prev: DataFrame) -> DataFrame:
        """One round from the rank rows ``prev`` (lazy)."""
        prev = prev.where(F.col("rank") != 0)
        rep = replicate(prev).select(F.col("node").alias("__n"), F.col("salt").alias("__salt"),
                                     F.col("rank").alias("__r"))
        adj = self.adjacency()
        joined = adj.join(rep, (adj["src"] == rep["__n"]) & (adj["salt"] == rep["__salt"]))
        return (joined.groupBy(F.col("dst").alias("node"), F.col("dst_buckets").alias("buckets"))
                .agg(F.sum(F.col("w") * F.col("__r")).alias("rank")))

    def _step(self, rnd: int, rounds: int = 1) -> None:
        """Compute rounds ``rnd .. rnd + rounds - 1`` and save the last one."""
        new = self.state(rnd - 1)
        for _ in range(rounds):
            new = self._advance(new)
        last = rnd + rounds - 1
        attempt = new_token()
        self._own_rounds[last] = self._state_path(last, attempt)
        new.write.parquet(self._own_rounds[last])
        self._done[last] = attempt

    def run(self) -> DataFrame:
        """Run (or finish) all rounds and return ``node, rank`` for every vertex."""
        self._load_progress()
        last = max((k for k in self._done if k <= self.iterations), default=None)
        if last is None:
            self._done.clear()
            if not self._build():
                return self.spark.createDataFrame([], RANKS_SCHEMA)
            last = 0
        while last < self.iterations:
            rounds = min(self.save_every, self.iterations - last)
            self._step(last + 1, rounds)
            last += rounds
        return self.ranks(self.iterations)

    def drop_scratch(self) -> None:
        """Drop the edge copy and the rounds before the last, once all rounds are done.

        Only what this object wrote goes; rounds saved by a run that was
        stopped stay.  :meth:`trace` needs the rounds, so call it first.
        """
        if self.iterations not in self._done:
            return
        for rnd in [k for k in self._own_rounds if k < self.iterations]:
            remove(self.spark, self._own_rounds.pop(rnd))
            del self._done[rnd]
        if self._own_edges:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.ws.name(self._own_edges)}")
            self._edge_table = self._own_edges = None

    def ranks(self, rnd: int) -> DataFrame:
        """``node, rank`` of every vertex after round ``rnd``."""
        final = self.state(rnd).select(F.col("node").alias("__n"), F.col("rank").alias("__r"))
        v = self.vertices().select("node")
        start = F.lit(self._setup["start_rank"])
        joined = v.join(final, v["node"] == final["__n"], "left")
        rank = F.when(F.col("node").isNull(), start).otherwise(F.coalesce("__r", F.lit(0.0)))
        return joined.select("node", rank.alias("rank"))

    def trace(self) -> DataFrame:
        """``round, rank_sum, l1_change`` for rounds 0..iterations.

        One aggregation over all saved rounds: each round's rows are paired
        with the previous round's by tagging them with both round numbers.
        """
        schema = "round bigint, rank_sum double, l1_change double"
        if self._setup is None:
            return self.spark.createDataFrame([], schema)
        rounds = [k for k in range(self.iterations + 1) if k in self._done]
        states = reduce(DataFrame.unionByName, [
            self.state(k).withColumn("round", F.lit(k).cast("long")) for k in rounds])
        cur = states.select("node", "round", F.col("rank").alias("cur"), F.lit(0.0).alias("prev"))
        nxt = states.select("node", (F.col("round") + 1).alias("round"), F.lit(0.0).alias("cur"),
                            F.col("rank").alias("prev"))
        per = (cur.unionByName(nxt).where(F.col("round") <= self.iterations)
               .groupBy("node", "round").agg(F.sum("cur").alias("cur"), F.sum("prev").alias("prev")))
        null_vertex = self.vertices().where(F.col("node").isNull()).agg(
            (F.count(F.lit(1)) * F.lit(self._setup["start_rank"])).alias("__null_rank"))
        out = per.groupBy("round").agg(
            F.sum("cur").alias("__sum"),
            F.sum(F.abs(F.col("cur") - F.col("prev"))).alias("__l1"))
        # a round after which no rank is left has no rows of its own
        every = self.spark.range(self.iterations + 1).select(F.col("id").alias("round"))
        zero = F.lit(0.0)
        return every.join(out, "round", "left").crossJoin(F.broadcast(null_vertex)).select(
            "round", (F.coalesce("__sum", zero) + F.col("__null_rank")).alias("rank_sum"),
            F.when(F.col("round") > 0, F.coalesce("__l1", zero)).alias("l1_change"))


def pagerank(edges: DataFrame, iterations: int = 20, initial_rank: float | None = None,
             workspace: Workspace | None = None, split_rows: int = DEFAULT_SPLIT_ROWS,
             save_every: int = 1) -> DataFrame:
    """``node, rank`` of every vertex after ``iterations`` rounds.

    Stopped and called again with the same ``workspace``, it goes on after the
    last saved round.  Scratch tables are dropped once all rounds are done.
    """
    job = RankJob(edges, workspace, iterations, initial_rank, split_rows, save_every=save_every)
    ranks = job.run()
    job.drop_scratch()
    return ranks


def leakage_audit(ranks: DataFrame) -> DataFrame:
    """One row: vertex count, total rank and the NULL vertex's rank."""
    return ranks.agg(
        F.count(F.lit(1)).alias("n_vertices"),
        F.sum("rank").alias("rank_sum"),
        F.max(F.when(F.col("node").isNull(), F.col("rank"))).alias("null_rank"),
    ).where(F.col("n_vertices") > 0)
