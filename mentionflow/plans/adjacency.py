"""Salted, bucketed adjacency: the loop-invariant side of iterative jobs.

Rank passing and breadth-first search join per-vertex state to the edge list
on the source handle in every round.  Shuffling the edge list each round
would dominate the cost, and a handle that sends a large share of all
mentions would land in one task.  So the edges are laid out once:

* each source is given ``buckets = ceil(rows / split_rows)`` salt values, and
  each of its edges one salt chosen by a hash of the destination, so no
  (source, salt) group holds more than about ``split_rows`` edges;
* the table is written bucketed by ``(src, salt)``, so later joins read it
  already partitioned and only the small per-vertex side is shuffled, after
  being replicated once per salt value of its vertex.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SPLIT_ROWS = 1 << 20
#: Edges that one bucket holds on average, a few hundred MB in memory.
ROWS_PER_BUCKET = 1 << 22


def salt_of(dst: str | Column, buckets: str | Column) -> Column:
    """Salt of an edge: a hash of its destination modulo the source's buckets."""
    d = F.col(dst) if isinstance(dst, str) else dst
    b = F.col(buckets) if isinstance(buckets, str) else buckets
    return F.pmod(F.xxhash64(d), b.cast("long")).cast("int")


def buckets_for(rows: Column, split_rows: int) -> Column:
    """Number of salt values for a vertex with ``rows`` outgoing edges."""
    return F.greatest(F.lit(1), F.ceil(rows / F.lit(float(split_rows)))).cast("int")


def replicate(state: DataFrame, node: str = "node", buckets: str = "buckets") -> DataFrame:
    """One copy of each state row per salt value of its vertex."""
    return state.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col(buckets) - 1)))


def num_buckets(spark: SparkSession, rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets for a table of ``rows`` edges, about ``rows_per_bucket`` in each.

    Never fewer than the session's shuffle partitions, since Spark shuffles a
    table with fewer anew, and never more than it allows a table to have.
    """
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return min(max(least, -(-rows // rows_per_bucket)), most)


def write_bucketed(df: DataFrame, name: str, n_buckets: int) -> DataFrame:
    """Write ``df`` as a table bucketed by ``(src, salt)`` and read it back.

    Repartitioning on the bucket columns first makes each task write exactly
    one bucket file.
    """
    spark = df.sparkSession
    (df.repartition(n_buckets, "src", "salt")
     .write.bucketBy(n_buckets, "src", "salt")
     .mode("errorifexists")
     .saveAsTable(name))
    return spark.table(name)
