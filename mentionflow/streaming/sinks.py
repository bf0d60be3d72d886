"""Exactly-once outputs for streaming queries.

* Append-only results use Spark's file sink: its commit log makes readers
  see every committed micro-batch once, across restarts.
* Running aggregates emit changed rows per micro-batch (update mode).  A
  ``Changelog`` appends them, tagged with the batch id, to a Parquet folder;
  the current value of a key is its row from the highest batch id.  A batch
  replayed after a failure recomputes exactly the same rows, so appending
  them again changes nothing, and nothing is ever deleted or rewritten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.plans.workspace import committed, list_names


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise exc


def append_files(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True):
    """Write an append-only stream to Parquet files at ``path``."""
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(path)


class Changelog:
    """Append-only log of per-key updates with a latest-value view.

    The log is partitioned by batch id.  ``compact`` writes the latest row of
    every key as a snapshot named after the highest batch it covers; reads
    then start from the newest committed snapshot and only scan the batches
    after it, so reading cost stays bounded for long-running streams.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema=None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def snapshot_root(self) -> str:
        return f"{self.path}/snapshots"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("append").partitionBy("batch_id").parquet(self.log_path))

    def start(self, updates: DataFrame, checkpoint: str, available_now: bool = True):
        """Start streaming ``updates`` (update output mode) into the log."""
        self.schema = self.schema or updates.schema
        writer = (updates.writeStream.outputMode("update")
                  .option("checkpointLocation", checkpoint)
                  .foreachBatch(self.write_batch))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def _latest_snapshot(self) -> int | None:
        done = [int(n.split("=", 1)[1]) for n in list_names(self.spark, self.snapshot_root)
                if n.startswith("upto=") and committed(self.spark, f"{self.snapshot_root}/{n}")]
        return max(done) if done else None

    def _rows(self) -> DataFrame | None:
        """Snapshot rows plus log rows after it, with their batch ids."""
        upto = self._latest_snapshot()
        parts = []
        if upto is not None:
            parts.append(self.spark.read.parquet(f"{self.snapshot_root}/upto={upto}"))
        try:
            log = self.spark.read.parquet(self.log_path)
            parts.append(log if upto is None else log.where(F.col("batch_id") > F.lit(upto)))
        except AnalysisException:
            pass
        if not parts:
            return None
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        return rows

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        latest = F.max_by(F.struct(*values, "batch_id"), F.col("batch_id"))
        return rows.groupBy(*self.keys).agg(latest.alias("__v")).select(
            *self.keys, *[F.col(f"__v.{c}").alias(c) for c in values + ["batch_id"]])

    def current(self) -> DataFrame:
        """The latest row of every key."""
        rows = self._rows()
        if rows is None:
            if self.schema is None:
                raise AnalysisException(f"no changelog at {self.path}")
            return self.spark.createDataFrame([], self.schema)
        return self._latest(rows).drop("batch_id")

    def compact(self) -> int | None:
        """Snapshot the latest rows; returns the highest batch id covered."""
        rows = self._rows()
        if rows is None:
            return None
        top = rows.agg(F.max("batch_id")).first()[0]
        if committed(self.spark, f"{self.snapshot_root}/upto={top}"):
            return top
        latest = self._latest(rows.where(F.col("batch_id") <= F.lit(top)))
        latest.write.parquet(f"{self.snapshot_root}/upto={top}")
        return top
