"""Shared storage for intermediate tables.

Iterative jobs cut their lineage by writing tables, not by keeping ever longer
plans in memory.  Those tables live in a *workspace*: a folder inside the
shared location the cluster names in ``spark.checkpoint.dir``, registered as a
database of the same name.  Written data survives the loss of any executor,
unlike cached or locally checkpointed data, and because a job's state is
addressed by path it also survives a restart of the whole application: open a
``Workspace`` on the same folder and the job continues.
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session; the library never falls back to a
    machine-local folder.  Raises ``RuntimeError`` when it is unset.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder shared by all "
            "executors (for example on HDFS or an object store)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_token() -> str:
    """A short random token that makes table and folder names unique."""
    return uuid.uuid4().hex[:12]


class Workspace:
    """A folder for a job's intermediate data, also usable as a database.

    ``Workspace(spark, location)`` opens (and registers when needed) the
    folder ``location``; ``Workspace.fresh(spark)`` makes a new uniquely named
    one under the checkpoint folder.  Re-opening the same location is how an
    interrupted job finds its saved state.
    """

    def __init__(self, spark: SparkSession, location: str, database: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        base = self.location.rsplit("/", 1)[-1]
        self.database = database or re.sub(r"[^A-Za-z0-9_]", "_", base)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "mentionflow") -> "Workspace":
        name = f"{label}_{new_token()}"
        return cls(spark, f"{checkpoint_root(spark)}/workspaces/{name}")

    def path(self, *parts: str) -> str:
        """Folder of a path-addressed dataset inside the workspace."""
        return "/".join([self.location, *parts])

    def name(self, table: str) -> str:
        """Fully qualified name of ``table`` in this workspace's database."""
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, *parts: str, schema=None) -> DataFrame | None:
        """The Parquet data at ``path(*parts)``, or None when absent."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            return reader.parquet(self.path(*parts))
        except AnalysisException:
            return None

    def keep(self, label: str, df: DataFrame) -> DataFrame:
        """``df`` as saved under ``label``: written by the first call, only read
        back by later ones, also after a restart.  An unfinished write is ignored."""
        done = [n for n in list_names(self.spark, self.path(label))
                if committed(self.spark, self.path(label, n))]
        name = min(done) if done else f"attempt-{new_token()}"
        if not done:
            df.write.parquet(self.path(label, name))
        return self.spark.read.parquet(self.path(label, name))

    def __repr__(self) -> str:
        return f"Workspace({self.location!r})"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the (possibly remote) file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside folder ``path`` ([] if absent)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove(spark: SparkSession, path: str) -> None:
    """Delete folder ``path``, which the caller must have written itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to folder ``path`` finished: its job commit
    leaves a ``_SUCCESS`` marker, which a failed or interrupted write never
    does."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")
