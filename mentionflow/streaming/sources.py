"""Streaming reads of the input tables.

A table stored as one Parquet file is streamed from its folder with a file
name filter; a table stored as a folder of files is streamed directly.  The
schema is always declared, as streaming file sources require.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionflow.plans.workspace import is_folder
from mentionflow.sources.tables import SCHEMAS


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None, folder: bool = False) -> DataFrame:
    """A streaming DataFrame over table ``name`` in ``data_dir``.

    ``<data_dir>/<name>.parquet`` is a folder holding many files (new files
    become new input) or a single file.  ``folder`` says that it is the former,
    even if it doesn't exist yet; else the file system tells.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    if folder or is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
