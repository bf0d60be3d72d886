"""Schemas and readers for the input tables.

Tables are Parquet folders or files named ``<table>.parquet`` inside a data
folder.  Readers only declare *what* to read; Catalyst pushes projections and
filters of the caller's query down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TWEETS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("twitter_username", T.StringType()),
        T.StructField("create_time", T.StringType()),
        T.StructField("like_num", T.LongType()),
        T.StructField("text", T.StringType()),
    ]
)

EDGES_SCHEMA = T.StructType(
    [T.StructField("src", T.StringType()), T.StructField("dst", T.StringType())]
)

RECAPTURES_SCHEMA = T.StructType(
    TWEETS_SCHEMA.fields + [T.StructField("captured_at", T.TimestampType())]
)

WATCH_HANDLES_SCHEMA = T.StructType(
    [
        T.StructField("twitter_username", T.StringType()),
        T.StructField("list_name", T.StringType()),
    ]
)

SCHEMAS = {
    "tweets": TWEETS_SCHEMA,
    "graph_edges": EDGES_SCHEMA,
    "tweet_recaptures": RECAPTURES_SCHEMA,
    "watch_handles": WATCH_HANDLES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared column names."""
    df = spark.read.parquet(table_path(data_dir, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema])
    return df


def read_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "graph_edges")


def read_recaptures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweet_recaptures")


def read_watch_handles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watch_handles")
