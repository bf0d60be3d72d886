"""Streaming analyses over the post and edge tables.

Each function takes a session and the folder holding the tables, runs its
streaming query over everything available (``availableNow``) with a
checkpoint in a fresh workspace, and returns the result as a DataFrame.
Started without ``available_now`` the same queries run continuously; a
restart on the same checkpoint resumes without losing or repeating input.

State: keyed aggregations and de-duplication keep one state row per key in
Spark's state store (no watermark: late rows, however late, still count).
For very many keys configure the RocksDB state store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionflow.functions.text import LIVE_STREAM_TERMS, all_mentions, ascii_lower, contains_all, first_mention, weekday_prefix
from mentionflow.operators import bursts, ingest
from mentionflow.plans.extracted_jobs import extracted_edges_sql
from mentionflow.plans.ingest_jobs import TWEETS_UPSERT_RECAPTURES_SQL, posts_table
from mentionflow.plans.reaction_jobs import TIMED_POSTS_SQL
from mentionflow.plans.workspace import Workspace
from mentionflow.streaming.sinks import Changelog, append_files, run_to_end
from mentionflow.sources.tables import read_watch_handles
from mentionflow.streaming.sources import stream_table

STREAM_KEYWORD_ALERTS_SQL = """
SELECT id, text FROM tweets
WHERE strpos(text, 'going live') > 0 AND strpos(text, 'www.twitch') > 0
"""

STREAM_WATCH_ALERTS_SQL = """
WITH m AS (SELECT id, lower(rtrim(unnest(regexp_extract_all(text, '@([a-zA-Z0-9_.+-]+)', 1)), '.+-')) AS handle FROM tweets)
SELECT DISTINCT id, list_name, handle FROM m JOIN watch_handles ON handle = lower(twitter_username)
"""

STREAM_MENTION_BURSTS_SQL = TIMED_POSTS_SQL + """,
m AS (SELECT DISTINCT handle AS node, moment, twitter_username AS author, id FROM t WHERE handle <> twitter_username AND moment IS NOT NULL),
g AS (SELECT *, coalesce(moment - lag(moment) OVER w > INTERVAL 30 MINUTE, true) AS fresh FROM m WINDOW w AS (PARTITION BY node ORDER BY moment)),
b AS (SELECT *, count(*) FILTER (WHERE fresh) OVER (PARTITION BY node ORDER BY moment) AS number FROM g)
SELECT node, min(moment) AS started_at, max(moment) AS ended_at, count(DISTINCT author) AS n_authors, count(DISTINCT id) AS n_posts
FROM b GROUP BY node, number HAVING count(DISTINCT author) >= 5
"""

STREAM_MENTION_EDGES_SQL = extracted_edges_sql()

STREAM_IN_DEGREE_SQL = f"""
SELECT dst AS node, count(src) AS in_degree FROM ({extracted_edges_sql()}) GROUP BY dst
"""

STREAM_WEEKDAY_LIKES_SQL = """
SELECT substr(create_time, 1, 3) AS day, count(*) AS n_rows, avg(like_num) AS avg_likes
FROM tweets GROUP BY 1
"""

STREAM_USER_AVG_LIKES_SQL = """
SELECT twitter_username, count(*) AS n_rows, avg(like_num) AS avg_likes
FROM tweets GROUP BY twitter_username
"""

STREAM_TWEET_DEDUP_SQL = """
SELECT id, twitter_username, create_time, like_num, text FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY like_num DESC NULLS LAST,
           text ASC NULLS FIRST, twitter_username ASC NULLS FIRST,
           create_time ASC NULLS FIRST) AS rn
  FROM tweets) WHERE rn = 1
"""

STREAM_RECAPTURE_UPSERT_SQL = TWEETS_UPSERT_RECAPTURES_SQL

STREAM_GRAPH_DEGREES_SQL = """
SELECT node, CAST(sum(i) AS BIGINT) AS in_degree, CAST(sum(o) AS BIGINT) AS out_degree
FROM (SELECT dst AS node, CASE WHEN src IS NULL THEN 0 ELSE 1 END AS i, 0 AS o FROM graph_edges
      UNION ALL
      SELECT src, 0, CASE WHEN dst IS NULL THEN 0 ELSE 1 END FROM graph_edges)
WHERE node IS NOT NULL GROUP BY node
"""



def mention_stream(posts: DataFrame) -> DataFrame:
    """Edges (author, first mention) of a post stream, not yet de-duplicated."""
    return posts.where(F.col("text").contains("@")).select(
        F.col("twitter_username").alias("src"), first_mention("text").alias("dst"))


def keyword_alerts(spark: SparkSession, data_dir: str, ws: Workspace,
                   max_files_per_trigger: int | None = None, folder: bool = False) -> DataFrame:
    posts = stream_table(spark, data_dir, "tweets", max_files_per_trigger, folder)
    hits = posts.where(contains_all("text", LIVE_STREAM_TERMS)).select("id", "text")
    out = ws.path("keyword_alerts")
    run_to_end(append_files(hits, out, ws.path("_checkpoints", "keyword_alerts")))
    return spark.read.schema(hits.schema).parquet(out)


def watch_alerts(spark: SparkSession, data_dir: str, ws: Workspace,
                 max_files_per_trigger: int | None = None, folder: bool = False) -> DataFrame:
    """One alert per post, list and listed handle that the post mentions.

    The stream remembers the alerts it gave, so neither a post delivered again
    nor a restart repeats one.
    """
    posts = stream_table(spark, data_dir, "tweets", max_files_per_trigger, folder)
    watched = read_watch_handles(spark, data_dir).select(ascii_lower("twitter_username").alias("handle"), "list_name").distinct()
    named = posts.select("id", F.explode(all_mentions("text")).alias("name")).select("id", ascii_lower("name").alias("handle"))
    alerts = named.join(watched, "handle").select("id", "list_name", "handle").dropDuplicates()
    out = ws.path("watch_alerts")
    run_to_end(append_files(alerts, out, ws.path("_checkpoints", "watch_alerts")))
    return spark.read.schema(alerts.schema).parquet(out)


def mention_bursts(spark: SparkSession, data_dir: str, ws: Workspace,
                   max_files_per_trigger: int | None = None, folder: bool = False) -> DataFrame:
    """Handles that many people mention in quick succession, from all posts that have arrived.

    A late post can join two bursts, so none is ever final.  The stream itself
    keeps no state: it saves who mentions whom and when, and the bursts are
    found in what is saved, also while it runs.
    """
    mentions = bursts.timed_mentions(stream_table(spark, data_dir, "tweets", max_files_per_trigger, folder))
    out = ws.path("timed_mentions")
    run_to_end(append_files(mentions, out, ws.path("_checkpoints", "timed_mentions")))
    return bursts.bursts(spark.read.schema(mentions.schema).parquet(out))


def mention_edge_stream(spark: SparkSession, data_dir: str, ws: Workspace,
                        max_files_per_trigger: int | None = None, folder: bool = False) -> DataFrame:
    posts = stream_table(spark, data_dir, "tweets", max_files_per_trigger, folder)
    pairs = mention_stream(posts).dropDuplicates(["src", "dst"])
    out = ws.path("mention_edges")
    run_to_end(append_files(pairs, out, ws.path("_checkpoints", "mention_edges")))
    return spark.read.schema(pairs.schema).parquet(out)


def in_degree_stream(spark: SparkSession, data_dir: str, ws: Workspace,
                     max_files_per_trigger: int | None = None, folder: bool = False) -> DataFrame:
    posts = stream_table(spark, data_dir, "tweets", max_files_per_trigger, folder)
    pairs = mention_stream(posts).dropDuplicates(["src", "dst"])
    counts = pairs.groupBy(F.col("dst").alias("node")).agg(F.count("src").alias("in_degree"))
    log = Changelog(spark, ws.path("in_degree_log"), ["node"])
    run_to_end(log.start(counts, ws.path("_checkpoints", "in_degree")))
    return log.current()


def weekday_likes_stream(spark: SparkSession, data_dir: str, ws: Workspace,
                         max_files_per_trigger: int | None = None, folder: bool = False) -> DataFrame:
    posts = stream_table(spark, data_dir, "tweets", max_files_per_trigger, folder)
    agg = posts.groupBy(weekday_prefix("create_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("like_num").alias("avg_likes"))
    log = Changelog(spark, ws.path("weekday_likes_log"), ["day"])
    run_to_end(log.start(agg, ws.path("_checkpoints", "weekday_likes")))
    return log.current()


def user_avg_likes_stream(spark: SparkSession, data_dir: str, ws: Workspace,
                          max_files_per_trigger: int | None = None, folder: bool = False) -> DataFrame:
    posts = stream_table(spark, data_dir, "tweets", max_files_per_trigger, folder)
    agg = posts.groupBy("twitter_username").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("like_num").alias("avg_likes"))
    log = Changelog(spark, ws.path("user_avg_likes_log"), ["twitter_username"])
    run_to_end(log.start(agg, ws.path("_checkpoints", "user_avg_likes")))
    return log.current()


def tweet_dedup_stream(spark: SparkSession, data_dir: str, ws: Workspace,
                       max_files_per_trigger: int | None = None, folder: bool = False) -> DataFrame:
    """Keep the best row of each post id in a table that every micro-batch updates.

    The stream's state holds the best row per id and emits the ids whose best
    row changed; merging those is idempotent, so a replayed batch changes nothing.
    """
    posts = stream_table(spark, data_dir, "tweets", max_files_per_trigger, folder)
    best = ingest.best_per_id(posts).withColumn("id_block", ingest.id_block("id"))
    table = ws.name("kept_posts")
    if not ws.exists("kept_posts"):
        ingest.create_partitioned(spark.createDataFrame([], best.schema), table, "id_block")
    run_to_end(merge_batches(best, table, ws, "tweet_dedup"))
    return spark.table(table).drop("id_block")


def merge_batches(rows: DataFrame, table: str, ws: Workspace, label: str):
    """Start merging each micro-batch of ``rows`` into ``table`` by post id."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        ingest.merge_by_key(batch.sparkSession, table, batch, workspace=ws)

    return (rows.writeStream.outputMode("update")
            .option("checkpointLocation", ws.path("_checkpoints", label))
            .foreachBatch(merge).trigger(availableNow=True).start())


def recapture_upsert_stream(spark: SparkSession, data_dir: str, ws: Workspace,
                            max_files_per_trigger: int | None = None,
                            folder: bool = False) -> DataFrame:
    """Merge the newest capture of each post into the posts table, per batch.

    The stream keeps the latest capture per id in its state and emits the
    ids whose latest capture changed; each micro-batch is merged into the
    id-range partitioned posts table, rewriting only touched partitions.
    Merging is idempotent, so a replayed batch changes nothing.
    """
    table = posts_table(spark, data_dir, ws)
    captures = stream_table(spark, data_dir, "tweet_recaptures", max_files_per_trigger, folder)
    latest = ingest.latest_per_id(captures).drop("captured_at").withColumn("id_block", ingest.id_block("id"))
    run_to_end(merge_batches(latest, table, ws, "recapture_upsert"))
    return spark.table(table).select("id", "twitter_username", "create_time", "like_num", "text")


def graph_degrees_stream(spark: SparkSession, data_dir: str, ws: Workspace,
                         max_files_per_trigger: int | None = None, folder: bool = False) -> DataFrame:
    edges = stream_table(spark, data_dir, "graph_edges", max_files_per_trigger, folder)
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("dst").alias("node"), F.col("src").isNotNull().cast("long").alias("i"),
                 F.lit(0).cast("long").alias("o")),
        F.struct(F.col("src").alias("node"), F.lit(0).cast("long").alias("i"),
                 F.col("dst").isNotNull().cast("long").alias("o")))).alias("e")).select("e.*")
    agg = ends.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))
    log = Changelog(spark, ws.path("graph_degrees_log"), ["node"])
    run_to_end(log.start(agg, ws.path("_checkpoints", "graph_degrees")))
    return log.current()


def stream_keyword_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_alerts(spark, data_dir, Workspace.fresh(spark, "stream"))


def stream_watch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return watch_alerts(spark, data_dir, Workspace.fresh(spark, "stream"))


def stream_mention_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_bursts(spark, data_dir, Workspace.fresh(spark, "stream"))


def stream_mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return mention_edge_stream(spark, data_dir, Workspace.fresh(spark, "stream"))


def stream_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return in_degree_stream(spark, data_dir, Workspace.fresh(spark, "stream"))


def stream_weekday_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_likes_stream(spark, data_dir, Workspace.fresh(spark, "stream"))


def stream_user_avg_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_avg_likes_stream(spark, data_dir, Workspace.fresh(spark, "stream"))


def stream_tweet_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return tweet_dedup_stream(spark, data_dir, Workspace.fresh(spark, "stream"))


def stream_recapture_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return recapture_upsert_stream(spark, data_dir, Workspace.fresh(spark, "stream"))


def stream_graph_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph_degrees_stream(spark, data_dir, Workspace.fresh(spark, "stream"))
