"""Ingest jobs: validate a post delivery, and merge later captures into posts.

Each function takes a session and the folder holding the tables.  The
``*_SQL`` constants state the same results in plain SQL over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mentionflow.operators import ingest
from mentionflow.plans.workspace import Workspace
from mentionflow.sources.catalog import save_table
from mentionflow.sources.tables import TWEETS_SCHEMA, read_recaptures, table_path

_BEST_PER_ID = """
best AS (SELECT id, twitter_username, create_time, like_num, text FROM (
           SELECT *, row_number() OVER (PARTITION BY id ORDER BY like_num DESC NULLS LAST,
                    text ASC NULLS FIRST, twitter_username ASC NULLS FIRST,
                    create_time ASC NULLS FIRST) AS rn
           FROM tweets) WHERE rn = 1)
"""

_LATEST_CAPTURE = """
latest AS (SELECT id, twitter_username, create_time, like_num, text FROM (
             SELECT *, row_number() OVER (PARTITION BY id ORDER BY captured_at DESC) AS rn
             FROM tweet_recaptures) WHERE rn = 1)
"""

TWEETS_UPSERT_RECAPTURES_SQL = "WITH " + _BEST_PER_ID + "," + _LATEST_CAPTURE + """
SELECT * FROM best WHERE id NOT IN (SELECT id FROM latest)
UNION ALL SELECT * FROM latest
"""

TWEETS_INGEST_VALIDATE_SQL = r"""
WITH v AS (
  SELECT *, try_strptime(create_time, '%a %b %d %H:%M:%S +0000 %Y') AS ts FROM tweets
  WHERE id IS NOT NULL AND twitter_username IS NOT NULL
    AND regexp_full_match(create_time,
      '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} \+0000 [0-9]{4}')),
ok AS (SELECT * FROM v WHERE ts IS NOT NULL AND strftime(ts, '%a') = substr(create_time, 1, 3))
SELECT id, twitter_username, post_time, like_num, text FROM (
  SELECT id, twitter_username, ts AS post_time, like_num, text,
         row_number() OVER (PARTITION BY id ORDER BY like_num DESC NULLS LAST,
                            text ASC NULLS FIRST, twitter_username ASC NULLS FIRST,
                            create_time ASC NULLS FIRST) AS rn
  FROM ok) WHERE rn = 1
"""


def tweets_ingest_validate(spark: SparkSession, data_dir: str,
                           workspace: Workspace | None = None) -> DataFrame:
    """Validate the delivered posts and write the clean posts table.

    The delivery is read, its schema checked, invalid rows written with their
    reason to a quarantine table, and one row per id kept in the posts table.
    """
    ws = workspace or Workspace.fresh(spark, "ingest")
    raw = ingest.check_schema(spark.read.parquet(table_path(data_dir, "tweets")), TWEETS_SCHEMA)
    clean, rejected = ingest.validate_posts(raw)
    save_table(rejected, ws.name("posts_quarantine"))
    kept = ingest.best_per_id(clean, tie_cols=("text", "twitter_username", "create_time"))
    save_table(kept.select("id", "twitter_username", "post_time", "like_num", "text"),
               ws.name("posts"))
    return spark.table(ws.name("posts"))


def posts_table(spark: SparkSession, data_dir: str, ws: Workspace) -> str:
    """The current posts (one row per id) as a table partitioned by id range, written if absent."""
    from mentionflow.sources.tables import read_tweets

    name = ws.name("posts")
    if ws.exists("posts"):
        return name
    best = ingest.best_per_id(read_tweets(spark, data_dir))
    ingest.create_partitioned(best.withColumn("id_block", ingest.id_block("id")), name, "id_block")
    return name


def tweets_upsert_recaptures(spark: SparkSession, data_dir: str,
                             workspace: Workspace | None = None) -> DataFrame:
    """Merge the newest capture of every recaptured post into the posts table."""
    ws = workspace or Workspace.fresh(spark, "upsert")
    name = posts_table(spark, data_dir, ws)
    latest = ingest.latest_per_id(read_recaptures(spark, data_dir)).drop("captured_at")
    ingest.merge_by_key(spark, name, latest.withColumn("id_block", ingest.id_block("id")),
                        workspace=ws)
    return spark.table(name).select("id", "twitter_username", "create_time", "like_num", "text")


