"""When news could reach each handle through mentions made one after another.

Whoever has the news passes it on with every later mention.  The search keeps
the earliest known time of each handle.  When a handle turns out to have heard
earlier, only its mentions between the new time and the old one are followed,
so every mention is followed once at most, however often times improve.  The
mentions lie in a salted, bucketed table and are never shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from mentionflow.functions.text import first_mention
from mentionflow.operators.reactions import post_millis
from mentionflow.plans.adjacency import DEFAULT_SPLIT_ROWS, buckets_for, num_buckets, replicate, salt_of, write_bucketed
from mentionflow.plans.workspace import Workspace, new_token

#: Before every post: the start has the news from the outset.
_OUTSET = -(1 << 62)


def spread_times(tweets: DataFrame, start: str, workspace: Workspace | None = None,
                 split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """``node, heard_at, heard_from``: who gets the news of ``start``, when first and from whom.

    A post passes the news to the first handle it mentions if its author had
    it before the time of the post.  Of several such posts of the same moment
    the first author in binary order counts.  ``start`` always has a row, with
    NULLs.  Posts without an author or a valid time are ignored.
    """
    spark = tweets.sparkSession
    ws = workspace or Workspace.fresh(spark, "spread")
    posts = tweets.select(F.col("twitter_username").alias("src"), first_mention("text").alias("dst"), post_millis().alias("at"))
    passed = ws.keep("mentions", posts.where(
        F.col("src").isNotNull() & F.col("at").isNotNull() & (F.col("dst") != start)).distinct())
    fans = ws.keep("authors", passed.groupBy("src").agg(buckets_for(F.count(F.lit(1)), split_rows).alias("buckets")))
    salted = passed.join(fans, "src").select("src", salt_of(F.struct("dst", "at"), "buckets").alias("salt"), "dst", "at")
    mentions = write_bucketed(salted, ws.name(f"mentions_{new_token()}"), num_buckets(spark, passed.count()))

    first = F.struct(F.lit(_OUTSET).alias("at"), F.lit(None).cast("string").alias("src"))
    known = spark.range(1).select(F.lit(start).alias("node"), first.alias("heard"), F.lit(None).cast("bigint").alias("before"),
                                  F.lit(True).alias("earlier"))
    while True:
        seen, path = Observation(f"spread-{new_token()}"), ws.path(f"heard-{new_token()}")
        known.observe(seen, F.count_if("earlier").alias("n")).write.parquet(path)
        known = spark.read.parquet(path)
        if not seen.get["n"]:
            break
        known = _pass_on(mentions, fans, known)
    return known.select("node", F.when(F.col("heard.at") != _OUTSET, F.timestamp_millis("heard.at")).alias("heard_at"),
                        F.col("heard.src").alias("heard_from"))


def _pass_on(mentions: DataFrame, fans: DataFrame, known: DataFrame) -> DataFrame:
    """``known`` after the handles that heard ``earlier`` than thought have passed the news on."""
    senders = known.where("earlier").select(F.col("node").alias("src"), F.col("heard.at").alias("since"), "before")
    spread = replicate(senders.join(fans, "src")).drop("buckets")
    told = mentions.join(spread, ["src", "salt"]).where("at > since and (before is null or at <= before)")
    best = told.groupBy(F.col("dst").alias("node")).agg(F.min(F.struct("at", "src")).alias("told"))
    old, new = F.col("heard.at"), F.col("told.at")
    return known.select("node", "heard").join(best, "node", "full").select(
        "node", F.least("heard", "told").alias("heard"), old.alias("before"),
        F.coalesce(new < F.coalesce(old, F.lit(1 << 62)), F.lit(False)).alias("earlier"))
