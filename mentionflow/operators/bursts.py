"""Bursts: many people mentioning a handle in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.text import first_mention
from mentionflow.operators.reactions import post_millis

_DAY = 86_400_000


def timed_mentions(posts: DataFrame) -> DataFrame:
    """``node, at, author, id``: who mentions ``node`` at which millisecond; works on streams too."""
    rows = posts.select(first_mention("text").alias("node"), post_millis().alias("at"), F.col("twitter_username").alias("author"), "id")
    return rows.where("node <> author and at is not null")


def bursts(mentions: DataFrame, pause_minutes: int = 30, min_authors: int = 5) -> DataFrame:
    """``node, started_at, ended_at, n_authors, n_posts`` of every burst with ``min_authors`` or more.

    A burst ends where no mention follows within ``pause_minutes``.  The order
    of ``mentions`` and repeated rows don't matter.

    Times are compared within a handle's day; a day then only needs the last
    time and the last start of the days before it.  So no task holds all
    mentions of a handle, however long its burst.
    """
    times = mentions.select("node", "at", F.floor(F.col("at") / _DAY).alias("day")).distinct()
    within = Window.partitionBy("node", "day").orderBy("at")
    stepped = times.withColumn("before", F.lag("at").over(within))
    long_pause = F.col("at") - F.col("before") > pause_minutes * 60_000
    days = stepped.groupBy("node", "day").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max(F.when(long_pause, F.col("at"))).alias("restart"))
    earlier = Window.partitionBy("node").orderBy("day")
    opened = days.withColumn("ended", F.lag("last").over(earlier)).withColumn(
        "fresh", F.when(F.col("ended").isNull() | (F.col("first") - F.col("ended") > pause_minutes * 60_000), F.col("first")))
    # the burst that a day begins in: a new one, or the latest started on the days before
    started = F.max(F.coalesce("restart", "fresh")).over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    carried = opened.select("node", "day", F.coalesce("fresh", started).alias("carried"))
    latest = F.max(F.when(long_pause, F.col("at"))).over(within.rowsBetween(Window.unboundedPreceding, 0))
    placed = stepped.withColumn("latest", latest).join(carried, ["node", "day"]).select(
        "node", "at", F.coalesce("latest", "carried").alias("start"))
    return (mentions.join(placed, ["node", "at"]).groupBy("node", "start")
            .agg(F.max("at").alias("end"), F.countDistinct("author").alias("n_authors"), F.countDistinct("id").alias("n_posts"))
            .where(F.col("n_authors") >= min_authors)
            .select("node", F.timestamp_millis("start").alias("started_at"), F.timestamp_millis("end").alias("ended_at"), "n_authors", "n_posts"))
