"""Keyword search and table previews over posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import LIVE_STREAM_TERMS, contains_all, first_mention, weekday_prefix
from mentionflow.operators.ingest import post_day
from mentionflow.sources.catalog import save_table


def preview(df: DataFrame, n: int = 3, save_as: str | None = None) -> DataFrame:
    """Any ``n`` rows of ``df``, unchanged; a cheap check that it reads.

    With ``save_as`` the rows are also saved as that new table (failing if
    it exists) and the saved rows are returned.
    """
    rows = df.limit(n)
    if save_as is None:
        return rows
    save_table(rows, save_as)
    return df.sparkSession.table(save_as)


def keyword_search(tweets: DataFrame, terms=LIVE_STREAM_TERMS) -> DataFrame:
    """``id, text`` of posts containing every term, case-sensitively.

    The filter is a plain ``contains`` conjunction, evaluated in generated
    code right after the scan; repeated rows stay repeated.
    """
    return tweets.where(contains_all("text", terms)).select("id", "text")


def live_tweets_by_weekday(tweets: DataFrame, terms=LIVE_STREAM_TERMS) -> DataFrame:
    """Announcement posts per weekday group: how many, and their mean likes."""
    return (
        tweets.where(contains_all("text", terms))
        .groupBy(weekday_prefix("create_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_tweets"), F.avg("like_num").alias("avg_likes"))
    )


def streamers(tweets: DataFrame, terms=LIVE_STREAM_TERMS) -> DataFrame:
    """Distinct non-NULL authors of live-stream announcement posts."""
    return (
        tweets.where(contains_all("text", terms) & F.col("twitter_username").isNotNull())
        .select("twitter_username").distinct()
    )


def daily_volume(tweets: DataFrame, terms=LIVE_STREAM_TERMS) -> DataFrame:
    """Posts per UTC day, with how many mention a handle and announce a stream.

    Posts whose time is missing or malformed form the NULL day.
    """
    mentions = F.col("text").contains("@") & first_mention("text").isNotNull()
    return tweets.groupBy(post_day("create_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_if(mentions).alias("n_mention_posts"),
        F.count_if(contains_all("text", terms)).alias("n_live_posts"),
    )
