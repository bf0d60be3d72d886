"""Engagement and popularity of authors.

*Popular* handles are liked and mentioned at least as much as average;
*unpopular* ones are strictly below average on both.  The like bar is the
mean of per-author means (each author weighs the same), and the mention bar
is the mean in-degree over every destination value of the edge list.  Both
bars are one-row aggregates, the only frames this module broadcasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import weekday_prefix
from mentionflow.operators.degrees import in_degree, ranked

POPULAR = "popular"
UNPOPULAR = "unpopular"
NEITHER = "neither"


def weekday_likes(tweets: DataFrame) -> DataFrame:
    """Mean likes per weekday group (first three characters of the time)."""
    return tweets.groupBy(weekday_prefix("create_time").alias("day")).agg(
        F.avg("like_num").alias("avg_likes"))


def best_weekday(tweets: DataFrame, k: int = 1, with_rank: bool = False) -> DataFrame:
    """The ``k`` weekday groups with the highest mean likes, best first.

    NULL means rank last; ties go to the smaller day.  The group count is
    tiny, so the final sort and numbering run on a handful of rows.
    """
    top = weekday_likes(tweets).orderBy(
        F.desc_nulls_last("avg_likes"), F.asc_nulls_first("day")).limit(k)
    if with_rank:
        return ranked(top, [F.desc_nulls_last("avg_likes"), F.asc_nulls_first("day")]).select(
            "rank", "day", "avg_likes")
    return top


def user_avg_likes(tweets: DataFrame) -> DataFrame:
    """Mean non-NULL likes per author (NULL author is one group)."""
    return tweets.groupBy("twitter_username").agg(F.avg("like_num").alias("avg_likes"))


def reaches(value: str, bar: str) -> Column:
    """Whether a value is at its bar or above; means of equal numbers may differ in their last digits."""
    return F.col(value) >= F.col(bar) - F.abs(F.col(bar)) * 1e-12


def popularity_bars(tweets: DataFrame, edges: DataFrame) -> DataFrame:
    """One row: ``like_bar`` and ``degree_bar``."""
    like_bar = user_avg_likes(tweets).agg(F.avg("avg_likes").alias("like_bar"))
    degree_bar = in_degree(edges).agg(F.avg("in_degree").alias("degree_bar"))
    return like_bar.crossJoin(degree_bar)


def handle_classes(tweets: DataFrame, edges: DataFrame) -> DataFrame:
    """``handle, class`` for non-NULL handles that post and are mentioned.

    Handles lacking a mean or an in-degree have no row (they are neither).
    """
    means = user_avg_likes(tweets).where(F.col("twitter_username").isNotNull())
    degs = in_degree(edges).where(F.col("node").isNotNull())
    bars = F.broadcast(popularity_bars(tweets, edges))
    both = means.join(degs, means["twitter_username"] == degs["node"]).crossJoin(bars)
    cls = (
        F.when((reaches("avg_likes", "like_bar"))
               & (reaches("in_degree", "degree_bar")), F.lit(POPULAR))
        .when((~reaches("avg_likes", "like_bar"))
              & (~reaches("in_degree", "degree_bar")), F.lit(UNPOPULAR))
        .otherwise(F.lit(NEITHER))
    )
    return both.select(F.col("twitter_username").alias("handle"), cls.alias("class"))


def popular_users(tweets: DataFrame, edges: DataFrame) -> DataFrame:
    return (handle_classes(tweets, edges).where(F.col("class") == POPULAR)
            .select(F.col("handle").alias("twitter_username")))


def unpopular_users(tweets: DataFrame, edges: DataFrame) -> DataFrame:
    return (handle_classes(tweets, edges).where(F.col("class") == UNPOPULAR)
            .select(F.col("handle").alias("twitter_username")))


def unpopular_cohort_edges(tweets: DataFrame, edges: DataFrame) -> DataFrame:
    """Edge rows leaving unpopular users; repeats and NULL ``dst`` kept."""
    users = unpopular_users(tweets, edges)
    return edges.join(users, edges["src"] == users["twitter_username"], "left_semi")


def popular_mention_probability(tweets: DataFrame, edges: DataFrame,
                                drop_unmatched: bool = False) -> DataFrame:
    """Share of edge rows from unpopular users that reach a popular user.

    With ``drop_unmatched`` the rows without a destination are removed before
    anything is computed.  Always one row; NULL when no row qualifies.
    """
    if drop_unmatched:
        edges = edges.where(F.col("dst").isNotNull())
    classes = handle_classes(tweets, edges)
    unpop = classes.where(F.col("class") == UNPOPULAR).select(F.col("handle").alias("__u"))
    pop = classes.where(F.col("class") == POPULAR).select(F.col("handle").alias("__p"))
    sample = edges.join(unpop, edges["src"] == unpop["__u"], "left_semi")
    hits = sample.join(pop, sample["dst"] == pop["__p"], "left")
    return hits.agg(
        F.try_divide(F.count("__p").cast("double"), F.count(F.lit(1)).cast("double"))
        .alias("popular_unpopular")
    )


def popularity_mention_matrix(tweets: DataFrame, edges: DataFrame) -> DataFrame:
    """Edge rows counted by the popularity class of both ends."""
    classes = handle_classes(tweets, edges)
    s = classes.select(F.col("handle").alias("__s"), F.col("class").alias("src_class"))
    d = classes.select(F.col("handle").alias("__d"), F.col("class").alias("dst_class"))
    j = (edges.join(s, edges["src"] == s["__s"], "left")
         .join(d, edges["dst"] == d["__d"], "left"))
    return (
        j.select(F.coalesce("src_class", F.lit(NEITHER)).alias("src_class"),
                 F.coalesce("dst_class", F.lit(NEITHER)).alias("dst_class"))
        .groupBy("src_class", "dst_class").agg(F.count(F.lit(1)).alias("n_edges"))
    )


def engagement_profile(tweets: DataFrame, edges: DataFrame) -> DataFrame:
    """One row per non-NULL handle seen as author or at either edge end.

    Posts, likes and both degrees come from one aggregation over a union of
    per-row facts, so each handle is shuffled once whatever its volume.
    """
    long0 = F.lit(0).cast("long")
    null_long = F.lit(None).cast("long")
    posts = tweets.select(
        F.col("twitter_username").alias("handle"), F.lit(1).cast("long").alias("n_tweets"),
        F.col("like_num").alias("like_num"), long0.alias("i"), long0.alias("o"),
        F.lit(False).alias("is_dst"))
    as_dst = edges.select(
        F.col("dst").alias("handle"), long0.alias("n_tweets"), null_long.alias("like_num"),
        F.col("src").isNotNull().cast("long").alias("i"), long0.alias("o"),
        F.lit(True).alias("is_dst"))
    as_src = edges.select(
        F.col("src").alias("handle"), long0.alias("n_tweets"), null_long.alias("like_num"),
        long0.alias("i"), F.col("dst").isNotNull().cast("long").alias("o"),
        F.lit(False).alias("is_dst"))
    facts = posts.unionByName(as_dst).unionByName(as_src).where(F.col("handle").isNotNull())
    prof = facts.groupBy("handle").agg(
        F.sum("n_tweets").alias("n_tweets"),
        F.avg("like_num").alias("avg_likes"),
        F.sum("i").alias("in_degree"),
        F.sum("o").alias("out_degree"),
        F.max("is_dst").alias("is_dst"),
    )
    bars = F.broadcast(popularity_bars(tweets, edges))
    cls = (
        F.when(F.col("is_dst") & (reaches("avg_likes", "like_bar"))
               & (reaches("in_degree", "degree_bar")), F.lit(POPULAR))
        .when(F.col("is_dst") & (~reaches("avg_likes", "like_bar"))
              & (~reaches("in_degree", "degree_bar")), F.lit(UNPOPULAR))
        .otherwise(F.lit(NEITHER))
    )
    return prof.crossJoin(bars).select(
        F.col("handle").alias("twitter_username"), "n_tweets", "avg_likes",
        "in_degree", "out_degree", cls.alias("class"))
