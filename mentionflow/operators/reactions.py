"""What posts say about handles over time: resolved mentions, trends, reactions and rewordings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mentionflow.functions.text import LIVE_STREAM_TERMS, all_mentions, ascii_lower, contains_all, first_mention
from mentionflow.operators.ingest import ISO_POST_TIME_PATTERN, POST_TIME_PATTERN

_DAY = 86_400_000


def post_millis(create_time: str = "create_time") -> Column:
    """Milliseconds since 1970 of a post time in either delivered form, else NULL.

    The weekday may be any; the rest must name a real time.
    """
    c = F.col(create_time)
    named = F.when(c.rlike(POST_TIME_PATTERN), F.try_to_timestamp(F.substring(c, 5, 26), F.lit("MMM dd HH:mm:ss Z yyyy")))
    plain = F.when(c.rlike(ISO_POST_TIME_PATTERN), F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")))
    return F.unix_millis(F.coalesce(named, plain))


def resolved_mentions(tweets: DataFrame) -> DataFrame:
    """``src, dst, n_posts``: who mentions which account in how many posts.

    Every mention of a text counts, hosts of e-mail addresses excepted.  A name
    stands for the author spelled just so, else for the first author in binary
    order who differs in the case of A-Z only, else for itself in lower case.
    """
    rows = tweets.where("twitter_username is not null").select(F.col("twitter_username").alias("src"), "id", "text")
    named = rows.select("src", "id", F.explode(all_mentions("text", skip_addresses=True)).alias("name")).distinct()
    authors = rows.select(F.col("src").alias("author")).distinct()
    alike = authors.groupBy(ascii_lower("author").alias("plain")).agg(F.min("author").alias("alike"))
    names = named.select("name", ascii_lower("name").alias("plain")).distinct()
    account = F.coalesce("author", "alike", "plain")
    known = names.join(authors, names["name"] == authors["author"], "left").join(alike, "plain", "left").select("name", account.alias("dst"))
    return (named.join(known, "name").select("src", "dst", "id").distinct()
            .groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_posts")))


def rising_handles(tweets: DataFrame, k: int = 10) -> DataFrame:
    """``week, node, n_posts, n_before``: the ``k`` handles of each week whose mentions rose most.

    Weeks begin on Monday, UTC, and are named by it.  Posts count once in a
    week, by their id; ties go to the first handle in binary order.
    """
    # day 0 was a Thursday
    week = F.floor((post_millis() / _DAY + 3) / 7).cast("int")
    posts = tweets.select(week.alias("number"), first_mention("text").alias("node"), "id").where("number is not null and node is not null")
    counts = posts.distinct().groupBy("number", "node").agg(F.count("id").alias("n_posts"))
    earlier = Window.partitionBy("node").orderBy("number")
    before = F.when(F.lag("number").over(earlier) == F.col("number") - 1, F.lag("n_posts").over(earlier)).otherwise(0)
    rose = F.col("n_posts") - F.col("n_before")
    best = Window.partitionBy("number").orderBy(F.desc("rose"), "node")
    top = counts.withColumn("n_before", before).withColumn("rose", rose).where("rose > 0").withColumn("place", F.row_number().over(best))
    monday = F.date_add(F.lit("1970-01-01").cast("date"), F.col("number") * 7 - 3)
    return top.where(F.col("place") <= k).select(monday.alias("week"), "node", "n_posts", "n_before")


def announcement_response(tweets: DataFrame) -> DataFrame:
    """``id, twitter_username, announced_at, n_before, n_after`` of every live-stream announcement.

    The counts are the posts by others that mention the streamer, in the 24
    hours before the announcement and after it.

    Mentions and the four ends of both windows are sorted together by handle
    and day, so a running count answers each end at once.  A window spans two
    days: what is left of the first after its start, and the second up to its end.
    """
    posts = tweets.select("id", F.col("twitter_username").alias("author"), post_millis().alias("at"), "text").where("at is not null")
    day = F.floor(F.col("at") / _DAY)
    mentions = (posts.select("id", "author", "at", first_mention("text").alias("handle"))
                .where("handle is not null and (author is null or author <> handle)").select("handle", "id", "at").distinct())
    announced = posts.where(contains_all("text", LIVE_STREAM_TERMS) & F.col("author").isNotNull()).select(
        F.col("author").alias("handle"), F.struct("id", F.col("at").alias("time")).alias("post"), "at").distinct()

    def end(shift: int, turn: int, side: str, rest: bool) -> Column:
        return F.struct((F.col("at") + shift).alias("at"), F.lit(turn).alias("turn"), F.lit(side).alias("side"), F.lit(rest).alias("rest"))

    # turn 0 comes before mentions of the same moment, turn 2 after them
    ends = announced.select("handle", "post", F.explode(F.array(
        end(-_DAY, 0, "before", True), end(0, 0, "before", False), end(0, 2, "after", True), end(_DAY, 2, "after", False))).alias("x"))
    points = ends.select("handle", "post", "x.*").unionByName(mentions.select("handle", "at", F.lit(1).alias("turn")), True)
    block = Window.partitionBy("handle", day)
    so_far = F.count_if(F.col("turn") == 1).over(block.orderBy("at", "turn").rowsBetween(Window.unboundedPreceding, 0))
    counted = F.when(F.col("rest"), F.count_if(F.col("turn") == 1).over(block) - so_far).otherwise(so_far)
    sides = points.withColumn("n", counted).where("turn <> 1").groupBy("handle", "post")
    return sides.agg(F.sum(F.when(F.col("side") == "before", F.col("n")).otherwise(0)).alias("n_before"),
                     F.sum(F.when(F.col("side") == "after", F.col("n")).otherwise(0)).alias("n_after")).select(
        "post.id", F.col("handle").alias("twitter_username"), F.timestamp_millis("post.time").alias("announced_at"), "n_before", "n_after")


def text_history(tweets: DataFrame, captures: DataFrame) -> DataFrame:
    """``id, version, text, valid_from, valid_to``: every wording of each post in order.

    The first is that of the most liked row of ``tweets`` (valid since NULL),
    then come those of the ``captures`` by time; equal neighbours, NULL texts
    included, are one version.  The last one is valid until NULL.
    """
    likes, text = F.col("like_num"), F.col("text")
    first = tweets.groupBy("id").agg(F.min(F.struct(
        likes.isNull().alias("unknown"), (-likes).alias("likes"), text.isNotNull().alias("held"), "text"))["text"].alias("text"))
    texts = first.withColumn("valid_from", F.lit(None).cast("timestamp")).unionByName(
        captures.select("id", "text", F.col("captured_at").alias("valid_from")).distinct())
    # NULL, the row from tweets, sorts first
    order = Window.partitionBy("id").orderBy("valid_from")
    changed = (F.row_number().over(order) == 1) | ~F.lag("text").over(order).eqNullSafe(text)
    return texts.withColumn("changed", changed).where("changed").select(
        "id", F.row_number().over(order).cast("long").alias("version"), "text", "valid_from", F.lead("valid_from").over(order).alias("valid_to"))
