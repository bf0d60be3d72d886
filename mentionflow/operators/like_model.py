"""How many likes a post will get, learnt from earlier posts.

The forecast is a typical value (the median, on a logarithmic scale) of the
author's earlier posts, drawn towards that of all posts the fewer there are,
plus what posts of this weekday and kind usually get on top.  How strongly to
draw, and whether weekday and kind help, is decided on the latest fifth of the
earlier posts.  The model is a table of authors and a table of kinds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import LIVE_STREAM_TERMS, contains_all
from mentionflow.operators.reactions import post_millis
from mentionflow.plans.workspace import Workspace

#: Numbers of posts at which an author's own typical value counts half; the last one ignores it.
PULLS = (0.0, 1.0, 3.0, 10.0, 30.0, 100.0, 1e18)
_DAY = 86_400_000


def posts_at(tweets: DataFrame) -> DataFrame:
    """``id, at, likes, author, kind``: one row per post with a known time.

    Of several captures count the earliest time and the most likes; ``kind``
    is the weekday and whether the post announces a live stream.
    """
    likes = F.greatest(F.col("like_num"), F.lit(0))
    posts = tweets.groupBy("id").agg(
        F.min(post_millis()).alias("at"), F.max(F.when(F.col("like_num").isNotNull(), likes)).alias("likes"),
        F.min("twitter_username").alias("author"), F.max(F.coalesce(contains_all("text", LIVE_STREAM_TERMS), F.lit(False))).alias("live"))
    weekday = F.pmod(F.floor(F.col("at") / _DAY), F.lit(7))
    return posts.where("at is not null").select("id", "at", "likes", "author", (weekday * 2 + F.col("live").cast("int")).alias("kind"))


def _typical(column: str = "y"):
    return F.percentile_approx(column, 0.5, 10_000)


def _authors(known: DataFrame) -> DataFrame:
    """``author, own, n, common``: typical value and number of each author's posts, and the value of all."""
    common = known.agg(_typical().alias("common"))
    return known.groupBy("author").agg(_typical().alias("own"), F.count(F.lit(1)).alias("n")).join(F.broadcast(common))


def _drawn(pull: float):
    return F.col("common") + (F.col("own") - F.col("common")) * F.col("n") / (F.col("n") + F.lit(pull))


class LikeModel:
    """The model in ``workspace``; learnt from ``earlier`` (see :func:`posts_at`) if it isn't there yet."""

    def __init__(self, workspace: Workspace, earlier: DataFrame):
        known = workspace.keep("known", earlier.where("likes is not null").select("at", "author", "kind", F.log1p("likes").alias("y")))
        pull, use_kind = self._choose(known)
        authors = _authors(known).select("author", _drawn(pull).alias("typical"), "common")
        self.authors = workspace.keep("authors", authors)
        self.common = workspace.keep("common", known.agg(F.coalesce(_typical(), F.lit(0.0)).alias("common")))
        rest = known.join(self.authors, known["author"].eqNullSafe(self.authors["author"]))
        extra = F.percentile_approx(F.col("y") - F.col("typical"), 0.5, 10_000) if use_kind else F.lit(0.0)
        self.kinds = workspace.keep("kinds", rest.groupBy("kind").agg(extra.alias("extra")))

    @staticmethod
    def _choose(known: DataFrame) -> tuple[float, bool]:
        """The pull with the smallest error on the latest fifth, and whether kinds make it smaller."""
        cut = known.agg(F.percentile_approx("at", 0.8)).first()[0]
        if cut is None:
            return PULLS[-1], False
        authors, common = _authors(known.where(F.col("at") <= cut)), known.where(F.col("at") <= cut).agg(_typical().alias("all"))
        guessed = known.join(authors, known["author"].eqNullSafe(authors["author"]), "left").join(F.broadcast(common)).select(
            "at", "kind", "y", *[F.coalesce(_drawn(p), F.col("all")).alias(f"g{i}") for i, p in enumerate(PULLS)])
        late = guessed.where(F.col("at") > cut)
        errors = late.agg(*[F.avg(F.abs(F.col("y") - F.col(f"g{i}"))) for i in range(len(PULLS))]).first()
        if errors[0] is None:
            return PULLS[-1], False
        best = min(range(len(PULLS)), key=lambda i: errors[i])
        rest = F.col("y") - F.col(f"g{best}")
        extra = guessed.where(F.col("at") <= cut).groupBy("kind").agg(F.percentile_approx(rest, 0.5, 10_000).alias("extra"))
        # fourteen kinds
        with_kind = late.join(F.broadcast(extra), "kind", "left").agg(F.avg(F.abs(rest - F.coalesce("extra", F.lit(0.0))))).first()[0]
        return PULLS[best], with_kind < errors[best]

    def forecast(self, posts: DataFrame) -> DataFrame:
        """``id, forecast`` for ``posts`` with ``id, author, kind``: likes to expect, 0 or more.

        Authors without earlier posts get what is typical of all; without any
        earlier post at all the forecast is 0.
        """
        named = posts.select("id", F.col("author").alias("by"), "kind")
        rows = (named.join(self.authors.drop("common"), F.col("by").eqNullSafe(F.col("author")), "left")
                .join(F.broadcast(self.kinds), "kind", "left").join(F.broadcast(self.common)))
        value = F.coalesce("typical", "common") + F.coalesce("extra", F.lit(0.0))
        return rows.select("id", F.greatest(F.expm1(value), F.lit(0.0)).alias("forecast"))
