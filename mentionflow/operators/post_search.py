"""Ranked full-text search over posts, from an index that is built once.

The index has three parts in a workspace: ``posts`` (each different post, with
numbers that rise with its id and text), ``postings`` (how often each word
stands in each numbered post, in order of the word) and ``sizes`` (number and
mean length of posts).  Both large parts are range-partitioned and sorted, so a
search skips all files and row groups that hold none of its words; a very
common word spans several files.  Words are counted within their post, so each
part is shuffled only once.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import ascii_lower
from mentionflow.plans.workspace import Workspace

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
#: Parameters of the BM25 score: how soon repeats of a word stop to count, and how much long posts lose.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: str | Column) -> Column:
    """Runs of letters, marks and numbers, A-Z in lower case."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), F.lit(0))


def _postings(posts: DataFrame) -> DataFrame:
    """``post, length, word, n``: how often each word stands in each post."""
    listed = posts.where("length > 0").select("post", "length", F.sort_array(words("text")).alias("words"))
    # equal words now stand together, and each run of them starts where a word differs from the one before
    starts = F.filter(F.sequence(F.lit(0), F.col("length") - 1), lambda i: ~F.get("words", i).eqNullSafe(F.get("words", i - 1)))
    runs = F.transform("starts", lambda start, at: F.struct(
        F.get("words", start).alias("word"), (F.coalesce(F.get("starts", at + 1), F.col("length")) - start).alias("n")))
    return listed.withColumn("starts", starts).select("post", "length", F.inline(runs))


class PostIndex:
    """The index in ``workspace``; of ``tweets`` if it isn't there yet."""

    def __init__(self, workspace: Workspace, tweets: DataFrame):
        self.spark = workspace.spark
        different = tweets.select("id", "text").where("text is not null").repartitionByRange("id", "text").distinct()
        posts = different.withColumn("length", F.size(words("text"))).sortWithinPartitions("id", "text")
        self.posts = workspace.keep("numbered_posts", posts.withColumn("post", F.monotonically_increasing_id()))
        self.postings = workspace.keep("numbered_postings", _postings(self.posts).repartitionByRange("word", "post").sortWithinPartitions("word", "post"))
        self.sizes = workspace.keep("sizes", self.posts.agg(F.count(F.lit(1)).alias("n_posts"), F.avg("length").alias("mean_length")))

    def search(self, query: str, k: int = 100) -> DataFrame:
        """``id, text, score`` of the ``k`` posts most relevant to the words of ``query``.

        Posts with none of the words are never returned.  Ties go to the lower
        id, then to the first text in binary order.
        """
        wanted = self.spark.range(1).select(F.array_distinct(words(F.lit(query)))).first()[0]
        found = self.postings.where(F.col("word").isin(wanted))
        holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
        rarity = F.log(1 + (F.col("n_posts") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
        length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length")
        weight = rarity * (SATURATION + 1) * F.col("n") / (F.col("n") + SATURATION * length)
        # one row for each word of the query, and one row of sizes
        scored = (found.join(F.broadcast(holders), "word").join(F.broadcast(self.sizes))
                  .groupBy("post").agg(F.round(F.sum(weight), 9).alias("score")))
        # posts are numbered in the order that decides ties
        best = [r["post"] for r in scored.orderBy(F.desc("score"), "post").limit(k).select("post").collect()]
        # equalities, unlike a long list of values, are checked against the statistics of row groups
        among = reduce(or_, (F.col("post") == i for i in best), F.lit(False))
        return (self.posts.where(among).join(scored.where(among), "post").select("id", "text", "score")
                .orderBy(F.desc("score"), "id", "text"))
