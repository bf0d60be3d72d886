"""Approximate answers that need one pass and bounded memory.

* Distinct counts use Spark's HyperLogLog++ aggregate.
* Heavy hitters use Misra-Gries summaries (mergeable summaries, Agarwal et
  al., PODS 2012): every task keeps at most ``capacity`` counters while it
  streams its rows, the summaries are merged by one small aggregation, and
  each estimate undercounts by at most (rows / (capacity + 1)).
* Medians use Spark's approximate percentile aggregate.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mentionflow.functions.text import weekday_prefix


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.005) -> DataFrame:
    """One row: estimated number of distinct non-NULL values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("estimate"))


def approx_vertex_count(edges: DataFrame, rsd: float = 0.005) -> DataFrame:
    """One row: estimated number of vertices, NULL counted once if present."""
    ends = edges.select(F.explode(F.array("src", "dst")).alias("node"))
    return ends.agg(
        (F.approx_count_distinct("node", rsd)
         + F.coalesce(F.max(F.col("node").isNull().cast("int")), F.lit(0))).cast("double").alias("n_vertices_estimate"))


def _misra_gries(column: str, capacity: int):
    def summarise(batches):
        counts = pd.Series(dtype="int64")
        for pdf in batches:
            counts = counts.add(pdf[column].value_counts(), fill_value=0)
            if len(counts) > capacity:
                cut = counts.nlargest(capacity + 1).iloc[-1]
                counts = counts[counts > cut] - cut
        yield pd.DataFrame({"item": counts.index.astype(object),
                            "n": counts.to_numpy().astype("int64")})
    return summarise


def heavy_hitters(values: DataFrame, column: str, k: int, capacity: int = 2000) -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``column`` with estimates.

    Estimates never exceed the true count and fall short by at most
    rows / (capacity + 1).
    """
    summaries = values.select(column).where(F.col(column).isNotNull()).mapInPandas(
        _misra_gries(column, capacity), "item string, n long")
    merged = summaries.groupBy("item").agg(F.sum("n").alias("estimate"))
    return merged.orderBy(F.desc("estimate"), F.asc("item")).limit(k)


def approx_top_mentioned(edges: DataFrame, k: int = 20, capacity: int = 2000) -> DataFrame:
    """The ``k`` most mentioned handles with estimated in-degrees."""
    rows = edges.where(F.col("src").isNotNull()).select("dst")
    return heavy_hitters(rows, "dst", k, capacity).select(
        F.col("item").alias("node"), F.col("estimate").cast("long").alias("in_degree_estimate"))


def approx_weekday_median(tweets: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median likes per weekday group with any non-NULL likes."""
    return (tweets.groupBy(weekday_prefix("create_time").alias("day"))
            .agg(F.percentile_approx("like_num", 0.5, accuracy).alias("median_likes"))
            .where(F.col("median_likes").isNotNull())
            .select("day", F.col("median_likes").cast("long").alias("median_likes")))
