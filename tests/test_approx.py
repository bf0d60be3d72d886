"""Estimates stay within their stated bounds of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from mentionflow.operators import degrees, edges as edge_ops, ranking, sketches, triangles
from mentionflow.sources.tables import read_edges, read_tweets
from tests.helpers import as_dict


@pytest.fixture(scope="module")
def tables(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    return read_tweets(spark, d), read_edges(spark, d).cache()


def test_distinct_counts(tables):
    tweets, edges = tables
    exact_v = edge_ops.vertex_count(edges).first()[0]
    est_v = sketches.approx_vertex_count(edges).first()[0]
    assert abs(est_v - exact_v) <= 0.02 * exact_v
    exact_a = tweets.where(F.col("twitter_username").isNotNull()).select("twitter_username").distinct().count()
    est_a = sketches.approx_distinct(tweets, "twitter_username").first()[0]
    assert abs(est_a - exact_a) <= 0.02 * exact_a


def test_heavy_hitters(tables):
    _, edges = tables
    e_count = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).count()
    exact = as_dict(degrees.in_degree(edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())),
                    value="in_degree")
    est = as_dict(sketches.approx_top_mentioned(edges, 20), value="in_degree_estimate")
    assert len(est) == 20
    for node, value in est.items():
        assert abs(value - exact[node]) <= 0.001 * e_count
    twentieth = sorted(exact.values(), reverse=True)[19]
    for node, value in exact.items():
        if value > twentieth + 0.002 * e_count:
            assert node in est


def test_heavy_hitters_small_capacity_undercount_bound(spark, tables):
    _, edges = tables
    rows = edges.where(F.col("src").isNotNull())
    n = rows.where(F.col("dst").isNotNull()).count()
    exact = as_dict(degrees.in_degree(rows.where(F.col("dst").isNotNull())), value="in_degree")
    est = as_dict(sketches.approx_top_mentioned(rows.repartition(4), 10, capacity=50),
                  value="in_degree_estimate")
    for node, value in est.items():
        assert exact[node] - n / 51 <= value <= exact[node]


def test_median(tables):
    tweets, _ = tables
    est = {r["day"]: r["median_likes"] for r in sketches.approx_weekday_median(tweets).collect()}
    groups = tweets.groupBy(F.substring("create_time", 1, 3).alias("day")).agg(
        F.sort_array(F.collect_list("like_num")).alias("v")).collect()
    for g in groups:
        values = g["v"]
        if not values:
            assert g["day"] not in est
            continue
        n = len(values)
        positions = [i + 1 for i, v in enumerate(values) if v == est[g["day"]]]
        assert positions
        slack = max(1, 0.01 * n)
        assert any(abs(p - n / 2) <= slack + 1 for p in positions)


def test_triangle_estimate(spark, tables):
    _, edges = tables
    exact = triangles.triangle_count(edges).first()[0]
    est = triangles.approx_triangle_count(edges).first()[0]
    assert abs(est - exact) <= 0.1 * exact
    for seed in (1, 2):
        assert abs(triangles.approx_triangle_count(edges, seed=seed).first()[0] - exact) <= 0.1 * exact
    acyclic = spark.createDataFrame([("a", "b"), ("b", "c"), ("a", "c")], "src string, dst string")
    assert triangles.approx_triangle_count(acyclic).first()[0] == 0


def test_chained_ranks(tables):
    _, edges = tables
    exact = ranking.pagerank(edges)
    approx = ranking.pagerank(edges, save_every=5)
    top = ranking.top_ranked(approx, 100, with_rank=True).collect()
    exact_map = as_dict(exact)
    for r in top:
        assert r["rank"] == pytest.approx(exact_map[r["node"]], rel=0.01)
