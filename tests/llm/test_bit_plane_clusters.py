"""Clusters from bit planes equal plain integer arithmetic."""

from __future__ import annotations

import hashlib
import os

import numpy as np

from mentionflow.llm import bit_plane_clusters as planes
from mentionflow.llm.queries import embedding_clusters

SCHEMA = "vec_id bigint, embedding array<float>, planes string, cluster string"


def plain_clusters(rows, k=16, rounds=3):
    """``vec_id, cluster, distance`` by lists of whole numbers, and the centroids."""
    kept = [(i, np.floor(64 * np.array(v, np.float64)).astype(np.int64)) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    order = sorted(kept, key=lambda r: hashlib.sha256(f"1:{'' if r[0] is None else r[0]}".encode()).hexdigest())
    centroids = [v for _, v in order[:k]]

    def joined():
        all_ = [[int(((v - c) ** 2).sum()) for c in centroids] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in all_]

    for _ in range(rounds):
        found = joined()
        for c in range(len(centroids)):
            own = [v for (_, v), (at, _) in zip(kept, found) if at == c]
            if own:
                centroids[c] = np.array([sum(int(x) for x in column) // len(own) for column in zip(*own)])
    return [(i, c, d) for (i, _), (c, d) in zip(kept, joined())], centroids


def test_planes_give_exact_products():
    draw = np.random.default_rng(0)
    for top in (1, 100, planes.LIMIT):
        a, b = draw.integers(-top, top, (50, 64)), draw.integers(-3, 3, (7, 64))
        x, y = planes.pack(a), planes.pack(b)
        assert (planes.dots(x, y) == a @ b.T).all()
        assert (planes.norms(x) == (a * a).sum(axis=1)).all()
        assert (planes.sums(x) == a.sum(axis=0)).all()
    zero = planes.pack(np.zeros((2, 64), np.int64))
    assert planes.norms(zero).tolist() == [0, 0]


def check(spark, folder, rows):
    want, centroids = plain_clusters(rows)
    got = embedding_clusters(spark, folder).collect()
    assert sorted((r.vec_id or -1, r.cluster, r.distance) for r in got) == sorted((i or -1, c, d) for i, c, d in want)
    for r in got:
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.inertia == sum(d for _, _, d in want)
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest()


def test_given_vectors(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    check(spark, folder, [tuple(r) for r in rows])


def test_odd_vectors(spark, tmp_path):
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=64).astype(np.float32).tolist()) for i in range(40)]
    rows += [rows[3]] * 30 + [(None, rows[5][1]), (50, [1e4] * 64), (51, [-0.001] * 64)]
    rows += [(60, None), (61, []), (62, [1.0] * 63), (63, [None] + [1.0] * 63),
             (64, [float("nan")] + [1.0] * 63), (65, [float("-inf")] + [1.0] * 63)]
    spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    check(spark, str(tmp_path), rows)


def test_few_and_no_vectors(spark):
    one = planes.cluster(spark.createDataFrame([(7, [0.5] * 64, "", "")], SCHEMA))
    assert [tuple(r) for r in one.members.collect()] == [(7, 0, 0)]
    assert [tuple(r) for r in one.centroids.collect()] == [(0, [32] * 64, 1, 0)]
    none = planes.cluster(spark.createDataFrame([], SCHEMA))
    assert none.members.count() == none.centroids.count() == 0


def test_vectors_out_of_range_have_no_row(spark):
    rows = [(1, [0.5] * 64, "", ""), (2, [1e30] * 64, "", "")]
    assert [r.vec_id for r in planes.cluster(spark.createDataFrame(rows, SCHEMA)).members.collect()] == [1]
