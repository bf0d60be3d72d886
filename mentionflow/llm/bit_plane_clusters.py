"""Clusters of integer vectors around moving centroids, measured on bit planes.

A vector of 64 components becomes one 64-bit word per binary digit: plane ``i``
holds digit ``i`` of every component, in two's complement with the sign last.
The dot product of two vectors is then a sum of popcounts over pairs of planes,

    x . c = sum over i, j of  weight_i * weight_j * popcount(x_i AND c_j),

and with it every squared distance is exact.  Component sums of a cluster come
from the same planes: how often each bit is set, times the plane's weight.

The vectors are packed once and stored; a turn then reads a few words for each.
Only centroids and one sum per cluster and component reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType

from mentionflow.plans.workspace import checkpoint_root, new_token

#: Components of a vector: the bits of one word.
SIZE = 64
#: Scaled components below this keep every squared distance within 63 bits.
LIMIT = 1 << 27
#: Vectors that are packed or compared at once.
_ROWS = 4096


class Clusters(NamedTuple):
    """``members``: the id column, ``cluster``, ``distance`` (squared).

    ``centroids``: one row per centroid with ``cluster``, ``centroid`` (its
    components), ``n_members`` and ``inertia`` (the sum of their distances).
    """

    members: DataFrame
    centroids: DataFrame


def pack(vectors: np.ndarray) -> np.ndarray:
    """Bit planes of integer vectors: a row of 64-bit words for each row of 64 components."""
    span = np.where(vectors < 0, ~vectors, vectors).max(initial=0)
    digits = np.arange(int(span).bit_length() + 1)
    bits = ((vectors[:, None, :] >> digits[:, None]) & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[..., 0]


def weights(planes: np.ndarray) -> np.ndarray:
    """What a bit of each plane is worth; the last plane holds the signs."""
    worth = 1 << np.arange(planes.shape[1], dtype=np.int64)
    worth[-1] *= -1
    return worth


def dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot product of every vector of ``a`` with every one of ``b``, both as planes."""
    found = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(weights(a)):
        for j, y in enumerate(weights(b)):
            found += x * y * np.bitwise_count(a[:, i, None] & b[None, :, j]).astype(np.int64)
    return found


def norms(a: np.ndarray) -> np.ndarray:
    """Dot product of every vector with itself."""
    worth = weights(a)
    return sum(x * y * np.bitwise_count(a[:, i] & a[:, j]).astype(np.int64)
               for i, x in enumerate(worth) for j, y in enumerate(worth))


def sums(a: np.ndarray) -> np.ndarray:
    """Sum of the vectors, component by component."""
    bits = np.unpackbits(np.ascontiguousarray(a).view(np.uint8).reshape(*a.shape, 8), axis=2, bitorder="little")
    return weights(a) @ bits.sum(axis=0, dtype=np.int64)


def nearest(a: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid, the lower number on a tie."""
    distance = norms(a)[:, None] + norms(centroids) - 2 * dots(a, centroids)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(a)), best]


def _usable(vector: str) -> Column:
    # NaN compares above every number
    return (F.size(vector) == SIZE) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LIMIT))


def pack_vectors(vectors: DataFrame, scale: float, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, planes``: the planes of floor(scale * component) for every usable vector.

    Vectors that are NULL, have other than 64 components, or a component that
    is NULL, not finite or 2^27 and more after scaling, have no row.
    """
    scaled = vectors.select(F.col(id), F.transform(F.col(vector).cast("array<double>"), lambda x: x * F.lit(float(scale))).alias("__v"))
    kept = scaled.where(_usable("__v"))
    schema = StructType([kept.schema[0], *StructType.fromDDL("planes binary").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _ROWS):
                part = batch.slice(at, _ROWS)
                planes = pack(np.floor(part.column(1).flatten().to_numpy().reshape(-1, SIZE)).astype(np.int64))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x.tobytes() for x in planes], pa.binary())],
                                                 schema.names)

    return kept.mapInArrow(run, schema)


def _blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of stored planes, and the planes, by their number of planes."""
    held = np.array(column.to_pylist(), dtype=object)
    width = np.fromiter(map(len, held), np.int64, len(held))
    for w in np.unique(width):
        rows = np.flatnonzero(width == w)
        for at in range(0, len(rows), _ROWS):
            some = rows[at:at + _ROWS]
            yield some, np.frombuffer(b"".join(held[some]), "<u8").reshape(len(some), -1)


def _move(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after every vector has joined its nearest one; one that nobody joins stays."""
    planes = pack(centroids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, members = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for _, some in _blocks(batch.column(0)):
                joined, _ = nearest(some, planes)
                members += np.bincount(joined, minlength=len(centroids))
                for c in np.unique(joined):
                    total[c] += sums(some[joined == c])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(centroids)), pa.int32()), pa.array(members),
                                          pa.array(list(total), pa.list_(pa.int64()))], ["cluster", "n", "total"])

    parts = packed.select("planes").mapInArrow(run, "cluster int, n bigint, total array<bigint>")
    each = parts.select("cluster", "n", F.posexplode("total")).groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
    moved = centroids.copy()
    for row in each.where("n > 0").collect():  # clusters times components
        moved[row.cluster, row.pos] = row.total // row.n
    return moved


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, scale: float = 64, seed: int = 1,
            id: str = "vec_id", vector: str = "embedding") -> Clusters:
    """Clusters of the usable ``vectors`` (see :func:`pack_vectors`) around ``k`` centroids.

    Centroids start as the ``k`` vectors whose ``seed:id`` has the smallest
    SHA-256 (fewer if there are fewer vectors; a NULL id counts as empty text,
    rows with equal ids go by their planes) and move ``rounds`` times to the
    floor of their members' mean.  Repeated rows all count; each has its row.
    """
    spark = vectors.sparkSession
    store = f"{checkpoint_root(spark)}/clusters-{new_token()}"
    pack_vectors(vectors, scale, id, vector).write.parquet(f"{store}/planes")
    packed = spark.read.parquet(f"{store}/planes")
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col(id).cast("string"), F.lit(""))), 256)
    first = [r.planes for r in packed.select("planes", order.alias("hash")).orderBy("hash", "planes").limit(k).collect()]
    centroids = np.array([sums(np.frombuffer(x, "<u8")[None]) for x in first], np.int64).reshape(-1, SIZE)
    if not first:
        rounds = 0
    for _ in range(rounds):
        centroids = _move(packed, centroids)
    planes = pack(centroids)
    schema = StructType([packed.schema[0], *StructType.fromDDL("cluster int, distance bigint").fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            joined, distance = np.zeros(len(batch), np.int32), np.zeros(len(batch), np.int64)
            for rows, some in _blocks(batch.column(1)):
                joined[rows], distance[rows] = nearest(some, planes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(joined), pa.array(distance)], schema.names)

    packed.mapInArrow(run, schema).write.parquet(f"{store}/members")
    members = spark.read.parquet(f"{store}/members")
    counted = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_members"), F.sum("distance").alias("inertia"))
    placed = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<bigint>")
    return Clusters(members, placed.join(counted, "cluster", "left").fillna(0, ["n_members", "inertia"]))
