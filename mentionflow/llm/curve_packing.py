"""Token sequences of equal length, filled with documents that resemble each other.

Each document becomes a vector of hashed token counts, projected to a few
dimensions.  A Hilbert curve runs through that space so that places close on it
are close in space, and the documents are laid end to end in its order.  The
row of tokens is then cut every ``length`` tokens: a sequence holds neighbours
of the curve, and only the very last one can need padding.

Token ids are stored once and move once.  The order comes from a small table of
keys and token counts: sorted by range, summed within each range, with one base
per range.  Copies of one text share a key; their row numbers keep the ranges
even.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StructType

from mentionflow.llm.texts import slices
from mentionflow.llm.token_files import TokenizerCodec
from mentionflow.plans.workspace import checkpoint_root, new_token

#: Hashed token counts of a document, the dimensions they are projected to, and the bits of a coordinate.
_BUCKETS, _DIMENSIONS, _BITS = 1024, 4, 15
_TEXT_BYTES = 1 << 20


def hilbert_keys(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """Place on the Hilbert curve of each point, a row of whole numbers below ``2 ** bits``.

    From the highest bit down, a point's cell tells how the curve is turned
    inside it: coordinates are mirrored or swapped until the cells line up, and
    the Gray code of what remains is the place.
    """
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in x:
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swapped)
            axis ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turned
    keys = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            keys = keys << 1 | (axis >> level & 1)
    return keys


class Projection:
    """Coordinates of documents, from the tokens that they hold."""

    def __init__(self, vocabulary: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        self.bucket = draw.integers(0, _BUCKETS, vocabulary)
        self.directions = draw.normal(size=(_BUCKETS, _DIMENSIONS))

    def coordinates(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Whole-number coordinates of documents with ``counts`` tokens each, their ``ids`` in a row."""
        cell = np.repeat(np.arange(len(counts)) * _BUCKETS, counts) + self.bucket[ids]
        # roots keep the commonest tokens from deciding alone
        vectors = np.sqrt(np.bincount(cell, minlength=len(counts) * _BUCKETS)).reshape(-1, _BUCKETS)
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
        # a unit vector lies within four standard deviations almost always
        return ((np.clip(vectors @ self.directions, -4, 3.999) + 4) * (1 << _BITS - 3)).astype(np.int64)


_codecs: dict[str, tuple[TokenizerCodec, Projection]] = {}


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, row, key, n, ids`` of every whole text: its place on the curve and its token ids.

    ``row`` is a number of its own for every row, ``ids`` are the bytes of
    little-endian unsigned 32-bit integers and end with ``end_id``; a NULL or
    empty text has only that one.
    """
    with open(tokenizer_path, encoding="utf-8") as definition:
        codec = TokenizerCodec(definition.read())
    size = max(codec.vocabulary_size(), end_id + 1)
    source = docs.select(F.col(id), F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(text), F.lit("")).alias("__text"))
    schema = StructType([*source.schema[:2], *StructType.fromDDL("key bigint, n bigint, ids binary")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, space = _codecs.setdefault(codec.definition, (codec, Projection(size)))
        end = np.uint32(end_id).tobytes()
        for batch in batches:
            for a, b in slices(batch.column(2), _TEXT_BYTES):
                ids = [x + end for x in here.encode(batch.column(2).slice(a, b - a).to_pylist())]
                counts = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                keys = hilbert_keys(space.coordinates(np.frombuffer(b"".join(ids), "<u4"), counts))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a),
                                                  pa.array(keys), pa.array(counts), pa.array(ids, pa.binary())], schema.names)

    return source.mapInArrow(run, schema)


def lay_out(documents: DataFrame, store: str) -> DataFrame:
    """``row, first``: the tokens before each document when all stand in the order of ``key, row``.

    ``store`` names a new folder for the sorted ranges.
    """
    spark = documents.sparkSession
    documents.select("key", "row", "n").repartitionByRange("key", "row").withColumn(
        "range", F.spark_partition_id()).write.parquet(store)
    ranges = spark.read.parquet(store)
    totals = ranges.groupBy("range").agg(F.sum("n").alias("n")).orderBy("range").collect()
    bases = spark.createDataFrame(list(zip([t.range for t in totals], [0, *accumulate(t.n for t in totals)])), "range int, base bigint")
    earlier = Window.partitionBy("range").orderBy("key", "row").rowsBetween(Window.unboundedPreceding, -1)
    within = ranges.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # one row per range
    return within.join(F.broadcast(bases), "range").select("row", (F.col("base") + F.col("earlier")).alias("first"))


def pack(docs: DataFrame, tokenizer_path: str, length: int = 1024, end_id: int = 0, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents, each a stretch of one sequence of ``length`` tokens.

    Columns: the id column, ``start`` (tokens of the document before the
    piece), ``length``, ``doc_tokens`` (with the closing ``end_id``),
    ``sequence_id``, ``offset`` (tokens of the sequence before the piece) and
    ``ids``, as :func:`encode_documents` gives them.  Every token lies in one
    piece, sequences have no gaps, and all but the last are full.  Rows that
    repeat are packed as often as they occur; no rows give no pieces.
    """
    spark = docs.sparkSession
    store = f"{checkpoint_root(spark)}/packing-{new_token()}"
    encode_documents(docs, tokenizer_path, end_id, id, text).write.option("compression", "zstd").parquet(f"{store}/documents")
    documents = spark.read.parquet(f"{store}/documents")
    placed = documents.join(lay_out(documents, f"{store}/order"), "row").select(id, "first", "ids")
    schema = StructType([placed.schema[0], *StructType.fromDDL(
        "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary")])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch.column(2)):
                part = batch.slice(a, b - a)
                first, ids = part.column(1).to_numpy(), part.column(2).to_pylist()
                n = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                pieces = (first + n - 1) // length - first // length + 1
                document = np.repeat(np.arange(len(n)), pieces)
                sequence = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + (first // length)[document]
                begin = np.maximum(sequence * length, first[document])
                size = np.minimum((sequence + 1) * length, (first + n)[document]) - begin
                start = begin - first[document]
                held = [ids[d][4 * s:4 * (s + z)] for d, s, z in zip(document.tolist(), start.tolist(), size.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(document)), pa.array(start), pa.array(size), pa.array(n[document]),
                     pa.array(sequence), pa.array(begin - sequence * length), pa.array(held, pa.binary())], schema.names)

    return placed.mapInArrow(cut, schema)
