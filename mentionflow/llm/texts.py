"""Running Python functions over the texts of a table in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text that a function gets at once; one longer text comes alone.
SLICE_BYTES = 4 << 20


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive (start, end) row ranges holding about ``limit`` bytes each."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    block = np.cumsum(sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
    return ((a, b) for a, b in zip(edges, edges[1:]) if b > a)


def map_texts(docs: DataFrame, function: Callable[[list[bytes]], dict], fields: str,
              columns: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """``columns`` of every row of ``docs`` plus the ``fields`` that ``function`` computes.

    ``function`` takes the UTF-8 texts of some rows (a NULL text is empty) and
    returns one sequence or Arrow array per field, in row order.  Only the
    named columns and the text leave the table, so other columns may have any
    name.  Rows are neither moved between partitions nor dropped.
    """
    added = StructType.fromDDL(fields)
    source = docs.select(*columns, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("__text"))
    schema = StructType([*source.schema.fields[:-1], *added.fields])
    names, kinds = [f.name for f in added.fields], to_arrow_schema(added).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(batch.num_columns - 1)
            for start, end in slices(held):
                result = function(held.slice(start, end - start).to_pylist())
                arrays = [batch.column(i).slice(start, end - start) for i in range(len(columns))]
                arrays += [x.cast(kind) if isinstance(x := result[n], pa.Array) else pa.array(x, kind)
                           for n, kind in zip(names, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, [*columns, *names])

    return source.mapInArrow(run, schema)


class WordMemo:
    """Values of words, computed once per distinct word that a process meets.

    Words are separated by ASCII white space.  ``compute`` takes a list of
    distinct words and returns an array with one row each.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], size: int = 400_000):
        self.compute, self.size = compute, size
        self.ids: dict[bytes, int] = {}
        self.rows = compute([b"a"])[:0]

    def values(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """The rows of all words of ``texts`` end to end, each text's number of words, and the words."""
        if len(self.ids) > self.size:
            self.ids.clear()
            self.rows = self.rows[:0]
        words = [t.split() for t in texts]
        counts = np.fromiter(map(len, words), np.int64, len(words))
        flat = list(chain.from_iterable(words))
        found = list(map(self.ids.get, flat))
        holes = [i for i, x in enumerate(found) if x is None]
        if holes:
            new = list(dict.fromkeys([flat[i] for i in holes]))
            self.ids.update(zip(new, range(len(self.ids), len(self.ids) + len(new))))
            self.rows = np.concatenate([self.rows, self.compute(new)])
            for i in holes:
                found[i] = self.ids[flat[i]]
        return self.rows[np.array(found, np.int64)], counts, flat


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of each run of ``counts`` values; 0 for an empty run."""
    result = np.zeros(len(counts), np.result_type(values.dtype, np.int64 if values.dtype.kind in "biu" else values.dtype))
    full = counts > 0
    if full.any():
        starts = np.cumsum(counts) - counts
        result[full] = np.add.reduceat(values, starts[full], dtype=result.dtype)
    return result


def hash_sample(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """About ``size`` rows of ``rows``, or all if there are fewer, chosen by a hash of ``keys``.

    The same rows are chosen however the table is partitioned.
    """
    total, parts = rows.count(), 1 << 30
    if total <= size:
        return rows
    return rows.where(F.pmod(F.xxhash64(*keys), F.lit(parts)) < int(parts * size / total))
