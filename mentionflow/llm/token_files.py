"""Token ids of a corpus as flat binary files that a training job can map.

A folder of token files holds, for every range of document ids,

* ``NAME.tokens``: the ids of its documents end to end, as little-endian
  unsigned integers of 16 bits (32 for vocabularies over 65,536 ids);
* ``NAME.offsets``: one 64-bit position per document and one for the end;

and two Parquet tables: ``documents`` (which file and row holds a document)
and ``bases`` (the ids before each file, from a prefix sum over the files).
The folder must be one that all executors can open, on a mounted or object
file system known to Arrow; on mounted ones the files are memory-mapped.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from mentionflow.llm.stretches import StretchMemo
from mentionflow.llm.texts import slices

#: Stretches that are encoded as one text, and such texts that are encoded at
#: once: the library needs some 100 bytes per token until their ids are copied.
_JOINED, _AT_ONCE = 256, 64
#: Bytes of text that are encoded at once; their words take ten times as many.
_TEXT_BYTES = 1 << 20
#: Bytes of ids that are handed on at once when files are read.
_READ_BYTES = 8 << 20


class TokenizerCodec:
    """Encodes texts with a byte-level vocabulary of the tokenizers library."""

    def __init__(self, definition: str):
        self.definition = definition
        self.memo: StretchMemo | None = None

    def __getstate__(self):
        return {"definition": self.definition, "memo": None}

    def vocabulary_size(self) -> int:
        return Tokenizer.from_str(self.definition).get_vocab_size()

    def _prepare(self) -> StretchMemo:
        if self.memo is None:
            # tasks already use all cores; threads of the library's own would only cost memory
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self.tokenizer = Tokenizer.from_str(self.definition)
            self.tokenizer.encode_special_tokens = True
            vocabulary = self.tokenizer.get_vocab()  # one character stands for one byte
            self.n_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self.n_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self.memo = StretchMemo(self._learn)
        return self.memo

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.int32) for i in range(0, len(texts), _AT_ONCE)
                for x in self.tokenizer.encode_batch_fast(texts[i:i + _AT_ONCE], add_special_tokens=False)]

    def _learn(self, stretches: list[str], joined: bool) -> list[bytes]:
        if not joined:
            return [x.tobytes() for x in self._ids(stretches)]
        ids = np.concatenate(self._ids(["".join(stretches[i:i + _JOINED])
                                        for i in range(0, len(stretches), _JOINED)]))
        ends = np.cumsum([len(s.encode()) for s in stretches])
        at = 4 * (np.searchsorted(np.cumsum(self.n_bytes[ids]), ends) + 1)
        held = ids.tobytes()
        return [held[a:b] for a, b in zip([0, *at.tolist()], at.tolist())]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of every text, as the bytes of 32-bit integers."""
        return self._prepare().encode(texts)


_codecs: dict[str, TokenizerCodec] = {}


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int,
                      id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of every whole text of ``docs`` to the new folder ``folder``.

    Documents stand in ascending order of ``id`` (NULL first, rows with equal
    ids in any order); ``end_id`` closes each.  A NULL or empty text has only
    that one.  A task that runs twice writes a second file that no table names.
    """
    with open(tokenizer_path, encoding="utf-8") as definition:
        codec = TokenizerCodec(definition.read())
    width = "<u2" if max(codec.vocabulary_size(), end_id + 1) <= 1 << 16 else "<u4"
    ordered = (docs.select(F.col(id), F.coalesce(F.col(text), F.lit("")).alias("__text"))
               .repartitionByRange(F.col(id)).sortWithinPartitions(id))
    schema = StructType([ordered.schema[0], *StructType.fromDDL(
        "file string, part int, row bigint, n_tokens bigint").fields])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here = _codecs.setdefault(codec.definition, codec)
        part = TaskContext.get().partitionId()
        name, row, ends = f"part-{part:06d}-{uuid.uuid4().hex}", 0, [0]
        system, at = fs.FileSystem.from_uri(f"{folder}/{name}")
        system.create_dir(at.rpartition("/")[0])
        with system.open_output_stream(f"{at}.tokens") as out:
            for batch in batches:
                for a, b in slices(batch.column(1), _TEXT_BYTES):
                    found = here.encode(batch.column(1).slice(a, b - a).to_pylist())
                    counts = [len(x) // 4 + 1 for x in found]
                    end = np.int32(end_id).tobytes()
                    ids = np.frombuffer(b"".join(x + end for x in found), np.int32)
                    out.write(ids.astype(width).tobytes())
                    ends += [ends[-1] + n for n in accumulate(counts)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(a, b - a), pa.array([name] * (b - a)),
                         pa.array([part] * (b - a), pa.int32()),
                         pa.array(np.arange(row, row + b - a)), pa.array(counts, pa.int64())],
                        schema.names)
                    row += b - a
        with system.open_output_stream(f"{at}.offsets") as out:
            out.write(np.array(ends, "<i8").tobytes())

    ordered.mapInArrow(write, schema).write.parquet(f"{folder}/documents")
    spark = docs.sparkSession
    files = (spark.read.parquet(f"{folder}/documents").groupBy("part", "file")
             .agg(F.sum("n_tokens").alias("n")).orderBy("part").collect())
    bases = [0, *accumulate(f.n for f in files)]
    rows = [(f.file, base, json.dumps({"ids": width, "end": end_id})) for f, base in zip(files, bases)]
    spark.createDataFrame(rows, "file string, base bigint, format string").coalesce(1).write.parquet(
        f"{folder}/bases")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder of token files, read back from them.

    Columns: the document's id column, ``start`` (ids of all documents before
    it), ``n_tokens`` (with the closing id) and ``ids`` (the ids as bytes of
    little-endian unsigned 32-bit integers).
    """
    documents = spark.read.parquet(f"{folder}/documents")
    bases = spark.read.parquet(f"{folder}/bases")  # one row per file
    placed = documents.join(F.broadcast(bases), "file").select(documents.columns[0], "file", "row", "base", "format")
    schema = StructType([placed.schema[0], *StructType.fromDDL(
        "start bigint, n_tokens bigint, ids binary").fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: tuple[str, np.ndarray, np.ndarray] = ("", np.empty(0), np.empty(0))
        for batch in batches:
            column = [batch.column(i).to_pylist() for i in range(1, 5)]
            start, ids, held, first = [], [], 0, 0
            for at, (file, row, base, form) in enumerate(zip(*column), 1):
                if file != opened[0]:
                    opened = (file, mapped(f"{folder}/{file}.tokens", json.loads(form)["ids"]),
                              mapped(f"{folder}/{file}.offsets", "<i8"))
                a, b = opened[2][row:row + 2]
                start.append(base + int(a))
                ids.append(opened[1][a:b].astype("<u4").tobytes())
                held += len(ids[-1])
                if held >= _READ_BYTES or at == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, at - first), pa.array(start, pa.int64()),
                         pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())], schema.names)
                    start, ids, held, first = [], [], 0, at

    return placed.mapInArrow(read, schema)


def mapped(uri: str, kind: str) -> np.ndarray:
    """A flat file of numbers: memory-mapped if mounted here, else read."""
    system, path = fs.FileSystem.from_uri(uri)
    if isinstance(system, fs.LocalFileSystem):
        held = pa.memory_map(path).read_buffer() if system.get_file_info(path).size else b""
    else:
        with system.open_input_file(path) as source:
            held = source.read()
    return np.frombuffer(held, kind)
