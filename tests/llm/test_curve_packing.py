"""Packed sequences hold every token once, without gaps, and neighbours resemble each other."""

from __future__ import annotations

import os
import zlib
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from mentionflow.llm.curve_packing import Projection, encode_documents, hilbert_keys, pack
from mentionflow.llm.queries import packed_sequences, vocabulary


def library_ids(texts):
    library = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    return [[*x.ids, 0] for x in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_curve_visits_every_cell_step_by_step():
    for dimensions, bits in ((2, 1), (2, 4), (3, 3), (4, 2)):
        cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
        keys = hilbert_keys(cells, bits)
        assert sorted(keys) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def check(pieces, docs, length):
    """Whether ``pieces`` (doc, start, length, doc_tokens, sequence, offset, checksum) are the documents of ``docs``."""
    ids = dict(zip(docs, library_ids(docs.values())))
    by_doc, by_sequence = {}, {}
    for doc, start, size, total, sequence, offset, crc in pieces:
        assert total == len(ids[doc]) and size > 0
        assert crc == zlib.crc32(np.array(ids[doc][start:start + size], "<u4").tobytes())
        by_doc.setdefault(doc, []).append((start, size))
        by_sequence.setdefault(sequence, []).append((offset, size))
    assert by_doc.keys() == docs.keys() and sorted(by_sequence) == list(range(len(by_sequence)))
    for runs, whole in [(by_doc[d], len(ids[d])) for d in docs] + [(r, length) for s, r in by_sequence.items() if s < max(by_sequence)]:
        at = 0
        for start, size in sorted(runs):
            assert start == at
            at += size
        assert at == whole


def test_given_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = packed_sequences(spark, folder).select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32")
    check([tuple(r) for r in got.collect()], docs, 1024)


def test_odd_texts(spark):
    docs = dict(enumerate([None, "", " ", "a", "word " * 30_000, "x" * 50_000, "<|endoftext|> é 🙂", *["same old text"] * 200]))
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs.items()], "doc_id bigint, text string, row int, ids string")
    for length in (7, 64):
        got = pack(frame, vocabulary("byte_bpe_50k.json"), length).collect()
        check([(r.doc_id, r.start, r.length, r.doc_tokens, r.sequence_id, r.offset, zlib.crc32(r.ids)) for r in got], docs, length)
    assert pack(frame.limit(0), vocabulary("byte_bpe_50k.json")).count() == 0
    repeated = frame.where("doc_id = 3").unionAll(frame.where("doc_id = 3")).selectExpr("cast(null as bigint) doc_id", "text")
    assert sorted((r.doc_id, r.offset) for r in pack(repeated, vocabulary("byte_bpe_50k.json")).collect()) == [(None, 0), (None, 2)]


def test_neighbours_resemble_each_other(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).where("length(text) > 300")
    rows = encode_documents(docs, vocabulary("byte_bpe_50k.json"), 0).orderBy("key", "row").collect()
    space = Projection(50_257)
    vectors = np.array([np.sqrt(np.bincount(space.bucket[np.frombuffer(r.ids, "<u4")], minlength=1024)) for r in rows])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (vectors[1:] * vectors[:-1]).sum(axis=1).mean()
    mixed = vectors[np.random.default_rng(0).permutation(len(vectors))]
    assert near > (mixed[1:] * mixed[:-1]).sum(axis=1).mean() + 0.1
