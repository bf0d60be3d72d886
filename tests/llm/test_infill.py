"""Infill examples equal a plain reading of the rules, and give their texts back."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
from pyspark.sql import functions as F

from mentionflow.llm.infill import SkipList, rearrange, restore
from mentionflow.llm.queries import infill_digests

UNITS = re.compile("[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_row(id, text):
    text = text or ""
    units = UNITS.findall(text)
    h = [int(sha(f"42:{'' if id is None else id}")[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_skip_list_reaches_every_rank():
    draw = np.random.default_rng(0)
    for n in (0, 1, 16, 17, 256, 257, 5000):
        widths = draw.integers(1, 30, n)
        ranks = np.arange(n + 1)
        assert (SkipList(widths).characters_before(ranks) == np.concatenate([[0], np.cumsum(widths)])).all()


def test_given_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = infill_digests(spark, folder).collect()
    assert len(got) == len(docs)
    for r in got:
        *want, output = plain_row(r.doc_id, docs[r.doc_id])
        assert [*r][1:] == [*want, sha(output), sha(docs[r.doc_id] or "")]


def test_odd_texts(spark):
    texts = [None, "", " ", "\t\n", "one", " one ", "a b c d", "é 🙂 ü\r\n\x0b\x0c字 字 ", "x <S> y z", "<P", "a <", "< < <S <P <M > S>",
             "$1 \\2 $0 a", "\x00 \x00 b", "word " * 200_000, "x" * 1_000_000, " " * 100_000 + "y"]
    rows = [(i, t, "p", "s") for i in [*range(12), None, 3] for t in texts]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string, form string")
    made = rearrange(docs).withColumn("restored", restore("output", "form"))
    got = made.select("doc_id", "n_units", "form", "prefix_chars", "middle_chars", F.sha2("output", 256), F.sha2("restored", 256))
    want = [(i, *(row := plain_row(i, t))[:4], sha(row[4]), sha(t or "")) for i, t, _, _ in rows]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert rearrange(docs.limit(0)).count() == 0
