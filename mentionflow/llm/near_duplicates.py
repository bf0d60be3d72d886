"""Near-duplicate texts by weighted MinHash (BagMinHash).

A text is a bag of five-word shingles: a shingle that stands there three times
weighs three.  Points of a Poisson process are spread over (shingle, weight,
signature place, time), and each place of a signature keeps its earliest point
among the weights that the text has.  Two texts share a place exactly as often
as their bags overlap.  The weight axis is cut into intervals that double in
width, so a shingle costs as many processes as its weight has binary digits,
and a process is followed only as long as it can still win a place.

Signatures are cut into bands; texts that share a band are compared in full
with the band's centre, the text that shares most bands with others.  Those
that this leaves in different groups are then compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from mentionflow.llm.texts import WordMemo, map_texts
from mentionflow.operators.components import component_labels
from mentionflow.operators.neighbours import join_in_groups
from mentionflow.plans.workspace import checkpoint_root, new_token

SHINGLE = 5
BANDS, ROWS = 25, 5
PLACES = BANDS * ROWS
#: Shingles that a task remembers while it compares texts, 16 bytes each.
_HELD = 1 << 22
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit numbers."""
    x = x + _M1
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


def _word_hashes(words: Sequence[bytes]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


_words = WordMemo(_word_hashes)


def shingles(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, hash and weight of every distinct shingle of every text.

    Words stand between ASCII white space.  A text of fewer than five words
    is one shingle; one without words has none.
    """
    words, counts, _ = _words.values(texts)
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    owner = np.repeat(np.arange(len(texts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    first = left == np.repeat(counts, counts)
    hashes = np.zeros(len(words), np.uint64)
    for k in range(SHINGLE):
        hashes = mix(hashes ^ np.where(left > k, padded[k:k + len(words)], np.uint64(0)))
    whole = (left >= SHINGLE) | first
    owner, hashes = owner[whole], hashes[whole]
    order = np.argsort(mix(hashes ^ mix(owner.astype(np.uint64))))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    starts = np.flatnonzero(new)
    return owner[starts], hashes[starts], np.diff(np.append(starts, len(order)))


def signatures(owner: np.ndarray, hashes: np.ndarray, weight: np.ndarray, n: int) -> np.ndarray:
    """Signature of each of ``n`` bags: one row of ``PLACES`` winning times; all inf for an empty bag."""
    total = np.bincount(owner, weight, n)
    level = np.ceil(np.log2(weight)).astype(np.int64) + 1
    item = np.repeat(np.arange(len(owner)), level)
    level = np.arange(len(item)) - np.repeat(np.cumsum(level) - level, level)
    width = np.where(level > 0, 2.0 ** (level - 1), 1.0)
    seed, of = mix(hashes[item] ^ mix(level.astype(np.uint64))), owner[item]
    reach = (weight[item] - np.where(level > 0, width, 0)) / width  # part of the interval below the weight
    result = np.full(n * PLACES, np.inf)
    limit = PLACES * (np.log(PLACES) + 3) / np.maximum(total, 1)
    open_ = total > 0
    while open_.any():
        live = np.flatnonzero(open_[of])
        time, step = np.zeros(len(live)), 0
        while len(live):
            step += 1
            random = mix(seed[live] + np.uint64(step) + _M3)
            time = time - np.log(((random >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53) / width[live]
            soon = time < limit[of[live]]
            live, time, random = live[soon], time[soon], mix(random[soon])
            hit = (random >> np.uint64(32)).astype(float) / 2.0 ** 32 < reach[live]
            place = of[live[hit]] * PLACES + (random[hit] & np.uint64(0xFFFFFFFF)).astype(np.int64) % PLACES
            np.minimum.at(result, place, time[hit])
        # a place that is still empty may be filled by a later point
        open_ &= np.isinf(result.reshape(n, PLACES)).any(axis=1)
        limit = limit * 2
    return result.reshape(n, PLACES)


def sign(texts: Sequence[bytes]) -> dict[str, list]:
    """Band hashes and short signature of each text; none without words."""
    owner, hashes, weight = shingles(texts)
    times = signatures(owner, hashes, weight, len(texts))
    full = np.isfinite(times[:, 0])
    codes = mix(times.view(np.uint64))
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
    for row in range(ROWS):
        bands = mix(bands ^ codes[:, row::ROWS])
    short = (codes & np.uint64(0xFFFF)).astype("<u2")
    return {"bands": [b if ok else [] for b, ok in zip(bands.view(np.int64), full)],
            "signature": [s.tobytes() if ok else b"" for s, ok in zip(short, full)]}


def overlap(left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
    """Weighted Jaccard similarity of the bags of each pair of texts."""
    return _overlap(_bags(left), _bags(right))


def _bags(texts: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashes and weights of the distinct shingles of each text."""
    owner, hashes, weight = shingles(texts)
    order = np.argsort(owner, kind="stable")
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1]
    return list(zip(np.split(hashes[order], ends), np.split(weight[order], ends)))


def _overlap(left: Sequence[tuple], right: Sequence[tuple]) -> np.ndarray:
    bags = [*left, *right]
    if not bags:
        return np.zeros(0)
    owner = np.repeat(np.tile(np.arange(len(left)), 2), [len(hashes) for hashes, _ in bags])
    keys = mix(np.concatenate([hashes for hashes, _ in bags]) ^ mix(owner.astype(np.uint64)))
    weight = np.concatenate([weight for _, weight in bags])
    order = np.argsort(keys)
    keys, weight, owner = keys[order], weight[order], owner[order]
    twin = np.flatnonzero(keys[1:] == keys[:-1])
    shared = np.bincount(owner[twin], np.minimum(weight[twin], weight[twin + 1]), len(left))
    return shared / np.maximum(np.bincount(owner, weight, len(left)) - shared, 1)


def text_key(text: str = "text"):
    """The column that names a text by its content: its MD5 hash, that of no text if NULL."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def _saved(rows: DataFrame, label: str) -> DataFrame:
    path = f"{checkpoint_root(rows.sparkSession)}/{label}-{new_token()}"
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def link_texts(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``a, b``: keys of different texts whose bags overlap by ``similarity`` or more.

    Each text is compared with the centre of every band that it shares, up to
    25 of them.  The centre is the text that shares most, so most groups of
    copies are joined by these links.  Texts of a band that are still in
    different groups are compared pair by pair.  Pairs inside a group are not
    all listed, but any two texts that a chain of close pairs joins are joined
    by the links as well.
    """
    texts = docs.select(text_key(text).alias("key"), F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    signed = _saved(map_texts(texts, sign, "bands array<bigint>, signature binary", ["key"]), "signed")
    shared = signed.select("key", F.explode("bands").alias("band")).distinct()
    sizes = shared.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = _saved(shared.join(sizes, "band"), "members")
    support = members.groupBy("key").agg(F.sum("size").alias("support"))
    ranked = members.join(support, "key").select("band", "key", F.struct("support", "key").alias("rank"))
    centres = ranked.groupBy("band").agg(F.max("rank")["key"].alias("centre"))
    placed = _saved(members.join(centres, "band").where("key != centre"), "placed")
    one = signed.groupBy("key").agg(F.first("signature").alias("places"))
    links = _saved(verify(_alike(placed.select("key", "centre").distinct(), one, similarity), texts, similarity), "links")
    pairs = _saved(_apart(placed.where("size > 2").select("band", "key"), component_labels(links)), "apart")
    if pairs.isEmpty():
        return links
    asked = _saved(one.join(_ends(pairs), "key", "left_semi"), "asked")
    close = _saved(_alike(pairs, asked, similarity), "close")
    return links.union(_saved(verify(close, texts.join(_ends(close), "key", "left_semi"), similarity), "links"))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select("key").union(pairs.select("centre")).distinct()


def _alike(pairs: DataFrame, signatures: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (key, centre) whose short signatures (key, places) agree in so many places that the texts may be close."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, PLACES) for i in (2, 3))
            close = pa.array((a == b).sum(axis=1) >= PLACES * (similarity - 0.17))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(close) for i in (0, 1)], ["key", "centre"])

    others = signatures.select(F.col("key").alias("centre"), F.col("places").alias("others"))
    return pairs.join(signatures, "key").join(others, "centre").select("key", "centre", "places", "others").mapInArrow(
        run, "key binary, centre binary")


def _apart(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``key, centre``: pairs of ``members`` (band, key) that share a band but no component of ``labels``.

    Only members outside a band's largest component look for partners, so the
    rows met are at most twice the pairs found.
    """
    placed = members.join(labels.withColumnRenamed("node", "key"), "key", "left").select(
        "band", "key", F.coalesce("component", "key").alias("component"))
    largest = (placed.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band")
               .agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("parts"))
               .where("parts > 1").drop("parts"))
    split = _saved(placed.join(largest, "band"), "split")
    others = split.select("band", F.col("key").alias("centre"), F.col("component").alias("other"))
    met = join_in_groups(split.where("component != largest"), others, ["band"])
    return met.where("component != other and (other = largest or key < centre)").select(
        F.least("key", "centre").alias("key"), F.greatest("key", "centre").alias("centre")).distinct()


def verify(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (key, centre) whose whole texts overlap by ``similarity`` or more, as a and b."""
    wanted = _saved(pairs, "pairs")
    named = wanted.select("key").union(wanted.select("centre")).distinct()
    # one copy of each text is read; the others, however many, don't meet in its task
    holders = texts.groupBy("key").agg(F.min("id").alias("holder")).join(named, "key").withColumnRenamed("key", "named")
    held = texts.join(holders, (texts["key"] == holders["named"]) & texts["id"].eqNullSafe(holders["holder"]))
    bodies = _saved(held.groupBy("key").agg(F.first("text").cast("binary").alias("text")), "bodies")
    both = wanted.join(bodies, "key").join(bodies.select(F.col("key").alias("centre"), F.col("text").alias("other")), "centre")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bags: dict[bytes, tuple] = {}  # a text that stands in many pairs is cut into shingles once
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                a, b, left, right = (batch.column(i).slice(at, 500) for i in range(4))
                ends = a.to_pylist(), b.to_pylist()
                if sum(len(hashes) for hashes, _ in bags.values()) > _HELD:
                    bags.clear()
                new = {key: body[i] for keys, body in zip(ends, (left, right)) for i, key in enumerate(keys) if key not in bags}
                if new:
                    bags.update(zip(new, _bags([text.as_py() for text in new.values()])))
                found = pa.array(_overlap(*([bags[key] for key in keys] for keys in ends)) >= similarity)
                yield pa.RecordBatch.from_arrays([a.filter(found), b.filter(found)], ["a", "b"])

    return both.select("key", "centre", "text", "other").mapInArrow(run, "a binary, b binary")


def duplicate_classes(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``id``, ``class_id``, ``text_key`` and ``component`` of every row of ``docs``.

    Rows belong to one class if a chain of near copies joins their texts;
    equal texts always do, NULL counting as empty.  ``class_id`` is the
    smallest id in the class (NULL if none has one).  ``component``, the key of
    one of its texts, tells classes apart even where ids are missing or
    repeated.  Texts without words are copies only of equal ones.
    """
    labels = component_labels(link_texts(docs, id, text, similarity))
    rows = docs.select(F.col(id), text_key(text).alias("text_key"))
    ids = rows.groupBy("text_key").agg(F.min(id).alias("least"))
    named = ids.join(labels, ids["text_key"] == labels["node"], "left").select(
        "text_key", "least", F.coalesce("component", "text_key").alias("component"))
    classes = named.groupBy("component").agg(F.min("least").alias("class_id"))
    final = named.join(classes, "component").select("text_key", "class_id", "component")
    return rows.join(final, "text_key").select(id, "class_id", "text_key", "component")
