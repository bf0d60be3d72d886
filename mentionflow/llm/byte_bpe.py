"""Byte-level BPE encoding and decoding with a given table of token ranks.

Text is cut by the vocabulary's split pattern and each piece is merged on its
own: the neighbouring pair whose joined bytes have the lowest rank goes first,
the leftmost one on a tie.  The pairs of a piece are the leaves of a segment
tree whose nodes hold the smallest (rank, position) below them, so a merge
reads the root and repairs the three paths it touched.  Many pieces are merged
side by side, one row of the tree array each.
"""

from __future__ import annotations

import base64
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from mentionflow.llm.stretches import StretchMemo
from mentionflow.llm.texts import map_texts

#: Split pattern that belongs to the public 50k byte-level vocabularies.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
_NONE = np.int64(1 << 62)
_TREE_CELLS = 1 << 19


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by rank, from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        ranks = {int(r): base64.b64decode(t) for t, r in (x.split() for x in lines if x.strip())}
    return [ranks[i] for i in range(len(ranks))]


class Merges:
    """Joined token of every mergeable pair, looked up for many pairs at once."""

    def __init__(self, tokens: Sequence[bytes]):
        ranks = {t: i for i, t in enumerate(tokens)}
        pairs = {(ranks[t[:k]] << 32) | ranks[t[k:]]: i for i, t in enumerate(tokens)
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks}
        self.keys = np.array(sorted(pairs), dtype=np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], dtype=np.int64)
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        first = np.repeat(self.of_byte, 256), np.tile(self.of_byte, 256)
        self.of_bytes = self._search(*first)

    def _search(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], -1)

    def leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Tree values of pairs: rank, then position; ``right`` -1 means no pair."""
        rank = self._search(left, right)
        return np.where((rank < 0) | (right < 0), _NONE, (rank << 32) | position)


def merge_pieces(pieces: Sequence[bytes], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces in a row, and how many each piece has.

    Pieces of like length share one tree array."""
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    width = 1 << np.ceil(np.log2(np.maximum(lengths, 1))).astype(np.int64)
    counts, done = np.zeros(len(pieces), np.int64), []
    for size in np.unique(width[lengths > 0]).tolist():
        group = np.flatnonzero((width == size) & (lengths > 0))
        step = max(1, _TREE_CELLS // size)
        for a in range(0, len(group), step):
            part = group[a:a + step]
            ids, counts[part] = _merge_group([pieces[i] for i in part], lengths[part], size, merges)
            done.append((part, ids))
    starts, result = np.cumsum(counts) - counts, np.empty(counts.sum(), np.int32)
    for part, ids in done:
        own = counts[part]
        result[np.repeat(starts[part] - np.cumsum(own) + own, own) + np.arange(len(ids))] = ids
    return result, counts


def _merge_group(pieces: list[bytes], lengths: np.ndarray, size: int,
                 merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    n, place = len(pieces), np.arange(size)
    live = place < lengths[:, None]
    raw = np.zeros((n, size + 1), np.uint8)
    raw[:, :size][live] = np.frombuffer(b"".join(pieces), np.uint8)
    token = np.full((n, size + 1), -1, np.int64)
    token[:, :size][live] = merges.of_byte[raw[:, :size][live]]
    after = np.minimum(np.tile(place + 1, (n, 1)), lengths[:, None])
    before = np.tile(np.arange(-1, size), (n, 1))
    tree = np.full((n, 2 * size), _NONE)
    rank = merges.of_bytes[raw[:, :-1].astype(np.int64) * 256 + raw[:, 1:]]
    paired = (place + 1 < lengths[:, None]) & (rank >= 0)
    tree[:, size:][paired] = ((rank << 32) | place)[paired]
    level = size >> 1
    while level:
        tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2],
                                              tree[:, 2 * level + 1:4 * level:2])
        level >>= 1
    rows = np.flatnonzero(tree[:, 1] < _NONE) if size > 1 else np.empty(0, np.int64)
    while len(rows):
        best = tree[rows, 1]
        at, joined = best & 0xFFFFFFFF, best >> 32
        gone = after[rows, at]
        follows, leads = after[rows, gone], before[rows, at]
        token[rows, at] = joined
        live[rows, gone] = False
        after[rows, at] = follows
        before[rows, follows] = at
        tree[rows, size + gone] = _NONE
        right = np.where(follows < lengths[rows], token[rows, follows], -1)
        tree[rows, size + at] = merges.leaves(joined, right, at)
        has = leads >= 0
        tree[rows[has], size + leads[has]] = merges.leaves(
            token[rows[has], leads[has]], joined[has], leads[has])
        row = np.concatenate([rows, rows, rows[has]])
        node = size + np.concatenate([at, gone, leads[has]])
        while node[0] > 1:
            node >>= 1
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
        rows = rows[tree[rows, 1] < _NONE]
    return token[:, :size][live].astype(np.int32), live.sum(axis=1)


class Codec:
    """Encodes whole texts to ids and back.

    A blank followed by a visible character always starts a new piece, so a
    text is cut at such blanks first and the ids of every stretch between them
    are remembered; only stretches not seen before are split and merged.
    """

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = list(tokens), pattern
        self._ready = False

    def __getstate__(self):
        return {"tokens": self.tokens, "pattern": self.pattern, "_ready": False}

    def _prepare(self) -> None:
        if not self._ready:
            self.merges = Merges(self.tokens)
            self.split = regex.compile(self.pattern).findall
            self.memo = StretchMemo(self._learn)
            self._ready = True

    def _learn(self, stretches: list[str], joined: bool) -> list[bytes]:
        pieces = (self.split("".join(stretches)) if joined
                  else [p for s in stretches for p in self.split(s)])
        ids, counts = merge_pieces([p.encode() for p in pieces], self.merges)
        ends = np.searchsorted(np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))),
                               np.cumsum(np.fromiter(map(len, stretches), np.int64, len(stretches))))
        held, at = ids.tobytes(), 4 * np.cumsum(counts)[ends]
        return [held[a:b] for a, b in zip([0, *at.tolist()], at.tolist())]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Ids of every text, as the bytes of 32-bit integers."""
        self._prepare()
        return self.memo.encode(texts)

    def decode(self, ids: Sequence[int]) -> bytes:
        """Bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


def _lists(ids: Sequence[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode(docs: DataFrame, ranks_path: str, columns: Sequence[str] = ("doc_id",),
           text: str = "text") -> DataFrame:
    """``columns`` of every row plus ``tokens``, the ids of its whole text.

    A NULL or empty text has no ids.  Rows may repeat; each is encoded.
    """
    codec = Codec(read_ranks(ranks_path))
    return map_texts(docs, lambda texts: {"tokens": _lists(codec_here(codec).encode(
        [t.decode() for t in texts]))}, "tokens array<int>", columns, text)


def round_trip(docs: DataFrame, ranks_path: str, columns: Sequence[str] = ("doc_id",),
               text: str = "text") -> DataFrame:
    """As :func:`encode`, with ``decoded``: the bytes that the ids give back."""
    codec = Codec(read_ranks(ranks_path))

    def both(texts: list[bytes]) -> dict:
        here = codec_here(codec)
        ids = here.encode([t.decode() for t in texts])
        return {"tokens": _lists(ids),
                "decoded": [here.decode(np.frombuffer(x, np.int32).tolist()) for x in ids]}

    return map_texts(docs, both, "tokens array<int>, decoded binary", columns, text)


def decode(encoded: DataFrame, ranks_path: str, tokens: str = "tokens",
           into: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its ``tokens`` stand for; NULL gives NULL."""
    codec = Codec(read_ranks(ranks_path))

    def bytes_of(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: None if x is None else codec.decode(x))

    return encoded.withColumn(into, F.pandas_udf(bytes_of, "binary")(F.col(tokens)))


_codecs: dict[tuple, Codec] = {}


def codec_here(codec: Codec) -> Codec:
    """The codec that this Python process keeps for the vocabulary of ``codec``."""
    return _codecs.setdefault((codec.pattern, len(codec.tokens), hash(tuple(codec.tokens))), codec)
