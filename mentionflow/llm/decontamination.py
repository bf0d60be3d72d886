"""Finding benchmark items in texts, edited ones too.

Edit distance is hard to index, Hamming distance is not.  A random walk copies
a word sequence into one three times as long, staying on a word or moving on
by a coin that depends on the word and the place; two sequences a few edits
apart soon walk in step again, so their copies differ in few places (CGK
embedding).  Hashing a few sampled places of the copy then brings an item and
a window of its size together; several walks make a miss unlikely.  What meets
is compared by its true edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, functions as F

from mentionflow.llm.texts import WordMemo, map_texts

_plain = regex.compile(r"[^\p{L}\p{N}]+")
#: Word numbers: marks without letters are skipped, words of no item are all alike.
_SKIP, _OTHER = -1, 0


def plain_word(word: bytes) -> str:
    """A word's letters and digits in lower case."""
    return _plain.sub("", word.decode("utf-8", "replace")).lower()


def _last_row(a: np.ndarray, b: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Fewest edits that turn ``a`` into each beginning of ``b``; ``row`` has those of an empty ``a``."""
    places = np.arange(len(b) + 1)
    for i, word in enumerate(a, 1):
        best = np.minimum(row[1:] + 1, row[:-1] + (b != word))
        # insertions run along the row: a running minimum, less the distance run
        row = np.minimum.accumulate(np.append(i, best) - places) + places
    return row


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Fewest words to insert, delete or replace to turn ``a`` into ``b``."""
    return int(_last_row(a, b, np.arange(len(b) + 1))[-1])


def align(item: np.ndarray, stretch: np.ndarray) -> tuple[int, int]:
    """Edits between ``item`` and the part of ``stretch`` most like it, and where that part begins."""
    ends = _last_row(item, stretch, np.zeros(len(stretch) + 1, np.int64))
    end = int(ends.argmin())
    back = _last_row(item[::-1], stretch[:end][::-1], np.arange(end + 1))
    lengths = np.flatnonzero(back == ends[end])
    return int(ends[end]), end - int(lengths[np.abs(lengths - len(item)).argmin()])


@dataclass
class ItemIndex:
    """Benchmark items by the hashes of their embeddings.

    ``walks`` random walks, each hashed at up to ``samples`` places: more walks
    find more of the edited items, more samples bring fewer others to compare.
    Long items may hold more edits, and each leaves the walks apart for a
    while, so they are hashed at fewer places; they have more words of their
    own by which windows are chosen.
    """

    items: list[tuple[object, str]]
    max_edits: float = 0.1
    walks: int = 8
    samples: int = 3
    min_words: int = 8

    def __post_init__(self):
        self.vocabulary: dict[str, int] = {}
        self.words, self.sizes = [], defaultdict(list)
        for number, (_, text) in enumerate(self.items):
            words = [w for w in map(plain_word, (text or "").encode().split()) if w]
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            self.words.append(np.array(ids, np.int64))
            if len(ids) >= self.min_words:
                self.sizes[len(ids)].append(number)
        frequent = np.bincount(np.concatenate([np.unique(w) for w in self.words] or [[0]]).astype(int),
                               minlength=len(self.vocabulary) + 1)
        # words in over a twentieth of the items say little about any one of them
        self.telling = (frequent > 0) & (frequent <= max(2, len(self.items) // 20))
        random = np.random.default_rng(7)
        longest = max(self.sizes, default=1)
        self.coins = random.integers(0, 2, (self.walks, 3 * longest, 64), np.int64)
        self.factors = random.integers(1, 1 << 62, (self.walks, self.samples), np.int64) | 1
        self.places = {n: random.integers(0, 2 * n, (self.walks, self.samples)) for n in self.sizes}
        for n, places in self.places.items():
            places[:, max(1, self.samples - int(self.max_edits * n) // 4):] = -1  # a step that no walk takes
        self.least, self.belongs = {}, {}
        for n, numbers in self.sizes.items():
            telling = min(int(self.tells(self.words[i]).sum()) for i in numbers)
            # an edit can cost two; an item may have no telling word at all
            self.least[n] = max(0, telling - 2 * int(self.max_edits * n))
            self.belongs[n] = np.zeros(len(self.vocabulary) + 1, bool)
            self.belongs[n][np.concatenate([self.words[i] for i in numbers])] = True
        self.buckets: dict[int, list[tuple[int, int]]] = defaultdict(list)
        order = [i for numbers in self.sizes.values() for i in numbers]
        sizes = np.array([len(self.words[i]) for i in order], np.int64)
        if order:
            keys = self.hashes(np.concatenate([self.words[i] for i in order]), np.cumsum(sizes) - sizes, sizes)
            for number, row in zip(order, keys.tolist()):
                for key in row:
                    self.buckets[key].append((len(self.words[number]), number))
        self.keys = np.array(sorted(self.buckets), np.int64)

    def hashes(self, words: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Hashes of each window's embeddings, one column per walk."""
        result = sizes[:, None] * self.walks + np.arange(self.walks)
        at, walk = np.zeros(result.shape, np.int64), np.arange(self.walks)
        places = np.stack([self.places[n] for n in sizes.tolist()]) if len(sizes) else np.zeros((0, 1, 1))
        for step in range(int(places.max(initial=-1)) + 1):
            word = np.where(at < sizes[:, None], words[np.minimum(starts[:, None] + at, len(words) - 1)], -2)
            for k in range(self.samples):
                result += np.where(places[:, :, k] == step, (word + 3) * self.factors[:, k], 0)
            at += self.coins[walk, step, word & 63]
        return result

    def tells(self, words: np.ndarray) -> np.ndarray:
        """Which words are telling and not a mere repetition of the word before."""
        return self.telling[np.maximum(words, 0)] & (words != np.append(-2, words[:-1]))

    def numbers(self, words: Sequence[bytes]) -> np.ndarray:
        """Number of each word in the items' vocabulary."""
        plain = map(plain_word, words)
        return np.fromiter((self.vocabulary.get(w, _OTHER) if w else _SKIP for w in plain), np.int64, len(words))

    def windows(self, words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and sizes of the windows that hold enough of the words of an item of that size."""
        low, high = min(self.sizes), max(self.sizes)
        # some stretch of the smallest size has at most its part of a window's edits
        edits = max(int(self.max_edits * n) // (n // low) for n in self.sizes)
        known = np.cumsum(np.append(0, words > 0))
        near = np.zeros(len(words) + 1, np.int64)
        stretches = np.flatnonzero(known[low:] - known[:-low] >= low - edits)
        np.add.at(near, np.maximum(stretches - high, 0), 1)
        np.add.at(near, np.minimum(stretches + low + high, len(words)), -1)
        kept = np.flatnonzero(np.cumsum(near[:-1]))
        starts, sizes, telling = [], [], self.tells(words)[kept]
        for n in self.sizes:
            if len(kept) >= n:
                own = self.belongs[n][words[kept]]
                known, told = np.cumsum(np.append(0, own)), np.cumsum(np.append(0, own & telling))
                first, last = kept[:len(kept) - n + 1], kept[n - 1:]
                found = np.flatnonzero((known[n:] - known[:-n] >= n - int(self.max_edits * n))
                                       & (told[n:] - told[:-n] >= self.least[n])
                                       & (last - first == n - 1) & (text[first] == text[last]))
                starts.append(kept[found])
                sizes.append(np.full(len(found), n))
        return np.concatenate(starts or [kept[:0]]), np.concatenate(sizes or [kept[:0]])

    def search(self, words: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(text, item, first word, edits) of every item found in ``words``; ``text`` owns each word."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        aligned: dict[tuple[int, int], int] = {}
        if not self.sizes or len(words) < min(self.sizes):
            return []
        all_starts, all_sizes = self.windows(words, text)
        for a in range(0, len(all_starts), 20_000):
            starts, sizes = all_starts[a:a + 20_000], all_sizes[a:a + 20_000]
            keys = self.hashes(words, starts, sizes)
            met = {(i, item) for i, walk in np.argwhere(np.isin(keys, self.keys)).tolist() for item in self.buckets[int(keys[i, walk])]}
            for i, (size, number) in sorted(met):
                start, key = int(starts[i]), (int(text[starts[i]]), number)
                edits = int(self.max_edits * size)
                # windows that begin within the edits after one that was aligned lie in its stretch
                if size == sizes[i] and best.get(key, (1, 0))[0] and not 0 <= start - aligned.get(key, -size) <= edits:
                    aligned[key] = start
                    low = max(start - edits, int(np.searchsorted(text, key[0])))
                    high = min(start + size + 2 * edits, int(np.searchsorted(text, key[0], "right")))
                    distance, first = align(self.words[number], words[low:high])
                    if distance <= edits:
                        best[key] = min(best.get(key, (distance, low + first)), (distance, low + first))
        return [(t, n, start, distance) for (t, n), (distance, start) in sorted(best.items())]


def find_items(docs: DataFrame, items: DataFrame, columns: Sequence[str] = ("doc_id",), text: str = "text",
               item_id: str = "item_id", item_text: str = "text", max_edits: float = 0.1,
               block_items: int = 20_000) -> DataFrame:
    """``columns``, ``item_id``, ``first_word`` and ``edits`` for every benchmark item found in a whole text.

    Words are compared by their letters and digits without regard to case;
    marks on their own don't count.  At most the share ``max_edits`` of an
    item's words may be inserted, deleted or replaced.  Items of fewer than
    eight words, which any text may hold by chance, are never found, nor is
    anything in a NULL or empty text.  The items reach the tasks in
    blocks of about ``block_items``, one pass over the texts each, so their
    number has no limit.
    """
    rows = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null").distinct()
    blocks = max(1, -(-rows.count() // block_items))
    kind = rows.schema["id"].dataType.simpleString()
    found = None
    for block in range(blocks):
        own = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("id", "text").collect()
        part = _find_block(docs, ItemIndex([tuple(r) for r in own], max_edits), kind, columns, text)
        found = part if found is None else found.unionByName(part)
    return found


def _find_block(docs: DataFrame, index: ItemIndex, kind: str, columns: Sequence[str], text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(texts: list[bytes]) -> dict:
        here = shared.value
        if getattr(here, "memo", None) is None:
            here.memo = WordMemo(here.numbers)
        words, counts, _ = here.memo.values(texts)
        place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
        owner, shown = np.repeat(np.arange(len(texts)), counts), words != _SKIP
        place = place[shown]
        result: list[list] = [[] for _ in texts]
        for t, number, start, distance in here.search(words[shown], owner[shown]):
            result[t].append({"item_id": here.items[number][0], "first_word": int(place[start]), "edits": distance})
        return {"hits": result}

    hits = map_texts(docs, run, f"hits array<struct<item_id:{kind},first_word:bigint,edits:int>>", columns, text)
    return hits.select(*columns, F.inline("hits"))
