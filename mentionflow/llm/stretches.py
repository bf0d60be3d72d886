"""Encoding texts stretch by stretch, each distinct stretch once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import regex

#: Remembered stretches in one Python worker, about 200 bytes each.
MEMO_SIZE = 1_500_000

_cut = regex.compile(r"(?= \S)", regex.V1).split


class StretchMemo:
    """Ids of texts, put together from the remembered ids of their stretches.

    A stretch begins at a blank that a visible character follows, where
    byte-level vocabularies always start a new piece; the rest of the text
    has no influence on its ids.  ``learn`` takes distinct stretches and
    returns the ids of each as bytes; its second argument tells that they all
    begin with such a blank, so that they can be encoded as one text.
    """

    def __init__(self, learn: Callable[[list[str], bool], list[bytes]]):
        self.learn = learn
        #: By the word that follows the blank.
        self.words: dict[str, bytes] = {}
        self.heads: dict[str, bytes] = {"": b""}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        if len(self.words) + len(self.heads) > MEMO_SIZE:
            # common words are in these texts too, and needn't be learnt again
            used = {w for text in texts for w in text.split(" ")}
            self.words = {w: ids for w in used if (ids := self.words.get(w)) is not None}
            self.heads = {"": b""}
        found, heads, missing = [], [], set()
        for text in texts:
            head, *words = text.split(" ")
            ids = list(map(self.words.get, words))
            holes = [i for i, x in enumerate(ids) if x is None]
            new = [words[i] for i in holes]
            firsts = "".join([w[:1] or " " for w in new])
            if firsts.split() != [firsts] and new:  # a blank that isn't followed by a visible character
                head, *words = _cut(text)
                words = [w[1:] for w in words]
                ids = list(map(self.words.get, words))
                holes = [i for i, x in enumerate(ids) if x is None]
                new = [words[i] for i in holes]
            missing.update(new)
            heads.append(head)
            found.append((ids, holes, new))
        self._learn(self.words, list(missing), " ")
        self._learn(self.heads, list(set(heads) - self.heads.keys()), "")
        for ids, holes, new in found:
            for i, word in zip(holes, new):
                ids[i] = self.words[word]
        return [b"".join([self.heads[head], *ids]) for head, (ids, _, _) in zip(heads, found)]

    def _learn(self, memo: dict[str, bytes], new: list[str], lead: str) -> None:
        if new:
            memo.update(zip(new, self.learn([lead + w for w in new], bool(lead))))
