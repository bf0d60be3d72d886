"""Benchmark items are found with as many edits as are allowed, of every kind."""

from __future__ import annotations

import random

import numpy as np
import pytest

from mentionflow.llm.decontamination import ItemIndex, align, edit_distance

OWN = random.Random(5)
COMMON = ["".join(OWN.choices("abcdefghij", k=4)) for _ in range(60)]


def text(n: int) -> list[str]:
    return [OWN.choice(COMMON) if OWN.random() < 0.5 else "".join(OWN.choices("klmnopqrst", k=7)) for _ in range(n)]


def edited(words: list[str], edits: int, kind: str) -> list[str]:
    words = list(words)
    for at in sorted(OWN.sample(range(1, len(words) - 1), edits), reverse=True):
        if kind != "inserted":
            del words[at]
        if kind != "deleted":
            words.insert(at, "".join(OWN.choices("uvwxyz", k=6)))
    return words


@pytest.mark.parametrize("size", [12, 20, 50, 100, 200])
def test_recall_at_the_limit(size):
    items = [text(size) for _ in range(60)]
    index = ItemIndex([(i, " ".join(words)) for i, words in enumerate(items)])
    for kind in ("replaced", "inserted", "deleted"):
        found = wrong = 0
        for number, item in enumerate(items):
            words = index.numbers([w.encode() for w in text(80) + edited(item, size // 10, kind) + text(80)])
            hits = index.search(words, np.zeros(len(words), np.int64))
            found += any(n == number and edits <= size // 10 for _, n, _, edits in hits)
            wrong += any(n != number for _, n, _, _ in hits)
        assert (found >= 54, wrong) == (True, 0), (kind, found)


def test_one_edit_too_many():
    item = text(40)
    index = ItemIndex([(0, " ".join(item))])
    for kind in ("replaced", "inserted", "deleted"):
        words = index.numbers([w.encode() for w in text(30) + edited(item, 6, kind) + text(30)])
        assert index.search(words, np.zeros(len(words), np.int64)) == []


def test_alignment_is_the_best_part():
    draw = np.random.default_rng(0)
    for _ in range(60):
        item, stretch = draw.integers(0, 4, draw.integers(1, 7)), draw.integers(0, 4, draw.integers(0, 9))
        parts = {(a, b): edit_distance(item, stretch[a:b]) for a in range(len(stretch) + 1) for b in range(a, len(stretch) + 1)}
        distance, first = align(item, stretch)
        assert distance == min(parts.values())
        assert any(a == first and d == distance for (a, _), d in parts.items())
