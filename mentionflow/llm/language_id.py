"""Language identification by cross-parsing.

A text is cut, left to right, into the longest phrases that occur in a sample
of a language; the fewer phrases it takes, the closer the text is to that
language.  A suffix automaton of the sample follows the current phrase one
letter at a time, for many stretches of text side by side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, functions as F

from mentionflow.llm.texts import hash_sample, map_texts, sums

#: Stretches that are parsed side by side have this many letters.
STRETCH = 128
_BLANK, _UNKNOWN = 0, 1


def suffix_automaton(symbols: Sequence[int], alphabet: int) -> np.ndarray:
    """Transitions of the smallest automaton that accepts every substring of ``symbols``.

    Row 0 is the start; -1 means that the longer string doesn't occur.
    """
    steps, link, length, last = [{}], [-1], [0], 0
    for symbol in symbols:
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and symbol not in steps[state]:
            steps[state][symbol] = new
            state = link[state]
        if state >= 0:
            target = steps[state][symbol]
            if length[target] > length[state] + 1:
                copy = len(steps)
                steps.append(dict(steps[target]))
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and steps[state].get(symbol) == target:
                    steps[state][symbol] = copy
                    state = link[state]
                link[target] = link[new] = copy
            else:
                link[new] = target
        last = new
    table = np.full((len(steps), alphabet), -1, np.int32)
    for state, row in enumerate(steps):
        table[state, list(row)] = list(row.values())
    return table


@cache
def _forms() -> np.ndarray:
    """Every character's form in lower case if it is a letter, else a blank."""
    forms = np.full(0x110000, ord(" "), np.uint32)
    letters = [i for i in range(0x110000) if chr(i).isalpha()]
    forms[letters] = [ord(low) if len(low := chr(i).lower()) == 1 else i for i in letters]
    return forms


def plain_letters(text: str) -> bytes:
    """The letters of ``text`` in lower case as UTF-8; all else after a letter is one blank."""
    found = _forms()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    letter = found != ord(" ")
    return found[letter | np.append(False, letter)[:len(found)]].tobytes().decode("utf-32-le").encode()


@dataclass
class LanguageModel:
    """One suffix automaton per language over the bytes of letters, so that no script is too large for it."""

    alphabet: bytes
    automata: dict[str, np.ndarray]

    def __post_init__(self):
        self._number: np.ndarray | None = None

    def symbols(self, text: str) -> np.ndarray:
        """The bytes of :func:`plain_letters` as numbers."""
        if self._number is None:
            self._number = np.full(256, _UNKNOWN, np.uint8)
            self._number[ord(" ")] = _BLANK
            self._number[list(self.alphabet)] = np.arange(2, len(self.alphabet) + 2)
        return self._number[np.frombuffer(plain_letters(text), np.uint8)]

    def phrases(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Phrases that each text needs in each language, one column per language."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        parts = -(-lengths // STRETCH)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.repeat(np.cumsum(lengths) - lengths, parts) + within * STRETCH
        size = np.minimum(np.repeat(lengths, parts) - within * STRETCH, STRETCH)
        order = np.argsort(-size, kind="stable")
        flat = np.concatenate([*texts, np.zeros(STRETCH, np.uint8)])
        start, size = start[order], size[order]
        active = np.searchsorted(-size, -np.arange(STRETCH), side="left")
        result = np.zeros((len(texts), len(self.automata)))
        for column, table in enumerate(self.automata.values()):
            state, count = np.zeros(len(start), np.int64), np.ones(len(start), np.int64)
            for step, n in enumerate(active.tolist()):
                symbol = flat[start[:n] + step]
                after = table[state[:n], symbol]
                broken = after < 0
                count[:n] += broken
                state[:n] = np.where(broken, np.maximum(table[0, symbol], 0), after)
            placed = np.empty_like(count)
            placed[order] = count
            result[:, column] = sums(placed, parts) * np.log2(len(table))
        return result

    def predict(self, texts: Sequence[bytes]) -> dict[str, list]:
        """Language of each text, and by what share it needs less than the runner-up."""
        symbols = [self.symbols(t.decode("utf-8", "replace")) for t in texts]
        lettered = np.array([bool((s != _BLANK).any()) for s in symbols], bool)
        names = [*self.automata]
        if not names or not lettered.any():
            return {"lang_pred": ["und"] * len(texts), "score": np.zeros(len(texts))}
        cost = self.phrases(symbols)
        best = cost.argmin(axis=1)
        score = np.ones(len(texts))
        if len(names) > 1:
            two = np.partition(cost, 1, axis=1)[:, :2]
            score = 1 - two[:, 0] / np.maximum(two[:, 1], 1e-9)
        return {"lang_pred": [names[b] if ok else "und" for b, ok in zip(best, lettered)],
                "score": np.where(lettered, score, 0.0)}


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang",
        letters_per_language: int = 32_000, texts_per_language: int = 200) -> LanguageModel:
    """A model of every language in ``lang``, from a bounded sample of the labelled texts.

    About ``texts_per_language`` texts are drawn for each language, and
    ``letters_per_language`` letters are taken from them in equal parts, each
    from a place that a hash of the text chooses.  Rows without a text or a
    language are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        "lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    samples: dict[str, bytes] = {}
    for name in sorted(sizes):
        share = letters_per_language // min(sizes[name], texts_per_language)
        place = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - share, F.lit(1)))
        # blanks and marks fall away, so more is read than is taken; of equal texts one is enough
        pieces = hash_sample(rows.where(F.col("lang") == name), texts_per_language, "text").select(
            F.substring("text", place.cast("int") + 1, F.lit(2 * share))).distinct()
        samples[name] = b" ".join(plain_letters(r[0]).decode()[:share].encode() for r in sorted(pieces.collect()))
    model = LanguageModel(bytes(sorted(set(b"".join(samples.values())) - {ord(" ")})), {})
    for name, sample in samples.items():
        if sample.strip():
            model.automata[name] = suffix_automaton(model.symbols(sample.decode()).tolist(), len(model.alphabet) + 2)
    return model


def identify(docs: DataFrame, model: LanguageModel, columns: Sequence[str] = ("doc_id",),
             text: str = "text") -> DataFrame:
    """``columns`` of every row plus ``lang_pred`` and ``score`` (0 to 1) of its whole text.

    A text that is NULL or has no letter is ``und`` with score 0, as is every
    text if the model knows no language.  On a tie the first language in
    alphabetical order wins with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda texts: shared.value.predict(texts),
                     "lang_pred string, score double", columns, text)
