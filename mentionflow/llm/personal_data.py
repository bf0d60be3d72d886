"""Personal data in texts: fixed forms, and what a trained tagger adds.

The tagger is a linear-chain conditional random field over the shapes of
words.  It learns from a small table of labelled lines and finds the same data
in forms that the patterns miss, such as an address with its at sign spelled
out.  Almost every word is so clearly plain that no neighbour could change its
tag; only the runs of words between such ones are decoded, many at a time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from mentionflow.llm.texts import WordMemo, map_texts

KINDS = ("email", "ip", "card", "phone")
_TAGS = ("plain", *KINDS)
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")

# a match can only begin with a run of digits, so it isn't sought again inside one
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: A word without any of these is plain language to the tagger.
_ODD = re.compile(r"[0-9@()\[\]]|\w\.\w")
_ODD_BYTES = re.compile(rb"[0-9@()\[\]]|[^\s.]\.[^\s.]").search

#: Labelled lines: the data stands in brackets after its kind.  The name before
#: a spelled-out at sign looks like any word and isn't marked.  All of it is made up.
EXAMPLES = """
please write to ana [email (at) mail.example.com] for a copy
send it to bob [email [at] example.org] before noon
her address is sam [email (at) post.example.net] since may
contact info [email [at] shop.example.com] with any question
mail kim [email (at) example.com] or call
call [phone (389) 555-5010] after six
the number is [phone (212) 555-0187] and it is free
phone [phone 415-555-2671] or write
ring [phone 202-555-0143] on weekdays
tel [phone (030) 555-0199] fax none
my mobile is [phone 303-555-0122] as before
charged to card [card 4111 1111 1111 1111] on monday
paid with [card 5500 0000 0000 0004] in full
see section 4.2 of the report from 2019
version 2.0.1 was released in march 2021 with 35 fixes
the meeting is at 10:30 in room 204 on 12-05-2020
prices rose by 3.5 percent to 1,250 euros in 1998-1999
chapter 3. of the license, version 2.0. applies to 14 files
shared as by-nc 4.0. by all and 3.0. by none of the 21 authors
look at page 12 (at the end) and (in part) at table 7
a score of 21-14 at half time [see note 3] was enough
order 98079 was sent on 2024-03-05 to 3 places
(the) first (of) many (389) pages were lost in 1911
read more on www.example.org or in file.txt and a.b.c today
the and of to in is that it was for on are as with his they
"""


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the fixed forms in ``text``, sorted; positions are characters."""
    spans, end = [], 0
    at = text.find("@")
    while at >= 0:  # an address can only begin in the run of characters before its at sign
        domain = _DOMAIN.match(text, at)
        local = at
        while local > end and (text[local - 1] in "._%+-" or text[local - 1].isascii() and text[local - 1].isalnum()):
            local -= 1
        if domain and local < at:
            end = domain.end()
            spans.append((local, 0, end))
        at = text.find("@", at + 1)
    if re.search("[0-9]", text):
        for m in _IP.finditer(text):
            if all(len(p) < 4 and int(p or 0) <= 255 for p in map(_without_zeros, m.group().split("."))):
                spans.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = [int(c) for c in m.group() if c not in " -"]
                if 14 <= len(digits) <= 19 and passes_luhn(digits):
                    spans.append((m.start(), 2, m.end()))
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _without_zeros(digits: str) -> str:
    return digits.lstrip("0")


def passes_luhn(digits: Sequence[int]) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = [2 * d - 9 * (d > 4) for d in digits[-2::-2]]
    return (sum(digits[-1::-2]) + sum(doubled)) % 10 == 0


def shape(word: str) -> list[str]:
    """Features of a word: its outline, ends, number of digits and marks."""
    if not _ODD.search(word):
        return ["any", "plain"]
    outline = re.sub("[a-z]+", "a", re.sub("[A-Z]+", "A", "".join(
        "9" if "0" <= c <= "9" else c if c.isascii() else "a" for c in word)))
    digits = sum("0" <= c <= "9" for c in word)
    found = ["any", "outline=" + outline[:12], f"digits={min(digits, 12)}", "first=" + outline[0], "last=" + outline[-1]]
    if re.fullmatch(r"[(\[]at[)\]]", word.lower()):
        found.append("at sign")
    if re.search(r"[a-z]\.[a-z]", word.lower()):
        found.append("domain")
    return found


def labelled_lines(examples: str = EXAMPLES) -> list[list[tuple[str, int]]]:
    """Words and tag numbers of every labelled line."""
    lines = []
    for line in examples.strip().splitlines():
        tagged, kind = [], 0
        for word in re.sub(r"\[(email|ip|card|phone) ", r"<\1> ", line).split():
            if word[0] == "<" and word[1:-1] in KINDS:
                kind = _TAGS.index(word[1:-1])
                continue
            closes = kind and word.endswith("]") and word.count("]") > word.count("[")
            tagged.append((word[:-1] if closes else word, kind))
            kind = 0 if closes else kind
        lines.append(tagged)
    return lines


@dataclass
class Tagger:
    """Weights of a trained conditional random field."""

    features: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray

    def scores(self, words: Sequence[bytes]) -> np.ndarray:
        """Score of every tag for each word, regardless of its neighbours."""
        result = np.zeros((len(words), len(_TAGS)))
        plain = self.emission[[self.features[f] for f in shape("") if f in self.features]].sum(axis=0)
        for i, word in enumerate(words):
            if not _ODD_BYTES(word):
                result[i] = plain
                continue
            known = [self.features[f] for f in shape(word.decode("utf-8", "replace")) if f in self.features]
            result[i] = self.emission[known].sum(axis=0)
        return result

    def decode(self, scores: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Best tags of all words (Viterbi); ``ends`` marks the last word of each text."""
        swing = self.transition.max() - self.transition.min()
        rival = scores[:, 1:].max(axis=1, initial=-np.inf)
        open_ = scores[:, 0] <= rival + 2 * swing
        tags, places = np.zeros(len(scores), np.int64), np.flatnonzero(open_)
        if not len(places):
            return tags
        begins = np.append(True, (np.diff(places) > 1) | ends[places[:-1]])
        first = np.flatnonzero(begins)
        start, length = places[first], np.diff(np.append(first, len(places)))
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        best = scores[start] + np.where((start > 0) & ~ends[np.maximum(start - 1, 0)], 1, 0)[:, None] * self.transition[0]
        back = []
        for step in range(1, int(length[0])):
            n = int(np.searchsorted(-length, -step, side="left"))
            options = best[:n, :, None] + self.transition
            back.append(options.argmax(axis=1))
            best[:n] = options.max(axis=1) + scores[start[:n] + step]
        last = start + length - 1
        best += np.where(~ends[last], 1, 0)[:, None] * self.transition[:, 0]
        tag = best.argmax(axis=1)
        for step in range(int(length[0]) - 1, 0, -1):
            n = len(back[step - 1])
            tags[start[:n] + step] = tag[:n]
            tag[:n] = back[step - 1][np.arange(n), tag[:n]]
        tags[start] = tag
        return tags


def train(lines: list[list[tuple[str, int]]], steps: int = 250, rate: float = 0.1, decay: float = 2e-3) -> Tagger:
    """A tagger that makes the labelled lines likely (gradient ascent on their log-likelihood)."""
    k, names = len(_TAGS), {}
    shapes = [[[names.setdefault(f, len(names)) for f in shape(w)] for w, _ in line] for line in lines]
    emission, transition = np.zeros((len(names), k)), np.zeros((k, k))
    moments = [np.zeros_like(emission), np.zeros_like(emission), np.zeros_like(transition), np.zeros_like(transition)]
    for turn in range(1, steps + 1):
        of_words, of_pairs = -decay * emission, -decay * transition
        for line, found in zip(lines, shapes):
            score = np.array([emission[f].sum(axis=0) for f in found])
            ahead, behind = np.zeros_like(score), np.zeros_like(score)
            ahead[0] = score[0]
            for i in range(1, len(line)):
                ahead[i] = score[i] + np.logaddexp.reduce(ahead[i - 1][:, None] + transition, axis=0)
            for i in range(len(line) - 2, -1, -1):
                behind[i] = np.logaddexp.reduce(transition + score[i + 1] + behind[i + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            chance = np.exp(ahead + behind - total)
            for i, (f, (_, tag)) in enumerate(zip(found, line)):
                of_words[f] -= chance[i]
                of_words[f, tag] += 1
                if i:
                    of_pairs -= np.exp(ahead[i - 1][:, None] + transition + score[i] + behind[i] - total)
                    of_pairs[line[i - 1][1], tag] += 1
        for value, gradient, m, v in ((emission, of_words, *moments[:2]), (transition, of_pairs, *moments[2:])):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient ** 2 - v)
            value += rate * m / (1 - 0.9 ** turn) / (np.sqrt(v / (1 - 0.99 ** turn)) + 1e-8)
    return Tagger(names, emission, transition)


def added_spans(text: str, tags: np.ndarray, fixed: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of the tagged runs of words that are complete and overlap no fixed form."""
    words = [m.span() for m in _WORD.finditer(text)]
    spans, i = [], 0
    while i < len(words):
        j = i
        while tags[i] and j + 1 < len(words) and tags[j + 1] == tags[i]:
            j += 1
        if tags[i]:
            names = re.match(r"(?i)[(\[]at[)\]]", text[words[i][0]:words[i][1]])  # the word before is part of it
            begin = words[i - 1 if names and i else i][0]
            body = re.search(r"[(\w].*[\w)\]]", text[begin:words[j][1]], re.S)
            if body:
                start, end = begin + body.start(), begin + body.end()
                found = text[start:end]
                if complete(_TAGS[tags[i]], found) and all(end <= a or b <= start for a, _, b in fixed):
                    spans.append((start, int(tags[i]) - 1, end))
        i = j + 1
    return spans


def complete(kind: str, found: str) -> bool:
    """Whether a tagged string has all parts of its kind."""
    digits = [int(c) for c in found if "0" <= c <= "9"]
    if kind == "email":
        return bool(re.fullmatch(r"[\w.+-]+\s+[(\[]at[)\]]\s+[\w-]+(\.[\w-]+)+", found, re.I))
    if kind == "phone":
        return 10 <= len(digits) <= 15 and len(re.findall("[0-9]+", found)) > 2
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return len(re.findall("[0-9]+", found)) == 4 and len(digits) <= 12


def find_personal_data(docs: DataFrame, examples: DataFrame | None = None, columns: Sequence[str] = ("doc_id",),
                       text: str = "text") -> DataFrame:
    """``columns`` of every row plus ``fixed`` and ``spans``, the personal data of its whole text.

    Both are lists of (start, kind, end) in characters, sorted by start;
    ``fixed`` has the fixed forms, ``spans`` also what the tagger adds.  A NULL
    or empty text has none.  ``examples`` may hold other labelled lines in its
    first column, in the form of ``EXAMPLES``.
    """
    lines = EXAMPLES if examples is None else "\n".join(r[0] for r in examples.collect() if r[0])
    shared = docs.sparkSession.sparkContext.broadcast(train(labelled_lines(lines)))

    def run(texts: list[bytes]) -> dict:
        tagger = shared.value
        if getattr(tagger, "memo", None) is None:
            tagger.memo = WordMemo(tagger.scores)
        scores, counts, _ = tagger.memo.values(texts)
        ends = np.zeros(len(scores), bool)
        stops = np.cumsum(counts)
        ends[stops[counts > 0] - 1] = True
        tags = tagger.decode(scores, ends)
        fixed, spans = [], []
        for value, stop, n in zip(texts, stops.tolist(), counts.tolist()):
            value, own = value.decode("utf-8", "replace"), tags[stop - n:stop]
            fixed.append(fixed_spans(value))
            spans.append(sorted(fixed[-1] + (added_spans(value, own, fixed[-1]) if own.any() else [])))
        return {name: [[{"start": a, "kind": KINDS[k], "end": b} for a, k, b in found] for found in lists]
                for name, lists in (("fixed", fixed), ("spans", spans))}

    span = "array<struct<start:int,kind:string,end:int>>"
    return map_texts(docs, run, f"fixed {span}, spans {span}", columns, text)
