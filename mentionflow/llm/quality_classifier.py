"""Text quality from trusted good texts and unlabelled ones.

Only good texts are labelled; the rest of the corpus is a mixture of good and
bad.  With the share of good texts in that mixture (the class prior) the risk
of a classifier on bad texts can be estimated without a single bad example:
the risk on the mixture less the prior times the risk on good texts.  That
difference must not fall below zero, which a flexible model would otherwise
exploit (non-negative positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, functions as F

from mentionflow.llm.texts import hash_sample, map_texts, sums

FEATURES = ("words", "upper_case", "symbols", "digits", "punctuation", "word_length", "distinct_words",
            "repeated_words", "lines", "repeated_lines", "short_words")
_BINS = 12


def features(texts: Sequence[bytes]) -> np.ndarray:
    """Shape of each text, one column per name in ``FEATURES``; all 0 for an empty text."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    flat = np.frombuffer(b"".join(texts), np.uint8)
    kind = np.zeros(256, np.uint8)
    for number, members in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789",
                                      b"#*$%&|<>!^~=_{}[]\\@", b".,;:?'\"()-/", b"\n"), 1):
        kind[list(members)] = number
    kinds = kind[flat]
    upper, lower, digit, symbol, mark, line = (sums(kinds == k, lengths) for k in range(1, 7))
    rows = []
    for text in texts:
        words, lines = text.split(), text.split(b"\n")
        rows.append((len(words), len(set(words)), sum(map(eq, words, words[1:])),
                     len(lines) - len(set(lines)), sum([len(w) < 2 for w in words])))
    words, distinct, repeated, lines, short = np.array(rows, float).reshape(-1, 5).T
    n = np.maximum(words, 1)
    return np.column_stack([np.log1p(words), upper / np.maximum(upper + lower, 1), symbol / n,
                            digit / np.maximum(lengths, 1), mark / n, lengths / n, distinct / n, repeated / n,
                            line / n, lines / np.maximum(line, 1), short / n])


@dataclass
class QualityModel:
    """An additive model: one weight for each range of each feature."""

    edges: np.ndarray
    weights: np.ndarray
    prior: float

    def ranges(self, values: np.ndarray) -> np.ndarray:
        """0/1 columns that tell which range each feature falls into, and a constant."""
        hit = np.zeros((len(values), values.shape[1], _BINS))
        for j, edges in enumerate(self.edges):
            hit[np.arange(len(values)), j, np.searchsorted(edges, values[:, j])] = 1
        return np.column_stack([hit.reshape(len(values), -1), np.ones(len(values))])

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        return _sigmoid(self.ranges(features(texts)) @ self.weights)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def minimise_risk(good: np.ndarray, mixed: np.ndarray, prior: float, steps: int = 1500,
                  rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights of least non-negative unbiased logistic risk."""
    w, m, v = np.zeros(good.shape[1]), 0.0, 0.0
    for step in range(1, steps + 1):
        g, u = _sigmoid(good @ w), _sigmoid(mixed @ w)
        on_bad = np.mean(-np.log(1 - u + 1e-12)) - prior * np.mean(-np.log(1 - g + 1e-12))
        as_bad = mixed.T @ u / len(u) - prior * (good.T @ g) / len(g)
        if on_bad < 0:  # the estimate is below any possible risk: step back up
            gradient = -as_bad
        else:
            gradient = as_bad - prior * (good.T @ (1 - g)) / len(g) + decay * w
        m, v = 0.9 * m + 0.1 * gradient, 0.999 * v + 0.001 * gradient ** 2
        w = w - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return w


def estimate_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts in the mixture, from held-out scores of both.

    Above any cut-off the mixture holds at least the prior times the share of
    good texts there, so the smallest ratio over all cut-offs bounds the
    prior.  One standard error is taken off: too high a prior hides bad texts,
    too low a one costs little.
    """
    cuts = np.unique(np.quantile(good, np.linspace(0, 0.9, 91)))
    p = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    u = np.maximum(1 - np.searchsorted(np.sort(mixed), cuts) / len(mixed), 1 / len(mixed))
    error = np.sqrt(1 / (len(good) * p) + 1 / (len(mixed) * u))
    best = np.argmin(u / p * (1 + error))
    return float(np.clip(u[best] / p[best] * (1 - error[best]), 0.02, 0.98))


def fit(good: DataFrame, unlabelled: DataFrame, text: str = "text", max_texts: int = 15_000) -> QualityModel:
    """A model from about ``max_texts`` texts each of ``good`` and ``unlabelled``.

    Which texts are used depends on their content only.  NULL texts are
    empty.  Without any good or any unlabelled text every score is the prior, 0.5.
    """
    sets = []
    for rows in (good, unlabelled):
        drawn = hash_sample(rows.select(F.col(text).alias("text")), max_texts, "text")
        found = map_texts(drawn, lambda texts: {"f": list(features(texts)), "part": [sum(t) % 2 for t in texts]},
                          "f array<double>, part int", []).collect()
        sets.append((np.array([r.f for r in found]).reshape(-1, len(FEATURES)),
                     np.array([r.part for r in found], int)))
    (p, p_part), (u, u_part) = sets
    both = np.concatenate([p, u])
    if not len(p) or not len(u):
        return QualityModel(np.zeros((len(FEATURES), _BINS - 1)), np.zeros(len(FEATURES) * _BINS + 1), 0.5)
    # quantiles of distinct values: rare shapes get ranges of their own
    edges = np.array([np.quantile(np.unique(c.round(4)), np.arange(1, _BINS) / _BINS) for c in both.T])
    model = QualityModel(edges, np.zeros(0), 0.5)
    P, U = model.ranges(p), model.ranges(u)
    first = minimise_risk(P[p_part == 0], U[u_part == 0], 0.5, steps=300) if len({*p_part}) + len({*u_part}) == 4 else None
    if first is not None:
        model.prior = estimate_prior(P[p_part == 1] @ first, U[u_part == 1] @ first)
    model.weights = minimise_risk(P, U, model.prior)
    return model


def score_quality(docs: DataFrame, model: QualityModel, columns: Sequence[str] = ("doc_id",),
                  text: str = "text") -> DataFrame:
    """``columns`` of every row plus ``score``: how likely its whole text is good (0 to 1).

    NULL and empty texts get the score of a text without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(docs, lambda texts: {"score": shared.value.score(texts)}, "score double", columns, text)
