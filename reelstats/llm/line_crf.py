"""A linear-chain conditional random field over the lines of a document, with two labels."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def _alike(doc: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The lines of documents with up to twice as many lines as each other, and their documents'
    numbers among these, so that tables of them are at least half full."""
    lengths = np.bincount(doc)
    sizes = np.frexp(lengths)[1]
    for size in np.unique(sizes):
        lines = np.flatnonzero(sizes[doc] == size)
        yield lines, (np.cumsum(sizes == size) - 1)[doc[lines]]


def _padded(doc: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Values of lines as (document, position, ...), and each line's document and position."""
    lengths = np.bincount(doc)
    position = np.arange(len(doc)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    table = np.zeros((len(lengths), lengths.max(initial=0), *values.shape[1:]))
    table[doc, position] = values
    return table, position, lengths


@dataclass
class LineCrf:
    """`weights` (features x 2) score a line's label, `changes` (2 x 2) each label after another."""

    weights: np.ndarray
    changes: np.ndarray

    def marginals(self, features: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: the probability of each line's labels, and the expected number of
        each change of labels. `doc` numbers the documents from 0 without gaps."""
        both, changes = np.zeros((len(doc), 2)), np.zeros((2, 2))
        for lines, own in _alike(doc):
            both[lines], seen = self._marginals(features[lines], own)
            changes += seen
        return both, changes

    def _marginals(self, features: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scores, position, lengths = _padded(doc, features @ self.weights)
        docs, steps = scores.shape[:2]
        forward, backward = np.zeros_like(scores), np.zeros_like(scores)
        for t in range(steps):
            before = np.logaddexp.reduce(forward[:, t - 1, :, None] + self.changes, axis=1) if t else 0
            forward[:, t] = scores[:, t] + before
        for t in range(steps - 2, -1, -1):
            after = np.logaddexp.reduce(self.changes + (scores[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
            backward[:, t] = np.where((t + 1 < lengths)[:, None], after, 0)
        total = np.logaddexp.reduce(forward[np.arange(docs), lengths - 1], axis=1)
        both = np.exp((forward + backward)[doc, position] - total[doc][:, None])
        of, second = np.nonzero(np.arange(1, steps) < lengths[:, None])
        pair = (forward[of, second, :, None] + self.changes + (scores + backward)[of, second + 1, None]
                - total[of][:, None, None])
        return both, np.exp(pair).sum(axis=0)

    def best_labels(self, features: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """Viterbi: the most probable sequence of labels of each document."""
        labels = np.zeros(len(doc), np.int8)
        for lines, own in _alike(doc):
            labels[lines] = self._best_labels(features[lines], own)
        return labels

    def _best_labels(self, features: np.ndarray, doc: np.ndarray) -> np.ndarray:
        scores, position, lengths = _padded(doc, features @ self.weights)
        docs, steps = scores.shape[:2]
        best, origin = scores[:, 0].copy(), np.zeros(scores.shape, np.int8)
        ends = np.where((lengths == 1)[:, None], best, 0)
        for t in range(1, steps):
            options = best[:, :, None] + self.changes
            origin[:, t] = options.argmax(axis=1)
            best = scores[:, t] + options.max(axis=1)
            ends = np.where((lengths == t + 1)[:, None], best, ends)
        labels, label = np.zeros((docs, steps), np.int8), ends.argmax(axis=1)
        for t in range(steps - 1, -1, -1):
            inside = t < lengths
            labels[inside, t] = label[inside]
            label = np.where(inside & (t > 0), origin[np.arange(docs), t, label], label)
        return labels[doc, position]


def fit_line_crf(features: np.ndarray, doc: np.ndarray, label: np.ndarray, rounds: int = 3,
                 steps: int = 80, rate: float = 0.1, decay: float = 1e-4, stretch: int = 32) -> LineCrf:
    """Learns line labels from one 0/1 label per document.

    Long documents are learned from in stretches of `stretch` lines.

    Lines start with their document's label. After each round, lines of documents labelled 0
    that the field finds more likely to be 1 are relabelled, as such documents also hold
    good lines; at least the worst line keeps the label 0. Gradient steps follow Adam.
    """
    target = label[doc].astype(np.int64)
    lengths = np.bincount(doc)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole, doc = doc, np.cumsum(np.r_[False, (doc[1:] != doc[:-1]) | (place[1:] % stretch == 0)])
    crf = LineCrf(np.zeros((features.shape[1], 2)), np.zeros((2, 2)))
    joined = doc[1:] == doc[:-1]
    share = 1 / len(doc)
    for _ in range(rounds):
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (crf.weights, crf.changes)]
        seen = np.zeros((2, 2))
        np.add.at(seen, (target[:-1][joined], target[1:][joined]), 1)
        for step in range(1, steps + 1):
            chance, pairs = crf.marginals(features, doc)
            slopes = (features.T @ (chance - np.eye(2)[target]) * share + decay * crf.weights,
                      (pairs - seen) * share + decay * crf.changes)
            for value, slope, (mean, square) in zip((crf.weights, crf.changes), slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        good = crf.marginals(features, doc)[0][:, 1]
        worst = np.full(len(label), np.inf)
        np.minimum.at(worst, whole, good)
        target = np.where(label[whole] == 1, 1, (good > 0.5) & (good > worst[whole])).astype(np.int64)
    return crf
