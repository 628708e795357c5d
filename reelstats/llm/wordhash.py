"""64-bit hashes of words and of runs of words, computed with numpy inside Spark tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_CODES = np.arange(256, dtype=np.uint8)
#: Blank, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACE = np.isin(_CODES, [9, 10, 11, 12, 13, 32])
_FOLDED = np.where((_CODES >= ord("A")) & (_CODES <= ord("Z")), _CODES + 32, _CODES).astype(np.uint8)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    tables = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        table = np.full(size, factor, np.uint64)
        table[0] = 1
        tables.append(np.multiply.accumulate(table))
    return tables[0], tables[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(29))


def encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, wherever it lies."""
    powers, inverses = _powers(max(1 << 20, 1 << len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end: maximal runs of bytes that are not white space."""
    edges = np.flatnonzero(np.diff(SPACE[data], prepend=True, append=True))
    return edges[::2], edges[1::2]


def word_hashes(text: str | None, fold_case: bool = False) -> np.ndarray:
    """One hash for each word, in order; `fold_case` lower-cases A-Z only. None has no words."""
    data = np.frombuffer(encoded(text), np.uint8)
    data = _FOLDED[data] if fold_case else data
    return span_hashes(data, *word_spans(data))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` consecutive words, in order of position."""
    count = len(words) - size + 1
    if count <= 0:
        return words[:0]
    total = words[:count].copy()
    for offset in range(1, size):
        total = mixed(total * _STEP + words[offset : offset + count])
    return mixed(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of `size` words; of a shorter text, one hash of
    its whole word sequence; of no words, none."""
    if 0 < len(words) < size:
        return window_hashes(words, len(words))
    return np.unique(window_hashes(words, size))
