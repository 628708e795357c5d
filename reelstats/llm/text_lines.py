"""Measures of lines and documents, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from reelstats.llm.wordhash import SPACE, encoded, mixed, span_hashes, window_hashes, word_spans

SLICE_BYTES = 1 << 20
WINDOW = 5
_CODES = np.arange(256)
SYMBOLS = np.isin(_CODES, list(b"#*$%&|<>"))
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LETTER = _UPPER | (_CODES >= 97) & (_CODES <= 122) | (_CODES >= 0xC0)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_MARK = np.isin(_CODES, list(b"!?=/\\{}[]_~^@+"))
#: First bytes of characters; the others continue one.
_FIRST = (_CODES & 0xC0) != 0x80


def slices(texts) -> Iterator[list[bytes]]:
    """The texts in order, in UTF-8, in lists of about SLICE_BYTES or one longer text."""
    part, size = [], 0
    for text in texts:
        data = encoded(text)
        if part and size + len(data) > SLICE_BYTES:
            yield part
            part, size = [], 0
        part.append(data)
        size += len(data) + 1
    if part:
        yield part


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key occurs more than once, and whether it has occurred before."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:]] = same
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return again, before


class Lines:
    """The lines of a list of texts, and what is counted in each line.

    `doc` numbers the text that a line belongs to; every text has at least one line. Lines are
    split at line feeds alone; words are runs without ASCII white space.
    """

    def __init__(self, texts: list[bytes]):
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        ends = np.flatnonzero(data == 10)
        starts = np.r_[0, ends[:-1] + 1]
        self.docs = len(texts)
        self.doc = np.repeat(np.arange(self.docs), [text.count(b"\n") + 1 for text in texts])
        first, last = word_spans(data)
        words, line = span_hashes(data, first, last), np.searchsorted(ends, first)
        per_line = lambda of_bytes: np.add.reduceat(of_bytes[data].astype(np.int64), starts)
        self.chars = per_line(_FIRST & ~SPACE)
        self.symbols, self.upper, self.letters = per_line(SYMBOLS), per_line(_UPPER), per_line(_LETTER)
        self.digits, self.marks = per_line(_DIGIT), per_line(_MARK)
        self.words = np.bincount(line, minlength=len(ends))
        same = np.zeros(len(words), bool)
        same[1:] = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
        self.stutters = np.bincount(line[same], minlength=len(ends))
        place = self.doc[line].astype(np.uint64)
        windows = window_hashes(words, WINDOW)
        inside = place[: len(windows)] == place[WINDOW - 1 :] if len(windows) else np.zeros(0, bool)
        found = np.flatnonzero(inside)
        found = found[_repeats(mixed(windows[found] + place[found] * np.uint64(0x9E3779B97F4A7C15)))[0]]
        cover = np.zeros(len(words) + 1, np.int64)
        np.add.at(cover, found, 1)
        np.add.at(cover, found + WINDOW, -1)
        self.repeated_words = np.bincount(line[np.cumsum(cover[:-1]) > 0], minlength=len(ends))
        same_line = mixed(span_hashes(data, starts, ends) + self.doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.repeated = _repeats(same_line)[1] & (self.words > 0)

    def per_doc(self, of_lines: np.ndarray) -> np.ndarray:
        return np.bincount(self.doc, of_lines, self.docs)

    def features(self) -> np.ndarray:
        """A row of numbers from 0 to about 1 for each line, the same for its two neighbours
        (zeros beyond the text), and a constant."""
        share = lambda part, whole: part / np.maximum(whole, 1)
        own = np.stack([
            share(self.symbols, self.words).clip(0, 1), share(self.upper, self.letters),
            share(self.digits, self.chars), share(self.marks, self.words).clip(0, 1),
            share(self.stutters, self.words), share(self.repeated_words, self.words), self.repeated,
            self.words == 0, np.log1p(self.words) / 8, share(self.chars, self.words).clip(0, 30) / 30], axis=1)
        before, after = np.zeros_like(own), np.zeros_like(own)
        joined = self.doc[1:] == self.doc[:-1]
        before[1:][joined], after[:-1][joined] = own[:-1][joined], own[1:][joined]
        return np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1)
