"""Random walks that turn edits of a string into differences at single steps.

A walk reads one byte at each step. The step and the byte decide by chance whether it moves on
to the next byte. Two walks over similar strings fall out of step at an edit, but soon meet
again by chance and then read the same bytes until the next edit. So strings with few edits
between them give readings that agree at many steps, and a few steps drawn by chance, looked up
in a table, find them.

Walks that start close together in one text also meet, and are one walk from there on. That is
why windows from every byte cost little more than a few: each distinct walk is followed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes that a walk crosses on average.
WINDOW = 256
#: A key is made of SAMPLED readings out of the BLOCK steps of a stretch of the walk.
BLOCK, SAMPLED = 12, 8
STEPS = 2 * WINDOW // BLOCK * BLOCK
#: After equal keys, so many of so many further readings must be equal.
FOLLOWED, LEAST_EQUAL = 24, 9
#: Readings are compared PACKED at a time; fewer than LEAST_EARLY equal ones among the first end the comparison.
PACKED, LEAST_EARLY = 8, 2
#: Starts of walks that are followed together.
SLICE = 1 << 19
#: Starts whose first steps are taken together, so that they fit a processor's cache.
DENSE = 1 << 14
_FILTER_BITS = 16

_draw = np.random.default_rng(2)
_CODES = _draw.integers(1, 1 << 32, 256, np.uint32)
_CODES[0] = 0  # the end of a text
_MOVES = _draw.integers(0, 1 << 31, STEPS + FOLLOWED, np.uint32) * np.uint32(2) + np.uint32(1)
_READ = np.zeros(STEPS, bool)
for _at in range(0, STEPS, BLOCK):
    _READ[_at + _draw.choice(BLOCK, SAMPLED, replace=False)] = True
_TOP = np.uint32(31)
_LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)


def _first_stretch(codes: np.ndarray, at: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Where walks from every place between `at` and `end` leave their first stretch, and their keys.

    Worked out from the last step back: a walk goes on like the one that starts where it moves to.
    """
    left, keys = np.arange(at, end), np.empty(end - at, np.uint32)
    for first in range(at, end, DENSE):
        code = codes[first : min(first + DENSE, end) + BLOCK]
        key, moved = np.zeros(len(code), np.uint32), np.zeros(len(code), np.uint32)
        for step in reversed(range(BLOCK)):
            move = code[: len(key) - 1] * _MOVES[step]
            moves = move >> _TOP  # 1 or 0
            key, moved = key[:-1] + (key[1:] - key[:-1]) * moves, moved[:-1] + (moved[1:] - moved[:-1]) * moves + moves
            if _READ[step]:
                key += move
        keys[first - at : first - at + len(key)] = key
        left[first - at : first - at + len(key)] += moved
    return left, keys


def _stretches(codes: np.ndarray, place: np.ndarray, merge: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each BLOCK steps: their number, where each walk entered and left them, and its key.

    With `merge`, walks start at consecutive places, and those that meet go on as one.
    """
    for number in range(STEPS // BLOCK):
        entered = place
        if merge and number == 0:
            place, key = _first_stretch(codes, int(place[0]), int(place[-1]) + 1)
            code = codes[place]
        else:
            place = place.copy()
            key, code, move = np.zeros(len(place), np.uint32), np.empty(len(place), np.uint32), np.empty(len(place), np.uint32)
            for step in range(number * BLOCK, (number + 1) * BLOCK):
                np.take(codes, place, out=code, mode="clip")
                np.multiply(code, _MOVES[step], out=move)
                if _READ[step]:
                    key += move
                move >>= _TOP
                np.add(place, move, out=place, casting="unsafe")
        yield number, entered, place, key
        if merge:
            alone = code != 0
            alone[1:] &= place[1:] != place[:-1]
            place = place[np.flatnonzero(alone)]
            if not len(place):
                return


def _followed(codes: np.ndarray, place: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """The readings from `step` on, cut to a byte, PACKED of them in one number, and where the walks are then."""
    read, place = np.empty((len(place), PACKED), np.uint8), place.copy()
    for offset in range(PACKED):
        code = codes[place]
        read[:, offset] = code >> np.uint32(24)
        place += code * _MOVES[step + offset] >> _TOP
    return read.view(np.uint64)[:, 0], place


def _equal_bytes(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """In how many of their PACKED bytes two numbers agree."""
    differ = one ^ other
    return np.uint8(PACKED) - np.bitwise_count(((differ & _LOW_BITS) + _LOW_BITS | differ) & ~_LOW_BITS)


def _still_like(codes: np.ndarray, place: np.ndarray, number: int, read: list[np.ndarray], walk: np.ndarray,
                row: np.ndarray) -> np.ndarray:
    """Which pairs of a walk, in ascending order, and a row of `read` go on much alike after stretch `number`."""
    pair, equal = np.arange(len(walk)), np.zeros(len(walk), np.uint8)
    for part, of_rows in enumerate(read):
        own, place = _followed(codes, place, (number + 1) * BLOCK + part * PACKED)
        equal += _equal_bytes(own[walk], of_rows[row])
        if part == 0:
            like = np.flatnonzero(equal >= LEAST_EARLY)
            pair, equal, walk, row = pair[like], equal[like], walk[like], row[like]
            new = np.diff(walk, prepend=-1) > 0
            place, walk = place[walk[new]], np.cumsum(new) - 1
    return pair[equal >= LEAST_EQUAL]


class WalkTable:
    """The keys of the walks over some strings, to be looked up for the walks over texts."""

    def __init__(self, strings: list[bytes]):
        data = np.frombuffer(b"".join(x + b"\0" for x in strings) + bytes(FOLLOWED), np.uint8)
        size = np.array([len(x) for x in strings], np.int64)
        first = np.cumsum(size + 1) - size - 1
        windows = -(-size // WINDOW)
        string = np.repeat(np.arange(len(strings)), windows)
        nth = np.arange(len(string)) - np.repeat(np.cumsum(windows) - windows, windows)
        codes, self.tables = _CODES[data], []
        for number, entered, left, key in _stretches(codes, first[string] + size[string] * nth // windows[string], merge=False):
            inside = np.flatnonzero(left < first[string] + size[string])
            order = inside[np.argsort(key[inside], kind="stable")]
            known = np.zeros(1 << _FILTER_BITS, bool)
            known[key[order] >> np.uint32(32 - _FILTER_BITS)] = True
            read, place = [], left[order]
            for step in range((number + 1) * BLOCK, (number + 1) * BLOCK + FOLLOWED, PACKED):
                part, place = _followed(codes, place, step)
                read.append(part)
            keys, start, count = np.unique(key[order], return_index=True, return_counts=True)
            self.tables.append((known, keys, start, count, string[order], entered[order] - first[string[order]], read))

    def look_up(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Strings, places in them, and the places in `data` that may correspond. `data` ends with
        a zero, and so does each text in it."""
        codes, found = _CODES[np.r_[data, np.zeros(FOLLOWED, np.uint8)]], [np.zeros((3, 0), np.int64)]
        for at in range(0, len(data), SLICE):
            for number, entered, left, key in _stretches(codes, np.arange(at, min(at + SLICE, len(data))), merge=True):
                known, keys, start, count, string, place, read = self.tables[number]
                if not len(keys):
                    continue
                walk = np.flatnonzero(known[key >> np.uint32(32 - _FILTER_BITS)])
                entry = np.minimum(np.searchsorted(keys, key[walk]), len(keys) - 1)
                hit = np.flatnonzero(keys[entry] == key[walk])
                walk, first, count = walk[hit], start[entry[hit]], count[entry[hit]]
                pair = np.repeat(np.arange(len(walk)), count)
                row = np.arange(len(pair)) + np.repeat(first - np.cumsum(count) + count, count)
                like = _still_like(codes, left[walk], number, read, pair, row)
                found.append(np.stack([string[row[like]], place[row[like]], entered[walk[pair[like]]]]))
        return tuple(np.concatenate(found, axis=1))
