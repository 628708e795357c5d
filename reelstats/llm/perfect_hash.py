"""Minimal perfect hashing: n distinct keys get the numbers from 0 to n - 1."""

from __future__ import annotations

import numpy as np

from reelstats.llm.wordhash import mixed

#: Slots for each key that a level is built for.
SPACE_PER_KEY = 2


class PerfectHash:
    """Level by level, keys that have a slot to themselves take it, and the others go on."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        taken, left = 0, keys.astype(np.uint64)
        while len(left):
            slots = self._slots(left, len(self.levels), SPACE_PER_KEY * len(left))
            alone = np.bincount(slots, minlength=SPACE_PER_KEY * len(left)) == 1
            self.levels.append(np.where(alone, taken + np.cumsum(alone) - 1, -1).astype(np.int32))
            taken, left = taken + int(alone.sum()), left[~alone[slots]]

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(mixed(keys + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; any number, or -1, for keys that the hash was not built for."""
        numbers, left = np.full(len(keys), -1), np.arange(len(keys))
        for number, level in enumerate(self.levels):
            numbers[left] = level[self._slots(keys[left].astype(np.uint64), number, len(level))]
            left = left[numbers[left] < 0]
        return numbers
