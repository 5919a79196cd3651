"""Numbers 0 to n - 1 for n keys, without a gap, found by hashing."""

from __future__ import annotations

import numpy as np

from pitwall.llm.words import mix

SPARE = 2   # bits for each key that waits for a slot


class SlotTable:
    """A minimal perfect hash of distinct 128-bit keys.

    At each level the keys are hashed to bits; a key alone on its bit takes it, the
    others go to the next level. A key's slot is the number of taken bits before
    its own. Each slot knows its key, so that other keys are told apart.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        waiting, taken = np.arange(len(low)), 0
        while len(waiting):
            at = self._bit(low[waiting], high[waiting], len(self.levels), SPARE * len(waiting))
            alone = np.bincount(at, minlength=SPARE * len(waiting)) == 1
            self.levels.append((alone, taken + np.cumsum(alone) - alone))
            placed = alone[at]
            taken += int(placed.sum())
            waiting = waiting[~placed]
        self.low, self.high = np.zeros(len(low), np.int64), np.zeros(len(low), np.int64)
        slots = self._slots(low, high)
        self.low[slots], self.high[slots] = low, high

    @staticmethod
    def _bit(low: np.ndarray, high: np.ndarray, level: int, bits: int) -> np.ndarray:
        seed = mix(np.array([level + 1], np.uint64))
        return (mix(low.view(np.uint64) ^ mix(high.view(np.uint64) + seed)) % np.uint64(bits)).astype(np.int64)

    def _slots(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        slots, waiting = np.full(len(low), -1), np.arange(len(low))
        for level, (alone, before) in enumerate(self.levels):
            at = self._bit(low[waiting], high[waiting], level, len(alone))
            slots[waiting[alone[at]]] = before[at[alone[at]]]
            waiting = waiting[~alone[at]]
        return slots

    def find(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 if the table does not have it."""
        slots = self._slots(low, high)
        known = slots >= 0
        known[known] = (self.low[slots[known]] == low[known]) & (self.high[slots[known]] == high[known])
        return np.where(known, slots, -1)
