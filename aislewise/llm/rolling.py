"""Polynomial hashes of any part of a sequence, from running sums."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15


class Rolling:
    """Hashes parts of sequences of bytes or code points, with sums modulo 2^64."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self.powers):
            size = max(n, 2 * len(self.powers), 1 << 16)
            steps = np.ones((2, size), np.uint64)
            steps[0, 1:], steps[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
            self.powers, self.inverses = np.multiply.accumulate(steps, axis=1)

    def sums(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * self.powers[:len(data)], out=total[1:])
        return total

    def between(self, sums: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Hashes of the parts from ``starts`` to ``ends``."""
        value = (sums[ends] - sums[starts]) * self.inverses[starts]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ value >> np.uint64(29)
