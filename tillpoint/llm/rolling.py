"""Hashes of any stretch of a text in constant time, for whole arrays of stretches at once."""

from __future__ import annotations

import numpy as np

BYTE_CODES = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64)
STEP = 0x9E3779B97F4A7C15
UNSTEP = pow(STEP, -1, 2**64)


class _Powers:
    """Powers of the hash's base and of its inverse, as many as the longest text so far needs."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            up, down = np.full(2 * size, STEP, dtype=np.uint64), np.full(2 * size, UNSTEP, dtype=np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        return self.up, self.down


_powers = _Powers()


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class RollingHash:
    """Sums over a text from which the 64-bit hash of any stretch follows."""

    def __init__(self, text: np.ndarray) -> None:
        up, self.down = _powers.get(len(text) + 1)
        self.sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[text] * up[: len(text)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])
