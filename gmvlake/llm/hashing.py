"""64-bit hashing of numpy arrays."""

from __future__ import annotations

import numpy as np


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values (multiply and xor-shift steps)."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def random_words(seed: int, n: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 2**64, n, dtype=np.uint64)


class RollingHash:
    """Hashes of many slices of one sequence by prefix sums.

    A slice's hash is the sum of its values times rising powers of an odd
    base, modulo 2**64; dividing by the power at its start makes it independent
    of where the slice stands.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            def series(base: int) -> np.ndarray:
                out = np.full(n, base % 2**64, np.uint64)
                out[0] = 1
                return np.multiply.accumulate(out)
            self.powers, self.inverses = series(self.BASE), series(pow(self.BASE, -1, 2**64))

    def slices(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of ``values[start:end]`` for each pair of bounds."""
        n = len(values)
        self._grow(n + 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self.powers[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values of an integer array, sorted."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
