"""Position-independent 64-bit fingerprints of every substring of a byte buffer, with numpy.

A buffer's prefix sums of ``value(byte) * BASE**position`` (modulo 2**64) give the fingerprint of
any substring in constant time, so words, shingles and fixed windows of long texts are
fingerprinted without copying them. Byte values and the base are fixed random numbers: equal
bytes have equal fingerprints in every task of every run.
"""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C17)  # odd, so that it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 64, 256, dtype=np.uint64)

SPACE = np.zeros(256, bool)  # the white space that separates words
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)  # A-Z to a-z
LOWER[65:91] += 32


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Fingerprints:
    """Fingerprints of the substrings of one buffer."""

    _up = _down = np.zeros(0, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(Fingerprints._up) < n:  # powers are shared by all buffers of the process
            Fingerprints._up, Fingerprints._down = _powers(BASE, n), _powers(_INVERSE, n)
        self._sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._up[: n - 1], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One 64-bit value per substring ``[start, end)``."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


def words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of bytes that aren't white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
