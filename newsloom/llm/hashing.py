"""Vectorized 64-bit hashing of values and sequence spans."""

from __future__ import annotations

import numpy as np

# 2**64 divided by the golden ratio, and the multipliers of the SplitMix64 finalizer.
GOLDEN = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Map integers to unsigned 64-bit hashes using the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64((seed + 1) * GOLDEN % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> 31
    return hashes


class SpanHashes:
    """Position-independent polynomial rolling hashes, computed in constant time for any span of a sequence.

    Only the high bits are well mixed.
    """

    def __init__(self, values: np.ndarray):
        powers = np.full(len(values) + 1, GOLDEN, np.uint64)
        np.cumprod(powers, out=powers)
        self._sums = np.zeros(len(powers), np.uint64)
        np.multiply(powers[:-1], values, out=self._sums[1:])
        np.cumsum(self._sums, out=self._sums)
        self._falling = powers[::-1]
        self._scale = np.uint64(pow(GOLDEN, -len(powers), 2**64))

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        """Return the hashes of the spans from ``starts`` (inclusive) to ``ends`` (exclusive)."""
        return (
            (self._sums[ends] - self._sums[starts])
            * self._falling[starts]
            * self._scale
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` values, indexed by start position."""
        return self.of(slice(None, -width), slice(width, None))
