"""A minimal perfect hash function implemented as a cascade of bit arrays (Limasset et al., 2017).

Keys are hashed into a bit array with two bits per key. A key with no collision sets its bit, and colliding keys are
rehashed into a smaller array at the next level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from newsloom.llm.batches import offsets_from_lengths
from newsloom.llm.hashing import mix

_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """Bit arrays packed into 64-bit ``words``, with each level's word offset and the set-bit count before each word."""

    words: np.ndarray
    level_starts: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build a hash function that maps the n distinct 64-bit ``keys`` to unique slots from 0 to n - 1."""
        keys, levels = np.unique(keys), []
        while len(keys):
            n_bits = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _positions(keys, len(levels), n_bits)
            has_single_key = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view("<u8"))
            keys = keys[~has_single_key[positions]]
        words = np.concatenate([np.empty(0, "<u8"), *levels])
        return cls(
            words,
            offsets_from_lengths([len(level) for level in levels]),
            offsets_from_lengths(np.bitwise_count(words)),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot, in 1.6 probes on average. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, n_words in enumerate(np.diff(self.level_starts).tolist()):
            positions = _positions(keys[pending], level, 64 * n_words)
            word_indices = self.level_starts[level] + positions // 64
            bit_masks = 1 << (positions % 64).astype(np.uint64)
            words = self.words[word_indices]
            found = words & bit_masks != 0
            slots[pending[found]] = (
                self.ranks[word_indices] + np.bitwise_count(words & (bit_masks - 1))
            )[found]
            pending = pending[~found]
        return slots


def _positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return (mix(keys, level) % n_bits).astype(np.intp)
