"""Minimal perfect hashing of 64-bit keys: n keys map to the slots 0 to n - 1, one each."""

from __future__ import annotations

import numpy as np

from peopleledger.llm.shingles import mix

_SPARSE = 2  # bits per key left at each level


class PerfectHash:
    """Levels of bits: a key's slot is the rank of the bit it alone set.

    Keys that share a bit move on to the next level. A lookup tests one bit per
    level, two levels on average, whatever the number of keys. A key outside
    the set gets -1 or any slot, so callers compare a stored fingerprint.
    """

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words  # 64-bit words per level, and the words of all levels
        self._first = np.cumsum(sizes) - sizes
        counts = np.bitwise_count(words).astype(np.int64)
        self._before = np.cumsum(counts) - counts

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Index distinct keys."""
        left, levels = keys.astype(np.uint64), []
        while len(left):
            size = max(1, -(-_SPARSE * len(left) // 64))
            bit = cls._bit(left, len(levels), size)
            alone = np.bincount(bit, minlength=size * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[bit]]
        return cls(np.array([len(x) for x in levels], np.int64), np.concatenate(levels) if levels else np.zeros(0, "<u8"))

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size * 64)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1."""
        keys = keys.astype(np.uint64)
        found, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, first) in enumerate(zip(self.sizes.tolist(), self._first.tolist())):
            if not len(left):
                break
            bit = self._bit(keys[left], level, size)
            word, at = first + bit // 64, (bit % 64).astype(np.uint64)
            bits = self.words[word]
            hit = (bits >> at) & np.uint64(1) == 1
            below = np.bitwise_count(bits & ((np.uint64(1) << at) - np.uint64(1))).astype(np.int64)
            found[left[hit]] = (self._before[word] + below)[hit]
            left = left[~hit]
        return found
