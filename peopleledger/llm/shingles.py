"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)  # masks for the first n of 8 bytes


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _SPREAD
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word (runs without ASCII white space, A-Z lower-cased), and the words of each text."""
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = ~space[begins]
    starts = np.flatnonzero(first)
    last = ~space
    last[:-1] &= space[1:]
    last[begins[begins > 0] - 1] = ~space[begins[begins > 0] - 1]
    left = np.flatnonzero(last) + 1 - starts
    counts = np.diff(np.searchsorted(starts, offsets))
    padded = np.concatenate((_LOWER[data], np.zeros(8, np.uint8)))
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each position on
    hashes = left.astype(np.uint64) * _MIX
    live, at = np.arange(len(starts)), starts
    while len(live):
        part = eights[at] & _KEEP[np.minimum(left, 8)]
        hashes[live] = mix((hashes[live] ^ part) * _MIX)
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return hashes, counts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words has its whole sequence as one shingle."""
    words, counts = word_hashes(data, offsets)
    ends = np.cumsum(counts)
    rolled = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        rolled = mix((rolled ^ words[k : k + len(rolled)]) * _MIX)
    sets = []
    for end, n in zip(ends.tolist(), counts.tolist()):
        if n >= size:
            sets.append(np.unique(rolled[end - n : end - size + 1]))
        elif n:
            short = np.full(1, n, np.uint64)
            for word in words[end - n : end]:
                short = mix((short ^ word) * _MIX)
            sets.append(short)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
