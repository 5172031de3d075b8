"""A minimal perfect hash over 64-bit keys, built and looked up with numpy.

Each level has a bit array.  Keys that meet no other at their place of a level
set its bit; the rest go on to the next level (Limasset et al., "Fast and
scalable minimal perfect hashing for massive key sets", 2017).  A key's number
is the count of set bits before its own, so the n keys get the numbers 0 to n-1.
Keys are known by about three bits each and not stored: a key that was not built
in gets no number or any, and callers tell it apart by a fingerprint.
"""

from __future__ import annotations

import numpy as np

MULTIPLIERS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where the keys stand in a level of ``size`` bits."""
    mixed = (keys ^ np.uint64(level * 0x632BE59BD9B4E019 & (2 ** 64 - 1))) * np.uint64(MULTIPLIERS[0])
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(MULTIPLIERS[1])
    mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Numbers for a set of distinct keys; ``words`` holds all levels' bits."""

    def __init__(self, sizes: np.ndarray, words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.int64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build from distinct unsigned 64-bit keys."""
        sizes, levels = [], []
        while len(keys):
            size = -(-len(keys) // 64) * 64
            place = _places(keys, len(sizes), size)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[place]]
        return cls(np.array(sizes, np.int64), np.concatenate([np.zeros(0, np.uint64), *levels]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for some keys that were not built in."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (size, start) in enumerate(zip(self.sizes.tolist(), self.starts.tolist())):
            at = _places(keys[left], level, size) + start
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            lower = word[here] & ((np.uint64(1) << bit[here]) - np.uint64(1))
            found[left[here]] = self.before[at[here] >> 6] + np.bitwise_count(lower)
            left = left[~here]
        return found
