"""A blocked Bloom filter: built by Spark in segments, tested in tasks with numpy.

A key is a well-mixed 64-bit hash.  It picks one block of eight 64-bit words
and one bit in each word, so a test touches one cache line.  The filter's size
is bounded; beyond it, more keys pass by mistake but none is missed, so callers
follow it with an exact check.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANES = 8
BITS_PER_KEY = 16
SEGMENT = 1 << 14            # blocks built by one task: 1 MB


class BloomFilter:
    def __init__(self, words: np.ndarray):
        self.words = words

    def __contains__(self, key: int) -> bool:
        return bool(self.test(np.array([key], np.uint64))[0])

    def false_rate(self) -> float:
        """The share of keys not in the filter that pass all the same."""
        return float((np.bitwise_count(self.words).mean(0) / 64).prod())

    def test(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the filter; always true for those that are."""
        block, bits = _place(keys, len(self.words))
        return ((self.words[block] >> bits) & np.uint64(1)).all(axis=1)


def _place(keys: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    keys = keys.astype(np.uint64, copy=False)
    mixed = keys * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    bits = (mixed[:, None] >> (np.arange(LANES, dtype=np.uint64) * np.uint64(6))) & np.uint64(63)
    return ((keys >> np.uint64(8)) % np.uint64(blocks)).astype(np.int64), bits


def build_bloom(keys: DataFrame, column: str, n_keys: int, max_bytes: int = 64 << 20) -> BloomFilter:
    """A filter of the distinct 64-bit hashes in ``column``, at most ``max_bytes`` large."""
    blocks = int(np.clip(n_keys * BITS_PER_KEY // (64 * LANES) + 1, 1, max_bytes // (8 * LANES)))
    block = F.shiftrightunsigned(column, 8) % blocks

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        segment = int(part["segment"].iloc[0])
        own, bits = _place(part["key"].to_numpy(np.int64).view(np.uint64), blocks)
        words = np.zeros((min(SEGMENT, blocks - segment * SEGMENT), LANES), np.uint64)
        lane = np.broadcast_to(np.arange(LANES), bits.shape)
        np.bitwise_or.at(words, (own[:, None] - segment * SEGMENT, lane), np.uint64(1) << bits)
        return pd.DataFrame({"segment": [segment], "words": [words.tobytes()]})

    words = np.zeros((blocks, LANES), np.uint64)
    for row in (keys.select(F.col(column).alias("key"), F.floor(block / SEGMENT).alias("segment"))
                .groupBy("segment").applyInPandas(fill, "segment long, words binary").collect()):
        part = np.frombuffer(row.words, np.uint64).reshape(-1, LANES)
        words[row.segment * SEGMENT:row.segment * SEGMENT + len(part)] = part
    return BloomFilter(words)
