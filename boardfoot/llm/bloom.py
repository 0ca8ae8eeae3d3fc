"""A log-frequency Bloom filter (Talbot and Osborne, 2007) that stores approximate counts in a few bits per key.

Each count is quantised to a level on a logarithmic scale, and the events (key, 1) to (key, level) are inserted. A
lookup probes successive levels until one is absent. Levels are never underestimated, and each additional level of
overestimation is about 50 times less likely than the previous one.

The upper 32 bits of a key select its shard, and the lower 32 bits are its fingerprint within that shard, so only
fingerprints need to be shuffled. In a shard of a million keys, fingerprint collisions are about 80 times rarer than
false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np

from boardfoot.llm.arrays import bounds_from_sizes, splitmix64

BITS_PER_EVENT = 10
FINGERPRINT = np.uint32

# Bits set per event. They all fall in one 64-bit word, so a probe costs a single memory access.
_NUM_HASHES = 5
_MAX_LEVEL = 63


def quantise(counts: np.ndarray) -> np.ndarray:
    """Map counts to log-scale levels: 0 -> 0, 1 -> 1, 2-3 -> 2, 4-7 -> 3, and so on."""
    return np.frexp(counts)[1]


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Estimate the count for each level as the geometric mean of its lower and upper bounds."""
    lower_bounds = 2.0 ** (np.arange(_MAX_LEVEL + 1) - 1)
    return np.sqrt(lower_bounds * (2 * lower_bounds - 1))[levels]


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each key. Keys are range-partitioned, so sorted keys are already grouped by shard."""
    return (((keys >> np.uint64(32)) * np.uint64(num_shards)) >> np.uint64(32)).astype(
        np.int64
    )


def build_shard(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a bit array from distinct keys (or fingerprints) and counts, sized for a constant false positive rate."""
    levels = quantise(counts)
    words = np.zeros(int(levels.sum()) * BITS_PER_EVENT // 64 + 1, np.uint64)
    for level in count(1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        if not len(keys):
            return words.tobytes()
        np.bitwise_or.at(words, *_compute_bit_masks(keys, level, np.uint64(len(words))))


class CountFilter:
    """A log-frequency Bloom filter backed by one buffer of concatenated shards, with shard sizes given in bytes."""

    def __init__(self, bits: bytes | bytearray, shard_sizes: Sequence[int]) -> None:
        self._bits = bits
        self._words = np.array(shard_sizes, np.uint64) // np.uint64(8)
        self._starts = bounds_from_sizes(self._words)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Look up the quantised count of each key. A single-shard filter also accepts fingerprints."""
        words = np.frombuffer(self._bits, np.uint64)
        shard_ids = assign_shards(keys, len(self._words))
        levels = np.zeros(len(keys), np.uint8)
        pending = np.arange(len(keys))
        for level in range(1, _MAX_LEVEL + 1):
            word_indices, masks = _compute_bit_masks(
                keys[pending], level, self._words[shard_ids[pending]]
            )
            pending = pending[
                words[self._starts[shard_ids[pending]] + word_indices] & masks == masks
            ]
            if not len(pending):
                break
            levels[pending] = level
        return levels


def _compute_bit_masks(
    keys: np.ndarray, level: int, num_words: np.ndarray | np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64(keys.astype(FINGERPRINT) | np.uint64(level << 32))
    masks = np.zeros(len(keys), np.uint64)
    for hash_index in range(_NUM_HASHES):
        masks |= np.uint64(1) << ((hashes >> np.uint64(6 * hash_index)) & np.uint64(63))
    return (((hashes >> np.uint64(32)) * num_words) >> np.uint64(32)).astype(
        np.int64
    ), masks
