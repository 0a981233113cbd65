"""A minimal perfect hash function over 32-byte digests, using about three bits per key (Limasset et al., 2017)."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tabsync.llm.arrays import bit_masks, bits_are_set, mix64, lengths_to_offsets

_BITS_PER_KEY_AND_LEVEL = 2


class PerfectHash(NamedTuple):
    """Maps the n keys it was built from to slots 0 to n - 1. Keys are rows of four unsigned 64-bit words.

    Each level is a bit array with its own hash function. A key with no collision sets its bit, and colliding keys
    move on to the next level. A key's slot is the rank of its bit, i.e. the number of set bits before it.
    """

    level_words: list[int]
    bits: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash function for ``keys``, which must be distinct."""
        levels = []
        while len(keys):
            num_words = math.ceil(_BITS_PER_KEY_AND_LEVEL * len(keys) / 64)
            positions = _bit_positions(keys, len(levels), num_words)
            is_unique = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        return cls(
            [len(level) for level in levels],
            np.concatenate([np.empty(0, "<u8"), *levels]),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        word_ranks = lengths_to_offsets(np.bitwise_count(self.bits))
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        bit_offset = 0
        for level, num_words in enumerate(self.level_words):
            positions = bit_offset + _bit_positions(keys[pending], level, num_words)
            found = bits_are_set(self.bits, positions)
            word_indices = positions[found] >> 6
            lower_bits_mask = bit_masks(positions[found]) - np.uint64(1)
            slots[pending[found]] = word_ranks[word_indices] + np.bitwise_count(
                self.bits[word_indices] & lower_bits_mask
            )
            pending = pending[~found]
            bit_offset = bit_offset + 64 * num_words
        return slots


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    hashes = np.full(len(keys), level + 1, np.uint64)
    for word in keys.T:
        hashes = mix64(hashes) ^ word
    return (mix64(hashes) % np.uint64(64 * num_words)).astype(np.int64)
