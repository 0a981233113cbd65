"""Word shingle sets and pigeonhole blocking keys for the similarity join. Runs on executors.

Two sets that meet a Jaccard threshold differ in at most d shingles, where d depends on the smaller set's size. If
the shingle hash range is split into more than d parts, the sets are identical in at least one of any d + 1 parts
(Arasu, Ganti and Kaushik, 2006). A hash of a part's contents is therefore a blocking key that similar sets share
and other sets almost never do. Keys are only comparable between sets that are split the same way, so the number of
parts is fixed per size band, and a set near the bottom of its band also gets keys for the band below.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabsync.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    tokenize_whitespace,
)

_ROLLING_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BAND_RATIO = 1.4
# Extra parts beyond the required d + 1 let a set drop its most frequent keys, which come from boilerplate.
_SPARE_FRACTION = 0.15
_SPARE_PARTS = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are similar if ``100 * intersection >= percent * union`` for their sets of ``words``-word shingles."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the percentage must be from 1 to 100"
            )

    def most_differences(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between similar sets when the smaller has ``size`` shingles."""
        return size * (100 - self.percent) // self.percent


def compute_shingle_sets(texts: pa.Array, words_per_shingle: int) -> RaggedArray:
    """Return the distinct 64-bit shingle hashes of each text, in ascending order.

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text with at least one word but fewer than
    ``words_per_shingle`` produces a single shingle.
    """
    vocabulary, words = tokenize_whitespace(pc.ascii_lower(texts))
    vocabulary_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
        np.uint64,
        len(vocabulary_bytes),
    )

    padding = words_per_shingle - 1
    padded_offsets = words.offsets + padding * np.arange(len(words.offsets))
    padded_hashes = np.zeros(padded_offsets[-1] + padding, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], words.lengths)] = word_hashes[
        words.values
    ]
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(words_per_shingle):
        rolling_hashes *= _ROLLING_HASH_MULTIPLIER
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]

    shingle_counts = np.maximum(words.lengths - padding, words.lengths > 0)
    shingles = RaggedArray(
        mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]),
        lengths_to_offsets(shingle_counts),
    )
    for row in shingles.rows():
        row.sort()
    is_first_occurrence = np.ones(len(shingles.values), bool)
    is_first_occurrence[1:] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets[:-1][shingle_counts > 0]] = True
    return shingles.where(is_first_occurrence)


def compute_blocking_keys(
    shingle_sets: RaggedArray, similarity: SimilarityConfig, use_lower_band: bool
) -> tuple[RaggedArray, np.ndarray]:
    """Return each set's blocking keys for its own size band or the one below, and how many it can safely drop.

    Empty parts are not selective, so they only produce keys when there are too few non-empty parts.
    """
    upper_bounds = _band_upper_bounds(similarity.percent)
    band = np.searchsorted(upper_bounds, shingle_sets.lengths) - use_lower_band
    upper_bound = upper_bounds[band]
    is_eligible = (
        (shingle_sets.lengths > 0)
        & (band >= 0)
        & (100 * upper_bound >= similarity.percent * shingle_sets.lengths)
    )
    num_required = (
        similarity.most_differences(np.minimum(shingle_sets.lengths, upper_bound)) + 1
    ) * is_eligible
    num_parts = (
        (similarity.most_differences(upper_bound) * (1 + _SPARE_FRACTION)).astype(
            np.int64
        )
        + 1
        + _SPARE_PARTS
    ) * is_eligible

    eligible_indices = np.flatnonzero(is_eligible)
    eligible_sets = shingle_sets.take(eligible_indices)
    part_offsets = lengths_to_offsets(num_parts)
    high_bits = (eligible_sets.values >> np.uint64(33)).astype(np.int64)
    part_indices = (
        high_bits * np.repeat(num_parts[eligible_indices], eligible_sets.lengths) >> 31
    )
    part_indices += np.repeat(part_offsets[eligible_indices], eligible_sets.lengths)
    part_hashes = mix64(concat_ranges(band << 40, num_parts).astype(np.uint64))
    np.add.at(part_hashes, part_indices, eligible_sets.values)

    is_empty = np.bincount(part_indices, minlength=len(part_hashes)) == 0
    empty_prefix_sum = lengths_to_offsets(is_empty)
    num_missing = num_required - num_parts + np.diff(empty_prefix_sum[part_offsets])
    is_fallback = empty_prefix_sum[:-1] < np.repeat(
        empty_prefix_sum[part_offsets[:-1]] + num_missing, num_parts
    )
    keys = RaggedArray(part_hashes, part_offsets).where(~is_empty | is_fallback)
    return keys, keys.lengths - num_required


def _band_upper_bounds(percent: int) -> np.ndarray:
    """Return the maximum set size of each band. Bands are wide enough that similar sets are at most one band apart."""
    upper_bounds = [1]
    while upper_bounds[-1] < 2**31:
        upper_bounds.append(
            max(
                math.ceil(upper_bounds[-1] * _BAND_RATIO),
                -(-upper_bounds[-1] * 100 // percent),
            )
        )
    return np.array(upper_bounds)
