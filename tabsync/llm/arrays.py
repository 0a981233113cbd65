"""Vectorised helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TEXT_BYTES_PER_SLICE = 2 * 1024**2


class RaggedArray(NamedTuple):
    """Rows of different lengths in one array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def rows(self) -> Iterator[np.ndarray]:
        """A view of each row."""
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def take(self, rows: np.ndarray) -> RaggedArray:
        """The given rows, in the given order."""
        starts = self.offsets[rows]
        lengths = self.offsets[rows + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, wanted: np.ndarray) -> RaggedArray:
        """The same rows with only the ``wanted`` values."""
        return RaggedArray(
            self.values[wanted], lengths_to_offsets(wanted)[self.offsets]
        )

    def to_binary(self) -> pa.Array:
        """The bytes of each row."""
        ends = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(ends),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, buffers).cast(
            pa.binary()
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Zero, followed by the running total of ``lengths``."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` for each start and length, one range after another."""
    offsets = lengths_to_offsets(lengths)
    numbers = np.repeat(starts - offsets[:-1], lengths)
    numbers += np.arange(offsets[-1])
    return numbers


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def bit_masks(positions: np.ndarray) -> np.ndarray:
    """The bit of each position within its 64-bit word, which is word ``position >> 6`` of a bit array."""
    return np.uint64(1) << (positions & 63).astype(np.uint64)


def bits_are_set(words: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Whether each of the ``positions`` is set in a bit array."""
    return words[positions >> 6] & bit_masks(positions) != 0


def iter_text_slices(
    texts: pa.Array, size: int = TEXT_BYTES_PER_SLICE
) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes, which bound a task's memory whatever a batch holds."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    # With an allocator of its own, Arrow would keep the most that it ever needed on top of what NumPy keeps.
    pa.set_memory_pool(pa.system_memory_pool())
    for start, stop in pairwise([0, *cuts.tolist(), len(texts)] if len(texts) else []):
        yield slice(start, stop)
    pa.system_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = TEXT_BYTES_PER_SLICE
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` has about ``size`` bytes at most."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], size)
    )


def tokenize_whitespace(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split at ASCII white space. Returns the different words, and each text as positions among them.

    Costly work on a word is then done once for a whole batch.
    """
    pieces = pc.ascii_split_whitespace(texts)
    coded = pieces.flatten().dictionary_encode()
    codes = RaggedArray(
        coded.indices.to_numpy(), lengths_to_offsets(pieces.value_lengths().to_numpy())
    )
    is_word = pc.binary_length(coded.dictionary).to_numpy() > 0
    return coded.dictionary, (
        codes if is_word.all() else codes.where(is_word[codes.values])
    )
