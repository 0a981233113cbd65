"""Set similarity join within one tile or between two, using dual-tree traversal of signature trees. Runs on executors.

Each leaf is one set, stored as a bitmap of its tokens. An internal node holds the bitwise OR of its children's
bitmaps and their min and max set sizes, which give an upper bound on the overlap between any sets under two nodes.
Node pairs are pruned if that bound is too low or if all their sets are already connected. A cluster of
near-duplicates therefore costs about one comparison per set.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tabsync.llm.arrays import RaggedArray, bit_masks

FAN_OUT = 4
_BITS_PER_TOKEN = 16
_PAIRS_PER_STEP = 1024
_BITMAP_WORDS_PER_STEP = 2**20


class _TreeLevel(NamedTuple):
    """One tree level. ``hidden`` is the maximum number of tokens that any one set loses to bit collisions."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray

    def take(self, nodes: np.ndarray) -> _TreeLevel:
        return _TreeLevel(*(field[nodes] for field in self))

    def parents(self) -> _TreeLevel:
        group_starts = np.arange(0, len(self.bitmaps), FAN_OUT)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum)
        return _TreeLevel(
            *(
                reducer.reduceat(field, group_starts)
                for reducer, field in zip(reducers, self, strict=True)
            )
        )


class _SignatureTree:
    """A tree over the leaves indexed by ``members``, in that order. Level 0 holds the leaves; the last is the root."""

    def __init__(self, leaves: _TreeLevel, members: np.ndarray, height: int) -> None:
        self.members = members
        self.levels = [leaves.take(members)]
        for _ in range(height):
            self.levels.append(self.levels[-1].parents())

    def sole_labels(self, labels: np.ndarray, level: int) -> np.ndarray:
        """Return, for each node at ``level``, the label shared by all its sets, or -1 if their labels differ."""
        node_starts = np.arange(0, len(self.members), FAN_OUT**level)
        member_labels = labels[self.members]
        min_labels = np.minimum.reduceat(member_labels, node_starts)
        return np.where(
            min_labels == np.maximum.reduceat(member_labels, node_starts),
            min_labels,
            -1,
        )


def find_similarity_edges(
    sets: RaggedArray,
    labels: np.ndarray,
    is_left: np.ndarray,
    is_right: np.ndarray,
    percent: int,
    every_link: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield similar (left, right) set pairs with their Jaccard similarity. Sets must be sorted and non-empty.

    Sets with equal ``labels`` are treated as already connected. Unless ``every_link`` is set, only edges that
    merge two connected components are yielded.
    """
    if not (is_left.any() and is_right.any()):
        return
    labels = np.unique(labels, return_inverse=True)[1]
    leaves = _build_leaves(sets)
    rows = list(sets.rows())
    height = 0
    while FAN_OUT**height < len(rows):
        height += 1
    # Similar sets usually share their minimum hash, so sorting by it groups them under the same nodes.
    order = np.lexsort((sets.lengths, sets.values[sets.offsets[:-1]]))
    left = _SignatureTree(leaves, order[is_left[order]], height)
    right = (
        left
        if np.array_equal(is_left, is_right)
        else _SignatureTree(leaves, order[is_right[order]], height)
    )
    chunk_size = max(
        1, min(_PAIRS_PER_STEP, _BITMAP_WORDS_PER_STEP // leaves.bitmaps.shape[1])
    )

    stack = [(height, np.zeros((2, 1), np.int64))]
    while stack:
        level, pairs = stack.pop()
        left_label = left.sole_labels(labels, level)[pairs[0]]
        right_label = right.sole_labels(labels, level)[pairs[1]]
        pairs = pairs[:, (left_label < 0) | (left_label != right_label)]
        pairs = pairs[
            :,
            _may_meet_threshold(
                left.levels[level].take(pairs[0]),
                right.levels[level].take(pairs[1]),
                percent,
            ),
        ]
        if level:
            children = _expand_child_pairs(pairs, left, right, level - 1)
            stack.extend(
                (level - 1, children[:, start : start + chunk_size])
                for start in range(0, children.shape[1], chunk_size)
            )
            continue
        for left_idx, right_idx in zip(
            left.members[pairs[0]].tolist(),
            right.members[pairs[1]].tolist(),
            strict=True,
        ):
            if labels[left_idx] != labels[right_idx] and (
                jaccard := _jaccard_if_similar(rows[left_idx], rows[right_idx], percent)
            ):
                if not every_link:
                    labels[labels == labels[right_idx]] = labels[left_idx]
                yield left_idx, right_idx, jaccard


def _build_leaves(sets: RaggedArray) -> _TreeLevel:
    """Build the leaf bitmaps. Only tokens in multiple sets get a bit; bits collide if there are too many tokens."""
    _, token_indices, token_counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    n_words = 1 + min(is_shared.sum(), _BITS_PER_TOKEN * sets.lengths.max()) // 64
    set_indices = sets.owners()[is_shared[token_indices]]
    bits = np.cumsum(is_shared)[token_indices[is_shared[token_indices]]] % (
        64 * n_words
    )
    bitmaps = np.zeros((len(sets.lengths), n_words), np.uint64)
    np.bitwise_or.at(
        bitmaps.reshape(-1), set_indices * n_words + (bits >> 6), bit_masks(bits)
    )
    collisions = np.bincount(set_indices, minlength=len(bitmaps)) - np.bitwise_count(
        bitmaps
    ).sum(axis=1, dtype=np.int64)
    return _TreeLevel(bitmaps, sets.lengths, sets.lengths, collisions)


def _may_meet_threshold(
    left: _TreeLevel, right: _TreeLevel, percent: int
) -> np.ndarray:
    common_bits = np.bitwise_count(left.bitmaps & right.bitmaps).sum(
        axis=1, dtype=np.int64
    )
    max_overlap = np.minimum(
        common_bits + np.minimum(left.hidden, right.hidden),
        np.minimum(left.largest, right.largest),
    )
    min_union = np.maximum(
        left.smallest + right.smallest - max_overlap,
        np.maximum(left.smallest, right.smallest),
    )
    return 100 * max_overlap >= percent * min_union


def _expand_child_pairs(
    pairs: np.ndarray, left: _SignatureTree, right: _SignatureTree, level: int
) -> np.ndarray:
    child_offsets = np.indices((FAN_OUT, FAN_OUT)).reshape(2, 1, -1)
    children = (FAN_OUT * pairs[:, :, None] + child_offsets).reshape(2, -1)
    in_bounds = (children[0] < len(left.levels[level].bitmaps)) & (
        children[1] < len(right.levels[level].bitmaps)
    )
    return children[
        :, in_bounds & (children[0] <= children[1]) if left is right else in_bounds
    ]


def _jaccard_if_similar(
    left: np.ndarray, right: np.ndarray, percent: int
) -> float | None:
    overlap = len(np.intersect1d(left, right, assume_unique=True))
    union = len(left) + len(right) - overlap
    return overlap / union if 100 * overlap >= percent * union else None
