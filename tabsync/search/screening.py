"""Prune distant items using a low-dimensional projection before comparing full vectors.

Projecting two vectors onto orthonormal components never increases their distance, so the projected distance is a
lower bound: an item outside a query's search radius after projection is also outside it in the original space. The
choice of components affects only the pruning rate, which is high if they explain most of the variance and low if not.
"""

from __future__ import annotations

import math

import numpy as np

from tabsync.search.matrices import squared_norms

_DIMS_PER_COMPONENT = 8
_SAMPLES_PER_COMPONENT = 4
# Below this explained variance ratio, the distance lost in projection outweighs the gap between near and far items.
_MIN_EXPLAINED_VARIANCE = 0.8


class ProjectionFilter:
    """A prefilter over a block of ``items`` projected onto the orthonormal columns of ``components``.

    All squared norms must be well within the float32 range.
    """

    def __init__(self, items: np.ndarray, components: np.ndarray) -> None:
        self._directions = components
        projected = items @ components
        self._items = _augment_matrix(
            -2 * projected, squared_norms(projected), np.ones(len(items))
        )

    @classmethod
    def fit(cls, items: np.ndarray) -> ProjectionFilter | None:
        """Fit a filter on the principal components of ``items``, or return None if they explain too little variance."""
        components = _fit_principal_components(items)
        return None if components is None else cls(items, components)

    def distances(self, queries: np.ndarray) -> np.ndarray:
        """Return the squared distances between projected ``queries`` (rows) and projected items (columns)."""
        projected = queries @ self._directions
        return (
            _augment_matrix(projected, np.ones(len(queries)), squared_norms(projected))
            @ self._items.T
        )

    def limits(self, query_sq_norms: np.ndarray, sq_radii: np.ndarray) -> np.ndarray:
        """Return, per query, an upper bound on :meth:`distances` for any item within its squared search radius.

        The margin is twice the worst-case rounding error over all coordinates, so it also covers the final product.
        """
        width, num_components = self._directions.shape
        error = (
            4
            * math.sqrt(num_components)
            * (width + 2)
            * float(np.finfo(np.float32).eps)
            * (query_sq_norms + sq_radii)
        )
        return np.minimum(sq_radii + error, np.finfo(np.float32).max).astype(
            np.float32
        )[:, None]


def _fit_principal_components(vectors: np.ndarray) -> np.ndarray | None:
    """Fit orthonormal columns on a sample of ``vectors``; return None if they explain too little held-out variance."""
    if not (num_components := vectors.shape[1] // _DIMS_PER_COMPONENT):
        return None
    step = max(len(vectors) // (_SAMPLES_PER_COMPONENT * num_components), 2)
    mean = vectors[::step].mean(axis=0, dtype=np.float64)
    samples = vectors[::step] - mean
    held_out = vectors[1 :: step * _SAMPLES_PER_COMPONENT] - mean
    # One step of subspace iteration, initialized from a subset of the samples, approximates the principal components.
    initial_basis = samples[::_SAMPLES_PER_COMPONENT][:num_components]
    components = np.linalg.qr(samples.T @ (samples @ initial_basis.T)).Q
    explained_variance = squared_norms(held_out @ components).sum()
    total_variance = squared_norms(held_out).sum()
    return (
        components.astype(np.float32)
        if explained_variance > _MIN_EXPLAINED_VARIANCE * total_variance
        else None
    )


def _augment_matrix(matrix: np.ndarray, *columns: np.ndarray) -> np.ndarray:
    """Append ``columns`` to ``matrix`` so that a single matrix product also adds the squared norms of both sides."""
    return np.hstack([matrix, np.column_stack(columns)], dtype=np.float32)
