"""Top-k search within a single tile: one block of queries against one block of items.

Distances are estimated with a matrix product, which is fast but loses precision to cancellation. The product is
therefore only used to select candidate pairs within its error bound, and distances whose sixth decimal is uncertain
are recomputed directly. Single precision is tried first; queries left with too many candidates are retried in double
precision. For sparse queries, such as word counts, only the non-zero values are multiplied.

Large tiles first go through a :class:`ProjectionFilter`. Queries left with few candidates skip the full product.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabsync.search.matrices import squared_norms, extract_valid_vectors
from tabsync.search.screening import ProjectionFilter

# Distances are ranked and reported to six decimals, so that ties do not depend on summation order.
_ROUNDING_SCALE = 1e6
# When distances tie, every score becomes a candidate pair, which takes about 100 bytes.
_SCORE_BATCH_SIZE = 2**18
_QUERIES_AT_ONCE, _ITEMS_AT_ONCE = 512, 512
# Matrix multiplication is more efficient on larger query batches than candidate selection uses.
_SHORTLISTS_PER_PRODUCT = 4
_PAIR_BATCH_SIZE = 128
# Approximate cost of computing one distance directly, relative to one pair in a matrix product.
_DIRECT_COST = 64
# Approximate cost per query value of the sparse product, relative to the dense product.
_SPARSE_COST = 24
_SINGLE_PRECISION_LIMIT = 1e30
# With fewer queries or items than this, fitting the prefilter costs about as much as it can save.
_MIN_PREFILTER_ROWS = 1_024


class _TileVectors(NamedTuple):
    """Vectors, squared norms (``lengths``) and family codes for a tile's queries or items, one row each."""

    vectors: np.ndarray
    lengths: np.ndarray
    families: np.ndarray

    def take(self, rows: np.ndarray) -> _TileVectors:
        return _TileVectors(*(values[rows] for values in self))


def search_tile(queries: pa.Table, items: pa.Table, k: int, width: int) -> pa.Table:
    """Return ``query_id``, ``item_id`` and ``distance`` for each query's top ``k`` items, breaking ties by lowest id.

    If the queries have a ``bound`` column, items beyond that distance may be omitted.
    """
    queries, query_vectors = extract_valid_vectors(queries, width)
    items, item_vectors = extract_valid_vectors(items, width)
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(items):
        id_ranks = np.argsort(
            pc.sort_indices(items, [("item_id", "ascending")]).to_numpy()
        )
        query_families, item_families = encode_families(
            queries["family"], items["family"]
        )
        query_side = _TileVectors(
            query_vectors, squared_norms(query_vectors), query_families
        )
        item_side = _TileVectors(
            item_vectors, squared_norms(item_vectors), item_families
        )
        bounds = (
            queries["bound"].to_numpy()
            if "bound" in queries.column_names
            else np.full(len(queries), np.inf)
        )
        results += _top_k_pairs_deduplicated(query_side, bounds, item_side, id_ranks, k)
    rows, columns, distances = map(np.concatenate, zip(*results, strict=True))
    ids = {
        "query_id": queries["query_id"].take(rows),
        "item_id": items["item_id"].take(columns),
    }
    return pa.table({**ids, "distance": distances})


def encode_families(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode families as integers that match across the two sides only for the same non-null family."""
    categories = pc.unique(right).drop_null()
    return (
        pc.index_in(left, categories).fill_null(-1).to_numpy(),
        pc.index_in(right, categories).fill_null(-2).to_numpy(),
    )


def _top_k_pairs_deduplicated(
    queries: _TileVectors,
    bounds: np.ndarray,
    items: _TileVectors,
    id_ranks: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run :func:`_top_k_pairs` once per distinct (vector, family, bound) and copy the results to duplicate queries."""
    dedup_keys = zip(
        queries.vectors, np.column_stack([queries.families, bounds]), strict=True
    )
    digests = [
        hashlib.sha256(vector).digest() + metadata.tobytes()
        for vector, metadata in dedup_keys
    ]
    _, unique_rows, group_ids = np.unique(
        digests, return_index=True, return_inverse=True
    )
    rows_by_group = np.argsort(group_ids)
    group_sizes = np.bincount(group_ids)
    group_starts = group_sizes.cumsum() - group_sizes
    for query_rows, columns, distances in _top_k_pairs(
        queries, bounds, unique_rows, items, id_ranks, k
    ):
        pair_groups = group_ids[query_rows]
        pair_indices = np.repeat(np.arange(len(pair_groups)), group_sizes[pair_groups])
        offsets_in_group = np.arange(len(pair_indices)) - np.searchsorted(
            pair_indices, pair_indices
        )
        yield rows_by_group[
            group_starts[pair_groups[pair_indices]] + offsets_in_group
        ], columns[pair_indices], distances[pair_indices]


def _top_k_pairs(
    queries: _TileVectors,
    bounds: np.ndarray,
    query_rows: np.ndarray,
    items: _TileVectors,
    id_ranks: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the rows, columns and distances of the top ``k`` pairs for each query in ``query_rows``, in batches."""
    item_count = len(items.vectors)
    attempts = [(np.float64, item_count)]
    fits_float32 = queries.lengths.max() + items.lengths.max() < _SINGLE_PRECISION_LIMIT
    if item_count > 2 * k * _DIRECT_COST and fits_float32:
        attempts.insert(0, (np.float32, item_count // _DIRECT_COST))
    is_sparse = (
        np.count_nonzero(queries.vectors != 0) * _SPARSE_COST < queries.vectors.size
    )
    multiply = _sparse_products if is_sparse else _dense_products
    block_rows = min(
        1 + _SCORE_BATCH_SIZE // item_count, _QUERIES_AT_ONCE // _SHORTLISTS_PER_PRODUCT
    )
    is_pending = np.isin(np.arange(len(queries.vectors)), query_rows)
    is_large = (
        min(len(query_rows), item_count) >= _MIN_PREFILTER_ROWS
        and item_count > k * _DIRECT_COST
    )
    if is_large and fits_float32 and not is_sparse:
        for resolved_rows, pairs in _prefilter_blocks(
            queries, bounds, _split_into_chunks(query_rows, block_rows), items, k
        ):
            is_pending[resolved_rows] = False
            yield _top_k_per_row(*pairs, id_ranks, k)
    for precision, max_candidates in attempts:
        if not is_pending.any():
            return
        blocks = _split_into_chunks(np.flatnonzero(is_pending), block_rows)
        for block, products in zip(
            blocks,
            multiply(queries.vectors, blocks, items.vectors, precision),
            strict=True,
        ):
            rows, columns, min_distances, max_distances = _select_candidates(
                products, queries.take(block), bounds[block], items, k
            )
            is_pending[block] = np.bincount(rows, minlength=len(block)) > max_candidates
            is_resolved = ~is_pending[block[rows]]
            rows = block[rows[is_resolved]]
            columns = columns[is_resolved]
            distances = max_distances[is_resolved]
            is_uncertain = distances != min_distances[is_resolved]
            distances[is_uncertain] = _compute_exact_distances(
                queries, rows[is_uncertain], items, columns[is_uncertain]
            )
            yield _top_k_per_row(rows, columns, distances, id_ranks, k)


def _prefilter_blocks(
    queries: _TileVectors,
    bounds: np.ndarray,
    blocks: list[np.ndarray],
    items: _TileVectors,
    k: int,
) -> Iterator[tuple[np.ndarray, tuple[np.ndarray, ...]]]:
    """Yield each block's resolved queries and their pairs, stopping once the prefilter resolves under half a block."""
    if (prefilter := ProjectionFilter.fit(items.vectors)) is None:
        return
    for block in blocks:
        is_resolved, rows, columns, distances = _prefilter_pairs(
            prefilter, queries.take(block), bounds[block], items, k
        )
        yield block[is_resolved], (block[rows], columns, distances)
        if is_resolved.mean() < 0.5:
            return


def _prefilter_pairs(
    prefilter: ProjectionFilter,
    queries: _TileVectors,
    bounds: np.ndarray,
    items: _TileVectors,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return a mask of queries left with few candidates, and the rows, columns and distances of their pairs.

    Pairs beyond a query's distance bound are dropped.
    """
    item_count = len(items.vectors)
    max_candidates = k + item_count // _DIRECT_COST
    min_distances = prefilter.distances(queries.vectors)
    if queries.families.max() >= 0:
        min_distances[queries.families[:, None] == items.families] = np.inf
    is_candidate = min_distances <= prefilter.limits(
        queries.lengths, bounds + 1 / _ROUNDING_SCALE
    )

    # If a bound leaves too many candidates, tighten it using exact distances to the k nearest projected items.
    loose_rows = np.flatnonzero(_count_true_per_row(is_candidate) > max_candidates)
    seed_rows = loose_rows.repeat(k)
    seed_columns = np.argpartition(min_distances[loose_rows], k - 1, axis=1)[
        :, :k
    ].ravel()
    seed_distances = _compute_exact_distances(queries, seed_rows, items, seed_columns)
    sq_radii = seed_distances.reshape(-1, k).max(axis=1)
    is_candidate[loose_rows] &= min_distances[loose_rows] <= prefilter.limits(
        queries.lengths[loose_rows], sq_radii + 1 / _ROUNDING_SCALE
    )
    is_candidate[seed_rows, seed_columns] = False

    is_resolved = _count_true_per_row(is_candidate) <= max_candidates
    is_candidate[~is_resolved] = False
    rows, columns = np.divmod(np.flatnonzero(is_candidate), item_count)
    distances = np.append(
        seed_distances, _compute_exact_distances(queries, rows, items, columns)
    )
    rows = np.append(seed_rows, rows)
    columns = np.append(seed_columns, columns)
    keep_mask = is_resolved[rows] & (distances <= bounds[rows])
    return is_resolved, rows[keep_mask], columns[keep_mask], distances[keep_mask]


def _count_true_per_row(mask: np.ndarray) -> np.ndarray:
    """Count the true values in each row. NumPy counts a whole array much faster than along an axis."""
    return np.array([np.count_nonzero(row) for row in mask])


def _compute_exact_distances(
    queries: _TileVectors, rows: np.ndarray, items: _TileVectors, columns: np.ndarray
) -> np.ndarray:
    """The distance of each pair, from the differences of its vectors in double precision."""
    distances = np.empty(len(rows))
    for pair_indices in _split_into_chunks(np.arange(len(rows)), _PAIR_BATCH_SIZE):
        diffs = queries.vectors[rows[pair_indices]].astype(np.float64)
        diffs -= items.vectors[columns[pair_indices]]
        distances[pair_indices] = squared_norms(diffs)
    return _round_half_up(distances)


def _top_k_per_row(
    rows: np.ndarray,
    columns: np.ndarray,
    distances: np.ndarray,
    id_ranks: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((id_ranks[columns], distances, rows))
    ranks = np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
    top_indices = order[ranks < k]
    return rows[top_indices], columns[top_indices], distances[top_indices]


def _dense_products(
    queries: np.ndarray, blocks: list[np.ndarray], items: np.ndarray, precision: type
) -> Iterator[np.ndarray]:
    """Yield ``-2 * queries[block] @ items.T`` per block. Results share a buffer, so each is valid until the next."""
    buffer = np.empty(
        (sum(map(len, blocks[:_SHORTLISTS_PER_PRODUCT])), len(items)), precision
    )
    for block_start in range(0, len(blocks), _SHORTLISTS_PER_PRODUCT):
        rows = np.concatenate(
            blocks[block_start : block_start + _SHORTLISTS_PER_PRODUCT]
        )
        scaled_queries = np.multiply(queries[rows], -2, dtype=precision)
        products = buffer[: len(rows)]
        for item_start in range(0, len(items), _ITEMS_AT_ONCE):
            columns = slice(item_start, item_start + _ITEMS_AT_ONCE)
            np.matmul(
                scaled_queries,
                np.asarray(items[columns], precision).T,
                out=products[:, columns],
            )
        yield from _split_into_chunks(products, len(blocks[0]))


def _sparse_products(
    queries: np.ndarray, blocks: list[np.ndarray], items: np.ndarray, precision: type
) -> Iterator[np.ndarray]:
    """Like :func:`_dense_products`, but multiply only the non-zero dimensions of each query."""
    transposed_items = np.empty(items.shape[::-1], items.dtype)
    for start in range(0, len(items), _PAIR_BATCH_SIZE):
        transposed_items[:, start : start + _PAIR_BATCH_SIZE] = items[
            start : start + _PAIR_BATCH_SIZE
        ].T
    for block in blocks:
        scaled_queries = -2 * queries[block].astype(precision)
        products = np.empty((len(block), len(items)), precision)
        for row, nonzero_dims in enumerate(map(np.flatnonzero, scaled_queries != 0)):
            np.dot(
                scaled_queries[row, nonzero_dims],
                transposed_items[nonzero_dims],
                out=products[row],
            )
        yield products


def _select_candidates(
    scores: np.ndarray,
    queries: _TileVectors,
    bounds: np.ndarray,
    items: _TileVectors,
    k: int,
) -> tuple[np.ndarray, ...]:
    """Return the row, column, and minimum and maximum possible distance of each pair that may be in its row's top k.

    ``scores`` initially holds the scaled dot products and is updated in place, keeping its precision. A final score
    is the distance minus the query's squared norm.
    """
    precision, (item_count, width) = scores.dtype, items.vectors.shape
    scores += items.lengths.astype(precision)
    if queries.families.max() >= 0:
        scores[queries.families[:, None] == items.families] = np.inf

    # After the first few blocks, most queries have no item within their bound.
    thresholds = _compute_error_bounds(queries.lengths, bounds, width, precision)[1]
    active_rows = np.flatnonzero(~(scores.min(axis=1) > thresholds))
    scores = scores[active_rows]
    query_sq_norms = queries.lengths[active_rows]
    sq_radii = bounds[active_rows]
    # Most of the rest have so few candidates that a top-k selection would cost more than it saves.
    has_loose_bound = np.isinf(sq_radii) | (
        _count_true_per_row(scores <= thresholds[active_rows, None]) > k
    )
    top_scores = scores[has_loose_bound]
    top_scores.partition(min(k, item_count) - 1, axis=1)
    top_scores = top_scores[:, :k] + query_sq_norms[has_loose_bound, None]
    sq_radii[has_loose_bound] = np.fmin(
        top_scores.max(axis=1, where=np.isfinite(top_scores), initial=0),
        sq_radii[has_loose_bound],
    )
    error, thresholds = _compute_error_bounds(
        query_sq_norms, sq_radii, width, precision
    )
    is_candidate = scores <= np.nextafter(thresholds.astype(precision), np.inf)[:, None]
    rows, columns = np.divmod(np.flatnonzero(is_candidate), item_count)
    estimates = scores[rows, columns] + query_sq_norms[rows]
    return (
        active_rows[rows],
        columns,
        _round_half_up(estimates - error[rows]),
        _round_half_up(estimates + error[rows]),
    )


def _compute_error_bounds(
    query_sq_norms: np.ndarray, sq_radii: np.ndarray, width: int, precision: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per query, the maximum rounding error and maximum score of an item within its squared search radius."""
    error = (
        4 * (width + 2) * float(np.finfo(precision).eps) * (query_sq_norms + sq_radii)
    )
    return error, sq_radii + 2 * error + 1 / _ROUNDING_SCALE - query_sq_norms


def _round_half_up(distances: np.ndarray) -> np.ndarray:
    """Round half up to match SQL; NumPy rounds half to even."""
    return np.floor(distances * _ROUNDING_SCALE + 0.5) / _ROUNDING_SCALE


def _split_into_chunks(array: np.ndarray, size: int) -> list[np.ndarray]:
    return [array[start : start + size] for start in range(0, len(array), size)]
