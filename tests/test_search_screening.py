"""Tests for projection-based candidate pruning using synthetic vectors."""

import numpy as np
import pyarrow as pa
import pytest

from tabsync.search import neighbours, tiles
from tabsync.search.screening import ProjectionFilter
from tests.comparing import assert_rows_equal
from tests.test_search import brute_force_knn
from tests.test_search_memory import WIDTH, measure_peak_memory, make_embedding_table


def near_low_rank_vectors(num_rows, width=64):
    """Generate vectors whose variance lies mostly in a five-dimensional subspace."""
    basis = np.random.default_rng(0).normal(size=(5, width))
    rng = np.random.default_rng(num_rows)
    return (
        rng.normal(size=(num_rows, 5)) @ basis + rng.normal(size=(num_rows, width)) / 8
    ).astype(np.float32)


def assert_matches_brute_force(result, queries, items, k, families=None):
    expected = [
        (query_id, item_id, distance)
        for query_id, _, item_id, distance in brute_force_knn(
            queries, items, k, families
        )
    ]
    assert sorted(zip(*result.to_pydict().values(), strict=True)) == sorted(expected)


def test_only_queries_unresolved_by_filter_fall_back_to_dense_product(monkeypatch):
    def dense_products_spy(queries, blocks, *args):
        fallback_query_ids.update(np.concatenate(blocks))
        return original_dense_products(queries, blocks, *args)

    fallback_query_ids = set()
    original_dense_products = tiles._dense_products
    monkeypatch.setattr(tiles, "_dense_products", dense_products_spy)
    queries = near_low_rank_vectors(1_200)
    items = near_low_rank_vectors(2_000)
    queries[:20, 0] += 100
    assert_matches_brute_force(
        tiles.search_tile(
            make_embedding_table("query_id", queries),
            make_embedding_table("item_id", items),
            3,
            64,
        ),
        queries,
        items,
        3,
    )
    assert fallback_query_ids == set(range(20))


@pytest.mark.parametrize(
    ("scale", "offset"), [(1, 0), (1e-3, 0), (1e-25, 0), (1, 30), (1, 1e4), (2**40, 0)]
)
@pytest.mark.parametrize(("k", "precision"), [(3, np.float64), (25, np.float32)])
def test_filter_preserves_ties_and_duplicates_at_any_scale(scale, offset, k, precision):
    quantized = (
        np.round(near_low_rank_vectors(num_rows) * 4) / 4 for num_rows in (1_200, 1_700)
    )
    queries, items = (
        (matrix * scale + offset).astype(precision) for matrix in quantized
    )
    items[::9] = queries[::20] = queries[0]
    items[1::9] = items[2::9]
    assert_matches_brute_force(
        tiles.search_tile(
            make_embedding_table("query_id", queries),
            make_embedding_table("item_id", items),
            k,
            64,
        ),
        queries,
        items,
        k,
    )


@pytest.mark.parametrize("outsiders", [2, 600])
def test_same_family_items_do_not_affect_pruning_bound(outsiders):
    matrix = near_low_rank_vectors(1_200)
    families = [str(n % 7) if n < outsiders else "hot" for n in range(len(matrix))]
    tile = (
        make_embedding_table(id_column, matrix).set_column(
            2, "family", pa.array(families)
        )
        for id_column in ("query_id", "item_id")
    )
    assert_matches_brute_force(
        tiles.search_tile(*tile, 3, 64), matrix, matrix, 3, families
    )


def test_filter_fit_returns_none_without_dominant_components():
    assert (
        ProjectionFilter.fit(np.random.default_rng(0).normal(size=(2_000, 64))) is None
    )
    assert ProjectionFilter.fit(np.ones((2_000, 64))) is None


def test_filter_uses_no_more_memory_than_dense_product(monkeypatch):
    tile = make_embedding_table(
        "query_id", near_low_rank_vectors(1_200, WIDTH)
    ), make_embedding_table("item_id", near_low_rank_vectors(4_096, WIDTH))
    tiles.search_tile(*tile, 3, WIDTH)
    _, filtered_peak_bytes = measure_peak_memory(
        lambda: tiles.search_tile(*tile, 3, WIDTH)
    )
    monkeypatch.setattr(ProjectionFilter, "fit", lambda items: None)
    assert (
        filtered_peak_bytes
        <= measure_peak_memory(lambda: tiles.search_tile(*tile, 3, WIDTH))[1]
    )


def test_filtered_search_skips_invalid_vectors_and_keeps_duplicate_ids(frame):
    queries = near_low_rank_vectors(1_100)
    items = near_low_rank_vectors(3_000)
    invalid_rows = [(-1, None), (-2, []), (-3, [np.nan] * 64), (-4, [None] * 64)]
    queries_df = frame(
        "query_id BIGINT, embedding ARRAY<FLOAT>",
        [*invalid_rows, *enumerate(queries.tolist())],
    )
    items_df = frame(
        "item_id BIGINT, embedding ARRAY<FLOAT>",
        [*invalid_rows, *enumerate(items.tolist())][::-1] * 2,
    )
    expected = [
        (query_id, 2 * rank - duplicate_index, item_id, distance)
        for query_id, rank, item_id, distance in brute_force_knn(queries, items, 2)
        for duplicate_index in (0, 1)
    ]
    assert_rows_equal(
        neighbours.find_nearest_neighbours(
            queries_df, items_df.coalesce(1), 4, width=64
        ),
        expected,
    )
