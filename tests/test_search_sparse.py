"""Tests for searching with sparse query vectors."""

import numpy as np
import pytest

from tabsync.search import tiles
from tests.test_search import brute_force_knn
from tests.test_search_memory import make_embedding_table


@pytest.mark.parametrize(
    "item_count", [50, 3_000], ids=["double precision", "single precision first"]
)
def test_sparse_queries_are_exact_without_dense_product(monkeypatch, item_count):
    monkeypatch.delattr(tiles, "_dense_products")
    rng = np.random.default_rng(0)
    queries, items = (
        rng.poisson(rate, (num_rows, 128)) / 3
        for rate, num_rows in ((0.02, 200), (0.1, item_count))
    )
    queries, items = queries.astype(np.float32), items.astype(np.float32)
    queries[1], queries[2], items[::3] = 0, -1, queries[0]
    result = tiles.search_tile(
        make_embedding_table("query_id", queries),
        make_embedding_table("item_id", items),
        3,
        width=128,
    )
    expected = [
        (query_id, item_id, distance)
        for query_id, _, item_id, distance in brute_force_knn(queries, items, 3)
    ]
    assert sorted(zip(*result.to_pydict().values(), strict=True)) == sorted(expected)
