"""Tests for the peak memory usage of vector search using synthetic vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tabsync.search import neighbours
from tabsync.search.matrices import to_list_array
from tabsync.search.tiles import search_tile

WIDTH = 768


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_embedding_table(id_column, matrix):
    families = pa.nulls(len(matrix), pa.string())
    return pa.table(
        {
            id_column: range(len(matrix)),
            "embedding": to_list_array(matrix),
            "family": families,
        }
    )


@pytest.mark.parametrize(
    "sizes", [(8_000, 50), (50, 8_000)], ids=["many queries", "many items"]
)
def test_tile_search_memory_is_bounded_by_input_size(sizes):
    queries, items = (
        np.random.default_rng(num_rows)
        .normal(size=(num_rows, WIDTH))
        .astype(np.float32)
        for num_rows in sizes
    )
    tile = make_embedding_table("query_id", queries), make_embedding_table(
        "item_id", items
    )
    result, peak_bytes = measure_peak_memory(lambda: search_tile(*tile, 3, WIDTH))
    assert len(result) == 3 * len(queries)
    assert peak_bytes < 2.5 * (queries.nbytes + items.nbytes)


def test_tile_search_memory_is_bounded_when_all_items_tie():
    queries = np.random.default_rng(0).normal(size=(1_000, 4)).astype(np.float32)
    tile = make_embedding_table("query_id", queries), make_embedding_table(
        "item_id", np.ones((4_000, 4), np.float32)
    )
    result, peak_bytes = measure_peak_memory(lambda: search_tile(*tile, 3, width=4))
    assert np.bincount(result["item_id"]).tolist() == [len(queries)] * 3
    assert peak_bytes < 100 * 1024**2


@pytest.mark.parametrize(
    "sizes", [(30, 9_000), (9_000, 5_000)], ids=["few queries", "few items"]
)
@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, neighbours.BROADCAST_VECTOR_BYTES],
    ids=["partitioned", "broadcast"],
)
def test_blockwise_search_matches_brute_force(
    spark, monkeypatch, sizes, broadcast_bytes
):
    monkeypatch.setattr(neighbours, "BROADCAST_VECTOR_BYTES", broadcast_bytes)
    queries, items = (
        np.random.default_rng(num_rows).integers(0, 5, (num_rows, 8)).astype(np.float32)
        for num_rows in sizes
    )
    # Put the lowest IDs last, so tie-breaking must replace top-k results from earlier blocks.
    items_df = spark.createDataFrame(
        make_embedding_table("item_id", items).sort_by([("item_id", "descending")])
    ).coalesce(1)
    result_df = neighbours.find_nearest_neighbours(
        spark.createDataFrame(make_embedding_table("query_id", queries)),
        items_df,
        3,
        width=8,
    )
    expected = []
    for query_id, vector in enumerate(queries):
        distances = ((items - vector) ** 2).sum(axis=1)
        nearest_ids = np.argsort(distances.astype(np.int16), stable=True)[:3]
        expected += [
            (query_id, rank, item_id, distances[item_id])
            for rank, item_id in enumerate(nearest_ids, start=1)
        ]
    assert sorted(result_df.collect()) == expected
