"""Tests that search tasks avoid redundant in-memory copies of their vectors."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tabsync.search import matrices, neighbours
from tabsync.search.tiles import search_tile
from tests.comparing import assert_rows_equal
from tests.test_search_memory import WIDTH, measure_peak_memory, make_embedding_table

BLOCK_ROWS = neighbours.MAX_BLOCK_ROWS
BLOCK_BYTES = BLOCK_ROWS * WIDTH * 4


def random_vectors(num_rows):
    return (
        np.random.default_rng(num_rows)
        .normal(size=(num_rows, WIDTH))
        .astype(np.float32)
    )


@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, neighbours.BROADCAST_VECTOR_BYTES],
    ids=["partitioned", "broadcast"],
)
def test_task_holds_one_copy_of_queries_and_items(spark, monkeypatch, broadcast_bytes):
    def traced_map_in_arrow(df, func, schema):
        def traced_func(batches):
            batches = list(batches)
            # Warm up PyArrow so that its lazy imports don't count towards the search's peak memory.
            pa.array([0])
            tracemalloc.start()
            try:
                yield from func(iter(batches))
                peak_bytes = tracemalloc.get_traced_memory()[1]
            finally:
                tracemalloc.stop()
            # Allow one block of queries, one block of items, and less than one block for the dot products.
            assert peak_bytes < 3 * BLOCK_BYTES

        return original_map_in_arrow(df, traced_func, schema)

    items = random_vectors(2 * BLOCK_ROWS)
    queries_df = spark.createDataFrame(make_embedding_table("query_id", items[::2]))
    items_df = spark.createDataFrame(make_embedding_table("item_id", items)).coalesce(1)
    original_map_in_arrow = type(queries_df).mapInArrow
    monkeypatch.setattr(type(queries_df), "mapInArrow", traced_map_in_arrow)
    monkeypatch.setattr(neighbours, "BROADCAST_VECTOR_BYTES", broadcast_bytes)
    monkeypatch.setattr(neighbours, "_MAX_ITEM_PARTS", 1)
    assert_rows_equal(
        neighbours.find_nearest_neighbours(queries_df, items_df, 1, WIDTH),
        [(query_id, 1, 2 * query_id, 0) for query_id in range(BLOCK_ROWS)],
    )


def test_double_precision_does_not_copy_full_item_matrix():
    queries = random_vectors(5)
    items = random_vectors(BLOCK_ROWS)
    items[:500] = queries[0]
    tile = make_embedding_table("query_id", queries), make_embedding_table(
        "item_id", items
    )
    result, peak_bytes = measure_peak_memory(lambda: search_tile(*tile, 3, WIDTH))
    assert [
        pair["item_id"] for pair in result.to_pylist() if pair["query_id"] == 0
    ] == [0, 1, 2]
    assert peak_bytes < 1.5 * items.nbytes


@pytest.mark.parametrize("value_type", [pa.float32(), pa.float64()], ids=str)
def test_compacted_vectors_are_read_zero_copy(value_type):
    vectors = pa.array(
        [[1, 2], None, [3], [np.nan, 0], [4, 5], [None, 0], [6, 7]],
        pa.list_(value_type),
    )
    compacted = matrices.compact_vectors(
        pa.table({"item_id": range(len(vectors)), "embedding": vectors}), width=2
    )
    valid_rows, matrix = matrices.extract_valid_vectors(compacted.slice(1), width=2)
    assert (valid_rows["item_id"].to_pylist(), matrix.tolist()) == (
        [4, 6],
        [[4, 5], [6, 7]],
    )
    assert pa.from_numpy_dtype(matrix.dtype) == value_type
    assert np.shares_memory(
        matrix, matrices.extract_valid_vectors(compacted, width=2)[1]
    )


@pytest.mark.parametrize(
    "unusable", [(20, 90), (90, 20)], ids=["few queries", "few items"]
)
@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, neighbours.BROADCAST_VECTOR_BYTES],
    ids=["partitioned", "broadcast"],
)
def test_search_continues_past_blocks_with_no_valid_vectors(
    frame, monkeypatch, unusable, broadcast_bytes
):
    monkeypatch.setattr(neighbours, "BROADCAST_VECTOR_BYTES", broadcast_bytes)
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 4)
    monkeypatch.setattr(neighbours, "_MAX_ITEM_PARTS", 2)
    queries_df, items_df = (
        frame(
            f"{id_column} BIGINT, embedding ARRAY<FLOAT>",
            [*enumerate([None] * null_count), (99, vector)],
        ).coalesce(1)
        for id_column, null_count, vector in zip(
            ("query_id", "item_id"), unusable, ([0, 0], [3, 4]), strict=True
        )
    )
    assert_rows_equal(
        neighbours.find_nearest_neighbours(queries_df, items_df, 3, width=2),
        [(99, 1, 99, 25)],
    )
