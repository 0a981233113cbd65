"""Tests for the memory usage and write volume of vector search when neither side is broadcast."""

from pathlib import Path

import numpy as np
import pytest

from tabsync.runtime import get_shared_dir
from tabsync.search import neighbours
from tests.comparing import assert_rows_equal
from tests.test_search import brute_force_knn
from tests.test_search_memory import WIDTH, make_embedding_table


@pytest.fixture
def search(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BROADCAST_VECTOR_BYTES", 0)
    monkeypatch.setattr(neighbours, "parallelism", lambda session: 1)

    def run_and_verify(queries, items):
        input_dfs = spark.createDataFrame(
            make_embedding_table("query_id", queries)
        ), spark.createDataFrame(make_embedding_table("item_id", items))
        assert_rows_equal(
            neighbours.find_nearest_neighbours(*input_dfs, 3, queries.shape[1]),
            brute_force_knn(queries, items, 3),
        )

    return run_and_verify


def test_task_holds_about_one_block_of_queries(search, monkeypatch):
    def checked_running_best(queries, *args, **kwargs):
        assert len(queries) < 1.5 * 64
        return original_running_best(queries, *args, **kwargs)

    original_running_best = neighbours._running_best
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 64)
    monkeypatch.setattr(neighbours, "_running_best", checked_running_best)
    search(
        *(
            np.random.default_rng(num_rows)
            .normal(size=(num_rows, 4))
            .astype(np.float32)
            for num_rows in (128, 600)
        )
    )


def test_items_are_written_only_once(spark, search):
    def get_shuffle_bytes_and_files():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        files = set(Path(get_shared_dir(spark)).rglob("part-*"))
        return (
            context.statusStore().executorSummary("driver").totalShuffleWrite(),
            files,
        )

    queries, items = (
        np.random.default_rng(num_rows)
        .normal(size=(num_rows, WIDTH))
        .astype(np.float32)
        for num_rows in (5, 600)
    )
    shuffle_bytes_before, files_before = get_shuffle_bytes_and_files()
    search(queries, items)
    shuffle_bytes_after, files_after = get_shuffle_bytes_and_files()
    new_file_bytes = sum(file.stat().st_size for file in files_after - files_before)
    assert (
        shuffle_bytes_after - shuffle_bytes_before + new_file_bytes < 1.3 * items.nbytes
    )
