"""Tests for the number of candidate pairs that search tasks emit when the queries are broadcast."""

import numpy as np
import pytest

from tabsync.search import neighbours
from tests.comparing import assert_rows_equal
from tests.test_search import brute_force_knn

QUERIES, ITEMS = (
    f"{name} BIGINT, embedding ARRAY<FLOAT>" for name in ("query_id", "item_id")
)


def random_vectors(num_rows):
    return (
        np.random.default_rng(num_rows).integers(0, 4, (num_rows, 4)).astype(np.float32)
    )


@pytest.mark.parametrize("splits", [3, 30])
def test_candidate_count_does_not_grow_with_number_of_small_partitions(
    frame, monkeypatch, splits
):
    def best_overall_spy(pairs_df, k):
        pair_counts.append(pairs_df.count())
        return original_best_overall(pairs_df, k)

    pair_counts = []
    original_best_overall = neighbours._best_overall
    monkeypatch.setattr(neighbours, "_best_overall", best_overall_spy)
    queries = random_vectors(100)
    items = random_vectors(40 * splits)
    items_df = frame(ITEMS, list(enumerate(items.tolist()))).repartition(splits)
    result_df = neighbours.find_nearest_neighbours(
        frame(QUERIES, list(enumerate(queries.tolist()))), items_df, 10, width=4
    )
    assert_rows_equal(result_df, brute_force_knn(queries, items, 10))
    assert pair_counts == [2 * 10 * len(queries)]


@pytest.mark.parametrize("item_count", [10**5, 10**7, 10**9])
@pytest.mark.parametrize("cores", [1, 500])
def test_coalesced_partition_size_is_bounded(item_count, cores):
    num_partitions = neighbours._max_item_partitions(250_000, item_count, cores)
    assert item_count / num_partitions <= 16 * neighbours.MAX_BLOCK_ROWS


def test_small_query_set_preserves_item_partitioning(frame, monkeypatch):
    monkeypatch.setattr(neighbours, "_best_overall", lambda pairs_df, k: pairs_df)
    items_df = frame(ITEMS, list(enumerate(random_vectors(300).tolist()))).repartition(
        12
    )
    assert (
        neighbours.find_nearest_neighbours(
            frame(QUERIES, [(1, [0] * 4)]), items_df, 3, width=4
        ).rdd.getNumPartitions()
        == 12
    )


def test_null_and_duplicate_ids_rank_consistently_in_coalesced_partitions(frame):
    queries_df = frame(QUERIES, [(1, [0]), (1, [9]), (None, [5]), (2, None), (3, [])])
    items_df = frame(
        ITEMS,
        [(7, [0]), (7, [0]), (None, [4]), (8, [6]), (9, [9]), (10, None), (11, [None])],
    )
    assert_rows_equal(
        neighbours.find_nearest_neighbours(
            queries_df, items_df.repartition(9), 3, width=1
        ),
        [
            (1, 1, 7, 0),
            (1, 2, 7, 0),
            (1, 3, 9, 0),
            (None, 1, None, 1),
            (None, 2, 8, 1),
            (None, 3, 9, 16),
        ],
    )
    assert_rows_equal(
        neighbours.find_nearest_neighbours(queries_df.limit(0), items_df, 3, width=1),
        [],
    )
