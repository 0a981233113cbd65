"""Tests for filtering out vectors with the wrong dimension."""

import numpy as np
import pyarrow as pa

from tabsync.search.matrices import extract_valid_vectors

WIDTH = 768


def test_drops_invalid_vectors_without_arrow_copy_of_valid_vectors():
    matrix = np.random.default_rng(0).normal(size=(400, WIDTH)).astype(np.float32)
    vectors = pa.array(
        [None, [], *matrix[:200], [1.0] * (WIDTH + 1), *matrix[200:], [1.0]],
        pa.list_(pa.float32()),
    )
    table = pa.table({"item_id": range(len(vectors)), "embedding": vectors})
    bytes_before = pa.default_memory_pool().total_bytes_allocated()
    valid_rows, valid_matrix = extract_valid_vectors(table, WIDTH)
    assert (
        pa.default_memory_pool().total_bytes_allocated() - bytes_before
        < matrix.nbytes / 10
    )
    assert valid_rows["item_id"].to_pylist() == [*range(2, 202), *range(203, 403)]
    assert np.array_equal(valid_matrix, matrix)
