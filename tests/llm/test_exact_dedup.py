"""Tests for exact deduplication and its underlying minimal perfect hash."""

import numpy as np
import pytest

from tabsync.llm.exact_dedup import (
    DigestIndex,
    compute_digests,
    find_exact_duplicates,
    remove_exact_duplicates,
)
from tabsync.llm.perfect_hash import PerfectHash
from tabsync.llm.queries import SQL_FOLDER, exact_copies
from tabsync.plans.statements import load_sql
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.texts import make_edge_case_documents, with_conflicting_columns


def test_report_matches_reference_sql(spark, on_every_dataset):
    sql = load_sql("equal_texts", SQL_FOLDER)
    on_every_dataset(
        lambda data_dir: assert_matches_sql(
            exact_copies(spark, data_dir), sql, data_dir
        )
    )


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_hash_is_minimal_and_perfect_for_keys_differing_in_one_word(count):
    keys = np.zeros((count, 4), np.uint64)
    keys[np.arange(count), np.arange(count) % 4] = np.arange(count) // 4 + 1
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert 8 * perfect_hash.bits.nbytes <= 4 * count + 256


def test_keeps_one_row_per_distinct_text(documents):
    duplicates = [(i, "a  crowd\r\nof copies") for i in range(10, 500)]
    variants = [
        (1, "a crowd of copies"),
        (2, "a crowd of copies "),
        (3, "A crowd of copies"),
        (4, "a\u00a0crowd"),
    ]
    edge_cases = make_edge_case_documents()
    removed_rows = {(-4, ""), (None, None), (None, "twice the same row")}
    expected = [*variants, *(set(edge_cases) - removed_rows)]
    assert_rows_equal(
        remove_exact_duplicates(documents(edge_cases + duplicates + variants)),
        with_conflicting_columns(expected),
    )
    assert remove_exact_duplicates(documents([(1, "a b"), (1, "a  b")])).count() == 1
    assert remove_exact_duplicates(documents([])).isEmpty()


def test_indexed_text_resolves_to_existing_canonical_id(spark, documents, tmp_path):
    indexed_rows = [(1000 + i, f"text {i % 300}") for i in range(400)]
    DigestIndex(spark, str(tmp_path)).build(compute_digests(documents(indexed_rows)))
    batch = [(i, f"text {i // 2}") for i in range(200, 1000)] + [indexed_rows[0]]
    result_df = find_exact_duplicates(
        documents(batch), DigestIndex(spark, str(tmp_path))
    )
    expected_known = [(i, 1000 + i // 2, False) for i in range(200, 600)]
    expected_new = [(i, i - i % 2, i % 2 == 0) for i in range(600, 1000)]
    assert_rows_equal(
        result_df.select("doc_id", "keep_id", "kept"),
        [*expected_known, *expected_new, (1000, 1000, True)],
    )


def test_incremental_index_build_preserves_canonical_ids(spark, documents, tmp_path):
    first_batch = [(i, f"text {i}") for i in range(100, 400)] + [
        (None, "no id"),
        (7, None),
    ]
    second_batch = [
        (1, "text  100"),
        (2, "no id"),
        (3, ""),
        (5, "new"),
        (4, "new"),
        (4, "new"),
    ]
    index = None
    for i, batch in enumerate([[], first_batch, second_batch]):
        previous_index = index
        index = DigestIndex(spark, f"{tmp_path}/index-{i}")
        index.build(compute_digests(documents(batch)), previous_index)
    assert_rows_equal(
        index.entries().select("winner"),
        [(doc_id,) for doc_id, _ in first_batch] + [(4,)],
    )
    third_batch_df = documents(
        [(-1, "text 100"), (-2, "new"), (-3, "no id"), (-4, "unseen")]
    )
    result_df = find_exact_duplicates(third_batch_df, index).select(
        "doc_id", "keep_id", "kept"
    )
    assert_rows_equal(
        result_df, [(-1, 100, False), (-2, 4, False), (-3, None, False), (-4, -4, True)]
    )
