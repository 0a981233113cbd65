"""Tests for the two-pass shuffle into shards."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from tabsync.llm.corpus import read_corpus_table
from tabsync.llm.queries import shuffled_shards
from tabsync.llm.sharding import shuffle_into_shards, write_shuffled_shards
from tests.comparing import assert_rows_equal
from tests.llm.texts import make_edge_case_documents


def assert_balanced_and_contiguous(sharded_df, num_shards):
    slots_by_shard = defaultdict(list)
    for shard, slot in sharded_df.select("shard", "slot").collect():
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert set(slots_by_shard) <= set(range(num_shards))
    assert np.ptp([len(slots_by_shard[shard]) for shard in range(num_shards)]) <= 1


def test_report_contains_each_document_exactly_once(spark, data_dir):
    rows = (
        read_corpus_table(spark, data_dir, "documents")
        .selectExpr("doc_id", "binary(coalesce(text, ''))")
        .collect()
    )
    sharded_df = shuffled_shards(spark, data_dir)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows", None)
        for doc_id, text in rows
    ]
    assert_rows_equal(sharded_df.drop("shard", "slot"), expected)
    assert_balanced_and_contiguous(sharded_df, 40)


@pytest.mark.parametrize("shards", [1, 5, 30])
def test_writes_edge_case_rows_unchanged(documents, tmp_path, shards):
    docs_df = documents(make_edge_case_documents())
    written_df = write_shuffled_shards(
        docs_df, f"{tmp_path}/shards", shards, bucket_bytes=50_000
    )
    assert_rows_equal(written_df.drop("shard", "slot"), docs_df.drop("shard").collect())
    assert_balanced_and_contiguous(written_df, shards)


def test_distributes_duplicate_rows_across_all_shards(documents):
    sharded_df = shuffle_into_shards(
        documents([(None, None)] * 1000 + [(i, "x") for i in range(2000)]), 10
    )
    assert_balanced_and_contiguous(sharded_df, 10)
    assert all(
        60 < count < 140
        for _, count in sharded_df.where("doc_id IS NULL")
        .groupBy("shard")
        .count()
        .collect()
    )


def test_order_is_random_and_depends_only_on_seed(documents):
    docs_df = documents(
        [(i, "a third are copies" if i < 1000 else f"text {i}") for i in range(3000)]
    )

    def collect_shuffled_ids(df, seed):
        sharded_df = shuffle_into_shards(df, 7, seed, bucket_bytes=10_000).orderBy(
            "shard", "slot"
        )
        return [row.doc_id for row in sharded_df.collect()]

    first_order = collect_shuffled_ids(docs_df, 1)
    second_order = collect_shuffled_ids(docs_df, 2)
    assert first_order == collect_shuffled_ids(docs_df.repartition(11, "text"), 1)
    assert (
        np.abs(np.corrcoef([first_order, second_order, range(3000)]) - np.eye(3)).max()
        < 0.08
    )
    assert 0.47 < np.mean(np.diff(first_order) > 0) < 0.53
