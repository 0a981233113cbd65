"""Tests for bin-packing plans and sequence packing."""

import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsync.llm.corpus import read_corpus_table
from tabsync.llm.packing import assemble_sequences, chunk_documents, pack_sequences
from tabsync.llm.packing_plan import find_max_price_configuration, plan_sequences
from tabsync.llm.queries import packed_pieces
from tests.comparing import assert_rows_equal
from tests.llm.texts import make_edge_case_documents, sample_words


def reference_chunks(rows, encode, capacity):
    for doc_id, text in rows:
        ids = np.array([*encode(text), 1], "<u4")
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


def assert_tightly_packed(chunks, capacity):
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    assert len(sequence_lengths) <= 1.01 * math.ceil(
        sum(sequence_lengths.values()) / capacity
    )


def test_report_packs_each_token_exactly_once(spark, sample_dir, ids_of):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_df = packed_pieces(spark, sample_dir)
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in reference_chunks(rows, ids_of, 4096)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert_tightly_packed(packed_df.collect(), 4096)


def test_packs_and_assembles_edge_case_rows(documents, encoder, ids_of):
    rng = random.Random(1)
    rows = (
        make_edge_case_documents()
        + [(i, " ".join(sample_words(rng, i % 40))) for i in range(300)]
        + [(1, "a")] * 150
    )
    chunks_df = chunk_documents(documents(rows), encoder, end_id=1, capacity=100)
    packed_df = pack_sequences(
        chunks_df.withColumns(
            {"offset": chunks_df["piece"], "rank": chunks_df["piece"]}
        ),
        100,
    ).drop("rank")
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), reference_chunks(rows, ids_of, 100)
    )
    assert_tightly_packed(packed_df.collect(), 100)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for chunk in packed_df.collect():
        assert (
            sequences[chunk.sequence_id].ids[4 * chunk.offset :].startswith(chunk.ids)
        )
    assert all(4 * sum(row.lengths) == len(row.ids) for row in sequences.values())


def test_empty_input_produces_no_sequences(documents, encoder):
    assert pack_sequences(
        chunk_documents(documents([]), encoder, 1, 100), 100
    ).isEmpty()


@settings(deadline=None, max_examples=60)
@given(
    st.dictionaries(st.integers(1, 300), st.integers(1, 10**12), max_size=12),
    st.integers(0, 200),
)
def test_plan_covers_length_histogram_exactly(histogram, headroom):
    capacity = max(histogram, default=1) + headroom
    planned_counts = Counter()
    for pattern, num_sequences in plan_sequences(
        histogram, capacity, size_classes=32
    ).items():
        assert 0 < sum(pattern) <= capacity
        for length in pattern:
            planned_counts[length] += num_sequences
    assert planned_counts == histogram


def test_plan_is_near_optimal_on_first_fit_decreasing_worst_case():
    histogram = {2080: 6000, 1088: 6000, 1056: 6000, 960: 12_000}
    assert plan_sequences(histogram, 4096).total() <= 1.01 * 9000


def test_pricing_finds_max_price_configuration():
    prices = np.append(0, np.random.default_rng(1).random(8) * np.arange(1, 9))
    candidates = (
        counts for counts in product(*(range(8 // size + 1) for size in range(1, 9)))
    )
    max_price = max(
        prices[1:] @ counts for counts in candidates if np.arange(1, 9) @ counts <= 8
    )
    assert prices[list(find_max_price_configuration(prices))].sum() == pytest.approx(
        max_price
    )


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 10"):
        plan_sequences({11: 1}, 10)
