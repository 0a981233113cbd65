"""Tests for benchmark decontamination, checked against a brute-force comparison of every window with every item."""

import math
import random
import re
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import arrays_overlap

from tabsync.llm import simhash
from tabsync.llm.corpus import read_corpus_table
from tabsync.llm.decontamination import (
    MatchConfig,
    find_leaks,
    flag_contaminated,
    remove_contaminated,
)
from tabsync.llm.queries import benchmark_leaks
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    apply_random_edits,
    make_edge_case_documents,
    sample_words,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING, words STRING"
SPARK_HASH_SEED = 42


def tokenize_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def reference_simhash(words):
    hashes = [xxhash.xxh64_intdigest(word.encode(), SPARK_HASH_SEED) for word in words]
    return sum(
        1 << bit
        for bit in range(60)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(words)
    )


def reference_contamination(rows, items, config):
    def count_shingles(words):
        return Counter(
            zip(*(words[shift:] for shift in range(config.shingle_words)), strict=False)
        )

    def sum_weights(counts):
        return sum(
            count * math.ceil(1000 / (1 + math.log(item_freq[shingle] or 1)))
            for shingle, count in counts.items()
        )

    item_freq = Counter(shingle for item in items for shingle in count_shingles(item))
    for doc_id, text in rows:
        words = tokenize_words(text)
        for item_id, item in enumerate(items):
            item_shingles, matches = count_shingles(item), []
            for start in range(max(len(words) - len(item), 0) + 1):
                window = words[start : start + len(item)]
                window_shingles = count_shingles(window)
                if (
                    item_shingles.keys().isdisjoint(window_shingles)
                    or 100 * window_shingles.total()
                    < config.percent * item_shingles.total()
                ):
                    continue
                intersection = sum_weights(window_shingles & item_shingles)
                union = sum_weights(window_shingles | item_shingles)
                hamming_distance = (
                    reference_simhash(window) ^ reference_simhash(item)
                ).bit_count()
                if (
                    100 * intersection >= config.percent * union
                    and hamming_distance <= config.radius
                ):
                    matches.append((-intersection / union, start))
            if matches:
                yield doc_id, item_id, min(matches)[1], min(
                    len(item), len(words)
                ), -min(matches)[0]


def test_report_flags_only_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        f" {' '.join(tokenize_words(row.text))} "
        for row in read_corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    normalized_rows = [
        (doc_id, f" {' '.join(tokenize_words(text))} ") for doc_id, text in rows
    ]
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in normalized_rows
    ]
    assert any(flag for _, flag in expected)
    assert_rows_equal(
        benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"), expected
    )


@pytest.mark.parametrize(
    "match", [MatchConfig(), MatchConfig(shingle_words=2, percent=50, radius=7)]
)
def test_leaks_match_brute_force_reference(documents, frame, match):
    rng = random.Random(1)
    boilerplate = sample_words(rng, 12)
    items = [sample_words(rng, size) for size in (5, 9, 20, 20, 45, 70)] + [
        boilerplate + sample_words(rng, 8) for _ in range(3)
    ]
    items.append(sample_words(rng, 3) * 6)
    rows = [(0, " ".join(boilerplate + sample_words(rng, 20)))]
    for doc_id in range(1, 90):
        leaked_words = [
            word
            for item in rng.sample(items, 2)
            for word in apply_random_edits(rng, item, rng.randint(0, 2))
        ]
        prefix = sample_words(rng, rng.choice([0, 30, 69, 70, 130]))
        suffix = sample_words(rng, doc_id % 3)
        rows.append((doc_id, " ".join(prefix + leaked_words + suffix)))
    # Add truncated items, both as standalone documents and as the final segment of a longer document.
    truncated_items = [
        part
        for item in items
        for num_dropped in (1, 3, 8)
        for part in (item[num_dropped:], item[:-num_dropped])
    ]
    rows += enumerate(
        (
            " ".join(sample_words(rng, prefix_len) + part)
            for part in truncated_items
            for prefix_len in (0, 70)
        ),
        start=90,
    )
    benchmark_df = frame(
        BENCHMARK_SCHEMA, [(i, " ".join(item), None) for i, item in enumerate(items)]
    )
    expected = list(reference_contamination(rows, items, match))
    assert any(similarity < 1 for *_, similarity in expected)
    assert_rows_equal(
        find_leaks(documents(rows), benchmark_df, match).drop("text_hash"), expected
    )


def test_removes_leaks_regardless_of_formatting_and_keeps_edge_case_rows(
    documents, frame
):
    rng = random.Random(2)
    item = sample_words(rng, 15)
    items = [" ".join(item), " ".join(item).upper(), None, "", "twice the same row"]
    benchmark_df = frame(
        BENCHMARK_SCHEMA,
        [(i or None, text, "clash") for i, text in enumerate(items)] * 2,
    )
    contaminated_rows = [
        (1, " ".join(sample_words(rng, 50_000) + item)),
        (None, ",\n".join(item).title()),
        (900_004, " ".join(item)),
    ]
    docs_df = documents(make_edge_case_documents() + contaminated_rows * 2)
    assert_rows_equal(
        remove_contaminated(docs_df, benchmark_df),
        with_conflicting_columns(make_edge_case_documents()),
    )
    flagged_df = flag_contaminated(docs_df, benchmark_df).where("contaminated")
    expected = [(1, 1, 1, 50_000), (None, 1, 1, 0), (900_004, 1, 1, 0)] * 2
    assert_rows_equal(
        flagged_df.select("doc_id", "n_items", "item_id", "first_word"), expected
    )


def test_detects_document_covering_most_of_an_item(documents, frame):
    item = sample_words(random.Random(3), 44)
    docs_df = documents(
        [(1, " ".join(item[:-2])), (2, " ".join(item[1:])), (3, " ".join(item[:20]))]
    )
    leaks_df = find_leaks(docs_df, frame(BENCHMARK_SCHEMA, [(7, " ".join(item), None)]))
    assert_rows_equal(
        leaks_df.drop("text_hash"), [(1, 7, 0, 42, 38 / 40), (2, 7, 0, 43, 39 / 40)]
    )


def test_handles_empty_documents_or_benchmark(documents, frame):
    text = "one two three four five six"
    assert flag_contaminated(
        documents([]), frame(BENCHMARK_SCHEMA, [(1, text, None)])
    ).isEmpty()
    flagged_df = flag_contaminated(documents([(1, text)]), frame(BENCHMARK_SCHEMA, []))
    assert_rows_equal(flagged_df, [(1, False, 0, None, None, None, None)])


@pytest.mark.parametrize("radius", [0, 5, 11, 12])
def test_index_and_probe_keys_overlap_within_hamming_radius(frame, radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(60) for _ in range(2000)]
    pairs = [
        (bits, bits ^ sum(1 << bit for bit in rng.sample(range(60), radius)))
        for bits in fingerprints
    ]
    keys_overlap = arrays_overlap(
        simhash.index_keys("one", radius), simhash.probe_keys("other")
    )
    assert frame("one BIGINT, other BIGINT", pairs).where(keys_overlap).count() == len(
        pairs
    )
