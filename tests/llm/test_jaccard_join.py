"""Tests for the Jaccard similarity join, checked against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tabsync.llm import signature_tree
from tabsync.llm.jaccard_join import (
    cluster_near_duplicates,
    remove_near_duplicates,
    find_similar_pairs,
)
from tabsync.llm.queries import SQL_FOLDER, similar_documents
from tabsync.llm.shingle_sets import (
    SimilarityConfig,
    compute_blocking_keys,
    compute_shingle_sets,
)
from tabsync.plans.statements import load_sql
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.texts import (
    apply_random_edits,
    make_edge_case_documents,
    sample_words,
    with_conflicting_columns,
)


def reference_shingles(text, size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def reference_similar_pairs(texts, config):
    sets = [reference_shingles(text, config.words) for text in texts]
    return [
        (left, right)
        for left, right in combinations(range(len(sets)), 2)
        if (overlap := len(sets[left] & sets[right]))
        and 100 * overlap
        >= config.percent * (len(sets[left]) + len(sets[right]) - overlap)
    ]


def reference_connected_components(num_nodes, edges):
    components = [frozenset([node]) for node in range(num_nodes)]
    for left, right in edges:
        merged = components[left] | components[right]
        for node in merged if components[left] is not components[right] else ():
            components[node] = merged
    return components


def families(seed, count):
    """Generate texts of varied length near the similarity threshold, using chained edits and shared boilerplate."""
    rng = random.Random(seed)
    boilerplate = sample_words(rng, 100)
    texts = [
        sample_words(rng, size) for size in (1, 3, 6, 9, 12, 20, 35, 60, 100, 170, 300)
    ]
    texts += [
        boilerplate + sample_words(rng, rng.randint(5, 40)) for _ in range(count // 4)
    ]
    while len(texts) < count:
        parent = rng.choice(texts)
        texts.append(
            apply_random_edits(rng, parent, rng.randint(0, 2))[
                rng.randint(0, len(parent) // 8) :
            ]
        )
    return [" ".join(words) for words in texts]


def test_report_matches_reference_sql(spark, on_every_dataset):
    sql = load_sql("jaccard_components", SQL_FOLDER)
    on_every_dataset(
        lambda data_dir: assert_matches_sql(
            similar_documents(spark, data_dir), sql, data_dir
        )
    )


@pytest.mark.parametrize(
    ("similarity", "tile_size"),
    [(SimilarityConfig(4, 85), 2), (SimilarityConfig(5, 80), 128)],
)
def test_components_match_brute_force_reference(documents, similarity, tile_size):
    texts = families(similarity.words, 500)
    rows = [
        *zip(random.Random(1).sample(range(500), 500), texts, strict=True),
        *make_edge_case_documents(),
    ]
    components = reference_connected_components(
        len(rows), reference_similar_pairs([text for _, text in rows], similarity)
    )
    expected = [
        (
            doc_id,
            len(reference_shingles(text, similarity.words)),
            min({rows[node][0] for node in component} - {None}, default=None),
            len(component),
        )
        for (doc_id, text), component in zip(rows, components, strict=True)
    ]
    assert_rows_equal(
        cluster_near_duplicates(documents(rows), similarity, tile_size).drop(
            "text_hash", "kept"
        ),
        expected,
    )


def test_lists_each_similar_pair_of_distinct_sets_once(documents):
    texts = [text for text in families(9, 400) if text]
    sets = [reference_shingles(text, 5) for text in texts]
    set_ids = list(map(sets.index, sets))
    edges = {
        tuple(sorted(set_ids[node] for node in edge))
        for edge in reference_similar_pairs(texts, SimilarityConfig())
    }
    pairs_df, membership_df = find_similar_pairs(
        documents(list(enumerate(texts))), tile_size=8
    )
    assert_rows_equal(membership_df, enumerate(set_ids))
    assert_rows_equal(
        pairs_df,
        [
            (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
            for a, b in edges
            if a != b
        ],
    )


def test_keeps_one_document_from_large_cluster(documents):
    rng = random.Random(3)
    original = sample_words(rng, 150)
    near_duplicates = [
        (i, " ".join(apply_random_edits(rng, original, 1))) for i in range(1500)
    ]
    expected = [
        near_duplicates[0],
        *(set(make_edge_case_documents()) - {(None, "twice the same row")}),
    ]
    assert_rows_equal(
        remove_near_duplicates(documents(near_duplicates + make_edge_case_documents())),
        with_conflicting_columns(expected),
    )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(1, 50),
        SimilarityConfig(2, 70),
        SimilarityConfig(4, 85),
        SimilarityConfig(3, 100),
    ],
)
def test_similar_sets_share_blocking_key_after_dropping_spare_keys(similarity):
    texts = families(similarity.percent, 600)
    sets = compute_shingle_sets(pa.array(texts), similarity.words)
    retained_keys = [set() for _ in texts]
    for lower_band in (False, True):
        keys, spare_counts = compute_blocking_keys(sets, similarity, lower_band)
        for doc_keys, row, spare_count in zip(
            retained_keys, keys.rows(), spare_counts, strict=True
        ):
            doc_keys.update(sorted(row.tolist())[spare_count:])
    edges = reference_similar_pairs(texts, similarity)
    assert edges
    assert all(retained_keys[left] & retained_keys[right] for left, right in edges)


@pytest.mark.parametrize("bits_per_token", [0, 1, 16])
def test_signature_tree_preserves_components_despite_bit_collisions(
    monkeypatch, bits_per_token
):
    monkeypatch.setattr(signature_tree, "_BITS_PER_TOKEN", bits_per_token)
    texts = [text for text in families(5, 300) if text]
    sets = compute_shingle_sets(pa.array(texts), 4)
    labels = np.arange(len(texts))
    all_mask = np.ones(len(texts), bool)
    edges = reference_similar_pairs(texts, SimilarityConfig(4, 85))
    cross_edges = [(left, right) for left, right in edges if (left + right) % 2]
    for is_left, is_right, expected in (
        (all_mask, all_mask, edges),
        (labels % 2 == 0, labels % 2 == 1, cross_edges),
    ):
        actual = [
            edge[:2]
            for edge in signature_tree.find_similarity_edges(
                sets, labels, is_left, is_right, 85, every_link=False
            )
        ]
        components = reference_connected_components(len(texts), expected)
        assert reference_connected_components(len(texts), actual) == components
        assert len(actual) == len(texts) - len(set(components))
