"""Tests that validate approximate search, clustering and projection against brute-force NumPy baselines."""

from collections import defaultdict

import numpy as np
import pytest

from tabsync.plans.retrieval import queries
from tabsync.schemas import EMBEDDING_DIM
from tests.row_by_row import table


def load_valid_embeddings(data_dir, table_name, id_column):
    vectors = {
        row[id_column]: np.array(row["embedding"] or [], dtype=float)
        for row in table(data_dir, table_name)
    }
    return {
        id_: v
        for id_, v in vectors.items()
        if len(v) == EMBEDDING_DIM and np.isfinite(v).all()
    }


def assert_high_recall(result_rows, true_distances, k):
    """Assert valid rankings and recall@k of at least 90%, given ``true_distances[query_id][item_id]``."""
    results_by_query, hits = defaultdict(list), 0
    for query_id, *rest in result_rows:
        results_by_query[query_id].append(rest)
    assert set(results_by_query) == {
        query_id for query_id, candidates in true_distances.items() if candidates
    }
    for query_id, rows in results_by_query.items():
        ranks, item_ids, distances = zip(*sorted(rows), strict=True)
        true_top_k = sorted(true_distances[query_id].values())[:k]
        assert ranks == tuple(range(1, len(true_top_k) + 1))
        assert len(set(item_ids)) == len(item_ids)
        assert distances == pytest.approx(
            [true_distances[query_id][item_id] for item_id in item_ids], abs=1e-6
        )
        assert list(zip(distances, item_ids, strict=True)) == sorted(
            zip(distances, item_ids, strict=True)
        )
        hits += sum(distance <= true_top_k[-1] + 1e-6 for distance in distances)
    assert hits >= 0.9 * len(result_rows)


def test_approx_knn_search_has_at_least_90_percent_recall(spark, data_dir):
    doc_vectors = load_valid_embeddings(data_dir, "doc_vectors", "doc_id")
    true_distances = {
        question_id: {
            doc_id: ((query_vector - doc_vector) ** 2).sum()
            for doc_id, doc_vector in doc_vectors.items()
        }
        for question_id, query_vector in load_valid_embeddings(
            data_dir, "questions", "question_id"
        ).items()
    }
    assert_high_recall(
        queries.approx_knn_search(spark, data_dir).collect(), true_distances, 25
    )


def test_similar_tables_returns_nearest_docs_from_other_tables(spark, data_dir):
    source_tables = {
        row["doc_id"]: row["source_table"] for row in table(data_dir, "doc_vectors")
    }
    doc_vectors = {
        doc_id: v
        for doc_id, v in load_valid_embeddings(
            data_dir, "doc_vectors", "doc_id"
        ).items()
        if source_tables[doc_id] is not None
    }
    true_distances = {
        doc_id: {
            other_id: ((query_vector - v) ** 2).sum()
            for other_id, v in doc_vectors.items()
            if source_tables[other_id] != source_tables[doc_id]
        }
        for doc_id, query_vector in doc_vectors.items()
    }
    assert_high_recall(
        queries.similar_tables(spark, data_dir).collect(), true_distances, 3
    )


def test_clustering_converges_with_enough_clusters_and_low_inertia(spark, data_dir):
    doc_vectors = load_valid_embeddings(data_dir, "doc_vectors", "doc_id")
    result_rows = queries.cluster_vectors(spark, data_dir).collect()
    assert sorted(row.doc_id for row in result_rows) == sorted(doc_vectors)
    if not result_rows:
        return
    vectors = np.array([doc_vectors[row.doc_id] for row in result_rows])
    labels = np.array([row.cluster_no for row in result_rows])
    unique_labels = np.unique(labels)
    centroid_distances = np.array(
        [
            ((vectors - vectors[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in unique_labels
        ]
    )
    assigned_distances = centroid_distances[
        np.searchsorted(unique_labels, labels), np.arange(len(result_rows))
    ]
    distinct_count = len(np.unique(vectors, axis=0))
    assert set(unique_labels) <= set(range(32)) and len(unique_labels) >= 0.75 * min(
        32, distinct_count
    )
    assert [row.distance for row in result_rows] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= centroid_distances.min(axis=0)) >= 0.95
    assert len(np.unique(np.column_stack([vectors, labels]), axis=0)) == distinct_count
    assert (
        assigned_distances.sum() <= 0.5 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


def test_projection_error_matches_truncated_svd(spark, data_dir):
    doc_vectors = load_valid_embeddings(data_dir, "doc_vectors", "doc_id")
    result_rows = queries.compress_vectors(spark, data_dir).collect()
    assert sorted(row.doc_id for row in result_rows) == sorted(doc_vectors)
    if not result_rows:
        return
    vectors = np.array([doc_vectors[row.doc_id] for row in result_rows])
    centred = vectors - vectors.mean(axis=0)
    reduced = np.array([row.reduced for row in result_rows])
    residuals = np.array([row.residual for row in result_rows])
    assert reduced.shape == (len(result_rows), 32)
    assert (reduced**2).sum(axis=1) + residuals == pytest.approx(
        (centred**2).sum(axis=1)
    )
    assert residuals.sum() == pytest.approx(
        (np.linalg.svd(centred, compute_uv=False)[32:] ** 2).sum(), abs=1e-6
    )
    assert np.count_nonzero(reduced.any(axis=0)) == min(
        32, np.linalg.matrix_rank(centred)
    )
    assert len(
        np.unique(np.column_stack([vectors, reduced, residuals]), axis=0)
    ) == len(np.unique(vectors, axis=0))
