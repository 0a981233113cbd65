"""Tests for nearest-neighbour search, the IVF index and the vector store using synthetic vectors."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tabsync.errors import MissingTableError
from tabsync.search import neighbours
from tabsync.search.cell_index import IvfIndex
from tabsync.search.clustering import Clustering
from tabsync.search.matrices import to_list_array
from tabsync.search.projection import Projection
from tabsync.search.tiles import search_tile
from tabsync.sinks.tables import SnapshotTable
from tabsync.sinks.vector_store import VectorStore
from tests.comparing import assert_rows_equal


@pytest.fixture
def vectors(frame):
    def build(id_column, matrix, families=None):
        rows = zip(
            range(len(matrix)),
            matrix.tolist(),
            families or [None] * len(matrix),
            strict=True,
        )
        return frame(
            f"{id_column} BIGINT, embedding ARRAY<FLOAT>, family STRING", list(rows)
        )

    return build


def brute_force_knn(queries, items, k, families=None):
    for query_id, vector in enumerate(queries.astype(float)):
        distances = np.floor(((items - vector) ** 2).sum(axis=1) * 1e6 + 0.5) / 1e6
        candidate_ids = [
            item_id
            for item_id in range(len(items))
            if not families or families[item_id] != families[query_id]
        ]
        for rank, item_id in enumerate(
            sorted(candidate_ids, key=distances.__getitem__)[:k], start=1
        ):
            yield query_id, rank, item_id, distances[item_id]


@pytest.mark.parametrize("offset", [0, 1e6], ids=["near zero", "far from zero"])
def test_search_is_exact_with_many_tiles_and_ties(vectors, monkeypatch, offset):
    monkeypatch.setattr(neighbours, "BROADCAST_VECTOR_BYTES", 0)
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 16)
    rng = np.random.default_rng(0)
    queries, items = (
        (rng.integers(0, 3, (num_rows, 4)) / 8 + offset).astype(np.float32)
        for num_rows in (40, 150)
    )
    result_df = neighbours.find_nearest_neighbours(
        vectors("query_id", queries), vectors("item_id", items), 5, width=4
    )
    assert_rows_equal(result_df, brute_force_knn(queries, items, 5))


@pytest.mark.parametrize(
    "sizes", [(40, 150), (150, 40)], ids=["few queries", "few items"]
)
def test_larger_side_is_not_shuffled_when_smaller_side_is_broadcast(
    spark, vectors, sizes
):
    rng = np.random.default_rng(0)
    queries, items = (
        (rng.integers(0, 3, (num_rows, 4)) / 8).astype(np.float32) for num_rows in sizes
    )
    result_df = neighbours.find_nearest_neighbours(
        vectors("query_id", queries), vectors("item_id", items), 5, width=4
    )
    _, search_node, child_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("MapInArrow")
    )
    assert search_node and "Exchange" not in child_plan
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert_rows_equal(result_df, brute_force_knn(queries, items, 5))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize(("scale", "offset"), [(1, 0), (1e-3, 0), (1, 1e3), (2**70, 0)])
def test_single_precision_does_not_change_results(scale, offset):
    def make_table(id_column, matrix):
        families = pa.nulls(len(matrix), pa.string())
        return pa.table(
            {
                id_column: range(len(matrix)),
                "embedding": to_list_array(matrix),
                "family": families,
            }
        )

    rng = np.random.default_rng(2)
    queries, items = (
        rng.integers(-512, 512, (num_rows, 16)) / 128 * scale + offset
        for num_rows in (200, 3_000)
    )
    queries, items = queries.astype(np.float32), items.astype(np.float32)
    items[::3] = queries[::5] = queries[0]
    result = search_tile(
        make_table("query_id", queries), make_table("item_id", items), 3, width=16
    )
    expected = [
        (query_id, item_id, distance)
        for query_id, _, item_id, distance in brute_force_knn(queries, items, 3)
    ]
    assert sorted(zip(*result.to_pydict().values(), strict=True)) == sorted(expected)


def test_results_are_not_padded_when_k_exceeds_item_count(vectors):
    items = np.array([[0, 0], [1, 0], [0, 1], [3, 4]], np.float32)
    result_df = neighbours.find_nearest_neighbours(
        vectors("query_id", np.array([[3.0, 3.0]])),
        vectors("item_id", items),
        25,
        width=2,
    )
    assert_rows_equal(
        result_df, [(0, 1, 3, 1), (0, 2, 1, 13), (0, 3, 2, 13), (0, 4, 0, 18)]
    )


def test_index_maintains_recall_on_unclustered_data_with_duplicates_and_skewed_families(
    spark, vectors, tmp_path
):
    matrix = np.random.default_rng(1).normal(size=(1_500, 12)).astype(np.float32)
    matrix[::3] = matrix[0]
    matrix[1::3] += 8
    families = ["hot" if n % 3 == 1 else str(n // 30) for n in range(len(matrix))]
    queries_df = vectors("query_id", matrix, families)
    IvfIndex(spark, str(tmp_path)).build(vectors("item_id", matrix, families))

    index = IvfIndex(spark, str(tmp_path))
    assert_rows_equal(
        index.items().select("item_id"), [(item_id,) for item_id in range(len(matrix))]
    )
    result_rows = index.search(queries_df, k=3).collect()
    kth_distances = {
        query_id: distance
        for query_id, _, _, distance in brute_force_knn(matrix, matrix, 3, families)
    }
    assert len(result_rows) == 3 * len(matrix)
    assert all(families[row.item_id] != families[row.query_id] for row in result_rows)
    recall = np.mean(
        [row.distance <= kth_distances[row.query_id] for row in result_rows]
    )
    assert recall >= 0.9 and index.recall(queries_df, k=3) == pytest.approx(recall)


def test_shuffle_size_does_not_grow_with_probe_count(spark, vectors, tmp_path):
    def get_shuffle_write_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    matrix = np.random.default_rng(3).normal(size=(900, 768)).astype(np.float32)
    index = IvfIndex(spark, str(tmp_path))
    queries_df = vectors("query_id", matrix)
    index.build(vectors("item_id", matrix))
    bytes_before = get_shuffle_write_bytes()
    assert_rows_equal(
        index.search(queries_df, k=3, probes=15), brute_force_knn(matrix, matrix, 3)
    )
    assert matrix.nbytes < get_shuffle_write_bytes() - bytes_before < 3 * matrix.nbytes


def test_clustering_reports_non_convergence(vectors, caplog):
    items_df = vectors("item_id", np.random.default_rng(1).normal(size=(300, 4)))
    assert not Clustering.fit(items_df, 8, tolerance=0, max_passes=2).converged
    assert "had not settled" in caplog.text


def test_rare_vectors_get_own_clusters_despite_many_duplicates(
    spark, vectors, tmp_path
):
    items_df = vectors("item_id", np.vstack([np.zeros((2_000, 5)), np.eye(5)]))
    model_table = SnapshotTable(spark, str(tmp_path)).publish(
        Clustering.fit(items_df, 32).to_frame(spark)
    )
    assigned_df = Clustering.from_frame(model_table.read()).assign(items_df)
    assert_rows_equal(
        assigned_df.selectExpr("count(DISTINCT cluster_no)", "max(distance)"), [(6, 0)]
    )


def test_saved_projection_applies_to_new_vectors(spark, vectors, tmp_path):
    collinear_df = vectors(
        "item_id", np.array([[1e6 + step, 5, 0] for step in (-1, 0, 1)])
    )
    model_table = SnapshotTable(spark, str(tmp_path)).publish(
        Projection.fit(collinear_df, 3, 2).to_frame(spark)
    )
    row = (
        Projection.from_frame(model_table.read())
        .apply(vectors("query_id", np.array([[1e6 + 3, 5, 4]])))
        .first()
    )
    assert [abs(row.reduced[0]), row.reduced[1], row.residual] == pytest.approx(
        [3, 0, 16]
    )


def test_adding_new_ids_does_not_rewrite_existing_rows(spark, frame, tmp_path):
    schema = "doc_id INT, embedding ARRAY<FLOAT>"
    store = VectorStore(spark, str(tmp_path), ["doc_id"], width=1)
    store.save(frame(schema, [(1, [1]), (2, [2])]))
    store.add(frame(schema, [(3, [3])]))
    assert_rows_equal(store.load(), [(1, [1]), (2, [2]), (3, [3])])
    assert spark.read.parquet(f"{tmp_path}/rows-*").count() == 3


def test_store_rejects_invalid_vectors_and_model_mismatch(spark, frame, tmp_path):
    schema = "doc_id INT, embedding ARRAY<DOUBLE>"
    store = VectorStore(spark, str(tmp_path), ["doc_id"], width=2, model="first")
    with pytest.raises(MissingTableError):
        store.load()
    store.save(frame(schema, [(0, [9, 9])]))
    store.save(
        frame(
            schema,
            [
                (1, [1, 2]),
                (2, None),
                (3, [1]),
                (4, [1, math.nan]),
                (5, [1, None]),
                (6, [0, 0]),
            ],
        )
    )
    store.add(frame(schema, [(6, [3, 4]), (7, [1, 1e300])]))
    assert_rows_equal(store.load(), [(1, [1, 2]), (6, [3, 4])])
    assert_rows_equal(
        store.refused().select("doc_id", "refusal"),
        [
            (2, "no_vector"),
            (3, "wrong_width"),
            (4, "not_finite"),
            (5, "null_value"),
            (7, "not_finite"),
        ],
    )
    with pytest.raises(ValueError, match="was saved with"):
        VectorStore(spark, str(tmp_path), ["doc_id"], width=2, model="second").load()
