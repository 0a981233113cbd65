"""K-means clustering on the ``embedding`` column, which must contain valid vectors."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tabsync.search.matrices import (
    sample_distinct_vectors,
    squared_norms,
    sum_over_batches,
    to_matrix,
    to_list_array,
)

SEEDS_PER_CLUSTER = 16
_SEED_TRIALS = 4
_SAMPLE_PASSES = 5
_ASSIGNMENT_BATCH_SIZE = 1_024

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Clustering:
    """K-means model. Vectors are assigned to the nearest of ``centres``; ``means`` are the resulting cluster means."""

    centres: np.ndarray
    means: np.ndarray
    converged: bool = True

    @classmethod
    def fit(
        cls,
        vectors_df: DataFrame,
        num_clusters: int,
        tolerance: float = 0.02,
        max_passes: int = 100,
    ) -> Clustering:
        """Fit a k-means model with up to ``num_clusters`` clusters.

        Centroids are initialized from a hash-based sample of ``SEEDS_PER_CLUSTER`` distinct vectors per cluster.
        Each pass then scans all vectors, until the fraction reassigned to another cluster is at most ``tolerance``.
        If that does not happen within ``max_passes``, a warning is logged and ``converged`` is False.
        """
        sample = sample_distinct_vectors(vectors_df, num_clusters * SEEDS_PER_CLUSTER)
        if not len(sample):
            return cls(sample, sample)
        previous = None
        centres = _init_centroids(sample, num_clusters)
        for _ in range(max_passes):
            totals = sum_over_batches(
                vectors_df, partial(_compute_cluster_totals, centres, previous)
            )
            num_vectors = totals[:, -2].sum()
            num_reassigned = totals[:, -1].sum()
            if previous is not None and num_reassigned <= tolerance * num_vectors:
                return cls(previous, centres)
            previous = centres
            centres = _compute_cluster_means(totals, centres)
        _log.warning("the clusters had not settled after %d passes", max_passes)
        return cls(previous, centres, converged=False)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> Clustering:
        """Load a model from a DataFrame produced by :meth:`to_frame`."""
        table = model_df.toArrow().sort_by("cluster_no")
        return cls(to_matrix(table["centre"]), to_matrix(table["mean"]))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame with one row per cluster, for persistence."""
        cluster_ids = np.arange(len(self.centres), dtype=np.int32)
        return spark.createDataFrame(
            pa.table(
                {
                    "cluster_no": cluster_ids,
                    "centre": to_list_array(self.centres),
                    "mean": to_list_array(self.means),
                }
            )
        )

    def assign(self, vectors_df: DataFrame) -> DataFrame:
        """Add each vector's ``cluster_no`` and its squared ``distance`` to that cluster's mean."""

        @arrow_udf("cluster_no INT, distance DOUBLE")
        def predict_cluster(embeddings: pa.Array) -> pa.Array:
            matrix = to_matrix(embeddings)
            labels = _assign_clusters(matrix, self.centres)
            distances = squared_norms(matrix - self.means[labels])
            return pa.StructArray.from_arrays(
                [labels.astype(np.int32), distances], ["cluster_no", "distance"]
            )

        return vectors_df.withColumn("_member", predict_cluster("embedding")).select(
            *vectors_df.columns, "_member.*"
        )


def compute_centroid_scores(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance from each row to each centroid, minus the row's squared norm."""
    return squared_norms(centres) - 2 * (matrix @ centres.T)


def _assign_clusters(matrix: np.ndarray, centres: np.ndarray) -> np.ndarray:
    chunks = np.array_split(matrix, 1 + len(matrix) // _ASSIGNMENT_BATCH_SIZE)
    return np.concatenate(
        [compute_centroid_scores(chunk, centres).argmin(axis=1) for chunk in chunks]
    )


def _compute_cluster_totals(
    centres: np.ndarray, previous: np.ndarray | None, matrix: np.ndarray
) -> np.ndarray:
    """Return each cluster's vector sum, vector count and number of vectors reassigned relative to ``previous``."""
    labels = _assign_clusters(matrix, centres)
    is_reassigned = (
        np.zeros(len(matrix))
        if previous is None
        else labels != _assign_clusters(matrix, previous)
    )
    totals = np.zeros((len(centres), matrix.shape[1] + 2))
    for label in np.unique(labels):
        in_cluster = labels == label
        totals[label] = np.append(
            matrix[in_cluster].sum(axis=0),
            [in_cluster.sum(), is_reassigned[in_cluster].sum()],
        )
    return totals


def _compute_cluster_means(totals: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster. Empty clusters keep their current centroid."""
    counts = totals[:, -2:-1]
    return np.where(counts > 0, totals[:, :-2] / np.maximum(counts, 1), centres)


def _init_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Initialize centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007) and refine them on the sample."""
    if len(sample) <= num_clusters:
        return sample
    rng = np.random.default_rng(0)
    sq_norms = squared_norms(sample)
    seed_indices = [0]
    min_distances = squared_norms(sample - sample[0])
    while len(seed_indices) < num_clusters and min_distances.sum() > 0:
        candidates = rng.choice(
            len(sample), _SEED_TRIALS, p=min_distances / min_distances.sum()
        )
        distances = np.maximum(
            compute_centroid_scores(sample, sample[candidates]) + sq_norms[:, None], 0
        )
        candidate_min_distances = np.minimum(distances, min_distances[:, None])
        best_idx = candidate_min_distances.sum(axis=0).argmin()
        seed_indices.append(candidates[best_idx])
        min_distances = candidate_min_distances[:, best_idx]
    centres = sample[seed_indices]
    for _ in range(_SAMPLE_PASSES):
        centres = _compute_cluster_means(
            _compute_cluster_totals(centres, None, sample), centres
        )
    return centres
