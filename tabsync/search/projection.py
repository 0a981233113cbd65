"""Principal component analysis (PCA) of an ``embedding`` column of valid vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tabsync.search.matrices import (
    squared_norms,
    sum_over_batches,
    to_matrix,
    to_list_array,
)

# Components that explain less than this fraction of the total variance are floating-point noise.
_VARIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class Projection:
    """A PCA model: the ``mean``, orthonormal components (``directions``) and unnormalized variances (``spreads``)."""

    mean: np.ndarray
    directions: np.ndarray
    spreads: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, width: int, reduced_width: int) -> Projection:
        """Fit the top ``reduced_width`` components in one pass that aggregates a ``width`` by ``width`` matrix."""
        first_row = vectors.select("embedding").first()
        if first_row is None:
            return cls(
                np.zeros(width), np.eye(reduced_width, width), np.zeros(reduced_width)
            )
        # Shift by an arbitrary input vector to keep the sums small when the data is far from zero.
        origin = np.array(first_row["embedding"])

        def compute_moments(matrix: np.ndarray) -> np.ndarray:
            augmented = np.column_stack([matrix - origin, np.ones(len(matrix))])
            return augmented.T @ augmented

        moments = sum_over_batches(vectors, compute_moments)
        products = moments[:-1, :-1]
        sums = moments[-1, :-1]
        count = moments[-1, -1]
        eigenvalues, eigenvectors = np.linalg.eigh(
            products - np.outer(sums, sums) / count
        )
        top_eigenvalues = eigenvalues[::-1][:reduced_width]
        top_eigenvalues = np.where(
            top_eigenvalues > _VARIANCE_TOLERANCE * eigenvalues.sum(),
            top_eigenvalues,
            0,
        )
        return cls(
            origin + sums / count,
            eigenvectors.T[::-1][:reduced_width].copy(),
            top_eigenvalues,
        )

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> Projection:
        """Load a projection from a DataFrame created by :meth:`to_frame`."""
        row = model_df.first()
        return cls(
            np.array(row["mean"]), np.array(row["directions"]), np.array(row["spreads"])
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the projection to a single-row DataFrame."""
        return spark.createDataFrame(
            pa.table({name: [values.tolist()] for name, values in vars(self).items()})
        )

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add each vector's projected coordinates (``reduced``) and squared reconstruction error (``residual``)."""
        mean = self.mean
        components = self.directions * (self.spreads > 0)[:, None]

        @arrow_udf("reduced ARRAY<DOUBLE>, residual DOUBLE")
        def project(embeddings: pa.Array) -> pa.Array:
            centred = to_matrix(embeddings) - mean
            # Multiply row by row so that results do not depend on a vector's position in the batch.
            reduced = np.matvec(components, centred)
            residual = np.maximum(squared_norms(centred) - squared_norms(reduced), 0)
            return pa.StructArray.from_arrays(
                [to_list_array(reduced), residual], ["reduced", "residual"]
            )

        return vectors.withColumn("_projected", project("embedding")).select(
            *vectors.columns, "_projected.*"
        )
