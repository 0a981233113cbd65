"""Persistent storage for texts and their fixed-dimension embeddings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull

from tabsync.functions.vectors import vector_validation_error
from tabsync.schemas import EMBEDDING_DIM
from tabsync.sinks.tables import SnapshotTable


class VectorStore:
    """A table keyed by the ``ids`` columns, with a ``width``-dimensional ``embedding`` generated by ``model``.

    Invalid vectors are never padded or truncated. Their rows are quarantined with the reason in ``refusal``. If
    the input has an ``error`` column, its value takes precedence as the reason.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ids: Sequence[str],
        width: int = EMBEDDING_DIM,
        model: str | None = None,
    ) -> None:
        self._table = SnapshotTable(spark, path)
        self._ids = list(ids)
        self.width = width
        self._identity = {"width": width, "model": model}

    def exists(self) -> bool:
        """Return whether the store has been saved."""
        return self._table.exists()

    def save(self, df: DataFrame) -> None:
        """Overwrite the store with ``df``."""
        self._table.publish(self._screened(df), **self._identity)

    def add(self, df: DataFrame) -> None:
        """Upsert ``df`` into the existing store by id.

        If all ids are new, the rows are appended without rewriting existing data.
        """
        stored_df = self._stored()
        ids_df = df.select(*self._ids)
        if stored_df.join(ids_df, self._ids, "left_semi").isEmpty():
            self._table.extend(self._screened(df))
        else:
            unchanged_df = stored_df.join(ids_df, self._ids, "left_anti")
            self._table.publish(
                self._screened(df).unionByName(unchanged_df), **self._identity
            )

    def load(self) -> DataFrame:
        """Return the valid rows. Raises if the store is missing or was saved with a different width or model."""
        return self._stored().where(isnull("refusal")).drop("refusal")

    def refused(self) -> DataFrame:
        """Return the quarantined rows."""
        return self._stored().where(isnotnull("refusal"))

    def _stored(self) -> DataFrame:
        snapshot = self._table.latest()
        if snapshot.properties != self._identity:
            raise ValueError(
                f"the store was saved with {snapshot.properties}, not {self._identity}"
            )
        return snapshot.read()

    def _screened(self, df: DataFrame) -> DataFrame:
        validation_error = vector_validation_error("embedding", self.width)
        reject_reason = (
            coalesce("error", validation_error)
            if "error" in df.columns
            else validation_error
        )
        float32_df = df.withColumn("embedding", col("embedding").cast("array<float>"))
        return float32_df.withColumn("refusal", reject_reason).drop("error")
