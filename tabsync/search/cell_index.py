"""Persistent inverted file (IVF) index for approximate nearest neighbour search.

Items are clustered into cells, and each query is compared only with the items in its nearest cells. The index
stores every item, and the number of cells grows with the square root of the item count.
Queries and items must have the columns described in :mod:`tabsync.search.neighbours` and valid embeddings.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
    when,
)

from tabsync.runtime import checkpoint_with_metrics, limit_arrow_batch_size
from tabsync.search.clustering import Clustering, compute_centroid_scores
from tabsync.search.matrices import pack_vector, to_matrix, to_list_array
from tabsync.search.neighbours import (
    find_nearest_neighbours,
    find_nearest_in_cells,
    with_family,
)
from tabsync.search.tiles import encode_families
from tabsync.sinks.tables import SnapshotTable

# K-means has converged once a full pass reassigns at most this fraction of the items to another cell.
_CONVERGENCE_THRESHOLD = 0.05
_ROUTING_BATCH_SIZE = 1_024


class IvfIndex:
    """IVF index stored under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._items = SnapshotTable(spark, f"{path}/items")
        self._cells = SnapshotTable(spark, f"{path}/cells")

    def build(self, items_df: DataFrame) -> None:
        """Cluster ``items_df`` and write it grouped by cell, so searches can skip the cells they do not probe."""
        items_df = with_family(items_df).select(
            "item_id", "family", pack_vector("embedding").alias("embedding")
        )
        items_df, metrics = checkpoint_with_metrics(limit_arrow_batch_size(items_df))
        centres = Clustering.fit(
            items_df, max(math.isqrt(metrics["rows"]) // 2, 1), _CONVERGENCE_THRESHOLD
        ).means
        assigned_df = (
            Clustering(centres, centres)
            .assign(items_df)
            .selectExpr("cluster_no AS cell", *items_df.columns)
        )
        items_snapshot = self._items.publish(
            assigned_df.hint("rebalance", "cell").sortWithinPartitions("cell")
        )
        cell_stats_df = self._spark.createDataFrame(
            _CellStats.describe(items_snapshot.read(), centres).table
        )
        self._cells.publish(cell_stats_df.coalesce(1), items=items_snapshot.version)

    def items(self) -> DataFrame:
        """Return the indexed items with their assigned ``cell``."""
        return self._items.at(self._cells.latest().properties["items"]).read()

    def search(
        self, queries_df: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, with exact distances.

        A query always gets ``k`` results if enough eligible items exist. It searches its ``probes`` nearest cells,
        by default twice the square root of the cell count. More probes improve recall; see :meth:`recall`.
        """
        cells_snapshot = self._cells.latest()
        cell_stats = _CellStats(cells_snapshot.read().toArrow())
        probe_cells_col = cell_stats.route(
            probes or math.ceil(2 * math.sqrt(len(cell_stats.table))), k
        )
        routed_df = with_family(queries_df).withColumns(
            {"cells": probe_cells_col, "embedding": pack_vector("embedding")}
        )
        routed_df, metrics = checkpoint_with_metrics(limit_arrow_batch_size(routed_df))
        probed_cells = {
            cell for (cell,) in routed_df.select(explode("cells")).distinct().collect()
        }
        cell_sizes = dict(
            zip(
                cell_stats.table["cell"].to_pylist(),
                cell_stats.table["size"].to_pylist(),
                strict=True,
            )
        )
        item_counts = [
            cell_sizes[cell] if cell in probed_cells else 0
            for cell in range(max(cell_sizes, default=0) + 1)
        ]
        items_df = (
            self._items.at(cells_snapshot.properties["items"])
            .read()
            .where(col("cell").isin(list(probed_cells)))
        )
        return find_nearest_in_cells(
            routed_df, items_df, k, cell_stats.width, metrics["rows"], item_counts
        )

    def recall(
        self, queries_df: DataFrame, k: int, probes: int | None = None
    ) -> float | None:
        """Return the fraction of results no farther than the true ``k``-th neighbour. Requires an exact search."""
        exact_df = find_nearest_neighbours(
            queries_df, self.items(), k, _CellStats(self._cells.read().toArrow()).width
        )
        kth_distance_df = exact_df.groupBy("query_id").agg(
            F.max("distance").alias("reach")
        )
        results_df = self.search(queries_df, k, probes).join(
            kth_distance_df, "query_id"
        )
        return results_df.selectExpr("avg(int(distance <= reach))").first()[0]


@dataclass(frozen=True)
class _CellStats:
    """Statistics for each non-empty cell: its centroid, its size, its largest family and that family's size."""

    table: pa.Table

    @classmethod
    def describe(cls, items_df: DataFrame, centres: np.ndarray) -> _CellStats:
        family_counts_df = items_df.groupBy("cell", "family").count()
        largest_family = F.max(when(isnotnull("family"), struct("count", "family")))
        table = (
            family_counts_df.groupBy("cell")
            .agg(
                F.sum("count").alias("size"),
                largest_family["family"].alias("family"),
                coalesce(largest_family["count"], lit(0)).alias("family_size"),
            )
            .toArrow()
        )
        return cls(
            table.append_column(
                "centre", [to_list_array(centres[table["cell"].to_numpy()])]
            )
        )

    @property
    def width(self) -> int:
        return len(self.table["centre"][0]) if len(self.table) else 0

    def route(self, probes: int, k: int) -> Column:
        """Return each query's nearest ``probes`` cells with eligible items, or more to guarantee ``k`` candidates."""

        @arrow_udf("ARRAY<INT>")
        def select_probe_cells(embeddings: pa.Array, families: pa.Array) -> pa.Array:
            chunks = (
                slice(start, start + _ROUTING_BATCH_SIZE)
                for start in range(0, len(embeddings), _ROUTING_BATCH_SIZE)
            )
            return pa.concat_arrays(
                [
                    self._choose(embeddings[chunk], families[chunk], probes, k)
                    for chunk in chunks
                ]
            )

        return (
            select_probe_cells("embedding", "family")
            if len(self.table)
            else array().cast("array<int>")
        )

    def _choose(
        self, embeddings: pa.Array, families: pa.Array, probes: int, k: int
    ) -> pa.ListArray:
        cell_sizes = self.table["size"].to_numpy()
        family_sizes = self.table["family_size"].to_numpy()
        query_families, largest_families = encode_families(
            families, self.table["family"]
        )
        # Lower bound, per query and cell, on the number of items outside the query's family.
        min_candidates = np.where(
            query_families[:, None] == largest_families,
            cell_sizes - family_sizes,
            np.maximum(cell_sizes - family_sizes, family_sizes),
        )
        scores = compute_centroid_scores(
            to_matrix(embeddings), to_matrix(self.table["centre"])
        )
        probe_order = np.where(min_candidates > 0, scores, np.inf).argsort(axis=1)
        min_candidates = np.take_along_axis(min_candidates, probe_order, axis=1)
        probe_mask = (min_candidates > 0) & (
            (np.arange(len(cell_sizes)) < probes)
            | (min_candidates.cumsum(axis=1) - min_candidates < k)
        )
        offsets = np.append(0, probe_mask.sum(axis=1).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, self.table["cell"].to_numpy()[probe_order[probe_mask]]
        )
