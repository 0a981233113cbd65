"""k-nearest-neighbour search between two tables of any size, using squared Euclidean distance.

``queries`` has a ``query_id`` and ``items`` an ``item_id``, of any orderable type, and both have an
``embedding``. Rows whose embedding is invalid for the given ``width`` are ignored. If both sides have a
``family``, items in the same family as a query are excluded from its neighbours.

If the smaller side is within the broadcast threshold, it is broadcast and the larger side is not shuffled. Otherwise
queries are deduplicated, both sides are hash-partitioned, and each pair of partitions becomes one task that emits
only the top k per query. The cross join is never materialized, and partitioning by id prevents duplicate item
vectors from causing skew. In both cases a task multiplies one block from each side at a time and holds a single copy
of each, so its memory usage is independent of table size.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    row_number,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tabsync.functions.columns import constant, total
from tabsync.operators.skew import broadcast_or_salted_join
from tabsync.runtime import (
    run_in_parallel,
    limit_arrow_batch_size,
    materialize,
    parallelism,
)
from tabsync.search.blocks import (
    hash_partition_id,
    iter_blocks,
    map_hash_partition_pairs,
    map_partition_pairs,
    release_freed_memory,
    configure_shared_allocator,
)
from tabsync.search.matrices import compact_vectors, iter_compact_blocks
from tabsync.search.tiles import search_tile

# Every Python worker has its own copy of a broadcast.
BROADCAST_VECTOR_BYTES = 32 * 1024**2
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 768, 4_096
MAX_TASKS = 200_000
# A task keeps its query blocks in memory and streams its item blocks.
_QUERY_BLOCKS_PER_TASK = 2
_ITEM_BLOCKS_PER_TASK = 16
# A task's first item block is the most expensive because there are no distance bounds to prune with yet.
_MIN_ITEM_BLOCKS_PER_TASK = 4
# In exact search each item partition emits k pairs per query, so the partition count must not scale with the items.
_MIN_ITEM_PARTS, _MAX_ITEM_PARTS = 4, 64
_TASKS_PER_CORE = 4


class _SizeStats(NamedTuple):
    rows: int
    bytes: int


def find_nearest_neighbours(
    queries: DataFrame, items: DataFrame, k: int, width: int
) -> DataFrame:
    """Return each query's exact ``k`` nearest items with ``place`` and ``distance``, breaking ties by lowest id."""
    queries = with_family(limit_arrow_batch_size(queries)).select(
        "query_id", "embedding", "family"
    )
    items = with_family(limit_arrow_batch_size(items)).select(
        "item_id", "embedding", "family"
    )
    size_jobs = [partial(_measure_size, side, width) for side in (queries, items)]
    query_size, item_size = run_in_parallel(queries.sparkSession, size_jobs)
    if min(query_size.bytes, item_size.bytes) <= BROADCAST_VECTOR_BYTES:
        return _search(queries, items, k, width, query_size, item_size)

    content_hash = struct(
        *(
            xxhash64(lit(seed), "embedding", "family").alias(f"hash_{seed}")
            for seed in (1, 2)
        )
    )
    hashed_queries = materialize(queries.withColumn("content", content_hash), "queries")
    unique_queries = hashed_queries.dropDuplicates(["content"]).selectExpr(
        "content AS query_id", "embedding", "family"
    )
    neighbours = _search(
        unique_queries, items, k, width, _measure_size(unique_queries, width), item_size
    )
    query_hashes = hashed_queries.select("query_id", "content")
    return broadcast_or_salted_join(
        query_hashes,
        neighbours.withColumnRenamed("query_id", "content"),
        ["content"],
        ["query_id"],
    ).drop("content")


def find_nearest_in_cells(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    width: int,
    query_count: int,
    item_counts: Sequence[int],
) -> DataFrame:
    """Like :func:`find_nearest_neighbours`, but search only items whose ``cell`` is in the query's ``cells``.

    ``item_counts`` holds the number of items per cell, indexed by cell id. Small cells share a partition and large
    cells span several. Each vector is shuffled and stored once, regardless of how many cells and tasks use it.
    """
    query_parts, item_parts = _choose_partition_counts(
        query_count, sum(item_counts), parallelism(queries.sparkSession)
    )
    queries = with_family(queries).select("query_id", "embedding", "family", "cells")
    items = with_family(items).select("item_id", "embedding", "family", "cell")
    partitioned_queries = queries.repartitionById(
        query_parts, hash_partition_id("query_id", query_parts)
    )
    partitioned_items = items.repartitionById(
        item_parts, _item_partition_id(item_counts, item_parts)
    ).sortWithinPartitions("cell")
    search_partition = partial(
        _top_k_from_chunks, k=k, width=width, block_rows=MAX_BLOCK_ROWS
    )
    return _best_overall(
        map_partition_pairs(
            partitioned_queries,
            partitioned_items,
            search_partition,
            _build_result_schema(queries, items),
            MAX_BLOCK_ROWS,
        ),
        k,
    )


def with_family(rows: DataFrame) -> DataFrame:
    """Add a null ``family`` column to ``rows`` if it is missing."""
    return (
        rows
        if "family" in rows.columns
        else rows.withColumn("family", lit(None).cast("string"))
    )


def _measure_size(side: DataFrame, width: int) -> _SizeStats:
    """Return the row count and estimated size in bytes after invalid vectors are dropped, without reading vectors."""
    metadata_bytes = octet_length(to_json(struct(side.columns[0], "family")))
    return _SizeStats(*side.agg(count("*"), total(metadata_bytes + 4 * width)).first())


def _search(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    width: int,
    query_size: _SizeStats,
    item_size: _SizeStats,
) -> DataFrame:
    if item_size.bytes <= min(query_size.bytes, BROADCAST_VECTOR_BYTES):
        return _search_with_broadcast_items(queries, items, k, width)
    if query_size.bytes <= BROADCAST_VECTOR_BYTES:
        parts = _max_item_partitions(
            k * query_size.rows, item_size.rows, parallelism(items.sparkSession)
        )
        return _search_with_broadcast_queries(queries, items.coalesce(parts), k, width)
    return _search_partition_pairs(queries, items, k, width, query_size.rows)


def _broadcast_vectors(side: DataFrame, width: int) -> Broadcast[pa.Table]:
    if isinstance(side.schema["embedding"].dataType, ArrayType):
        side = side.withColumn(
            "embedding", when(size("embedding") == width, col("embedding"))
        )
    return side.sparkSession.sparkContext.broadcast(
        compact_vectors(side.toArrow(), width)
    )


def _search_with_broadcast_items(
    queries: DataFrame, items: DataFrame, k: int, width: int
) -> DataFrame:
    """Broadcast the items so that each task produces final results without a shuffle."""
    broadcast_items = _broadcast_vectors(items, width)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_block in iter_compact_blocks(batches, MAX_BLOCK_ROWS, width):
            yield from _running_best(
                query_block,
                iter_blocks([broadcast_items.value], MAX_BLOCK_ROWS),
                k,
                width,
                MAX_BLOCK_ROWS,
            )

    return queries.mapInArrow(
        search_partition, _build_result_schema(queries, items)
    ).select("query_id", "place", "item_id", "distance")


def _search_with_broadcast_queries(
    queries: DataFrame, items: DataFrame, k: int, width: int
) -> DataFrame:
    """Broadcast the queries and shuffle only each task's local top ``k`` per query."""
    broadcast_queries = _broadcast_vectors(queries, width)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _top_k_from_chunks(
            broadcast_queries.value, batches, k, width, MAX_BLOCK_ROWS
        )

    return _best_overall(
        items.mapInArrow(search_partition, _build_result_schema(queries, items)), k
    )


def _search_partition_pairs(
    queries: DataFrame, items: DataFrame, k: int, width: int, query_count: int
) -> DataFrame:
    """Search each partition pair, keeping a running top ``k`` for about one query block while streaming the items."""
    query_parts = max(math.ceil(query_count / MAX_BLOCK_ROWS), 1)
    target_item_parts = math.ceil(
        _TASKS_PER_CORE * parallelism(queries.sparkSession) / query_parts
    )
    item_parts = min(max(target_item_parts, _MIN_ITEM_PARTS), _MAX_ITEM_PARTS)
    partitioned_queries = queries.repartitionById(
        query_parts, hash_partition_id("query_id", query_parts)
    )
    # Hash partitions can slightly exceed the block size; allow larger blocks to avoid a tile for just a few queries.
    search_partition = partial(
        _top_k_from_chunks, k=k, width=width, block_rows=2 * MAX_BLOCK_ROWS
    )
    schema = _build_result_schema(queries, items)
    return _best_overall(
        map_hash_partition_pairs(
            partitioned_queries,
            items,
            "item_id",
            item_parts,
            search_partition,
            schema,
            MAX_BLOCK_ROWS,
        ),
        k,
    )


def _top_k_from_chunks(
    queries: pa.Table,
    items: Iterable[pa.RecordBatch | pa.Table],
    k: int,
    width: int,
    block_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Run :func:`_running_best` on ``items`` chunks of any size, holding a single copy of each side's vectors."""
    item_blocks = iter_compact_blocks(items, MAX_BLOCK_ROWS, width)
    return _running_best(
        compact_vectors(queries, width), item_blocks, k, width, block_rows
    )


def _running_best(
    queries: pa.Table,
    item_blocks: Iterable[pa.Table],
    k: int,
    width: int,
    block_rows: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` items across all blocks, pruning each block with the current ``k``-th distance."""
    configure_shared_allocator()
    release_freed_memory()
    bounds, top_k = np.full(len(queries), np.inf), []
    for items in item_blocks:
        bounded_queries = _with_positional_query_ids(queries).append_column(
            "bound", [bounds]
        )
        if tile_results := [
            search_tile(*tile, k, width)
            for tile in _iter_tiles(bounded_queries, items, block_rows)
        ]:
            top_k = [
                _best(
                    pa.concat_tables(
                        [
                            *(pairs.drop_columns("place") for pairs in top_k),
                            *tile_results,
                        ]
                    ),
                    k,
                )
            ]
            kth_neighbours = top_k[0].filter(pc.equal(top_k[0]["place"], k))
            bounds[kth_neighbours["query_id"].to_numpy()] = kth_neighbours[
                "distance"
            ].to_numpy()
        # Free this block before loading the next one.
        del items
        release_freed_memory()
    for pairs in top_k:
        yield from _restore_query_ids(pairs, queries).to_batches()


def _iter_tiles(
    queries: pa.Table, items: pa.Table, block_rows: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield query blocks paired with all items, or with each probed ``cell`` if the items have that column."""
    if not len(items):
        return
    if "cell" not in items.column_names:
        yield from (
            (query_block, items) for query_block in iter_blocks([queries], block_rows)
        )
        return
    cells = items["cell"].to_numpy()
    batch_probes = [
        (batch, batch["cells"].flatten().to_numpy()) for batch in queries.to_batches()
    ]
    for start, end in pairwise([0, *np.flatnonzero(np.diff(cells)) + 1, len(cells)]):
        probing_queries = (
            _filter_probing_queries(batch, probed_cells == cells[start])
            for batch, probed_cells in batch_probes
        )
        yield from (
            (query_block, items[start:end])
            for query_block in iter_blocks(probing_queries, block_rows)
        )


def _filter_probing_queries(
    queries: pa.RecordBatch, cell_mask: np.ndarray
) -> pa.RecordBatch:
    """Return queries with a ``cells`` entry selected by the flattened ``cell_mask``, avoiding a copy if all match."""
    rows = pc.unique(pc.list_parent_indices(queries["cells"]).filter(cell_mask))
    return queries if len(rows) == len(queries) else queries.take(rows)


def _with_positional_query_ids(queries: pa.Table) -> pa.Table:
    return queries.set_column(0, "query_id", [np.arange(len(queries))])


def _restore_query_ids(pairs: pa.Table, queries: pa.Table) -> pa.Table:
    return pairs.set_column(0, "query_id", queries["query_id"].take(pairs["query_id"]))


def _best(pairs: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` pairs per positional query id, with their rank in ``place``."""
    sorted_pairs = pairs.sort_by(
        [(name, "ascending") for name in ("query_id", "distance", "item_id")]
    )
    query_ids = sorted_pairs["query_id"].to_numpy()
    ranks = (
        1 + np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids)
    ).astype(np.int32)
    return sorted_pairs.append_column("place", [ranks]).filter(ranks <= k)


def _best_overall(pairs: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "item_id")
    )
    return pairs.select("query_id", rank.alias("place"), "item_id", "distance").where(
        col("place") <= k
    )


def _build_result_schema(queries: DataFrame, items: DataFrame) -> StructType:
    id_schema = StructType([queries.schema["query_id"], items.schema["item_id"]])
    return id_schema.add("distance", "double").add("place", "integer")


def _max_item_partitions(pairs_per_part: int, item_count: int, cores: int) -> int:
    """Return the maximum item partition count for broadcast queries, given ``pairs_per_part`` output pairs each.

    Partitions are coalesced until they emit no more pairs than they contain items, up to the normal task size.
    The minimum is two, because with one Spark would run the ranking and all downstream steps in a single partition.
    """
    block_count = math.ceil(item_count / MAX_BLOCK_ROWS)
    blocks_per_part = min(
        max(math.ceil(block_count / cores), _MIN_ITEM_BLOCKS_PER_TASK),
        _ITEM_BLOCKS_PER_TASK,
    )
    return max(
        item_count // max(pairs_per_part, 1),
        math.ceil(block_count / blocks_per_part),
        2,
    )


def _choose_partition_counts(
    query_count: int, item_count: int, cores: int
) -> tuple[int, int]:
    """Return query and item partition counts such that a query partition fits in memory and all cores are used."""
    query_parts = max(
        math.ceil(query_count / (_QUERY_BLOCKS_PER_TASK * MAX_BLOCK_ROWS)), 1
    )
    rows_per_part = min(
        max(item_count / cores, MIN_BLOCK_ROWS), _ITEM_BLOCKS_PER_TASK * MAX_BLOCK_ROWS
    )
    return query_parts, max(
        min(round(item_count / rows_per_part), MAX_TASKS // query_parts), 1
    )


def _item_partition_id(item_counts: Sequence[int], parts: int) -> Column:
    """Return a partition id column that splits the items, ordered by cell, into ``parts`` equal ranges."""
    offsets = list(accumulate(item_counts, initial=0))
    cell_ranges = [
        {"start": start, "size": max(end - start, 1)}
        for start, end in pairwise(offsets)
    ]
    cell_range = get(
        constant(cell_ranges, "ARRAY<STRUCT<start: BIGINT, size: BIGINT>>"), "cell"
    )
    position = cell_range["start"] + pmod(xxhash64("item_id"), cell_range["size"])
    return floor(position * parts / max(offsets[-1], 1)).cast("int")
