"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering by connected components.

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Pigeonhole blocking keys (``shingle_sets``) are counted over the whole corpus. Any two similar sets share a
   candidate *block*, and most sets are not assigned to any block.
3. Signature trees (``signature_tree``) find the similarity edges in each block, one bounded-size tile at a time.
4. In a multi-tile block, the sets still outside its largest component are compared against every tile.

Clustering skips pairs that are already connected, so the cost is linear in the size of a near-duplicate cluster.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tabsync.llm.arrays import RaggedArray, lengths_to_offsets, split_batches
from tabsync.llm.corpus import (
    DOCUMENT_KEY,
    repartition_for_udf,
    join_by_document,
    dedup_priority,
    filter_kept_documents,
    select_text_columns,
)
from tabsync.llm.shingle_sets import (
    SimilarityConfig,
    compute_blocking_keys,
    compute_shingle_sets,
)
from tabsync.llm.signature_tree import find_similarity_edges
from tabsync.operators.graph import connected_groups
from tabsync.operators.skew import salted_join, with_group_aggregates
from tabsync.runtime import materialize, get_shuffle_partitions, broadcast_if_small

SETS_PER_TILE = 128
SHINGLES_PER_TILE = 1_000_000
# Each tile outside the largest component replicates its whole block, so past a few tiles the tile size grows, up to a cap.
_FEW_TILES, _MOST_GROWTH = 8, 16
_MEMBER_COLUMNS = ("node", "n_shingles", "label")
_BAND_TYPE = "STRUCT<keys: ARRAY<BIGINT>, spare: BIGINT>"
_PROFILES_SCHEMA = f"doc_id BIGINT, text_hash BIGINT, n_shingles BIGINT, digest BINARY, own {_BAND_TYPE}, below {_BAND_TYPE}"


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = SETS_PER_TILE,
) -> DataFrame:
    """Return each row's document key, ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` flag.

    Clusters are connected components of the similarity graph. The smallest document id identifies the component,
    and that document is kept. Shingles are compared as 64-bit hashes, and texts are never truncated. Null texts and
    texts without words match nothing. Null ids have the lowest priority, and rows with the same id and text get the
    same result. Other columns are dropped, and empty input gives empty output. ``tile_size`` only affects performance.
    """
    doc_nodes, members, shingle_sets = _prepare_join_inputs(docs, similarity)
    components = _find_connected_components(
        members, shingle_sets, similarity.percent, tile_size
    ).withColumnRenamed("node", "original")
    clustered = doc_nodes.join(components, "original", "left").withColumn(
        "leader", coalesce("leader", "original")
    )
    return _with_group_representative(clustered, "leader").select(
        *DOCUMENT_KEY,
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        col("size").alias("component_size"),
        (col("first") == dedup_priority()).alias("kept"),
    )


def find_similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_size: int = SETS_PER_TILE,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the ``class_id`` of each ``doc_id``.

    A class groups the documents with identical shingle sets and is identified by their smallest id. Each pair has
    a ``class_id``, a greater ``other_class_id`` and their ``jaccard`` similarity. Unlike the output of
    :func:`cluster_near_duplicates`, the number of pairs is quadratic in the cluster size.
    """
    doc_nodes, members, shingle_sets = _prepare_join_inputs(docs, similarity)
    classes = materialize(
        _with_group_representative(doc_nodes, "original").withColumn(
            "class_id", col("first.doc_id")
        ),
        "classes",
    )
    tiled = _assign_tile_pairs(members.withColumn("label", col("node")), tile_size)
    edges = _find_edges_in_tiles(
        tiled, shingle_sets, similarity.percent, every_link=True
    ).distinct()
    for endpoint in ("source", "target"):
        edges = edges.join(
            classes.selectExpr(f"node AS {endpoint}", f"class_id AS {endpoint}_id"),
            endpoint,
        )
    min_id, max_id = (
        sort_array(array("source_id", "target_id"))[index] for index in (0, 1)
    )
    pairs = edges.select(
        min_id.alias("class_id"), max_id.alias("other_class_id"), "jaccard"
    )
    return pairs, classes.select("doc_id", "class_id")


def remove_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document, with all its columns, from each component of :func:`cluster_near_duplicates`."""
    return filter_kept_documents(
        docs,
        materialize(
            cluster_near_duplicates(docs, similarity).select(*DOCUMENT_KEY, "kept"),
            "verdicts",
        ),
    )


def _prepare_join_inputs(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document-to-node mapping, the candidate block members, and those members' shingle sets.

    The mapping has each row's ``node`` and, as ``original``, the canonical node with the same shingle set.
    """
    texts = repartition_for_udf(select_text_columns(docs))
    profiles = texts.mapInArrow(
        partial(_compute_profiles, similarity), _PROFILES_SCHEMA
    )
    profiles = materialize(
        profiles.withColumn("node", monotonically_increasing_id()), "shingle-profiles"
    )

    non_empty = profiles.where("n_shingles > 0").select("node", "digest")
    canonical_nodes = non_empty.groupBy("digest").agg(
        F.min("node").alias("original"), count("*").alias("copies")
    )
    num_salts = get_shuffle_partitions(docs.sparkSession)
    duplicates = salted_join(
        non_empty,
        canonical_nodes.where("copies > 1"),
        ["digest"],
        ["node"],
        salts=num_salts,
    )
    duplicates = broadcast_if_small(
        duplicates.where("node <> original").select("node", "original")
    )
    doc_nodes = profiles.select(*DOCUMENT_KEY, "n_shingles", "node").join(
        duplicates, "node", "left"
    )

    members = _build_candidate_blocks(profiles.join(duplicates, "node", "left_anti"))
    candidates = profiles.select(*DOCUMENT_KEY, "node").join(
        members, "node", "left_semi"
    )
    shingle_sets = join_by_document(texts, candidates).mapInArrow(
        partial(_compute_shingle_sets, similarity), "node BIGINT, shingles BINARY"
    )
    return (
        doc_nodes.withColumn("original", coalesce("original", "node")),
        members,
        materialize(shingle_sets.distinct(), "sets"),
    )


def _with_group_representative(df: DataFrame, group_col: str) -> DataFrame:
    num_salts = get_shuffle_partitions(df.sparkSession)
    return with_group_aggregates(
        df,
        [group_col],
        ["node"],
        num_salts,
        first=(F.min, dedup_priority()),
        size=(F.sum, lit(1)),
    )


def _build_candidate_blocks(profiles: DataFrame) -> DataFrame:
    """Return ``block``, ``node`` and ``n_shingles`` rows such that any two similar nodes share a block.

    Each node drops its ``spare`` most frequent keys; similar nodes still share one of the rest. A node left with
    only unique keys has no match, so a single count prunes most of the corpus. For the other nodes, keys with the
    same minimum ``holder`` form one block, so near duplicates are compared a few times rather than once per key.
    """
    bands = profiles.selectExpr(
        "node", "n_shingles", "posexplode(array(own, below))"
    ).selectExpr(
        "node", "n_shingles", "2 * node + pos AS holder", "col.keys", "col.spare"
    )
    unique_key_counts = (
        _count_keys(bands)
        .where("holders = 1")
        .groupBy("holder")
        .agg(count("*").alias("unshared"))
    )
    key_stats = bands.selectExpr("holder", "size(keys) - spare AS needed").join(
        unique_key_counts, "holder", "left"
    )
    candidates = broadcast_if_small(
        key_stats.where("coalesce(unshared, 0) < needed").select("holder")
    )

    bands = bands.join(candidates, "holder", "left_semi")
    # Materialize so that adaptive query execution can split the join on a skewed key.
    shared_keys = (
        _count_keys(bands)
        .where("holders > 1")
        .selectExpr("key", "holders", "holder DIV 2 AS block")
    )
    shared_keys = materialize(shared_keys, "shared-keys")
    band_keys = bands.select(
        "holder", "n_shingles", "spare", explode("keys").alias("key")
    ).join(shared_keys, "key")
    blocks_by_frequency = band_keys.groupBy("holder", "n_shingles", "spare").agg(
        sort_array(collect_list(struct("holders", "key", "block")))["block"].alias(
            "blocks"
        )
    )
    rarest_blocks_expr = (
        "array_distinct(slice(blocks, 1, int(greatest(size(blocks) - spare, 0))))"
    )
    members = blocks_by_frequency.selectExpr(
        f"explode({rarest_blocks_expr}) AS block", "holder DIV 2 AS node", "n_shingles"
    ).distinct()
    return materialize(members, "blocks")


def _count_keys(bands: DataFrame) -> DataFrame:
    keys = bands.select("holder", explode("keys").alias("key"))
    return keys.groupBy("key").agg(
        F.min("holder").alias("holder"), count("*").alias("holders")
    )


def _find_connected_components(
    members: DataFrame, shingle_sets: DataFrame, percent: int, tile_size: int
) -> DataFrame:
    """Map each connected ``node`` to its component's root, ``leader``. Roots have no row of their own."""
    blocks = _aggregate_group_sizes(members, "block").where("sets > 1")
    blocks = broadcast_if_small(
        blocks.select("block", _num_tiles("sets", "shingles", tile_size).alias("tiles"))
    )
    members = members.join(blocks, "block")

    # Tile large blocks twice at random. The tilings overlap, which connects a large near-duplicate cluster in one pass.
    tiled = members.withColumn("way", explode(sequence(lit(1), least("tiles", lit(2)))))
    task = struct("way", pmod(xxhash64("block", "way", "node"), "tiles"))
    tiled = tiled.withColumns(
        {
            "task": task,
            "label": col("node"),
            "is_left": lit(True),
            "is_right": lit(True),
        }
    )
    max_tiles = blocks.agg(F.max("tiles")).first()[0] or 1
    find_components = partial(
        connected_groups,
        fewest_salts=min(max_tiles, get_shuffle_partitions(shingle_sets.sparkSession)),
    )
    components = find_components(_find_edges_in_tiles(tiled, shingle_sets, percent))
    if max_tiles == 1:
        return components

    multi_tile_members = (
        members.where("tiles > 1")
        .join(components, "node", "left")
        .withColumn("label", coalesce("leader", "node"))
    )
    multi_tile_members = materialize(
        multi_tile_members.select("block", *_MEMBER_COLUMNS), "crowded-blocks"
    )
    tile_pairs = _assign_tile_pairs(
        materialize(_merge_overlapping_blocks(multi_tile_members), "united-blocks"),
        tile_size,
    )
    remaining_edges = materialize(
        _find_edges_in_tiles(tile_pairs, shingle_sets, percent).drop("jaccard"),
        "late-links",
    )
    return (
        components
        if remaining_edges.isEmpty()
        else find_components(remaining_edges.union(components))
    )


def _aggregate_group_sizes(members: DataFrame, *group_cols: str) -> DataFrame:
    return members.groupBy(*group_cols).agg(
        count("*").alias("sets"), F.sum("n_shingles").alias("shingles")
    )


def _num_tiles(
    set_count_expr: str, shingle_count_expr: str, tile_size: Column | int
) -> Column:
    return ceil(
        greatest(
            expr(set_count_expr) / tile_size,
            expr(shingle_count_expr) / SHINGLES_PER_TILE,
        )
    )


def _find_largest_components(members: DataFrame) -> DataFrame:
    """Return each block's size, with the ``label`` and size of its largest component in the ``main`` struct."""
    return (
        _aggregate_group_sizes(members, "block", "label")
        .groupBy("block")
        .agg(
            F.max(struct("sets", "shingles", "label")).alias("main"),
            F.sum("sets").alias("sets"),
            F.sum("shingles").alias("shingles"),
        )
    )


def _merge_overlapping_blocks(members: DataFrame) -> DataFrame:
    """Merge blocks with the same largest component if that reduces candidate pairs, as they often share members."""
    pair_count_expr = "double(sets) * (sets - main.sets) AS pairs"
    blocks = broadcast_if_small(
        _find_largest_components(members)
        .selectExpr("block", "main.label AS main", pair_count_expr)
        .where("pairs > 0")
    )
    members = members.join(blocks, "block")
    unmerged_costs = blocks.groupBy("main").agg(F.sum("pairs").alias("apart"))
    merged_groups = members.select("main", "node", "label").distinct().groupBy("main")
    costs = merged_groups.agg(
        expr("double(count(*)) * count_if(label <> main) AS united")
    ).join(unmerged_costs, "main")
    block_expr = "if(united < apart, -1 - main, block) AS block"
    return (
        members.join(broadcast_if_small(costs), "main")
        .selectExpr(block_expr, *_MEMBER_COLUMNS)
        .distinct()
    )


def _assign_tile_pairs(members: DataFrame, tile_size: int) -> DataFrame:
    """Replicate ``members`` into one task per pair of tiles, skipping pairs within a block's largest component.

    Nodes outside that component go in the first ``stray_tiles`` tiles of their block.
    """
    target_tile_size = expr("sets - main.sets") / _FEW_TILES
    clamped_tile_size = least(
        greatest(target_tile_size, lit(tile_size)), lit(_MOST_GROWTH * tile_size)
    )
    blocks = _find_largest_components(members).select(
        "block",
        col("main.label").alias("main"),
        _num_tiles("main.sets", "main.shingles", clamped_tile_size).alias("main_tiles"),
        _num_tiles(
            "sets - main.sets", "shingles - main.shingles", clamped_tile_size
        ).alias("stray_tiles"),
    )
    hash_expr = "xxhash64(node)"
    tile_expr = f"if(label = main, stray_tiles + pmod({hash_expr}, main_tiles), pmod({hash_expr}, stray_tiles))"
    partners_expr = "sequence(0L, stray_tiles + if(label = main, 0, main_tiles) - 1)"
    tiled = members.join(broadcast_if_small(blocks.where("stray_tiles > 0")), "block")
    return tiled.selectExpr(
        "*", f"{tile_expr} AS tile", f"explode({partners_expr}) AS partner"
    ).selectExpr(
        "*",
        "struct(least(tile, partner), greatest(tile, partner)) AS task",
        "tile <= partner AS is_left",
        "tile >= partner AS is_right",
    )


def _find_edges_in_tiles(
    tiled: DataFrame, shingle_sets: DataFrame, percent: int, every_link: bool = False
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        rows = [
            np.frombuffer(shingles, np.uint64)
            for shingles in tile["shingles"].to_numpy()
        ]
        shingles = RaggedArray(
            np.concatenate(rows),
            lengths_to_offsets(np.fromiter(map(len, rows), np.int64)),
        )
        labels, is_left, is_right = (
            tile[name].to_numpy() for name in ("label", "is_left", "is_right")
        )
        edges = np.array(
            list(
                find_similarity_edges(
                    shingles, labels, is_left, is_right, percent, every_link
                )
            )
        ).reshape(-1, 3)
        sources, targets = np.sort(labels[edges[:, :2].astype(int)], axis=1).T
        return pa.table({"source": sources, "target": targets, "jaccard": edges[:, 2]})

    with_shingles = tiled.join(shingle_sets, "node").select(
        "block", "task", "label", "is_left", "is_right", "shingles"
    )
    return with_shingles.groupBy("block", "task").applyInArrow(
        find_tile_edges, "source BIGINT, target BIGINT, jaccard DOUBLE"
    )


def _compute_profiles(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_band_struct(shingle_sets: RaggedArray, use_lower_band: bool) -> pa.Array:
        keys, spare_counts = compute_blocking_keys(
            shingle_sets, similarity, use_lower_band
        )
        key_lists = pa.ListArray.from_arrays(
            keys.offsets.astype(np.int32), keys.values.view(np.int64)
        )
        return pa.StructArray.from_arrays([key_lists, spare_counts], ["keys", "spare"])

    for batch in split_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], similarity.words)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in DOCUMENT_KEY},
                "n_shingles": shingle_sets.lengths,
                "digest": list(map(xxhash.xxh3_128_digest, shingle_sets.rows())),
                "own": build_band_struct(shingle_sets, use_lower_band=False),
                "below": build_band_struct(shingle_sets, use_lower_band=True),
            }
        )


def _compute_shingle_sets(
    similarity: SimilarityConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        shingles = compute_shingle_sets(batch["text"], similarity.words).to_binary()
        yield pa.record_batch({"node": batch["node"], "shingles": shingles})
