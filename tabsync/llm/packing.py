"""Pack documents into fixed-capacity training sequences, splitting only documents that exceed the capacity.

A null or empty text becomes a piece containing only the end token. Every row is packed, including duplicates and
rows with null ids. Pieces of equal length are assigned by a hash of their ids, so the output is deterministic.
Empty input produces no sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tabsync.functions.columns import collect_ordered_list
from tabsync.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from tabsync.llm.corpus import (
    repartition_for_udf,
    select_text_columns,
    exclusive_running_sum,
)
from tabsync.llm.packing_plan import Pattern, plan_sequences
from tabsync.llm.tokenizing import Encoder
from tabsync.operators.skew import compute_salt_count
from tabsync.runtime import create_local_dataframe, materialize

_MIN_SALTS = 32
_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_RANK_RANGES_SCHEMA = "length BIGINT, first_rank BIGINT, end_rank BIGINT, per_sequence BIGINT, first_sequence BIGINT, place BIGINT"


def chunk_documents(
    docs: DataFrame, encoder: Encoder, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize ``docs`` and split each into pieces of ``capacity`` tokens. The last piece may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document, ``length`` and ``ids``
    (packed little-endian unsigned 32-bit integers). Other columns of ``docs`` are dropped.
    """
    chunk_fn = partial(_chunk_batches, encoder, end_id, capacity)
    return repartition_for_udf(select_text_columns(docs)).mapInArrow(
        chunk_fn, _PIECES_SCHEMA
    )


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns of those names.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns are preserved.
    The packing plan is built from the length histogram and identifies each piece by its rank among pieces of the
    same length. Ranking is salted to avoid skew, since most pieces may have the same length.
    """
    materialized = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    histogram = dict(
        materialized.groupBy(coalesce("length", lit(0)))
        .count()
        .limit(capacity + 1)
        .collect()
    )
    rank_ranges = create_local_dataframe(
        pieces.sparkSession,
        _iter_rank_ranges(plan_sequences(histogram, capacity)),
        _RANK_RANGES_SCHEMA,
    )

    num_salts = max(_MIN_SALTS, compute_salt_count(max(histogram.values(), default=0)))
    salt = pmod(xxhash64("doc_id", "piece"), lit(num_salts))
    salted = materialized.select(struct("*").alias("row"), "length", salt.alias("salt"))
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("before", exclusive_running_sum("count", "salt", "length"))
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece", xxhash64(to_json("row"))
    )
    ranked = salted.withColumn("number", row_number().over(salt_window)).join(
        salt_offsets, ["length", "salt"]
    )
    # Safe to broadcast: the plan has at most a few patterns per length and configuration, regardless of the piece count.
    joined = ranked.selectExpr("row", "length", "before + number - 1 AS rank").join(
        broadcast(rank_ranges), "length"
    )
    return joined.where("rank >= first_rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "place + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, plus piece ``doc_ids`` and ``lengths`` for masking."""
    return packed.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        collect_ordered_list("doc_id", "offset").alias("doc_ids"),
        collect_ordered_list("length", "offset").alias("lengths"),
    )


def _chunk_batches(
    encoder: Encoder, end_id: int, capacity: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, token_ids in encoder.encode(batches, end_id):
        piece_counts = -(-token_ids.lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            capacity, token_ids.lengths[doc_indices] - piece_indices * capacity
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": RaggedArray(
                    token_ids.values, lengths_to_offsets(lengths)
                ).to_binary(),
            }
        )


def _iter_rank_ranges(plan: Counter[Pattern]) -> Iterator[dict[str, int]]:
    """Yield the range of piece ranks assigned to each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern, num_sequences in plan.items():
        offset = 0
        for length, per_sequence in Counter(pattern).items():
            first_rank = next_rank[length]
            next_rank[length] += num_sequences * per_sequence
            yield {
                "length": length,
                "first_rank": first_rank,
                "end_rank": next_rank[length],
                "per_sequence": per_sequence,
                "first_sequence": first_sequence,
                "place": offset,
            }
            offset += length * per_sequence
        first_sequence += num_sequences
