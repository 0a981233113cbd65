"""Utilities for splitting Arrow data into blocks and processing the partitions of two DataFrames pairwise."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tabsync.runtime import checkpoint, run_in_parallel, limit_arrow_batch_size

type PairedTask = Callable[[pa.Table, Iterable[pa.Table]], Iterator[pa.RecordBatch]]

_BLOCK_SCHEMA = "block BINARY"
# The lower 33 bits of monotonically_increasing_id() hold the row number within the task.
_IDS_PER_TASK = 2**33
# Serializing or deserializing a chunk copies it in full, so keep chunks small even when there are few partitions.
_CHUNK_ROWS = 128


def configure_shared_allocator() -> None:
    """Make Arrow use the same allocator as NumPy in this process, so each can reuse memory freed by the other."""
    pa.set_memory_pool(pa.system_memory_pool())


def release_freed_memory() -> None:
    """Return unused allocator memory to the OS, since blocks rarely fit in the fragments left by freed batches."""
    pa.system_memory_pool().release_unused()


def iter_blocks(
    batches: Iterable[pa.RecordBatch | pa.Table], block_rows: int
) -> Iterator[pa.Table]:
    """Yield ``batches`` as zero-copy blocks of ``block_rows`` rows. The last block may be smaller."""
    remainder = []
    for batch in batches:
        table = pa.concat_tables([*remainder, pa.table(batch)])
        aligned_rows = len(table) - len(table) % block_rows
        yield from (
            table.slice(start, block_rows)
            for start in range(0, aligned_rows, block_rows)
        )
        remainder = [table.slice(aligned_rows)] if aligned_rows < len(table) else []
    yield from remainder


def map_partition_pairs(
    build_df: DataFrame,
    stream_df: DataFrame,
    func: PairedTask,
    schema: StructType,
    block_rows: int,
) -> DataFrame:
    """Apply ``func`` to every pair of a ``build_df`` partition (one table) and a ``stream_df`` partition (in blocks).

    Both sides are checkpointed once and cross joined as serialized blocks, so rows are not rewritten for each
    partition pair. Only the ``build_df`` partitions need to fit in memory.
    """
    serialized_dfs = [
        _serialize_partitions(build_df),
        limit_arrow_batch_size(stream_df).mapInArrow(
            partial(_serialize_blocks, block_rows), _BLOCK_SCHEMA
        ),
    ]
    partitions_df, blocks_df = run_in_parallel(
        build_df.sparkSession, [partial(checkpoint, df) for df in serialized_dfs]
    )
    return _map_pairs(partitions_df, blocks_df, func, schema)


def map_hash_partition_pairs(
    build_df: DataFrame,
    stream_df: DataFrame,
    key_col: str,
    num_partitions: int,
    func: PairedTask,
    schema: StructType,
    block_rows: int,
) -> DataFrame:
    """Like :func:`map_partition_pairs`, but hash-partition ``stream_df`` on ``key_col`` into ``num_partitions``.

    Its rows are serialized map-side, so they are written only once, as compressed shuffle data.
    """
    keyed_df = limit_arrow_batch_size(stream_df).withColumn(
        "_part", hash_partition_id(key_col, num_partitions)
    )
    chunks_df = keyed_df.mapInArrow(
        partial(
            _serialize_partitioned_blocks, min(block_rows, num_partitions * _CHUNK_ROWS)
        ),
        f"part INT, {_BLOCK_SCHEMA}",
    )
    blocks_df = chunks_df.repartitionById(num_partitions, col("part")).select("block")
    return _map_pairs(
        checkpoint(_serialize_partitions(build_df)), blocks_df, func, schema
    )


def hash_partition_id(key_col: str, num_partitions: int) -> Column:
    """Return each row's partition ID, computed as the hash of ``key_col`` modulo ``num_partitions``."""
    return pmod(xxhash64(key_col), lit(num_partitions)).cast("int")


def _map_pairs(
    partitions_df: DataFrame, blocks_df: DataFrame, func: PairedTask, schema: StructType
) -> DataFrame:
    # Deliberately not a generator, which would keep the build-side table in memory after func releases it.
    def process_pair(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (
            value
            for batch in batches
            for value in chain(batch["held"], batch["block"])
            if value.is_valid
        )
        tables = map(_deserialize_table, values)
        build_table = next(tables, None)
        return iter(()) if build_table is None else func(build_table, tables)

    joined_df = blocks_df.crossJoin(partitions_df.hint("shuffle_replicate_nl"))
    # Each task processes a single build-side partition, so send it to the Python worker only with the first row.
    is_first_row = monotonically_increasing_id() % _IDS_PER_TASK == 0
    return joined_df.select(
        when(is_first_row, col("held")).alias("held"), "block"
    ).mapInArrow(process_pair, schema)


def _serialize_partitions(df: DataFrame) -> DataFrame:
    return limit_arrow_batch_size(df).mapInArrow(
        _serialize_partition_batches, "held BINARY"
    )


def _serialize_partition_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if (serialized := _serialize_batches(batches)) is not None:
        yield pa.record_batch({"held": serialized})


def _serialize_blocks(
    block_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, block_rows):
        yield pa.record_batch({"block": _serialize_batches([block])})


def _serialize_partitioned_blocks(
    block_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    configure_shared_allocator()
    for block in iter_blocks(batches, block_rows):
        table = block.drop_columns("_part")
        partition_ids = block["_part"]
        for partition_id in pc.unique(partition_ids):
            yield pa.record_batch(
                {
                    "part": pa.repeat(partition_id, 1),
                    "block": _serialize_batches(
                        [table.filter(pc.equal(partition_ids, partition_id))]
                    ),
                }
            )


def _serialize_batches(
    batches: Iterable[pa.RecordBatch | pa.Table],
) -> pa.BinaryArray | None:
    """Serialize ``batches`` to one binary value, compressing each incrementally. Return None if there are none."""
    configure_shared_allocator()
    batches = iter(batches)
    sink = pa.BufferOutputStream()
    if (first_batch := next(batches, None)) is None:
        return None
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, first_batch.schema, options=options) as writer:
        for batch in chain([first_batch], batches):
            writer.write(batch)
    buffer = sink.getvalue()
    return pa.Array.from_buffers(
        pa.binary(),
        1,
        [None, pa.array([0, buffer.size], pa.int32()).buffers()[1], buffer],
    )


def _deserialize_table(value: pa.BinaryScalar) -> pa.Table:
    configure_shared_allocator()
    return pa.ipc.open_stream(
        value.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
