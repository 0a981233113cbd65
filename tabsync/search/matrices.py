"""Conversions between vector columns and NumPy matrices."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64

from tabsync.search.blocks import iter_blocks

_MATRIX_ROW_SCHEMA = "row BIGINT, values BINARY"
_COPY_BATCH_SIZE = 256


def pack_vector(vector_col: str) -> Column:
    """Encode a column of valid vectors as packed float32 bytes.

    Spark converts arrays element by element on every read, write and transfer to Python, but copies binary in bulk.
    """

    @arrow_udf("BINARY")
    def pack(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in to_matrix(vectors).astype("<f4")], pa.binary()
        )

    return pack(vector_col)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors (lists or :func:`pack_vector` output) to the rows of a float64 matrix."""
    return np.asarray(_flatten_values(vectors), dtype=np.float64).reshape(
        len(vectors), -1 if len(vectors) else 0
    )


def extract_valid_vectors(table: pa.Table, width: int) -> tuple[pa.Table, np.ndarray]:
    """Filter to rows whose ``embedding`` is ``width`` finite values; return their other columns and vector matrix.

    Float32 vectors are not upcast. The matrix is filled in chunks and is the only full copy of the data.
    Tables produced by :func:`compact_vectors` are not copied at all.
    """
    vectors = table["embedding"]
    if (
        vectors.type == _fixed_size_list_type(_infer_dtype(vectors), width)
        and vectors.num_chunks == 1
        and not vectors.null_count
    ):
        matrix = _flatten_values(vectors.chunk(0)).reshape(len(table), width)
        if np.isfinite([matrix.min(initial=0), matrix.max(initial=0)]).all():
            return table.drop_columns("embedding"), matrix
    return _concat_valid_vectors(
        iter_blocks([table], _COPY_BATCH_SIZE) if len(table) else [table],
        len(table),
        width,
    )


def compact_vectors(table: pa.Table, width: int) -> pa.Table:
    """Return the output of :func:`extract_valid_vectors` as one table, with ``embedding`` backed by the matrix."""
    return _with_embedding_column(*extract_valid_vectors(table, width))


def iter_compact_blocks(
    batches: Iterable[pa.RecordBatch | pa.Table], block_rows: int, width: int
) -> Iterator[pa.Table]:
    """Yield ``batches`` as blocks of up to ``block_rows`` rows in :func:`compact_vectors` format. Blocks may be empty.

    Each batch is released after it is copied, and each block after it is yielded.
    """
    chunk_rows = min(_COPY_BATCH_SIZE, block_rows)
    chunks = iter_blocks(batches, chunk_rows)
    while block := _concat_valid_vectors(
        islice(chunks, block_rows // chunk_rows), block_rows, width
    ):
        yield _with_embedding_column(*block)
        del block


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def squared_norms(matrix: np.ndarray) -> np.ndarray:
    """The squared Euclidean length of each row, in double precision."""
    return np.einsum("ij,ij->i", matrix, matrix, dtype=np.float64)


def sample_distinct_vectors(vectors_df: DataFrame, sample_size: int) -> np.ndarray:
    """Sample up to ``sample_size`` distinct ``embedding`` values, selected by hash so the result is deterministic."""
    hashed_df = vectors_df.select(xxhash64("embedding").alias("hash"), "embedding")
    hash_cutoff = (
        hashed_df.select("hash")
        .distinct()
        .orderBy("hash")
        .limit(sample_size)
        .agg(F.max("hash"))
        .scalar()
    )
    sample_df = hashed_df.where(col("hash") <= hash_cutoff).dropDuplicates(["hash"])
    return to_matrix(sample_df.toArrow().sort_by("hash")["embedding"])


def sum_over_batches(
    vectors_df: DataFrame, batch_func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply ``batch_func`` to each batch of the non-empty ``embedding`` column and sum the fixed-shape results.

    Each task computes a partial sum, and a shuffle merges the partial sums by matrix row, so the driver collects
    only one matrix regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            batch_func(to_matrix(batch["embedding"])) for batch in batches
        )
        if isinstance(partial_sum, np.ndarray):
            yield _encode_matrix_rows(dict(enumerate(partial_sum)))

    partial_sums_df = vectors_df.select("embedding").mapInArrow(
        sum_partition, _MATRIX_ROW_SCHEMA
    )
    rows = (
        partial_sums_df.repartition("row")
        .mapInArrow(_sum_matrix_rows, _MATRIX_ROW_SCHEMA)
        .collect()
    )
    return np.stack([np.frombuffer(values) for _, values in sorted(rows)])


def _concat_valid_vectors(
    chunks: Iterable[pa.Table], max_rows: int, width: int
) -> tuple[pa.Table, np.ndarray] | None:
    """Like :func:`extract_valid_vectors`, but concatenate all ``chunks``. Return None if there are no chunks."""
    metadata_tables, num_rows = [], 0
    for chunk in chunks:
        if not metadata_tables:
            matrix = np.empty((max_rows, width), _infer_dtype(chunk["embedding"]))
        valid_indices, values = _extract_valid_values(chunk["embedding"], width)
        metadata_tables.append(chunk.drop_columns("embedding").take(valid_indices))
        matrix[num_rows : num_rows + len(valid_indices)] = values
        num_rows += len(valid_indices)
    return (
        (pa.concat_tables(metadata_tables).combine_chunks(), matrix[:num_rows])
        if metadata_tables
        else None
    )


def _extract_valid_values(
    vectors: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.arange(len(vectors))
    values = _flatten_values(vectors)
    if _is_list_array(vectors):
        lengths = pc.list_value_length(vectors).fill_null(-1).to_numpy()
        indices = np.flatnonzero(lengths == width)
        if len(values) > len(indices) * width:
            values = values[np.repeat(lengths == width, np.maximum(lengths, 0))]
    values = values.reshape(len(indices), width)
    is_finite = np.isfinite(values).all(axis=1)
    return indices[is_finite], values[is_finite]


def _with_embedding_column(table: pa.Table, matrix: np.ndarray) -> pa.Table:
    list_type = _fixed_size_list_type(matrix.dtype, matrix.shape[1])
    vectors = pa.Array.from_buffers(
        list_type, len(matrix), [None], children=[pa.array(matrix.ravel())]
    )
    return table.append_column("embedding", vectors)


def _fixed_size_list_type(dtype: np.dtype, width: int) -> pa.DataType:
    return pa.list_(pa.from_numpy_dtype(dtype), width)


def _infer_dtype(vectors: pa.ChunkedArray) -> np.dtype:
    is_float32 = not _is_list_array(vectors) or vectors.type.value_type == pa.float32()
    return np.dtype(np.float32 if is_float32 else np.float64)


def _is_list_array(vectors: pa.Array | pa.ChunkedArray) -> bool:
    return pa.types.is_nested(vectors.type)


def _flatten_values(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if _is_list_array(vectors):
        return np.asarray(pc.list_flatten(vectors))
    return np.frombuffer(b"".join(vectors.to_pylist()), "<f4")


def _sum_matrix_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(float)
    for batch in batches:
        for row_idx, values in zip(
            batch["row"].to_pylist(), batch["values"].to_pylist(), strict=True
        ):
            sums[row_idx] += np.frombuffer(values)
    if sums:
        yield _encode_matrix_rows(sums)


def _encode_matrix_rows(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {"row": list(rows), "values": [values.tobytes() for values in rows.values()]}
    )
