"""Count tokens per document in flat token files, which have no index and delimit documents with an end id.

Files are split into blocks that tasks scan independently, so one huge file parallelizes as well as many small ones.
A prefix scan over per-block summaries then gives each block the start position and index of its first document,
no matter how many blocks that document spans.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tabsync.llm.corpus import exclusive_running_sum
from tabsync.llm.task_files import open_file
from tabsync.runtime import materialize, get_shuffle_partitions

TOKENS_PER_BLOCK = 4 * 1024**2


def list_token_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` and byte ``length`` of each file in a directory or matching a glob, without reading it."""
    return spark.read.format("binaryFile").load(pattern).select("path", "length")


def count_tokens(
    files_df: DataFrame,
    end_id: int,
    id_type: str = "<u2",
    tokens_per_block: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document in the files that ``files_df`` lists by ``path`` and ``length`` in bytes.

    Output columns are ``path``, ``document`` (zero-based index within the file), ``start`` (position of the first
    token), ``n_tokens`` (excluding the end id) and ``terminated``. Tokens after a file's last end id form an
    unterminated document. Two consecutive end ids delimit an empty document. Duplicate file entries are counted
    once; empty files and rows with a null produce no documents; other columns are ignored. A file that ends in the
    middle of an id raises an error, since it is either truncated or uses a different ``id_type``.
    """
    block_bytes = tokens_per_block * np.dtype(id_type).itemsize
    valid_files_df = (
        files_df.select("path", col("length").cast("long"))
        .where("path IS NOT NULL AND length > 0")
        .distinct()
    )
    blocks_df = valid_files_df.selectExpr(
        "path", "length", f"explode(sequence(0L, length - 1, {block_bytes}L)) AS offset"
    )
    block_ends_df = blocks_df.repartition(
        get_shuffle_partitions(files_df.sparkSession)
    ).mapInArrow(
        partial(_find_document_ends, end_id, np.dtype(id_type), block_bytes),
        "path STRING, offset BIGINT, ends ARRAY<BIGINT>, found BIGINT, last_end BIGINT, file_end BIGINT",
    )
    block_ends_df = materialize(block_ends_df, "document-ends")

    preceding_window = (
        Window.partitionBy("path")
        .orderBy("offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_scan_df = block_ends_df.select(
        "path",
        "offset",
        exclusive_running_sum("found", "offset", "path").alias("first_document"),
        coalesce(F.max("last_end").over(preceding_window), lit(-1)).alias("end_before"),
    )
    starts_expr = "transform(ends, (_, place) -> if(place = 0, end_before, ends[place - 1]) + 1) AS starts"
    boundaries_df = block_ends_df.join(prefix_scan_df, ["path", "offset"]).selectExpr(
        "*", starts_expr
    )
    documents_df = boundaries_df.selectExpr(
        "path", "first_document", "file_end", "posexplode(arrays_zip(starts, ends))"
    )
    return documents_df.selectExpr(
        "path",
        "first_document + pos AS document",
        "col.starts AS start",
        "col.ends - col.starts AS n_tokens",
        "col.ends < file_end AS terminated",
    )


def _find_document_ends(
    end_id: int, id_type: np.dtype, block_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, for each block, the token positions within its file at which documents end."""
    for block in chain.from_iterable(batch.to_pylist() for batch in batches):
        path = block["path"]
        length = block["length"]
        offset = block["offset"]
        size = min(block_bytes, length - offset)
        file_end = length // id_type.itemsize
        with open_file(path) as file:
            data = file.read_at(size, offset)
        if len(data) != size or length % id_type.itemsize:
            raise ValueError(
                f"{path} does not hold {length} bytes of whole {id_type.itemsize}-byte ids"
            )
        ids = np.frombuffer(data, id_type)
        ends = np.flatnonzero(ids == end_id) + offset // id_type.itemsize
        if offset + size == length and ids[-1] != end_id:
            ends = np.append(ends, file_end)
        yield pa.record_batch(
            {
                "path": [path],
                "offset": [offset],
                "ends": pa.array([ends], pa.list_(pa.int64())),
                "found": [len(ends)],
                "last_end": [int(ends.max(initial=-1))],
                "file_end": [file_end],
            }
        )
