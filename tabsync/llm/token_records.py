"""Store token ids as length-delimited binary records, with a separate offset index for shuffled reads.

All numbers are little-endian. A ``.records`` file holds one frame per document, in ascending ``doc_id`` order::

    u64 length | u32 checksum of the length | payload of that length | u32 checksum of the payload
    payload:  i64 doc_id | u8 1, or 0 for a null id | u8 bytes per token id | the token ids

Checksums are masked CRC-32s (rotated and offset), so checksums embedded in the data cannot cancel them out. The
matching ``.index`` file has two u64 values for each record and for the end of the file: the byte offset and the
number of preceding tokens. The Parquet table ``manifest`` lists the files. Spark commits it, so orphaned files from
failed tasks are never listed, and a dataset without a manifest is incomplete.

A null or empty text produces a record containing only the end id. Long texts are not split. Every row is written,
including duplicates; null ids sort first, and rows with the same id are ordered by text hash. Other columns are
not stored. Empty input produces a dataset with no record files.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from tabsync.llm.arrays import RaggedArray, lengths_to_offsets
from tabsync.llm.corpus import DOCUMENT_KEY, select_text_columns, exclusive_running_sum
from tabsync.llm.task_files import task_attempt_file_name, create_file, open_file
from tabsync.llm.tokenizing import Encoder
from tabsync.runtime import get_shuffle_partitions

BYTES_PER_READ = 4 * 1024**2
_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_PAYLOAD_HEADER_FORMAT = "<q?B"
_CRC_MASK_DELTA = 0xA282EAD8
_MANIFEST_SCHEMA = "part INT, file STRING, n_records BIGINT, n_tokens BIGINT"
_LOCATIONS_SCHEMA = (
    "record BIGINT, start BIGINT, file STRING, offset BIGINT, size BIGINT"
)
_RECORDS_SCHEMA = (
    "record BIGINT, start BIGINT, doc_id BIGINT, n_tokens BIGINT, ids BINARY"
)


def _masked_crc(data: bytes | memoryview) -> bytes:
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _CRC_MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def to_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one document as a record."""
    payload = (
        struct.pack(
            _PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, ids.itemsize
        )
        + ids.tobytes()
    )
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join([length, _masked_crc(length), payload, _masked_crc(payload)])


def from_record(record: bytes | memoryview) -> tuple[int | None, np.ndarray]:
    """Deserialize a record into its document id and token ids. Raise ``ValueError`` if it is corrupt."""
    header_size = _LENGTH_BYTES + _CHECKSUM_BYTES
    payload = record[header_size:-_CHECKSUM_BYTES]
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    if record[:header_size] != length + _masked_crc(length) or record[
        -_CHECKSUM_BYTES:
    ] != _masked_crc(payload):
        raise ValueError("a token record does not match its length or its checksums")
    doc_id, has_id, width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )


class TokenRecords:
    """A dataset of record files in the directory ``path``.

    Reads return each document's ``record`` number, ``start`` (the total tokens in all preceding records),
    ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian unsigned 32-bit integers).
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path.rstrip("/")

    def write(
        self,
        docs_df: DataFrame,
        encoder: Encoder,
        end_id: int,
        files: int | None = None,
    ) -> None:
        """Encode ``docs_df`` into a new dataset of up to ``files`` files (default: one per shuffle partition)."""
        partitioned_df = select_text_columns(docs_df).repartitionByRange(
            files or get_shuffle_partitions(self._spark), *DOCUMENT_KEY
        )
        write_partition = partial(_write_part, self._path, encoder, end_id)
        manifest_df = partitioned_df.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
            write_partition, _MANIFEST_SCHEMA
        )
        manifest_df.write.parquet(f"{self._path}/manifest")

    def locations(self) -> DataFrame:
        """Return each record's location from the index files, without reading the records."""
        return self._files().mapInArrow(
            partial(_read_indexes, self._path), _LOCATIONS_SCHEMA
        )

    def read(self, locations_df: DataFrame | None = None) -> DataFrame:
        """Read the records at ``locations_df`` in that order, or all records by default. Verify every checksum."""
        path = self._path
        if locations_df is not None:
            return locations_df.mapInArrow(
                partial(_read_records, path), _RECORDS_SCHEMA
            )
        # Use a single mapInArrow, since each Python operator in a task needs its own worker process.
        return self._files().mapInArrow(
            lambda files: _read_records(path, _read_indexes(path, files)),
            _RECORDS_SCHEMA,
        )

    def read_shuffled(self, seed: int) -> DataFrame:
        """Read all records in an order determined by ``seed``. Only the index is shuffled; tokens are read in place."""
        keyed_df = self.locations().withColumn("draw", xxhash64(lit(seed), "record"))
        return self.read(
            keyed_df.repartitionByRange(
                get_shuffle_partitions(self._spark), "draw"
            ).sortWithinPartitions("draw")
        )

    def _files(self) -> DataFrame:
        manifest_df = self._spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self._path}/manifest"
        )
        files_df = manifest_df.select(
            "file",
            exclusive_running_sum("n_records", "part").alias("record"),
            exclusive_running_sum("n_tokens", "part").alias("start"),
        )
        return files_df.repartition(get_shuffle_partitions(self._spark))


def _write_part(
    path: str, encoder: Encoder, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoded_batches = encoder.encode(batches, end_id)
    first_batch = next(encoded_batches, None)
    if first_batch is None:
        return
    file_name = task_attempt_file_name()
    frame_sizes = []
    token_counts = []
    with create_file(f"{path}/{file_name}.records") as file:
        for batch, ids in chain([first_batch], encoded_batches):
            downcast_ids = RaggedArray(
                ids.values.astype(encoder.id_type(end_id)), ids.offsets
            )
            frames = list(
                map(to_record, batch["doc_id"].to_pylist(), downcast_ids.rows())
            )
            file.write(b"".join(frames))
            frame_sizes.append(np.fromiter(map(len, frames), np.int64))
            token_counts.append(ids.lengths)
    index = np.column_stack(
        [
            lengths_to_offsets(np.concatenate(frame_sizes)),
            lengths_to_offsets(np.concatenate(token_counts)),
        ]
    )
    with create_file(f"{path}/{file_name}.index") as file:
        file.write(index.astype("<u8").tobytes())
    partition_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    yield pa.record_batch(
        {
            "part": partition_id,
            "file": [file_name],
            "n_records": [len(index) - 1],
            "n_tokens": index[-1:, 1],
        }
    )


def _read_indexes(
    path: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with open_file(f"{path}/{entry['file']}.index") as file:
            byte_offsets, token_offsets = (
                np.frombuffer(file.read(), "<i8").reshape(-1, 2).T
            )
        n_records = len(byte_offsets) - 1
        yield pa.record_batch(
            {
                "record": entry["record"] + np.arange(n_records),
                "start": entry["start"] + token_offsets[:-1],
                "file": pa.repeat(entry["file"], n_records),
                "offset": byte_offsets[:-1],
                "size": np.diff(byte_offsets),
            }
        )


def _read_records(
    path: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        chunk_ids = np.cumsum(batch["size"].to_numpy()) // BYTES_PER_READ
        for rows in np.split(
            np.arange(len(batch)), np.flatnonzero(np.diff(chunk_ids)) + 1
        ):
            chunk = batch.take(rows)
            doc_ids, tokens = zip(*map(from_record, _fetch(path, chunk)), strict=True)
            ids = RaggedArray(
                np.concatenate(tokens, dtype="<u4"),
                lengths_to_offsets(np.fromiter(map(len, tokens), np.int64)),
            )
            columns = [
                chunk["record"],
                chunk["start"],
                pa.array(doc_ids, pa.int64()),
                ids.lengths,
                ids.to_binary(),
            ]
            yield pa.record_batch(
                columns, ["record", "start", "doc_id", "n_tokens", "ids"]
            )


def _fetch(path: str, locations: pa.RecordBatch) -> list[memoryview]:
    """Read the bytes at each location, opening each file once and coalescing adjacent records into one read."""
    file_names = locations["file"].to_pylist()
    offsets = locations["offset"].to_numpy()
    ends = offsets + locations["size"].to_numpy()
    bytes_by_row = {}
    sorted_rows = sorted(
        range(len(file_names)), key=lambda row: (file_names[row], offsets[row])
    )
    for file_name, group in groupby(sorted_rows, file_names.__getitem__):
        rows = np.fromiter(group, np.int64)
        with open_file(f"{path}/{file_name}.records") as file:
            for contiguous_rows in np.split(
                rows, np.flatnonzero(offsets[rows[1:]] != ends[rows[:-1]]) + 1
            ):
                start = offsets[contiguous_rows[0]]
                data = memoryview(
                    file.read_at(ends[contiguous_rows[-1]] - start, start)
                )
                bytes_by_row.update(
                    {
                        row: data[offsets[row] - start : ends[row] - start]
                        for row in contiguous_rows.tolist()
                    }
                )
    return [bytes_by_row[row] for row in range(len(file_names))]
