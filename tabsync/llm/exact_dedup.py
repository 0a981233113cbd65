"""Exact deduplication, both within a batch of documents and against all previously seen documents.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space; null equals
empty. Only SHA-256 digests are stored or shuffled, so text length does not matter. Duplicates are pre-aggregated
before each shuffle and results are joined back with a salted join, which handles skew even when one text makes up
most of the corpus.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    pmod,
    regexp_replace,
    sha2,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tabsync.files import Folder
from tabsync.llm.corpus import (
    DOCUMENT_KEY,
    dedup_priority,
    filter_kept_documents,
    select_text_columns,
)
from tabsync.llm.perfect_hash import PerfectHash
from tabsync.operators.skew import salted_join
from tabsync.runtime import (
    materialize,
    new_scratch_path,
    get_shuffle_partitions,
    ensure_min_partitions,
)

DIGESTS_PER_SHARD = 32_768
_SHARDS_SCHEMA = "shard BIGINT, level_words ARRAY<BIGINT>, bits BINARY, digests BINARY, winners ARRAY<BIGINT>"
# Matches every whitespace run except a single space, which is by far the most common and needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def compute_digests(docs: DataFrame) -> DataFrame:
    """Return each document's key and the SHA-256 ``digest`` of its normalised text."""
    digest = unhex(sha2(regexp_replace("text", _IRREGULAR_WHITESPACE, " "), 256))
    return ensure_min_partitions(select_text_columns(docs)).select(
        *DOCUMENT_KEY, digest.alias("digest")
    )


class DigestIndex:
    """Index of the distinct digests of previously seen documents, stored in the directory ``path``.

    Digests are hash-partitioned into shards of bounded size. Each shard is one Parquet row holding a minimal perfect
    hash function and, for each slot, the full digest and the id of the retained document (the ``winner``).
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def build(self, digests: DataFrame, previous: DigestIndex | None = None) -> None:
        """Build the index from :func:`compute_digests` output, which is read twice. The directory must be new.

        All entries of a ``previous`` index are carried over with their retained ids, so historical texts never need
        to be reread. The previous index is not modified.
        """
        entries = digests.groupBy("digest").agg(F.min("doc_id").alias("winner"))
        max_entries = digests.count()
        if previous is not None:
            existing = previous.entries()
            entries = existing.unionByName(
                entries.join(existing, "digest", "left_anti")
            )
            max_entries = max_entries + existing.count()
        num_shards = max(
            get_shuffle_partitions(self._spark),
            math.ceil(max_entries / DIGESTS_PER_SHARD),
        )
        sharded = entries.withColumn("shard", _shard_id(num_shards)).groupBy("shard")
        sharded.applyInArrow(_build_shard, _SHARDS_SCHEMA).write.parquet(
            self._folder / "shards"
        )
        self._folder.create_text("index.json", json.dumps({"shards": num_shards}))

    def entries(self) -> DataFrame:
        """Return each indexed ``digest`` with its ``winner``."""
        return (
            self._stored()
            .select("digests", "winners")
            .mapInArrow(_unpack_shards, "digest BINARY, winner BIGINT")
        )

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add a ``seen`` flag and, if seen, the ``winner`` to ``rows``, which must be unique by ``digest``."""
        num_shards = json.loads(self._folder.read_text("index.json"))["shards"]
        schema = (
            StructType(list(rows.schema)).add("seen", "boolean").add("winner", "long")
        )
        queries = rows.withColumn("shard", _shard_id(num_shards))
        return (
            queries.groupBy("shard")
            .cogroup(self._stored().groupBy("shard"))
            .applyInArrow(_probe_shard, schema)
        )

    def _stored(self) -> DataFrame:
        return self._spark.read.schema(_SHARDS_SCHEMA).parquet(self._folder / "shards")


def find_exact_duplicates(
    docs: DataFrame, history: DigestIndex | None = None
) -> DataFrame:
    """Return each row's key and ``digest``, its duplicate group's ``keep_id`` and ``group_size``, and a ``kept`` flag.

    A text found in ``history`` keeps the id recorded there, so rerunning a batch is idempotent. Other texts are
    deduplicated within the batch, keeping the lowest id. If no history is given, one is built from the lower half of
    the id range. ``group_size`` counts rows of ``docs``.

    Null ids have the lowest priority. Rows with the same id and text get the same result. Other columns are dropped,
    and empty input gives empty output.
    """
    spark = docs.sparkSession
    digests = materialize(compute_digests(docs), "digests")
    if history is None:
        min_id, max_id = digests.agg(F.min("doc_id"), F.max("doc_id")).first()
        history = DigestIndex(spark, new_scratch_path(spark, "digest-index"))
        history.build(
            digests.where(col("doc_id") <= ((min_id or 0) + (max_id or 0)) // 2)
        )
    groups = digests.groupBy("digest").agg(
        F.min(dedup_priority()).alias("first"), count("*").alias("group_size")
    )
    joined = salted_join(
        digests,
        history.look_up(groups),
        ["digest"],
        DOCUMENT_KEY,
        salts=get_shuffle_partitions(spark),
    )
    keep_id = when(col("seen"), col("winner")).otherwise(col("first.doc_id"))
    loses_tiebreak = col("doc_id").eqNullSafe(col("first.doc_id")) & (
        col("text_hash") != col("first.text_hash")
    )
    is_kept = col("doc_id").eqNullSafe(keep_id) & ~loses_tiebreak
    return joined.select(
        *DOCUMENT_KEY,
        "digest",
        keep_id.alias("keep_id"),
        "group_size",
        is_kept.alias("kept"),
    )


def remove_exact_duplicates(
    docs: DataFrame, history: DigestIndex | None = None
) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns and at most one row per text."""
    return filter_kept_documents(
        docs,
        materialize(
            find_exact_duplicates(docs, history).select(*DOCUMENT_KEY, "kept"),
            "verdicts",
        ),
    )


def _shard_id(num_shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(num_shards))


def _digests_to_uint64(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_numpy()), "<u8").reshape(-1, 4)


def _build_shard(rows: pa.Table) -> pa.Table:
    keys = _digests_to_uint64(rows["digest"])
    perfect_hash = PerfectHash.build(keys)
    slot_order = np.argsort(perfect_hash.slots(keys))
    keep_ids = rows["winner"].take(slot_order).combine_chunks()
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "level_words": [perfect_hash.level_words],
            "bits": [perfect_hash.bits.tobytes()],
            "digests": [keys[slot_order].tobytes()],
            "winners": pa.ListArray.from_arrays([0, len(keep_ids)], keep_ids),
        }
    )


def _unpack_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for packed_digests, keep_ids in zip(
            batch["digests"], batch["winners"], strict=True
        ):
            digests = pa.Array.from_buffers(
                pa.binary(32), len(keep_ids), [None, packed_digests.as_buffer()]
            )
            yield pa.record_batch(
                {"digest": digests.cast(pa.binary()), "winner": keep_ids.values}
            )


def _probe_shard(rows: pa.Table, stored: pa.Table) -> pa.Table:
    seen = np.zeros(len(rows), bool)
    keep_ids = pa.nulls(len(rows), pa.int64())
    if len(rows) and len(stored):
        keys = _digests_to_uint64(rows["digest"])
        perfect_hash = PerfectHash(
            stored["level_words"][0].as_py(),
            np.frombuffer(stored["bits"][0].as_py(), "<u8"),
        )
        slots = perfect_hash.slots(keys)
        # The perfect hash also maps most non-members to a slot, so confirm membership against the stored digest.
        seen = (slots >= 0) & (
            _digests_to_uint64(stored["digests"])[slots] == keys
        ).all(axis=1)
        keep_ids = stored["winners"][0].values.take(pa.array(slots, mask=~seen))
    return (
        rows.drop_columns("shard")
        .append_column("seen", pa.array(seen))
        .append_column("winner", keep_ids)
    )
