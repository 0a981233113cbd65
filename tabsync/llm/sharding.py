"""Seeded two-pass global shuffle of a corpus into shards, holding only one bucket in memory at a time.

The first pass assigns rows to buckets by a seeded hash. The second applies a Fisher-Yates shuffle to each bucket.
Concatenating the buckets gives a uniform random permutation (Sanders, 1998), which is split into shards whose row
counts differ by at most one.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from tabsync.functions.columns import total
from tabsync.llm.corpus import exclusive_running_sum
from tabsync.runtime import checkpoint_with_metrics, materialize, get_shuffle_partitions

BUCKET_BYTES = 16 * 1024**2
_ROW_OVERHEAD_BYTES = 64
# Skew detection margin: random variation alone won't put a bucket this many rows above twice its expected size.
_ROW_COUNT_SLACK = 64


def write_shuffled_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of :func:`shuffle_into_shards` as a new Parquet table partitioned by shard, and read it back."""
    shuffled = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a ``slot`` within that shard, both numbered consecutively from 0.

    Nulls are preserved, duplicate rows each get a slot, and existing ``shard`` or ``slot`` columns are replaced. With
    fewer rows than shards, the last shards are empty. The order depends only on the rows and the arguments, not on
    partitioning or the cluster. The exception is when duplicate rows (same id and text) are frequent enough to skew
    a bucket, in which case each row's input position is mixed into its hash.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    row_count, text_bytes = docs.agg(count("*"), total(octet_length("text"))).first()
    num_buckets = max(
        num_shards,
        math.ceil((text_bytes + row_count * _ROW_OVERHEAD_BYTES) / bucket_bytes),
    )
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    bucket = pmod("draw", lit(num_buckets))
    hashed = docs.drop("shard", "slot").select(
        row_hash.alias("draw"), struct("*").alias("row")
    )
    bucket_counts, metrics = checkpoint_with_metrics(
        hashed.groupBy(bucket.alias("bucket")).count(), fullest=F.max("count")
    )
    if (metrics["fullest"] or 0) > 2 * row_count / num_buckets + _ROW_COUNT_SLACK:
        hashed = materialize(
            hashed.withColumn("draw", xxhash64("draw", monotonically_increasing_id())),
            "drawn-rows",
        )
        bucket_counts = hashed.groupBy(bucket.alias("bucket")).count()
    bucket_offsets = bucket_counts.select(
        "bucket", exclusive_running_sum("count", "bucket").alias("first")
    )

    bucketed = hashed.withColumns(
        {"bucket": bucket, "tie": xxhash64(to_json(col("row").dropFields("text")))}
    )
    schema = StructType([bucketed.schema["row"]]).add("position", LongType())
    shuffled = (
        _group_round_robin(bucketed, num_buckets)
        .cogroup(_group_round_robin(bucket_offsets, num_buckets))
        .applyInArrow(_make_bucket_shuffler(seed), schema)
    )

    min_shard_size, num_larger_shards = divmod(row_count, num_shards)
    shard_expr = f"int(greatest(position DIV {min_shard_size + 1}, (position - {num_larger_shards}) DIV {max(min_shard_size, 1)}))"
    slot_expr = f"position - {shard_expr} * {min_shard_size}L - least({shard_expr}, {num_larger_shards})"
    return shuffled.selectExpr(
        "row.*", f"{slot_expr} AS slot", f"{shard_expr} AS shard"
    )


def _group_round_robin(df: DataFrame, num_buckets: int) -> GroupedData:
    """Group by bucket, assigning buckets to tasks round-robin. Hash partitioning would skew the load across tasks."""
    num_tasks = math.ceil(
        num_buckets / max(num_buckets // get_shuffle_partitions(df.sparkSession), 1)
    )
    assigned = df.withColumn("task", (col("bucket") % num_tasks).cast("int"))
    return assigned.repartitionById(num_tasks, "task").groupBy("task", "bucket")


def _make_bucket_shuffler(seed: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def shuffle_bucket(rows: pa.Table, bucket_offset: pa.Table) -> pa.Table:
        # Rows arrive in arbitrary order; sort them first so the shuffle is deterministic across task retries.
        order = (
            pc.sort_indices(rows, [("draw", "ascending"), ("tie", "ascending")])
            .to_numpy()
            .copy()
        )
        np.random.default_rng(
            [seed % 2**64, bucket_offset["bucket"][0].as_py()]
        ).shuffle(order)
        return pa.table(
            {
                "row": rows["row"].take(order),
                "position": bucket_offset["first"][0].as_py() + np.arange(len(order)),
            }
        )

    return shuffle_bucket
