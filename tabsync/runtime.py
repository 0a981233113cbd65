"""Spark session utilities for shared scratch storage, checkpointing and concurrent jobs."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 6 * 1024**2
BROADCAST_BYTES = 32 * 1024**2
CONCURRENT_JOBS = 8
METADATA_ROW_LIMIT = 2_000_000
_HASH_TABLE_BYTES_PER_ROW = 32


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder that goes with the process.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tabsync-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
        sc.setCheckpointDir(shared_dir)
        shared_dir = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet for predicate pushdown, column pruning and accurate size stats."""
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach an observation that computes the given aggregates during the next action on ``rows``.

    The metrics are exact only if there is no downstream shuffle, because a retried map stage counts its rows again.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        ),
        observation,
    )


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows``, computing the row count (key ``"rows"``) and any extra ``metrics`` in the same job."""
    observed_df, observation = observe_metrics(rows, rows=count("*"), **metrics)
    return checkpoint(observed_df), observation.get


def checkpoint_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Checkpoint ``rows`` and return the result with a flag for whether it is small enough to broadcast."""
    checkpointed_df, stats = checkpoint_with_metrics(rows, is_small=_is_broadcastable())
    return checkpointed_df, stats["is_small"]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if it is small enough.

    Spark cannot estimate the output size of a join or aggregation, so it would otherwise shuffle the other side
    before the actual size is known.
    """
    return broadcast_if_small_with_metrics(rows)[0]


def broadcast_if_small_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`broadcast_if_small`, but also compute ``metrics`` in the same job."""
    checkpointed_df, stats = checkpoint_with_metrics(
        rows, is_small=_is_broadcastable(), **metrics
    )
    return broadcast(checkpointed_df) if stats["is_small"] else checkpointed_df, stats


def _is_broadcastable() -> Column:
    row_bytes = octet_length(to_json(struct("*"))) + _HASH_TABLE_BYTES_PER_ROW
    return coalesce(F.sum(row_bytes), lit(0)) <= BROADCAST_BYTES


def collect_metadata(rows: DataFrame, limit: int = METADATA_ROW_LIMIT) -> list[Row]:
    """Collect job metadata, such as active configs and their headers. Raise rather than truncate above ``limit``."""
    collected_rows = rows.limit(limit + 1).collect()
    if len(collected_rows) > limit:
        raise ValueError(f"expected at most {limit} rows of {', '.join(rows.columns)}")
    return collected_rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from mappings without using a Python worker. Missing fields are null."""
    fields = StructType.fromDDL(schema)
    return spark.createDataFrame(create_arrow_table(rows, fields), fields)


def create_arrow_table(
    rows: Iterable[Mapping[str, Any]], fields: StructType
) -> pa.Table:
    """Create a small Arrow table from mappings. Missing fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(fields))


def run_in_parallel[T](
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    concurrency: int = CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order.

    If an action fails, pending actions are skipped and running ones finish before the exception is re-raised.
    """
    futures, running = [], set()
    with ThreadPoolExecutor(concurrency) as pool:
        for action in actions:
            if len(running) == concurrency:
                finished, running = wait(running, return_when=FIRST_COMPLETED)
                if any(future.exception() for future in finished):
                    break
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))
            running.add(futures[-1])
    return [future.result() for future in futures]


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), parallelism(spark))


def ensure_min_partitions(scan_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Ensure ``scan_df`` has at least one partition per core, to parallelize expensive work on a few small files.

    A scan that already has enough partitions is not shuffled.
    """
    num_cores = parallelism(scan_df.sparkSession)
    return (
        scan_df
        if scan_df.rdd.getNumPartitions() >= num_cores
        else scan_df.repartition(num_cores, *partition_cols)
    )


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Cap Arrow batches sent to Python workers at about ``ARROW_BATCH_BYTES`` and return ``rows`` unchanged.

    The limit is a session-level config. A value already set by the user takes precedence.
    """
    set_default_conf(rows.sparkSession, ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
    return rows


def set_default_conf(spark: SparkSession, setting: str, value: int) -> None:
    """Set a session config unless it is already set."""
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, value)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the log tables."""
    return datetime.now(UTC).replace(tzinfo=None)
