"""Helpers for reading and running streams, and for processing micro-batches exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tabsync.sinks.tables import SnapshotTable


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under ``path``, oldest first, using the given schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def run_available_now(writer: DataStreamWriter, checkpoint_path: str) -> None:
    """Resume from the checkpoint at ``checkpoint_path``, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its step ID.

    The step ID is an idempotency key: it is stable when a batch is replayed and unique across streams.
    """

    def process_with_step_id(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}-{batch_id}")

    return stream.writeStream.foreachBatch(process_with_step_id)


def read_state_before(
    table: SnapshotTable, step: str, template_df: DataFrame
) -> DataFrame:
    """Read ``table`` as it was before any attempt at ``step``.

    If there is no earlier snapshot, return an empty DataFrame with the schema of ``template_df``.
    """
    snapshot = table.before(step)
    return template_df.limit(0) if snapshot is None else snapshot.read()
