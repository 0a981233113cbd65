"""Streaming metrics computed from the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tabsync.operators.runs import count_hourly_runs
from tabsync.sinks.tables import SnapshotTable
from tabsync.streaming.batches import for_each_batch, read_state_before


def hourly_counts_stream(
    runs: DataFrame, counts_table: SnapshotTable
) -> DataStreamWriter:
    """Update ``counts_table`` from a stream of audit rows by adding each batch's hourly counts to the stored totals.

    A streaming aggregation would keep a second copy of this small table, and commit a state store for every shuffle
    partition in every batch.
    """

    def process_batch(batch_df: DataFrame, step: str) -> None:
        batch_counts = count_hourly_runs(batch_df)
        sum_exprs = [
            F.sum(name).alias(name)
            for name in batch_counts.columns
            if name != "hour_start"
        ]
        combined_counts = read_state_before(
            counts_table, step, batch_counts
        ).unionByName(batch_counts)
        counts_table.publish(
            combined_counts.groupBy("hour_start").agg(*sum_exprs), step=step
        )

    return for_each_batch(runs, process_batch)
