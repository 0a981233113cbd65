"""Track current schemas and schema drift from streams of log entries and catalog scans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from tabsync.operators import drift
from tabsync.operators.merge import sparse_upsert
from tabsync.operators.schema_log import (
    ENTRY_COLUMNS,
    SOURCE_COLUMN_KEY,
    get_latest_entries,
)
from tabsync.runtime import checkpoint, broadcast_if_small
from tabsync.sinks.tables import AppendLog, SnapshotTable
from tabsync.streaming.batches import for_each_batch, read_state_before


def current_schema_stream(
    entries: DataFrame, state_table: SnapshotTable
) -> DataStreamWriter:
    """Maintain each column's latest entry in ``state_table``, from a stream of schema log ``entries``.

    Removals are kept as tombstones, so an older ADD that arrives late is ignored. Apply ``filter_active_columns``
    to the table to get the current schemas.
    """

    def process_batch(batch_df: DataFrame, step: str) -> None:
        snapshot = state_table.before(step)
        if snapshot is not None and snapshot.is_large():
            latest_df = sparse_upsert(
                snapshot.read(),
                get_latest_entries(batch_df),
                SOURCE_COLUMN_KEY,
                newer_by="schema_version",
            )
        else:
            latest_df = get_latest_entries(
                read_state_before(state_table, step, batch_df).unionByName(batch_df)
            )
        state_table.publish(latest_df, step=step)

    return for_each_batch(entries.select(*ENTRY_COLUMNS), process_batch)


def drift_alert_stream(
    catalog: DataFrame,
    schema_log: DataFrame,
    scan_log: AppendLog,
    alerts: SnapshotTable,
) -> DataStreamWriter:
    """Maintain an entry in ``alerts`` for each catalog scan of a table that differs from its ``schema_log`` baseline.

    A scan's rows may span several batches, so they are accumulated in ``scan_log``. Every scan that appears in a
    batch is re-evaluated on all of its rows, which retracts any false alert caused by an incomplete scan.
    """
    baselines = checkpoint(drift.get_database_baselines(schema_log))

    def process_batch(batch_df: DataFrame, step: str) -> None:
        scan_log.append(batch_df, part=step)
        batch_scans = broadcast_if_small(drift.list_scans(batch_df))
        recent_rows = scan_log.read().where(
            col("scanned_at") >= batch_scans.agg(F.min("scanned_at")).scalar()
        )
        new_alerts = drift.find_drifted_scans(recent_rows, batch_scans, baselines)
        unchanged_alerts = read_state_before(alerts, step, new_alerts).join(
            batch_scans, drift.CATALOG_SCAN_KEY, "left_anti"
        )
        alerts.publish(unchanged_alerts.unionByName(new_alerts), step=step)

    return for_each_batch(catalog, process_batch)
