"""Streaming upserts and CSV ingestion."""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tabsync.config import LoadConfig
from tabsync.errors import ErrorKind
from tabsync.functions.columns import column, total, unique_column_name
from tabsync.functions.csv import count_null_cells
from tabsync.functions.text import has_nul
from tabsync.jobs.batch_writer import quarantine
from tabsync.operators import merge
from tabsync.operators.records import parse_records, with_column_names
from tabsync.runtime import run_in_parallel
from tabsync.sinks.journal import Journal, Run
from tabsync.sinks.tables import AppendLog
from tabsync.sinks.targets import Layout, TargetStore
from tabsync.sources.base import Batch
from tabsync.streaming.batches import for_each_batch

ACCEPTED_RECORDS_SCHEMA = "file_id BIGINT, record_no BIGINT, cells ARRAY<STRING>"
QUARANTINED_RECORDS_SCHEMA = (
    "file_id BIGINT, record_no BIGINT, reject_reason STRING, record_text STRING"
)


def upsert_stream(
    changes: DataFrame,
    order_by: str,
    config: LoadConfig,
    targets: TargetStore,
    journal: Journal,
) -> DataStreamWriter:
    """Upsert typed ``changes`` into the target of ``config``, quarantining rejects and logging one audit row per batch.

    The row with the highest ``order_by`` wins regardless of arrival order. To support this, the target stores the
    last applied ``order_by`` value for each key in a hidden column. A database target is updated in place; a
    Parquet target is rewritten on every batch.
    """
    columns = merge.lowercase_column_names(changes).columns
    layout = Layout.wanted_by(config, columns).fitted_into(
        targets.layout(config.target_name)
    )
    run_ids = count(journal.next_run_id())
    sequence_col = unique_column_name("_applied", layout.columns)

    def process_batch(batch_df: DataFrame, step: str) -> None:
        run = Run(next(run_ids), config, cycle=step, sink=targets.system)
        batch = Batch.of_table(batch_df, order_by)
        accepted_df, counts = quarantine(run, batch, journal)
        sequenced_df = accepted_df.withColumn(sequence_col, column(order_by.lower()))
        latest_df = merge.deduplicate_latest(
            sequenced_df, layout.keys, struct(sequence_col), [*columns, sequence_col]
        )
        inserted = targets.upsert(
            config.target_name,
            layout,
            merge.cast_columns_to_string(latest_df, [sequence_col]),
            sequence_col,
            step,
        )
        journal.run_log.append_rows(
            [run.audit_row(counts.with_inserts(inserted))], part=step
        )

    return for_each_batch(changes, process_batch)


def ingest_stream(
    records: DataFrame,
    files: DataFrame,
    accepted_log: AppendLog,
    quarantine_log: AppendLog,
) -> DataStreamWriter:
    """Parse raw CSV ``records`` using the headers in ``files``, and route each to the accepted or quarantine log.

    The logs use :data:`ACCEPTED_RECORDS_SCHEMA` and :data:`QUARANTINED_RECORDS_SCHEMA` respectively.
    """
    reject_reason = (
        when(isnull("column_names"), ErrorKind.BAD_HEADER.value)
        .when(isnull("cells"), merge.MALFORMED)
        .when(has_nul(col("record_text")), merge.NUL_CHARACTER)
    )
    parsed_df = parse_records(records, with_column_names(files)).select(
        "file_id",
        "record_no",
        "cells",
        reject_reason.alias("reject_reason"),
        "record_text",
    )

    def process_batch(batch_df: DataFrame, step: str) -> None:
        batch_df.persist()
        try:
            valid_df = batch_df.where(isnull("reject_reason")).select(
                "file_id", "record_no", "cells"
            )
            invalid_df = batch_df.where(isnotnull("reject_reason")).drop("cells")
            writes = [
                partial(accepted_log.append, valid_df, step),
                partial(quarantine_log.append, invalid_df, step),
            ]
            run_in_parallel(batch_df.sparkSession, writes)
        finally:
            batch_df.unpersist()

    return for_each_batch(parsed_df, process_batch)


def summarize_ingestion(accepted_df: DataFrame, quarantined_df: DataFrame) -> DataFrame:
    """Summarize the records written by :func:`ingest_stream`, per file and outcome."""
    null_count = count_null_cells("cells").alias("missing")
    valid_df = accepted_df.select(
        "file_id", "record_no", lit("accepted").alias("outcome"), null_count
    )
    invalid_df = quarantined_df.selectExpr(
        "file_id", "record_no", "reject_reason AS outcome"
    )
    return (
        valid_df.unionByName(invalid_df, allowMissingColumns=True)
        .groupBy("file_id", "outcome")
        .agg(
            F.count("*").alias("record_count"),
            F.max("record_no").alias("last_record_no"),
            total("missing").alias("missing_cells"),
        )
    )
