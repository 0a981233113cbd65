"""Validate records and split them into accepted and rejected sets, without loading them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, isnull, when

from tabsync.operators.records import (
    join_configs_to_files,
    parse_records,
    validate_records,
)
from tabsync.sinks.tables import SnapshotTable
from tabsync.sources.csv_files import CsvFolder

_RECORD_KEY = ["config_id", "file_id", "record_no"]


def validate_and_split_records(
    configs: DataFrame, records: DataFrame, files: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Validate every file of the active CSV configs and return the accepted and rejected records.

    Both are written in one pass, as partitions ``outcome=accepted`` and ``outcome=rejected`` of the new directory
    ``path``. Accepted records are stored as parsed cells, and rejected records as raw text with a reject reason.
    """
    is_valid = isnull("reject_reason")
    outputs = validate_records(
        parse_records(records, join_configs_to_files(configs, files))
    ).select(
        *_RECORD_KEY,
        when(is_valid, col("cells")).alias("cells"),
        "reject_reason",
        when(~is_valid, col("record_text")).alias("record_text"),
        when(is_valid, "accepted").otherwise("rejected").alias("outcome"),
    )
    outputs.write.partitionBy("outcome").parquet(path)
    stored = records.sparkSession.read.schema(outputs.schema).parquet(path)
    return (
        stored.where("outcome = 'accepted'").select(*_RECORD_KEY, "cells"),
        stored.where("outcome = 'rejected'").select(
            *_RECORD_KEY, "reject_reason", "record_text"
        ),
    )


def read_csv_folder(
    spark: SparkSession, path: str, columns: Sequence[str], quarantine: SnapshotTable
) -> DataFrame:
    """Read ``columns`` from the well-formed CSV records under ``path``, with the source file first as ``_sync_file``.

    Malformed records are written to ``quarantine`` with their file and line number.
    """
    records = CsvFolder(spark, path).read(columns)
    quarantine.publish(records.where(isnull("cells")).drop("cells"))
    cells = [get("cells", index).alias(name) for index, name in enumerate(columns)]
    return records.where(isnotnull("cells")).select(
        col("file").alias("_sync_file"), *cells
    )
