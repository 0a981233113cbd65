"""Queries over a dataset's archive of CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tabsync.jobs.screening import validate_and_split_records
from tabsync.operators import profiling
from tabsync.operators.records import filter_valid_files, infer_schemas, parse_records
from tabsync.runtime import new_scratch_path, ensure_min_partitions
from tabsync.sources.dataset import read_table


def _read_csv_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    records = ensure_min_partitions(
        read_table(spark, data_dir, "csv_records"), "record_no"
    )
    return records, read_table(spark, data_dir, "csv_files")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of each valid file into fields, flagging malformed records."""
    records, files = _read_csv_tables(spark, data_dir)
    parsed = parse_records(records, filter_valid_files(files))
    return parsed.select(
        "file_id", "record_no", isnull("cells").alias("malformed"), "cells"
    )


def csv_schema_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each valid file from all of its values."""
    records, files = _read_csv_tables(spark, data_dir)
    return infer_schemas(records, filter_valid_files(files)).drop("file_path")


def split_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid and rejected records of active feeds separately, and return the rejected records."""
    configs = read_table(spark, data_dir, "load_configs")
    _, rejected = validate_and_split_records(
        configs, *_read_csv_tables(spark, data_dir), new_scratch_path(spark, "screened")
    )
    return rejected


def delivery_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the deliveries in which a feed's columns or inferred types changed."""
    return profiling.detect_schema_changes(*_read_csv_tables(spark, data_dir))


def delivery_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys that each delivery added, changed, repeated and removed."""
    return profiling.count_row_changes(
        read_table(spark, data_dir, "load_configs"), *_read_csv_tables(spark, data_dir)
    )


def type_drift_culprits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values that do not match their column's recorded type."""
    configs = read_table(spark, data_dir, "load_configs")
    log = read_table(spark, data_dir, "schema_log")
    return profiling.find_type_mismatches(
        configs, *_read_csv_tables(spark, data_dir), log
    )


def csv_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each file's columns with exact counts and flag candidate keys."""
    return profiling.profile_columns(*_read_csv_tables(spark, data_dir))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values per feed and column."""
    return profiling.estimate_distinct_counts(*_read_csv_tables(spark, data_dir))


def approx_hot_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency values in each feed's columns, such as placeholder keys."""
    return profiling.find_frequent_values(*_read_csv_tables(spark, data_dir))
