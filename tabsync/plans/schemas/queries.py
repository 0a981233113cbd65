"""Queries over a dataset's schema log and catalog scans."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from tabsync.models.column_types import suggest_types
from tabsync.operators import drift, schema_log
from tabsync.runtime import new_scratch_path
from tabsync.schemas import ADD, MODIFY, REMOVE, SCHEMA_LOG
from tabsync.sinks.tables import AppendLog
from tabsync.sources.dataset import read_table

DEFAULT_AS_OF_TIME = datetime(2025, 5, 1)


def _read_schema_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "schema_log")


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_columns")


def _compare_catalog_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.compare_catalog(
        _read_catalog(spark, data_dir), _read_schema_log(spark, data_dir)
    )


def catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current columns of each table in the database catalog."""
    return drift.get_catalog_snapshot(_read_catalog(spark, data_dir))


def current_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current recorded schema of each source."""
    return schema_log.get_current_schema(_read_schema_log(spark, data_dir))


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the catalog against the recorded schemas, numbering the column additions, type changes and removals."""
    return drift.get_numbered_actions(_compare_catalog_to_log(spark, data_dir))


def added_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog columns that are missing from their table's recorded schema."""
    return drift.get_drift_actions(_compare_catalog_to_log(spark, data_dir), ADD).drop(
        "action_type", "old_data_type"
    )


def modified_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog columns whose type differs from the recorded type. Type widening counts as a change."""
    return drift.get_drift_actions(
        _compare_catalog_to_log(spark, data_dir), MODIFY
    ).drop("action_type")


def removed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recorded columns that no longer exist in their catalog table."""
    return drift.get_drift_actions(
        _compare_catalog_to_log(spark, data_dir), REMOVE
    ).drop("action_type", "ordinal_position", "data_type")


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a human-readable message for each table with schema drift."""
    return drift.build_drift_report(_compare_catalog_to_log(spark, data_dir))


def drift_blocked_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find database configs that schema drift would block, and flag whether their key is affected."""
    blocked_configs = drift.blocked_configs(
        read_table(spark, data_dir, "load_configs"),
        _compare_catalog_to_log(spark, data_dir),
    )
    return blocked_configs.select(
        "config_id",
        "source_database",
        "source_table",
        "is_active",
        "action_count",
        "key_affected",
    )


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded column change with its old and new type and its validity period."""
    return schema_log.build_schema_history(_read_schema_log(spark, data_dir))


def schema_as_of(
    spark: SparkSession, data_dir: str, as_of_time: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Return each source's schema as of ``as_of_time``."""
    return schema_log.get_schema_as_of(_read_schema_log(spark, data_dir), as_of_time)


def catalog_scan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive catalog scans of each table, including column length changes."""
    return drift.diff_consecutive_scans(_read_catalog(spark, data_dir))


def rename_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find removal and addition pairs in the schema log that are likely column renames."""
    return schema_log.find_rename_candidates(_read_schema_log(spark, data_dir))


def column_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find column names recorded with different types across sources."""
    return schema_log.find_column_type_conflicts(_read_schema_log(spark, data_dir))


def suggest_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each new column's type from its name and return it alongside the actual type."""
    baseline_columns = drift.get_database_baselines(_read_schema_log(spark, data_dir))
    return suggest_types(
        baseline_columns, added_columns(spark, data_dir).drop("ordinal_position")
    )
