"""Queries over a dataset's control table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabsync.operators import configs, drift, lineage
from tabsync.runtime import new_scratch_path
from tabsync.schemas import LOAD_CONFIGS
from tabsync.sinks.tables import AppendLog
from tabsync.sources.dataset import read_table


def list_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all load configs, including inactive ones."""
    return read_table(spark, data_dir, "load_configs")


def active_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active load configs."""
    return configs.filter_active_configs(list_configs(spark, data_dir))


def register_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the requested configs to a persisted copy of the control table and read it back."""
    control_table = AppendLog(
        spark, new_scratch_path(spark, "control-table"), LOAD_CONFIGS
    )
    control_table.append(list_configs(spark, data_dir))
    control_table.append(
        configs.build_new_configs(
            control_table.read(), read_table(spark, data_dir, "config_requests")
        )
    )
    return control_table.read()


def config_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete, duplicate or conflicting configs."""
    return configs.find_config_conflicts(list_configs(spark, data_dir))


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table with all of its direct and transitive downstream tables."""
    return lineage.compute_transitive_closure(list_configs(spark, data_dir))


def lineage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of connected tables that can be run or migrated independently."""
    return lineage.find_table_groups(list_configs(spark, data_dir))


def load_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign loads to execution waves so that each runs after its upstream dependencies."""
    return lineage.assign_execution_waves(list_configs(spark, data_dir))


def drift_downstream_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that become stale because schema drift blocks an upstream load."""
    control_table = list_configs(spark, data_dir)
    catalog = read_table(spark, data_dir, "catalog_columns")
    log = read_table(spark, data_dir, "schema_log")
    blocked_configs = drift.blocked_configs(
        control_table, drift.compare_catalog(catalog, log)
    )
    return lineage.find_downstream_impact(control_table, blocked_configs)
