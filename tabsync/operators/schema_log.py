"""Operators for querying the append-only schema log.

Each schema version of a source has one entry per changed column. Entries are ordered by version, never by
timestamp, and exact duplicates count once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from tabsync.functions.columns import hash_prefixed_keys
from tabsync.functions.times import timestamp_ntz_literal
from tabsync.operators.skew import broadcast_or_salted_join
from tabsync.schemas import ADD, REMOVE, SOURCE

SOURCE_COLUMN_KEY = [*SOURCE, "column_name"]
_ATTRIBUTE_COLUMNS = ("ordinal_position", "data_type", "schema_version", "action_type")
ENTRY_COLUMNS = [*SOURCE_COLUMN_KEY, *_ATTRIBUTE_COLUMNS]


def _is_removal() -> Column:
    return col("action_type") == REMOVE


def _column_version_window() -> WindowSpec:
    return Window.partitionBy(xxhash64(*SOURCE_COLUMN_KEY), *SOURCE_COLUMN_KEY).orderBy(
        "schema_version"
    )


def get_latest_entries(
    log: DataFrame, fields: Sequence[str] = _ATTRIBUTE_COLUMNS
) -> DataFrame:
    """Return ``fields`` from the latest entry for each column, including removals."""
    latest_entry = max_by(struct(*fields), "schema_version").alias("entry")
    return (
        log.groupBy(*hash_prefixed_keys(*SOURCE_COLUMN_KEY))
        .agg(latest_entry)
        .select(*SOURCE_COLUMN_KEY, "entry.*")
    )


def filter_active_columns(entries: DataFrame) -> DataFrame:
    """Filter removed columns out of the result of :func:`get_latest_entries`."""
    return entries.where(~_is_removal()).drop("action_type")


def get_current_schema(log: DataFrame) -> DataFrame:
    """Return the current recorded schema of each source, with one row per active column."""
    return filter_active_columns(get_latest_entries(log))


def get_latest_versions(log: DataFrame, output_col: str) -> DataFrame:
    """Return the highest schema version of each source as ``output_col``."""
    return log.groupBy(*SOURCE).agg(F.max("schema_version").alias(output_col))


def get_schema_as_of(log: DataFrame, as_of_time: datetime) -> DataFrame:
    """Return each source's schema at the highest version recorded at or before ``as_of_time``."""
    versions = get_latest_versions(
        log.where(col("recorded_at") <= timestamp_ntz_literal(as_of_time)),
        "as_of_version",
    )
    as_of_entries = broadcast_or_salted_join(
        log, versions, SOURCE, ["column_name"]
    ).where("schema_version <= as_of_version")
    return filter_active_columns(
        get_latest_entries(
            as_of_entries,
            ["ordinal_position", "data_type", "as_of_version", "action_type"],
        )
    )


def build_schema_history(log: DataFrame) -> DataFrame:
    """Return each column change with its old and new type, and the version and timestamp that superseded it."""
    version_window = _column_version_window()
    type_after = when(~_is_removal(), col("data_type")).alias("type_after")
    entry_cols = [*SOURCE_COLUMN_KEY, "schema_version", "action_type", "recorded_at"]
    return (
        log.select(*entry_cols, type_after)
        .distinct()
        .select(
            *entry_cols,
            lag("type_after").over(version_window).alias("type_before"),
            "type_after",
            lead("schema_version").over(version_window).alias("next_version"),
            lead("recorded_at").over(version_window).alias("next_recorded_at"),
        )
    )


def find_rename_candidates(log: DataFrame) -> DataFrame:
    """Find likely renames: exactly one removal and one addition with the same version, position and type.

    Entries are counted per position and type instead of self-joined, so ambiguous groups cause no row explosion.
    """

    def resolve_attribute(col_name: str) -> Column:
        return when(
            _is_removal(), lag(col_name).over(_column_version_window())
        ).otherwise(col(col_name))

    def column_name_for(action_type: str) -> Column:
        return when(col("action_type") == action_type, col("column_name"))

    match_cols = ["ordinal_position", "data_type"]
    return (
        log.select(*ENTRY_COLUMNS)
        .distinct()
        .withColumns({col_name: resolve_attribute(col_name) for col_name in match_cols})
        .dropna(subset=match_cols)
        .groupBy(*SOURCE, "schema_version", *match_cols)
        .agg(
            (
                (count(column_name_for(REMOVE)) == 1)
                & (count(column_name_for(ADD)) == 1)
            ).alias("unambiguous"),
            F.min(column_name_for(REMOVE)).alias("old_column_name"),
            F.min(column_name_for(ADD)).alias("new_column_name"),
        )
        .where("unambiguous")
        .select(
            *SOURCE, "schema_version", "old_column_name", "new_column_name", *match_cols
        )
    )


def find_column_type_conflicts(log: DataFrame) -> DataFrame:
    """Find column names with conflicting types within a source system, and flag the most common type."""
    name_window = Window.partitionBy("source_system", "column_name")
    frequency_window = name_window.orderBy(desc("source_count"), "data_type")
    return (
        get_current_schema(log)
        .where(isnotnull("data_type"))
        .groupBy("source_system", "column_name", "data_type")
        .agg(
            count("*").alias("source_count"), F.min("source_table").alias("first_table")
        )
        .withColumn("is_usual", row_number().over(frequency_window) == 1)
        .withColumn("type_count", count("*").over(name_window))
        .where("type_count > 1")
        .drop("type_count")
    )


def build_next_version_entries(
    log: DataFrame, actions: DataFrame, recorded_at: datetime
) -> DataFrame:
    """Build log entries that record ``actions`` as the next schema version of each source."""
    versioned_actions = broadcast_or_salted_join(
        actions,
        get_latest_versions(log, "last_version"),
        SOURCE,
        ["column_name"],
        "left",
    )
    return build_log_entries(versioned_actions, lit(1), recorded_at)


def build_log_entries(
    actions: DataFrame, version_offset: Column, recorded_at: datetime
) -> DataFrame:
    """Convert ``actions`` to log entries at ``last_version + version_offset``, treating a null ``last_version`` as 0."""
    return actions.select(
        *SOURCE_COLUMN_KEY,
        "ordinal_position",
        "data_type",
        "action_type",
        lit(None).cast("string").alias("old_column_name"),
        lit(None).cast("string").alias("new_column_name"),
        (coalesce("last_version", lit(0)) + version_offset).alias("schema_version"),
        timestamp_ntz_literal(recorded_at).alias("recorded_at"),
    )
