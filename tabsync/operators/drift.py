"""Detect schema drift by comparing catalog scans and incoming schemas with their baselines and with each other.

Schemas are represented as one row per column, so a single query plan checks any number of tables of any width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    lower,
    row_number,
    struct,
    upper,
    when,
)

from tabsync.functions.columns import constant, hash_prefixed_keys, collect_ordered_list
from tabsync.functions.names import parse_key_columns
from tabsync.operators.schema_log import get_current_schema
from tabsync.runtime import broadcast_if_small
from tabsync.schemas import ADD, CATALOG_TABLE_KEY, MODIFY, MYSQL, REMOVE, SOURCE

CAPTURED = "CAPTURED"
PASSED = "PASSED"
DRIFTED = "DRIFTED"
CATALOG_SCAN_KEY = [*CATALOG_TABLE_KEY, "scanned_at"]
_CATALOG_COLUMN_KEY = [*CATALOG_TABLE_KEY, "column_name"]
_ARRIVAL_KEY = [*SOURCE, "run_id"]
_BASELINE_RUN_ID = -(2**63)
_ACTION_COLUMNS = [
    "action_type",
    "new.ordinal_position",
    "new.data_type",
    "old.data_type AS old_data_type",
]

# Prefix for the column name in a drift message, by action type.
ACTION_LABELS = {
    ADD: "New column added: ",
    MODIFY: "Data type changed: ",
    REMOVE: "Column removed: ",
}


def _select_scan_columns(catalog: DataFrame, *extra_cols: str) -> DataFrame:
    column_name = lower("column_name").alias("column_name")
    return catalog.select(
        *CATALOG_SCAN_KEY, column_name, "ordinal_position", "data_type", *extra_cols
    )


def _get_latest_scans(catalog: DataFrame) -> DataFrame:
    return broadcast_if_small(
        catalog.groupBy(*CATALOG_TABLE_KEY).agg(F.max("scanned_at").alias("scanned_at"))
    )


def get_catalog_snapshot(catalog: DataFrame) -> DataFrame:
    """Return each table's columns as of its latest scan, with names lowercased.

    If names collide after lowercasing, the column with the highest ordinal position is kept.
    """
    return (
        _select_scan_columns(catalog)
        .join(_get_latest_scans(catalog), CATALOG_SCAN_KEY, "left_semi")
        .groupBy(*hash_prefixed_keys(*_CATALOG_COLUMN_KEY))
        .agg(F.max(struct("ordinal_position", "data_type")).alias("described"))
        .select(*_CATALOG_COLUMN_KEY, "described.*")
    )


def get_database_baselines(schema_log: DataFrame) -> DataFrame:
    """Return the baseline columns of the database sources, which are identified by table name only."""
    current_schema = get_current_schema(schema_log.where(col("source_system") == MYSQL))
    return current_schema.selectExpr(
        "source_table AS table_name", "column_name", "ordinal_position", "data_type"
    )


def compare_columns(
    new_df: DataFrame, old_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Diff two sets of schemas in a single shuffle, matching on ``keys`` and column name.

    The ``new`` and ``old`` structs hold each side's remaining fields and are null if that side lacks the column. If
    a side has duplicate column names, the greatest struct is kept. ``action_type`` is ADD, REMOVE, MODIFY, or null
    if the types match. Position changes are ignored.
    """
    group_keys = [*keys, "column_name"]

    def pack_fields(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *group_keys,
            struct(*(name for name in df.columns if name not in group_keys)).alias(
                side
            ),
        )

    action = (
        when(isnull("old"), ADD)
        .when(isnull("new"), REMOVE)
        .when(~equal_null("new.data_type", "old.data_type"), MODIFY)
    )
    return (
        pack_fields(new_df, "new")
        .unionByName(pack_fields(old_df, "old"), allowMissingColumns=True)
        .groupBy(*hash_prefixed_keys(*group_keys))
        .agg(F.max("new").alias("new"), F.max("old").alias("old"))
        .select(*group_keys, "new", "old", action.alias("action_type"))
    )


def compare_with_previous(
    columns: DataFrame, versions: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Diff each schema version against the preceding one using :func:`compare_columns`.

    The output column ``previous`` holds the preceding version's ``order_col`` value. ``versions`` must have one row
    per combination of ``keys`` and ``order_col`` that occurs in ``columns``.
    """
    version_key = [*keys, order_col]
    previous = (
        lag(order_col)
        .over(Window.partitionBy(*keys).orderBy(order_col))
        .alias("previous")
    )
    version_pairs = broadcast_if_small(
        versions.select(*version_key, previous).where(isnotnull("previous"))
    )
    previous_df = columns.withColumnRenamed(order_col, "previous").join(
        version_pairs, [*keys, "previous"]
    )
    return compare_columns(
        columns.join(version_pairs, version_key),
        previous_df,
        [*version_key, "previous"],
    )


def compare_catalog(catalog: DataFrame, schema_log: DataFrame) -> DataFrame:
    """Diff each catalog table's latest scan against its baseline using :func:`compare_columns`."""
    latest_scans = _get_latest_scans(catalog)
    actual_df = _select_scan_columns(catalog).join(
        latest_scans, CATALOG_SCAN_KEY, "left_semi"
    )
    expected_df = get_database_baselines(schema_log).join(latest_scans, "table_name")
    return compare_columns(
        actual_df.drop("scanned_at"), expected_df.drop("scanned_at"), CATALOG_TABLE_KEY
    )


def compare_incoming_schemas(
    incoming_schemas: DataFrame, baselines: DataFrame, accept_drift: bool
) -> DataFrame:
    """Diff the incoming ``columns`` of each ``run_id`` against the expected schema using :func:`compare_columns`.

    The expected schema is the source's baseline, or its first incoming schema if it has no baseline. With
    ``accept_drift``, each run's schema becomes the expected schema for the next run. A column with no values matches
    any type and leaves the expected type unchanged.
    """
    actual_df = incoming_schemas.select(*_ARRIVAL_KEY, inline("columns"))
    baseline_df = baselines.withColumns(
        {"run_id": lit(_BASELINE_RUN_ID), "has_values": lit(True)}
    )
    versions = baseline_df.select(*actual_df.columns).union(actual_df)
    if accept_drift:
        previous_run_id = lag("run_id", default=_BASELINE_RUN_ID).over(
            Window.partitionBy(*SOURCE).orderBy("run_id")
        )
        run_pairs = incoming_schemas.select(
            *_ARRIVAL_KEY, previous_run_id.alias("previous")
        )
        column_window = Window.partitionBy(*SOURCE, "column_name").orderBy("run_id")
        sets_type = col("has_values") | ~lag("run_id").over(column_window).eqNullSafe(
            col("previous")
        )
        effective_type = last(
            when(sets_type, struct("data_type")), ignorenulls=True
        ).over(column_window)["data_type"]
        accepted_df = (
            versions.join(run_pairs, _ARRIVAL_KEY, "left")
            .withColumn("data_type", effective_type)
            .drop("previous")
        )
        expected_df = accepted_df.withColumnRenamed("run_id", "previous").join(
            run_pairs, [*SOURCE, "previous"]
        )
    else:
        with_first_run_id = versions.withColumn(
            "previous", F.min("run_id").over(Window.partitionBy(*SOURCE))
        )
        initial_schemas = with_first_run_id.where("run_id = previous").drop("run_id")
        expected_df = initial_schemas.join(
            incoming_schemas.select(*_ARRIVAL_KEY), SOURCE
        ).where("run_id > previous")
    is_untyped = (col("action_type") == MODIFY) & ~col("new.has_values")
    comparison = compare_columns(actual_df, expected_df, _ARRIVAL_KEY)
    return comparison.withColumn(
        "action_type", when(is_untyped, None).otherwise(col("action_type"))
    )


def summarize_drift_by_run(comparison: DataFrame, accept_drift: bool) -> DataFrame:
    """Return the number of ``recorded`` column changes per ``run_id``, or a ``message`` listing any rejected drift."""
    is_recorded = lit(accept_drift) | (count("old") == 0)
    return comparison.groupBy("run_id").agg(
        when(is_recorded, count("action_type")).otherwise(0).alias("recorded"),
        when(~is_recorded, _drift_message()).alias("message"),
    )


def get_recorded_actions(comparison: DataFrame, accept_drift: bool) -> DataFrame:
    """Return the actions that :func:`summarize_drift_by_run` counts as recorded."""
    is_recorded = lit(accept_drift) | (
        count("old").over(Window.partitionBy(*_ARRIVAL_KEY)) == 0
    )
    recorded_df = comparison.withColumn("is_recorded", is_recorded).where(
        "is_recorded AND action_type IS NOT NULL"
    )
    return recorded_df.selectExpr(*_ARRIVAL_KEY, "column_name", *_ACTION_COLUMNS)


def _action_counts() -> list[Column]:
    aliases = {ADD: "added", MODIFY: "modified", REMOVE: "removed"}
    return [
        count_if(col("action_type") == action).alias(alias)
        for action, alias in aliases.items()
    ]


def _action_order() -> Column:
    """Build a sort key: additions and type changes in table column order, then removals in baseline column order."""
    is_removed = isnull("new")
    position = when(is_removed, col("old.ordinal_position")).otherwise(
        col("new.ordinal_position")
    )
    return struct(is_removed, position.isNull(), position, "column_name")


def _drift_message() -> Column:
    labels = constant(ACTION_LABELS, "MAP<STRING, STRING>")
    line = concat(labels[col("action_type")], "column_name")
    return array_join(collect_ordered_list(line, _action_order()), "\n")


def verdicts(comparison: DataFrame) -> DataFrame:
    """Classify each table as CAPTURED (no baseline), PASSED (matches its baseline) or DRIFTED."""
    verdict = (
        when(count("old") == 0, CAPTURED)
        .when(count("action_type") == 0, PASSED)
        .otherwise(DRIFTED)
    )
    return comparison.groupBy(*CATALOG_TABLE_KEY).agg(
        verdict.alias("verdict"), *_action_counts()
    )


def get_drift_actions(comparison: DataFrame, *action_types: str) -> DataFrame:
    """Return the changed columns with their new and old types, filtered to ``action_types`` if any are given."""
    return comparison.where(
        col("action_type").isin(*action_types or ACTION_LABELS)
    ).selectExpr(*_CATALOG_COLUMN_KEY, *_ACTION_COLUMNS)


def get_numbered_actions(comparison: DataFrame) -> DataFrame:
    """Return all rows of :func:`get_drift_actions`, numbered within each table by ``action_seq``."""
    action_seq = row_number().over(
        Window.partitionBy(*CATALOG_TABLE_KEY).orderBy(_action_order())
    )
    numbered_df = comparison.where(isnotnull("action_type")).withColumn(
        "action_seq", action_seq
    )
    return numbered_df.selectExpr(*_CATALOG_COLUMN_KEY, "action_seq", *_ACTION_COLUMNS)


def get_recordable_actions(
    comparison: DataFrame, captures_only: bool = False
) -> DataFrame:
    """Return the actions that can be written to the schema log, keyed by source.

    Table names that occur in multiple databases are excluded because they would be ambiguous in the log.
    """
    is_recordable = F.min("database_name") == F.max("database_name")
    if captures_only:
        is_recordable &= count("old") == 0
    table_keys = comparison.groupBy("table_name").agg(
        when(is_recordable, F.min("database_name")).alias("database_name")
    )
    return get_drift_actions(
        comparison.join(table_keys, CATALOG_TABLE_KEY, "left_semi")
    ).select(
        lit(MYSQL).alias("source_system"),
        col("table_name").alias("source_table"),
        "column_name",
        "ordinal_position",
        "data_type",
        "action_type",
    )


def _aggregate_drifted_tables(comparison: DataFrame, *aggregates: Column) -> DataFrame:
    tables = comparison.groupBy(*CATALOG_TABLE_KEY).agg(
        count("old").alias("recorded"),
        count("action_type").alias("action_count"),
        *aggregates,
    )
    return tables.where("recorded > 0 AND action_count > 0").drop("recorded")


def build_drift_report(comparison: DataFrame) -> DataFrame:
    """Build a message for each drifted table, with one line per action."""
    return _aggregate_drifted_tables(comparison, _drift_message().alias("message"))


def blocked_configs(configs: DataFrame, comparison: DataFrame) -> DataFrame:
    """Return the database configs whose source table has drifted, with ``action_count`` and ``key_affected`` added."""
    changed_columns = collect_list(
        when(isnotnull("action_type"), col("column_name"))
    ).alias("changed")
    drifted_tables = _aggregate_drifted_tables(comparison, changed_columns).select(
        array(*CATALOG_TABLE_KEY).alias("catalog_table"), "action_count", "changed"
    )
    is_key_affected = isnotnull("primary_key") & arrays_overlap(
        "changed", parse_key_columns("primary_key")
    )
    return (
        configs.where(upper("source_system") == MYSQL)
        .join(
            drifted_tables,
            array("source_database", "source_table") == col("catalog_table"),
        )
        .withColumn("key_affected", is_key_affected)
        .drop("catalog_table", "changed")
    )


def list_scans(catalog: DataFrame) -> DataFrame:
    """Return one row per table and scan time."""
    return catalog.select(*CATALOG_SCAN_KEY).distinct()


def find_drifted_scans(
    catalog: DataFrame, scans: DataFrame, baselines: DataFrame
) -> DataFrame:
    """Return the ``scans`` that differ from their baseline (see :func:`get_database_baselines`), with action counts."""
    actual_df = _select_scan_columns(catalog).join(scans, CATALOG_SCAN_KEY, "left_semi")
    return (
        compare_columns(
            actual_df, baselines.join(scans, "table_name"), CATALOG_SCAN_KEY
        )
        .groupBy(*CATALOG_SCAN_KEY)
        .agg(
            ((count("old") > 0) & (count("action_type") > 0)).alias("drifted"),
            *_action_counts(),
        )
        .where("drifted")
        .drop("drifted")
    )


def diff_consecutive_scans(catalog: DataFrame) -> DataFrame:
    """Return the column changes between consecutive scans of each table, including length-only changes (RESIZE)."""
    resize_action = when(col("new.column_type") != col("old.column_type"), "RESIZE")
    return (
        compare_with_previous(
            _select_scan_columns(catalog, "column_type"),
            list_scans(catalog),
            CATALOG_TABLE_KEY,
            "scanned_at",
        )
        .select(
            *CATALOG_SCAN_KEY,
            "column_name",
            coalesce("action_type", resize_action).alias("change_kind"),
            col("old.column_type").alias("old_column_type"),
            col("new.column_type").alias("new_column_type"),
        )
        .where(isnotnull("change_kind"))
    )
