"""Data profiling for delivered CSV files, and change detection between consecutive deliveries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lag,
    length,
    max_by,
    posexplode,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tabsync.functions import csv
from tabsync.operators.configs import filter_active_file_configs
from tabsync.operators.drift import compare_with_previous
from tabsync.operators.records import (
    explode_cells,
    explode_file_columns,
    filter_valid_files,
    infer_schemas,
    join_configs_to_files,
    parse_records,
    validate_records,
)
from tabsync.operators.schema_log import get_current_schema
from tabsync.runtime import checkpoint
from tabsync.schemas import CSV, MODIFY

FEED_COLUMN_KEY = ["file_path", "column_name"]

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_VALUE_SKETCH_BITS = 14
# A frequent-items sketch of this size has a count error below 0.2% of the number of values processed.
_TRACKED_VALUES = 1_000


def profile_columns(records: DataFrame, files: DataFrame) -> DataFrame:
    """Compute exact statistics for each column of each file, including whether it is a candidate key."""
    files = filter_valid_files(files)
    is_not_null = isnotnull("cell")
    statistics = (
        parse_records(records, files)
        .select("file_id", posexplode("cells").alias("index", "cell"))
        .groupBy("file_id", "index", "cell")
        .agg(count("*").alias("occurrences"))
        .groupBy("file_id", "index")
        .agg(
            F.sum("occurrences").alias("row_count"),
            F.sum(when(~is_not_null, col("occurrences"))).alias("missing_count"),
            count("cell").alias("distinct_count"),
            F.max(when(is_not_null, col("occurrences"))).alias("top_count"),
            F.max(length("cell")).alias("max_length"),
        )
    )
    profile = (
        explode_file_columns(files)
        .join(statistics, ["file_id", "index"], "left")
        .drop("file_path", "index")
    )
    return profile.fillna(0).selectExpr(
        "*", "row_count > 0 AND row_count = distinct_count AS can_be_key"
    )


def _explode_feed_values(records: DataFrame, files: DataFrame) -> DataFrame:
    values = explode_cells(parse_records(records, files), ["file_path", "column_names"])
    return values.select(
        "file_path", get("column_names", "index").alias("column_name"), "cell"
    )


def estimate_distinct_counts(records: DataFrame, files: DataFrame) -> DataFrame:
    """Estimate the distinct count of each feed column across all deliveries. Only sketches are shuffled."""
    files = filter_valid_files(files)
    estimates = (
        _explode_feed_values(records, files)
        .groupBy(*FEED_COLUMN_KEY)
        .agg(
            count("*").alias("value_count"),
            hll_sketch_estimate(
                hll_sketch_agg(xxhash64("cell"), _VALUE_SKETCH_BITS)
            ).alias("distinct_estimate"),
        )
    )
    return (
        explode_file_columns(files)
        .select(*FEED_COLUMN_KEY)
        .distinct()
        .join(estimates, FEED_COLUMN_KEY, "left")
        .fillna(0)
    )


def find_frequent_values(
    records: DataFrame, files: DataFrame, min_frequency: float = 0.045
) -> DataFrame:
    """Return each feed column's values whose estimated relative frequency is at least ``min_frequency``.

    Only sketches are shuffled.
    """
    most_frequent = expr(
        f"approx_top_k(cell, {math.ceil(1 / min_frequency)}, {_TRACKED_VALUES})"
    )
    return (
        _explode_feed_values(records, filter_valid_files(files))
        .groupBy(*FEED_COLUMN_KEY)
        .agg(count("*").alias("value_count"), most_frequent.alias("frequent"))
        .select("*", inline("frequent").alias("cell_text", "count_estimate"))
        .where(col("count_estimate") >= min_frequency * col("value_count"))
        .select(*FEED_COLUMN_KEY, "cell_text", "value_count", "count_estimate")
    )


def find_type_mismatches(
    configs: DataFrame, records: DataFrame, files: DataFrame, schema_log: DataFrame
) -> DataFrame:
    """Return the cells that do not match their column's type in the schema log, for each active CSV config."""
    expected_types = (
        get_current_schema(schema_log.where(col("source_system") == CSV))
        .where(col("data_type").isin(*csv.TYPE_BITS))
        .selectExpr("source_table", "column_name", "data_type AS expected_type")
    )
    files_with_checks = (
        filter_active_file_configs(configs)
        .join(filter_valid_files(files), "file_path")
        .select("*", posexplode("column_names").alias("index", "column_name"))
        .join(expected_types, ["source_table", "column_name"])
        .groupBy("file_id", "column_names")
        .agg(
            collect_list(
                struct("config_id", "index", "column_name", "expected_type")
            ).alias("checks")
        )
    )
    return (
        parse_records(records, files_with_checks)
        .select("file_id", "record_no", "cells", inline("checks"))
        .withColumn("cell_text", get("cells", "index"))
        .where(~csv.matches_type(col("cell_text"), col("expected_type")))
        .select(
            "config_id",
            "file_id",
            "record_no",
            "column_name",
            "expected_type",
            "cell_text",
        )
    )


def detect_schema_changes(records: DataFrame, files: DataFrame) -> DataFrame:
    """Return the column additions, removals and type changes in each file since the previous valid file at its path."""
    files = filter_valid_files(files)
    inferred_schemas = checkpoint(infer_schemas(records, files))
    both_have_values = (col("old.value_count") > 0) & (col("new.value_count") > 0)
    return (
        compare_with_previous(inferred_schemas, files, ["file_path"], "file_id")
        .where(
            isnotnull("action_type")
            & ((col("action_type") != MODIFY) | both_have_values)
        )
        .selectExpr(
            "file_path",
            "file_id",
            "previous AS previous_file_id",
            "column_name",
            "action_type",
            "old.data_type AS old_data_type",
            "new.data_type",
        )
    )


def count_row_changes(
    configs: DataFrame, records: DataFrame, files: DataFrame
) -> DataFrame:
    """Count the new, changed, unchanged and removed keys in each delivery, relative to the config's previous one.

    Records are parsed once. Each file is first deduplicated by key, so the window that compares consecutive
    deliveries has at most one row per delivery and stays small even for hot keys.
    """
    delivery_window = Window.partitionBy("config_id").orderBy("file_id")
    previous_indexes = transform(
        "column_names",
        lambda name: array_position("previous_names", name).cast("int") - 1,
    )
    deliveries = (
        join_configs_to_files(configs, files)
        .withColumns(
            {
                "turn": row_number().over(delivery_window),
                "previous_names": lag("column_names").over(delivery_window),
            }
        )
        .withColumn("previous_indexes", previous_indexes)
    )
    latest_records = (
        validate_records(parse_records(records, deliveries))
        .where(isnull("reject_reason"))
        .groupBy("key_values", "config_id", "turn")
        .agg(max_by(struct("cells", "previous_indexes"), "record_no").alias("last"))
        .select("key_values", "config_id", "turn", "last.*")
    )

    def is_cell_changed(cell: Column, previous_index: Column) -> Column:
        return (previous_index >= 0) & ~cell.eqNullSafe(get("before", previous_index))

    key_window = Window.partitionBy("key_values", "config_id").orderBy("turn")
    in_previous_delivery = lag("turn").over(key_window) == col("turn") - 1
    is_row_changed = array_contains(
        zip_with("cells", "previous_indexes", is_cell_changed), True
    )
    counts = (
        latest_records.withColumn(
            "before", when(in_previous_delivery, lag("cells").over(key_window))
        )
        .groupBy("config_id", "turn")
        .agg(
            count("*").alias("keys"),
            count("before").alias("known_keys"),
            count_if(isnotnull("before") & is_row_changed).alias("changed_keys"),
        )
    )
    return (
        deliveries.join(counts, ["config_id", "turn"], "left")
        .fillna(0)
        .select(
            "config_id",
            "file_id",
            (col("keys") - col("known_keys")).alias("new_keys"),
            "changed_keys",
            (col("known_keys") - col("changed_keys")).alias("unchanged_keys"),
            (lag("keys", 1, 0).over(delivery_window) - col("known_keys")).alias(
                "vanished_keys"
            ),
        )
    )
