"""Operators for parsing raw CSV records into cells and inferring column types.

``files`` has one row per delivered file with its ``header_text``; ``records`` has the ``record_text`` of every
record. Headers are broadcast when their measured size is small enough, which avoids shuffling the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_size,
    bit_and,
    col,
    concat_ws,
    count,
    desc,
    get,
    isnotnull,
    isnull,
    posexplode,
    row_number,
    size,
    transform,
    when,
)

from tabsync.functions import csv
from tabsync.functions.columns import with_pushdown_barrier
from tabsync.functions.names import parse_key_columns
from tabsync.functions.text import has_nul
from tabsync.operators.configs import filter_active_file_configs
from tabsync.operators.merge import MALFORMED, NUL_CHARACTER, NULL_KEY
from tabsync.runtime import broadcast_if_small


def with_column_names(files: DataFrame) -> DataFrame:
    """Add ``column_names``, parsed from each file's header, or null if the header is invalid."""
    parsed_files = files.withColumn(
        "column_names", csv.parse_header(col("header_text"))
    )
    return parsed_files.select(*files.columns, with_pushdown_barrier("column_names"))


def filter_valid_files(files: DataFrame) -> DataFrame:
    """Return the ID, path and ``column_names`` of each file with a valid header."""
    parsed_files = with_column_names(files).select(
        "file_id", "file_path", "column_names"
    )
    return parsed_files.where(isnotnull("column_names"))


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file delivered to each path."""
    newest_first = Window.partitionBy("file_path").orderBy(desc("file_id"))
    return (
        files.withColumn("age", row_number().over(newest_first))
        .where("age = 1")
        .drop("age")
    )


def with_cells(records: DataFrame) -> DataFrame:
    """Parse each ``record_text`` into ``cells``, or null if it is malformed given its file's ``column_names``.

    Empty lines do not count as records and are dropped.
    """
    return (
        records.where(col("record_text") != "")
        .withColumn("fields", csv.split_fields(col("record_text")))
        .withColumn("cells", csv.fields_to_cells("fields", array_size("column_names")))
        .select(*records.columns, with_pushdown_barrier("cells"))
    )


def parse_records(records: DataFrame, files: DataFrame) -> DataFrame:
    """Join ``records`` to ``files`` on ``file_id`` and parse them using :func:`with_cells`."""
    return with_cells(records.join(broadcast_if_small(files), "file_id"))


def explode_cells(parsed_records: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Return one row per non-null ``cell`` of each well-formed record, with its zero-based ``index``."""
    return parsed_records.select(
        *keep_columns, posexplode("cells").alias("index", "cell")
    ).where(isnotnull("cell"))


def explode_file_columns(files: DataFrame) -> DataFrame:
    """Return one row per ``column_name`` of each file, with its zero-based ``index``."""
    return files.select(
        "*", posexplode("column_names").alias("index", "column_name")
    ).drop("column_names")


def infer_types(parsed_records: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest ``data_type`` that fits all values of each column. Columns with no values are omitted."""
    return (
        explode_cells(parsed_records, group_columns)
        .groupBy(*group_columns, "index")
        .agg(
            csv.narrowest_type(bit_and(csv.compatible_type_bits(col("cell")))).alias(
                "data_type"
            ),
            count("*").alias("value_count"),
        )
    )


def infer_schemas(records: DataFrame, files: DataFrame) -> DataFrame:
    """Infer the schema of each file from all of its values. Columns with no values default to ``string``.

    ``files`` is the output of :func:`filter_valid_files`.
    """
    inferred_types = infer_types(parse_records(records, files), ["file_id"])
    return (
        explode_file_columns(files)
        .join(inferred_types, ["file_id", "index"], "left")
        .selectExpr(
            "file_path",
            "file_id",
            "column_name",
            "index + 1 AS ordinal_position",
            "coalesce(data_type, 'string') AS data_type",
            "coalesce(value_count, 0) AS value_count",
        )
    )


def join_configs_to_files(configs: DataFrame, files: DataFrame) -> DataFrame:
    """Join each active CSV config to the files at its path that contain all of its primary key columns.

    ``key_indexes`` holds the zero-based positions of those columns in each file.
    """
    key_indexes = transform(
        parse_key_columns("primary_key"),
        lambda name: array_position("column_names", name) - 1,
    )
    return (
        filter_active_file_configs(configs)
        .join(filter_valid_files(files), "file_path")
        .select(
            "config_id",
            "file_id",
            "column_names",
            key_indexes.cast("array<int>").alias("key_indexes"),
        )
        .where(~array_contains("key_indexes", -1))
    )


def validate_records(parsed_records: DataFrame) -> DataFrame:
    """Add ``key_values``, the cells at ``key_indexes``, and ``reject_reason``, which is null for valid records."""
    first_key, second_key = (
        get("cells", get("key_indexes", position)) for position in (0, 1)
    )
    # Fast path: nearly all keys have one or two columns, so skip the lambda, which Spark runs without codegen.
    key_values = (
        when(size("key_indexes") == 1, array(first_key))
        .when(size("key_indexes") == 2, array(first_key, second_key))
        .otherwise(transform("key_indexes", lambda index: get("cells", index)))
    )
    reject_reason = (
        when(isnull("cells"), MALFORMED)
        .when(csv.has_null_cell("key_values"), NULL_KEY)
        .when(has_nul(concat_ws("", "cells")), NUL_CHARACTER)
    )
    validated_records = parsed_records.withColumn("key_values", key_values).withColumn(
        "reject_reason", reject_reason
    )
    return validated_records.select(
        *parsed_records.columns, "key_values", with_pushdown_barrier("reject_reason")
    )
