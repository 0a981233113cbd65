"""Views across all target tables, regardless of their schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    count,
    count_distinct,
    length,
    lit,
    size,
)

from tabsync.functions.columns import quoted
from tabsync.runtime import create_local_dataframe
from tabsync.sinks.targets import ParquetTargets, own_columns

_TARGET_ROWS_SCHEMA = (
    "target_name STRING, key_values ARRAY<STRING>, cells ARRAY<STRING>"
)
_TARGET_COLUMNS_SCHEMA = "target_name STRING, column_name STRING, ordinal_position INT, data_type STRING, key_position INT"


def list_target_columns(targets: ParquetTargets) -> DataFrame:
    """Return one row per stored column of each target, including its position in the primary key, if any."""
    column_rows = []
    for name in targets.names():
        snapshot = targets.table(name).latest()
        key_positions = {
            key: position
            for position, key in enumerate(snapshot.properties["keys"], start=1)
        }
        column_rows += [
            {
                "target_name": name,
                "column_name": column,
                "ordinal_position": position,
                "data_type": snapshot.schema[column].dataType.simpleString(),
                "key_position": key_positions.get(column),
            }
            for position, column in enumerate(own_columns(snapshot), start=1)
        ]
    return create_local_dataframe(targets.spark, column_rows, _TARGET_COLUMNS_SCHEMA)


def target_rows(targets: ParquetTargets) -> DataFrame:
    """Union the rows of all targets, each with a ``key_values`` array and a ``cells`` array in column order."""

    def read_as_arrays(name: str) -> DataFrame:
        layout = targets.layout(name)
        return targets.read(name).select(
            lit(name),
            array(*map(quoted, layout.keys)),
            array(*map(quoted, layout.columns)),
        )

    return reduce(
        DataFrame.union,
        map(read_as_arrays, targets.names()),
        create_local_dataframe(targets.spark, [], _TARGET_ROWS_SCHEMA),
    )


def compute_control_totals(targets: ParquetTargets) -> DataFrame:
    """Compute per-target control totals for reconciling two copies of a warehouse."""
    totals_df = (
        target_rows(targets)
        .groupBy("target_name")
        .agg(
            count("*").alias("row_count"),
            count_distinct("key_values").alias("key_count"),
            F.sum(size(array_compact("cells"))).alias("filled_cells"),
            F.sum(length(array_join("cells", ""))).alias("total_chars"),
        )
    )
    names_df = create_local_dataframe(
        targets.spark,
        [{"target_name": name} for name in targets.names()],
        "target_name STRING",
    )
    return names_df.join(totals_df, "target_name", "left").fillna(0)
