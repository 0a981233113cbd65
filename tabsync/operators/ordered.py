"""Window functions for groups that are too large for a single task.

A standard window sorts each group in one task. This module first range-partitions the rows into slices of roughly
equal size, using sampled boundaries. Each window is evaluated within a slice, and the one group that spans each
boundary receives a summary of its preceding rows. Sampling only affects load balancing, never the result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    flatten,
    get,
    greatest,
    least,
    lit,
    reverse,
    row_number,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from tabsync.functions.columns import (
    constant,
    with_pushdown_barrier,
    collect_ordered_list,
)
from tabsync.functions.text import LOSSLESS_JSON_OPTIONS
from tabsync.runtime import parallelism

ROWS_PER_SLICE = 2_000_000
MAX_SLICES = 32_768
_SLICES_PER_CORE = 4
_SAMPLES_PER_SLICE = 8

type Running = tuple[Callable[[Column], Column], Column]

_COMBINE = {
    F.sum: lambda carried, local: coalesce(carried, lit(0)) + coalesce(local, lit(0)),
    F.max: greatest,
    F.min: least,
}


class PartitionedWindow:
    """A window over each ``partition_by`` group, sorted ascending by ``order_by``, which should have no ties.

    ``rows`` is read several times, so checkpoint it first unless it is a plain scan.
    """

    def __init__(
        self, rows: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self._columns = rows.columns
        self._groups = list(partition_by)
        self._order = list(order_by)
        keys_df = rows.select(*partition_by, *order_by)
        boundaries = _sample_range_boundaries(keys_df)
        self._rows = _with_slice_id(rows, keys_df.schema, boundaries)
        upper_bound = get(constant(boundaries, ArrayType(keys_df.schema)), "_slice")
        self._crossing = self._rows.where(
            self._in_group_of(upper_bound, col("_slice") < len(boundaries))
        )

    def running(self, **aggregations: Running) -> DataFrame:
        """Add a running aggregate over the group's preceding rows for each ``name=(aggregate, value)``.

        The aggregate must be ``F.sum``, ``F.max`` or ``F.min``. With no preceding rows, a sum is 0 and the
        others are null.
        """
        slice_aggregates = self._crossing.groupBy("_slice", *self._groups).agg(
            *(
                aggregate(value).alias(name)
                for name, (aggregate, value) in aggregations.items()
            )
        )
        cumulative_window = self._across_slices().rowsBetween(
            Window.unboundedPreceding, 0
        )
        preceding_window = self._within_slice().rowsBetween(
            Window.unboundedPreceding, -1
        )
        carry_columns = {
            name: aggregate(col(name)).over(cumulative_window)
            for name, (aggregate, _) in aggregations.items()
        }
        results = [
            _COMBINE[aggregate](
                col("_carried")[name], aggregate(value).over(preceding_window)
            ).alias(name)
            for name, (aggregate, value) in aggregations.items()
        ]
        return self._hand_over(slice_aggregates, carry_columns).select(
            *self._columns, *results
        )

    def trailing(self, value_col: str, length: int, output_col: str) -> DataFrame:
        """Add an array of the non-null column ``value_col`` from up to ``length`` immediately preceding rows."""

        def take_last(items: Column) -> Column:
            return reverse(F.slice(reverse(items), 1, length))

        descending_window = Window.partitionBy("_slice", *self._groups).orderBy(
            *map(desc, self._order)
        )
        slice_tails = (
            self._crossing.withColumn("_from_end", row_number().over(descending_window))
            .where(col("_from_end") <= length)
            .groupBy("_slice", *self._groups)
            .agg(collect_ordered_list(value_col, *self._order).alias(output_col))
        )
        recent_tails = collect_list(output_col).over(
            self._across_slices().rowsBetween(1 - length, 0)
        )
        local_values = collect_list(value_col).over(
            self._within_slice().rowsBetween(-length, -1)
        )
        result = take_last(
            concat(coalesce(col("_carried")[output_col], array()), local_values)
        )
        carry_columns = {output_col: take_last(flatten(recent_tails))}
        return self._hand_over(slice_tails, carry_columns).select(
            *self._columns, result.alias(output_col)
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy("_slice", *self._groups).orderBy(*self._order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self._groups).orderBy("_slice")

    def _hand_over(
        self, slice_aggregates: DataFrame, carry_columns: dict[str, Column]
    ) -> DataFrame:
        """Join each boundary-spanning group's summary to its rows in the next slice.

        There are fewer than ``MAX_SLICES`` summaries, so they are safe to broadcast.
        """
        summary = struct(
            "_slice",
            *self._groups,
            *(value.alias(name) for name, value in carry_columns.items()),
        )
        join_condition = self._in_group_of(
            col("_carried"), col("_slice") == col("_carried._slice") + 1
        )
        return self._rows.join(
            broadcast(slice_aggregates.select(summary.alias("_carried"))),
            join_condition,
            "left",
        )

    def _in_group_of(self, other_row: Column, condition: Column) -> Column:
        for name in self._groups:
            condition &= col(name).eqNullSafe(other_row[name])
        return condition


def _sample_range_boundaries(keys_df: DataFrame) -> list[dict[str, Any]]:
    """Sample roughly evenly spaced rows of ``keys_df`` and return them as parsed JSON, in Spark's sort order."""
    row_count = keys_df.count()
    min_slices = _SLICES_PER_CORE * parallelism(keys_df.sparkSession)
    slice_count = min(
        max(min_slices, math.ceil(row_count / ROWS_PER_SLICE)), MAX_SLICES
    )
    sample = keys_df.sample(
        min(1.0, slice_count * _SAMPLES_PER_SLICE / max(row_count, 1)), seed=1
    )
    sampled_keys = json.loads(
        sample.agg(
            to_json(sort_array(collect_set(struct("*"))), LOSSLESS_JSON_OPTIONS)
        ).first()[0]
    )
    stride = max(math.ceil(len(sampled_keys) / slice_count), 1)
    return sampled_keys[stride - 1 : -1 : stride]


def _with_slice_id(
    rows: DataFrame, key_schema: StructType, boundaries: list[dict[str, Any]]
) -> DataFrame:
    """Add ``_slice``, the number of boundaries that are less than each row's key.

    This is an unrolled binary search that needs no lambda. Each step determines one bit of the slice ID, using only
    the boundaries at that level of the search tree.
    """
    key = struct(*key_schema.names)
    sliced_df = rows.withColumn("_slice", lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        level_boundaries = constant(
            boundaries[2**bit - 1 :: 2 ** (bit + 1)], ArrayType(key_schema)
        )
        bit_value = when(get(level_boundaries, "_slice") < key, 1).otherwise(0)
        sliced_df = sliced_df.withColumn("_slice", 2 * col("_slice") + bit_value)
    return sliced_df.select(*rows.columns, with_pushdown_barrier("_slice"))
