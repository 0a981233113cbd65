"""Salted joins and window aggregates for data skew that adaptive query execution (AQE) cannot handle.

Spark splits a skewed join only if both sides read directly from a shuffle, which is not the case for a side
that was just aggregated on the join key. Window partitions cannot be split at all.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from tabsync.runtime import checkpoint, checkpoint_and_check_size, parallelism

ROWS_PER_SALT = 250_000


def compute_salt_count(row_count: int) -> int:
    """Return the number of salt buckets needed to keep each small even if all ``row_count`` rows share one key."""
    return max(1, math.ceil(row_count / ROWS_PER_SALT))


def _with_salt(
    rows: DataFrame, spread_by: Sequence[str], salts: int | None
) -> DataFrame:
    salts = salts or 4 * parallelism(rows.sparkSession)
    return rows.withColumn("_salt", pmod(xxhash64(*spread_by), lit(salts)))


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    salts: int | None = None,
) -> DataFrame:
    """Compute ``rows.join(other, on, how)`` for an inner or left join where ``rows`` may have skewed join keys.

    Each key is split into up to ``salts`` buckets by hashing the ``spread_by`` columns. Rows of ``other`` are
    replicated only to non-empty buckets, which avoids needless copies for rare keys.
    """
    if salts == 1:
        return rows.join(other, list(on), how)
    salted = _with_salt(rows, spread_by, salts)
    replicated = salted.select(*on, "_salt").distinct().join(other, list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def broadcast_or_salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the measured size of ``other`` is small enough, otherwise use :func:`salted_join`.

    The salted join reads ``rows`` twice, so it is checkpointed first.
    """
    checkpointed_other, is_small = checkpoint_and_check_size(other)
    if is_small:
        return rows.join(broadcast(checkpointed_other), list(on), how)
    return salted_join(checkpoint(rows), checkpointed_other, on, spread_by, how)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    salts: int | None = None,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add a column for each ``name=(agg_func, value)``, aggregated over the row's entire group.

    ``agg_func`` must be ``F.sum``, ``F.min`` or ``F.max``, and keys must be non-null.
    """
    group_window = Window.partitionBy(*keys)
    if salts == 1:
        return rows.withColumns(
            {
                name: agg_func(value).over(group_window)
                for name, (agg_func, value) in aggregates.items()
            }
        )
    salted = _with_salt(rows, spread_by, salts)
    aggregates_by_salt = (
        salted.groupBy(*keys, "_salt")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregates.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(group_window)
                for name, (agg_func, _) in aggregates.items()
            }
        )
    )
    return salted.join(aggregates_by_salt, [*keys, "_salt"]).select(
        *rows.columns, *aggregates
    )
