"""Helpers for building expressions over columns whose names come from the data."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode_outer,
    from_json,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark identifier, so dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quoted(name))


def unique_column_name(candidate: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that does not collide with ``existing_names``."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate in lowercase_names:
        candidate = f"_{candidate}"
    return candidate


def constant(value: list | dict, data_type: DataType | str) -> Column:
    """Encode a list or dict as a single literal, regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced expression tree to avoid a stack overflow on wide tables."""
    terms = list(conditions)
    if len(terms) <= 1:
        return terms[0] if terms else lit(False)
    middle = len(terms) // 2
    return any_of(terms[:middle]) | any_of(terms[middle:])


def with_pushdown_barrier(name: str) -> Column:
    """Wrap column ``name`` in a single-row generator to block predicate pushdown. Use it in a ``select``.

    Spark inlines a column's expression into every filter that references it. Filters cannot be pushed through
    a generator, so an expensive expression is evaluated once per row regardless of how its result is used.
    """
    return explode_outer(array(name)).alias(name)


def collect_ordered_list(value: Column | str, *order_by: Column | str) -> Column:
    """Collect the values of a small group into an array, sorted ascending by ``order_by``."""
    item = col(value) if isinstance(value, str) else value
    return sort_array(collect_list(struct(*order_by, item.alias("item"))))["item"]


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def hash_prefixed_keys(*keys: Column | str) -> list[Column | str]:
    """Prepend a hash of ``keys`` to the grouping keys. The resulting groups are unchanged.

    Spark uses sort-based aggregation for string or struct buffers, and the sort is fast only when the prefix
    of the first key distinguishes rows. Low-cardinality keys such as system or database names do not.
    """
    return [xxhash64(*keys).alias("_key_hash"), *keys]
