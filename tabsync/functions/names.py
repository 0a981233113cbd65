"""Normalization and parsing of user-entered identifiers in the control table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat_ws,
    lit,
    lower,
    split,
    transform,
    trim,
    when,
)


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""


def canonical(name: Column | str) -> Column:
    """Normalize a table or column name for comparison by trimming and lower-casing it."""
    return lower(trim(name))


def target_name(schema: Column | str, table: Column | str) -> Column:
    """Return the normalized ``schema.table`` name, or null if either part is blank."""
    has_both_parts = ~is_blank(schema) & ~is_blank(table)
    return when(has_both_parts, concat_ws(".", canonical(schema), canonical(table)))


def parse_key_columns(primary_key: Column | str) -> Column:
    """Split a comma-separated key into distinct normalized column names; null is treated as an empty string."""
    return array_distinct(
        transform(split(coalesce(primary_key, lit("")), ","), canonical)
    )


def parse_key(primary_key: str | None) -> tuple[str, ...]:
    """Parse a single key on the driver, following the same rules as :func:`parse_key_columns`."""
    return tuple(
        dict.fromkeys(
            part.strip(" ").lower() for part in (primary_key or "").split(",")
        )
    )
