"""Validation of embedding columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    isnull,
    lit,
    size,
    when,
)


def vector_validation_error(vector_col: str, width: int) -> Column:
    """Return an error code if ``vector_col`` cannot be stored or searched, or null if it is valid.

    Avoids higher-order functions, which Spark interprets element by element. Relies on Spark sorting NaN above
    infinity, and on ``array_contains`` returning null when it finds no match in an array with nulls.
    """
    non_finite = (array_max(vector_col) >= math.inf) | (
        array_min(vector_col) <= -math.inf
    )
    return (
        when(isnull(vector_col), "no_vector")
        .when(size(vector_col) != width, "wrong_width")
        .when(non_finite, "not_finite")
        .when(
            array_contains(vector_col, lit(math.inf).cast("float")).isNull(),
            "null_value",
        )
    )


def is_valid_vector(vector_col: str, width: int) -> Column:
    """Return whether ``vector_col`` has exactly ``width`` elements, all finite and non-null."""
    return vector_validation_error(vector_col, width).isNull()
