"""Canonical string serialization of the values stored in target tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import char, concat, expr, lit, lower, to_json, unix_micros
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

# JSON options that preserve null fields and microsecond precision.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_canonical_string(value: Column, data_type: DataType) -> Column:
    """Convert ``value`` to a string independent of the session time zone and locale, preserving nulls.

    Timestamps are formatted in UTC, binary values as ``\\x`` followed by hex digits, and nested types as JSON.
    """
    match data_type:
        case StringType():
            return value
        case BinaryType():
            return concat(lit("\\x"), lower(F.hex(value)))
        case ArrayType() | MapType() | StructType():
            return to_json(value, LOSSLESS_JSON_OPTIONS)
        case TimestampType():
            since_epoch = unix_micros(value) * expr("INTERVAL '0.000001' SECOND")
            return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast(
                "string"
            )
        case _:
            # Unlike cast, try_cast never formats decimals in scientific notation, regardless of ANSI mode.
            return value.try_cast("string")


def has_nul(text: Column) -> Column:
    """Return whether ``text`` contains a NUL character (U+0000), which database text columns reject."""
    return text.contains(char(lit(0)))
