"""Arithmetic on TIMESTAMP_NTZ columns.

``date_trunc``, ``unix_timestamp`` and ``timestamp_diff`` all convert through the session time zone and give wrong
results around daylight saving time transitions. These expressions are independent of the time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, lit, make_dt_interval


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert ``timestamp`` to a TIMESTAMP_NTZ literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds elapsed from ``start_col`` to ``end_col`` as an exact decimal."""
    return (col(end_col) - col(start_col)).cast("decimal(20,6)")


def hour_start(timestamp_col: str) -> Column:
    """Truncate ``timestamp_col`` to the hour."""
    return col(timestamp_col).cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp_col)
    )
