"""Queries that run the load jobs on a dataset's control table, deliveries and exported database tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsync.jobs import inventory, preflight
from tabsync.jobs.replay import Replay
from tabsync.operators.runs import is_successful
from tabsync.plans.members import (
    MEMBER_LOAD_CONFIG,
    MEMBER_ORDER,
    MEMBER_TARGET,
    create_member_targets,
)
from tabsync.runtime import new_scratch_path
from tabsync.schemas import CSV, MYSQL
from tabsync.sources.dataset import read_table

# Maps each database table exported to the dataset to the column that defines its source row order.
EXPORTED_TABLES = {
    ("crm", "member_updates"): MEMBER_ORDER,
    ("crm", "stock_counts"): "count_id",
}

_OUTCOME_COLUMNS = [
    "status",
    "error_kind",
    "insert_count",
    "update_count",
    "reject_count",
]
_SECOND_PRECISION_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
