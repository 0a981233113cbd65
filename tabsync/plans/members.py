"""Shared example load for the dataset: member updates and their target table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tabsync.config import LoadConfig
from tabsync.runtime import new_scratch_path
from tabsync.schemas import MYSQL
from tabsync.sinks.targets import ParquetTargets

MEMBER_LOAD_CONFIG = LoadConfig(
    source_system=MYSQL,
    source_database="crm",
    source_table="member_updates",
    target_system="POSTGRES",
    target_schema="etl_data",
    target_table="member_target",
    primary_key="member_id",
)
MEMBER_TARGET = MEMBER_LOAD_CONFIG.target_name
MEMBER_KEYS = MEMBER_LOAD_CONFIG.keys
MEMBER_ORDER = "update_id"


def create_member_targets(members: DataFrame) -> ParquetTargets:
    """Create a target store containing only the member table, initialized with a copy of ``members``."""
    targets = ParquetTargets(
        members.sparkSession, new_scratch_path(members.sparkSession, "targets")
    )
    targets.put(MEMBER_TARGET, MEMBER_KEYS, members)
    return targets
