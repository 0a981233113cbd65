"""Queries that apply the merge operators to a dataset's member updates and stock counts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabsync.functions.names import parse_key
from tabsync.functions.times import timestamp_ntz_literal
from tabsync.operators import merge
from tabsync.plans.members import (
    MEMBER_KEYS,
    MEMBER_ORDER,
    MEMBER_TARGET,
    create_member_targets,
)
from tabsync.runtime import new_scratch_path
from tabsync.sources.dataset import read_table

SECOND_QUARTER_START = datetime(2025, 4, 1)


def _read_member_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "member_target"), read_table(
        spark, data_dir, "member_updates"
    )


def to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast member updates to the all-string format used by targets, with key columns first."""
    updates = read_table(spark, data_dir, "member_updates")
    return merge.cast_columns_to_string(
        updates.select(*MEMBER_KEYS, *updates.drop(*MEMBER_KEYS).columns)
    )


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all member updates into a persisted target with the same columns and read it back."""
    target, updates = _read_member_tables(spark, data_dir)
    targets = create_member_targets(target.drop("tier"))
    final_state = merge.compute_final_state(updates, MEMBER_KEYS, MEMBER_ORDER)
    targets.upsert(MEMBER_TARGET, targets.layout(MEMBER_TARGET), final_state)
    return targets.read(MEMBER_TARGET)


def upsert_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the members' contact details, leaving the other target columns unchanged."""
    target, updates = _read_member_tables(spark, data_dir)
    contacts = updates.select(MEMBER_ORDER, *MEMBER_KEYS, "email", "age", "town")
    final_state = merge.compute_final_state(contacts, MEMBER_KEYS, MEMBER_ORDER).drop(
        MEMBER_ORDER
    )
    return merge.upsert(target, final_state, MEMBER_KEYS)


def last_write_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest update for each member and the number of rows it superseded."""
    updates = read_table(spark, data_dir, "member_updates").dropna(subset=MEMBER_KEYS)
    columns = [*MEMBER_KEYS, *updates.drop(*MEMBER_KEYS).columns]
    return merge.deduplicate_latest(
        updates, MEMBER_KEYS, MEMBER_ORDER, columns, superseded_as="superseded_rows"
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that loading the member updates would insert, update, reject and leave unchanged."""
    return merge.compute_load_counts(*_read_member_tables(spark, data_dir), MEMBER_KEYS)


def approx_merge_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of affected members and the size of the target after the merge."""
    return merge.estimate_merge_size(*_read_member_tables(spark, data_dir), MEMBER_KEYS)


def reconcile_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the target against the source for each member and report any mismatches."""
    target, updates = _read_member_tables(spark, data_dir)
    final_state = merge.compute_final_state(updates, MEMBER_KEYS, MEMBER_ORDER)
    return merge.reconcile(target, final_state, MEMBER_KEYS, ignore=[MEMBER_ORDER])
