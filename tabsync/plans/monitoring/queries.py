"""Queries over a dataset's audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tabsync.models import forecasts
from tabsync.operators import runs
from tabsync.sources.dataset import read_table

TRAINING_CUTOFF = datetime(2025, 6, 1)


def _read_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_log")


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count load configs, successful runs and failed runs."""
    return runs.dashboard_totals(
        read_table(spark, data_dir, "load_configs"), _read_run_log(spark, data_dir)
    )


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recent runs."""
    return runs.get_recent_runs(_read_run_log(spark, data_dir))


def config_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each config with its latest run, last success and failure count since that success."""
    return runs.summarize_config_health(
        read_table(spark, data_dir, "load_configs"), _read_run_log(spark, data_dir)
    )


def daily_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run, failure and row counts by date and source."""
    return runs.summarize_daily_runs(_read_run_log(spark, data_dir))


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each config's streaks of consecutive failures and their recovery timestamps."""
    return runs.find_failure_streaks(_read_run_log(spark, data_dir))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed runs by the cause extracted from their error message."""
    return runs.summarize_failure_causes(_read_run_log(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started while another run was still writing to the same target."""
    return runs.find_overlapping_runs(_read_run_log(spark, data_dir))


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs with an unusually low or high input row count."""
    return runs.detect_volume_anomalies(_read_run_log(spark, data_dir))


def runs_by_schema_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs and failures by source and schema version."""
    return runs.count_runs_by_schema_version(
        _read_run_log(spark, data_dir), read_table(spark, data_dir, "schema_log")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each config's p50, p95 and p99 run duration."""
    return runs.estimate_duration_quantiles(_read_run_log(spark, data_dir))


def predict_run_failure(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the failure probability of each run from ``cutoff`` onward, using only data known before it started."""
    return forecasts.predict_failures(_read_run_log(spark, data_dir), cutoff)


def predict_run_duration(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual duration of each successful run from ``cutoff`` onward."""
    return forecasts.predict_durations(_read_run_log(spark, data_dir), cutoff)
