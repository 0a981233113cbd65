"""Monitoring reports over the audit log.

The log can be heavily skewed toward one feed, so no report sorts a config's runs in a single task: each one is
either an aggregation or uses :class:`PartitionedWindow`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    regexp_extract,
    reverse,
    size,
    sort_array,
    struct,
    when,
)

from tabsync.functions.columns import collect_ordered_list, total
from tabsync.functions.names import canonical, is_blank
from tabsync.functions.times import hour_start, seconds_between
from tabsync.operators.ordered import PartitionedWindow
from tabsync.operators.skew import salted_join
from tabsync.runtime import checkpoint
from tabsync.schemas import FAILED, SOURCE, SUCCESS

RUN_ORDER = ["run_start", "run_id"]

# Accuracy for percentile_approx: the relative rank error within a config's runs is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def is_successful() -> Column:
    """Return a predicate matching runs whose status is exactly SUCCESS."""
    return col("status") == SUCCESS


def failed() -> Column:
    """Return a predicate matching runs whose status is exactly FAILED."""
    return col("status") == FAILED


def filter_completed_runs(runs: DataFrame) -> DataFrame:
    """Return successful and failed runs with a non-null config ID and start time."""
    return runs.where(is_successful() | failed()).dropna(
        subset=["config_id", "run_start"]
    )


def compute_run_durations(runs: DataFrame) -> DataFrame:
    """Return successful runs with a config ID and a valid time range, adding their duration as ``seconds``."""
    valid_runs = runs.where(is_successful()).where(
        "config_id IS NOT NULL AND run_end >= run_start"
    )
    return valid_runs.withColumn(
        "seconds", seconds_between("run_start", "run_end").cast("double")
    )


def _outcome_counts() -> list[Column]:
    return [
        count_if(is_successful()).alias("success_runs"),
        count_if(failed()).alias("failed_runs"),
    ]


def _sum_if_successful(count_col: str) -> Column:
    return total(when(is_successful(), col(count_col)))


def dashboard_totals(configs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return a single row with the config count and the all-time counts of successful and failed runs."""
    config_count = configs.agg(count("*")).scalar()
    return runs.agg(*_outcome_counts()).select(config_count.alias("config_count"), "*")


def get_recent_runs(runs: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest ``limit`` runs, ranked in ``place``. Runs with a null start time sort first."""
    output_cols = ["run_id", "source_table", "status", "run_start", "run_end"]
    latest_runs = runs.orderBy(desc_nulls_first("run_start"), desc("run_id")).limit(
        limit
    )
    sorted_runs = reverse(
        collect_ordered_list(struct(*output_cols), isnull("run_start"), *RUN_ORDER)
    )
    ranked_runs = latest_runs.agg(sorted_runs.alias("runs")).select(
        posexplode("runs").alias("index", "run")
    )
    return ranked_runs.select((col("index") + 1).alias("place"), "run.*")


def summarize_daily_runs(runs: DataFrame) -> DataFrame:
    """Aggregate run counts, row counts and the reject rate by source and start date."""
    daily_totals = runs.groupBy(
        col("run_start").cast("date").alias("run_date"), *SOURCE
    ).agg(
        count("*").alias("run_count"),
        *_outcome_counts(),
        _sum_if_successful("insert_count").alias("inserted"),
        _sum_if_successful("update_count").alias("updated"),
        _sum_if_successful("reject_count").alias("rejected"),
    )
    return daily_totals.selectExpr(
        "*", "try_divide(rejected, inserted + updated + rejected) AS reject_rate"
    )


def count_hourly_runs(runs: DataFrame) -> DataFrame:
    """Count runs, outcomes and rows written, grouped by start time truncated to the hour."""
    return (
        runs.where(isnotnull("run_start"))
        .groupBy(hour_start("run_start").alias("hour_start"))
        .agg(
            count("*").alias("run_count"),
            *_outcome_counts(),
            (
                _sum_if_successful("insert_count") + _sum_if_successful("update_count")
            ).alias("rows_written"),
        )
    )


def summarize_failure_causes(runs: DataFrame) -> DataFrame:
    """Group failed runs by their normalized error message up to the first colon or line feed."""
    error_prefix = canonical(regexp_extract("error_message", r"\A[^:\n]*", 0))
    cause = when(error_prefix != "", error_prefix).otherwise("unknown")
    return (
        runs.where(failed())
        .groupBy(cause.alias("cause"))
        .agg(
            count("*").alias("failed_runs"),
            count_distinct("config_id").alias("config_count"),
            F.min("run_start").alias("first_seen"),
            F.max("run_start").alias("last_seen"),
        )
    )


def summarize_config_health(configs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each config with its latest run, last success and failure count since that success."""
    runs = runs.dropna(subset=["config_id", "run_start"])
    summary = runs.groupBy("config_id").agg(
        count("*").alias("run_count"),
        F.max(struct(*RUN_ORDER, "status")).alias("last_run"),
        F.max(when(is_successful(), struct(*RUN_ORDER))).alias("last_success"),
    )
    failures = (
        salted_join(runs.where(failed()), summary, ["config_id"], ["run_id"])
        .where(isnull("last_success") | (struct(*RUN_ORDER) > col("last_success")))
        .groupBy("config_id")
        .agg(count("*").alias("failures_since"))
    )
    return (
        configs.join(summary, "config_id", "left")
        .join(failures, "config_id", "left")
        .selectExpr(
            "config_id",
            "source_table",
            "is_active",
            "coalesce(run_count, 0) AS run_count",
            "last_run.run_id AS last_run_id",
            "last_run.status AS last_status",
            "last_success.run_start AS last_success_at",
            "coalesce(failures_since, 0) AS failures_since",
        )
    )


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Find each config's streaks of consecutive failures and the start time of the success that ended each.

    This is a gaps-and-islands query: a streak's failures and the next success share the same count of prior successes.
    """
    config_window = PartitionedWindow(
        filter_completed_runs(runs), ["config_id"], RUN_ORDER
    )
    return (
        config_window.running(successes=(F.sum, is_successful().cast("int")))
        .groupBy("config_id", "successes")
        .agg(
            min_by("run_id", struct(*RUN_ORDER)).alias("first_run_id"),
            F.min("run_start").alias("started_at"),
            F.max(when(failed(), col("run_start"))).alias("last_failed_at"),
            count_if(failed()).alias("failed_runs"),
            F.max(when(is_successful(), col("run_start"))).alias("recovered_at"),
        )
        .where("failed_runs > 0")
        .drop("successes")
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find runs that started while earlier runs were still writing to the same target.

    A sweep line over start (+1) and end (-1) events counts concurrent runs without a self-join. End events sort
    first on ties, so a run that ends exactly when another starts does not overlap it.
    """
    events_expr = "inline(array(struct(run_start AS time, 1 AS step), struct(run_end AS time, -1 AS step)))"
    events = runs.where(
        ~is_blank("target_table") & (col("run_end") > col("run_start"))
    ).select(
        canonical("target_table").alias("target_name"),
        "run_id",
        "run_end",
        expr(events_expr),
    )
    running_totals = PartitionedWindow(
        events, ["target_name"], ["time", "step", "run_id"]
    ).running(open_runs=(F.sum, col("step")), busy_until=(F.max, col("run_end")))
    return running_totals.where("step = 1 AND open_runs > 0").selectExpr(
        "run_id", "target_name", "time AS run_start", "open_runs", "busy_until"
    )


def detect_volume_anomalies(
    runs: DataFrame, window_size: int = 7, factor: int = 3
) -> DataFrame:
    """Find successful runs whose row count is more than ``factor`` times off the trailing ``window_size``-run median."""
    run_volumes = (
        runs.where(is_successful())
        .selectExpr(
            "config_id",
            *RUN_ORDER,
            "insert_count + update_count + reject_count AS rows_read",
        )
        .dropna()
    )
    rows_read = col("rows_read").cast("decimal(20,0)")
    median_rows = col("usual_rows").cast("decimal(20,0)")
    return (
        PartitionedWindow(run_volumes, ["config_id"], RUN_ORDER)
        .trailing("rows_read", window_size, "before")
        .where(size("before") == window_size)
        .select(
            "run_id",
            "config_id",
            "rows_read",
            get(sort_array("before"), window_size // 2).alias("usual_rows"),
        )
        .withColumn(
            "anomaly",
            when(rows_read * factor < median_rows, "drop").when(
                rows_read > median_rows * factor, "spike"
            ),
        )
        .where(isnotnull("anomaly"))
    )


def count_runs_by_schema_version(runs: DataFrame, schema_log: DataFrame) -> DataFrame:
    """Count runs and failures by source and the schema version in effect at run start (0 if none yet).

    This is an as-of join, implemented by unioning versions with runs and forward-filling the highest version.
    Version rows have a null run ID, so they sort before runs with the same timestamp.
    """
    versions = schema_log.groupBy(*SOURCE, col("recorded_at").alias("run_start")).agg(
        F.max("schema_version").alias("recorded")
    )
    started_runs = runs.select(*SOURCE, *RUN_ORDER, "status").dropna(
        subset=[*SOURCE, "run_start"]
    )
    events = started_runs.unionByName(checkpoint(versions), allowMissingColumns=True)
    return (
        PartitionedWindow(events, SOURCE, RUN_ORDER)
        .running(in_force=(F.max, col("recorded")))
        .where(isnotnull("run_id"))
        .groupBy(*SOURCE, coalesce("in_force", lit(0)).alias("schema_version"))
        .agg(
            count("*").alias("run_count"),
            count_if(failed()).alias("failed_runs"),
            F.min("run_start").alias("first_start"),
            F.max("run_start").alias("last_start"),
        )
    )


def estimate_duration_quantiles(runs: DataFrame) -> DataFrame:
    """Estimate each config's p50, p95 and p99 run duration using mergeable quantile sketches."""
    percentiles = (50, 95, 99)
    quantiles = percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        compute_run_durations(runs)
        .groupBy("config_id")
        .agg(
            count("*").alias("run_count"),
            *(
                quantiles[index].alias(f"p{percentile}_seconds")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )
