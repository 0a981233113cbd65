"""Predict a run's outcome before it starts, from the run history of its config.

Runs that start before a cutoff form the training set, and the rest are scored. To avoid data leakage, a run's
features only use runs that had both started and ended before it started. Training aggregates all training runs
once into a fixed number of sufficient statistics, then solves for the few coefficients on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expm1,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    struct,
    tanh,
    try_divide,
    when,
)

from tabsync.functions.times import timestamp_ntz_literal
from tabsync.operators.ordered import PartitionedWindow
from tabsync.operators.runs import filter_completed_runs, failed, compute_run_durations
from tabsync.runtime import checkpoint, collect_metadata

# Keeps the coefficients finite when the training data is scarce or contains only one class.
_L2_PENALTY = 1e-2
_NEWTON_STEPS = 30
# Outcomes are summed as fixed-point integers at this scale, so totals do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000
# Upper bound on the natural log of the number of seconds between any two timestamps.
_MAX_LOG_DURATION = 31.0


def predict_failures(runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict failure probability by logistic regression on the config's last outcome and historical failure rate."""
    history_df = with_run_history(
        filter_completed_runs(runs).withColumn("failed", failed()),
        col("failed").cast("int"),
        "failed",
    )
    # Rounding the rate to two decimals leaves a few hundred distinct feature vectors, regardless of log size.
    failure_rate = F.round((col("earlier_total") + 0.5) / (col("earlier_runs") + 3), 2)
    features = [
        lit(1),
        isnull("last_outcome"),
        coalesce("last_outcome", lit(0)),
        failure_rate,
    ]
    training_df = history_df.where(col("run_start") < timestamp_ntz_literal(cutoff))
    groups = collect_metadata(
        training_df.groupBy(_feature_array(features)).agg(
            count("*"), count_if("failed")
        )
    )
    weights = (
        _fit_logistic(*map(np.array, zip(*sorted(groups), strict=True)))
        if groups
        else np.zeros(len(features))
    )
    probability = (1 + tanh(_weighted_sum(features, weights) / 2)) / 2
    return history_df.where(col("run_start") >= timestamp_ntz_literal(cutoff)).select(
        "run_id", "config_id", "failed", probability.alias("failure_probability")
    )


def predict_durations(runs: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict duration by linear regression of ln(1 + seconds) on the config's historical mean and latest value."""
    outcome = log1p("seconds")
    history_df = with_run_history(compute_run_durations(runs), outcome, "seconds")
    mean = coalesce(try_divide("earlier_total", "earlier_runs"), lit(0))
    features = [lit(1), isnull("last_outcome"), coalesce("last_outcome", lit(0)), mean]
    num_features = len(features)
    training_df = history_df.where(
        col("run_start") < timestamp_ntz_literal(cutoff)
    ).select(_feature_array([*features, outcome]).alias("v"))
    sum_exprs = [
        f"coalesce(sum(v[{row}] * v[{column}]), 0)"
        for row in range(num_features)
        for column in range(num_features + 1)
    ]
    sums = np.reshape(
        training_df.selectExpr(*sum_exprs).first(), (num_features, num_features + 1)
    )

    weights = np.linalg.solve(
        sums[:, :num_features] + _L2_PENALTY * np.eye(num_features),
        sums[:, num_features],
    )
    prediction = expm1(
        least(
            greatest(_weighted_sum(features, weights), lit(0.0)), lit(_MAX_LOG_DURATION)
        )
    )
    return history_df.where(col("run_start") >= timestamp_ntz_literal(cutoff)).select(
        "run_id",
        "config_id",
        col("seconds").alias("actual_seconds"),
        prediction.alias("predicted_seconds"),
    )


def with_run_history(
    runs: DataFrame, outcome: Column, passthrough_col: str
) -> DataFrame:
    """Return each run's id, config, start time and ``passthrough_col``, with point-in-time features of its config.

    The features, as of the run's start, are the number of ``earlier_runs``, the ``earlier_total`` of their
    ``outcome``, and the ``last_outcome``. Each run contributes two events to its config's timeline: one when it
    starts, and one when its outcome becomes known.
    """
    run_cols = ["run_id", "config_id", "run_start", passthrough_col]
    outcome_time = when(isnotnull("run_end"), greatest("run_start", "run_end"))
    event_structs = array(
        struct(col("run_start").alias("time"), lit(None).alias("outcome")),
        struct(
            outcome_time.alias("time"),
            (outcome * _FIXED_POINT_SCALE).cast("bigint").alias("outcome"),
        ),
    )
    events = (
        runs.select(*run_cols, inline(event_structs))
        .where(isnotnull("time"))
        .withColumn("is_outcome", isnotnull("outcome"))
    )
    timeline = PartitionedWindow(
        events, ["config_id"], ["time", "is_outcome", "run_id"]
    ).running(
        earlier_runs=(F.sum, col("is_outcome").cast("int")),
        total=(F.sum, col("outcome")),
        last=(F.max, when(col("is_outcome"), struct("time", "run_id", "outcome"))),
    )
    start_events = timeline.where("NOT is_outcome").select(
        *run_cols,
        "earlier_runs",
        (col("total") / _FIXED_POINT_SCALE).alias("earlier_total"),
        (col("last.outcome") / _FIXED_POINT_SCALE).alias("last_outcome"),
    )
    return checkpoint(start_events)


def _fit_logistic(
    features: np.ndarray, trials: np.ndarray, positives: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights by Newton's method, given ``positives`` out of ``trials`` per feature row."""
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        probability = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (positives - trials * probability) - _L2_PENALTY * weights
        )
        neg_hessian = (
            features.T * (trials * probability * (1 - probability))
        ) @ features + _L2_PENALTY * np.eye(len(weights))
        weights += np.linalg.solve(neg_hessian, gradient)
    return weights


def _feature_array(features: Sequence[Column]) -> Column:
    return array(*(feature.cast("double") for feature in features))


def _weighted_sum(features: Sequence[Column], weights: np.ndarray) -> Column:
    return sum(
        feature.cast("double") * weight
        for feature, weight in zip(features, weights.tolist(), strict=True)
    )
