"""Tests that sketches and trained models stay within their error bounds against exact or held-out values."""

import bisect
import math
import statistics
from collections import defaultdict

import pytest

from tabsync.plans.deliveries import queries as deliveries
from tabsync.plans.merging import queries as merging
from tabsync.plans.monitoring import queries as monitoring
from tabsync.plans.statements import load_sql
from tests.comparing import connect_duckdb


@pytest.fixture
def exact(data_dir):
    """Yield a function that runs a named SQL query in DuckDB and returns its rows."""
    with connect_duckdb(data_dir) as connection:
        yield lambda name: connection.sql(load_sql(name)).fetchall()


def test_distinct_counts_are_within_five_percent(spark, data_dir, exact):
    expected = sorted(exact("exact_distinct_values"))
    actual = sorted(deliveries.approx_distinct_values(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.05
    )


def test_heavy_hitters_are_detected_and_counted(spark, data_dir, exact):
    expected = {row[:3]: row[3:] for row in exact("exact_value_counts")}
    actual = {
        row[:3]: row for row in deliveries.approx_hot_values(spark, data_dir).collect()
    }
    assert {
        value for value, (count, total) in expected.items() if count >= 0.05 * total
    } <= set(actual)
    for value, row in actual.items():
        count, total = expected[value]
        assert row.value_count == total
        assert count >= 0.04 * total
        assert abs(row.count_estimate - count) <= 0.01 * total


def test_merge_size_is_within_three_percent(spark, data_dir, exact):
    ((batch_rows, target_rows, batch_keys, merged_rows),) = exact("exact_merge_size")
    (row,) = merging.approx_merge_size(spark, data_dir).collect()
    assert (row.batch_rows, row.target_rows) == (batch_rows, target_rows)
    assert row.batch_keys_estimate == pytest.approx(batch_keys, rel=0.03)
    assert row.merged_rows_estimate == pytest.approx(merged_rows, rel=0.03)
    assert row.insert_estimate == row.merged_rows_estimate - target_rows >= 0


def test_duration_quantiles_are_within_one_percent_rank_error(spark, data_dir, exact):
    durations_by_config = defaultdict(list)
    for _, config, seconds, _ in exact("run_durations"):
        bisect.insort(durations_by_config[config], seconds)
    actual = monitoring.approx_duration_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (config, len(durations)) for config, durations in durations_by_config.items()
    )
    for config, count, *estimates in actual:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert (
                durations_by_config[config][min_rank - 1]
                <= estimate
                <= durations_by_config[config][max_rank - 1]
            )


def test_failure_model_outperforms_base_rate(spark, data_dir, sample_dir, exact):
    predictions = monitoring.predict_run_failure(spark, data_dir).collect()
    runs = exact("run_outcomes")
    assert sorted(row[:3] for row in predictions) == sorted(
        run[:3] for run in runs if run[3]
    )
    assert all(0 <= row.failure_probability <= 1 for row in predictions)
    if data_dir == sample_dir:
        base_rate = statistics.mean(
            failed for _, _, failed, held_out in runs if not held_out
        )
        squared_error = sum(
            (row.failure_probability - row.failed) ** 2 for row in predictions
        )
        assert squared_error <= 0.9 * sum(
            (base_rate - row.failed) ** 2 for row in predictions
        )


def test_duration_model_halves_median_baseline_error(
    spark, data_dir, sample_dir, exact
):
    predictions = monitoring.predict_run_duration(spark, data_dir).collect()
    runs = exact("run_durations")
    assert sorted(row[:3] for row in predictions) == sorted(
        run[:3] for run in runs if run[3]
    )
    assert all(0 <= row.predicted_seconds < math.inf for row in predictions)
    if data_dir == sample_dir:
        median = statistics.median(
            seconds for _, _, seconds, held_out in runs if not held_out
        )
        abs_log_error = sum(
            abs(math.log1p(row.predicted_seconds) - math.log1p(row.actual_seconds))
            for row in predictions
        )
        assert abs_log_error <= 0.5 * sum(
            abs(math.log1p(median) - math.log1p(row.actual_seconds))
            for row in predictions
        )
