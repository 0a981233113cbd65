"""Tests that the sliced and salted operators match plain Spark results while spreading a hot key across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    spark_partition_id,
    zeroifnull,
)

from tabsync import runtime
from tabsync.operators import ordered, skew
from tests.comparing import assert_rows_equal


def ordered_team_window():
    return Window.partitionBy("team").orderBy("tick", "id")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows share one key and a tenth have a null key."""
    team_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 10 > 1 THEN string(id % 37) END AS team"
    return spark.range(3_000).selectExpr(
        "id", team_expr, "id * 7 % 5 AS tick", "nullif(id * 13 % 11, 0) AS value"
    )


@pytest.mark.parametrize("rows_per_slice", [3, 1_000_000])
def test_running_aggregates_are_independent_of_slice_size(
    rows, monkeypatch, rows_per_slice
):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", rows_per_slice)
    preceding_window = ordered_team_window().rowsBetween(Window.unboundedPreceding, -1)
    value_col = col("value")
    expected_df = rows.select(
        "*",
        zeroifnull(F.sum(value_col).over(preceding_window)),
        F.max("id").over(preceding_window),
    )
    partitioned_window = ordered.PartitionedWindow(rows, ["team"], ["tick", "id"])
    assert_rows_equal(
        partitioned_window.running(
            total=(F.sum, value_col), highest=(F.max, col("id"))
        ),
        expected_df.collect(),
    )


@pytest.mark.parametrize("rows_per_slice", [3, 1_000_000])
def test_trailing_window_spans_slice_boundaries(rows, monkeypatch, rows_per_slice):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", rows_per_slice)
    expected_df = rows.select(
        "*", collect_list("id").over(ordered_team_window().rowsBetween(-7, -1))
    )
    assert_rows_equal(
        ordered.PartitionedWindow(rows, ["team"], ["tick", "id"]).trailing(
            "id", 7, "before"
        ),
        expected_df.collect(),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_broadcast_and_salted_joins_match_plain_join(rows, monkeypatch, how):
    lookup_df = rows.where("team <> '3'").groupBy("team").count()
    expected = rows.join(lookup_df, "team", how).collect()
    assert_rows_equal(
        skew.broadcast_or_salted_join(rows, lookup_df, ["team"], ["id"], how), expected
    )
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    assert_rows_equal(
        skew.broadcast_or_salted_join(rows, lookup_df, ["team"], ["id"], how), expected
    )


@pytest.mark.parametrize("salts", [1, 5, None])
def test_group_aggregates_are_independent_of_salt_count(rows, salts):
    non_null_df = rows.dropna(subset=["team"])
    expected_df = non_null_df.select(
        "*", F.sum("value").over(Window.partitionBy("team"))
    )
    assert_rows_equal(
        skew.with_group_aggregates(
            non_null_df, ["team"], ["id"], salts, total=(F.sum, "value")
        ),
        expected_df.collect(),
    )


def test_hot_key_is_spread_across_partitions(spark, rows):
    hot_key_df = rows.where("team = 'hot'")
    result_dfs = [
        ordered.PartitionedWindow(hot_key_df, ["team"], ["tick", "id"]).running(
            total=(F.sum, col("value"))
        ),
        ordered.PartitionedWindow(hot_key_df, [], ["id"]).running(
            total=(F.sum, col("value"))
        ),
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for result_df in result_dfs:
            partition_sizes_df = result_df.groupBy(spark_partition_id()).agg(
                count_if(col("total") >= 0)
            )
            assert max(size for _, size in partition_sizes_df.collect()) < 0.6 * 1_500
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
