"""Tests that table writes are atomic and non-destructive."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql.functions import expr

from tabsync.errors import MissingTableError
from tabsync.files import Folder
from tabsync.runtime import collect_metadata, run_in_parallel, new_scratch_path
from tabsync.sinks.tables import AppendLog, SnapshotTable
from tests.comparing import assert_rows_equal


@pytest.fixture
def breaks_midway(spark):
    return spark.range(8, numPartitions=8).select(
        expr("if(id = 7, raise_error('disk full'), id)").alias("id")
    )


def test_snapshot_publish_is_atomic(spark, tmp_path, breaks_midway):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(MissingTableError):
        table.read()
    first_snapshot_df = table.publish(spark.range(2)).read()
    with pytest.raises(Exception, match="disk full"):
        table.publish(breaks_midway)
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.publish(table.read().selectExpr("id + 10 AS id"))
    assert_rows_equal(SnapshotTable(spark, str(tmp_path)).read(), [(10,), (11,)])
    assert_rows_equal(first_snapshot_df, [(0,), (1,)])


def test_second_writer_cannot_commit_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("version-1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("version-1.json", "second")
    assert folder.read_text("version-1.json") == "first"


def test_log_returns_history_and_latest_successful_write_per_part(
    spark, tmp_path, breaks_midway
):
    log = AppendLog(spark, str(tmp_path), "id BIGINT", history=spark.range(1))
    log.append_rows([{"id": 1}])
    log.append_rows([{"id": 2}], part="step/1.a")
    log.append_rows([{"id": 3}], part="step/1.a")
    with pytest.raises(Exception, match="disk full"):
        log.append(breaks_midway, part="step/1.a")
    assert_rows_equal(log.read(), [(0,), (1,), (3,)])


def test_large_log_is_read_without_per_file_jvm_calls_and_can_be_compacted(
    spark, tmp_path, monkeypatch
):
    log = AppendLog(spark, str(tmp_path), "id BIGINT")
    with monkeypatch.context() as clock_patch:
        clock_patch.setattr(
            "tabsync.sinks.tables.utc_now", lambda: datetime(2025, 1, 1)
        )
        log.append_rows([{"id": 1}])
        (part_file,) = tmp_path.glob("days/*/*.parquet")
        log.append_rows([{"id": 2}], part="step")
    for i in range(1999):
        shutil.copy(part_file, part_file.with_name(f"{i}.parquet"))

    client = spark.sparkContext._gateway._gateway_client
    py4j_calls = []
    with monkeypatch.context() as gateway_patch:
        original_send = client.send_command
        gateway_patch.setattr(
            client,
            "send_command",
            lambda *args, **kwargs: py4j_calls.append(args)
            or original_send(*args, **kwargs),
        )
        log_df = log.read()
    assert sum(command.startswith("c") for command, *_ in py4j_calls) < 100
    assert_rows_equal(log_df.groupBy("id").count(), [(1, 2000), (2, 1)])

    log.compact()
    log.append_rows([{"id": 3}], part="step")
    assert len(log.read().inputFiles()) == 2
    assert_rows_equal(log.read().groupBy("id").count(), [(1, 2000), (3, 1)])


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_collect_metadata_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_metadata(spark.range(4), limit=3)


def test_run_in_parallel_skips_pending_actions_after_failure(spark):
    started = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: started.append("second")], concurrency=1
        )
    assert not started
