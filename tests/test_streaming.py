"""Tests that each stream matches its batch job after a crash between writing and committing a micro-batch."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from tabsync.operators import drift, runs, schema_log
from tabsync.plans.statements import load_sql
from tabsync.schemas import CATALOG_COLUMNS
from tabsync.sinks.tables import AppendLog, SnapshotTable
from tabsync.sinks.vector_store import VectorStore
from tabsync.sources.dataset import TABLE_SCHEMAS, read_table
from tabsync.streaming import loads, monitoring, schemas, search
from tabsync.streaming.batches import read_parquet_stream, run_available_now
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


@pytest.fixture
def stream_with_a_crash(spark, table, tmp_path, monkeypatch):
    """Stream a table through a job in three micro-batches, injecting a crash so the second is replayed."""
    processed_batch_ids = []
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, process_batch):
        def process_batch_with_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            processed_batch_ids.append(batch_id)
            if processed_batch_ids == [0, 1]:
                raise RuntimeError("power cut")

        return original_foreach_batch(writer, process_batch_with_crash)

    def run(table_name, job):
        def run_query():
            stream_df = read_parquet_stream(
                spark,
                str(tmp_path / "inbox"),
                TABLE_SCHEMAS[table_name],
                files_per_batch=1,
            )
            run_available_now(job(stream_df), str(tmp_path / "progress"))

        table(table_name).repartition(3).write.parquet(str(tmp_path / "inbox"))
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_query()
        run_query()
        assert processed_batch_ids == [0, 1, 1, 2]

    monkeypatch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
    return run


@pytest.fixture(params=["small", "large"])
def either_table_size(request, monkeypatch):
    if request.param == "large":
        monkeypatch.setattr("tabsync.sinks.tables.LARGE_TABLE_BYTES", 0)


def test_ingest(spark, table, tmp_path, awkward_dir, stream_with_a_crash):
    accepted_log = AppendLog(
        spark, str(tmp_path / "accepted"), loads.ACCEPTED_RECORDS_SCHEMA
    )
    quarantine_log = AppendLog(
        spark, str(tmp_path / "refused"), loads.QUARANTINED_RECORDS_SCHEMA
    )
    stream_with_a_crash(
        "csv_records",
        lambda df: loads.ingest_stream(
            df, table("csv_files"), accepted_log, quarantine_log
        ),
    )
    expected_sql = f"""
        SELECT file_id, record_no, cells FROM ({load_sql('parsed_records')})
        JOIN csv_records USING (file_id, record_no) WHERE NOT malformed AND NOT contains(record_text, chr(0))
    """
    assert_matches_sql(accepted_log.read(), expected_sql, awkward_dir)
    record_count = (
        table("csv_records")
        .join(table("csv_files"), "file_id")
        .where("record_text <> ''")
        .count()
    )
    assert_rows_equal(
        loads.summarize_ingestion(
            accepted_log.read(), quarantine_log.read()
        ).selectExpr("sum(record_count)"),
        [(record_count,)],
    )


@pytest.mark.usefixtures("either_table_size")
def test_current_schema(spark, table, tmp_path, stream_with_a_crash):
    latest_table = SnapshotTable(spark, str(tmp_path / "latest"))
    stream_with_a_crash(
        "schema_log", lambda df: schemas.current_schema_stream(df, latest_table)
    )
    assert_rows_equal(
        schema_log.filter_active_columns(latest_table.read()),
        schema_log.get_current_schema(table("schema_log")).collect(),
    )


def test_drift_alerts(spark, table, tmp_path, stream_with_a_crash):
    schema_log_df = table("schema_log")
    alerts_table = SnapshotTable(spark, str(tmp_path / "alerts"))
    received_log = AppendLog(spark, str(tmp_path / "received"), CATALOG_COLUMNS)
    stream_with_a_crash(
        "catalog_columns",
        lambda df: schemas.drift_alert_stream(
            df, schema_log_df, received_log, alerts_table
        ),
    )
    catalog_df = table("catalog_columns")
    expected_df = drift.find_drifted_scans(
        catalog_df,
        drift.list_scans(catalog_df),
        drift.get_database_baselines(schema_log_df),
    )
    assert_rows_equal(alerts_table.read(), expected_df.collect())


def test_hourly_counts(spark, table, tmp_path, stream_with_a_crash):
    hourly_table = SnapshotTable(spark, str(tmp_path / "hours"))
    stream_with_a_crash(
        "run_log", lambda df: monitoring.hourly_counts_stream(df, hourly_table)
    )
    assert_rows_equal(
        hourly_table.read(), runs.count_hourly_runs(table("run_log")).collect()
    )


def test_search(spark, table, tmp_path, awkward_dir, stream_with_a_crash):
    store = VectorStore(spark, str(tmp_path / "store"), ["doc_id"])
    store.save(table("doc_vectors"))
    results_log = AppendLog(
        spark, str(tmp_path / "results"), search.SEARCH_RESULTS_SCHEMA
    )
    stream_with_a_crash(
        "questions", lambda df: search.search_stream(df, store, results_log)
    )
    expected_sql = f"""
        SELECT question_id, list(doc_id ORDER BY place) AS doc_ids, min(distance) AS best_distance
        FROM ({load_sql('nearest_notes')}) WHERE place <= 3 GROUP BY question_id
    """
    assert_matches_sql(
        results_log.read().where("outcome = 'searched'").drop("outcome"),
        expected_sql,
        awkward_dir,
    )
    assert results_log.read().count() == table("questions").count()
