"""Tests for served models (using offline stub endpoints) and for look-ahead leakage in forecasts."""

import io
import json
import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, isnotnull

from tabsync.errors import MissingTableError
from tabsync.jobs.schema_index import SchemaIndex
from tabsync.models import served
from tabsync.models.calls import CallPolicy, HttpEndpoint
from tabsync.models.column_types import suggest_types
from tabsync.models.embedders import HashingEmbedder, ServedEmbedder
from tabsync.models.forecasts import (
    predict_durations,
    predict_failures,
    with_run_history,
)
from tabsync.models.generators import NearestTextGenerator, ServedGenerator
from tabsync.plans.retrieval.queries import answer_with_language_model
from tabsync.sources.dataset import read_table
from tests.comparing import assert_rows_equal

COLUMN_METADATA_SCHEMA = "source_system STRING, source_table STRING, column_name STRING, ordinal_position INT, data_type STRING"
CALL_POLICY = CallPolicy(concurrency=2, attempts=2, pause_seconds=0, calls_per_save=2)


@pytest.fixture
def recorded(tmp_path):
    """Wrap an endpoint to record its prompts on disk, so calls from any Spark task can be listed."""

    def wrap(endpoint):
        prompt_dir = tmp_path / uuid.uuid4().hex
        prompt_dir.mkdir()

        def recording_endpoint(request):
            (prompt_dir / uuid.uuid4().hex).write_text(request["prompt"])
            return endpoint(request)

        return recording_endpoint, lambda: sorted(
            file.read_text() for file in prompt_dir.iterdir()
        )

    return wrap


def test_rerun_retries_only_failed_calls(frame, recorded, tmp_path):
    def flaky_endpoint(request):
        assert (
            request.keys() == {"model", "prompt", "stream"}
            and request["stream"] is False
        )
        if request["prompt"] == "hard":
            raise TimeoutError("too slow")
        return {"response": request["prompt"].upper()}

    prompts_df = frame(
        "id INT, prompt STRING", enumerate(["easy", "easy", "hard", "other"])
    )
    endpoint, get_sent_prompts = recorded(flaky_endpoint)
    first_run_df = ServedGenerator(
        endpoint, str(tmp_path / "replies"), "model", CALL_POLICY
    ).answer(prompts_df)
    assert_rows_equal(
        first_run_df.select("id", "answer", "error"),
        [
            (0, "EASY", None),
            (1, "EASY", None),
            (2, None, "TimeoutError: too slow"),
            (3, "OTHER", None),
        ],
    )
    assert get_sent_prompts() == ["easy", "hard", "hard", "other"]

    endpoint, get_sent_prompts = recorded(lambda request: {"response": "at last"})
    second_run_df = ServedGenerator(
        endpoint, str(tmp_path / "replies"), "model", CALL_POLICY
    ).answer(prompts_df)
    assert_rows_equal(
        second_run_df.select("id", "answer"),
        enumerate(["EASY", "EASY", "at last", "OTHER"]),
    )
    assert get_sent_prompts() == ["hard"]


def test_query_rerun_does_not_resend_cached_prompts(
    spark, awkward_dir, recorded, tmp_path, monkeypatch
):
    endpoint, get_sent_prompts = recorded(lambda request: {"response": "yes"})
    monkeypatch.setattr(
        served,
        "generator",
        lambda _, path: ServedGenerator(endpoint, path, "model", CallPolicy()),
    )
    spark.conf.set("spark.tabsync.replyFolder", str(tmp_path))
    try:
        first_run_rows = answer_with_language_model(spark, awkward_dir).collect()
        first_run_prompts = get_sent_prompts()
        assert_rows_equal(
            answer_with_language_model(spark, awkward_dir), first_run_rows
        )
    finally:
        spark.conf.unset("spark.tabsync.replyFolder")
    assert first_run_prompts and get_sent_prompts() == first_run_prompts


def test_refresh_embeds_only_new_changed_and_failed_texts(
    spark, frame, recorded, tmp_path
):
    def make_index(endpoint):
        embedder = ServedEmbedder(
            endpoint, str(tmp_path / uuid.uuid4().hex), "model", 2, CALL_POLICY
        )
        return SchemaIndex(spark, str(tmp_path / "index"), embedder)

    def make_columns_df(**types_by_table):
        return frame(
            COLUMN_METADATA_SCHEMA,
            [
                ("CSV", table, "id", 1, data_type)
                for table, data_type in types_by_table.items()
            ],
        )

    initial_index = make_index(
        lambda request: {"embedding": [1] if "narrow" in request["prompt"] else [1, 1]}
    )
    initial_index.build(
        make_columns_df(same="int", retyped="int", gone="int", narrow="int")
    )
    assert_rows_equal(
        initial_index.store.refused().select("refusal"),
        [("ValueError: expected a vector of 2 values, got 1",)],
    )

    endpoint, get_sent_prompts = recorded(lambda request: {"embedding": [2, 2]})
    actions_df = make_index(endpoint).refresh(
        make_columns_df(same="int", retyped="text", narrow="int")
    )
    assert_rows_equal(
        actions_df.join(initial_index.store.load(), "source_table", "left").select(
            "source_table", "refresh_action", "embedding"
        ),
        [
            ("same", "kept", [1, 1]),
            ("retyped", "changed", [2, 2]),
            ("narrow", "added", [2, 2]),
            ("gone", "dropped", None),
        ],
    )
    assert get_sent_prompts() == [
        "Table: narrow\nColumns: id (int)",
        "Table: retyped\nColumns: id (text)",
    ]

    questions_df = frame(
        "question_id BIGINT, question STRING", [(1, "which?"), (2, "narrow?"), (3, "")]
    )
    answers_df = initial_index.answer(questions_df, NearestTextGenerator()).select(
        "question_id", "answer", isnotnull("error")
    )
    assert_rows_equal(
        answers_df, [(1, "Table: same\nColumns: id (int)", False), (2, None, True)]
    )


def test_answer_requires_saved_index(spark, frame, tmp_path):
    questions_df = frame("question_id BIGINT, question STRING", [])
    with pytest.raises(MissingTableError):
        SchemaIndex(spark, str(tmp_path), HashingEmbedder()).answer(
            questions_df, NearestTextGenerator()
        )


def test_http_endpoint_posts_json_with_timeout(monkeypatch):
    def fake_urlopen(request, timeout):
        echoed = [
            request.full_url,
            request.get_method(),
            json.loads(request.data),
            timeout,
        ]
        return io.BytesIO(json.dumps({"echo": echoed}).encode())

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    url = "http://example.invalid/embed"
    assert HttpEndpoint(url, 5)({"prompt": "ü"}) == {
        "echo": [url, "POST", {"prompt": "ü"}, 5]
    }


def test_run_history_includes_only_previously_completed_runs(frame):
    def to_timestamp(minute):
        return (
            None if minute is None else datetime(2025, 1, 1) + timedelta(minutes=minute)
        )

    intervals = [(0, 1), (2, 5), (3, None), (5, 6), (7, 0), (8, 9)]
    schema = "run_id INT, config_id INT, run_start TIMESTAMP_NTZ, run_end TIMESTAMP_NTZ"
    runs_df = frame(
        schema,
        [
            (run_id, 1, to_timestamp(start), to_timestamp(end))
            for run_id, (start, end) in enumerate(intervals)
        ],
    )
    history_df = with_run_history(runs_df, col("run_id"), "run_end").select(
        "run_id", "earlier_runs", "last_outcome"
    )
    assert_rows_equal(
        history_df,
        [(0, 0, None), (1, 1, 0), (2, 1, 0), (3, 1, 0), (4, 3, 3), (5, 4, 4)],
    )


def test_forecasts_return_defaults_without_training_data(spark, awkward_dir):
    runs_df = read_table(spark, awkward_dir, "run_log")
    cutoff = datetime(2000, 1, 1)
    assert_rows_equal(
        predict_failures(runs_df, cutoff).select("failure_probability").distinct(),
        [(0.5,)],
    )
    assert_rows_equal(
        predict_durations(runs_df, cutoff).select("predicted_seconds").distinct(),
        [(0.0,)],
    )


def test_unseen_column_name_falls_back_to_last_token_then_most_common_type(frame):
    training_data = (
        [("paid_on", "date")] * 3
        + [("add_on", "text")] * 2
        + [("title", "text")] * 2
        + [("due_on", "date")] * 2
    )
    training_data = frame(
        "column_name STRING, data_type STRING", training_data + [("note", "text")] * 3
    )
    columns_df = frame("column_name STRING", [("sent_on",), ("add_on",), ("zzz",)])
    assert_rows_equal(
        suggest_types(training_data, columns_df).drop("confidence"),
        [("sent_on", "date"), ("add_on", "text"), ("zzz", "text")],
    )
