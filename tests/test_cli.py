"""End-to-end CLI tests, from registering loads in the control table to answering questions."""

import uuid

import pytest

from tabsync.cli import main
from tabsync.runtime import create_local_dataframe
from tabsync.schemas import CONFIG_REQUESTS
from tests.comparing import assert_rows_equal


def test_load_index_and_ask(spark, frame, tmp_path, capsys):
    (tmp_path / "people").write_text("id,age\n1,30\n")
    frame("ID INT, price DOUBLE", [(1, 2.5)]).write.parquet(str(tmp_path / "goods"))
    requests = [
        {
            "request_id": request_id,
            "source_system": system,
            "file_path": str(tmp_path / name),
        }
        | {"source_table": name, "target_table": name, "primary_key": "id"}
        for request_id, (system, name) in enumerate(
            [(None, "people"), ("parquet", "goods")]
        )
    ]
    home, control, questions, answers = (
        str(tmp_path / name) for name in ("home", "control", "questions", "answers")
    )
    create_local_dataframe(spark, requests, CONFIG_REQUESTS).write.parquet(
        str(tmp_path / "requests")
    )
    frame(
        "question_id BIGINT, question STRING", [(1, "Where is the price?")]
    ).write.parquet(questions)

    main(["register", control, str(tmp_path / "requests")])
    main(["load", home, control])
    main(["recent", home])
    assert capsys.readouterr().out.count("SUCCESS") == 4
    main(["totals", home, control, "--output", str(tmp_path / "totals")])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "totals")), [(2, 2, 0)])
    main(["index", home])
    main(["index", home])
    assert capsys.readouterr().out.count("kept") == 2
    main(["ask", home, questions, "--output", answers])
    assert_rows_equal(
        spark.read.parquet(answers).select("answer"),
        [("Table: goods\nColumns: id (int), price (double)",)],
    )


@pytest.mark.parametrize("sink", ["PARQUET", "DERBY"])
def test_incremental_load_resumes_from_high_water_mark_and_records_sink(
    spark, tmp_path, sink
):
    table_config = {
        "file_path": str(tmp_path / "feed.csv"),
        "source_table": "feed",
        "target_table": "feed",
    }
    request = {
        "request_id": 1,
        "primary_key": "id",
        "load_type": "INCREMENTAL",
        "cursor_column": "id",
        **table_config,
    }
    create_local_dataframe(
        spark, [request], f"{CONFIG_REQUESTS}, cursor_column STRING"
    ).write.parquet(str(tmp_path / "requests"))
    control, options = str(tmp_path / "control"), []
    if sink == "DERBY":
        url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
        control = "loads"
        options = ["--target-url", url, "--control-schema", "control"]

    main(["register", control, str(tmp_path / "requests"), *options])
    for run_name, content in (
        ("first", "id\n1\n2\n3\n"),
        ("second", "id\n1\n2\n3\n4\n"),
    ):
        (tmp_path / "feed.csv").write_text(content)
        main(
            [
                "load",
                str(tmp_path / "home"),
                control,
                "--output",
                str(tmp_path / run_name),
                *options,
            ]
        )
    audit_df = spark.read.parquet(str(tmp_path / "second"))
    assert_rows_equal(
        audit_df.select("insert_count", "update_count", "high_water_mark", "sink"),
        [(1, 1, "4", sink)],
    )


def test_query_command_resolves_queries_by_name(spark, awkward_dir, capsys):
    main(["query", "monitoring.dashboard_totals", awkward_dir])
    assert "config_count" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="no query"):
        main(["query", "monitoring.nothing", awkward_dir])
