"""Tests for CSV parsing and the CSV file reader. The malformed records are synthetic."""

import random
from functools import partial

import pytest
from pyspark.sql.functions import col, substring_index

from tabsync.errors import ErrorKind, LoadError
from tabsync.functions import csv
from tabsync.jobs.screening import read_csv_folder, validate_and_split_records
from tabsync.operators.records import infer_types
from tabsync.plans.statements import load_sql
from tabsync.runtime import materialize
from tabsync.sinks.tables import SnapshotTable
from tabsync.sources.csv_files import CsvFolder, CsvSource
from tabsync.sources.csv_lines import read_records
from tabsync.sources.dataset import read_table
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.row_by_row import split_fields


@pytest.fixture
def split_at(spark, monkeypatch):
    """Yield a setter for the next CSV scan's split size in bytes. Reads of its materialized output are unaffected."""
    conf_key = "spark.sql.files.maxPartitionBytes"

    def materialize_and_reset_conf(*args):
        materialized_df = materialize(*args)
        spark.conf.unset(conf_key)
        return materialized_df

    monkeypatch.setattr(
        "tabsync.sources.csv_lines.materialize", materialize_and_reset_conf
    )
    yield partial(spark.conf.set, conf_key)
    spark.conf.unset(conf_key)


@pytest.fixture
def tiny_splits(split_at):
    split_at("97")


def test_split_fields_matches_reference_parser(frame):
    rng = random.Random(0)
    records = {
        "".join(rng.choices('""",,,aa\n\r\0é\\ ', k=rng.randint(0, 9)))
        for _ in range(20_000)
    }
    df = frame("record STRING", [(record,) for record in records])
    assert_rows_equal(
        df.select("record", csv.split_fields(col("record"))),
        [(r, split_fields(r)) for r in records],
    )


def test_long_cell_is_not_truncated(frame):
    cell = 'say "hi",\n' * 200_000
    df = frame("record STRING", [('1,"' + cell.replace('"', '""') + '"',)])
    assert df.select(csv.split_fields(col("record"))).first()[0] == ["1", cell]


def test_infers_first_type_matching_all_values(frame):
    cases = {
        ("1", "3000000000", "+007", None): "bigint",
        ("1", "9223372036854775808"): "double",
        ("1", "2.5", "1e3", ".5", "5."): "double",
        ("True", "false"): "boolean",
        ("true", "1"): "string",
        ("yes", "no"): "string",
        ("1", "1d"): "string",
        ("1", "1\n"): "string",
        ("2024-01-01",): "string",
    }
    parsed_df = frame(
        "case INT, cells ARRAY<STRING>",
        [(n, [cell]) for n, cells in enumerate(cases) for cell in cells],
    )
    assert_rows_equal(
        infer_types(parsed_df, ["case"]).select("case", "data_type"),
        enumerate(cases.values()),
    )


def test_reads_records_across_split_boundaries(spark, tmp_path, tiny_splits):
    rng = random.Random(1)
    cells = [
        "x",
        '5" nail',
        '"a,b"',
        '"\n"',
        '"\nboth ends\n"',
        '","',
        '"""\n"""',
        '"a\r\nb"',
        '"' + "l\n" * 150 + '"',
    ]
    expected = []
    for name, line_ending in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        records = [",".join(rng.choices(cells, [9] * 8 + [1], k=3)) for _ in range(60)]
        (tmp_path / name).write_bytes(line_ending.join(records).encode())
        start_lines = [
            1 + sum(previous.count("\n") + 1 for previous in records[:n])
            for n in range(len(records))
        ]
        expected += [
            (name, line, line == 1, record)
            for line, record in zip(start_lines, records, strict=True)
        ]
    actual_df = read_records(spark, str(tmp_path)).withColumn(
        "file", substring_index("file", "/", -1)
    )
    assert_rows_equal(actual_df.drop("fields"), expected)


def parse_expected_records(lines):
    """Yield the expected records, joining lines only if they form a well-formed record with the header's field count."""
    start, field_count = 0, None
    while start < len(lines):
        spans = (
            (end, split_fields("\n".join(lines[start:end])))
            for end in range(start + 2, len(lines) + 1)
        )
        end = next(
            (
                end
                for end, fields in spans
                if fields and field_count in (None, len(fields))
            ),
            start + 1,
        )
        if text := "\n".join(lines[start:end]):
            yield start + 1, text, split_fields(text)
            field_count = field_count or len(split_fields(text))
        start = end


@pytest.mark.parametrize("split_bytes", ["97", "128m"])
def test_stray_quote_handling_matches_sequential_parser(
    spark, tmp_path, split_at, split_bytes
):
    split_at(split_bytes)
    rng, expected = random.Random(2), []
    cells = ["x", "", '"', '"open', 'shut"', '"a,b"', '","', '""']
    weights = [9, 2, 2, 3, 3, 1, 1, 1]
    for file_index, header in enumerate(
        [["a,b,c"], ["a,b"], ["", '"a', 'a",b,c'], ["a"]]
    ):
        lines = header + [
            ",".join(rng.choices(cells, weights, k=rng.randint(1, 3)))
            for _ in range(150)
        ]
        (tmp_path / f"{file_index}.csv").write_text("\n".join(lines))
        expected += parse_expected_records(lines)
    assert_rows_equal(
        read_records(spark, str(tmp_path)).select("line_no", "record_text", "fields"),
        expected,
    )


@pytest.mark.parametrize("split_bytes", ["9", "25", "128m"])
def test_preserves_records_between_two_stray_quotes(
    spark, tmp_path, split_at, split_bytes
):
    (tmp_path / "feed.csv").write_text(
        'a,b,c\n1,x,"open\n2,good,row\n3,good,row\n4,12",pipe\n5,ok,ok\n'
    )
    split_at(split_bytes)
    actual_df = CsvFolder(spark, str(tmp_path)).read(["a", "b"]).select("cells")
    assert_rows_equal(
        actual_df,
        [(None,), (["2", "good"],), (["3", "good"],), (["4", '12"'],), (["5", "ok"],)],
    )


def test_invalid_utf8_is_malformed_and_literal_filename_is_not_globbed(spark, tmp_path):
    content = (
        'id,name\n1,Müller\n2,"x\n9,Müller\ny"\n'.encode("latin-1")
        + "3,Müller\ufffd\n".encode()
    )
    (tmp_path / "sales[2025].csv").write_bytes(content)
    for path in ("sales[2025].csv", "sales*.csv"):
        actual_df = (
            CsvFolder(spark, str(tmp_path / path))
            .read(["name"])
            .select("line_no", "cells")
        )
        assert_rows_equal(actual_df, [(2, None), (3, None), (6, ["Müller\ufffd"])])


def test_hidden_data_file_in_folder_raises_load_error(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    for name in ("a.csv", "_SUCCESS", "_temporary/_c.csv"):
        (tmp_path / name).write_text("id\n1\n")
    assert CsvSource(spark, str(tmp_path)).size() == (1, 0)
    (tmp_path / "_b.csv").write_text("id\n2\n")
    with pytest.raises(LoadError, match="hidden_file: rename _b.csv"):
        CsvSource(spark, str(tmp_path))


def test_unclosed_quote_does_not_affect_other_records(spark, tmp_path, tiny_splits):
    records = [
        "id,note",
        '1,"never closed',
        *(f"{n},plain" for n in range(40)),
        '2,"two\nlines"',
        '3,"open',
        "4,end",
    ]
    (tmp_path / "feed.csv").write_text("\n".join(records))
    assert [
        row.record_text
        for row in read_records(spark, str(tmp_path)).orderBy("line_no").collect()
    ] == records


def test_read_csv_folder_uses_per_file_headers(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.csv").write_text(
        "﻿\nID,Town\n007, Ulm\n\nshort\n8,NA\n", encoding="utf-8"
    )
    (folder / "b.csv").write_text("extra,id\nx,9\nx,9\n")
    (folder / "c.csv").write_text("id,ID\n1,2\n")
    quarantine = SnapshotTable(spark, str(tmp_path / "quarantine"))
    df = read_csv_folder(spark, str(folder), ["id", "town"], quarantine)
    assert_rows_equal(
        df.select("id", "town"),
        [("007", " Ulm"), ("8", None), ("9", None), ("9", None)],
    )
    assert_rows_equal(
        quarantine.read().select("line_no", "record_text"), [(5, "short"), (2, "1,2")]
    )


@pytest.mark.parametrize(
    ("name", "content", "kind"),
    [
        (None, None, ErrorKind.NO_PATH),
        ("absent.csv", None, ErrorKind.MISSING_FILE),
        ("_export.csv", "id\n1\n", ErrorKind.HIDDEN_FILE),
        ("empty.csv", "", ErrorKind.BAD_HEADER),
        ("nameless.csv", "a,,b\n1,2,3\n", ErrorKind.BAD_HEADER),
    ],
)
def test_unreadable_source_raises_expected_error_kind(
    spark, tmp_path, name, content, kind
):
    if content is not None:
        (tmp_path / name).write_text(content)
    with pytest.raises(LoadError) as exc_info:
        CsvSource(spark, str(tmp_path / name) if name else " ")
    assert exc_info.value.kind == kind


def test_validation_returns_all_non_rejected_records(spark, awkward_dir, tmp_path):
    tables = [
        read_table(spark, awkward_dir, name)
        for name in ("load_configs", "csv_records", "csv_files")
    ]
    accepted_df, _ = validate_and_split_records(*tables, str(tmp_path / "screened"))
    expected_sql = f"SELECT config_id, file_id, record_no, cells FROM ({load_sql('screened_records')})"
    assert_matches_sql(
        accepted_df, f"{expected_sql} WHERE reject_reason IS NULL", awkward_dir
    )
