"""Naive row-by-row reference implementation of the load jobs, used to verify the Spark versions."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from datetime import datetime
from functools import cache
from operator import itemgetter
from typing import Any

import pyarrow.parquet as pq

from tabsync.functions.csv import NULL_TOKENS


@cache
def table(data_dir: str, name: str) -> list[dict[str, Any]]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def split_fields(record: str) -> list[str] | None:
    """Split a CSV record into fields, or return None if it is malformed."""
    fields, state = [[]], "start"
    for character in record:
        if state == "quoted":
            if character == '"':
                state = "closed"
                continue
        elif character == ",":
            fields.append([])
            state = "start"
            continue
        elif state == "start" and character == '"':
            state = "quoted"
            continue
        elif state == "closed" and character == '"':
            state = "quoted"
        elif state == "closed" or character in "\r\n":
            return None
        else:
            state = "literal"
        fields[-1].append(character)
    return None if state == "quoted" else ["".join(characters) for characters in fields]


def infer_type(values: list[str]) -> str | None:
    """Infer a column's data type from its values, or return None if there are no values."""
    if not values:
        return None
    if all(
        re.fullmatch(r"[+-]?[0-9]+", value) and -(2**63) <= int(value) < 2**63
        for value in values
    ):
        return "bigint"
    if all(
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value)
        for value in values
    ):
        return "double"
    return (
        "boolean"
        if all(value.lower() in ("true", "false") for value in values)
        else "string"
    )


def as_text(value: Any) -> str | None:
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, datetime) and value.microsecond:
        return str(value).rstrip("0")
    return None if value is None else str(value)


def tidy(text: str | None) -> str:
    return (text or "").strip(" ").lower()


def parse_primary_keys(config: dict) -> list[str]:
    return list(dict.fromkeys(map(tidy, (config["primary_key"] or "").split(","))))


def get_target_table_name(config: dict) -> str | None:
    parts = [tidy(config["target_schema"]), tidy(config["target_table"])]
    return ".".join(parts) if all(parts) else None


@dataclass
class SourceTable:
    """A source's schema and its rows in source order. Malformed rows are None."""

    columns: list[str]
    types: dict[str, str | None]
    rows: list[dict[str, str | None] | None]


@dataclass
class TargetTable:
    columns: list[str]
    keys: list[str]
    rows: dict[tuple, dict[str, str | None]] = field(default_factory=dict)

    def load(self, source: SourceTable) -> tuple[int, int, int]:
        inserted = updated = rejected = 0
        for row in source.rows:
            key = tuple(row[name] for name in self.keys) if row else (None,)
            if None in key or any("\0" in (value or "") for value in row.values()):
                rejected += 1
                continue
            inserted = inserted + (key not in self.rows)
            updated = updated + (key in self.rows)
            self.rows.setdefault(key, {}).update(row)
        return inserted, updated, rejected

    def listed(self) -> list[tuple[tuple, list[str | None]]]:
        return [
            (key, [row.get(name) for name in self.columns])
            for key, row in self.rows.items()
        ]


class InMemoryWarehouse:
    """A warehouse that stores target tables and schema baselines in dictionaries."""

    def __init__(self, data_dir: str, start_empty: bool = False) -> None:
        self.data_dir = data_dir
        self.targets: dict[str, TargetTable] = {}
        self.baselines: dict[tuple[str, str], dict[str, str | None]] = {}
        self.configs = [
            {**config, "source_system": (config["source_system"] or "").upper()}
            for config in self._sorted("load_configs", "config_id")
            if config["is_active"]
        ]
        if start_empty:
            return
        members = {
            (row["member_id"],): dict(row) for row in table(data_dir, "member_target")
        }
        self.targets["etl_data.member_target"] = TargetTable(
            self._columns("member_target"), ["member_id"], members
        )
        for entry in self._sorted("schema_log", "schema_version"):
            baseline = self.baselines.setdefault(
                (entry["source_system"], entry["source_table"]), {}
            )
            baseline[entry["column_name"]] = entry["data_type"]
            if entry["action_type"] == "REMOVE":
                del baseline[entry["column_name"]]

    def files(self, config: dict) -> list[dict]:
        return [
            file
            for file in self._sorted("csv_files", "file_id")
            if file["file_path"] == config["file_path"]
        ]

    def read_file(self, file: dict) -> SourceTable | str:
        columns = [
            name.lower() for name in split_fields(file["header_text"] or "") or [""]
        ]
        if "" in columns or len(set(columns)) < len(columns):
            return "bad_header"
        rows = []
        for record in self._sorted("csv_records", "record_no"):
            if record["file_id"] == file["file_id"] and record["record_text"]:
                cells = [
                    None if cell in NULL_TOKENS else cell
                    for cell in split_fields(record["record_text"]) or []
                ]
                rows.append(
                    dict(zip(columns, cells)) if len(cells) == len(columns) else None
                )
        types = {
            name: infer_type([row[name] for row in rows if row and row[name]])
            for name in columns
        }
        return SourceTable(columns, types, rows)

    def open(self, config: dict) -> SourceTable | str:
        """Return the config's source table, or the error kind if it cannot be read."""
        database = config["source_database"]
        name = config["source_table"]
        if config["source_system"] not in ("CSV", "MYSQL"):
            return "unknown_system"
        if not tidy(name):
            return "no_name"
        if config["source_system"] == "CSV":
            if not tidy(config["file_path"]):
                return "no_path"
            return (
                self.read_file(files[-1])
                if (files := self.files(config))
                else "missing_file"
            )
        order_column = {
            ("crm", "member_updates"): "update_id",
            ("crm", "stock_counts"): "count_id",
        }.get((database, name))
        if order_column is None:
            return "missing_table"
        catalog = self._sorted(
            "catalog_columns", "scanned_at", "ordinal_position", "data_type"
        )
        scans = [
            row
            for row in catalog
            if (row["database_name"], row["table_name"]) == (database, name)
        ]
        latest_scan = [
            row for row in scans if row["scanned_at"] == scans[-1]["scanned_at"]
        ]
        rows = [
            {column: as_text(value) for column, value in row.items()}
            for row in self._sorted(name, order_column)
        ]
        return SourceTable(
            self._columns(name),
            {row["column_name"].lower(): row["data_type"] for row in latest_scan},
            rows,
        )

    def run(self, config: dict, source: SourceTable | str) -> tuple:
        """Run one load and return its status, error kind, and inserted, updated and rejected row counts."""
        error_kind = (
            source
            if isinstance(source, str)
            else self._drift(config, source) or self.create(config, source)
        )
        if error_kind:
            return "FAILED", error_kind, 0, 0, 0
        return (
            "SUCCESS",
            None,
            *self.targets[get_target_table_name(config)].load(source),
        )

    def run_active(self) -> list[tuple]:
        return [
            (c["config_id"], c["source_table"], *self.run(c, self.open(c)))
            for c in self.configs
        ]

    def replay(self) -> list[tuple]:
        csv_configs = [
            c
            for c in self.configs
            if c["source_system"] == "CSV" and tidy(c["source_table"])
        ]
        runs = sorted(
            ((file, c) for c in csv_configs for file in self.files(c)),
            key=lambda run: run[0]["file_id"],
        )
        return [
            (c["config_id"], file["file_id"], *self.run(c, self.read_file(file)))
            for file, c in runs
        ]

    def listed(self) -> list[tuple]:
        return [
            (name, *row)
            for name, target in self.targets.items()
            for row in target.listed()
        ]

    def create(self, config: dict, source: SourceTable) -> str | None:
        """Create the target if it does not exist. Return the error kind if it is invalid or incompatible with the source."""
        keys = parse_primary_keys(config)
        if get_target_table_name(config) is None or not set(keys) <= set(
            source.columns
        ):
            return "bad_target"
        target = self.targets.setdefault(
            get_target_table_name(config), TargetTable(source.columns, keys)
        )
        return (
            None
            if set(keys) == set(target.keys)
            and set(source.columns) <= set(target.columns)
            else "bad_target"
        )

    def _drift(self, config: dict, source: SourceTable) -> str | None:
        baseline = self.baselines.setdefault(
            (config["source_system"], config["source_table"]), {}
        )
        if not baseline:
            baseline.update(
                {
                    name: data_type or "string"
                    for name, data_type in source.types.items()
                }
            )
        current_schema = {
            name: data_type or baseline.get(name)
            for name, data_type in source.types.items()
        }
        return None if current_schema == baseline else "drift"

    def _columns(self, name: str) -> list[str]:
        return pq.read_schema(f"{self.data_dir}/{name}.parquet").names

    def _sorted(self, name: str, *sort_columns: str) -> list[dict]:
        return sorted(table(self.data_dir, name), key=itemgetter(*sort_columns))
