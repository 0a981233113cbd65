"""Rebuild targets by replaying the full archive of CSV deliveries.

Loading files one at a time would rewrite each target once per file. Whether a run succeeds depends only on the
headers and inferred types, so runs are validated first. Each target's records are then merged by key in a single
aggregation, which also yields the insert count per run, and the target is written once.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from heapq import nlargest
from itertools import count, pairwise
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, isnotnull, isnull

from tabsync.config import LoadConfig, fetch_active_configs, is_given
from tabsync.errors import LoadError, try_load_step
from tabsync.functions.columns import any_of
from tabsync.jobs.gate import SchemaGate
from tabsync.operators.records import validate_records
from tabsync.runtime import (
    checkpoint,
    collect_metadata,
    run_in_parallel,
    create_local_dataframe,
    observe_metrics,
    broadcast_if_small,
)
from tabsync.schemas import CSV
from tabsync.sinks.journal import Counts, Journal, Run
from tabsync.sinks.targets import Layout, ParquetTargets
from tabsync.sources.deliveries import Delivery, DeliverySet, files_of, within_ids

RELOAD_SCHEMA = "reloaded"

_LOADS_SCHEMA = """
    run_id BIGINT, config_id BIGINT, file_id BIGINT, target_name STRING, key_indexes ARRAY<INT>,
    cell_indexes ARRAY<INT>
"""
# Each file id gap adds a predicate evaluated on every scanned record, so only the widest gaps are skipped.
_MAX_SKIPPED_GAPS = 64


@dataclass(frozen=True)
class Replay:
    """Replays the archived ``files`` and ``records``, overwriting the targets it loads."""

    files: DataFrame
    records: DataFrame
    targets: ParquetTargets
    journal: Journal

    def backfill(self, control_table: DataFrame) -> DataFrame:
        """Run every active CSV config on all of its archived files and return the audit rows.

        Each run is validated like a regular load, so deliveries with schema drift are rejected.
        """
        configs = [
            config
            for config in _fetch_csv_configs(control_table)
            if is_given(config.source_table)
        ]
        return self._run(configs, accept_drift=False)

    def reload(self, control_table: DataFrame) -> DataFrame:
        """Like :meth:`backfill`, but record each schema change as a new version and evolve the target schema.

        Each config writes to its own staging target, ``reloaded.<config_id>``, which can be inspected before it
        replaces the regular target. Unnamed sources are logged under their file path.
        """
        configs = [
            replace(
                config,
                source_table=(
                    config.source_table
                    if is_given(config.source_table)
                    else config.file_path
                ),
                target_schema=RELOAD_SCHEMA,
                target_table=str(config.config_id),
            )
            for config in _fetch_csv_configs(control_table)
        ]
        return self._run(configs, accept_drift=True)

    def _run(self, configs: Sequence[LoadConfig], accept_drift: bool) -> DataFrame:
        spark = self.journal.spark
        cycle_id = uuid.uuid4().hex
        archive = DeliverySet(files_of(configs, self.files), self.records)
        schema_gate, first_run_id, _ = run_in_parallel(
            spark,
            [
                partial(SchemaGate, self.journal, configs),
                self.journal.next_run_id,
                lambda: archive.types,
            ],
        )
        configs_by_path = defaultdict(list)
        run_ids = count(first_run_id)
        for config in configs:
            configs_by_path[config.file_path].append(config)
        files_by_run = {
            Run(
                next(run_ids), config, cycle_id, file.file_id, sink=self.targets.system
            ): file
            for file in archive.deliveries
            for config in configs_by_path[file.file_path]
        }
        plan = _ReplayPlan(accept_drift)
        errors_by_run = plan.admit(files_by_run, schema_gate)

        loads_df = broadcast_if_small(
            create_local_dataframe(spark, plan.loads(), _LOADS_SCHEMA)
        )
        records_by_file, rejects_by_run, *inserts_by_target = run_in_parallel(
            spark,
            [
                partial(_count_by, archive.parsed, "file_id"),
                partial(self._quarantine, archive.parsed, loads_df),
                *(
                    partial(self._store, plan, archive.parsed, loads_df, name)
                    for name in plan.layouts
                ),
            ],
        )
        counts = _count_by_run(records_by_file, rejects_by_run, inserts_by_target)
        self.journal.run_log.append_rows(
            [
                run.audit_row(error or counts[run.run_id])
                for run, error in errors_by_run.items()
            ]
        )
        return self.journal.cycle(cycle_id)

    def _quarantine(self, parsed_df: DataFrame, loads_df: DataFrame) -> Counter[int]:
        """Log rejected records and count them by run id. Only records that retain ``record_text`` can be rejected."""
        candidates_df = parsed_df.where(isnotnull("record_text"))
        rejected_df = checkpoint(
            _select_rejected_records(
                validate_records(candidates_df.join(loads_df, "file_id"))
            )
        )
        self.journal.rejects.append(rejected_df)
        return _count_by(rejected_df, "run_id")

    def _store(
        self, plan: _ReplayPlan, parsed_df: DataFrame, loads_df: DataFrame, name: str
    ) -> dict[Run, int]:
        """Write a target and return the number of new keys inserted by each of its runs."""
        layout = plan.layouts[name]
        runs = plan.runs_for(name)
        files = plan.files_for(name)
        records_df = _prune_records_by_file_range(parsed_df, files).join(
            loads_df.where(col("target_name") == name), "file_id"
        )
        insert_metrics = {
            str(run.run_id): expr(f"count_if(first_run = {run.run_id})") for run in runs
        }
        merged_df, observation = observe_metrics(
            _merge_records_by_key(validate_records(records_df), layout, files),
            **insert_metrics,
        )
        self.targets.put(
            name, layout.keys, merged_df.select("row.*").toDF(*layout.columns)
        )
        insert_counts = observation.get
        return {run: insert_counts[str(run.run_id)] for run in runs}


class _ReplayPlan:
    """Tracks the runs that pass validation and the resulting layout of each target."""

    def __init__(self, accept_drift: bool) -> None:
        self.layouts: dict[str, Layout] = {}
        self._accept_drift = accept_drift
        self._loads: dict[str, list[tuple[Run, Delivery]]] = defaultdict(list)

    def admit(
        self, files: Mapping[Run, Delivery], schema_gate: SchemaGate
    ) -> dict[Run, LoadError | None]:
        """Validate the runs in order, add the valid ones to the plan, and map each run to its error or None."""
        open_errors = {
            run: error
            for run, file in files.items()
            if (error := try_load_step(partial(self._open, run, file)))
        }
        schemas = {
            run: file.schema() for run, file in files.items() if run not in open_errors
        }
        drift_results = zip(
            schema_gate.judge(schemas, self._accept_drift),
            map(files.get, schemas),
            strict=True,
        )
        return open_errors | {
            run: drift_error or try_load_step(partial(self._add, run, file))
            for (run, drift_error), file in drift_results
        }

    def runs_for(self, name: str) -> list[Run]:
        """Return the runs that write to target ``name``."""
        return [run for run, _ in self._loads[name]]

    def files_for(self, name: str) -> list[Delivery]:
        """Return the files to load into target ``name``."""
        return [file for _, file in self._loads[name]]

    def loads(self) -> Iterator[dict[str, Any]]:
        """Yield one row per planned run, mapping each target column to its index in the source file."""
        for name, layout in self.layouts.items():
            for run, file in self._loads[name]:
                indexes = {column: index for index, column in enumerate(file.columns)}
                yield {
                    "run_id": run.run_id,
                    "config_id": run.config.config_id,
                    "file_id": file.file_id,
                    "target_name": name,
                    "key_indexes": [indexes[key] for key in layout.keys],
                    "cell_indexes": [indexes.get(column) for column in layout.columns],
                }

    def _open(self, run: Run, file: Delivery) -> None:
        file.require_header()
        if self._accept_drift:
            # A file missing a key column is not loaded, so its schema must not become the baseline either.
            Layout.wanted_by(run.config, file.columns)

    def _add(self, run: Run, file: Delivery) -> None:
        name = run.config.target_name
        required_layout = Layout.wanted_by(run.config, file.columns)
        self.layouts[name] = required_layout.fitted_into(
            self.layouts.get(name), widen=self._accept_drift
        )
        self._loads[name].append((run, file))


def _fetch_csv_configs(control_table: DataFrame) -> list[LoadConfig]:
    return [
        config
        for config in fetch_active_configs(control_table)
        if config.source_system == CSV
    ]


def _prune_records_by_file_range(
    records_df: DataFrame, files: Sequence[Delivery]
) -> DataFrame:
    """Filter records to the id range of ``files``, excluding the widest id gaps so the scan can skip their pages."""
    file_id = col("file_id")
    sorted_ids = sorted({file.file_id for file in files})
    gaps = nlargest(
        _MAX_SKIPPED_GAPS, pairwise(sorted_ids), key=lambda gap: gap[1] - gap[0]
    )
    return within_ids(records_df, files).where(
        ~any_of((file_id > low) & (file_id < high) for low, high in gaps)
    )


def _select_rejected_records(validated_df: DataFrame) -> DataFrame:
    position_expr = "to_json(struct(record_no)) AS source_position"
    rejected_df = validated_df.where(isnotnull("reject_reason"))
    return rejected_df.selectExpr(
        "run_id",
        "config_id",
        "file_id",
        position_expr,
        "reject_reason",
        "record_text",
        "cells",
    )


def _count_by(rows: DataFrame, by: str) -> Counter[int]:
    return Counter(dict(collect_metadata(rows.groupBy(by).count())))


def _count_by_run(
    records_by_file: Counter[int],
    rejects_by_run: Counter[int],
    inserts_by_target: Sequence[Mapping[Run, int]],
) -> dict[int, Counts]:
    """Compute row counts for each planned run. Records that are neither rejected nor inserted count as updates."""
    counts = {}
    for inserts_by_run in inserts_by_target:
        for run, inserted in inserts_by_run.items():
            rejected = rejects_by_run[run.run_id]
            counts[run.run_id] = Counts(
                inserted, records_by_file[run.file_id] - rejected - inserted, rejected
            )
    return counts


def _group_co_occurring_columns(
    layout: Layout, files: Sequence[Delivery]
) -> list[list[int]]:
    """Group the positions of non-key columns that appear in exactly the same files."""
    headers = {frozenset(file.columns) for file in files}
    groups = defaultdict(list)
    for position, name in enumerate(layout.columns):
        if name not in layout.keys:
            groups[frozenset(header for header in headers if name in header)].append(
                position
            )
    return list(groups.values())


def _merge_records_by_key(
    validated_df: DataFrame, layout: Layout, files: Sequence[Delivery]
) -> DataFrame:
    """Merge valid records by key, returning each key's final ``row`` and the ``first_run`` that inserted it.

    Each column takes its value from the key's latest record among the ``files`` that contain that column. The
    latest record is computed once per group of co-occurring columns.
    """
    key_exprs = {
        f"key_{position}": get("key_values", position)
        for position in range(len(layout.keys))
    }
    column_exprs, latest_record_aggs = (
        dict(zip(layout.keys, key_exprs, strict=True)),
        [],
    )
    for group_id, positions in enumerate(_group_co_occurring_columns(layout, files)):
        cell_fields = ", ".join(
            f"get(cells, cell_indexes[{position}]) AS cell_{position}"
            for position in positions
        )
        order_expr = (
            f"if(cell_indexes[{positions[0]}] IS NULL, NULL, struct(run_id, record_no))"
        )
        latest_record_aggs.append(
            expr(f"max_by(struct({cell_fields}), {order_expr}) AS last_{group_id}")
        )
        column_exprs |= {
            layout.columns[position]: f"last_{group_id}.cell_{position}"
            for position in positions
        }

    valid_df = validated_df.where(isnull("reject_reason")).withColumns(key_exprs)
    merged_df = valid_df.groupBy(*key_exprs).agg(
        F.min("run_id").alias("first_run"), *latest_record_aggs
    )
    row_fields = ", ".join(column_exprs[name] for name in layout.columns)
    return merged_df.selectExpr(f"struct({row_fields}) AS row", "first_run")
