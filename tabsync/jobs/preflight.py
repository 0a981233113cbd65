"""Preflight steps to run before loading: validating sources and creating target tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from tabsync.config import fetch_active_configs
from tabsync.errors import LoadError, try_load_step
from tabsync.runtime import run_in_parallel, create_local_dataframe
from tabsync.sinks.targets import Layout, TargetStore
from tabsync.sources.base import Source, SourceReader, open_sources

_SOURCE_REPORT_SCHEMA = """
    config_id BIGINT, error_kind STRING, column_names ARRAY<STRING>, row_count BIGINT, null_cells BIGINT
"""


def check_sources(
    control_table: DataFrame, readers: Mapping[str, SourceReader]
) -> DataFrame:
    """Read each active config's source and report its columns, row count and null count, or the read error."""

    def profile_source(source: Source) -> dict[str, Any]:
        row_count, null_cells = source.size()
        return {
            "column_names": source.columns,
            "row_count": row_count,
            "null_cells": null_cells,
        }

    spark = control_table.sparkSession
    report = [
        {"config_id": config.config_id}
        | ({"error_kind": result.kind} if isinstance(result, LoadError) else result)
        for config, result in open_sources(
            spark, readers, fetch_active_configs(control_table), profile_source
        ).items()
    ]
    return create_local_dataframe(spark, report, _SOURCE_REPORT_SCHEMA)


def create_targets(
    control_table: DataFrame, readers: Mapping[str, SourceReader], targets: TargetStore
) -> None:
    """Create each missing target as an empty table, using the layout of the first active config that can load it."""
    spark = control_table.sparkSession
    columns_by_config = open_sources(
        spark,
        readers,
        fetch_active_configs(control_table),
        lambda source: source.columns,
    )
    layouts = {}
    for config, columns in columns_by_config.items():
        if not isinstance(columns, LoadError):
            required_layout = try_load_step(partial(Layout.wanted_by, config, columns))
            if isinstance(required_layout, Layout):
                layouts.setdefault(config.target_name, required_layout)
    run_in_parallel(
        spark,
        (partial(targets.create, name, layout) for name, layout in layouts.items()),
    )
