"""Command-line interface: ``python -m tabsync``, or ``spark-submit tabsync/__main__.py`` on a cluster."""

from __future__ import annotations

import argparse
import importlib
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tabsync.database import Database
from tabsync.files import Folder
from tabsync.jobs.loader import Loader
from tabsync.jobs.schema_index import SchemaIndex
from tabsync.models import served
from tabsync.operators import runs
from tabsync.operators.configs import TARGET_SYSTEM, build_new_configs
from tabsync.operators.schema_log import get_current_schema
from tabsync.runtime import create_local_dataframe
from tabsync.schemas import CSV, CURSOR_CONFIGS, MYSQL, PARQUET
from tabsync.session import build_session
from tabsync.sinks.database_logs import DatabaseJournal, DatabaseLog
from tabsync.sinks.database_targets import DatabaseTargets
from tabsync.sinks.journal import Journal
from tabsync.sinks.targets import ParquetTargets
from tabsync.sources.csv_files import CsvFileReader
from tabsync.sources.tables import DatabaseReader, ParquetReader


def _get_database(spark: SparkSession, url: str, role: str) -> Database:
    """Return a database using the credentials in ``TABSYNC_<role>_USER`` and ``TABSYNC_<role>_PASSWORD``."""
    env_vars = {
        option: f"TABSYNC_{role}_{option.upper()}" for option in ("user", "password")
    }
    credentials = {
        option: os.environ[name]
        for option, name in env_vars.items()
        if name in os.environ
    }
    return Database(spark, url, credentials)


def _get_schema_index(spark: SparkSession, home: str) -> SchemaIndex:
    return SchemaIndex(
        spark,
        f"{home}/schema_index",
        served.get_embedder(spark, f"{home}/embedding_replies"),
    )


def _get_journal(spark: SparkSession, given: argparse.Namespace) -> Journal:
    if given.control_schema:
        return DatabaseJournal(
            _get_database(spark, given.target_url, "TARGET"),
            given.control_schema,
            given.home,
        )
    return Journal(spark, given.home)


def _get_database_control_table(
    spark: SparkSession, given: argparse.Namespace
) -> DatabaseLog:
    database = _get_database(spark, given.target_url, "TARGET")
    return DatabaseLog(
        database, given.control_schema, given.control_table, CURSOR_CONFIGS
    )


def _read_control_table(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    if given.control_schema:
        return _get_database_control_table(spark, given).read()
    return spark.read.option("mergeSchema", "true").parquet(given.control_table)


def _register(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Append a table of requested loads to a control table, which is created if need be, and list it."""
    exists = given.control_schema or Folder(spark, given.control_table).exists()
    existing_df = (
        _read_control_table(spark, given)
        if exists
        else create_local_dataframe(spark, [], CURSOR_CONFIGS)
    )
    new_configs_df = build_new_configs(existing_df, spark.read.parquet(given.requests))
    if given.control_schema:
        _get_database_control_table(spark, given).append(new_configs_df)
    else:
        new_configs_df.write.mode("append").parquet(given.control_table)
    return _read_control_table(spark, given)


def _load(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run every active load of a control table."""
    readers = {CSV: CsvFileReader(spark), PARQUET: ParquetReader(spark)}
    if given.source_url:
        readers[MYSQL] = DatabaseReader(
            _get_database(spark, given.source_url, "SOURCE")
        )
    stores = (
        {
            TARGET_SYSTEM: DatabaseTargets(
                _get_database(spark, given.target_url, "TARGET")
            )
        }
        if given.target_url
        else {}
    )
    parquet_targets = ParquetTargets(spark, f"{given.home}/targets")
    loader = Loader(
        readers,
        parquet_targets,
        _get_journal(spark, given),
        given.accept_drift,
        targets_by_system=stores,
    )
    return loader.run_active(_read_control_table(spark, given), given.cycle)


def _totals(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Count the configured loads, and the runs that succeeded and failed."""
    return runs.dashboard_totals(
        _read_control_table(spark, given), _get_journal(spark, given).run_log.read()
    )


def _recent(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """List the latest runs."""
    return runs.get_recent_runs(_get_journal(spark, given).run_log.read())


def _index(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Build or refresh the search index over the recorded schemas."""
    index = _get_schema_index(spark, given.home)
    columns = get_current_schema(_get_journal(spark, given).schema_log.read())
    if index.store.exists():
        return index.refresh(columns)
    index.build(columns)
    return index.store.load().drop("embedding")


def _ask(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Answer a table of questions from the search index."""
    generator = served.generator(spark, f"{given.home}/answer_replies")
    answers = _get_schema_index(spark, given.home).answer(
        spark.read.parquet(given.questions), generator
    )
    return answers.drop("context", "prompt")


def _query(spark: SparkSession, given: argparse.Namespace) -> DataFrame:
    """Run a ready-made query, such as monitoring.config_health, on a dataset folder."""
    group, _, name = given.name.partition(".")
    try:
        query = getattr(importlib.import_module(f"tabsync.plans.{group}.queries"), name)
    except (ModuleNotFoundError, AttributeError):
        raise SystemExit(f"there is no query {given.name!r}") from None
    return query(spark, given.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabsync")
    subparsers = parser.add_subparsers(required=True)
    positional_args = {
        _register: ["control_table", "requests"],
        _load: ["home", "control_table"],
        _totals: ["home", "control_table"],
        _recent: ["home"],
        _index: ["home"],
        _ask: ["home", "questions"],
        _query: ["name", "data_dir"],
    }
    for job, arg_names in positional_args.items():
        subparser = subparsers.add_parser(
            job.__name__.lstrip("_"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name)
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--target-url",
            help="JDBC URL for POSTGRES targets; without it all targets are Parquet",
        )
        subparser.add_argument(
            "--control-schema",
            help="the schema there that holds the control table and the logs",
        )
    load_parser = subparsers.choices["load"]
    load_parser.add_argument(
        "--source-url", help="JDBC URL of the server that holds the MYSQL sources"
    )
    load_parser.add_argument(
        "--cycle", help="a name for this cycle; give it again to resume after a stop"
    )
    load_parser.add_argument(
        "--accept-drift",
        action="store_true",
        help="record changed schemas and widen the targets",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result, or write the full result to ``--output``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.control_schema and not args.target_url:
        parser.error("--control-schema needs --target-url")
    result = args.job(SparkSession.getActiveSession() or build_session(), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=80)
