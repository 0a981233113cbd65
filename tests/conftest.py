"""Shared Spark session and dataset fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabsync.runtime import run_in_parallel, create_local_dataframe
from tabsync.session import build_session
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a local Spark session. Its time zone observes DST, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # The tests run thousands of tiny query plans, so the optimising JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, Sequence[tuple]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""

    def create_dataframe(schema: str, rows: Sequence[tuple]) -> DataFrame:
        columns = StructType.fromDDL(schema).names
        return create_local_dataframe(
            spark, [dict(zip(columns, row, strict=True)) for row in rows], schema
        )

    return create_dataframe


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the generated sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small edge-case dataset with nulls, ties, duplicates and malformed values, and return its path."""
    return awkward_data.write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward_data.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset in which every table is empty, and return its path."""
    return awkward_data.write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def on_every_dataset(
    spark: SparkSession, sample_dir: str, awkward_dir: str, empty_dir: str
) -> Callable[[Callable[[str], None]], None]:
    """Return a function that runs a check on all three datasets in parallel, since one alone leaves most cores idle."""

    def run_check(check: Callable[[str], None]) -> None:
        run_in_parallel(
            spark,
            [
                partial(check, dataset_dir)
                for dataset_dir in (sample_dir, awkward_dir, empty_dir)
            ],
        )

    return run_check
