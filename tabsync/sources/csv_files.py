"""Read CSV files from shared storage, parsing each file against its own header."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    get,
    isnotnull,
    when,
)

from tabsync.config import LoadConfig
from tabsync.errors import ErrorKind, LoadError
from tabsync.functions.columns import with_pushdown_barrier
from tabsync.functions.csv import fields_to_cells
from tabsync.operators.records import infer_types, with_column_names
from tabsync.runtime import CONCURRENT_JOBS, collect_metadata, broadcast_if_small
from tabsync.sources.base import Batch, Source, SourceColumn, SourceReader, read_path
from tabsync.sources.csv_lines import read_records


class CsvFolder:
    """A CSV file, or all files under a folder. Their headers may differ."""

    def __init__(self, spark: SparkSession, path: str | None) -> None:
        records = read_path(spark, partial(read_records, spark), path)
        headers = records.where("is_header").selectExpr(
            "file", "if(fields IS NULL, NULL, record_text) AS header_text"
        )
        self._headers = broadcast_if_small(with_column_names(headers))
        self._records = records.where("NOT is_header")

    def layouts(self) -> list[list[str] | None]:
        """Return the distinct column name lists, ordered by the first file using each. Invalid headers yield None."""
        layouts = self._headers.groupBy("column_names").agg(F.min("file").alias("file"))
        return [
            row["column_names"]
            for row in sorted(collect_metadata(layouts), key=lambda row: row["file"])
        ]

    def read(self, columns: Sequence[str]) -> DataFrame:
        """Return the ``file``, ``line_no``, ``record_text`` and ``cells`` of every non-header record.

        ``cells`` has one value for each of ``columns``, matched by lowercase name and null where a file lacks
        the column. The array itself is null if the record is malformed or its file's header is invalid.
        """
        records = self._records.join(self._headers, "file")
        records = records.withColumn(
            "cells", fields_to_cells("fields", array_size("column_names"))
        )
        records = records.select(
            "file",
            "line_no",
            "record_text",
            "column_names",
            with_pushdown_barrier("cells"),
        )
        aligned_cells = [
            get("cells", array_position("column_names", name).cast("int") - 1)
            for name in columns
        ]
        cells = when(isnotnull("cells"), array(*aligned_cells))
        return records.select("file", "line_no", "record_text", cells.alias("cells"))


class CsvSource(Source):
    """A CSV file, or a folder of part files that share the same columns and are applied in file name order."""

    def __init__(self, spark: SparkSession, path: str | None) -> None:
        folder = CsvFolder(spark, path)
        layouts = folder.layouts()
        if None in layouts or len({frozenset(names) for names in layouts}) != 1:
            raise LoadError(
                ErrorKind.BAD_HEADER,
                f"{path} has no header, a bad one, or several that differ",
            )
        self.columns = tuple(layouts[0])
        self._records = folder.read(self.columns)

    def schema(self) -> list[SourceColumn]:
        return self._inferred

    def batch(self) -> Batch:
        return Batch.of_records(self._records, self._inferred, ["file", "line_no"])

    @cached_property
    def _inferred(self) -> list[SourceColumn]:
        types = {
            row["index"]: row["data_type"]
            for row in collect_metadata(infer_types(self._records, []))
        }
        return SourceColumn.inferred(
            self.columns, [types.get(index) for index in range(len(self.columns))]
        )


class CsvFileReader(SourceReader):
    """Opens the CSV file or folder at each config's ``file_path``."""

    concurrency = CONCURRENT_JOBS

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def open(self, config: LoadConfig) -> CsvSource:
        return CsvSource(self._spark, config.file_path)
