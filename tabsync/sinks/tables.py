"""Two Parquet table layouts that provide atomic writes.

Each write goes to its own path and becomes visible only on commit, so a job that is interrupted at any point
leaves the table unchanged. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tabsync.errors import MissingTableError
from tabsync.files import Folder, temp_file_name
from tabsync.runtime import create_arrow_table, create_local_dataframe, utc_now

LARGE_TABLE_BYTES = 64 * 1024**2
_POINTER_FILE_PATTERN = re.compile(r"version-(\d+)\.json")
_ATTEMPT, _COMPACTED = "_attempt", "-compacted"


@dataclass(frozen=True)
class Snapshot:
    """A committed version of a :class:`SnapshotTable`."""

    spark: SparkSession
    version: int
    paths: Sequence[str]
    schema: StructType
    properties: Mapping[str, Any]

    def read(self) -> DataFrame:
        """Read this snapshot. Later writes to the table do not affect the result."""
        return self.spark.read.schema(self.schema).parquet(*self.paths)

    def is_large(self) -> bool:
        """Return whether this snapshot is large enough to justify a few extra jobs to avoid shuffling it."""
        return (
            sum(Folder(self.spark, path).size() for path in self.paths)
            > LARGE_TABLE_BYTES
        )


class SnapshotTable:
    """A versioned, single-writer table with atomic overwrites and appends.

    Data is written first, then committed with a small versioned pointer file. Readers use the highest version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def history(self) -> Iterator[Snapshot]:
        """Iterate over all snapshots, newest first."""
        return map(self.at, self._versions())

    def at(self, version: int) -> Snapshot:
        """Return the snapshot for ``version``."""
        pointer = json.loads(self._folder.read_text(f"version-{version}.json"))
        schema = StructType.fromJson(pointer["schema"])
        paths = [self._folder / name for name in pointer["folders"]]
        return Snapshot(self._spark, version, paths, schema, pointer["properties"])

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return bool(self._versions())

    def latest(self) -> Snapshot:
        """Return the latest snapshot."""
        for snapshot in self.history():
            return snapshot
        raise MissingTableError(f"nothing has been saved at {self._folder.path}")

    def before(self, step: str | None) -> Snapshot | None:
        """Return the latest snapshot, if any, that was not published by ``step``.

        Starting from this snapshot makes a step idempotent across retries.
        """
        candidates = (
            snap
            for snap in self.history()
            if step is None or snap.properties.get("step") != step
        )
        return next(candidates, None)

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self.latest().read()

    def publish(self, rows: DataFrame, **properties: Any) -> Snapshot:
        """Replace the table's contents with ``rows``, which may be derived from the current snapshot.

        Raises ``FileExistsError`` if a concurrent commit by another writer is detected.
        """
        return self._write(max(self._versions(), default=0) + 1, rows, [], properties)

    def extend(self, rows: DataFrame) -> Snapshot:
        """Append ``rows`` as a new snapshot without rewriting existing data. They must match the table's schema."""
        current = self.latest()
        folders = [path.rpartition("/")[2] for path in current.paths]
        return self._write(
            current.version + 1,
            rows.to(current.read().schema),
            folders,
            current.properties,
        )

    def _write(
        self,
        version: int,
        rows: DataFrame,
        base_folders: Sequence[str],
        properties: Mapping[str, Any],
    ) -> Snapshot:
        folder = f"rows-{version}-{uuid.uuid4().hex}"
        rows.write.parquet(self._folder / folder)
        pointer = {
            "folders": [*base_folders, folder],
            "schema": rows.schema.jsonValue(),
            "properties": properties,
        }
        self._folder.create_text(f"version-{version}.json", json.dumps(pointer))
        return self.at(version)

    def _versions(self) -> list[int]:
        matches = map(_POINTER_FILE_PATTERN.fullmatch, self._folder.names())
        return sorted((int(match[1]) for match in matches if match), reverse=True)


class Log(ABC):
    """An append-only table written in atomic parts. Appends are thread-safe."""

    @abstractmethod
    def append(self, rows: DataFrame, part: str | None = None) -> None:
        """Append ``rows``. A named part supersedes earlier parts with the same name, so retries are idempotent."""

    @abstractmethod
    def append_rows(
        self, rows: Sequence[Mapping[str, Any]], part: str | None = None
    ) -> None:
        """Append a small number of in-memory rows without running a Spark job."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows appended so far."""

    def compact(self) -> None:
        """Compact the log for faster reads, if the storage backend needs it."""


class AppendLog(Log):
    """A Parquet-backed log with one folder per day, each read recursively from its root.

    A part is staged under a hidden name and renamed into the day's folder once complete. ``history`` holds legacy
    rows that were logged elsewhere before this folder was in use. They are read in place.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        history: DataFrame | None = None,
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._history = history
        self._schema = f"{schema}, {_ATTEMPT} STRING"

    def append(self, rows: DataFrame, part: str | None = None) -> None:
        attempt_id = uuid.uuid4().hex
        temp_name = temp_file_name()
        rows.withColumn(_ATTEMPT, lit(attempt_id)).write.parquet(
            self._folder / temp_name
        )
        self._reveal(temp_name, attempt_id, part)

    def append_rows(
        self, rows: Sequence[Mapping[str, Any]], part: str | None = None
    ) -> None:
        if rows:
            attempt_id = uuid.uuid4().hex
            temp_name = temp_file_name()
            buffer = pa.BufferOutputStream()
            tagged_rows = ({**row, _ATTEMPT: attempt_id} for row in rows)
            pq.write_table(
                create_arrow_table(tagged_rows, StructType.fromDDL(self._schema)),
                buffer,
            )
            self._folder.write(temp_name, buffer.getvalue().to_pybytes())
            self._reveal(temp_name, attempt_id, part)

    def read(self) -> DataFrame:
        """Read all rows appended so far. Later appends are not visible in the result."""
        df = self._scan(self._days())
        if superseded := self._folder.names("superseded"):
            df = df.where(~col(_ATTEMPT).isin(superseded))
        df = df.drop(_ATTEMPT)
        return (
            df
            if self._history is None
            else df.unionByName(self._history, allowMissingColumns=True)
        )

    def compact(self) -> None:
        """Copy each day before yesterday into a few large files, which later reads use instead of the originals."""
        yesterday = (utc_now() - timedelta(days=1)).date().isoformat()
        for day in self._days():
            if day < yesterday and not day.endswith(_COMPACTED):
                temp_name = temp_file_name()
                self._scan([day]).hint("rebalance").write.parquet(
                    self._folder / temp_name
                )
                self._folder.reveal(temp_name, f"days/{day}{_COMPACTED}")

    def _days(self) -> list[str]:
        names = set(self._folder.names("days"))
        return sorted(name for name in names if name + _COMPACTED not in names)

    def _scan(self, days: Sequence[str]) -> DataFrame:
        if not days:
            return create_local_dataframe(self._spark, [], self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(self._folder / f"days/{day}" for day in days))

    def _reveal(self, temp_name: str, attempt_id: str, part: str | None) -> None:
        """Commit a staged part, marking earlier attempts as superseded first.

        A crash in between leaves no attempt visible, and the step is retried.
        """
        if part is not None:
            attempts_dir = f"attempts/of-{quote(part, safe='')}"
            for previous_id in self._folder.names(attempts_dir):
                if not self._folder.exists(f"superseded/{previous_id}"):
                    self._folder.write(f"superseded/{previous_id}")
            self._folder.write(f"{attempts_dir}/{attempt_id}")
        self._folder.reveal(temp_name, f"days/{utc_now().date()}/{attempt_id}.parquet")
