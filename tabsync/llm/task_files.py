"""Binary files on shared storage, as tasks write and read them. Paths are local or any URI that Arrow knows."""

from __future__ import annotations

import uuid
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import TaskContext


def _resolve_filesystem(path: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, colon, rest = path.partition(":/")
    if not colon:
        return arrow_fs.LocalFileSystem(), path
    return arrow_fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest, safe='/:@')}"
    )


def task_attempt_file_name() -> str:
    """A file name that no other attempt at this task uses, so a retry never meets a half-written file."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"


def create_file(path: str) -> pa.NativeFile:
    """Open a new file for writing, making its folder if need be."""
    files, inner = _resolve_filesystem(path)
    files.create_dir(inner.rpartition("/")[0])
    return files.open_output_stream(inner, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reads at any offset."""
    files, inner = _resolve_filesystem(path)
    return files.open_input_file(inner)
