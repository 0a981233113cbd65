"""File utilities built on the Hadoop FileSystem API, so they work on any storage the session can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import count
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def temp_file_name() -> str:
    """Generate a unique temporary file name that Spark's readers ignore."""
    return f"_draft-{uuid.uuid4().hex}"


class Folder:
    """A directory on shared storage."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._apache = spark._jvm.org.apache
        self._hadoop_path = self._apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the entry ``name`` exists, or the directory itself if no name is given."""
        return self._files.exists(self._hadoop_path(self / name))

    def names(self, subdir: str = "") -> list[str]:
        """List the sorted entry names in this directory or ``subdir``; empty if it does not exist."""
        if not self.exists(subdir):
            return []
        entries = self._paths(self._files.listStatus(self._hadoop_path(self / subdir)))
        return sorted(path.rpartition("/")[2] for path in entries)

    def walk(self) -> Iterator[list[str]]:
        """Recursively yield the relative path components of every file and subdirectory."""
        for depth in count(1):
            pattern = self._hadoop_path(escape_glob(self.path) + "/*" * depth)
            if not (entries := self._paths(self._files.globStatus(pattern))):
                return
            yield from (path.split("/")[-depth:] for path in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._hadoop_path(self.path)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._hadoop_path(self / name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write(self, name: str, content: bytes = b"") -> None:
        """Write a new small file."""
        stream = self._files.create(self._hadoop_path(self / name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        temp_name = temp_file_name()
        self.write(temp_name, text.encode())
        self.reveal(temp_name, name)

    def reveal(self, temp_name: str, name: str) -> None:
        """Commit a temporary file or directory by renaming it to ``name``, which must not already exist."""
        final_path = self._hadoop_path(self / name)
        self._files.mkdirs(final_path.getParent())
        if self.exists(name) or not self._files.rename(
            self._hadoop_path(self / temp_name), final_path
        ):
            raise FileExistsError(self / name)

    def _paths(self, statuses: Any) -> list[str]:
        """Convert file statuses to paths, fetched as one string to avoid a JVM round trip per entry."""
        paths = self._apache.commons.collections4.iterators.ArrayIterator(
            self._apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        )
        joined = self._apache.commons.lang3.StringUtils.join(paths, "\0")
        return joined.split("\0") if joined else []
