"""File utilities for any file system that Spark supports (HDFS, object stores, local disk)."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession


class File(NamedTuple):
    """A file's full path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


class Folder:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._new_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._file_system = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self.path: str = self._file_system.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._file_system.exists(self._child(name))

    def find(self, pattern: str) -> list[str]:
        """Return the paths under this directory that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._file_system.globStatus(self._child(pattern)) or []
        ]

    def files(
        self, size_filter: Callable[[int], bool], pattern: str | None = None
    ) -> list[File]:
        """List the non-hidden files that pass ``size_filter``, either at this path or matching a glob under it."""
        fs = self._file_system
        statuses = (
            fs.globStatus(self._child(pattern))
            if pattern
            else fs.listStatus(self._new_path(self.path))
        )
        return [
            File(
                status.getPath().toString(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in statuses or []
            if size_filter(status.getLen())
            and status.isFile()
            and not status.getPath().getName().startswith(("_", "."))
        ]

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._child(f"_{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")
