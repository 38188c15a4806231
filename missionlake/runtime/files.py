"""File operations on any Hadoop-compatible file system, for I/O that does not go through DataFrames."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_UNKNOWN_SIZE = 2**63 - 1
# Files and folders created by this run. These are the only paths it may delete.
_own: set[str] = set()


class StorageUsage(NamedTuple):
    files: int
    size: int


def is_within_size_limit(table: DataFrame, size: int) -> bool:
    """Return whether Spark's size estimate for a table, based on its file listing, is at most ``size`` bytes."""
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= size
    )


def estimate_size_bytes(table: DataFrame) -> int | None:
    """Return the total size in bytes of a table's sources, or None if any source's size is unknown."""
    sources = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )
    return size if size < _UNKNOWN_SIZE else None


class Location:
    """A file or folder, accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        fs, path = self._hadoop
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._hadoop
        return fs.exists(path)

    def create(self) -> None:
        """Create this folder if it does not exist."""
        fs, path = self._hadoop
        if not fs.exists(path):
            fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return the names of this folder's entries, or an empty list if it does not exist."""
        fs, path = self._hadoop
        if not fs.exists(path):
            return []
        # Join the paths on the JVM so that a listing of any length reaches Python in one Py4J call.
        jvm = self.spark._jvm
        entries = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(entries).mkString("\n")
        return [entry.rpartition("/")[2] for entry in listing.splitlines()]

    def usage(self) -> StorageUsage:
        """Return the recursive file count and total size in bytes of this location."""
        fs, path = self._hadoop
        summary = fs.getContentSummary(path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def move_to(self, target: Location) -> None:
        """Rename this location atomically, or raise ``FileExistsError`` if the target exists."""
        fs, path = self._hadoop
        # If the target folder is created after the existence check, the rename moves the source inside it.
        nested = target / path.getName()
        if target.exists() or not fs.rename(path, target._hadoop[1]) or nested.exists():
            raise FileExistsError(f"{target.path} was written by another job")
        if self.path in _own:
            _own.remove(self.path)
            _own.add(target.path)

    def retire(self) -> None:
        """Delete or archive this location so that readers no longer see it.

        Paths created by this run are deleted. All others are moved to a sibling ``_retired`` folder.
        """
        fs, path = self._hadoop
        if self.path in _own:
            _own.remove(self.path)
            fs.delete(path, True)
        else:
            parent, _, name = self.path.rpartition("/")
            archive_folder = Location(self.spark, f"{parent}/_retired")
            archive_folder.create()
            self.move_to(archive_folder / f"{name}-{uuid4().hex}")

    def read_text(self) -> str:
        fs, path = self._hadoop
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Write a small file atomically, without overwriting an existing one."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        fs, path = temp_file._hadoop
        stream = fs.create(path, False)
        _own.add(temp_file.path)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Yield a unique temporary path inside this folder and delete it on exit."""
        child = self / f"{prefix}-{uuid4().hex}"
        _own.add(child.path)
        try:
            yield child
        finally:
            _own.discard(child.path)
            fs, path = child._hadoop
            fs.delete(path, True)

    def session_child(self, prefix: str) -> Location:
        """Create a unique subfolder that is deleted when the application exits."""
        child = self / f"{prefix}-{uuid4().hex}"
        fs, path = child._hadoop
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child

    @cached_property
    def _hadoop(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
