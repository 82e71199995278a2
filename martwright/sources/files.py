"""Hadoop file system operations that Spark's readers and writers do not provide.

None of these operations deletes or overwrites existing files.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file. ``uri`` is its path as Spark's ``_metadata.file_path`` spells it."""

    path: str
    uri: str
    size: int
    modified_ms: int


class FileSystemClient:
    """Client for the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._system.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(
                f"Cannot create {target}. Is another application writing there?"
            )

    def walk(self) -> Iterator[FileEntry]:
        """Yield all files under the root, skipping names Spark hides (``_`` or ``.`` prefix)."""
        statuses = self._system.listFiles(self._path(self.root), True)
        while statuses.hasNext():
            status = statuses.next()
            path = status.getPath().toString()
            if not any(
                name[:1] in ("_", ".")
                for name in path.removeprefix(self.root).split("/")
            ):
                uri = self._path(path).toUri().toString()
                yield FileEntry(
                    path, uri, status.getLen(), status.getModificationTime()
                )
