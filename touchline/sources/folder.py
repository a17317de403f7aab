"""Manage small metadata files on any file system that Spark can write to."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, so that it resolves consistently on every node."""
        return self._fs.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List file and subdirectory names, non-recursively."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total bytes, or (0, 0) if a path is missing or deleted mid-scan."""
        try:
            summary = self._fs.getContentSummary(self._path)
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "FileNotFoundException"
            ):
                raise
            return 0, 0
        return summary.getFileCount(), summary.getLength()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._new_path(self._path, name)):
            raise OSError(f"Could not create {name} in {self.uri()}")
