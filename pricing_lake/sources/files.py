"""Read and write small text files on any Hadoop-compatible file system."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# Renaming onto an existing file fails on HDFS but overwrites it locally, so threads need a lock.
_RENAME_LOCK = threading.Lock()


class Folder:
    """A directory of small write-once files, such as commit records, that are read in full."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(location)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(self._root).toString()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._fs.exists(self._root):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith("."))

    def has(self, name: str) -> bool:
        """Return whether the file exists."""
        return self._fs.exists(self._new_path(self._root, name))

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._fs.open(self._new_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically. Raise FileExistsError if it already exists."""
        temp_path = self._new_path(self._root, f".{uuid.uuid4().hex}.draft")
        target_path = self._new_path(self._root, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with _RENAME_LOCK:
            created = not self._fs.exists(target_path) and self._fs.rename(
                temp_path, target_path
            )
        if not created:
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.location}/{name}")
