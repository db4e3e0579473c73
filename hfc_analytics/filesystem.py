"""Directory listing and small-file I/O on any file system Spark supports: HDFS, an object store or local disk."""

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class FileSystemPath:
    """A path on one of the session's Hadoop file systems. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path, which may be a glob pattern."""
        statuses = self._files.globStatus(self._path) or ()
        return sum(
            self._files.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        return sorted(self.each_name()) if self.exists() else []

    def each_name(self) -> Iterator[str]:
        """Iterate over this directory's entry names in arbitrary order, fetching them lazily from the JVM."""
        return (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read this file as UTF-8 text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically via a temporary file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


class VersionedJsonStore:
    """A small JSON value with atomic updates. Each version is a numbered file, and the highest number is current."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        versions = (
            name.removesuffix(".json")
            for name in FileSystemPath(spark, folder).names()
            if name.endswith(".json")
        )
        self._number = max(map(int, versions), default=0)

    def last(self, default: Any) -> Any:
        """Return the latest value from any writer, or ``default`` if the store is empty."""
        while self._file(self._number + 1).exists():
            self._number += 1
        return (
            json.loads(self._file(self._number).read_text())
            if self._number
            else default
        )

    def add(self, value: Any) -> None:
        """Write the next version. Raises ``FileExistsError`` if another writer has added one since ``last``."""
        self._file(self._number + 1).create_text(json.dumps(value))
        self._number += 1

    def _file(self, version: int) -> FileSystemPath:
        return FileSystemPath(self._spark, f"{self._folder}/{version:010d}.json")
