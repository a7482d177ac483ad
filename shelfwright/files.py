"""Basic file operations for any file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system: HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._location}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified URI, suitable for use by another process."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def file_size(self) -> int | None:
        """Return the file size in bytes, or None for a directory, without listing its contents."""
        status = self._system.getFileStatus(self._path)
        return status.getLen() if status.isFile() else None

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        with self.drafted() as staging_path:
            stream = self._system.create(staging_path._path, False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()

    @contextmanager
    def drafted(self) -> Iterator[HadoopPath]:
        """Yield a hidden staging path for a file or directory, and rename it to this path on success."""
        staging_path = HadoopPath(
            self._spark,
            f"{self._location.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}",
        )
        try:
            yield staging_path
            if self.exists() or not self._system.rename(staging_path._path, self._path):
                raise FileExistsError(self._location)
        finally:
            staging_path.discard()

    def discard(self) -> None:
        """Delete this path recursively. Intended for randomly named temporary paths the caller just created."""
        self._system.delete(self._path, True)
