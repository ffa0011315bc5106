"""Manage small metadata files on any file system that Spark can access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    @property
    def address(self) -> str:
        """The folder's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    @property
    def made(self) -> list[str]:
        """The names generated by ``fresh_name`` that have not been removed."""
        return sorted(self._made)

    def create(self) -> Self:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))
        return self

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted names of a subfolder's direct children, or an empty list if it does not exist."""
        if not self.contains(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._resolve(subfolder))
        )

    def size_of(self, name: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def contains(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._resolve(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(
            temp_path, self._resolve(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def fresh_name(self, prefix: str) -> str:
        """Generate and track a unique name for a subfolder that the caller will create."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def remove_own(self, name: str) -> None:
        """Delete a subfolder named by ``fresh_name``, or a direct child of one. Any other path is rejected."""
        parent, _, child = name.rpartition("/")
        if name not in self._made and (parent not in self._made or child == ".."):
            raise PermissionError(f"{self.path}/{name} was not made in this run")
        self._files.delete(self._resolve(name), True)
        self._made.discard(name)

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path, and delete only that subfolder on exit."""
        name = self.fresh_name(f"{prefix}-")
        self._files.mkdirs(self._resolve(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self.remove_own(name)

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
