"""Basic file operations for any file system that Spark can write to."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_type(path)
        self._system = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def uri(self) -> str:
        """Return the directory's fully qualified URI."""
        return self._system.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._system.exists(self._root)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        if not self.exists():
            self._system.mkdirs(self._root)

    def remove(self) -> None:
        """Delete the directory recursively. Use only on directories the running job created for its own use."""
        self._system.delete(self._root, True)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically, so readers never see partial content."""
        temp_name = f"_{name}.draft"
        stream = self._system.create(self._entry(temp_name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Move an entry to another path under this directory."""
        target = self._entry(new_name)
        self._system.mkdirs(target.getParent())
        if not self._system.rename(self._entry(name), target):
            raise OSError(f"Could not move {name} to {target.toString()}")

    def _entry(self, name: str):
        return self._path_type(self._root, name)
