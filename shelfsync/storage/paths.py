"""Metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import os
from contextlib import closing

from pyspark.sql import SparkSession


class SharedPath:
    """A path, resolved the way Spark's readers and writers resolve it."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    @property
    def uri(self) -> str:
        """The path as an escaped URI, for code that runs in Python workers."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def read_bytes(self) -> bytes:
        """Read the entire contents of a small file."""
        if not self._system.isFile(self._path):
            raise FileNotFoundError(f"No such file: {self}")
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def read_end(self, num_bytes: int) -> bytes:
        """Read up to ``num_bytes`` bytes from the end of a file."""
        with closing(self._system.open(self._path)) as stream:
            stream.seek(
                max(self._system.getFileStatus(self._path).getLen() - num_bytes, 0)
            )
            return bytes(stream.readAllBytes())

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def create(self, content: bytes = b"") -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content)

    def rename(self, target: SharedPath) -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not rename {self} to {target}")

    def remove(self) -> None:
        """Delete this folder recursively. Use only on scratch data that the caller created."""
        self._system.delete(self._path, True)


Location = str | os.PathLike | SharedPath
