"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_complete(self) -> bool:
        """Return whether this directory contains the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / SUCCESS_MARKER).exists()

    def absolute(self) -> str:
        """Return the fully qualified path. The catalog would resolve a relative path against its own directory."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def touch(self) -> None:
        """Create an empty file at this path if it doesn't exist."""
        self._file_system.createNewFile(self._hadoop_path)


class ManagedFolder(Location):
    """A uniquely named temporary directory, created on instantiation. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/bookwarden-{uuid.uuid4().hex}")
        self._file_system.mkdirs(self._hadoop_path)
        self._file_system.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        """Delete the directory immediately instead of on application exit."""
        self._file_system.delete(self._hadoop_path, True)
        self._file_system.cancelDeleteOnExit(self._hadoop_path)

    def hand_over(self, name: str, destination: Location) -> None:
        """Move a subdirectory to a new, permanent location on the same file system."""
        self._file_system.mkdirs(destination._hadoop_path.getParent())
        if destination.exists() or not self._file_system.rename(
            (self / name)._hadoop_path, destination._hadoop_path
        ):
            raise OSError(f"Can't move {self.path}/{name} to {destination.path}")
