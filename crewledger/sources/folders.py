"""Folder operations for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._file_system.isDirectory(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of the direct children, or an empty list if the folder does not exist."""
        if not self._file_system.exists(self._hadoop_path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        )

    def data_names(self) -> list[str]:
        """Return ``names`` without the hidden entries that Spark's readers skip, such as markers and checksums."""
        return [name for name in self.names() if not name.startswith(("_", "."))]

    def mark(self, name: str, content: bytes = b"") -> OwnedPath:
        """Create a marker file in the folder. Fails if it already exists."""
        marker = OwnedPath(self.spark, (self / name).path)
        with closing(self._file_system.create(marker._hadoop_path, False)) as stream:
            if content:
                stream.write(content)
        return marker

    def make_child(self, name: str) -> OwnedPath:
        """Create a subfolder. Fails if it already exists."""
        child = OwnedPath(self.spark, (self / name).path)
        if self._file_system.exists(child._hadoop_path):
            raise FileExistsError(child.path)
        self._file_system.mkdirs(child._hadoop_path)
        return child

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedPath(Folder):
    """A folder or marker file created by this process. Only these paths support deletion."""

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._hadoop_path)
