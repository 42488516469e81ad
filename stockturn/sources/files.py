"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import posixpath
import re
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of `path`."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, excluding those Spark treats as hidden."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically write a small text file, failing if `path` already exists."""
        temp_path = f"{posixpath.dirname(path)}/.{uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents."""
        self._system.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if `target` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Return a uniquely named managed folder under `parent` without creating it."""
        path = f"{parent}/{prefix}-{uuid4().hex}"
        return ManagedFolder(path, self._system, self._path(path))

    def reserved_folders(self, parent: str, prefix: str) -> list[str]:
        """List the paths under `parent` generated by `new_folder` in any process."""
        pattern = re.compile(f"{prefix}-[0-9a-f]{{32}}")
        return [
            f"{parent}/{name}" for name in self.names(parent) if pattern.fullmatch(name)
        ]


class ManagedFolder:
    """A folder whose path this process generated. The library deletes no other paths."""

    def __init__(self, path: str, hadoop_fs, hadoop_path) -> None:
        self.path = path
        self._system = hadoop_fs
        self._handle = hadoop_path

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._system.mkdirs(self._handle)
        self._system.deleteOnExit(self._handle)
