"""Folder operations on any file system that Spark supports: HDFS, an object store or a local disk."""

import os
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

PathLike = str | os.PathLike


def join(folder: PathLike, *names: str) -> str:
    return "/".join([os.fspath(folder).rstrip("/"), *names])


class Folder:
    def __init__(self, spark: SparkSession, path: PathLike):
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(os.fspath(path))
        self._file_system = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the folder's canonical path or URI, so that two paths can be compared."""
        uri = self._file_system.makeQualified(self._path).toUri()
        return (
            os.path.realpath(uri.getPath())
            if uri.getScheme() == "file"
            else uri.toString()
        )

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._new_path(self._path, name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of direct children matching a glob, or an empty list if the folder does not exist."""
        if not self._file_system.isDirectory(self._path):
            return []
        glob_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path, glob_filter)
        )

    def read_text(self, name: str) -> str:
        with closing(
            self._file_system.open(self._new_path(self._path, name))
        ) as stream:
            return stream.readAllBytes().decode()

    def add_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing to a hidden temporary file and renaming it."""
        temp_path, target_path = (
            self._new_path(self._path, filename)
            for filename in (f".{uuid.uuid4().hex}", name)
        )
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.holds(name) or not self._file_system.rename(temp_path, target_path):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(f"another job has just written {target_path}")

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
