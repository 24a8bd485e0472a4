"""Folder operations on Hadoop-compatible file systems (HDFS, object stores, local disk)."""

from __future__ import annotations

import re
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[][{},*?\\]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Folder:
    """A path, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for non-Spark readers."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, which must not already exist."""
        file_system, path = self._resolve()
        with closing(file_system.create(path, False)) as file:
            file.write(content)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def children(self, pattern: str) -> list[str]:
        """List the names of entries in the folder that match a glob pattern."""
        file_system, path = (
            Folder(self.spark, escape_glob(self.path)) / pattern
        )._resolve()
        return [
            status.getPath().getName() for status in file_system.globStatus(path) or []
        ]

    def move_to(self, target: Folder) -> None:
        """Move the folder with a single rename. ``target`` must not already exist."""
        file_system, path = self._resolve()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")

    def finished_writes(self) -> list[str]:
        """Return the sorted names of subfolders that contain a ``_SUCCESS`` marker."""
        file_system, marker_glob = (self / "*" / "_SUCCESS")._resolve()
        markers = file_system.globStatus(marker_glob) or []
        return sorted(marker.getPath().getParent().getName() for marker in markers)

    def remove(self) -> None:
        """Recursively delete the folder. Use only on folders the caller created in this run."""
        file_system, path = self._resolve()
        file_system.delete(path, True)

    def remove_on_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        file_system, path = self._resolve()
        file_system.deleteOnExit(path)
