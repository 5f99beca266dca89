"""Lightweight file operations on any file system that Spark can read: HDFS, object stores or a local disk."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import TypeVar
from uuid import uuid4

from pyspark.sql import SparkSession

T = TypeVar("T")

COMPLETION_MARKER = "_SUCCESS"
# Writer option that makes Spark write the marker on job commit, regardless of the cluster default.
COMPLETION_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_MAX_CONCURRENT_FILES = 16
_written_by_this_run: set[str] = set()


def for_each_file(action: Callable[[str], T], files: Iterable[str]) -> list[T]:
    """Apply `action` to each file in a thread pool, since small file operations are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        return list(pool.map(action, files))


class FileSystem:
    """Wrapper around the Hadoop file system for `location`.

    Use it for listing, moving and small metadata files, never for reading or writing table data.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()
        self.as_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._utilities = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        self.hadoop = self.as_path(location).getFileSystem(self._configuration)

    def exists(self, path: str) -> bool:
        return self.hadoop.exists(self.as_path(path))

    def is_file(self, path: str) -> bool:
        return self.hadoop.isFile(self.as_path(path))

    def is_finished(self, path: str) -> bool:
        """Return whether the path is a folder with a completion marker, or a single file."""
        return self.exists(f"{path}/{COMPLETION_MARKER}") or self.is_file(path)

    def depth(self, path: str) -> int:
        """Return the number of components in the absolute path."""
        return self.hadoop.makeQualified(self.as_path(path)).depth()

    def names_under(self, folder: str, pattern: str) -> list[str]:
        """List the relative paths under `folder` that match a glob pattern."""
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
        paths = self._utilities.stat2Paths(
            self.hadoop.globStatus(self.as_path(f"{escaped_folder}/{pattern}"))
        )
        # Join the paths in the JVM: fetching one string over Py4J is much faster than fetching thousands of objects.
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
            if paths
            else ""
        )
        return [
            "/".join(path.split("/")[-1 - pattern.count("/") :])
            for path in joined_paths.split("\0")
            if path
        ]

    def read_text(self, path: str) -> str:
        with closing(self.hadoop.open(self.as_path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        with closing(self.hadoop.create(self.as_path(path), True)) as stream:
            stream.write(text.encode())

    def move(self, source: str, target: str) -> None:
        """Move a file, creating parent folders as needed. The target must not already exist."""
        target_path = self.as_path(target)
        self.hadoop.mkdirs(target_path.getParent())
        if not self.hadoop.rename(self.as_path(source), target_path):
            raise OSError(f"Could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file, possibly to another file system."""
        source_path = self.as_path(source)
        target_path = self.as_path(target)
        target_fs = target_path.getFileSystem(self._configuration)
        self._utilities.copy(
            self.hadoop, source_path, target_fs, target_path, False, self._configuration
        )

    def claim(self, files: Iterable[str]) -> None:
        """Register uniquely named files as written by this run."""
        _written_by_this_run.update(files)

    def remove_if_claimed(self, file: str) -> bool:
        """Delete the file if this run wrote it, and return whether it was deleted."""
        if file not in _written_by_this_run:
            return False
        _written_by_this_run.remove(file)
        return self.hadoop.delete(self.as_path(file), False)


class OwnedFolder:
    """A uniquely named folder that only this run writes to. These are the only folders that are ever deleted."""

    def __init__(self, fs: FileSystem, parent: str, prefix: str):
        self._files = fs
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def subfolder(self, prefix: str) -> "OwnedFolder":
        return OwnedFolder(self._files, self.path, prefix)

    def remove(self) -> None:
        self._files.hadoop.delete(self._files.as_path(self.path), True)

    def remove_at_exit(self) -> None:
        folder = self._files.as_path(self.path)
        self._files.hadoop.mkdirs(folder)
        self._files.hadoop.deleteOnExit(folder)
