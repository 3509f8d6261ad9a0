"""File operations for table storage on any Hadoop-compatible file system."""

from __future__ import annotations

import re
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession

# Folders owned by this process. Nothing outside them is ever deleted.
_owned_folders: set[str] = set()


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that readers treat `path` literally."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", path)


class FileStatus(NamedTuple):
    """A listing entry: name, modification time in epoch seconds, and size in bytes (None for a folder)."""

    name: str
    modified: float
    size: int | None


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.path: str = self._fs.makeQualified(self._hadoop_path(path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._fs.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        """Return whether `name` exists and is a file."""
        return self.exists(name) and self._fs.getFileStatus(self._at(name)).isFile()

    def usage(self, name: str) -> tuple[int, int]:
        """Return the file count and total bytes under a folder."""
        summary = self._fs.getContentSummary(self._at(name))
        return summary.getFileCount(), summary.getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        return [name for name, _ in self._matches(pattern)]

    def entries(self, pattern: str) -> list[FileStatus]:
        """Return a `FileStatus` for each file or folder matching a glob pattern, using only listing metadata."""
        return [
            FileStatus(
                name,
                status.getModificationTime() / 1000,
                status.getLen() if status.isFile() else None,
            )
            for name, status in self._matches(pattern)
        ]

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. Raises `FileExistsError` instead of overwriting."""
        temp_path = self._at(f"{name}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")

    def mark(self, name: str) -> None:
        """Create an empty marker file if it does not already exist."""
        self._fs.createNewFile(self._at(name))

    def claim(self, prefix: str) -> str:
        """Generate a unique subfolder name and register it as owned by this process."""
        name = f"{prefix}{uuid4().hex}"
        _owned_folders.add(f"{self.path}/{name}")
        return name

    def claim_until_exit(self, prefix: str) -> str:
        """Create a unique subfolder that is deleted when the application exits."""
        name = self.claim(prefix)
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return name

    def remove_if_own(self, name: str) -> bool:
        """Delete a subfolder owned by this process, or a folder inside one. Other paths are ignored."""
        top_level, *subpath_parts = name.split("/")
        is_owned = (
            f"{self.path}/{top_level}" in _owned_folders and ".." not in subpath_parts
        )
        return is_owned and self._fs.delete(self._at(name), True)

    def _matches(self, pattern: str) -> list[tuple]:
        statuses = (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob_path(self.path)}/{pattern}")
            )
            or []
        )
        depth = pattern.count("/") + 1
        return [
            ("/".join(status.getPath().toString().split("/")[-depth:]), status)
            for status in statuses
        ]

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
