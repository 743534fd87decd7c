"""Directory listing, renames and small-file I/O on any file system configured for Spark."""

from __future__ import annotations

import json
from collections.abc import Collection
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._root)

    def names(self, markers: bool = False) -> list[str]:
        """List non-hidden entries in sorted order. Set ``markers`` to include '_'-prefixed ones."""
        if not self.exists():
            return []
        # Fetch the listing as one string to avoid several JVM round trips per entry.
        statuses = self._files.listStatus(self._root)
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(
            name
            for name in names
            if not name.startswith("." if markers else (".", "_"))
        )

    def files(self, pattern: str) -> dict[str, str]:
        """Return a name-to-URI mapping of files matching a glob pattern, including hidden files."""
        matches = self._files.globStatus(self._child(pattern)) or ()
        paths = (match.getPath() for match in matches if match.isFile())
        return {path.getName(): path.toUri().toASCIIString() for path in paths}

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match by name, without fetching the other matches from the JVM."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_json(self, name: str) -> dict[str, Any]:
        """Parse a small JSON file, returning an empty dict if it does not exist."""
        if not self._files.exists(self._child(name)):
            return {}
        stream = self._files.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a text file. An existing file is never overwritten."""
        temp_path = self._child(f".{uuid4().hex}")
        target = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def move(self, names: Collection[str], target: Folder) -> None:
        """Move the named entries into ``target``, which must not already contain those names."""
        if names:
            self._files.mkdirs(target._root)
        for name in names:
            if not self._files.rename(self._child(name), target._child(name)):
                raise OSError(f"cannot move {self.path}/{name} to {target.path}")

    def rename(self, target: Folder) -> None:
        """Rename this directory to ``target``, which must not exist yet."""
        if not self._files.rename(self._root, target._root):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def delete(self) -> None:
        """Delete the directory recursively. Use only if the current run created and populated it."""
        self._files.delete(self._root, True)

    def _child(self, name: str):
        return self._hadoop_path(self._root, name)


def get_file_version(spark: SparkSession, uri: str) -> str | None:
    """Return a file's size and modification time for change detection, or None if it is missing."""
    location = Folder(spark, unquote(uri))
    if not location._files.exists(location._root):
        return None
    status = location._files.getFileStatus(location._root)
    return f"{status.getLen()} bytes at {status.getModificationTime()}"
