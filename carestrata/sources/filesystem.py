"""Small metadata files stored alongside the data through the Hadoop FileSystem API."""

import json
import re
from collections.abc import Callable, Iterator
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

Record = dict[str, Any]

# Directories that this application has created and not yet deleted.
_managed_paths: set[str] = set()


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has already written the same journal entry."""


class Folder:
    """A directory on any Spark-supported file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified_path(self) -> str:
        """Return the absolute path with its scheme, which prefixes the paths of all contained files."""
        return self._fs.makeQualified(self._root).toString().rstrip("/")

    def names(self) -> list[str]:
        """List the names of the immediate child files and directories."""
        if not self._fs.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        ]

    def walk(self, should_descend: Callable[[str], bool]) -> Iterator[str]:
        """Yield relative paths, recursing into the subdirectories that ``should_descend`` accepts."""
        stack = [("", self._root)] if self._fs.exists(self._root) else []
        while stack:
            prefix, directory = stack.pop()
            for status in self._fs.listStatus(directory):
                name = status.getPath().getName()
                yield prefix + name
                if status.isDirectory() and should_descend(name):
                    stack.append((f"{prefix}{name}/", status.getPath()))

    def has(self, name: str) -> bool:
        """Return whether a child file or directory with this name exists."""
        return self._fs.exists(self._child(name))

    def read_record(self, name: str) -> Record:
        """Read a JSON file."""
        stream = self._fs.open(self._child(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_record(self, name: str, record: Record) -> None:
        """Write a JSON file atomically, without overwriting an existing file."""
        temp_path = self._child(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise ConcurrentWriteError(f"{self.path}/{name} was written by another job")

    def remove_if_own(self) -> None:
        """Delete the directory recursively, but only if this application created it."""
        if self.path in _managed_paths:
            self._fs.delete(self._root, True)
            _managed_paths.discard(self.path)

    def _child(self, name: str):
        return self._to_path(self._root, name)


class ManagedFolder(Folder):
    """A new, randomly named directory. Only directories created this way can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")
        self._fs.mkdirs(self._root)
        _managed_paths.add(self.path)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._fs.deleteOnExit(self._root)


class Journal:
    """An append-only log of JSON records in a directory, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._seen: int | None = None

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if empty. The directory is listed only once."""
        if self._seen is None:
            matches = (
                re.fullmatch(r"(\d+)\.json", name) for name in self._folder.names()
            )
            self._seen = max((int(match[1]) for match in matches if match), default=0)
        number = self._seen
        while self._folder.has(self._name(number + 1)):
            number += 1
        self._seen = number
        return number

    def read(self, number: int) -> Record:
        """Read the record with the given sequence number."""
        return self._folder.read_record(self._name(number))

    def write(self, number: int, record: Record) -> None:
        """Append a record, or raise :class:`ConcurrentWriteError` if its number already exists."""
        self._folder.create_record(self._name(number), record)

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:08d}.json"
