"""Directory and small-file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def require_plain_path(path: str) -> None:
    """Raise if `path` is empty or contains glob characters, which make a stream reprocess files."""
    if not path:
        raise ValueError("a folder's path must not be empty")
    if set(path) & set("*?[]{}\\"):
        raise ValueError(f"a folder's path must not hold pattern characters: {path}")


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def address(self) -> str:
        """Return the fully qualified path, which resolves identically in every session."""
        return self._files.makeQualified(self._path).toString()

    def is_mounted(self) -> bool:
        """Return whether the directory is on a locally mounted file system (`file` scheme)."""
        return self._files.getUri().getScheme() == "file"

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called `name`."""
        return self._files.exists(self._child(name))

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with `prefix`."""
        entries = (
            self._files.listStatus(self._path) if self._files.exists(self._path) else ()
        )
        names = (entries[index].getPath().getName() for index in range(len(entries)))
        return sorted(name for name in names if name.startswith(prefix))

    def get(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def put(self, name: str, content: bytes) -> None:
        """Write a small file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"another writer stored {target_path.toString()} first"
            )

    def _child(self, name: str):
        return self._path_class(self._path, name)


class Journal:
    """An append-only log of immutable JSON records, stored as files numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._last_seen = 0

    def last_number(self) -> int:
        """Return the latest record number, or 0 if the log is empty.

        Uses exponential search instead of a directory listing, as a stream adds thousands a day.
        """
        number, step = self._last_seen, 1
        while step:
            if self._folder.has(self._name(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        self._last_seen = number
        return number

    def read(self, number: int) -> dict[str, Any]:
        """Read the record with the given number."""
        return json.loads(self._folder.get(self._name(number)))

    def add(self, number: int, record: dict[str, Any]) -> None:
        """Append the next record. Raise if another writer has already committed `number`."""
        self._folder.put(self._name(number), json.dumps(record).encode())
        self._last_seen = number

    @staticmethod
    def _name(number: int) -> str:
        return f"{number:010d}.json"
