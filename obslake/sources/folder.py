"""List directories and store small JSON metadata files on any file system Spark is configured for."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, resolving a relative path against the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob pattern."""
        return len(self._matches(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths, relative to this directory, of the entries that match a glob pattern."""
        paths = (
            status.getPath().toString().split("/") for status in self._matches(pattern)
        )
        return sorted("/".join(parts[-1 - pattern.count("/") :]) for parts in paths)

    def read_note(self, name: str) -> dict[str, Any] | None:
        """Read a JSON metadata file, or return None if it does not exist."""
        path = self._child(name)
        if not self._fs.exists(path):
            return None
        stream = self._fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_note(self, name: str, content: dict[str, Any]) -> None:
        """Write a new JSON metadata file atomically. An existing file is never overwritten."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        path = self._child(new_name)
        if self._fs.exists(path) or not self._fs.rename(self._child(name), path):
            raise FileExistsError(f"Another job has already written {path.toString()}")

    def _child(self, name: str) -> Any:
        return self._path_type(self._path, name)

    def _matches(self, pattern: str) -> Any:
        return self._fs.globStatus(self._child(pattern)) or []
