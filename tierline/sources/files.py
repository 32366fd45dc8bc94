"""Metadata operations on any file system accessible to Spark."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for ``root`` that never deletes or overwrites."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List a folder's sorted entry names, excluding those Spark hides; empty if it is missing."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def depth(self, folder: str) -> int:
        """Return the number of components in a folder's absolute path."""
        return self._fs.makeQualified(self._path(folder)).depth()

    def make_folder(self, folder: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(folder))

    def move(self, source: str, target: str) -> None:
        """Atomically rename a file or folder. The target must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"cannot move {source} to {target}")
        # If a concurrent writer created the target first, the rename moved the source inside it.
        nested_path = f"{target}/{source.rpartition('/')[2]}"
        if self._fs.isDirectory(self._path(target)) and self.exists(nested_path):
            raise FileExistsError(target)

    def create(self, path: str, content: bytes = b"") -> None:
        """Write a small new file."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        """Read a small JSON file."""
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Write a small JSON file atomically."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        self.create(temp_path, json.dumps(value, indent=1).encode())
        self.move(temp_path, path)
