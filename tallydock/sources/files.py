"""File utilities for any Hadoop-compatible file system that the Spark session can access."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._path_class = sc._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(path).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )
        self.path: str = self._files.makeQualified(self._path_class(path)).toString()

    def _at(self, relative_path: str) -> Any:
        return self._path_class(f"{self.path}/{relative_path}")

    def exists(self, relative_path: str) -> bool:
        return self._files.exists(self._at(relative_path))

    def names(self, relative_path: str) -> list[str]:
        """List a subdirectory's entries, sorted, excluding those Spark treats as hidden. Empty if it does not exist."""
        if not self.exists(relative_path):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(relative_path))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, relative_path: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(self._at(relative_path)).getLength()

    def filled_files(self) -> Iterator[str]:
        """Recursively yield all non-empty files, including hidden ones. The directory path may be a glob pattern."""
        stack = [
            ("", status)
            for status in self._files.globStatus(self._path_class(self.path)) or ()
        ]
        while stack:
            relative_path, status = stack.pop()
            if status.isDirectory():
                children = self._files.listStatus(status.getPath())
                stack += [
                    (f"{relative_path}/{child.getPath().getName()}", child)
                    for child in children
                ]
            elif status.getLen():
                yield relative_path[1:] or status.getPath().getName()

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. Raises ``FileExistsError`` if the destination exists or the rename fails."""
        target = self._at(destination)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._at(source), target
        ):
            raise FileExistsError(f"Cannot create {self.path}/{destination}")

    def read_json(self, relative_path: str) -> Any:
        stream = self._files.open(self._at(relative_path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, relative_path: str, content: Any) -> None:
        self.write_bytes(
            relative_path, json.dumps(content, indent=1, default=str).encode()
        )

    def write_bytes(self, relative_path: str, content: bytes) -> None:
        """Create a file atomically by writing and renaming a temporary file. Never overwrites an existing file."""
        parent = relative_path.rpartition("/")[0]
        temp_path = f"{parent}/.{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_path, relative_path)
