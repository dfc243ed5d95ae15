"""Small-file I/O through the Hadoop FileSystem API, which supports any path Spark can write to."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession

_RENAME_LOCK = threading.Lock()


class Folder:
    """A folder on any file system accessible to the session. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(hadoop_conf)

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def has(self, name: str) -> bool:
        return self._system.exists(self._path_class(self._path, name))

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def shares_file_system(self, other: Folder) -> bool:
        return self._system.getUri().equals(other._system.getUri())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to the folder."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern)
        ]

    def sizes(self, pattern: str) -> list[int]:
        return [status.getLen() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, or None if nothing matches."""
        statuses = self._matches(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path_class(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        stream = self._system.create(self._path_class(self._path, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if the target already exists."""
        temp_path, target_path = (
            self._path_class(self._path, file_name)
            for file_name in (f"draft-{uuid.uuid4().hex}", name)
        )
        self.write_text(temp_path.getName(), text)
        # HDFS rejects a rename onto an existing file. The local file system does not, hence the check and the lock.
        with _RENAME_LOCK:
            if not self._system.exists(target_path) and self._system.rename(
                temp_path, target_path
            ):
                return True
        if not self._system.exists(target_path):
            raise OSError(f"Could not create {target_path.toString()}.")
        return False

    def move(self, source: str, target: str) -> None:
        """Move a file or folder within this file system. Do nothing if the source is missing or the target exists."""
        source_path = self._path_class(source)
        target_path = self._path_class(target)
        with _RENAME_LOCK:
            if self._system.exists(source_path) and not self._system.exists(
                target_path
            ):
                self._system.mkdirs(target_path.getParent())
                if not self._system.rename(
                    source_path, target_path
                ) and self._system.exists(source_path):
                    raise OSError(f"Could not move {source} to {target}.")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)

    def _matches(self, pattern: str) -> Sequence:
        return self._system.globStatus(self._path_class(self._path, pattern)) or []


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext) -> tuple:
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )
