"""Path operations on any file system that Spark supports: local, HDFS or an object store."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from functools import cached_property
from os import PathLike
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

Location = str | PathLike


class SharedPath:
    """A file or folder accessed through a Spark session's Hadoop FileSystem client."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self._text = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __fspath__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "SharedPath":
        child = SharedPath(self.spark, f"{self._text}/{name}")
        # Reuse the parent's handles: resolving them again takes more JVM calls than most path operations.
        child._new_path, child._client = self._new_path, self._client
        return child

    @cached_property
    def _new_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _path(self) -> Any:
        return self._new_path(self._text)

    @cached_property
    def _client(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(
            self.spark, self._client.makeQualified(self._path).getParent().toString()
        )

    def absolute(self) -> "SharedPath":
        return SharedPath(self.spark, self._client.makeQualified(self._path).toString())

    def exists(self) -> bool:
        return self._client.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._client.listStatus(self._path)
        )

    def holds(self, pattern: str) -> bool:
        """Return whether any path under this folder matches the glob ``pattern``."""
        return bool(self._client.globStatus((self / pattern)._path))

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._client.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._client.mkdirs(self._path)

    def delete(self) -> None:
        """Delete this file or folder recursively. Use only on paths that the running job created."""
        self._client.delete(self._path, True)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this path. The target must not exist yet."""
        if target.exists():
            raise FileExistsError(str(target))
        self._client.mkdirs(target._path.getParent())
        if not self._client.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def merge_into(self, target: "SharedPath") -> None:
        """Recursively move entries that do not yet exist in ``target``. An interrupted merge is safe to retry."""
        try:
            if not target.exists():
                self.move_to(target)
            elif self._client.isDirectory(self._path):
                for name in self.names():
                    (self / name).merge_into(target / name)
        except (OSError, Py4JJavaError):
            # A concurrent job may have performed the same merge.
            if self.exists() or not target.exists():
                raise

    @contextmanager
    def replacement(self) -> Iterator["SharedPath"]:
        """Yield a staging path that replaces this path if the block succeeds.

        Overwriting in place would lose the existing data on failure. The previous version is kept in ``_superseded``.
        """
        version = (
            f"{self.name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        staging_path = self.parent / "_drafts" / version
        yield staging_path
        if self.exists():
            self.move_to(self.parent / "_superseded" / version)
        staging_path.move_to(self)

    def read_json(self) -> Any:
        with closing(self._client.open(self._path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, value: Any) -> None:
        """Write ``value`` to a new JSON file, failing if the file already exists."""
        with closing(self._client.create(self._path, False)) as stream:
            stream.write(json.dumps(value).encode())
