"""Intermediate tables in the cluster's shared checkpoint directory.

A result that several steps read is materialized once as Parquet. Unlike a cache, it survives executor loss, and
its readers get column pruning, predicate pushdown and accurate size statistics for broadcast join decisions.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from sheetledger.session import run_concurrently
from sheetledger.sources.filesystem import SharedPath

_scope: ContextVar["ScratchScope | None"] = ContextVar("scratch_scope", default=None)
_folders: WeakKeyDictionary[DataFrame, "ScratchFolder"] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only a local session may fall back to a temporary directory."""
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_scratch_root()


@cache
def _get_local_scratch_root() -> str:
    return "file:" + tempfile.mkdtemp(prefix="sheetledger-")


class ScratchFolder(SharedPath):
    """A new, uniquely named directory that is deleted when its ``scratch_scope`` or the application exits."""

    def __init__(self, spark: SparkSession, label: str):
        super().__init__(
            spark,
            SharedPath(spark, get_scratch_root(spark))
            / f"sheetledger-{label}-{uuid.uuid4().hex}",
        )
        self.make_folder()
        self._client.deleteOnExit(self._path)
        if scope := _scope.get():
            scope.folders.append(self)

    def release(self) -> None:
        self.delete()
        self._client.cancelDeleteOnExit(self._path)


class ScratchScope:
    """Tracks the scratch directories created inside a ``scratch_scope``."""

    def __init__(self, outer: "ScratchScope | None"):
        self.outer = outer
        self.folders: list[ScratchFolder] = []

    def keep(self, df: DataFrame) -> DataFrame:
        """Move a table materialized in this scope to the enclosing scope, so that it outlives this one."""
        self.folders.remove(_folders[df])
        if self.outer:
            self.outer.folders.append(_folders[df])
        return df


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Delete the scratch directories created inside the block on exit, so that they do not accumulate in long jobs."""
    scope = ScratchScope(_scope.get())
    token = _scope.set(scope)
    try:
        yield scope
    finally:
        _scope.reset(token)
        for folder in scope.folders:
            folder.release()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, in the same session unless ``spark`` is given."""
    spark = spark or rows.sparkSession
    folder = ScratchFolder(spark, "table")
    rows.write.mode("append").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(str(folder))
    materialized_df = spark.read.schema(rows.schema).parquet(str(folder))
    _folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete scratch tables returned by ``materialize``. They must not be read afterwards."""
    for df in dfs:
        _folders.pop(df).release()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )
