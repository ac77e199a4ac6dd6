"""Parquet streaming sinks with exactly-once appends per micro-batch."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from sheetledger.schemas import conform_to_schema, empty_table
from sheetledger.sources.filesystem import SharedPath


class BatchTable:
    """An append-only table with one directory per micro-batch id, which makes replays idempotent.

    Each batch writes only its changes. ``merge`` combines the changes from all batches into the table's current rows.
    """

    def __init__(
        self,
        path: SharedPath,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._path = path
        self._schema = schema
        self._merge = merge

    def write(self, batch_id: int, df: DataFrame) -> None:
        # A replayed batch must still be fully evaluated, or the upstream streaming state would not advance.
        staging_path = self._draft(df)
        if self._folder(batch_id).exists():
            staging_path.delete()
        else:
            staging_path.move_to(self._folder(batch_id))

    def complete(self, batch_id: int, df: DataFrame, key: str) -> None:
        """Append rows whose ``key`` is not yet in the batch. Use instead of ``write`` if a replay may add rows."""
        staging_path = self._draft(df.join(self.changes(batch_id), key, "anti"))
        staging_path.move_to(self._folder(batch_id) / f"attempt={uuid.uuid4().hex}")

    def read(self) -> DataFrame:
        return self._merge(self.changes())

    def changes(self, batch_id: int | None = None) -> DataFrame:
        """Return the rows written by the given batch, or by all batches if ``batch_id`` is None."""
        folder = self._path if batch_id is None else self._folder(batch_id)
        if not folder.exists():
            return empty_table(folder.spark, self._schema)
        return folder.spark.read.schema(self._schema).parquet(
            str(folder), recursiveFileLookup=True
        )

    def _folder(self, batch_id: int) -> SharedPath:
        return self._path / f"batch={batch_id}"

    def _draft(self, df: DataFrame) -> SharedPath:
        staging_path = self._path / f"_draft-{uuid.uuid4().hex}"
        conform_to_schema(df, self._schema).write.parquet(str(staging_path))
        return staging_path
