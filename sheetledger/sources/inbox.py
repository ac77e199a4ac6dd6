"""The ``inbox`` batch and streaming data source: ``path``, ``modified_ns`` and ``size`` of every file in a folder.

Paths are hash-partitioned into shards. Each shard is listed by its own task and emitted in batches, so no process holds
the full listing in memory. Options:

``path``         the folder or single file to list, as returned by ``files.qualify_path``
``shares``       the number of shards, and therefore of listing tasks
``shareDepth``   the depth at which paths are sharded; use 2 if a few subfolders hold all the files
``pageSize``     the number of files per record batch
``ignore``       a regex matching whole file names to exclude, such as ``TEMP_FILE_PATTERN``; unset by default
"""

import hashlib
import re
import sys
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from sheetledger.session import activated
from sheetledger.sources.files import FileClient, FileEntry, qualify_path
from sheetledger.sources.filesystem import Location

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "path string, modified_ns bigint, size bigint"

# Matches in-progress uploads and the checksum sidecar files that Hadoop writes next to local files.
TEMP_FILE_PATTERN = r".*\.part|\..*\.crc"

# Every shard's task lists the root folder, so more shards than this only add load on the file system.
MAX_DEFAULT_SHARDS = 32

_LISTING_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "modified_ns": pa.int64(), "size": pa.int64()}
)


def list_files(
    spark: SparkSession, folder: Location, ignore: str | None = None, **options: int
) -> DataFrame:
    """List the files under ``folder`` recursively. If ``folder`` is a file, list only that file."""
    return spark.read.format(InboxSource.name()).load(
        **_prepare_source_options(spark, folder, ignore, options)
    )


def watch_files(
    spark: SparkSession, folder: Location, ignore: str | None = None, **options: int
) -> DataFrame:
    """Return a stream that emits each file once on arrival and again whenever it is overwritten.

    The source has at-least-once semantics, so the stream is deduplicated using Spark's state store.
    """
    return (
        spark.readStream.format(InboxSource.name())
        .load(**_prepare_source_options(spark, folder, ignore, options))
        .dropDuplicates()
    )


def _prepare_source_options(
    spark: SparkSession,
    folder: Location,
    ignore: str | None,
    options: Mapping[str, int],
) -> dict:
    root = qualify_path(spark, folder)
    if not FileClient().exists(root):
        raise FileNotFoundError(f"there is no folder or file {folder}")
    with activated(spark):
        spark.dataSource.register(InboxSource)
    n_shards = min(spark.sparkContext.defaultParallelism, MAX_DEFAULT_SHARDS)
    return {"path": root, "ignore": ignore or "", "shares": n_shards, **options}


class InboxSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "inbox"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def reader(self, schema: object) -> "ListingReader":
        return ListingReader(Inbox.of(self.options))

    def streamReader(self, schema: object) -> "ArrivalReader":
        return ArrivalReader(Inbox.of(self.options))


@dataclass(frozen=True)
class Inbox:
    root: str
    n_shares: int = 8
    share_depth: int = 1
    page_size: int = 10_000
    ignore: str = ""

    @classmethod
    def of(cls, options: Mapping[str, str]) -> "Inbox":
        option_to_field = {
            "shares": "n_shares",
            "shareDepth": "share_depth",
            "pageSize": "page_size",
        }
        int_options = {
            field: int(options[option])
            for option, field in option_to_field.items()
            if option in options
        }
        return cls(options["path"], ignore=options.get("ignore", ""), **int_options)

    def share_of(self, path: str) -> int:
        return (
            zlib.crc32("/".join(self._names(path)[: self.share_depth]).encode())
            % self.n_shares
        )

    def files(self, shard: int | None = None) -> Iterator[FileEntry]:
        """Iterate over the files in ``shard``, or in all shards if it is None."""

        def in_shard(path: str) -> bool:
            return shard is None or self.share_of(path) == shard

        is_ignored = re.compile(self.ignore, re.DOTALL).fullmatch
        entries = FileClient().walk(
            self.root,
            lambda path: len(self._names(path)) < self.share_depth or in_shard(path),
        )
        return (
            file
            for file in entries
            if in_shard(file.path) and not is_ignored(file.path.rpartition("/")[2])
        )

    def pages(self, files: Iterable[FileEntry]) -> Iterator[pa.RecordBatch]:
        for page in batched(files, self.page_size):
            yield pa.record_batch(
                [
                    [getattr(file, name) for file in page]
                    for name in _LISTING_ARROW_SCHEMA.names
                ],
                _LISTING_ARROW_SCHEMA,
            )

    def _names(self, path: str) -> list[str]:
        return path[len(self.root) :].split("/")[1:]


class ListingReader(DataSourceReader):
    def __init__(self, inbox: Inbox):
        self.inbox = inbox

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(shard) for shard in range(self.inbox.n_shares)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return self.inbox.pages(self.inbox.files(partition.value))


@dataclass
class ArrivalPartition(InputPartition):
    """A shard's files that arrived in ``(after, until]``. ``checksum`` is the shard's checksum at the start offset."""

    inbox: Inbox
    share: int
    after: int
    until: int
    checksum: int


class ArrivalReader(DataSourceStreamReader):
    """Stream reader with fixed-size offsets: the latest arrival time and one checksum per shard.

    A micro-batch reads the shards whose checksum changed, normally only the files newer than the previous offset.
    Timestamps can be unreliable, however: files in a moved-in folder keep their old ones, and clock resolution is
    coarse. The files up to the previous offset then no longer match its checksum, so the whole shard is read again.
    """

    def __init__(self, inbox: Inbox):
        self.inbox = inbox

    def initialOffset(self) -> dict:
        return {"arrived_ns": -(2**63), "checksums": [0] * self.inbox.n_shares}

    def latestOffset(self) -> dict:
        offset = self.initialOffset()
        for file in self.inbox.files():
            offset["arrived_ns"] = max(offset["arrived_ns"], file.arrived_ns)
            offset["checksums"][self.inbox.share_of(file.path)] ^= _checksum([file])
        return offset

    def partitions(self, start: dict, end: dict) -> list[ArrivalPartition]:
        previous = start["checksums"]
        current = end["checksums"]
        inbox = replace(self.inbox, n_shares=len(previous))
        changed_shards = [
            shard
            for shard in range(len(previous))
            if len(previous) != len(current) or previous[shard] != current[shard]
        ]
        return [
            ArrivalPartition(
                inbox, shard, start["arrived_ns"], end["arrived_ns"], previous[shard]
            )
            for shard in changed_shards
        ]

    def read(self, partition: ArrivalPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is None:
            return iter(())
        inbox = partition.inbox
        shard = partition.share
        start_ns = partition.after
        checksum_matches = (
            _checksum(
                file for file in inbox.files(shard) if file.arrived_ns <= start_ns
            )
            == partition.checksum
        )
        files = (
            file for file in inbox.files(shard) if file.arrived_ns <= partition.until
        )
        return inbox.pages(
            file for file in files if file.arrived_ns > start_ns or not checksum_matches
        )


def _checksum(files: Iterable[FileEntry]) -> int:
    checksum = 0
    for file in files:
        checksum ^= int.from_bytes(
            hashlib.blake2b(ascii(tuple(file)).encode(), digest_size=8).digest(),
            signed=True,
        )
    return checksum
