"""List, read and write whole files with arbitrary names from Spark tasks.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, treat wildcards and commas as
glob patterns, fail on colons, and lose names that are not UTF-8. This module therefore accesses local and mounted
folders through the operating system, and HDFS and the common object stores through Arrow's file systems.

A path is a fully qualified folder followed by literal names. Only bytes that are not valid UTF-8 are percent-encoded,
as in ``r%E9vis%E9.xlsx``, along with any ``%`` that could be mistaken for such an escape sequence.
"""

import errno
import hashlib
import mmap
import os
import posixpath
import re
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from sheetledger.sources.filesystem import Location, SharedPath

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Error codes for a path that does not exist, and for one that exists but cannot be read as a file.
NOT_FOUND_ERRNOS = (errno.ENOENT, errno.ENOTDIR, errno.ENAMETOOLONG, errno.ELOOP)
ACCESS_DENIED_ERRNOS = (errno.EACCES, errno.EPERM, errno.EISDIR)

_LOCAL_SCHEME = "file:"
_ESCAPE_CODE = "25|[89A-F][0-9A-F]"


def escaped(raw: bytes) -> str:
    text = re.sub(f"%(?={_ESCAPE_CODE})", "%25", raw.decode(errors="surrogateescape"))
    return re.sub("[\udc80-\udcff]", lambda match: f"%{ord(match[0]) - 0xDC00:X}", text)


def unescape_path(path: str) -> bytes:
    return re.sub(
        f"%({_ESCAPE_CODE})".encode(),
        lambda match: bytes.fromhex(match[1].decode()),
        path.encode(),
    )


def qualify_paths(spark: SparkSession, *locations: Location | bytes) -> list[str]:
    """Return fully qualified paths. Locations without a scheme use Spark's default file system, as table paths do."""
    fs_uri, working_dir = _split_uri(
        escaped(str(SharedPath(spark, ".").absolute()).encode())
    )

    def resolve(path: str) -> str:
        if re.match(r"file:/|[a-z][a-z0-9]*://", path):
            return re.sub("^file:/+", "file:/", path)
        # The JVM garbles the name of its working directory unless it runs in a UTF-8 locale.
        return fs_uri + posixpath.join(
            escaped(os.getcwdb()) if fs_uri == _LOCAL_SCHEME else working_dir or "/",
            path,
        )

    uri_parts = (
        _split_uri(resolve(escaped(os.fsencode(location)))) for location in locations
    )
    return [
        fs_uri + posixpath.normpath(fs_path or "/").rstrip("/")
        for fs_uri, fs_path in uri_parts
    ]


def qualify_path(spark: SparkSession, location: Location | bytes) -> str:
    return qualify_paths(spark, location)[0]


def _split_uri(path: str) -> tuple[str, str]:
    return re.fullmatch(r"(file:|[^/]+//[^/]*)(.*)", path, re.DOTALL).groups()


class FileEntry(NamedTuple):
    """File metadata. An uploader can set ``modified_ns``; ``arrived_ns`` is set by the file system, where supported."""

    path: str
    modified_ns: int
    size: int
    arrived_ns: int


class FileClient:
    """Client for local and remote files that caches one connection per file system."""

    def __init__(self) -> None:
        self._systems: dict[str, tuple[fs.FileSystem, str]] = {}

    def open(self, path: str) -> BinaryIO:
        if path.startswith(_LOCAL_SCHEME):
            return open(_to_local_path(path), "rb")
        filesystem, fs_path = self._remote(path)
        return filesystem.open_input_file(fs_path)

    def read(self, path: str) -> bytes:
        with self.open(path) as file:
            return file.read()

    def map(self, path: str) -> pa.Buffer:
        """Memory-map a local file so that processes on a host share its pages. Remote files are read into memory."""
        with self.open(path) as file:
            is_local = path.startswith(_LOCAL_SCHEME)
            return pa.py_buffer(
                mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
                if is_local
                else file.read()
            )

    def write(self, path: str, content: bytes) -> None:
        if path.startswith(_LOCAL_SCHEME):
            os.makedirs(os.path.dirname(_to_local_path(path)), exist_ok=True)
            file = open(_to_local_path(path), "wb")
        else:
            filesystem, fs_path = self._remote(path)
            filesystem.create_dir(posixpath.dirname(fs_path))
            file = filesystem.open_output_stream(fs_path, compression=None)
        with file:
            file.write(content)

    def walk(
        self, path: str, path_filter: Callable[[str], bool] = lambda path: True
    ) -> Iterator[FileEntry]:
        """Yield the file at ``path``, or recursively yield the files under it, in no particular order.

        Files and folders are skipped if ``path_filter`` rejects their path or if they are deleted during the walk.
        Symlinks to files are included, but symlinks to folders are not followed, since they could form cycles.
        """
        if not path.startswith(_LOCAL_SCHEME):
            filesystem, fs_path = self._remote(path)
            yield from self._walk_remote(
                path, filesystem.get_file_info(fs_path), path_filter
            )
        elif os.path.isdir(_to_local_path(path)):
            yield from _walk_local(path, path_filter)
        elif os.path.isfile(_to_local_path(path)) and path_filter(path):
            yield _local_entry(path, os.stat(_to_local_path(path)))

    def exists(self, path: str) -> bool:
        if path.startswith(_LOCAL_SCHEME):
            return os.path.exists(_to_local_path(path))
        filesystem, fs_path = self._remote(path)
        return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound

    def _walk_remote(
        self, path: str, info: fs.FileInfo, path_filter: Callable[[str], bool]
    ) -> Iterator[FileEntry]:
        """Walk a remote path recursively. Arrow returns each folder's full listing at once."""
        if info.is_file and path_filter(path):
            yield FileEntry(path, info.mtime_ns or 0, info.size, info.mtime_ns or 0)
        elif info.type == fs.FileType.Directory:
            filesystem, fs_path = self._remote(path)
            for child in filesystem.get_file_info(
                fs.FileSelector(fs_path, allow_not_found=True)
            ):
                if path_filter(
                    child_path := f"{path}/{escaped(child.base_name.encode())}"
                ):
                    yield from self._walk_remote(child_path, child, path_filter)

    def _remote(self, path: str) -> tuple[fs.FileSystem, str]:
        fs_uri, fs_path = _split_uri(path)
        if fs_uri not in self._systems:
            self._systems[fs_uri] = fs.FileSystem.from_uri(
                fs_uri.replace("s3a://", "s3://")
            )
        filesystem, root = self._systems[fs_uri]
        return filesystem, root.rstrip("/") + unescape_path(fs_path).decode()


def _to_local_path(path: str) -> bytes:
    return unescape_path(path.removeprefix(_LOCAL_SCHEME))


def _local_entry(path: str, status: os.stat_result) -> FileEntry:
    return FileEntry(path, status.st_mtime_ns, status.st_size, status.st_ctime_ns)


def _walk_local(folder: str, path_filter: Callable[[str], bool]) -> Iterator[FileEntry]:
    with suppress(FileNotFoundError), os.scandir(_to_local_path(folder)) as children:
        for child in children:
            if not path_filter(path := f"{folder}/{escaped(child.name)}"):
                continue
            try:
                if child.is_dir(follow_symlinks=False):
                    yield from _walk_local(path, path_filter)
                elif child.is_file():
                    yield _local_entry(path, child.stat())
            except OSError as error:
                if error.errno not in NOT_FOUND_ERRNOS:
                    raise


def read_parquet_values(
    client: FileClient, path: str, column: str, row_indices: Iterable[int]
) -> Iterator:
    """Yield a column's values at ascending ``row_indices``, reading small batches and skipping unneeded row groups."""
    pending_indices, group_end = deque(row_indices), 0
    with client.open(path) as file:
        parquet_file = pq.ParquetFile(file, buffer_size=1 << 20)
        for row_group in range(parquet_file.num_row_groups):
            batch_start, group_end = (
                group_end,
                group_end + parquet_file.metadata.row_group(row_group).num_rows,
            )
            batches = parquet_file.iter_batches(
                16, [row_group], [column], use_threads=False
            )
            while pending_indices and pending_indices[0] < group_end:
                values = next(batches)[column]
                while pending_indices and pending_indices[0] < batch_start + len(
                    values
                ):
                    yield values[pending_indices.popleft() - batch_start].as_py()
                batch_start += len(values)


def repartition_by_path(files: DataFrame) -> DataFrame:
    """Repartition by ``path`` across the cluster. The rows are so small that Spark would otherwise use one task."""
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism, "path")


def with_contents(files: DataFrame) -> DataFrame:
    """Add a ``content`` column read from ``path``, failing if a file no longer matches its ``sha256``."""

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = FileClient()
        for row in (
            batch.slice(index, 1) for batch in batches for index in range(len(batch))
        ):
            content = client.read(path := row["path"][0].as_py())
            if hashlib.sha256(content).hexdigest() != row["sha256"][0].as_py():
                raise OSError(f"{path} was changed while the job ran")
            yield row.append_column("content", pa.array([content], pa.binary()))

    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in files.dtypes)
    return files.mapInArrow(read_contents, f"{input_schema}, content binary")
