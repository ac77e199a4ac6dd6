"""Scan Excel workbooks, from a directory or an explicit list of paths, into a table of cells.

Every file in a directory is included, regardless of its name. A file named ``<number>__<anything>`` uses that upload
number as its ``workbook_id``. Any other file gets an id hashed from its path, at or above 2^62. To resolve conflicts,
numbered files are ordered first, by number, followed by the rest by modification time (in seconds) and then by path.
"""

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, islice
from os import PathLike

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from sheetledger.functions.cells import is_not_blank
from sheetledger.schemas import TABLES
from sheetledger.sources import xlsx
from sheetledger.sources.files import (
    NOT_FOUND_ERRNOS,
    ACCESS_DENIED_ERRNOS,
    FileClient,
    qualify_paths,
    repartition_by_path,
)
from sheetledger.sources.filesystem import Location
from sheetledger.sources.inbox import list_files
from sheetledger.sources.scratch import ScratchFolder, materialize

UNREADABLE = "unreadable_file"
MISSING = "missing_file"
FIRST_UNNUMBERED_ID = 1 << 62

Paths = Location | bytes | Iterable[Location | bytes] | DataFrame

_ID_FROM_PATH = f"{FIRST_UNNUMBERED_ID}L + shiftrightunsigned(xxhash64(path), 2)"

# Serialize the decoder with the tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def identify_files(listing_df: DataFrame, numbered: bool = True) -> DataFrame:
    """Return ``workbook_id``, ``path`` and ``turn`` (the sort key for conflicts) for each file from ``list_files``.

    If several files share an upload number, the first by path keeps it and the rest are treated as unnumbered. If
    ``numbered`` is false, upload numbers are not parsed from file names.
    """
    id_expr = (
        r"try_cast(regexp_extract(path, r'/(-?[0-9]+)__[^/]*\z') AS bigint)"
        if numbered
        else "bigint(NULL)"
    )
    is_first = "path = min(path) OVER (PARTITION BY coalesce(string(claim), path))"
    return (
        listing_df.selectExpr("path", "modified_ns", f"{id_expr} AS claim")
        .selectExpr("path", "modified_ns", f"IF({is_first}, claim, NULL) AS number")
        .selectExpr(
            f"coalesce(number, {_ID_FROM_PATH}) AS workbook_id",
            "path",
            "(number IS NULL AS unnumbered, coalesce(number, modified_ns - pmod(modified_ns, 1000000000)) AS at, path)"
            " AS turn",
        )
    )


def decode_workbooks(files_df: DataFrame, batch_cells: int = 100_000) -> DataFrame:
    """Decode each file into one row per non-blank cell, with status ``ok``.

    ``files_df`` must have ``workbook_id`` and either ``content`` or a ``path`` to read it from. A file that cannot be
    fully decoded yields a single row with status ``unreadable_file`` and never fails the job. A task holds about
    ``batch_cells`` cells in memory at a time, regardless of workbook size.
    """
    return _drop_checksum_rows(_decode_with_checksums(files_df, batch_cells))


def _decode_with_checksums(
    files_df: DataFrame, batch_cells: int = 100_000
) -> DataFrame:
    """Like ``decode_workbooks``, but also emit a row with status ``checksum`` and the SHA-256 of each existing file."""
    arrow_types = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.string()]
    names = ["workbook_id", "sheet", "row_no", "col_no", "value"]

    def decode_workbook(workbook_id: int, content: bytes | None) -> Iterable[tuple]:
        error_row = (workbook_id, None, None, None, None)
        if content is None:
            return [error_row]
        checksum_row = (
            workbook_id,
            None,
            None,
            None,
            hashlib.sha256(content).hexdigest(),
        )
        cells = xlsx.read_cells(content)
        try:
            first_batch = list(islice(cells, batch_cells))
            deque(cells, maxlen=0)
        except MemoryError:
            raise
        except Exception:
            return [checksum_row, error_row]
        # The whole workbook has now been validated. If it was too large to buffer, parse it again to stream its cells.
        cells = (
            first_batch if len(first_batch) < batch_cells else xlsx.read_cells(content)
        )
        return chain([checksum_row], ((workbook_id, *cell) for cell in cells))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = FileClient()

        def read_content(source: str | bytes | None) -> bytes | None:
            try:
                return client.read(source) if isinstance(source, str) else source or b""
            except OSError as error:
                if error.errno not in NOT_FOUND_ERRNOS + ACCESS_DENIED_ERRNOS:
                    raise
                return None if error.errno in NOT_FOUND_ERRNOS else b""

        rows = chain.from_iterable(
            decode_workbook(workbook_id.as_py(), read_content(source.as_py()))
            for batch in batches
            for workbook_id, source in zip(*batch.columns)
        )
        while chunk := list(islice(rows, batch_cells)):
            yield pa.record_batch(
                [
                    pa.array(column, dtype)
                    for column, dtype in zip(zip(*chunk), arrow_types)
                ],
                names,
            )

    if "content" in files_df.columns:
        sources_df = files_df.select("workbook_id", "content")
    else:
        sources_df = repartition_by_path(files_df.select("workbook_id", "path"))
    status_expr = f"CASE WHEN sheet IS NOT NULL THEN 'ok' WHEN value IS NULL THEN '{UNREADABLE}' ELSE 'checksum' END"
    return (
        sources_df.mapInArrow(decode_partition, TABLES["sheet_cells"])
        .filter(col("sheet").isNull() | is_not_blank())
        .withColumn("status", expr(status_expr))
    )


def write_cells(cells_df: DataFrame, output_path: Location) -> DataFrame:
    """Write decoded cells to a new Parquet table and return it.

    Each file is sorted by sheet, column and row. Every extractor filters on these, so it can skip irrelevant Parquet
    pages. Partitioning by sheet would prune less and create a directory for every user-defined sheet name.
    """
    cells_df.sortWithinPartitions(
        "sheet", "col_no", "row_no", "workbook_id"
    ).write.parquet(str(output_path))
    return cells_df.sparkSession.read.schema(cells_df.schema).parquet(str(output_path))


@dataclass(frozen=True)
class Uploads:
    """Workbook file metadata (the ``identify_files`` columns plus ``sha256``) and the decoded cells.

    File content is not copied; only files that get archived are read a second time. Missing files have a null
    ``sha256``.
    """

    files: DataFrame
    scan: DataFrame

    @classmethod
    def from_files(cls, files_df: DataFrame) -> "Uploads":
        """Decode the identified files once and materialize the result in scratch space."""
        files_df = materialize(files_df)
        scan_df = write_cells(
            _decode_with_checksums(files_df),
            ScratchFolder(files_df.sparkSession, "scan") / "cells",
        )
        checksums_df = scan_df.filter("status = 'checksum'").selectExpr(
            "workbook_id", "value AS sha256"
        )
        return cls(
            materialize(files_df.join(checksums_df, "workbook_id", "left")),
            _drop_checksum_rows(scan_df),
        )

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: Location,
        numbered: bool = True,
        ignore: str | None = None,
    ) -> "Uploads":
        """Read all files under ``folder`` (or a single file), skipping names that match the ``ignore`` pattern."""
        return cls.from_files(
            identify_files(list_files(spark, folder, ignore), numbered)
        )

    @classmethod
    def from_paths(cls, spark: SparkSession, paths: Paths) -> "Uploads":
        """Read exactly the given files, in order, with no directory listing, globbing or upload number parsing.

        A list too large for the driver can be a DataFrame of ``path`` (in ``files.qualify_path`` format) and
        ``position``. Duplicate paths keep their first position.
        """
        if not isinstance(paths, DataFrame):
            qualified = qualify_paths(
                spark,
                *([paths] if isinstance(paths, str | bytes | PathLike) else paths),
            )
            columns = {
                "path": pa.array(qualified, pa.string()),
                "position": pa.array(range(len(qualified)), pa.int64()),
            }
            paths = spark.createDataFrame(pa.table(columns))
        deduped_df = paths.groupBy("path").agg(expr("min(position) AS position"))
        return cls.from_files(
            deduped_df.selectExpr(
                f"{_ID_FROM_PATH} AS workbook_id", "path", "(position, path) AS turn"
            )
        )

    @property
    def cells(self) -> DataFrame:
        return self.scan.filter("sheet IS NOT NULL").drop("status")

    def without_sheets(self, sheets: Sequence[str], status: str) -> DataFrame:
        """Return the id and status of workbooks with no cells in ``sheets``, including unreadable and missing files."""
        filtered_df = self.scan.filter(_is_unreadable_or_in_sheets(sheets))
        status_expr = f"CASE WHEN missing THEN '{MISSING}' WHEN wanted IS NULL THEN '{status}' ELSE '{UNREADABLE}' END"
        return (
            filtered_df.selectExpr(
                "workbook_id", "sheet IS NOT NULL AS wanted", "false AS missing"
            )
            .union(self.files.selectExpr("workbook_id", "NULL", "sha256 IS NULL"))
            .groupBy("workbook_id")
            .agg(expr("max(wanted) AS wanted"), expr("max(missing) AS missing"))
            .filter("wanted IS NOT TRUE")
            .selectExpr("workbook_id", f"{status_expr} AS status")
        )


def scan_workbooks(
    spark: SparkSession,
    folder: Location,
    output_path: Location,
    sheets: Sequence[str] | None = None,
    ignore: str | None = None,
) -> DataFrame:
    """Decode a directory of workbooks (or a single file) into a cell table, so later jobs need not reopen the files.

    If ``sheets`` is given, only cells on those sheets are kept. File names matching the ``ignore`` pattern are skipped.
    """
    scan_df = decode_workbooks(identify_files(list_files(spark, folder, ignore)))
    return write_cells(
        (
            scan_df
            if sheets is None
            else scan_df.filter(_is_unreadable_or_in_sheets(sheets))
        ),
        output_path,
    )


def _drop_checksum_rows(scan_df: DataFrame) -> DataFrame:
    return scan_df.filter("status != 'checksum'")


def _is_unreadable_or_in_sheets(sheets: Sequence[str]) -> Column:
    return col("sheet").isNull() | col("sheet").isin(*sheets)
