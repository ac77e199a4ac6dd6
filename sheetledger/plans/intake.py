"""Steps shared by the mod and rate loads: id allocation, file registration, archiving and quarantine.

Both loads first determine each workbook's status: a table of ``workbook_id``, ``digest``, ``status``, ``is_repeat``,
``stored_file_name`` and ``first_id``. ``is_repeat`` flags a duplicate upload, already loaded by an earlier run with the
same id and content. It adds no row to any table, which makes reruns and replayed stream batches idempotent.

A file's digest is the hash of its bytes. The digest of decoded cells covers the values that the load reads, and is
computed in the same aggregations that extract them, where the cells are already deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from sheetledger.functions.text import file_stem
from sheetledger.operators.joins import lookup
from sheetledger.operators.ordered import add_running_sums_and_lags
from sheetledger.schemas import TABLES, empty_table
from sheetledger.sources.buckets import get_clustering
from sheetledger.sources.files import with_contents
from sheetledger.sources.store import Load, Store

LOADED = "loaded"
UPLOAD_KEY = ["workbook_id", "digest"]


def with_load_order(workbooks: DataFrame, files: DataFrame | None) -> DataFrame:
    """Add ``turn``, the load order that resolves conflicts: taken from ``files`` if given, else the workbook id."""
    if files is None:
        return workbooks.withColumn("turn", col("workbook_id"))
    return workbooks.join(files.select("workbook_id", "turn"), "workbook_id")


def select_file_digests(files: DataFrame) -> DataFrame:
    return files.selectExpr("workbook_id", "sha256 AS digest")


def flag_duplicate_uploads(workbooks: DataFrame, load_log: DataFrame) -> DataFrame:
    """Add ``is_repeat``: whether ``load_log`` has a workbook with the same id and digest."""
    flagged = workbooks.join(
        load_log.selectExpr(*UPLOAD_KEY, "true AS is_repeat").distinct(),
        UPLOAD_KEY,
        "left",
    )
    return flagged.fillna(False, "is_repeat")


def reserve_ids(workbooks: DataFrame, first_free_id: int) -> DataFrame:
    """Add ``first_id``, reserving ``n_ids`` consecutive unused ids for each ``loaded`` workbook in ``turn`` order.

    A row's id is then derived from its position in the workbook, so only the table of workbooks needs sorting, and
    ids are deterministic across task retries and load restarts.
    """
    first_id_sql = f"IF(status = '{LOADED}', {first_free_id}L + running_n_ids - n_ids, NULL) AS first_id"
    running_totals = add_running_sums_and_lags(
        workbooks, ["status"], ["turn"], sums=["n_ids"]
    )
    return running_totals.selectExpr(*workbooks.columns, first_id_sql).drop("turn")


def log_reserved_ids(accepted: DataFrame, load: Load) -> None:
    """Set ``load.next_id`` to the first id after those from ``reserve_ids``, to avoid scanning the staged tables."""
    load.next_id = (
        accepted.selectExpr("max(first_id + n_ids)").first()[0] or load.first_free_id()
    )


def with_archive_location(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Add archive metadata to ``entries`` (``workbook_id``, ``file_type_id``, ``stored_file_name``).

    ``location`` is an archive row key, not a filesystem path, so it stays valid when the store is moved or compacted.
    """
    location = expr(
        "concat_ws('/', 'archived_workbooks', file_type_id, workbook_id, sha256)"
    )
    joined = entries.join(
        files.selectExpr("workbook_id", "path AS source_path", "sha256"), "workbook_id"
    )
    return joined.withColumns(
        {"file_name": file_stem("stored_file_name"), "location": location}
    )


def build_archive_rows(archive_entries: DataFrame, store: Store) -> DataFrame:
    """Return the unarchived rows of ``with_archive_location``. File contents are read last to avoid shuffling them."""
    new_entries = archive_entries.join(
        store.read("archived_workbooks", near=archive_entries.select("workbook_id")),
        "location",
        "anti",
    )
    bucketed = get_clustering("archived_workbooks").deal(new_entries, store.n_buckets)
    return with_contents(bucketed.withColumn("path", col("source_path")))


def build_file_tables(
    accepted: DataFrame, file_type_id: int, files: DataFrame | None, store: Store
) -> dict[str, DataFrame]:
    """Build the ``stored_files`` rows of the loaded workbooks and, if ``files`` is given, their archive rows."""
    entries = accepted.selectExpr(
        "workbook_id",
        "first_id AS file_id",
        f"{file_type_id} AS file_type_id",
        "stored_file_name",
    )
    if files is None:
        return {
            "stored_files": entries.withColumns(
                {"file_name": file_stem("stored_file_name"), "path": lit(None)}
            )
        }
    archive_entries = with_archive_location(entries, files)
    return {
        "stored_files": archive_entries.withColumnRenamed("location", "path"),
        "archived_workbooks": build_archive_rows(archive_entries, store),
    }


def build_quarantine_rows(
    statuses: DataFrame,
    rejected_lines: DataFrame,
    file_type_id: int,
    store: Store,
    files: DataFrame | None,
    invalid_files: DataFrame | None,
) -> DataFrame:
    """Build quarantine rows for rejected workbooks, ``invalid_files`` and rejected lines of loaded workbooks.

    ``invalid_files`` are files that are not workbooks of the expected type. A workbook is revalidated on every run,
    since the master list may have been corrected in between, but it is not quarantined twice for the same reason.
    """
    rejected = statuses.filter(f"status != '{LOADED}' AND NOT is_repeat").selectExpr(
        "workbook_id", "status AS reason", f"{file_type_id} AS file_type_id"
    )
    if invalid_files is not None:
        rejected = rejected.union(
            invalid_files.selectExpr("workbook_id", "status", "NULL")
        )
    existing_rows = store.lookup("quarantine", rejected.select("workbook_id"))
    already_quarantined = existing_rows.filter("row_no IS NULL").select(
        *rejected.columns
    )
    new_rows = (
        empty_table(store.spark, TABLES["quarantine"])
        .unionByName(rejected.exceptAll(already_quarantined), allowMissingColumns=True)
        .unionByName(
            rejected_lines.withColumn("file_type_id", lit(file_type_id)),
            allowMissingColumns=True,
        )
    )
    if files is None:
        return new_rows
    return lookup(
        new_rows.drop("source_path"),
        files.selectExpr("workbook_id", "path AS source_path"),
        "workbook_id",
    )


def outcomes(
    statuses: DataFrame,
    invalid_files: DataFrame | None,
    load_log: DataFrame,
    metric_columns: Sequence[str],
    replay: bool,
) -> DataFrame:
    """Union ``statuses`` with ``invalid_files`` and join to ``load_log``, so that only stored rows are reported.

    In a ``replay``, a duplicate upload is the one originally loaded and is reported with its original outcome.
    """
    if replay:
        statuses = statuses.withColumn(
            "status", expr(f"IF(is_repeat, '{LOADED}', status)")
        )
    all_statuses = (
        statuses
        if invalid_files is None
        else statuses.unionByName(invalid_files, allowMissingColumns=True)
    )
    return all_statuses.join(
        load_log.withColumn("status", lit(LOADED)), [*UPLOAD_KEY, "status"], "left"
    ).fillna(0, list(metric_columns))
