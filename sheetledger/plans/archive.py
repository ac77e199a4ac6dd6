"""Archive and restore raw workbook files, regardless of whether they can be loaded."""

import hashlib
from collections.abc import Iterable
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheetledger.extract.mods import mod_headers
from sheetledger.extract.rates import resolve_rate_headers
from sheetledger.layout import MOD_LAYOUT, RATE_LAYOUT, ModLayout, RateLayout
from sheetledger.operators.joins import lookup
from sheetledger.plans.intake import build_archive_rows, with_archive_location
from sheetledger.schemas import MOD_FILE, RATE_SHEET_FILE
from sheetledger.sources.files import (
    FileClient,
    qualify_path,
    escaped,
    read_parquet_values,
)
from sheetledger.sources.filesystem import Location, SharedPath
from sheetledger.sources.scratch import materialize, scratch_scope
from sheetledger.sources.store import Store
from sheetledger.sources.workbooks import Uploads


def archive_uploads(
    uploads: Uploads,
    store: Store | Location,
    mod_layout: ModLayout = MOD_LAYOUT,
    rate_layout: RateLayout = RATE_LAYOUT,
) -> None:
    """Archive every upload whose header identifies it as a mod or a rate sheet, skipping those already archived.

    The ``archived_workbooks`` table stores each file's type, canonical name and location alongside its content.
    Because the table is columnar, the metadata can be listed without reading the content.
    """
    store = Store.open(uploads.files.sparkSession, store)
    load = store.begin_load()
    headers = {
        MOD_FILE: mod_headers(uploads.cells, mod_layout),
        RATE_SHEET_FILE: resolve_rate_headers(
            uploads.cells, store.read("companies"), rate_layout
        ),
    }
    mods, rate_sheets = (
        df.filter("status = 'ok'").selectExpr(
            "workbook_id", f"{file_type_id} AS file_type_id", "stored_file_name"
        )
        for file_type_id, df in headers.items()
    )
    with scratch_scope():
        manifest = materialize(
            with_archive_location(mods.union(rate_sheets), uploads.files)
        )
        load.stage(archived_workbooks=build_archive_rows(manifest, store))
    load.commit()


def restore_workbooks(
    spark: SparkSession,
    store: Store | Location,
    output_dir: Location,
    file_ids: Iterable[int] | None = None,
) -> DataFrame:
    """Restore all registered workbooks, or only those in ``file_ids``, to an empty ``output_dir``.

    Files are named ``<file_id> <file_name>``. Returns their ``stored_files`` rows with a ``status`` (``restored`` or
    ``not_archived``) and the ``name``, ``n_bytes`` and ``sha256`` of each file as read back after writing.

    ``stored_files`` is joined only to the physical locations of the archive rows. Each task then copies its workbooks
    directly from one archive file split, so the content is never shuffled and only the required row groups are read.
    """
    store = Store.open(spark, store)
    if SharedPath(spark, output_dir).names():
        raise FileExistsError(f"{output_dir} is not empty")
    root = qualify_path(spark, output_dir)
    registered = store.read("stored_files")
    if file_ids is not None:
        registered = registered.filter(col("file_id").isin(list(file_ids)))

    def restore_split(batch: pa.Table) -> pa.Table:
        client = FileClient()
        batch = batch.sort_by("row_index")
        archive_path = escaped(unquote_to_bytes(batch["file"][0].as_py()))
        sizes = []
        checksums = []
        contents = read_parquet_values(
            client, archive_path, "content", batch["row_index"].to_pylist()
        )
        for name, content in zip(batch["name"].to_pylist(), contents, strict=True):
            client.write(f"{root}/{name}", content)
            written = client.read(f"{root}/{name}")
            sizes.append(len(written))
            checksums.append(hashlib.sha256(written).hexdigest())
        return pa.table(
            {
                "file_id": batch["file_id"],
                "name": batch["name"],
                "n_bytes": sizes,
                "sha256": checksums,
            }
        )

    row_locations = store.read_with_places("archived_workbooks").selectExpr(
        "location AS path", "source_path", "file", "split", "row_index"
    )
    name_expr = r"""concat_ws(' ', file_id, left(regexp_replace(file_name, r'[^\p{L}\p{N}_-]', '_'), 50))
               || IF(lower(source_path) LIKE '%.xlsm', '.xlsm', '.xlsx') AS name"""
    results = materialize(
        lookup(registered, row_locations, "path")
        .selectExpr("file_id", name_expr, "file", "split", "row_index")
        .repartition(spark.sparkContext.defaultParallelism, "file", "split")
        .groupBy("file", "split")
        .applyInArrow(
            restore_split, "file_id bigint, name string, n_bytes bigint, sha256 string"
        )
    )
    status_expr = "IF(name IS NULL, 'not_archived', 'restored') AS status"
    return registered.join(results, "file_id", "left").selectExpr(
        *registered.columns, status_expr, *results.columns[1:]
    )


def compute_archive_checksums(store: Store) -> DataFrame:
    """Return each archived workbook's metadata with the size and SHA-256 of its currently stored content."""
    return store.read("archived_workbooks").selectExpr(
        "workbook_id",
        "file_type_id",
        "stored_file_name",
        "file_name",
        "bigint(length(content)) AS n_bytes",
        "sha2(content, 256) AS sha256",
    )
