"""The budget store: a directory of append-only Parquet tables.

::

    <table>.parquet             base data: the store's initial rows, or rows written by external tools
    <table>/bucket=<n>/         rows appended by loads, tagged with the load number in ``load_no``
    _staging/<name>/<table>/    staged rows of a load that is not yet published
    _loads/<number>/record      commit record, written once all tables are staged; holds the staging name and next id
    _loads/<number>/saved/      cached results that depend only on the load's input, for reruns on the same input
    _settings                   the number of buckets and, for a fork, its origins

A load stages all of its tables, writes a commit record, and then publishes the tables one by one. If it fails before
the commit, the store is unchanged. If it fails after, the next load first publishes the remaining files. Parent tables
are published first, so readers never see a dangling foreign key.

Files are immutable. A load deletes a row by appending it to a removal log; only compaction physically drops it.
"""

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sheetledger.operators.joins import lookup, hint_sort_merge_if_large
from sheetledger.schemas import (
    HISTORY_LOGS,
    REMOVAL_LOGS,
    STORE_TABLES,
    TABLES,
    AUDIT_TABLES,
    parse_column_types,
    conform_to_schema,
    empty_table,
)
from sheetledger.session import run_concurrently
from sheetledger.sources.buckets import (
    CLUSTERINGS,
    BucketSelection,
    get_clustering,
    prune_by_keys,
)
from sheetledger.sources.filesystem import Location, SharedPath
from sheetledger.sources.scratch import ScratchFolder

# Stores without a settings file rely on this bucket count, so it must never change.
DEFAULT_BUCKETS = 4

# Columns that hold surrogate keys generated by loads. Foreign keys are included: if a new row reused the id of a
# deleted one, orphaned rows would end up referencing it.
GENERATED_IDS = {
    "stored_files": ["file_id"],
    "staff_rates": ["staff_id", "file_id"],
    "project_tasks": ["task_id"],
    "project_subtasks": ["sub_id", "task_id"],
    "project_items": ["item_id", "sub_id"],
    "deliverables": ["deliv_id", "item_id"],
    "budget_events": ["event_id", "file_id"],
    "budget_costs": ["cost_id", "item_id", "event_id"],
}
_ID_COLUMNS = GENERATED_IDS | {
    log.table: GENERATED_IDS[table] for table, log in HISTORY_LOGS.items()
}


class ConcurrentLoadError(RuntimeError):
    """Another load committed while this one was running. This load published nothing and should be retried."""


class Store:
    """The tables under one directory. A table without files reads as empty."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.path = SharedPath(spark, location)
        names = {
            name.removesuffix(".parquet")
            for name in self.path.names()
            if not name.startswith(("_", "."))
        }
        is_unrelated_dir = names and names.isdisjoint(TABLES) and not self._settings
        if is_unrelated_dir or not self.path.exists():
            raise FileNotFoundError(f"there is no store at {location}")

    @classmethod
    def open(cls, spark: SparkSession, store: "Store | Location") -> "Store":
        """Return ``store`` if it is already a ``Store``; otherwise open the store at that location."""
        return store if isinstance(store, Store) else cls(spark, store)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: Location,
        n_buckets: int = DEFAULT_BUCKETS,
        **tables: DataFrame,
    ) -> "Store":
        """Create a store from the given tables, usually ``companies`` and ``company_classes``.

        Choose ``n_buckets`` so that a bucket of the rate history will hold about a gigabyte.
        """
        path = _new_store_folder(spark, location)

        def write_table(table: str) -> None:
            get_clustering(table).write(
                conform_to_schema(tables[table], TABLES[table]),
                path / f"{table}.parquet",
                n_buckets,
            )

        (path / "_settings").create_json({"n_buckets": n_buckets})
        run_concurrently(spark, *(partial(write_table, table) for table in tables))
        return cls(spark, location)

    def fork(self, location: Location | None = None) -> "Store":
        """Create a shallow clone for trial loads, by default in scratch space.

        No rows are copied: the fork reads this store as of its last fully published load and stores its own appends.
        """
        number, record = self._last_load()
        origin = [
            str(self.path.absolute()),
            number - bool(record and self._unpublished(record)),
        ]
        path = _new_store_folder(
            self.spark, location or ScratchFolder(self.spark, "store")
        )
        settings = {"n_buckets": self.n_buckets, "origins": [*self._origins, origin]}
        (path / "_settings").create_json(
            settings | {"next_id": (record or self._settings).get("next_id")}
        )
        return Store(self.spark, path)

    def compact_into(self, location: Location, n_buckets: int | None = None) -> "Store":
        """Rewrite the store to a new location as a few evenly sized, sorted files, dropping removed rows.

        Useful after many small loads, to cluster tables written by external tools, or to change ``n_buckets``.
        """
        self.finish_stopped_load()
        tables = {
            table: self.read(table)
            for table in STORE_TABLES | AUDIT_TABLES
            if self._parts(table)
        }
        tables |= {
            table: df.hint("rebalance")
            for table, df in tables.items()
            if table not in CLUSTERINGS
        }
        return Store.create(self.spark, location, n_buckets or self.n_buckets, **tables)

    def replace_master_lists(
        self, companies: DataFrame, company_classes: DataFrame
    ) -> None:
        """Overwrite the master data tables with corrected versions. Other tables are unchanged."""
        if self._origins:
            raise ValueError("a fork reads the master lists of its origin")
        for table, df in {
            "company_classes": company_classes,
            "companies": companies,
        }.items():
            with (self.path / f"{table}.parquet").replacement() as staging_path:
                conform_to_schema(df, TABLES[table]).write.parquet(str(staging_path))

    @property
    def n_buckets(self) -> int:
        return self._settings.get("n_buckets", DEFAULT_BUCKETS)

    def read(self, table: str, near: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of ``table``. Later loads do not affect the returned DataFrame.

        ``near`` holds the join keys the caller will use, as a subset of the table's columns. Rows with other keys are
        pruned on a best-effort basis, where that avoids reading or shuffling them.
        """
        parts = self._parts(table)
        removal_log = REMOVAL_LOGS.get(table)
        selection = self._select(table, near) if parts else None

        def prune_rows(df: DataFrame, source_parts: Sequence[_Part]) -> DataFrame:
            if near is None or not set(near.columns) <= set(df.columns):
                return df
            if selection is not None:
                return df.filter(selection.condition)
            return prune_by_keys(
                df,
                _cast_keys(table, near),
                sum(part.path.size() for part in source_parts),
            )

        df = prune_rows(self._scan(table, parts, selection), parts)
        if not (
            removal_log and (removal_parts := self._added_parts(removal_log.table))
        ):
            return df
        return _exclude_removed_rows(
            df,
            table,
            prune_rows(self._scan(removal_log.table, removal_parts), removal_parts),
        )

    def lookup(self, table: str, keys_df: DataFrame) -> DataFrame:
        """Return exactly the rows of ``table`` that match ``keys_df`` on all of its columns (a semi join)."""
        df = self.read(table, near=keys_df)
        return lookup(df, keys_df.distinct(), keys_df.columns, "semi").select(
            *df.columns
        )

    def read_added(self, table: str, near: DataFrame | None = None) -> DataFrame:
        """Return only the rows appended by loads at this location, including any that were later removed."""
        return self._scan(
            table,
            _filter_existing_parts([_Part(self.path / table)]),
            self._select(table, near),
        )

    def read_with_places(self, table: str) -> DataFrame:
        """Return every physical row of ``table`` with its file metadata: ``file`` URI, ``split`` and ``row_index``."""
        if not (parts := self._parts(table)):
            return empty_table(
                self.spark,
                f"{TABLES[table]}, file string, split bigint, row_index bigint",
            )
        metadata_columns = [
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "_metadata.row_index",
        ]
        return self._scan(table, parts, extras=metadata_columns)

    def first_free_id(self, record: Mapping) -> int:
        """Return the lowest id above every generated id and foreign key in the store, past or present.

        The last load saves this in its commit ``record``, so no files written by loads are opened. Only tables written
        by external tools can exceed it, which Parquet statistics reveal. Legacy records hold only the load's first id.
        """
        recorded_id = record.get("next_id")
        parts = {
            table: self._given_parts(table) if recorded_id else self._parts(table)
            for table in _ID_COLUMNS
        }
        tables = {
            table: self._scan(table, parts[table]) for table in parts if parts[table]
        }
        return _get_next_free_id(tables, recorded_id or record.get("first_free_id", 1))

    def begin_load(self) -> "Load":
        """Start the next load, after recovering any partially published one."""
        self.finish_stopped_load()
        number, record = self._last_load()
        return Load(self, number + 1, record or self._settings)

    def finish_stopped_load(self) -> None:
        """Publish any files the last committed load left in staging. A no-op if that load completed."""
        if record := self._last_load()[1]:
            for staged_path in self._unpublished(record):
                self.publish_table(staged_path, self.path / staged_path.name)

    def publish_table(self, staged_path: SharedPath, target_path: SharedPath) -> None:
        """Move the files of one staged table into the table's buckets."""
        staged_path.merge_into(target_path)

    def _unpublished(self, record: Mapping) -> list[SharedPath]:
        staging_dir = self.path / "_staging" / record["staging"]
        remaining_names = staging_dir.names()
        table_dirs = (
            staging_dir / table for table in TABLES if table in remaining_names
        )
        return [
            table_dir for table_dir in table_dirs if table_dir.holds("{*,*/*}.parquet")
        ]

    def _last_load(self) -> tuple[int, dict | None]:
        """Return the last load's number and record. Numbers have no gaps, so binary search avoids listing the log."""
        log_dir, upper_bound = self.path / "_loads", 1
        while (log_dir / str(upper_bound)).exists():
            upper_bound *= 2
        number = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda number: not (log_dir / str(number)).exists(),
        )
        # In legacy stores, a load's log entry is the record file itself rather than a directory.
        record_paths = (
            path
            for path in (log_dir / str(number) / "record", log_dir / str(number))
            if path.exists()
        )
        return number, next(record_paths).read_json() if number else None

    @cached_property
    def _settings(self) -> dict:
        settings_path = self.path / "_settings"
        return settings_path.read_json() if settings_path.exists() else {}

    @property
    def _origins(self) -> list[list]:
        """The stores this one was forked from, each with its last load number at the time of the fork."""
        return self._settings.get("origins", [])

    def _parts(self, table: str) -> list["_Part"]:
        return self._given_parts(table) + self._added_parts(table)

    def _given_parts(self, table: str) -> list["_Part"]:
        store_roots = [
            SharedPath(self.spark, origin) for origin, _ in self._origins
        ] + [self.path]
        return _filter_existing_parts(
            [_Part(root / f"{table}.parquet") for root in store_roots]
        )

    def _added_parts(self, table: str) -> list["_Part"]:
        inherited = [
            _Part(SharedPath(self.spark, root) / table, load_no)
            for root, load_no in self._origins
            if load_no
        ]
        return _filter_existing_parts([*inherited, _Part(self.path / table)])

    def _select(self, table: str, keys_df: DataFrame | None) -> BucketSelection | None:
        return (
            None
            if keys_df is None
            else get_clustering(table).select(
                _cast_keys(table, keys_df), self.n_buckets
            )
        )

    def _scan(
        self,
        table: str,
        parts: Sequence["_Part"],
        selection: BucketSelection | None = None,
        extras: Sequence[str] = (),
    ) -> DataFrame:
        if not parts:
            return empty_table(self.spark, TABLES[table])
        scans = (
            scan for part in parts for scan in part.scans(TABLES[table], selection)
        )
        df = reduce(
            DataFrame.union,
            (
                scan.selectExpr(*parse_column_types(TABLES[table]), *extras)
                for scan in scans
            ),
        )
        return df if selection is None else df.filter(selection.condition)


@dataclass(frozen=True)
class _Part:
    """A data file or directory of a table. If inherited from another store, it is read as of ``last_load``."""

    path: SharedPath
    last_load: int | None = None

    def scans(
        self, schema: str, selection: BucketSelection | None
    ) -> Iterator[DataFrame]:
        for df in self._selected(
            f"{schema}, load_no bigint",
            None if selection is None else selection.buckets,
        ):
            yield (
                df
                if self.last_load is None
                else df.filter(f"load_no <= {self.last_load} OR load_no IS NULL")
            )

    def _selected(
        self, schema: str, buckets: Sequence[int] | None
    ) -> Iterator[DataFrame]:
        """Scan the selected buckets without listing the others. Unbucketed files (legacy stores) are always read."""
        spark = self.path.spark
        if buckets is None or not self.path.holds("bucket=*"):
            yield spark.read.schema(schema).parquet(
                str(self.path), recursiveFileLookup=True
            )
            return
        names = self.path.names()
        selected_names = {f"bucket={bucket}" for bucket in buckets}
        yield empty_table(spark, schema)
        if bucket_paths := [
            str(self.path / name) for name in names if name in selected_names
        ]:
            reader = spark.read.schema(f"{schema}, bucket int").option(
                "basePath", str(self.path)
            )
            yield reader.parquet(*bucket_paths).filter(
                f"bucket IN ({', '.join(map(str, buckets))})"
            )
        if unbucketed_paths := [
            str(self.path / name)
            for name in names
            if not name.startswith(("bucket=", "_", "."))
        ]:
            yield spark.read.schema(schema).parquet(
                *unbucketed_paths, recursiveFileLookup=True
            )


class Load:
    """A multi-table transaction: either all of its changes are committed or none are.

    ``next_id`` is the first id the following load may assign. If unset, it is derived from the staged rows.
    """

    def __init__(self, store: Store, number: int, last_record: Mapping):
        self.store = store
        self.number = number
        self.next_id: int | None = None
        self._last_record = last_record
        self._first_free_id: int | None = None
        self._staged: set[str] = set()
        self._staging = store.path / "_staging" / uuid.uuid4().hex
        self._draft_entry = self._staging / f"_{self._staging.name}"
        self._saved: dict[str, str | int] = {}

    def first_free_id(self) -> int:
        """Return the first id this load may assign. The result is cached."""
        self._first_free_id = self._first_free_id or self.store.first_free_id(
            self._last_record
        )
        return self._first_free_id

    def stage(self, **tables: DataFrame) -> None:
        """Write the new rows for each of ``tables`` to staging, where readers cannot see them yet.

        Rows with binary workbook content are not shuffled here. Partition them with ``Clustering.deal`` beforehand.
        """

        def write_table(table: str) -> None:
            df = conform_to_schema(tables[table], TABLES[table]).withColumn(
                "load_no", lit(self.number).cast("bigint")
            )
            clustering = get_clustering(table)
            table_dir = self._staging / table
            target_path = table_dir if clustering.bucket_by else table_dir / "bucket=0"
            clustering.write(
                df, target_path, self.store.n_buckets, is_dealt="content" in df.columns
            )

        run_concurrently(
            self.store.spark, *(partial(write_table, table) for table in tables)
        )
        self._staged |= set(tables)

    def remove(self, **tables: DataFrame) -> None:
        """Stage the removal of existing rows, which move to their table's history along with ``replaced_by``."""
        self.stage(**{REMOVAL_LOGS[table].table: df for table, df in tables.items()})

    def read(self, table: str, near: DataFrame | None = None) -> DataFrame:
        """Like ``Store.read``, but exclude the rows this load removes. The DataFrame is valid until ``commit``."""
        df = self.store.read(table, near)
        log = REMOVAL_LOGS.get(table)
        return (
            _exclude_removed_rows(df, table, self.read_staged(log.table))
            if log and log.table in self._staged
            else df
        )

    def read_staged(self, table: str) -> DataFrame:
        """Return the rows staged earlier in this load. The DataFrame is valid until ``commit`` moves the files."""
        return self.store.spark.read.schema(TABLES[table]).parquet(
            str(self._staging / table), recursiveFileLookup=True
        )

    def save_work(self, fingerprint: str, df: DataFrame) -> None:
        """Save ``df`` with this load's commit record. It must depend only on the input with this fingerprint."""
        df.write.parquet(str(self._draft_entry / "saved"))
        self._saved = {"fingerprint": fingerprint, "saved_by": self.number}

    def resume_work(self, fingerprint: str) -> DataFrame | None:
        """Return the ``save_work`` result if the previous load had the same input, and carry it to the next load."""
        if self._last_record.get("fingerprint") != fingerprint:
            return None
        self._saved = {
            "fingerprint": fingerprint,
            "saved_by": self._last_record["saved_by"],
        }
        return self.store.spark.read.parquet(
            str(self.store.path / "_loads" / str(self._saved["saved_by"]) / "saved")
        )

    def commit(self) -> None:
        """Commit the load and publish all staged tables.

        The commit record is fully written before its directory is renamed to the load number. No file system renames
        a directory over a non-empty one, so of two concurrent commits exactly one reads back its own record.
        """
        if self.next_id is None:
            staged_tables = {
                table: self.read_staged(table)
                for table in _ID_COLUMNS
                if table in self._staged
            }
            self.next_id = _get_next_free_id(staged_tables, self.first_free_id())
        record = {"staging": self._staging.name, "next_id": self.next_id, **self._saved}
        staged_entry = self._draft_entry
        log_entry = self.store.path / "_loads" / str(self.number)
        (staged_entry / "record").create_json(record)
        with suppress(FileExistsError):
            staged_entry.move_to(log_entry)
        is_committed = (log_entry / "record").read_json() == record
        if is_committed:
            self.store.finish_stopped_load()
        self._staging.delete()
        if not is_committed:
            raise ConcurrentLoadError(
                f"load {self.number} of {self.store.path} was made by another job"
            )


def _get_next_free_id(tables: Mapping[str, DataFrame], min_id: int) -> int:
    id_dfs = [
        df.filter(
            " OR ".join(f"{column} >= {min_id}L" for column in _ID_COLUMNS[table])
        ).selectExpr(f"greatest(0, {', '.join(_ID_COLUMNS[table])}) AS id")
        for table, df in tables.items()
    ]
    return (
        id_dfs
        and reduce(DataFrame.union, id_dfs).selectExpr("max(id) + 1").first()[0]
        or min_id
    )


def _new_store_folder(spark: SparkSession, location: Location) -> SharedPath:
    path = SharedPath(spark, location)
    if path.names():
        raise FileExistsError(f"{location} is not empty")
    return path


def _cast_keys(table: str, keys_df: DataFrame) -> DataFrame:
    column_types = parse_column_types(TABLES[table])
    return conform_to_schema(
        keys_df,
        ", ".join(f"{column} {column_types[column]}" for column in keys_df.columns),
    )


def _filter_existing_parts(parts: Sequence[_Part]) -> list[_Part]:
    return [part for part in parts if part.path.exists()]


def _exclude_removed_rows(
    df: DataFrame, table: str, removed_df: DataFrame
) -> DataFrame:
    join_keys = REMOVAL_LOGS[table].key
    return lookup(
        df, hint_sort_merge_if_large(removed_df.select(*join_keys)), join_keys, "anti"
    ).select(*df.columns)


def read_tables(spark: SparkSession, folder: Location, *tables: str) -> list[DataFrame]:
    """Read the given tables from the store in ``folder``."""
    store = Store(spark, folder)
    return [store.read(table) for table in tables]


def read_cells(
    spark: SparkSession, folder: Location, table: str = "sheet_cells"
) -> DataFrame:
    """Read decoded workbook cells from ``table`` in ``folder``."""
    return spark.read.schema(TABLES[table]).parquet(f"{folder}/{table}.parquet")


def read_workbook_files(spark: SparkSession, folder: Location) -> DataFrame:
    """Read uploaded files from the ``workbook_files`` table in ``folder``."""
    return spark.read.schema(TABLES["workbook_files"]).parquet(
        f"{folder}/workbook_files.parquet"
    )
