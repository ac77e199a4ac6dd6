"""Store helpers for the load tests."""

from collections import Counter
from pathlib import Path

from pyspark.sql import SparkSession

from sheetledger.schemas import STORE_TABLES, AUDIT_TABLES
from sheetledger.sources.filesystem import SharedPath
from sheetledger.sources.store import Store
from tests.builders import CLASSES, COMPANIES, write_tables


def new_store(spark: SparkSession, folder: Path, **table_rows) -> Store:
    return Store(
        spark,
        write_tables(
            folder, **{"companies": COMPANIES, "company_classes": CLASSES} | table_rows
        ),
    )


def snapshot_store(store: Store) -> dict[str, Counter]:
    """Return a multiset of each table's rows, including their IDs."""
    return {
        table: Counter(map(repr, store.read(table).collect()))
        for table in STORE_TABLES | AUDIT_TABLES
    }


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


class CrashingStore(Store):
    """A store whose next load crashes after publishing ``n_tables`` tables."""

    def __init__(self, store: Store, n_tables: int):
        super().__init__(store.spark, store.path)
        self.n_tables = n_tables

    def publish_table(self, staged_path: SharedPath, target_path: SharedPath) -> None:
        if self.n_tables == 0:
            raise SimulatedCrash
        self.n_tables -= 1
        super().publish_table(staged_path, target_path)
