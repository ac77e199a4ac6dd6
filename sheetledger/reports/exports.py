"""CSV exports of the current rate sheet and the company list."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sheetledger.reports.current_rates import (
    RATE_REPORT_TABLES,
    company_list,
    current_rate_sheet,
)
from sheetledger.sources.csv_export import export_csv, read_csv
from sheetledger.sources.filesystem import Location, SharedPath
from sheetledger.sources.store import Store


@dataclass(frozen=True)
class CsvReport:
    """A report computed by ``build`` from the store's ``tables`` and exported to the folder ``name``."""

    name: str
    build: Callable[..., DataFrame]
    tables: tuple[str, ...]
    header: tuple[str, ...]
    schema: str

    def rows(self, store: Store) -> DataFrame:
        return self.build(*map(store.read, self.tables))

    def export(self, store: Store, report_folder: Location) -> str:
        """Overwrite the export in ``report_folder`` using the store's current data, and return its path."""
        return export_csv(
            self.rows(store),
            SharedPath(store.spark, report_folder) / self.name,
            self.header,
        )

    def read(self, spark: SparkSession, report_folder: Location) -> DataFrame:
        """Read the exported CSV from ``report_folder``."""
        return read_csv(
            spark,
            SharedPath(spark, report_folder) / self.name,
            self.schema,
            self.header,
        )

    def publish(self, store: Store, report_folder: Location) -> DataFrame:
        """Export the report and return the exported rows."""
        self.export(store, report_folder)
        return self.read(store.spark, report_folder)


RATE_SHEET = CsvReport(
    name="current_rate_sheet",
    build=current_rate_sheet,
    tables=RATE_REPORT_TABLES,
    header=(
        "Staff Name",
        "Professional Level",
        "Company",
        "Rate",
        "Company Class",
        "Rate Sheet",
    ),
    schema=(
        "staff_name string, professional_level string, company string, rate double, company_class string, "
        "rate_sheet string"
    ),
)

COMPANY_LIST = CsvReport(
    name="company_list",
    build=company_list,
    tables=("companies", "company_classes"),
    header=("Company", "Class"),
    schema="company string, company_class string",
)

REPORTS = (RATE_SHEET, COMPANY_LIST)
