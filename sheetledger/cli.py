"""The ``sheetledger`` command-line interface."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sheetledger.catalog import build_catalog
from sheetledger.plans.archive import archive_uploads, restore_workbooks
from sheetledger.plans.clean_copy import write_deduplicated_copy
from sheetledger.plans.database_transfer import export_to_database, import_from_database
from sheetledger.plans.inbox import (
    load_inbox,
    load_mod_files,
    load_rate_files,
    load_with_receipts,
    load_workbooks,
)
from sheetledger.plans.recovery import (
    CORRECTIONS_SCHEMA,
    recover_costs,
    recovery_report,
)
from sheetledger.plans.replacement import replace_files
from sheetledger.reports.exports import REPORTS
from sheetledger.schemas import TABLES
from sheetledger.session import start_session
from sheetledger.sources.csv_export import export_csv, read_csv
from sheetledger.sources.database import Database
from sheetledger.sources.store import ConcurrentLoadError, Store
from sheetledger.sources.workbooks import Uploads, scan_workbooks
from sheetledger.streaming.inbox import ModInbox, RateInbox

ARGUMENT_HELP = {
    "inbox": "folder of .xlsx and .xlsm files, or one such file",
    "files": "workbook files, in the order in which to load them",
    "ignore": r"regular expression for the file names to leave out, such as '.*\.part'",
    "buckets": "number of buckets for the tables that loads look up by key; by default as before",
    "store": "folder of the budget store",
    "new_store": "empty folder for the new store",
    "url": "JDBC URL of the database",
    "reports": "folder for the CSV exports",
    "receipts": "folder for the receipts as CSV",
    "workbooks": "empty folder for the workbook files",
    "corrections": "CSV file with the columns company, company_id",
    "refusals": "folder in which to save the rows that the database refuses, with their reasons",
    "cells": "new folder for the table of cells",
    "companies": "CSV file with the columns company_id, name, abrv, class_id",
    "classes": "CSV file with the columns class_id, abrv",
    "state": "folder in which the stream keeps its progress and outcomes",
    "every": "keep watching at this interval, such as '5 minutes'; by default stop when the inbox is worked off",
    "name": "the query to run; see the command 'queries'",
    "tables": "folder with the store and, for queries on waiting workbooks, sheet_cells.parquet",
    "output": "new folder for the result as Parquet; by default its first rows are printed",
}


def init(spark: SparkSession, store: str, companies: str, classes: str) -> None:
    """Initialize an empty store from the two master lists."""
    Store.create(spark, store, **_read_master_tables(spark, companies, classes))


def masters(spark: SparkSession, store: str, companies: str, classes: str) -> None:
    """Replace a store's master lists with corrected ones."""
    Store(spark, store).replace_master_lists(
        **_read_master_tables(spark, companies, classes)
    )


def load(
    spark: SparkSession, inbox: str, store: str, reports: str, ignore: str | None = None
) -> None:
    """Load a mixed folder of rate sheets and modifications, and export both reports."""
    result = load_inbox(spark, inbox, store, reports, ignore=ignore)
    _print_outcomes("rate sheets", result.rate_outcomes)
    _print_outcomes("modifications and other files", result.mod_outcomes)
    print(result.rate_sheet_path, result.company_list_path, sep="\n")


def load_mods(spark: SparkSession, inbox: str, store: str) -> None:
    """Load the task-order modifications in a folder."""
    _print_outcomes("files", load_mod_files(spark, inbox, store))


def load_rates(spark: SparkSession, inbox: str, store: str) -> None:
    """Load the rate sheets in a folder."""
    _print_outcomes("files", load_rate_files(spark, inbox, store))


def load_files(spark: SparkSession, store: str, files: list[str]) -> None:
    """Load the given workbooks, with the same result as loading them sequentially."""
    _print_outcomes("workbooks", load_workbooks(spark, files, store))


def replace(spark: SparkSession, inbox: str, store: str) -> None:
    """Replace stored modifications and rate sheets with corrected workbooks."""
    _print_outcomes(
        "corrections",
        replace_files(spark, inbox, store).withColumnRenamed("kind", "status"),
    )


def receive(spark: SparkSession, inbox: str, store: str, receipts: str) -> None:
    """Load a mixed folder in arrival order, and write each upload's outcome and assigned IDs."""
    outcomes = load_with_receipts(spark, inbox, store)
    _print_outcomes("receipts", outcomes)
    print(export_csv(outcomes, receipts, outcomes.columns))


def watch_mods(
    spark: SparkSession,
    inbox: str,
    store: str,
    state: str,
    every: str | None = None,
    ignore: str | None = None,
) -> None:
    """Incrementally load the modifications added to a folder since the last run."""
    ModInbox(spark, state, inbox, store).start(every, ignore).awaitTermination()


def watch_rates(
    spark: SparkSession,
    inbox: str,
    store: str,
    state: str,
    reports: str,
    every: str | None = None,
    ignore: str | None = None,
) -> None:
    """Incrementally load the rate sheets added to a folder since the last run, and export the rate report."""
    RateInbox(spark, state, inbox, store, reports).start(
        every, ignore
    ).awaitTermination()


def export(spark: SparkSession, store: str, reports: str) -> None:
    """Export the current rates and the company list as CSV."""
    for report in REPORTS:
        print(report.export(Store(spark, store), reports))


def scan(spark: SparkSession, inbox: str, cells: str) -> None:
    """Parse a folder of workbooks into a table of cells."""
    _print_outcomes("rows", scan_workbooks(spark, inbox, cells))


def archive(spark: SparkSession, inbox: str, store: str) -> None:
    """Archive every identifiable workbook in a folder without loading it."""
    archive_uploads(Uploads.from_folder(spark, inbox), store)


def restore(spark: SparkSession, store: str, workbooks: str) -> None:
    """Restore every loaded workbook from the archive, byte for byte."""
    _print_outcomes("files", restore_workbooks(spark, store, workbooks))


def recover(spark: SparkSession, corrections: str, store: str) -> None:
    """Move quarantined costs into the budget under corrected company names."""
    recover_costs(read_csv(spark, corrections, CORRECTIONS_SCHEMA), store)
    _print_outcomes("costs of unknown companies", recovery_report(Store(spark, store)))


def deduplicate(spark: SparkSession, store: str, new_store: str) -> None:
    """Write a copy of a store with duplicate records merged."""
    _print_outcomes(
        "rows",
        write_deduplicated_copy(spark, store, new_store).withColumnRenamed(
            "action", "status"
        ),
    )


def compact(
    spark: SparkSession, store: str, new_store: str, buckets: str | None = None
) -> None:
    """Compact a store into a few evenly sized files clustered by key, purging deleted rows."""
    Store(spark, store).compact_into(new_store, int(buckets) if buckets else None)


def import_database(spark: SparkSession, url: str, new_store: str) -> None:
    """Initialize a store from the tables of a relational budget database."""
    import_from_database(Database(spark, url), new_store)


def export_database(
    spark: SparkSession, store: str, url: str, refusals: str | None = None
) -> None:
    """Append the store to the tables of a relational budget database."""
    for table, rejected_rows in export_to_database(
        Store(spark, store), Database(spark, url)
    ).items():
        print(f"{table}: {rejected_rows.count()} rows refused")
        if refusals:
            rejected_rows.write.mode("append").parquet(f"{refusals}/{table}")


def query(
    spark: SparkSession, name: str, tables: str, output: str | None = None
) -> None:
    """Run one extraction, dry-run load, report, audit or model."""
    result = build_catalog()[name](spark, tables)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def queries() -> None:
    """List the available queries."""
    for name, function in build_catalog().items():
        print(f"{name:26}{inspect.getdoc(function)}")


COMMANDS = (
    init,
    masters,
    load,
    load_mods,
    load_rates,
    load_files,
    replace,
    receive,
    watch_mods,
    watch_rates,
    export,
    scan,
    archive,
    restore,
    recover,
    deduplicate,
    compact,
    import_database,
    export_database,
    query,
    queries,
)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    if "spark" in inspect.signature(command).parameters:
        arguments["spark"] = SparkSession.getActiveSession() or start_session()
    try:
        command(**arguments)
    except (FileNotFoundError, FileExistsError, ConcurrentLoadError) as error:
        raise SystemExit(f"sheetledger: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(
        prog="sheetledger",
        description="Budgets and billing rates from Excel workbooks.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if name == "name":
                subparser.add_argument(
                    name,
                    choices=build_catalog(),
                    metavar=name,
                    help=ARGUMENT_HELP[name],
                )
            elif name != "spark":
                name_or_flag = (
                    name if parameter.default is parameter.empty else f"--{name}"
                )
                nargs = "+" if parameter.annotation == list[str] else None
                subparser.add_argument(
                    name_or_flag, nargs=nargs, help=ARGUMENT_HELP[name]
                )
    return parser


def _read_master_tables(
    spark: SparkSession, companies: str, classes: str
) -> dict[str, DataFrame]:
    paths = {"companies": companies, "company_classes": classes}
    return {
        table: read_csv(spark, path, TABLES[table]) for table, path in paths.items()
    }


def _print_outcomes(title: str, outcomes: DataFrame) -> None:
    counts = sorted(outcomes.groupBy("status").count().collect())
    print(
        f"{title}: "
        + (", ".join(f"{count} {status}" for status, count in counts) or "none")
    )
