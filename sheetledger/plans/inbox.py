"""Load folders and lists of workbook files. Files are classified by their sheets, never by their names."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sheetledger.layout import MOD_LAYOUT, RATE_LAYOUT, ModLayout, RateLayout
from sheetledger.operators.joins import lookup
from sheetledger.plans.mod_load import load_mods
from sheetledger.plans.rate_load import load_rate_sheets
from sheetledger.plans.reconcile import table_growth
from sheetledger.reports.exports import REPORTS
from sheetledger.schemas import STORE_TABLES
from sheetledger.session import run_concurrently
from sheetledger.sources.filesystem import Location
from sheetledger.sources.scratch import materialize, scratch_scope
from sheetledger.sources.store import Store
from sheetledger.sources.workbooks import MISSING, UNREADABLE, Paths, Uploads

UNRECOGNISED = "unrecognised"

# In a mixed load, the files that are neither kind of workbook are reported with the mods.
_MOD_OR_OTHER = (
    f"IF(status IN ('{MISSING}', '{UNREADABLE}', '{UNRECOGNISED}'), 'other', 'mod')"
)


def load_mod_uploads(
    uploads: Uploads,
    store: Store | Location,
    layout: ModLayout = MOD_LAYOUT,
    replay: bool = False,
) -> DataFrame:
    """Load and archive the mods in ``uploads``. Mark other files ``unreadable_file`` or ``not_a_mod``."""
    invalid_files = uploads.without_sheets([layout.header.sheet], "not_a_mod")
    return load_mods(uploads.cells, store, layout, uploads.files, invalid_files, replay)


def load_rate_uploads(
    uploads: Uploads,
    store: Store | Location,
    layout: RateLayout = RATE_LAYOUT,
    replay: bool = False,
) -> DataFrame:
    """Load and archive the rate sheets in ``uploads``. Mark others ``unreadable_file`` or ``not_a_rate_sheet``."""
    invalid_files = uploads.without_sheets([layout.header.sheet], "not_a_rate_sheet")
    return load_rate_sheets(
        uploads.cells, store, layout, uploads.files, invalid_files, replay
    )


def load_mod_files(
    spark: SparkSession,
    inbox: Location,
    store: Store | Location,
    layout: ModLayout = MOD_LAYOUT,
) -> DataFrame:
    """Load a folder of mod workbooks into the store and return one outcome per file."""
    with scratch_scope() as scope:
        return scope.keep(
            load_mod_uploads(Uploads.from_folder(spark, inbox), store, layout)
        )


def load_rate_files(
    spark: SparkSession,
    inbox: Location,
    store: Store | Location,
    layout: RateLayout = RATE_LAYOUT,
) -> DataFrame:
    """Load a folder of rate-sheet workbooks into the store and return one outcome per file."""
    with scratch_scope() as scope:
        return scope.keep(
            load_rate_uploads(Uploads.from_folder(spark, inbox), store, layout)
        )


def load_workbooks(
    spark: SparkSession,
    paths: Paths,
    store: Store | Location,
    mod_layout: ModLayout = MOD_LAYOUT,
    rate_layout: RateLayout = RATE_LAYOUT,
) -> DataFrame:
    """Load one or more workbooks by path, with the same result as loading them sequentially.

    A line is rejected if only a later mod declares its subtask, and splitting the list across several calls affects
    only the generated ids. The files are still decoded and priced in a single batch. See ``Uploads.from_paths``.

    Returns one outcome per ``path`` and ``kind`` (``mod``, ``rate_sheet``, or ``other`` for a file that is
    missing, unreadable or neither), with its ``status``, a mod's ``n_items``, ``stored_cost`` and ``rejected_cost``,
    a rate sheet's ``n_rates``, and the new ``file_id`` and ``event_id``.
    """
    store = Store.open(spark, store)
    with scratch_scope() as scope:
        uploads = Uploads.from_paths(spark, paths)
        invalid_files = uploads.without_sheets(
            [mod_layout.header.sheet, rate_layout.header.sheet], UNRECOGNISED
        )
        rate_outcomes = load_rate_sheets(
            uploads.cells, store, rate_layout, uploads.files
        )
        mod_outcomes = load_mods(
            uploads.cells,
            store,
            mod_layout,
            uploads.files,
            invalid_files,
            one_by_one=True,
        )
        metric_columns = ["n_items", "stored_cost", "rejected_cost", "n_rates"]
        outcomes = (
            rate_outcomes.selectExpr("*", "'rate_sheet' AS kind", "n_stored AS n_rates")
            .unionByName(
                mod_outcomes.selectExpr("*", f"{_MOD_OR_OTHER} AS kind"),
                allowMissingColumns=True,
            )
            .join(uploads.files, "workbook_id")
            .select("path", "kind", "status", *metric_columns, "file_id", "event_id")
        )
        return scope.keep(materialize(outcomes.fillna(0, metric_columns)))


def load_with_receipts(
    spark: SparkSession,
    inbox: Location,
    store: Store | Location,
    mod_layout: ModLayout = MOD_LAYOUT,
    rate_layout: RateLayout = RATE_LAYOUT,
) -> DataFrame:
    """Load a mixed folder in arrival order, without parsing file names as upload numbers.

    Returns one receipt per ``path`` and ``kind`` (``mod``, ``rate_sheet``, or ``other`` for a file that is neither),
    with its ``status``, its new ``file_id`` and ``event_id``, and ``n_stored``, the count of costs or rates stored.
    """
    store = Store.open(spark, store)
    with scratch_scope() as scope:
        uploads = Uploads.from_folder(spark, inbox, numbered=False)
        invalid_files = uploads.without_sheets(
            [mod_layout.header.sheet, rate_layout.header.sheet], UNRECOGNISED
        )
        rate_outcomes = load_rate_sheets(
            uploads.cells, store, rate_layout, uploads.files
        )
        mod_outcomes = load_mods(
            uploads.cells, store, mod_layout, uploads.files, invalid_files
        )

        def with_row_counts(
            outcomes: DataFrame, kind_sql: str, table: str, join_key: str
        ) -> DataFrame:
            new_ids = outcomes.select(join_key)
            counts = (
                lookup(store.read_added(table, near=new_ids), new_ids, join_key, "semi")
                .groupBy(join_key)
                .count()
            )
            return lookup(outcomes, counts, join_key, "left").selectExpr(
                "*", f"{kind_sql} AS kind"
            )

        receipts = (
            with_row_counts(mod_outcomes, _MOD_OR_OTHER, "budget_costs", "event_id")
            .unionByName(
                with_row_counts(
                    rate_outcomes, "'rate_sheet'", "staff_rates", "file_id"
                ),
                allowMissingColumns=True,
            )
            .join(uploads.files, "workbook_id")
            .selectExpr(
                "path",
                "kind",
                "status",
                "file_id",
                "event_id",
                "coalesce(count, 0) AS n_stored",
            )
        )
        return scope.keep(materialize(receipts))


@dataclass(frozen=True)
class InboxResult:
    rate_outcomes: DataFrame
    # Also lists the files that are neither kind of workbook.
    mod_outcomes: DataFrame
    rate_sheet_path: str
    company_list_path: str
    # Row counts before and after the load for each table and report (``output_name``). Evaluated lazily.
    growth: DataFrame


def load_inbox(
    spark: SparkSession,
    inbox: Location,
    store: Store | Location,
    report_folder: Location,
    mod_layout: ModLayout = MOD_LAYOUT,
    rate_layout: RateLayout = RATE_LAYOUT,
    ignore: str | None = None,
) -> InboxResult:
    """Load a mixed folder of rate sheets and mods into one store, and export both reports from it.

    Each file is decoded once. A workbook with both kinds of sheet goes through both loads; one with neither is
    quarantined as ``unrecognised``. Files whose names match the pattern ``ignore`` are skipped.
    """
    store = Store.open(spark, store)
    tables_before = {table: store.read(table) for table in STORE_TABLES}
    with scratch_scope() as scope:
        uploads = Uploads.from_folder(spark, inbox, ignore=ignore)
        invalid_files = uploads.without_sheets(
            [mod_layout.header.sheet, rate_layout.header.sheet], UNRECOGNISED
        )
        rate_outcomes = scope.keep(
            load_rate_sheets(uploads.cells, store, rate_layout, uploads.files)
        )
        # Neither report depends on mods, so the exports can run concurrently with the mod load.
        mod_outcomes, *report_paths = run_concurrently(
            spark,
            lambda: scope.keep(
                load_mods(
                    uploads.cells, store, mod_layout, uploads.files, invalid_files
                )
            ),
            *(partial(report.export, store, report_folder) for report in REPORTS),
        )

    snapshots = {table: (df, store.read(table)) for table, df in tables_before.items()}
    for report in REPORTS:
        snapshots[report.name] = report.build(
            *map(tables_before.get, report.tables)
        ), report.read(spark, report_folder)
    growth = table_growth(snapshots).selectExpr(
        "table_name AS output_name", "n_before", "n_after"
    )
    return InboxResult(rate_outcomes, mod_outcomes, *report_paths, growth)
