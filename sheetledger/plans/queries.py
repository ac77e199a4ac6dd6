"""Dry-run loads of the decoded workbooks in a folder of tables.

Each query runs the real load against a fork of the folder's store, leaving the original unchanged, and reads its
result from the load's output. New rows are identified by workbook and sheet row rather than by their generated ids.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from sheetledger.audits.spelling import (
    extract_company_mentions,
    company_name_suggestions,
)
from sheetledger.extract.drift import Repairs, infer_captions
from sheetledger.extract.mods import LINE_KEY
from sheetledger.layout import MOD_LAYOUT, RATE_LAYOUT, ModLayout, RateLayout
from sheetledger.operators.joins import get_first_per_key, lookup
from sheetledger.plans import trial
from sheetledger.plans.clean_copy import write_deduplicated_copy
from sheetledger.plans.mod_load import load_mods
from sheetledger.plans.rate_load import load_rate_sheets
from sheetledger.plans.recovery import recover_costs, recovery_report
from sheetledger.plans.repaired_load import load_repaired
from sheetledger.plans.replacement import find_stored_versions, replace_workbooks
from sheetledger.reports.exports import RATE_SHEET
from sheetledger.schemas import HISTORY_LOGS, ITEM_KEY, MOD_KEY
from sheetledger.sources.scratch import ScratchFolder
from sheetledger.sources.store import Store, read_cells


def ingest_mods(spark: SparkSession, folder: str) -> DataFrame:
    """Load all pending mods and report each workbook's outcome."""
    return load_mods(read_cells(spark, folder), Store(spark, folder).fork()).drop(
        "file_id", "event_id"
    )


def ingest_rate_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Load all pending rate sheets and report each workbook's outcome."""
    return load_rate_sheets(
        read_cells(spark, folder), Store(spark, folder).fork()
    ).drop("file_id")


def drifted_sheet_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Report the offset, insertions and deletions of each sheet in the workbooks with layout drift."""
    captions = infer_captions(
        read_cells(spark, folder), MOD_LAYOUT.regions + RATE_LAYOUT.regions
    )
    repairs = Repairs.find(
        read_cells(spark, folder, "drifted_cells"),
        captions,
        MOD_LAYOUT.cost_blocks.values(),
    )
    return repairs.sheets.drop("anchors")


def ingest_drifted_mods(spark: SparkSession, folder: str) -> DataFrame:
    """Realign the drifted mods with their template, load them and report each workbook's outcome."""
    return _ingest_drifted(spark, folder, MOD_LAYOUT)


def ingest_drifted_rate_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Realign the drifted rate sheets with their template, load them and report each workbook's outcome."""
    return _ingest_drifted(spark, folder, RATE_LAYOUT)


def refresh_rate_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending rate sheets, then publish the current rate report from the updated store."""
    store = Store(spark, folder).fork()
    load_rate_sheets(read_cells(spark, folder), store)
    return RATE_SHEET.publish(store, store.path / "reports")


def mod_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the budget event and the file row that each accepted mod adds."""
    store = trial.fork_store_with_events(spark, folder)
    return (
        store.read_added("budget_events")
        .join(store.read_added("stored_files"), "file_id")
        .join(store.read_added("loaded_mods"), "file_name")
        .select(
            "workbook_id",
            *MOD_KEY,
            "start_date",
            "end_date",
            "event_type",
            "file_type_id",
            "file_name",
        )
    )


def merge_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return every task after the load with an ``is_new`` flag, keeping the first of any duplicates."""
    return _read_deduplicated_tasks(
        trial.fork_store_with_events(spark, folder), Store(spark, folder)
    ).drop("task_id")


def merge_subtasks(spark: SparkSession, folder: str) -> DataFrame:
    """Return every subtask after the load, with its parent task and an ``is_new`` flag."""
    store = trial.fork_store_with_events(spark, folder)
    base_store = Store(spark, folder)
    subtasks = get_first_per_key(
        _union_existing_and_added("project_subtasks", store, base_store),
        ["task_id", "sub_no"],
        ["sub_id"],
    )
    tasks = _read_deduplicated_tasks(store, base_store).select(
        "task_id", "project_no", "task_no"
    )
    return lookup(subtasks, tasks, "task_id").select(
        "project_no", "task_no", "sub_no", "name", "active", "is_new"
    )


def mod_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the work, travel and expense items that the load stores, with their project, task and subtask numbers."""
    store = trial.fork_store_with_mods(spark, folder)
    items = store.read_added("project_items").join(_read_item_sources(store), ITEM_KEY)
    items = lookup(
        items,
        store.read("project_subtasks").select("sub_id", "sub_no", "task_id"),
        "sub_id",
    )
    items = lookup(
        items,
        store.read("project_tasks").select("task_id", "project_no", "task_no"),
        "task_id",
    )
    return items.select(*LINE_KEY, "project_no", "task_no", "sub_no", "item_no", "name")


def mod_deliverables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deliverables that the load creates: named ones for work, and one for every trip and expense."""
    store = trial.fork_store_with_mods(spark, folder)
    deliverables = store.read_added("deliverables").join(
        _read_item_sources(store), ITEM_KEY
    )
    return deliverables.select(*LINE_KEY, "name", "active", "complete")


def labor_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labor costs that the load stores, one row per work item and company."""
    return (
        _read_added_costs(trial.fork_store_with_mods(spark, folder))
        .filter("item_type = 'work'")
        .drop("item_type")
    )


def trip_and_purchase_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Return the travel and expense costs that the load stores, one row per line."""
    return _read_added_costs(trial.fork_store_with_mods(spark, folder)).filter(
        "item_type != 'work'"
    )


def mod_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return every workbook, line and cost that the load rejects, with the reason and the amount."""
    return (
        trial.fork_store_with_mods(spark, folder)
        .read_added("quarantine")
        .select(*LINE_KEY, "company", "reason", "cost")
    )


def replay_rejected_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Load the mods, then recover the costs of misspelt companies using the suggested company names."""
    store = trial.fork_store_with_mods(spark, folder).fork()
    suggestions = company_name_suggestions(
        extract_company_mentions(read_cells(spark, folder)), store.read("companies")
    )
    recover_costs(
        suggestions.selectExpr("company", "suggested_company_id AS company_id"), store
    )
    return recovery_report(store)


def stored_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the previously loaded files for each pending workbook that matches a stored mod or rate sheet."""
    return find_stored_versions(read_cells(spark, folder), Store(spark, folder))


def replace_resent_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Replace stored mods and rate sheets with their pending corrections, and report what each removed and added."""
    return replace_workbooks(
        read_cells(spark, folder), Store(spark, folder).fork().path
    )


def replacement_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every row that the pending corrections remove from the store, with the workbook that replaced it."""
    store = Store(spark, folder).fork()
    removed_dfs = []
    replace_workbooks(read_cells(spark, folder), store)
    for table, history in HISTORY_LOGS.items():
        history_df = store.read_added(history.table)
        item_type = "item_type" if "item_type" in history_df.columns else "NULL"
        row_id = f"{history.key[-1]} AS row_id"
        removed_dfs.append(
            history_df.selectExpr(
                f"'{table}' AS table_name", item_type, row_id, "replaced_by"
            )
        )
    return reduce(DataFrame.union, removed_dfs)


def deduplicate_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write a deduplicated scratch copy of the store and return the rows that were merged or reparented."""
    return write_deduplicated_copy(spark, folder, ScratchFolder(spark, "store"))


def _union_existing_and_added(table: str, store: Store, base_store: Store) -> DataFrame:
    existing = base_store.read(table).selectExpr("*", "false AS is_new")
    return existing.union(store.read_added(table).selectExpr("*", "true"))


def _read_deduplicated_tasks(store: Store, base_store: Store) -> DataFrame:
    return get_first_per_key(
        _union_existing_and_added("project_tasks", store, base_store),
        ["project_no", "task_no"],
        ["task_id"],
    )


def _read_item_sources(store: Store) -> DataFrame:
    return store.read_added("mod_lines").filter("is_item").select(*LINE_KEY, "item_id")


def _read_added_costs(store: Store) -> DataFrame:
    """Read the newly stored costs with their original amounts, before the store rounded them to six decimals."""
    source_lines = store.read_added("mod_lines").select(
        "cost_id", "workbook_id", "row_no", "cost"
    )
    costs = store.read_added("budget_costs").drop("cost").join(source_lines, "cost_id")
    costs = costs.join(
        store.read_added("project_items").select(*ITEM_KEY, "item_no"), ITEM_KEY
    )
    costs = lookup(costs, store.read_added("budget_events"), "event_id")
    return costs.select(*LINE_KEY, "company_id", *MOD_KEY, "item_no", "cost")


def _ingest_drifted(
    spark: SparkSession, folder: str, layout: ModLayout | RateLayout
) -> DataFrame:
    """Load drifted workbooks using captions inferred from the regular ones, most of which follow the template."""
    captions = infer_captions(read_cells(spark, folder), layout.regions)
    outcomes = load_repaired(
        read_cells(spark, folder, "drifted_cells"),
        Store(spark, folder).fork(),
        layout,
        captions,
    )
    return outcomes.drop("file_id", "event_id")
