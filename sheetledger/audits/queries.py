"""Audit queries over the pending workbooks and the store in a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from sheetledger.audits import integrity, rates, resends, spelling, staffing, templates
from sheetledger.extract.labor import LaborSheets
from sheetledger.extract.mods import mod_headers
from sheetledger.extract.rates import extract_level_rates, extract_staff_rate_lines
from sheetledger.extract.validation import ExtractedMods
from sheetledger.layout import MOD_LAYOUT
from sheetledger.plans import trial
from sheetledger.plans.intake import LOADED
from sheetledger.plans.mod_load import flag_duplicate_mods, load_mods
from sheetledger.schemas import cast_decimals_to_double
from sheetledger.sources.scratch import materialize
from sheetledger.sources.store import Store, read_cells, read_tables


def labor_rate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each rate used in a mod with the person's stored rate as of the mod's start date."""
    cells = read_cells(spark, folder)
    store_tables = read_tables(spark, folder, "staff_rates", "companies")
    return cast_decimals_to_double(
        rates.labor_rate_audit(
            LaborSheets.from_cells(cells).roster, mod_headers(cells), *store_tables
        )
    )


def reprice_labor(spark: SparkSession, folder: str) -> DataFrame:
    """Recalculate each mod's labor cost per company at the latest stored rates."""
    store_tables = read_tables(spark, folder, "staff_rates", "companies")
    return rates.reprice_labor(
        LaborSheets.from_cells(read_cells(spark, folder)).staff_costs, *store_tables
    )


def level_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each person's rate on a rate sheet with the rate that the sheet lists for their level."""
    cells = read_cells(spark, folder)
    return rates.level_rate_check(
        extract_staff_rate_lines(cells), extract_level_rates(cells)
    )


def labor_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find work rows whose stated total differs from the sum of their hours."""
    return staffing.labor_total_check(LaborSheets.from_cells(read_cells(spark, folder)))


def staff_monthly_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Sum planned hours per person and month across valid, non-duplicate mods."""
    mods = ExtractedMods.from_cells(read_cells(spark, folder))
    mod_statuses = flag_duplicate_mods(
        materialize(mods.checked()), *read_tables(spark, folder, "budget_events")
    )
    return staffing.staff_monthly_hours(
        mods.labor.staff_costs, mod_statuses.filter(f"status = '{LOADED}'")
    )


def shared_staff_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group pending mods that share staff and should therefore be scheduled together."""
    return staffing.group_by_shared_staff(
        LaborSheets.from_cells(read_cells(spark, folder)).staff_costs
    )


def duplicate_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Identify workbooks that were uploaded more than once with the same content."""
    return resends.duplicate_workbooks(read_cells(spark, folder))


def resent_mod_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a cell-level diff between each resubmitted mod and its first submission."""
    cells = read_cells(spark, folder)
    return resends.resent_mod_changes(cells, mod_headers(cells))


def similar_mods(spark: SparkSession, folder: str) -> DataFrame:
    """Find mods from different tasks with near-duplicate work items, a sign of scope budgeted twice."""
    cells = read_cells(spark, folder)
    return resends.find_similar_mods(
        LaborSheets.from_cells(cells).work_items, mod_headers(cells)
    )


def company_name_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest master company for each unmatched company name."""
    mentions = spelling.extract_company_mentions(read_cells(spark, folder))
    return spelling.company_name_suggestions(
        mentions, *read_tables(spark, folder, "companies")
    )


def recoverable_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the costs that would be quarantined for each unknown company name, and suggest a match."""
    store = trial.fork_store_with_mods(spark, folder)
    return spelling.recoverable_costs(store.read("quarantine"), store.read("companies"))


def staff_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster spelling variants of staff names within each company's rate history."""
    return spelling.cluster_staff_names(*read_tables(spark, folder, "staff_rates"))


def sheet_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every sheet column across all workbooks."""
    return templates.profile_sheet_columns(read_cells(spark, folder))


def infer_sheet_layouts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect sheets that are shifted from their template, with the offsets needed to realign them."""
    return templates.infer_sheet_layouts(read_cells(spark, folder))


def ingest_realigned_mods(spark: SparkSession, folder: str) -> DataFrame:
    """Realign shifted sheets and dry-run the load of all pending mods; ``realigned`` flags the affected workbooks."""
    cells = read_cells(spark, folder)
    offsets = materialize(
        templates.detect_sheet_offsets(
            cells, templates.infer_template_anchors(cells, MOD_LAYOUT.sheets)
        )
    )
    outcomes = load_mods(
        templates.realign_sheets(cells, offsets), Store(spark, folder).fork()
    ).drop("file_id", "event_id")
    realigned_workbooks = offsets.selectExpr(
        "workbook_id", "true AS realigned"
    ).distinct()
    return outcomes.join(realigned_workbooks, "workbook_id", "left").fillna(
        False, "realigned"
    )


def store_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Count total, null-key and orphaned rows for each foreign key in the store."""
    return integrity.check_referential_integrity(Store(spark, folder).read)


def uncosted_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored items with no cost, along with the costed item that each may duplicate."""
    return integrity.uncosted_items(
        *read_tables(spark, folder, "project_items", "budget_costs")
    )
