"""Entry points that run each report against the store in a given folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sheetledger.reports import budgets, current_rates, market, rate_history, timeline
from sheetledger.reports.current_rates import RATE_REPORT_TABLES
from sheetledger.reports.exports import COMPANY_LIST, RATE_SHEET
from sheetledger.schemas import cast_decimals_to_double
from sheetledger.sources.scratch import ScratchFolder
from sheetledger.sources.store import Store, read_tables

REPORTING_DAYS = (date(2018, 12, 31), date(2021, 7, 1), date(2023, 12, 31))
HIERARCHY_TABLES = ("project_items", "project_subtasks", "project_tasks")


def current_rate_sheet(
    spark: SparkSession, folder: str, report_folder: str | None = None
) -> DataFrame:
    """Export each person's latest billing rate as CSV, and return the exported rows."""
    return RATE_SHEET.publish(
        Store(spark, folder), report_folder or ScratchFolder(spark, "reports")
    )


def company_list(
    spark: SparkSession, folder: str, report_folder: str | None = None
) -> DataFrame:
    """Export the companies with their business class as CSV, and return the exported rows."""
    return COMPANY_LIST.publish(
        Store(spark, folder), report_folder or ScratchFolder(spark, "reports")
    )


def latest_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest rate history rows per name, without checking company or file references."""
    return cast_decimals_to_double(
        current_rates.latest_rates(*read_tables(spark, folder, "staff_rates"))
    )


def rates_as_of(
    spark: SparkSession, folder: str, as_of_dates: Sequence[date] = REPORTING_DAYS
) -> DataFrame:
    """Return the point-in-time rate report for each of ``as_of_dates``."""
    return cast_decimals_to_double(
        current_rates.rates_as_of(
            *read_tables(spark, folder, *RATE_REPORT_TABLES), as_of_dates
        )
    )


def rate_report_warnings(spark: SparkSession, folder: str) -> DataFrame:
    """Flag names that are duplicated, dropped, shared across companies or stale in the rate report."""
    return current_rates.rate_report_warnings(
        *read_tables(spark, folder, *RATE_REPORT_TABLES)
    )


def rate_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rate history as validity periods per company and person."""
    return cast_decimals_to_double(
        rate_history.rate_periods(*read_tables(spark, folder, "staff_rates"))
    )


def rate_sheet_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return staff who joined, left or changed level or rate between a company's consecutive rate sheets."""
    return cast_decimals_to_double(
        rate_history.rate_sheet_changes(*read_tables(spark, folder, "staff_rates"))
    )


def rate_escalation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each company's rate increase between consecutive sheets, excluding promotions and turnover."""
    return rate_history.rate_escalation(*read_tables(spark, folder, "staff_rates"))


def rate_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return market rate percentiles per professional level and year."""
    return cast_decimals_to_double(
        market.rate_percentiles(*read_tables(spark, folder, "staff_rates"))
    )


def rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely typos: stored rates far from the median for their level and year."""
    return cast_decimals_to_double(
        market.rate_outliers(*read_tables(spark, folder, "staff_rates"))
    )


def staff_headcounts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct staff count for each business class, per year and overall."""
    return market.staff_headcounts(
        *read_tables(spark, folder, "staff_rates", "companies", "company_classes")
    )


def mod_company_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored mod's labor, travel and expense budget per company."""
    tables = read_tables(
        spark, folder, "budget_costs", "budget_events", "companies", "company_classes"
    )
    return cast_decimals_to_double(budgets.mod_company_budget(*tables))


def class_participation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each business class's budget share per project."""
    tables = read_tables(
        spark, folder, "budget_costs", "budget_events", "companies", "company_classes"
    )
    return cast_decimals_to_double(budgets.class_participation(*tables))


def budget_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up stored costs by subtask, task and project, with a grand total."""
    return cast_decimals_to_double(
        budgets.budget_rollup(
            *read_tables(spark, folder, "budget_costs", *HIERARCHY_TABLES)
        )
    )


def deliverable_register(spark: SparkSession, folder: str) -> DataFrame:
    """Return open deliverables with their task hierarchy and budget."""
    tables = read_tables(
        spark, folder, "deliverables", *HIERARCHY_TABLES, "budget_costs"
    )
    return cast_decimals_to_double(budgets.deliverable_register(*tables))


def top_cost_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most expensive items per project."""
    tables = read_tables(
        spark, folder, "budget_costs", "budget_events", "project_items"
    )
    return cast_decimals_to_double(budgets.top_cost_items(*tables))


def task_budget_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task's budget history, treating mods both as increments and as restatements."""
    return cast_decimals_to_double(
        timeline.task_budget_history(
            *read_tables(spark, folder, "budget_events", "budget_costs")
        )
    )


def mod_item_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item numbers that each stored mod added, removed or repriced."""
    tables = read_tables(
        spark, folder, "budget_events", "budget_costs", "project_items"
    )
    return cast_decimals_to_double(timeline.mod_item_changes(*tables))


def monthly_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Return planned spending per project and month."""
    return timeline.monthly_budget(
        *read_tables(spark, folder, "budget_events", "budget_costs")
    )


def task_funded_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each task's contiguous funded periods and the gaps between them."""
    return timeline.task_funded_periods(*read_tables(spark, folder, "budget_events"))
