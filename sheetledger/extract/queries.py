"""Queries that run the extractors on the decoded workbooks in a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from sheetledger.extract import mods, rates
from sheetledger.extract.labor import LaborSheets, explode_summary
from sheetledger.sources.store import read_cells, read_tables


def mod_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each mod's task, mod and project numbers, name, period and canonical file name."""
    return mods.mod_headers(read_cells(spark, folder))


def subtask_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subtasks declared in each mod."""
    return mods.extract_subtask_lines(read_cells(spark, folder))


def travel_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete travel lines of each mod."""
    return mods.extract_travel_lines(read_cells(spark, folder))


def expense_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the complete expense lines of each mod."""
    return mods.extract_expense_lines(read_cells(spark, folder))


def labor_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Return the company, person and rate from each staff column header."""
    return LaborSheets.from_cells(read_cells(spark, folder)).roster


def work_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active work items and their deliverable names."""
    return LaborSheets.from_cells(read_cells(spark, folder)).work_items


def staff_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each hours matrix into one cost row per work item and person."""
    return LaborSheets.from_cells(read_cells(spark, folder)).staff_costs


def company_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost of each work item per company, before company and subtask validation."""
    return LaborSheets.from_cells(read_cells(spark, folder)).company_costs.drop(
        "col_no", "sub_no", "hours_hash"
    )


def labor_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each work item's hours per person, cost per person and cost per company, one map entry per row."""
    return explode_summary(LaborSheets.from_cells(read_cells(spark, folder)).summary)


def rate_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rate sheet's company and effective date, validated against the master list."""
    return rates.resolve_rate_headers(
        read_cells(spark, folder), *read_tables(spark, folder, "companies")
    )


def staff_rate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's level and rate from every rate sheet."""
    return rates.extract_staff_rate_lines(read_cells(spark, folder))


def level_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rate per professional level from every rate sheet."""
    return rates.extract_level_rates(read_cells(spark, folder))
