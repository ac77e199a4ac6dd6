"""Queries that read tables from a store folder and fit the models to them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sheetledger.models import item_costs, levels, rates, segments
from sheetledger.schemas import cast_decimals_to_double
from sheetledger.sources.store import read_tables

FORECAST_START = date(2023, 1, 1)


def rate_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute benchmark rates that separate a company's price level from professional level and year effects."""
    return rates.compute_rate_benchmarks(*read_tables(spark, folder, "staff_rates"))


def predict_rates(
    spark: SparkSession,
    folder: str,
    cutoff: date = FORECAST_START,
    horizon: int = rates.TREND_HORIZON,
) -> DataFrame:
    """Return rates on or after ``cutoff`` with predictions from earlier data, to benchmark newly proposed rates."""
    return cast_decimals_to_double(
        rates.predict_rates(*read_tables(spark, folder, "staff_rates"), cutoff, horizon)
    )


def harmonize_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Map each company's level titles to a common seniority ladder."""
    return levels.harmonize_levels(*read_tables(spark, folder, "staff_rates"))


def estimate_item_costs(
    spark: SparkSession, folder: str, cutoff: date = FORECAST_START
) -> DataFrame:
    """Return the items of mods starting on or after ``cutoff``, each with an independent cost estimate."""
    tables = read_tables(
        spark, folder, "budget_costs", "budget_events", "project_items"
    )
    return cast_decimals_to_double(item_costs.estimate_item_costs(*tables, cutoff))


def company_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment companies by the labor, travel and expense shares of their budgets."""
    return segments.segment_companies(*read_tables(spark, folder, "budget_costs"))
