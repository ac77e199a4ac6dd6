"""Validate workbook rates against the agreed rates."""

from pyspark.sql import DataFrame

from sheetledger.functions.amounts import compare_rates, stable_sum
from sheetledger.operators.joins import (
    as_of_join,
    get_first_per_key,
    get_last_per_key,
    lookup,
)

STAFF_KEY = ["company", "staff"]


def get_agreed_rates(rates: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the ``agreed_date`` and ``agreed_rate`` history by ``company`` and ``staff`` name, as used in workbooks."""
    valid_rates = rates.filter(
        "name IS NOT NULL AND rate IS NOT NULL AND effective_date IS NOT NULL"
    )
    company_rates = lookup(
        valid_rates,
        companies.selectExpr("company_id", "name AS company").dropna(),
        "company_id",
    )
    return company_rates.selectExpr(
        "company",
        "name AS staff",
        "effective_date AS agreed_date",
        "staff_id",
        "rate AS agreed_rate",
    )


def labor_rate_audit(
    roster: DataFrame, headers: DataFrame, rates: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compare each roster rate with the person's stored rate as of the mod's start date.

    ``status`` is ``match``, ``above`` (the workbook rate is higher), ``below`` or ``no_rate``.
    """
    start_dates = headers.filter("status = 'ok'").select("workbook_id", "start_date")
    roster_rates = lookup(
        roster.dropna(subset=[*STAFF_KEY, "rate"]), start_dates, "workbook_id"
    )
    history = get_last_per_key(
        get_agreed_rates(rates, companies), [*STAFF_KEY, "agreed_date"], ["staff_id"]
    ).drop("staff_id")
    return as_of_join(
        roster_rates, history, STAFF_KEY, "start_date", "agreed_date"
    ).select(
        "workbook_id",
        "col_no",
        *STAFF_KEY,
        "start_date",
        "rate",
        "agreed_date",
        "agreed_rate",
        compare_rates("rate", "agreed_rate", "no_rate").alias("status"),
    )


def reprice_labor(
    staff_costs: DataFrame, rates: DataFrame, companies: DataFrame
) -> DataFrame:
    """Recalculate labor cost per mod and company at the latest stored rates, falling back to the workbook's rate."""
    staff_totals = (
        staff_costs.filter("company IS NOT NULL AND cost IS NOT NULL")
        .groupBy("workbook_id", *STAFF_KEY)
        .agg(stable_sum("hours").alias("hours"), stable_sum("cost").alias("cost"))
    )
    latest_rates = get_last_per_key(
        get_agreed_rates(rates, companies), STAFF_KEY, ["agreed_date", "staff_id"]
    )
    return (
        lookup(staff_totals, latest_rates, STAFF_KEY, "left")
        .groupBy("workbook_id", "company")
        .agg(
            stable_sum("hours").alias("hours"),
            stable_sum("cost").alias("workbook_cost"),
            stable_sum("coalesce(hours * agreed_rate, cost)").alias("repriced_cost"),
            stable_sum("IF(agreed_rate IS NULL, hours, 0)").alias("unmatched_hours"),
        )
    )


def level_rate_check(staff_lines: DataFrame, level_lines: DataFrame) -> DataFrame:
    """Compare each person's rate with the first rate that the same sheet lists for their level."""
    join_key = ["workbook_id", "level"]
    level_rates = get_first_per_key(
        level_lines.filter("rate IS NOT NULL"), join_key, ["row_no"]
    )
    level_rates = level_rates.selectExpr(*join_key, "rate AS level_rate")
    status = compare_rates("rate", "level_rate", "no_level_rate").alias("status")
    return lookup(
        staff_lines.filter("rate IS NOT NULL"), level_rates, join_key, "left"
    ).select("workbook_id", "row_no", "name", "level", "rate", "level_rate", status)
