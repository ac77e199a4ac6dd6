"""Validation and staffing analysis of the hours in labor sheets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sheetledger.audits.rates import STAFF_KEY
from sheetledger.extract.labor import ROW_KEY, LaborSheets
from sheetledger.functions.amounts import stable_sum
from sheetledger.operators.components import connected_components
from sheetledger.operators.joins import lookup
from sheetledger.operators.periods import prorate_by_month
from sheetledger.sources.scratch import materialize

PLACEHOLDER_NAMES = ("To Be Named",)


def labor_total_check(labor: LaborSheets, tolerance: float = 0.001) -> DataFrame:
    """Return work rows whose stated total differs from the sum of their hours by more than ``tolerance``.

    ``dropped_by_load`` flags the high-impact case: a stated total of zero excludes the row's hours from the budget.
    """
    stated_totals = labor.numbered_rows.filter(
        "stated_total IS NOT NULL AND stop_col IS NOT NULL"
    )
    computed_totals = (
        labor.hours_with()
        .groupBy(*ROW_KEY)
        .agg(stable_sum("hours").alias("summed_hours"))
    )
    return (
        stated_totals.join(computed_totals, ROW_KEY, "left")
        .fillna(0, "summed_hours")
        .filter(f"round(abs(stated_total - summed_hours), 9) > {tolerance}D")
        .selectExpr(
            *ROW_KEY,
            "work_no",
            "stated_total",
            "summed_hours",
            "stated_total = 0 AS dropped_by_load",
        )
    )


def staff_monthly_hours(staff_costs: DataFrame, mods: DataFrame) -> DataFrame:
    """Sum planned hours per person and month, prorating each mod's hours evenly over the days of its period."""
    hours_per_mod = (
        staff_costs.dropna(subset=[*STAFF_KEY, "hours"])
        .groupBy("workbook_id", *STAFF_KEY)
        .agg(stable_sum("hours").alias("hours"))
    )
    periods = lookup(
        hours_per_mod,
        mods.select("workbook_id", "start_date", "end_date"),
        "workbook_id",
    )
    monthly_hours = prorate_by_month(periods, STAFF_KEY, "hours")
    return monthly_hours.withColumnsRenamed(
        {"n_periods": "n_mods", "hours": "planned_hours"}
    )


def group_by_shared_staff(
    staff_costs: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_NAMES
) -> DataFrame:
    """Group workbooks that assign hours to the same staff, directly or transitively.

    Each assignment adds one edge from its workbook to that person's first workbook. This yields the same connected
    components as linking all pairs, but keeps the edge count linear even if someone works on every mod.
    """
    assignments = materialize(
        staff_costs.filter("company IS NOT NULL AND staff IS NOT NULL AND hours > 0")
        .filter(~col("staff").isin(*placeholders))
        .select("workbook_id", *STAFF_KEY)
        .distinct()
    )
    staff = assignments.groupBy(*STAFF_KEY).agg(
        expr("min(workbook_id) AS first_workbook_id")
    )
    components = connected_components(
        lookup(assignments, staff, STAFF_KEY).select("workbook_id", "first_workbook_id")
    )

    # Count each person only in their first workbook to avoid double counting within a group.
    new_staff_counts = staff.selectExpr(
        "first_workbook_id AS node", "1 AS n_new"
    ).union(assignments.selectExpr("workbook_id", "0"))
    workbooks = (
        new_staff_counts.groupBy("node")
        .agg(expr("sum(n_new) AS n_new"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS workbook_id", "coalesce(component, node) AS group_id", "n_new"
        )
    )
    groups = workbooks.groupBy("group_id").agg(
        expr("count(*) AS n_workbooks"), expr("sum(n_new) AS n_people")
    )
    return lookup(workbooks, groups, "group_id").select(
        "workbook_id", "group_id", "n_workbooks", "n_people"
    )
