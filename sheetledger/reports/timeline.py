"""Reports on budgets over time, by task mod and by calendar period."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetledger.operators.joins import lookup
from sheetledger.operators.ordered import add_running_sums_and_lags
from sheetledger.operators.periods import merge_periods, prorate_by_month
from sheetledger.operators.versions import compare_versions
from sheetledger.reports.budgets import sum_costs
from sheetledger.schemas import ITEM_KEY, MOD_KEY, TASK_KEY

MOD_ORDER = ["mod_number", "event_id"]


def task_budget_history(events: DataFrame, costs: DataFrame) -> DataFrame:
    """Return each task's budget history, one row per mod.

    The workbooks do not say whether a mod adds to the budget or restates it, so both interpretations are reported:
    ``running_cost`` for additions, and ``cost_change`` with ``is_latest`` for restatements.
    """
    mods = (
        _with_mod_number(events)
        .join(sum_costs(costs, "event_id"), "event_id", "left")
        .selectExpr(*MOD_KEY, *MOD_ORDER, "1 AS mods", "coalesce(cost, 0) AS cost")
    )
    return add_running_sums_and_lags(
        mods, TASK_KEY, MOD_ORDER, sums=["mods", "cost"], lags=["cost"]
    ).selectExpr(
        "event_id",
        *MOD_KEY,
        "int(running_mods) AS mod_seq",
        "running_mods = total_mods AS is_latest",
        "cost AS mod_cost",
        "running_cost",
        "cost - previous_cost AS cost_change",
    )


def mod_item_changes(
    events: DataFrame, costs: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the item numbers each mod ``added``, ``removed`` or ``repriced`` relative to its task's previous mod."""
    item_columns = ["item_type", "item_no"]
    item_costs = (
        lookup(
            costs.filter("cost IS NOT NULL AND event_id IS NOT NULL"),
            items.filter("item_no IS NOT NULL"),
            ITEM_KEY,
        )
        .groupBy("event_id", *item_columns)
        .agg(expr("sum(cost) AS cost"))
    )
    version_pairs = add_running_sums_and_lags(
        _with_mod_number(events), TASK_KEY, MOD_ORDER, lags=["event_id"]
    )
    change_expr = "CASE WHEN old_cost IS NULL THEN 'added' WHEN new_cost IS NULL THEN 'removed' ELSE 'repriced' END"
    return (
        compare_versions(
            item_costs, version_pairs, [], "event_id", "previous_event_id", item_columns
        )
        .filter("old_cost IS DISTINCT FROM new_cost")
        .selectExpr(
            "event_id",
            *item_columns,
            "previous_event_id",
            f"{change_expr} AS change",
            "old_cost",
            "new_cost",
        )
    )


def monthly_budget(events: DataFrame, costs: DataFrame) -> DataFrame:
    """Return planned spending per project and month, prorating each mod's budget by day over its period."""
    budgets = events.join(sum_costs(costs, "event_id"), "event_id")
    monthly_costs = prorate_by_month(budgets, ["proj_no"], "cost")
    return monthly_costs.withColumnsRenamed(
        {"n_periods": "n_mods", "cost": "planned_cost"}
    )


def task_funded_periods(events: DataFrame) -> DataFrame:
    """Return each task's contiguous funded periods and the gap before each one."""
    return merge_periods(events, TASK_KEY).withColumnRenamed("n_periods", "n_mods")


def _with_mod_number(events: DataFrame) -> DataFrame:
    """Keep events with a numeric ``event_no`` and cast it to ``mod_number``, so that mod 10 sorts after mod 9."""
    numbered_events = events.filter(r"event_no RLIKE r'\A[0-9]{1,18}\z'")
    return numbered_events.selectExpr(
        "event_id", *MOD_KEY, "try_cast(event_no AS bigint) AS mod_number"
    )
