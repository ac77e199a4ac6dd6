"""Where the stored budget lies: by mod, company, business class, task hierarchy, deliverable and item.

Mods add up, and none replaces another. Repeated and negative costs count; null costs do not. Costs are summed before
they are joined to anything, which shrinks the joins and takes the weight off hot events and companies.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, grouping_id

from sheetledger.operators.joins import lookup
from sheetledger.reports.current_rates import join_company_classes
from sheetledger.schemas import ITEM_KEY, ITEM_TYPES, MOD_KEY

COST_CATEGORIES = {"labor": "work", "travel": "travel", "expense": "expense"}


def sum_costs(costs: DataFrame, *keys: str) -> DataFrame:
    """``n_costs`` and ``cost`` per key, over the non-null costs."""
    counted = costs.filter("cost IS NOT NULL")
    return counted.groupBy(*keys).agg(
        expr("count(*) AS n_costs"), expr("sum(cost) AS cost")
    )


def sum_costs_by_category(costs: DataFrame, *keys: str) -> DataFrame:
    """``labor_cost``, ``travel_cost``, ``expense_cost`` and ``total_cost`` per key."""
    categories = (
        f"sum(IF(item_type = '{kind}', cost, 0)) AS {name}_cost"
        for name, kind in COST_CATEGORIES.items()
    )
    return (
        costs.filter(f"cost IS NOT NULL AND item_type IN {ITEM_TYPES}")
        .groupBy(*keys)
        .agg(*map(expr, categories), expr("sum(cost) AS total_cost"))
    )


def mod_company_budget(
    costs: DataFrame, events: DataFrame, companies: DataFrame, classes: DataFrame
) -> DataFrame:
    """Each stored mod's labor, travel and expense budget per company. Costs without a company form one group."""
    budgets = lookup(
        sum_costs_by_category(costs, "event_id", "company_id"), events, "event_id"
    )
    return lookup(
        budgets, join_company_classes(companies, classes, "left"), "company_id", "left"
    ).select(
        "event_id",
        "company_id",
        *MOD_KEY,
        "company",
        "company_class",
        *(f"{name}_cost" for name in (*COST_CATEGORIES, "total")),
    )


def class_participation(
    costs: DataFrame, events: DataFrame, companies: DataFrame, classes: DataFrame
) -> DataFrame:
    """Each business class's share of every project's budget. Unknown companies and classes form one null class."""
    by_company = (
        lookup(sum_costs(costs, "event_id", "company_id"), events, "event_id")
        .groupBy("proj_no", "company_id")
        .agg(expr("sum(cost) AS cost"))
    )
    by_class = (
        lookup(
            by_company, join_company_classes(companies, classes), "company_id", "left"
        )
        .groupBy("proj_no", "class_id", "company_class")
        .agg(expr("count(company_id) AS n_companies"), expr("sum(cost) AS cost"))
    )
    # The window sees one row per business class.
    return by_class.selectExpr(
        "*",
        "try_divide(double(cost), double(sum(cost) OVER (PARTITION BY proj_no))) AS share",
    )


def get_subtask_hierarchy(subtasks: DataFrame, tasks: DataFrame) -> DataFrame:
    """``sub_id`` with its ``sub_no``, ``task_no`` and ``project_no``; the last two are null if the task is missing."""
    placed = lookup(
        subtasks, tasks.select("task_id", "task_no", "project_no"), "task_id", "left"
    )
    return placed.select("sub_id", "sub_no", "task_no", "project_no")


def budget_rollup(
    costs: DataFrame, items: DataFrame, subtasks: DataFrame, tasks: DataFrame
) -> DataFrame:
    """Totals per ``grain``: ``subtask``, ``task``, ``project``, ``unassigned`` (the chain breaks) and ``total``."""
    totals = [expr("sum(n_costs) AS n_costs"), expr("sum(cost) AS cost")]
    by_subtask = (
        sum_costs(costs, *ITEM_KEY)
        .join(items, ITEM_KEY, "left")
        .groupBy("sub_id")
        .agg(*totals)
    )
    placed = by_subtask.join(get_subtask_hierarchy(subtasks, tasks), "sub_id", "left")
    # An empty unassigned amount makes that row and the total appear even when there is nothing in them.
    nothing = costs.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "0L AS n_costs", "0 AS cost"
    )
    grain = """CASE WHEN depth = 7 THEN 'total'
                    WHEN project_no IS NULL THEN IF(depth = 3, 'unassigned', NULL)
                    WHEN depth = 3 THEN 'project' WHEN depth = 1 THEN 'task' ELSE 'subtask' END"""
    return (
        placed.unionByName(nothing, allowMissingColumns=True)
        .rollup("project_no", "task_no", "sub_no")
        .agg(grouping_id().alias("depth"), *totals)
        .selectExpr(
            f"{grain} AS grain", "project_no", "task_no", "sub_no", "n_costs", "cost"
        )
        .filter("grain IS NOT NULL")
    )


def deliverable_register(
    deliverables: DataFrame,
    items: DataFrame,
    subtasks: DataFrame,
    tasks: DataFrame,
    costs: DataFrame,
) -> DataFrame:
    """The open deliverables with their place in the hierarchy, as far as it can be followed, and their budget."""
    rows = deliverables.filter("active AND complete IS NOT TRUE")
    facts = items.select(*ITEM_KEY, "item_no", "sub_id").join(
        sum_costs(costs, *ITEM_KEY), ITEM_KEY, "full"
    )
    rows = lookup(
        lookup(rows, facts, ITEM_KEY, "left"),
        get_subtask_hierarchy(subtasks, tasks),
        "sub_id",
        "left",
    )
    place = ["item_type", "item_no", "sub_no", "task_no", "project_no"]
    return rows.selectExpr(
        "deliv_id", "name", *place, "coalesce(n_costs, 0) AS n_costs", "cost"
    )


def top_cost_items(
    costs: DataFrame, events: DataFrame, items: DataFrame, top: int = 10
) -> DataFrame:
    """The ``top`` most expensive items of each project. Ties share a rank and all stay.

    Only distinct amounts are ranked, and each task passes on its best ``top`` of them, so neither a huge project nor
    a huge tie gathers in one place.
    """
    totals = sum_costs(
        lookup(costs, events.select("event_id", "proj_no"), "event_id"),
        "proj_no",
        *ITEM_KEY,
    )
    dearest_first = "PARTITION BY proj_no ORDER BY cost DESC"
    ranks = (
        totals.groupBy("proj_no", "cost")
        .agg(expr("count(*) AS n_tied"))
        .selectExpr("*", f"row_number() OVER ({dearest_first}) AS position")
        .filter(f"position <= {top}")
        .selectExpr(
            "proj_no",
            "cost",
            f"sum(n_tied) OVER ({dearest_first}) - n_tied + 1 AS cost_rank",
        )
        .filter(f"cost_rank <= {top}")
    )
    return (
        lookup(totals, ranks, ["proj_no", "cost"])
        .transform(lookup, items, ITEM_KEY, "left")
        .selectExpr(
            "proj_no",
            *ITEM_KEY,
            "item_no",
            "name",
            "cost",
            "int(cost_rank) AS cost_rank",
        )
    )
