"""Referential integrity checks for the store. Parquet does not enforce foreign keys, so manual edits can break them."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetledger.operators.joins import lookup
from sheetledger.schemas import ITEM_KEY, STORE_TABLES


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``columns`` of ``table`` to ``target``. ``target_columns`` defaults to the same names."""

    table: str
    columns: tuple[str, ...]
    target: str
    target_columns: tuple[str, ...] | None = None

    @property
    def name(self) -> str:
        return f"{self.table}.{self.columns[0]}"


FOREIGN_KEYS = (
    ForeignKey("companies", ("class_id",), "company_classes"),
    ForeignKey("staff_rates", ("company_id",), "companies"),
    ForeignKey("staff_rates", ("file_id",), "stored_files"),
    ForeignKey("budget_events", ("file_id",), "stored_files"),
    ForeignKey(
        "budget_events",
        ("task_no", "proj_no"),
        "project_tasks",
        ("task_no", "project_no"),
    ),
    ForeignKey("project_subtasks", ("task_id",), "project_tasks"),
    ForeignKey("project_items", ("sub_id",), "project_subtasks"),
    ForeignKey("deliverables", ("item_id", "item_type"), "project_items"),
    ForeignKey("budget_costs", ("item_id", "item_type"), "project_items"),
    ForeignKey("budget_costs", ("company_id",), "companies"),
    ForeignKey("budget_costs", ("event_id",), "budget_events"),
)


def check_referential_integrity(read_table: Callable[[str], DataFrame]) -> DataFrame:
    """Count the child table's total rows, null-key rows and orphaned rows for each foreign key.

    To avoid one join per foreign key, each table is scanned once for its referencing and referenced keys, which are
    then matched in a single aggregation. Map-side partial aggregation handles hot keys.
    """
    fk_names_sql = ", ".join(f"'{fk.name}'" for fk in FOREIGN_KEYS)
    keys = reduce(
        DataFrame.union,
        (_explode_keys(table, read_table(table)) for table in STORE_TABLES),
    )
    key_stats = keys.groupBy("link", "first", "second").agg(
        expr("count_if(points) AS n_rows"), expr("bool_and(points) AS is_missing")
    )
    counts = key_stats.selectExpr(
        "link", "n_rows", "first IS NULL OR second IS NULL AS is_null", "is_missing"
    )
    zero_counts = keys.sparkSession.range(
        0, len(FOREIGN_KEYS), numPartitions=1
    ).selectExpr("int(id)", "0", "false", "false")
    return (
        counts.union(zero_counts)
        .groupBy(expr(f"array({fk_names_sql})[link] AS link"))
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("sum(IF(is_null, n_rows, 0)) AS n_null"),
            expr("sum(IF(is_missing AND NOT is_null, n_rows, 0)) AS n_orphans"),
        )
    )


def _explode_keys(table: str, df: DataFrame) -> DataFrame:
    def build_key_struct(fk_index: int, columns: Iterable[str], is_child: bool) -> str:
        first, second, *_ = *(f"string({column})" for column in columns), "''"
        return f"({fk_index} AS link, {first} AS first, {second} AS second, {is_child} AS points)"

    child_keys = [
        build_key_struct(i, fk.columns, True)
        for i, fk in enumerate(FOREIGN_KEYS)
        if fk.table == table
    ]
    parent_keys = [
        build_key_struct(i, fk.target_columns or fk.columns, False)
        for i, fk in enumerate(FOREIGN_KEYS)
        if fk.target == table
    ]
    return df.selectExpr(f"inline(array({', '.join(child_keys + parent_keys)}))")


def uncosted_items(items: DataFrame, costs: DataFrame) -> DataFrame:
    """Return the items that have no cost.

    ``twin_item_id`` is the lowest ID among costed items with the same type, subtask, number and name. An item with such
    a match is most likely a duplicate left by a resubmitted mod; one without has probably lost its cost record.
    """
    costed_keys = (
        costs.filter("cost IS NOT NULL")
        .selectExpr(*ITEM_KEY, "true AS is_costed")
        .distinct()
    )
    flagged_items = items.join(costed_keys, ITEM_KEY, "left")
    match_key = ["item_type", "sub_id", "item_no", "name"]
    costed_matches = (
        flagged_items.filter("is_costed")
        .groupBy(*match_key)
        .agg(expr("min(item_id) AS twin_item_id"))
    )
    return lookup(
        flagged_items.filter("is_costed IS NULL"), costed_matches, match_key, "left"
    ).select(*ITEM_KEY, "sub_id", "item_no", "name", "twin_item_id")
