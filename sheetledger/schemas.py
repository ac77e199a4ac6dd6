"""Explicit schemas for every table that the jobs read or write. Schemas are never inferred."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

MONEY_TYPE = "decimal(18,6)"
# Enough precision for any hours * rate, summed over millions of staff columns. Not every database supports more.
COST_TYPE = "decimal(31,6)"

RATE_SHEET_FILE = 1
MOD_FILE = 2

ITEM_TYPES = ("work", "travel", "expense")

CELL_KEY = ["workbook_id", "sheet", "row_no", "col_no"]
TASK_KEY = ["proj_no", "task_no"]
MOD_KEY = ["proj_no", "task_no", "event_no"]
# Each item type has its own ID sequence, so item_id alone is not unique.
ITEM_KEY = ["item_type", "item_id"]

# Workbooks staged for loading, as raw bytes or decoded cells.
WORKBOOK_TABLES = {
    "workbook_files": "workbook_id bigint, file_name string, received_at timestamp, content binary",
    "sheet_cells": "workbook_id bigint, sheet string, row_no int, col_no int, value string",
    "drifted_cells": "workbook_id bigint, sheet string, row_no int, col_no int, value string",
}

# Budget store tables in dependency order: each table comes after the tables it references.
STORE_TABLES = {
    "company_classes": "class_id bigint, abrv string",
    "companies": "company_id bigint, name string, abrv string, class_id bigint",
    "stored_files": "file_id bigint, file_type_id int, file_name string, path string",
    "staff_rates": (
        f"staff_id bigint, name string, level string, rate {MONEY_TYPE}, company_id bigint, effective_date date, "
        "file_id bigint"
    ),
    "project_tasks": "task_id bigint, task_no string, project_no string, name string, active boolean",
    "project_subtasks": "sub_id bigint, sub_no int, name string, active boolean, task_id bigint",
    "project_items": "item_id bigint, item_type string, item_no string, name string, active boolean, sub_id bigint",
    "deliverables": "deliv_id bigint, name string, active boolean, item_id bigint, complete boolean, item_type string",
    "budget_events": (
        "event_id bigint, proj_no string, task_no string, start_date date, end_date date, event_no string, "
        "file_id bigint, event_type string"
    ),
    "budget_costs": (
        f"cost_id bigint, item_type string, item_id bigint, company_id bigint, cost {COST_TYPE}, event_id bigint"
    ),
}


class RemovalLog(NamedTuple):
    """A log ``table`` that records the rows deleted from another table, identified by ``key``."""

    table: str
    key: list[str]


# Logs of the rows that a corrected workbook deletes from the store. Each table comes before the tables it references.
HISTORY_LOGS = {
    "budget_costs": RemovalLog("replaced_budget_costs", ["cost_id"]),
    "budget_events": RemovalLog("replaced_budget_events", ["event_id"]),
    "deliverables": RemovalLog("replaced_deliverables", ["deliv_id"]),
    "project_items": RemovalLog("replaced_project_items", ITEM_KEY),
    "staff_rates": RemovalLog("replaced_staff_rates", ["staff_id"]),
}
HISTORY_TABLES = {
    log.table: f"{STORE_TABLES[table]}, replaced_by bigint"
    for table, log in HISTORY_LOGS.items()
}
REMOVAL_LOGS = HISTORY_LOGS | {
    "quarantine": RemovalLog("recovered_costs", [*ITEM_KEY, "company"])
}

# Audit tables that loads write alongside the store tables.
AUDIT_TABLES = HISTORY_TABLES | {
    "archived_workbooks": (
        "workbook_id bigint, file_type_id int, stored_file_name string, file_name string, source_path string, "
        "location string, sha256 string, content binary"
    ),
    "quarantine": (
        "workbook_id bigint, file_type_id int, source_path string, item_type string, row_no int, company string, "
        "name string, reason string, cost double, event_id bigint, item_id bigint"
    ),
    "recovered_costs": (
        "workbook_id bigint, item_type string, row_no int, company string, cost double, item_id bigint, cost_id bigint"
    ),
    "mod_lines": (
        "workbook_id bigint, item_type string, row_no int, is_item boolean, item_no string, name string, "
        "deliv_name string, company string, cost double, reason string, event_id bigint, sub_id bigint, "
        "item_id bigint, company_id bigint, cost_id bigint"
    ),
    "loaded_mods": (
        "workbook_id bigint, file_name string, n_items bigint, n_deliverables bigint, stored_cost double, "
        "rejected_cost double, file_id bigint, event_id bigint, digest string"
    ),
    "loaded_rate_sheets": (
        "workbook_id bigint, company_id bigint, effect_date date, file_name string, n_stored bigint, "
        "rate_sum double, n_rejected bigint, file_id bigint, digest string"
    ),
    "replacements": (
        "workbook_id bigint, kind string, n_removed bigint, n_added bigint, old_amount double, new_amount double, "
        "n_items_removed bigint, subject string, digest string"
    ),
    "merge_log": "table_name string, item_type string, row_id bigint, action string, target_id bigint",
    "merged_rows": "table_name string, row_id bigint, row_json string",
}

# A load publishes tables in this order, so old rows are deleted before their replacements are inserted.
TABLES = WORKBOOK_TABLES | HISTORY_TABLES | STORE_TABLES | AUDIT_TABLES


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a DDL schema string in the format used above into a mapping of column name to type."""
    return dict(column.split(" ") for column in schema.split(", "))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` by name, in schema order, and cast them to the declared types."""
    return df.selectExpr(
        *(
            f"CAST({name} AS {dtype}) AS {name}"
            for name, dtype in parse_column_types(schema).items()
        )
    )


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Monetary values are computed as decimals and cast only in the final result."""
    decimal_columns = [name for name, dtype in df.dtypes if dtype.startswith("decimal")]
    return df.selectExpr(
        *(
            f"double({name}) AS {name}" if name in decimal_columns else name
            for name in df.columns
        )
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    columns = (
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in parse_column_types(schema).items()
    )
    return spark.range(1).selectExpr(*columns).filter("false")
