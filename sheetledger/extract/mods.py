"""Extract headers, subtasks, travel and expenses from task-order modifications ("mods")."""

from pyspark.sql import DataFrame

from sheetledger.functions.cells import (
    format_item_number,
    number,
    parse_subtask_number,
    parse_integer,
)
from sheetledger.functions.dates import extract_date_token, parse_short_date
from sheetledger.functions.text import (
    extract_digits,
    extract_labelled_value,
    mod_file_name,
    extract_project_number,
)
from sheetledger.layout import MOD_LAYOUT, ModLayout
from sheetledger.operators.sheets import read_region

HEADER_FIELDS = ["proj_no", "task_no", "event_no", "name", "start_date", "end_date"]
LINE_KEY = ["workbook_id", "item_type", "row_no"]
LINE_FIELDS = ["number", "company", "name", "cost"]

# The template's placeholder name for unused subtask rows.
SUBTASK_PLACEHOLDER = "."


def mod_headers(cells: DataFrame, layout: ModLayout = MOD_LAYOUT) -> DataFrame:
    """Return one row per mod with its project, task and mod numbers, name, period and canonical file name."""
    return parse_headers(read_region(cells, layout.header))


def extract_subtask_lines(
    cells: DataFrame, layout: ModLayout = MOD_LAYOUT
) -> DataFrame:
    """Extract the subtasks declared in each mod."""
    return parse_subtasks(read_region(cells, layout.subtasks))


def extract_travel_lines(cells: DataFrame, layout: ModLayout = MOD_LAYOUT) -> DataFrame:
    """Extract the complete travel lines. The cost is read as stated, not recomputed from its components."""
    return parse_cost_lines(read_region(cells, layout.travel)).withColumnRenamed(
        "item_no", "travel_no"
    )


def extract_expense_lines(
    cells: DataFrame, layout: ModLayout = MOD_LAYOUT
) -> DataFrame:
    """Extract the complete expense lines. The cost is read as stated, not recomputed from its components."""
    return parse_cost_lines(read_region(cells, layout.expenses)).withColumnRenamed(
        "item_no", "expense_no"
    )


def parse_headers(raw_headers: DataFrame) -> DataFrame:
    """Parse a title like ``Task Order 7 Mod 2: Soil sampling``, a project ending in three digits, and a period.

    If any field is missing or a date is invalid, ``status`` is ``bad_header`` and all fields are null;
    otherwise it is ``ok``.
    """
    parsed = raw_headers.withColumns(
        {
            "proj_no": extract_project_number("project"),
            "task_no": extract_digits("title", 0),
            "event_no": extract_digits("title", 1),
            "name": extract_labelled_value("title"),
            "start_date": extract_date_token("period", 0),
            "end_date": extract_date_token("period", 1),
        }
    ).withColumns(
        {
            "start_date": parse_short_date("start_date"),
            "end_date": parse_short_date("end_date"),
        }
    )
    is_complete = " AND ".join(f"{field} IS NOT NULL" for field in HEADER_FIELDS)
    return parsed.selectExpr(
        "workbook_id",
        f"IF({is_complete}, 'ok', 'bad_header') AS status",
        *(f"IF({is_complete}, {field}, NULL) AS {field}" for field in HEADER_FIELDS),
    ).withColumn("stored_file_name", mod_file_name("proj_no", "task_no", "event_no"))


def parse_subtasks(raw_subtasks: DataFrame) -> DataFrame:
    """Parse rows with a number and a non-placeholder name. ``sub_no`` is null unless the number is an integer."""
    return raw_subtasks.filter(
        f"number IS NOT NULL AND name != '{SUBTASK_PLACEHOLDER}'"
    ).select("workbook_id", "row_no", parse_integer("number").alias("sub_no"), "name")


def parse_cost_lines(raw_lines: DataFrame) -> DataFrame:
    """Drop travel or expense rows with missing fields, then parse the item number and cost.

    Completeness is checked on the raw strings, so a line with a non-numeric cost is kept with a null ``cost``,
    whereas a line with a blank cost is dropped.
    """
    return raw_lines.dropna(subset=LINE_FIELDS).select(
        *(column for column in raw_lines.columns if column not in LINE_FIELDS),
        format_item_number("number").alias("item_no"),
        parse_subtask_number("number").alias("sub_no"),
        "company",
        "name",
        number("cost").alias("cost"),
    )
