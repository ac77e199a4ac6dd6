"""Test reports and audits on a small synthetic dataset against manually calculated expected results."""

from datetime import date

import pytest

from sheetledger.catalog import build_catalog
from tests.builders import (
    CLASSES,
    COMPANIES,
    RATES,
    SETUP,
    cell_rows,
    grid,
    rate_sheet,
    sample_mod,
    write_tables,
)
from tests.comparison import assert_rows

Y18 = date(2018, 1, 1)
Y20 = date(2020, 1, 1)
Y22 = date(2022, 1, 1)
END_18 = date(2018, 12, 31)
END_19 = date(2019, 12, 31)
MID_21 = date(2021, 7, 1)
END_21 = date(2021, 12, 31)
END_23 = date(2023, 12, 31)
FEBRUARY = date(2020, 2, 1)
MOD_START = date(2020, 1, 22)

MOD = sample_mod(
    setup={"C3": "Period 01/22/20 to 02/10/20"},
    labor={"F8": "Ann", "G8": "Bo", "H8": "Cy", "F10": 2},
    travel={"B24": "Aldr "},
)
STAFF_ROWS = [
    ("a", "Lead", 100.0000001),
    ("b", "Lead", 90),
    ("c", "lead", 5),
    ("d", "Lead", "TBD"),
]
STAFF_RATE_SHEET = rate_sheet("Alder", "01/01/20", *STAFF_ROWS)
HOURS_BY_COMPANY = {
    "Alder": {"Ann": 10, "Bo": 4},
    "Birch": {"Cy": 5.5, "p5": 6},
    "Ghost": {"p4": 2},
}
HEADER_CELLS = {
    "C1": "TO 8 Mod 1: Drilling",
    "C2": "Project 015",
    "C3": "01/01/20 to 01/02/20",
    "A9": "1.1",
}

INPUT_TABLES = {
    "companies": COMPANIES,
    "company_classes": CLASSES,
    "stored_files": [(1, 1, "first", None), (2, 1, "second", None)],
    "staff_rates": [
        (1, "Ann", "Lead", 100, 1, Y18, 1),
        (2, "Ann", "Lead", 100, 1, Y20, 2),
        (3, "Ann", "Lead", 999, 1, Y22, 2),
        (4, "Ann", "Lead", 110, 1, Y22, 2),
        (5, "Bo", "Staff", 50, 1, Y18, 1),
        (6, "Bo", "Staff", 40, 1, Y20, 2),
        (7, "Cy", "Staff", 60, 1, Y20, 2),
        (8, "Cy", "Lead", 90, 1, Y22, 2),
        (9, "Cy", "Lead", 30, 2, Y22, 1),
        (10, "Di", "Lead", 120, 4, Y22, 1),
        (11, None, None, 1, 1, Y18, 1),
    ],
    "budget_events": [
        (1, "015", "7", MOD_START, date(2020, 2, 10), "10", None, "mod"),
        (2, "015", "7", date(2020, 1, 2), date(2020, 1, 21), "9", None, "mod"),
        (3, "015", "7", date(2020, 3, 1), date(2020, 3, 31), "11", None, "mod"),
        (4, "016", "7", date(2020, 5, 1), date(2020, 4, 1), "x", None, "mod"),
    ],
    "project_tasks": [(1, "7", "015", "Soil", True)],
    "project_subtasks": [(1, 1, "Field", True, 1)],
    "project_items": [
        *((item_id, "work", "1.1", "Sampling", True, 1) for item_id in (1, 2, 3)),
        (1, "travel", "1.2", "Visit", True, 9),
        (1, "expense", "1.3", "Tape", True, 1),
        (2, "expense", None, "Ink", True, 1),
    ],
    "deliverables": [
        (1, "Log", True, 1, None, "work"),
        (2, "Visit", True, 1, False, "travel"),
        (3, "Done", True, 2, True, "work"),
        (4, "Lost", True, 9, False, "work"),
    ],
    "budget_costs": [
        (1, "work", 1, 1, 100, 2),
        (2, "travel", 1, 2, 20, 2),
        (3, "work", 2, 1, 150, 1),
        (4, "work", 2, 4, -10, 1),
        (5, "expense", 1, 1, 60, 1),
        (6, "expense", 2, 1, None, 1),
        (7, "work", 8, None, 5, 4),
        (8, "work", 1, 1, 7, 99),
    ],
    "sheet_cells": cell_rows(
        {
            1: MOD,
            2: {
                RATES: STAFF_RATE_SHEET[RATES]
                | grid("DE", {8: ["Lead", 100], 9: ["Lead", 90]})
            },
            3: {SETUP: HEADER_CELLS},
            4: {SETUP: HEADER_CELLS | {"B9": "N/A"}},
            5: {SETUP: HEADER_CELLS | {"A9": "1.10"}, "Notes": {"A1": "resent"}},
        }
    ),
}

EXPECTED_TABLES = {
    "rates_as_of": [
        (END_18, "Ann", "Lead", "Alder", 100, "Prime", "first", Y18),
        (END_18, "Bo", "Staff", "Alder", 50, "Prime", "first", Y18),
        (MID_21, "Ann", "Lead", "Alder", 100, "Prime", "second", Y20),
        (MID_21, "Bo", "Staff", "Alder", 40, "Prime", "second", Y20),
        (MID_21, "Cy", "Staff", "Alder", 60, "Prime", "second", Y20),
        (END_23, "Ann", "Lead", "Alder", 999, "Prime", "second", Y22),
        (END_23, "Ann", "Lead", "Alder", 110, "Prime", "second", Y22),
        (END_23, "Bo", "Staff", "Alder", 40, "Prime", "second", Y20),
        (END_23, "Cy", "Lead", "Alder", 90, "Prime", "second", Y22),
        (END_23, "Cy", "Lead", "Birch", 30, "Small", "first", Y22),
    ],
    "rate_report_warnings": [
        ("Ann", Y22, True, False, False, False),
        ("Bo", Y20, False, False, False, True),
        ("Cy", Y22, True, False, True, False),
        ("Di", Y22, False, True, False, False),
    ],
    "rate_periods": [
        (1, "Ann", Y18, END_21, "Lead", 100, 2),
        (1, "Ann", Y22, None, "Lead", 110, 1),
        (1, "Bo", Y18, END_19, "Staff", 50, 1),
        (1, "Bo", Y20, None, "Staff", 40, 1),
        (1, "Cy", Y20, END_21, "Staff", 60, 1),
        (1, "Cy", Y22, None, "Lead", 90, 1),
        (2, "Cy", Y22, None, "Lead", 30, 1),
        (4, "Di", Y22, None, "Lead", 120, 1),
    ],
    "rate_sheet_changes": [
        (1, Y20, "Bo", Y18, "rate_changed", "Staff", "Staff", 50, 40),
        (1, Y20, "Cy", Y18, "joined", None, "Staff", None, 60),
        (1, Y22, "Ann", Y20, "rate_changed", "Lead", "Lead", 100, 110),
        (1, Y22, "Bo", Y20, "left", "Staff", None, 40, None),
        (1, Y22, "Cy", Y20, "level_changed", "Staff", "Lead", 60, 90),
    ],
    "rate_escalation": [
        (1, Y20, Y18, 2, 0, 1, 0.9, 1),
        (1, Y22, Y20, 1, 1, 0, 1.1, 1.1),
    ],
    "rate_outliers": [
        (3, "Ann", "Lead", 2022, 999, 110, 5),
        (9, "Cy", "Lead", 2022, 30, 110, 5),
    ],
    "mod_company_budget": [
        (1, 1, "015", "7", "10", "Alder", "Prime", 150, 0, 60, 210),
        (1, 4, "015", "7", "10", "Dune", None, -10, 0, 0, -10),
        (2, 1, "015", "7", "9", "Alder", "Prime", 100, 0, 0, 100),
        (2, 2, "015", "7", "9", "Birch", "Small", 0, 20, 0, 20),
        (4, None, "016", "7", "x", None, None, 5, 0, 0, 5),
    ],
    "class_participation": [
        ("015", 1, "Prime", 1, 310, 310 / 320),
        ("015", 2, "Small", 1, 20, 20 / 320),
        ("015", None, None, 1, -10, -10 / 320),
        ("016", None, None, 0, 5, 1),
    ],
    "deliverable_register": [
        (1, "Log", "work", "1.1", 1, "7", "015", 2, 107),
        (2, "Visit", "travel", "1.2", None, None, None, 1, 20),
        (4, "Lost", "work", None, None, None, None, 0, None),
    ],
    "top_cost_items": [
        ("015", "work", 2, "1.1", "Sampling", 140, 1),
        ("015", "work", 1, "1.1", "Sampling", 100, 2),
        ("015", "expense", 1, "1.3", "Tape", 60, 3),
        ("015", "travel", 1, "1.2", "Visit", 20, 4),
        ("016", "work", 8, None, None, 5, 1),
    ],
    "task_budget_history": [
        (2, "015", "7", "9", 1, False, 120, 120, None),
        (1, "015", "7", "10", 2, False, 200, 320, 80),
        (3, "015", "7", "11", 3, True, 0, 320, -200),
    ],
    "mod_item_changes": [
        (1, "work", "1.1", 2, "repriced", 100, 140),
        (1, "travel", "1.2", 2, "removed", 20, None),
        (1, "expense", "1.3", 2, "added", None, 60),
        (3, "work", "1.1", 1, "removed", 140, None),
        (3, "expense", "1.3", 1, "removed", 60, None),
    ],
    "monthly_budget": [("015", Y20, 2, 220), ("015", FEBRUARY, 1, 100)],
    "task_funded_periods": [
        ("015", "7", date(2020, 1, 2), date(2020, 2, 10), 2, None),
        ("015", "7", date(2020, 3, 1), date(2020, 3, 31), 1, 19),
    ],
    "uncosted_items": [
        ("work", 3, 1, "1.1", "Sampling", 1),
        ("expense", 2, 1, None, "Ink", None),
    ],
    "labor_rate_audit": [
        (1, 6, "Alder", "Ann", MOD_START, 100, Y20, 100, "match"),
        (1, 7, "Alder", "Bo", MOD_START, 80.5, Y20, 40, "above"),
        (1, 8, "Birch", "Cy", MOD_START, 120, None, None, "no_rate"),
        (1, 9, "Ghost", "p4", MOD_START, 50, None, None, "no_rate"),
    ],
    "reprice_labor": [
        (1, "Alder", 14, 1322, 1260, 0),
        (1, "Birch", 5.5, 660, 165, 0),
        (1, "Ghost", 2, 100, 100, 2),
    ],
    "level_rate_check": [
        (2, 10, "a", "Lead", 100.0000001, 100, "match"),
        (2, 11, "b", "Lead", 90, 100, "below"),
        (2, 12, "c", "lead", 5, None, "no_level_rate"),
    ],
    "labor_total_check": [(1, 10, "1.0", 0, 2, True), (1, 15, "2.9", 1, 0, False)],
    "staff_monthly_hours": [
        (company, staff, month, 1, hours / 2)
        for company, hours_by_staff in HOURS_BY_COMPANY.items()
        for staff, hours in hours_by_staff.items()
        for month in (Y20, FEBRUARY)
    ],
    "duplicate_workbooks": [
        (1, 1, 1, 10 + 18 + 34 + 15 + 10),
        (2, 2, 1, 18),
        (3, 3, 2, 4),
        (4, 3, 2, 4),
        (5, 5, 1, 5),
    ],
    "resent_mod_changes": [
        (5, SETUP, 9, 1, 3, "1.1", "1.10"),
        (5, "Notes", 1, 1, 3, None, "resent"),
    ],
    "company_name_suggestions": [
        ("Aldr ", 1, 1, "Alder", 1),
        ("Ghost", 1, None, None, None),
    ],
    "recoverable_costs": [
        ("Aldr ", 1, 1, 300, 1, "Alder", 1),
        ("Ghost", 1, 1, 100, None, None, None),
    ],
}


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED_TABLES)
def test_output_matches_expected_rows(spark, example, name):
    assert_rows(build_catalog()[name](spark, example), EXPECTED_TABLES[name])
