"""Test workbook extraction rules against manually calculated results."""

from dataclasses import replace
from datetime import date

import pytest

from sheetledger.extract.labor import LaborSheets
from sheetledger.extract.mods import (
    extract_expense_lines,
    mod_headers,
    extract_subtask_lines,
    extract_travel_lines,
)
from sheetledger.extract.rates import (
    extract_level_rates,
    resolve_rate_headers,
    extract_staff_rate_lines,
)
from sheetledger.extract.validation import ExtractedMods
from sheetledger.layout import MOD_LAYOUT, Block
from tests.builders import COMPANIES, RATES, cells, grid, rate_sheet, sample_mod, table
from tests.comparison import assert_rows


def summary(spark, workbook) -> dict[int, tuple]:
    rows = LaborSheets.from_cells(cells(spark, {1: workbook})).summary.collect()
    return {
        row.row_no: (row.work_no, row.staff_hours, row.staff_cost, row.company_cost)
        for row in rows
    }


def test_extracts_mod_header_and_line_items(spark):
    mod = cells(spark, {1: sample_mod()})
    period = date(2019, 10, 1), date(2020, 9, 30)
    assert_rows(
        mod_headers(mod),
        [(1, "ok", "015", "7", "2", "Soil Study", *period, "MOD2_015-7")],
    )
    assert_rows(
        extract_subtask_lines(mod), [(1, 7, 1, "Field work"), (1, 9, 2, "Reporting")]
    )
    assert_rows(
        extract_travel_lines(mod),
        [
            (1, 23, "1.1", 1, "Alder", "Site visit", 850.25),
            (1, 24, "2.1", 2, "Ghost", "Hearing", 300),
            (1, 26, "9.1", 9, "Birch", "Extra trip", 40),
        ],
    )
    assert_rows(
        extract_expense_lines(mod),
        [
            (1, 19, "1.1", 1, "Birch", "Driller's tape", 120),
            (1, 20, "2.1", 2, "Alder", "Printing", 0),
        ],
    )


def test_labor_summary(spark):
    assert summary(spark, sample_mod()) == {
        11: (
            "1.1",
            {"p1": 10, "p2": 4, "p3": 3},
            {"p1": 1000, "p2": 322, "p3": 360},
            {"Alder": 1322, "Birch": 360},
        ),
        12: (
            "1.2",
            {"p1": 0, "p4": 2, "p5": 6},
            {"p1": 0, "p4": 100},
            {"Alder": 0, "Ghost": 100},
        ),
        14: ("2.1", {"p3": 2.5}, {"p3": 300}, {"Birch": 300}),
        15: ("2.9", {}, {}, {}),
    }


@pytest.mark.parametrize(
    ("second_name", "hours"), [("p1", {"p1": 4, "p3": 3}), (None, {"p1": 10, "p3": 3})]
)
def test_company_cost_includes_duplicate_and_blank_staff_names(
    spark, second_name, hours
):
    _, staff_hours, _, company_cost = summary(
        spark, sample_mod(labor={"G8": second_name})
    )[11]
    assert (staff_hours, company_cost) == (hours, {"Alder": 1322, "Birch": 360})


def test_staff_columns_have_no_limit(spark):
    overrides = {
        "K8": None,
        "XFC7": "Cedar",
        "XFC8": "p7",
        "XFC9": 10,
        "XFC11": 2,
        "XFD8": "-",
    }
    assert summary(spark, sample_mod(labor=overrides))[11][3] == {
        "Alder": 1322 + 5 * 999,
        "Birch": 360,
        "Cedar": 20,
    }


def test_mod_validation_reports_first_error(spark):
    cases = [
        ("ok", sample_mod()),
        (
            "ok",
            sample_mod(
                labor={"L9": "TBD", "F13": "TBD", "F16": "TBD", "E11": "TBD"},
                travel={"U23": "TBD"},
            ),
        ),
        (
            "bad_header",
            sample_mod(setup={"C3": "10/01/2019 to 09/30/2020"}, labor={"K8": None}),
        ),
        ("bad_header", sample_mod(setup={"C3": "02/30/19 to 09/30/20"})),
        ("bad_header", sample_mod("Task Order 7: Soil Study")),
        ("missing_marker", sample_mod(labor={"K8": None}, travel={"A23": "1a"})),
        ("missing_marker", sample_mod(labor={"C19": None})),
        ("bad_number", sample_mod(labor={"B11": "1.2.1"})),
        ("bad_number", sample_mod(labor={"J9": "$80"})),
        ("bad_number", sample_mod(labor={"F7": None, "F11": "ten"})),
        ("bad_number", sample_mod(expenses={"A19": "1a"})),
    ]
    validated = ExtractedMods.from_cells(
        cells(spark, {n: workbook for n, (_, workbook) in enumerate(cases)})
    ).checked()
    assert_rows(
        validated.select("workbook_id", "status"),
        [(n, status) for n, (status, _) in enumerate(cases)],
    )


def test_extraction_supports_custom_layout(spark):
    layout = replace(
        MOD_LAYOUT,
        travel=Block(
            "Crew's trips", 2, {"number": 4, "company": 3, "name": 2, "cost": 1}
        ),
    )
    workbook = {
        "Crew's trips": grid(
            "ABCD",
            {1: ["Cost", "Trip", "Who", "No."], 2: [12.5, "Visit", "Alder", 3.1]},
        )
    }
    assert_rows(
        extract_travel_lines(cells(spark, {1: workbook}), layout),
        [(1, 2, "3.1", 3, "Alder", "Visit", 12.5)],
    )


def test_rate_headers(spark):
    headers = [
        ("Alder", "10/01/19"),
        ("alder", "10/01/19"),
        ("Elm", "01/01/69"),
        ("Alder", "10/01/2019"),
    ]
    sheets = cells(spark, {n: rate_sheet(*header) for n, header in enumerate(headers)})
    assert_rows(
        resolve_rate_headers(sheets, table(spark, "companies", COMPANIES)),
        [
            (0, "ok", "Alder", date(2019, 10, 1), 1, "ALD-191001.xlsx"),
            (1, "unknown_company", "alder", date(2019, 10, 1), None, None),
            (2, "ambiguous_company", "Elm", date(1969, 1, 1), None, None),
            (3, "bad_header", None, None, None, None),
        ],
    )


def test_rate_lines(spark):
    sheet = rate_sheet(
        "Alder",
        "10/01/19",
        ("p1", "Lead", 100),
        ("p2", None, 55),
        ("p3", "Lead", "TBD"),
    )
    sheet[RATES] |= grid(
        "DE", {7: ["Level", "Rate"], 8: ["Lead", 100], 11: ["Junior", 80.5]}
    )
    assert_rows(
        extract_staff_rate_lines(cells(spark, {1: sheet})),
        [(1, 10, "p1", "Lead", 100), (1, 12, "p3", "Lead", None)],
    )
    assert_rows(
        extract_level_rates(cells(spark, {1: sheet})),
        [(1, 8, "Lead", 100), (1, 11, "Junior", 80.5)],
    )
