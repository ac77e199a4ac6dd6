"""Rearranged workbooks read exactly as they did before. All rearrangements here are made up for the tests."""

import random
from collections import Counter

import pytest

from sheetledger.extract.drift import Repairs, infer_captions
from sheetledger.layout import MOD_LAYOUT, RATE_LAYOUT
from sheetledger.plans.mod_load import load_mods
from sheetledger.plans.repaired_load import load_repaired
from tests.builders import cell_rows, position, rate_sheet, sample_mod, table
from tests.comparison import assert_rows
from tests.stores import new_store

CAPTIONS = {
    "Task Order Setup": {
        "B1": "Task order",
        "B2": "Project",
        "B3": "Period",
        "B6": "No.",
        "C6": "Subtask",
    },
    "Labor Hours and Deliverables": {
        "B6": "Item",
        "C6": "Work",
        "D6": "Deliverable",
        "E7": "Company",
        "E8": "Person",
    },
    "Travel": {"A22": "Item", "B22": "Company", "D22": "Purpose", "U22": "Cost"},
    "Expenses": {"A18": "Item", "B18": "Company", "D18": "What", "G18": "Cost"},
    "Rates": {"D7": "Level", "E7": "Rate", "A9": "Person", "B9": "Level", "C9": "Rate"},
}
CAPTION_ROWS = [
    (sheet, text, *position(cell))
    for sheet, texts in CAPTIONS.items()
    for cell, text in texts.items()
]
SHEET = rate_sheet("Alder", "01/01/20", ("p1", "Lead", 100), ("Person", "Aide", 50))


def build_captioned_cells(workbook_id: int, workbook: dict) -> list[tuple]:
    return cell_rows(
        {
            workbook_id: {
                sheet: {**values, **CAPTIONS[sheet]}
                for sheet, values in workbook.items()
            }
        }
    )


def apply_layout_drift(rows: list[tuple], rng: random.Random) -> list[tuple]:
    """For each sheet, repeat the captions below the data, insert a remarks column and apply a random offset."""
    drifted_rows = []
    for workbook_id, sheet in sorted({row[:2] for row in rows}):
        cells = {row[2:4]: row[4] for row in rows if row[:2] == (workbook_id, sheet)}
        caption_cells = {position(cell): text for cell, text in CAPTIONS[sheet].items()}
        cells |= {
            (row + 500, column): text for (row, column), text in caption_cells.items()
        }
        new_col = rng.choice(sorted({column for _, column in caption_cells})[1:])
        cells = {
            (row, column + (column >= new_col)): text
            for (row, column), text in cells.items()
        } | {(30, new_col): "remark"}
        row_offset, col_offset = (
            rng.randint(1 - min(pos[axis] for pos in cells), 40) for axis in (0, 1)
        )
        drifted_rows += [
            (workbook_id, sheet, row + row_offset, column + col_offset, text)
            for (row, column), text in cells.items()
        ]
    return drifted_rows


@pytest.fixture(scope="module")
def captions(spark):
    return table(
        spark, "sheet string, value string, home_row int, home_col int", CAPTION_ROWS
    )


def test_infer_captions_excludes_titles_and_common_values(spark):
    titled_sheet = {"Rates": SHEET["Rates"] | {"A1": "Billing rates"}}
    rows = [
        row
        for n in range(9)
        for row in build_captioned_cells(n, sample_mod() | titled_sheet)
    ]
    rows += apply_layout_drift(build_captioned_cells(9, sample_mod()), random.Random(1))
    regions = MOD_LAYOUT.regions + RATE_LAYOUT.regions
    assert_rows(
        infer_captions(table(spark, "sheet_cells", rows), regions), CAPTION_ROWS
    )


def test_repairs_restore_original_cell_positions(spark, large_input_plans, captions):
    rows = [
        row
        for n in range(30)
        for row in build_captioned_cells(n, sample_mod() if n % 2 else SHEET)
    ]
    notes = [(1, "Notes", 3, 3, "Item"), (1, "Notes", 3, 4, None)]
    drifted = table(
        spark, "sheet_cells", 2 * apply_layout_drift(rows, random.Random(2)) + notes
    )
    repairs = Repairs.find(drifted, captions)
    assert Counter(map(tuple, repairs.apply(drifted).collect())) == Counter(
        2 * rows + notes
    )
    assert_rows(
        repairs.sheets.select(
            "n_inserted_columns", "n_lost_captions", "is_clear"
        ).distinct(),
        [(1, 0, True)],
    )


def test_sheet_is_clear_only_when_captions_are_unambiguous(spark, captions):
    sheets = {
        1: {"B20": "ITEM", "C20": "Firm", "E20": " What\u00a0", "H20": "Cost:"},
        2: {"A18": "Item", "B18": "Company", "H18": "Cost"},
        3: {"A18": "Company", "B18": "Item", "D18": "What", "G18": "Cost"},
        4: {"A18": "Item", "A19": 1.1},
        5: {"A18": "Item", "A40": "Item", "B40": "Company"},
    }
    cells = table(
        spark,
        "sheet_cells",
        cell_rows({n: {"Expenses": sheet} for n, sheet in sheets.items()}),
    )
    sheet_repairs = Repairs.find(cells, captions).sheets
    assert_rows(
        sheet_repairs.select(
            "workbook_id", "row_offset", "n_lost_captions", "is_clear"
        ),
        [
            (1, 2, 1, True),
            (2, 0, 1, False),
            (3, 0, 0, False),
            (4, None, 4, False),
            (5, 22, 2, False),
        ],
    )


def test_block_without_captions_is_aligned_only_when_row_width_matches_template(
    spark, captions
):
    base_sheet = {
        "A1": "Other costs",
        "C9": 1.1,
        "D9": "Alder",
        "F9": "Boat",
        "H9": 20,
        "I9": 40,
    }
    sheets = {
        1: base_sheet,
        2: base_sheet | {"J9": 80},
        3: base_sheet | {"D10": 1.2, "J10": 5},
    }
    cells = table(
        spark,
        "sheet_cells",
        cell_rows({n: {"Expenses": sheet} for n, sheet in sheets.items()}),
    )
    repairs = Repairs.find(cells, captions, [MOD_LAYOUT.expenses])
    assert_rows(
        repairs.sheets.filter("is_clear").select(
            "workbook_id", "row_offset", "col_offset"
        ),
        [(1, -10, 2)],
    )
    expected = {"A19": 1.1, "B19": "Alder", "D19": "Boat", "F19": 20, "G19": 40}
    assert_rows(
        repairs.apply(cells).filter("workbook_id = 1"),
        cell_rows({1: {"Expenses": expected}}),
    )


def test_drifted_mod_stores_same_rows_as_original(spark, tmp_path, captions):
    original = build_captioned_cells(1, sample_mod())
    uncaptioned = cell_rows({2: sample_mod("TO 7 Mod 3: No captions")})
    baseline_store, repaired_store = (
        new_store(spark, tmp_path / name) for name in ("plain", "repaired")
    )
    load_mods(table(spark, "sheet_cells", original), baseline_store)
    drifted = table(
        spark,
        "sheet_cells",
        apply_layout_drift(original, random.Random(3)) + uncaptioned,
    )
    outcomes = load_repaired(drifted, repaired_store, MOD_LAYOUT, captions).select(
        "workbook_id", "status", "repaired"
    )
    assert_rows(outcomes, [(1, "loaded", True), (2, "unclear_layout", False)])
    assert_rows(
        repaired_store.read("quarantine").filter("workbook_id = 2").select("reason"),
        [("unclear_layout",)],
    )
    for name in (
        "budget_events",
        "project_subtasks",
        "project_items",
        "deliverables",
        "budget_costs",
    ):
        assert (
            Counter(repaired_store.read(name).collect())
            == Counter(baseline_store.read(name).collect())
            != Counter()
        )


def test_drifted_rate_sheet_loads_and_original_is_flagged_as_duplicate(
    spark, tmp_path, captions
):
    store = new_store(spark, tmp_path)
    cells = table(
        spark,
        "sheet_cells",
        apply_layout_drift(build_captioned_cells(1, SHEET), random.Random(4))
        + build_captioned_cells(2, SHEET),
    )
    outcomes = load_repaired(cells, store, RATE_LAYOUT, captions).select(
        "workbook_id", "status", "repaired"
    )
    assert_rows(outcomes, [(1, "loaded", True), (2, "duplicate_rate_sheet", False)])
    stored_rates = store.read("staff_rates").select("name", "level", "rate")
    assert_rows(stored_rates, [("p1", "Lead", 100), ("Person", "Aide", 50)])
