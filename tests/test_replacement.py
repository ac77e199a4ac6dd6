from datetime import date

import pytest

from sheetledger.cli import main
from sheetledger.plans.mod_load import load_mods
from sheetledger.plans.rate_load import load_rate_sheets
from sheetledger.plans.recovery import CORRECTIONS_SCHEMA, recover_costs
from sheetledger.plans.replacement import replace_workbooks
from sheetledger.schemas import HISTORY_LOGS
from tests.builders import cells, rate_sheet, sample_mod, table, write_files
from tests.comparison import assert_rows, get_query_plan
from tests.stores import SimulatedCrash, CrashingStore, snapshot_store, new_store

DAY = date(2020, 1, 1)
# Mod 2 was loaded twice. Items 2 and 3 also have costs from mods 1 and 3 respectively, and item 4 is missing.
STORED_ROWS = {
    "budget_events": [
        (n, "015", "7", DAY, DAY, mod, None, "mod") for n, mod in enumerate("1232", 1)
    ],
    "project_items": [(n, "work", "1.1", "Old", True, None) for n in (1, 2, 3, 5)]
    + [(1, "travel", *[None] * 4)],
    "deliverables": [(10 + n, "Old", True, n, False, "work") for n in (1, 2, 4, 5)],
    "budget_costs": [
        (20, "work", 1, 1, 100, 2),
        (21, "work", 1, 1, 100, 4),
        (22, "work", 2, 1, 5, 2),
        (23, "work", 2, 1, 7, 1),
        (24, "work", 3, 1, None, 2),
        (25, "work", 3, 1, 9, 3),
        (9000, "work", 4, 1, 1, 2),
    ],
    "staff_rates": [
        (30, "p1", "Lead", 10, 1, DAY, None),
        (31, "p2", "Lead", None, 1, DAY, None),
        (32, "p1", "Lead", 8, 1, date(2019, 1, 1), None),
        (33, "p3", "Lead", 9, 2, DAY, None),
    ],
}
WORKBOOKS = {
    1: sample_mod(labor={"F11": 99}),
    2: sample_mod(),
    3: sample_mod(labor={"F11": "ten"}),
    4: sample_mod("TO 7 Mod 3: More")
    | rate_sheet("Alder", "01/01/20", ("p1", "Lead", 100), ("p4", "Staff", "TBD")),
    5: sample_mod("TO 7 Mod 9: New")
    | rate_sheet("Cedar", "01/01/20", ("p5", "Lead", 1)),
    6: rate_sheet("Birch", "01/01/20", ("p3", "Lead", "TBD")),
}
EXPECTED_REPORT = [
    (2, "mod", 5, 7, 206, 2952.25, 2),
    (4, "mod", 1, 7, 9, 2952.25, 1),
    (4, "rate_sheet", 2, 1, 10, 100, 0),
]


@pytest.fixture(scope="module")
def replaced(spark, tmp_path_factory):
    store = new_store(spark, tmp_path_factory.mktemp("replaced"), **STORED_ROWS)
    assert_rows(replace_workbooks(cells(spark, WORKBOOKS), store.path), EXPECTED_REPORT)
    return store


@pytest.fixture(scope="module")
def after_one_run(replaced):
    return snapshot_store(replaced)


def test_replaced_rows_move_to_history_and_other_rows_are_unchanged(replaced):
    expected_replacements = {
        "budget_events": {2: 2, 4: 2, 3: 4},
        "budget_costs": {20: 2, 21: 2, 22: 2, 24: 2, 9000: 2, 25: 4},
        "project_items": {1: 2, 3: 2},
        "deliverables": {11: 2, 14: 2},
        "staff_rates": {30: 4, 31: 4},
    }
    for name, replaced_by in expected_replacements.items():
        removed = [
            row
            for row in STORED_ROWS[name]
            if row[0] in replaced_by and row[1] != "travel"
        ]
        assert_rows(
            replaced.read(HISTORY_LOGS[name].table),
            [(*row, replaced_by[row[0]]) for row in removed],
        )
        retained = [row for row in replaced.read(name).collect() if row[0] <= 9000]
        assert_rows(retained, [row for row in STORED_ROWS[name] if row not in removed])
    assert_rows(
        replaced.read("stored_files").select("file_name"),
        [("ALD-200101",), ("MOD2_015-7",), ("MOD3_015-7",)],
    )
    assert_rows(
        replaced.read("quarantine").groupBy("workbook_id").count(), [(2, 3), (4, 4)]
    )


@pytest.mark.parametrize("n_tables", [1, 8])
def test_rerun_after_crash_matches_clean_run(spark, after_one_run, tmp_path, n_tables):
    store = new_store(spark, tmp_path, **STORED_ROWS)
    with pytest.raises(SimulatedCrash):
        replace_workbooks(cells(spark, WORKBOOKS), CrashingStore(store, n_tables))
    assert (
        store.read("budget_costs")
        .join(store.read("budget_events"), "event_id", "anti")
        .isEmpty()
    )
    assert_rows(replace_workbooks(cells(spark, WORKBOOKS), store), EXPECTED_REPORT)
    assert snapshot_store(store) == after_one_run


def test_compaction_drops_replaced_rows_but_preserves_history(
    replaced, after_one_run, tmp_path
):
    compacted = replaced.compact_into(tmp_path)
    assert snapshot_store(compacted) == after_one_run
    assert "Join" not in get_query_plan(compacted.read("budget_costs"))


def test_correction_is_superseded_only_by_newer_workbook(spark, replaced):
    store = replaced.fork()
    batch = {1: sample_mod("TO 7 Mod 3: Stale"), 7: sample_mod(travel={"B24": "Birch"})}
    assert_rows(
        replace_workbooks(cells(spark, batch), store),
        [(7, "mod", 7, 8, 2952.25, 3252.25, 6)],
    )
    recover_costs(table(spark, CORRECTIONS_SCHEMA, [("Ghost", 1)]), store)
    assert_rows(
        store.read("recovered_costs").groupBy("workbook_id").count(), [(4, 2), (7, 1)]
    )
    assert (
        store.read("budget_costs")
        .join(store.read("budget_events"), "event_id", "anti")
        .isEmpty()
    )


def test_replacing_workbook_with_itself_is_a_noop(spark, tmp_path):
    store = new_store(spark, tmp_path)
    batch = cells(spark, {4: WORKBOOKS[4]})
    load_mods(batch, store)
    load_rate_sheets(batch, store)
    assert_rows(
        replace_workbooks(batch, store),
        [(4, kind, 0, 0, 0, 0, 0) for kind in ("mod", "rate_sheet")],
    )
    assert store.begin_load().number == 3


def test_corrected_file_is_archived(spark, tmp_path, capsys):
    store = new_store(spark, tmp_path / "store", **STORED_ROWS)
    write_files(
        tmp_path, {"fixed.xlsx": rate_sheet("Birch", "01/01/20", ("p3", "Lead", 90))}
    )
    main(["replace", str(tmp_path / "fixed.xlsx"), str(store.path)])
    assert "corrections: 1 rate_sheet" in capsys.readouterr().out
    assert_rows(
        store.read("staff_rates").filter("company_id = 2").select("rate"), [(90,)]
    )
    assert_rows(store.read("archived_workbooks").select("file_name"), [("BIR-200101",)])
