from datetime import date

import pytest

from sheetledger.plans.rate_load import load_rate_sheets
from sheetledger.reports.exports import RATE_SHEET
from sheetledger.reports.rate_history import deduplicate_rates
from tests.builders import COMPANIES, cells, rate_sheet, table
from tests.comparison import assert_rows
from tests.stores import SimulatedCrash, CrashingStore, snapshot_store, new_store

FIRST_STAFF = [
    ("p1", "Senior", 100),
    ("p2", "Staff", 80.5),
    ("p6", "Staff", 70),
    ("p7", "Staff", 60),
    ("p8", None, 55),
]
SHEETS = {
    1: rate_sheet("Alder", "10/01/19", *FIRST_STAFF),
    2: rate_sheet("Alder", "01/01/20", ("p1", "Principal", "TBD")),
    3: rate_sheet("Alder", "01/01/20", ("p1", "Principal", 110), ("p3", "Staff", 90)),
    4: rate_sheet("Alder", "01/01/20", ("p1", "Principal", 999)),
    5: rate_sheet(
        "Birch",
        "01/01/20",
        ("p3", "Senior", 120),
        ("p6", "Senior", "99.50000000000001"),
    ),
    6: rate_sheet("Dune", "02/01/20", ("p7", "Staff", 65)),
    7: rate_sheet("Ghost", "01/01/20", ("p4", "Staff", 50)),
    8: rate_sheet("Cedar", "01/01/69", ("p1", "Staff", 5)),
    9: rate_sheet("Cedar", "01/01/68", ("p5", "Staff", 200)),
    10: rate_sheet("Cedar", "05/05/21"),
}


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    store = new_store(spark, tmp_path_factory.mktemp("store"))
    return store, load_rate_sheets(cells(spark, SHEETS), store.path)


def test_outcomes_and_quarantine(first_load):
    store, outcomes = first_load
    assert_rows(
        outcomes.filter("workbook_id IN (1, 2, 3, 4, 7, 10)").drop(
            "effect_date", "file_id"
        ),
        [
            (1, "loaded", 1, "ALD-191001", 4, 310.5, 0),
            (2, "loaded", 1, "ALD-200101", 0, 0, 1),
            (3, "loaded", 1, "ALD-200101", 2, 200, 0),
            (4, "duplicate_rate_sheet", 1, "ALD-200101", 0, 0, 0),
            (7, "unknown_company", None, None, 0, 0, 0),
            (10, "loaded", 3, "CED-210505", 0, 0, 0),
        ],
    )
    assert (store.read("stored_files").count(), store.read("staff_rates").count()) == (
        8,
        11,
    )
    assert_rows(
        store.read("quarantine").select("workbook_id", "row_no", "name", "reason"),
        [
            (2, 10, "p1", "bad_amount"),
            (4, None, None, "duplicate_rate_sheet"),
            (7, None, None, "unknown_company"),
        ],
    )


def test_current_rates_keep_ties_and_future_dates_and_drop_unknown_classes(first_load):
    assert_rows(
        RATE_SHEET.rows(first_load[0]),
        [
            ("p1", "Principal", "Alder", 110, "Prime", "ALD-200101"),
            ("p2", "Staff", "Alder", 80.5, "Prime", "ALD-191001"),
            ("p3", "Staff", "Alder", 90, "Prime", "ALD-200101"),
            ("p3", "Senior", "Birch", 120, "Small", "BIR-200101"),
            ("p5", "Staff", "Cedar", 200, "Other", "CED-680101"),
            ("p6", "Senior", "Birch", 99.5, "Small", "BIR-200101"),
        ],
    )


def test_rerun_after_crash_matches_clean_load(spark, first_load, tmp_path):
    clean_store, outcomes = first_load
    store = new_store(spark, tmp_path)
    with pytest.raises(SimulatedCrash):
        load_rate_sheets(cells(spark, SHEETS), CrashingStore(store, n_tables=1))
    assert_rows(
        load_rate_sheets(cells(spark, SHEETS), store, replay=True), outcomes.collect()
    )
    rerun_outcomes = load_rate_sheets(cells(spark, SHEETS), store).filter(
        "workbook_id IN (1, 10)"
    )
    assert_rows(
        rerun_outcomes.select("status", "n_stored"),
        [("duplicate_rate_sheet", 0), ("loaded", 0)],
    )
    assert snapshot_store(store) == snapshot_store(clean_store)


def test_sheet_without_valid_rates_can_be_reloaded_with_same_id(spark, tmp_path):
    store = new_store(spark, tmp_path)
    load_rate_sheets(
        cells(spark, {1: rate_sheet("Alder", "01/01/20", ("p1", "Lead", "TBD"))}), store
    )
    corrected = cells(
        spark,
        {1: rate_sheet("Alder", "01/01/20", ("p1", "Lead", 100), ("p2", "Staff", 50))},
    )
    (outcome,) = load_rate_sheets(corrected, store).collect()
    assert (outcome.status, outcome.n_stored, outcome.rate_sum) == ("loaded", 2, 150)
    assert_rows(
        store.read("staff_rates").select("file_id", "rate"),
        [(outcome.file_id, 100), (outcome.file_id, 50)],
    )


def test_rejected_sheet_loads_after_company_is_added_to_master_list(spark, tmp_path):
    store = new_store(spark, tmp_path)
    sheet = cells(
        spark,
        {1: rate_sheet("Ghost", "01/01/20", ("p4", "Staff", 50), ("p4", "Staff", 55))},
    )
    assert load_rate_sheets(sheet, store).first().status == "unknown_company"
    updated_companies = table(spark, "companies", [*COMPANIES, (7, "Ghost", None, 1)])
    store.replace_master_lists(updated_companies, store.read("company_classes"))
    assert load_rate_sheets(sheet, store).first().status == "loaded"
    # IDs follow sheet row order, so deduplication keeps the last row for a duplicate name.
    assert_rows(
        deduplicate_rates(store.read("staff_rates")),
        [(7, "p4", date(2020, 1, 1), "Staff", 55)],
    )
