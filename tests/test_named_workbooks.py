import os
from pathlib import Path

import pytest

from sheetledger.cli import main
from sheetledger.plans.inbox import load_workbooks
from sheetledger.sources.files import unescape_path
from tests.builders import EDGE_CASE_FILE_NAMES, rate_sheet, sample_mod, write_files
from tests.comparison import assert_rows
from tests.stores import snapshot_store, new_store

# The sample mod has a travel line under subtask 9, which only the second mod in the list declares.
FILES = {
    "9__first.xlsx": sample_mod(),
    "*.xlsx": sample_mod("TO 7 Mod 3: More", setup={"B11": 9, "C11": "Extras"}),
    "1__both": sample_mod("TO 7 Mod 4: Last")
    | rate_sheet("Alder", "01/01/20", ("p1", "Lead", 100)),
    "0__again.xlsx": sample_mod(),
    "empty.xlsx": b"",
    "folder/notes.xlsx": {"Notes": {"A1": "Draft"}},
}
INPUT_PATHS = [*FILES, "9__first.xlsx", "gone.xlsx", "empty.xlsx/below", "folder"]
EXPECTED_OUTCOMES = [
    ("9__first.xlsx", "mod", "loaded", 8, 2952.25, 440, 0),
    ("*.xlsx", "mod", "loaded", 9, 2992.25, 400, 0),
    ("1__both", "mod", "loaded", 9, 2992.25, 400, 0),
    ("1__both", "rate_sheet", "loaded", 0, 0, 0, 1),
    ("0__again.xlsx", "mod", "duplicate_mod", 0, 0, 0, 0),
    ("empty.xlsx", "other", "unreadable_file", 0, 0, 0, 0),
    ("folder/notes.xlsx", "other", "unrecognised", 0, 0, 0, 0),
    ("gone.xlsx", "other", "missing_file", 0, 0, 0, 0),
    ("empty.xlsx/below", "other", "missing_file", 0, 0, 0, 0),
    ("folder", "other", "unreadable_file", 0, 0, 0, 0),
]


@pytest.fixture(scope="module")
def share(tmp_path_factory) -> Path:
    return Path(
        write_files(
            tmp_path_factory.mktemp("share"),
            FILES | {"neighbour.xlsx": sample_mod("TO 8 Mod 1: No")},
        )
    )


def load(spark, folder: Path, names: list[str], store) -> list[tuple]:
    outcomes = (
        load_workbooks(spark, [folder / name for name in names], store)
        .drop("file_id", "event_id")
        .collect()
    )
    return [
        (os.fsdecode(unescape_path(path)).removeprefix(f"file:{folder}/"), *rest)
        for path, *rest in outcomes
    ]


def test_files_load_in_list_order_and_rerun_is_idempotent(spark, share, tmp_path):
    store = new_store(spark, tmp_path)
    assert_rows(load(spark, share, INPUT_PATHS, store.path), EXPECTED_OUTCOMES)
    after_first_run = snapshot_store(store)
    row_counts = [
        after_first_run[name].total()
        for name in ("stored_files", "archived_workbooks", "quarantine")
    ]
    assert row_counts == [4, 4, 13]
    main(["load-files", str(tmp_path), *(str(share / name) for name in INPUT_PATHS)])
    assert snapshot_store(store) == after_first_run


def test_splitting_file_list_across_calls_gives_same_outcomes(spark, share, tmp_path):
    store = new_store(spark, tmp_path)
    (first,) = load_workbooks(spark, share / INPUT_PATHS[0], store).collect()
    assert_rows(
        [
            (INPUT_PATHS[0], *first[1:-2]),
            *load(spark, share, INPUT_PATHS[1:6] + INPUT_PATHS[7:], store),
        ],
        EXPECTED_OUTCOMES,
    )


def test_loads_files_with_edge_case_names(spark, tmp_path):
    sheets = {
        name: rate_sheet("Alder", f"01/01/{10 + n}", ("p1", "Lead", n))
        for n, name in enumerate(EDGE_CASE_FILE_NAMES)
    }
    outcomes = load(
        spark,
        Path(write_files(tmp_path / "in", sheets)),
        EDGE_CASE_FILE_NAMES,
        new_store(spark, tmp_path / "s"),
    )
    assert_rows(
        outcomes,
        [(name, "rate_sheet", "loaded", 0, 0, 0, 1) for name in EDGE_CASE_FILE_NAMES],
    )
