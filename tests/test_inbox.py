"""End-to-end tests for ingestion, archiving and reporting on real files, using both the library API and the CLI."""

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sheetledger.cli import main
from sheetledger.plans.archive import (
    compute_archive_checksums,
    archive_uploads,
    restore_workbooks,
)
from sheetledger.plans.inbox import (
    load_inbox,
    load_mod_files,
    load_rate_files,
    load_with_receipts,
)
from sheetledger.reports.exports import COMPANY_LIST, RATE_SHEET
from sheetledger.sources.files import FileClient, read_parquet_values
from sheetledger.sources.store import Store
from sheetledger.sources.workbooks import Uploads
from tests.builders import rate_sheet, sample_mod, table, write_files
from tests.comparison import assert_rows, get_query_plan
from tests.stores import snapshot_store, new_store

LOST_FILE = (1, 2, "MOD1_015-7", "/old/share/mod.xlsx")
FILES = {
    "1__rates.xlsx": sample_mod(),
    "2__mod.xlsm": rate_sheet("Alder", "10/01/19", ("p1", "Senior", 100)),
    "3__both.xlsx": sample_mod("TO 7 Mod 3: More")
    | rate_sheet("Birch", "01/01/20", ("p3", "Staff", 90)),
    "4__again.xlsx": sample_mod(),
    "5__notes.xlsx": {"rates": {"B4": "Company: Alder"}, "Rates": {"A1": "N/A"}},
    "6__empty.xlsx": b"",
}


@pytest.fixture(scope="module")
def inbox(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("inbox"), FILES)


def collect_statuses(outcomes) -> list[str]:
    return [row.status for row in outcomes.orderBy("workbook_id").collect()]


def test_load_mod_files(spark, inbox, tmp_path):
    store = new_store(spark, tmp_path)
    outcomes = load_mod_files(spark, inbox, store.path)
    assert collect_statuses(outcomes) == [
        "loaded",
        "not_a_mod",
        "loaded",
        "duplicate_mod",
        "not_a_mod",
        "unreadable_file",
    ]
    assert_rows(
        outcomes.filter("workbook_id IN (1, 6)").drop("file_id", "event_id"),
        [
            (1, "loaded", "MOD2_015-7", 8, 6, 2952.25, 440),
            (6, "unreadable_file", None, 0, 0, 0, 0),
        ],
    )


def test_arbitrarily_named_files_load_in_arrival_order_and_restore_after_compaction(
    spark, tmp_path
):
    def build_rate_sheet(rate: int):
        return rate_sheet("Alder", "10/01/19", ("p1", "Senior", rate))

    files = {
        "z/_final.xlsx": sample_mod() | build_rate_sheet(100),
        "1__resent.xlsx": sample_mod(),
        ".draft.xlsx": build_rate_sheet(110),
        "_new/Mod 3: final.xlsm": sample_mod("TO 7 Mod 3: More"),
        "copie révisée": b"",
    }
    inbox = write_files(tmp_path / "inbox", files)
    store = new_store(spark, tmp_path / "old", stored_files=[LOST_FILE])
    for timestamp, name in enumerate(files):
        os.utime(Path(inbox, name), (timestamp, timestamp))
    receipts = load_with_receipts(spark, inbox, store.path)
    assert_rows(
        [
            (Path(row.path).name, row.kind, row.status, row.n_stored)
            for row in receipts.collect()
        ],
        [
            ("_final.xlsx", "mod", "loaded", 7),
            ("_final.xlsx", "rate_sheet", "loaded", 1),
            ("1__resent.xlsx", "mod", "duplicate_mod", 0),
            (".draft.xlsx", "rate_sheet", "duplicate_rate_sheet", 0),
            ("Mod 3: final.xlsm", "mod", "loaded", 7),
            ("copie révisée", "other", "unreadable_file", 0),
        ],
    )
    id_columns = ["file_id", "event_id"]
    assert_rows(
        receipts.select(*id_columns).dropna(),
        store.read("budget_events").select(*id_columns).collect(),
    )

    originals = {
        row.file_id: Path(row.path.removeprefix("file:")).read_bytes()
        for row in receipts.collect()
        if row.file_id
    }
    store.compact_into(tmp_path / "new")
    for dir_name in ("old", "inbox"):
        (tmp_path / dir_name).rename(tmp_path / f"{dir_name}-elsewhere")
    not_archived, *restored = (
        restore_workbooks(spark, tmp_path / "new", tmp_path / "back")
        .orderBy("file_id")
        .collect()
    )
    assert tuple(not_archived) == (*LOST_FILE, "not_archived", None, None, None)
    assert {
        row.file_id: (tmp_path / "back" / row.name).read_bytes() for row in restored
    } == originals


def test_restore_does_not_shuffle_file_content(
    spark, tmp_path, large_input_plans, written
):
    archived = [
        (n, 2, None, None, "a.xlsx", f"place {n}", None, bytes([n]) * n)
        for n in range(40)
    ]
    registered = [(n, 2, None, f"place {n % 30}") for n in range(35)]
    rows = {"archived_workbooks": archived, "stored_files": registered}
    store = Store.create(
        spark,
        tmp_path / "a 100% store",
        **{name: table(spark, name, rows[name]) for name in rows},
    )
    written.clear()
    restore_workbooks(spark, store, tmp_path / "all")
    assert "Exchange" in get_query_plan(*written) and "content" not in get_query_plan(
        *written
    )
    files = {file.name: file.read_bytes() for file in (tmp_path / "all").iterdir()}
    assert files == {f"{n}.xlsx": archived[n % 30][-1] for n in range(35)}
    restored_subset = restore_workbooks(spark, store, tmp_path / "one", file_ids=[33])
    assert_rows(restored_subset.select("name", "n_bytes"), [("33.xlsx", 3)])


def test_reads_parquet_values_by_row_index(tmp_path):
    pq.write_table(pa.table({"n": range(200)}), tmp_path / "numbers", row_group_size=50)
    row_indices = [0, 0, 15, 16, 49, 150, 199]
    assert (
        list(
            read_parquet_values(
                FileClient(), f"file:{tmp_path}/numbers", "n", row_indices
            )
        )
        == row_indices
    )


def test_file_modified_during_load_is_not_archived_with_stale_checksum(spark, tmp_path):
    store = new_store(spark, tmp_path / "store")
    uploads = Uploads.from_folder(
        spark, write_files(tmp_path / "inbox", {"a.xlsx": sample_mod()})
    )
    write_files(tmp_path / "inbox", {"a.xlsx": sample_mod("TO 7 Mod 3: More")})
    with pytest.raises(Exception, match="was changed while the job ran"):
        archive_uploads(uploads, store)
    assert store.read("archived_workbooks").isEmpty()


def test_archive_stores_each_identifiable_file_once(spark, inbox, tmp_path):
    store = new_store(spark, tmp_path)
    main(["archive", inbox, str(tmp_path)])
    main(["archive", inbox, str(tmp_path)])
    outcomes = load_rate_files(spark, inbox, store.path)
    assert collect_statuses(outcomes) == [
        "not_a_rate_sheet",
        "loaded",
        "loaded",
        *["not_a_rate_sheet"] * 2,
        "unreadable_file",
    ]

    def build_row(workbook_id: int, file_type_id: int, name: str) -> tuple:
        content = next(Path(inbox).glob(f"{workbook_id}__*")).read_bytes()
        return (
            workbook_id,
            file_type_id,
            name,
            name.split(".")[0],
            len(content),
            hashlib.sha256(content).hexdigest(),
        )

    mods = [
        build_row(1, 2, "MOD2_015-7"),
        build_row(3, 2, "MOD3_015-7"),
        build_row(4, 2, "MOD2_015-7"),
    ]
    assert_rows(
        compute_archive_checksums(store),
        [*mods, build_row(2, 1, "ALD-191001.xlsx"), build_row(3, 1, "BIR-200101.xlsx")],
    )
    locations = (
        store.read("archived_workbooks").filter("file_type_id = 1").select("location")
    )
    assert_rows(store.read("stored_files").select("path"), locations.collect())


def test_file_modified_after_load_is_treated_as_separate_upload(spark, tmp_path):
    store = new_store(spark, tmp_path / "store")
    for rate, status in [(100, "loaded"), (110, "duplicate_rate_sheet")]:
        inbox = write_files(
            tmp_path / "inbox",
            {"1__a.xlsx": rate_sheet("Alder", "10/01/19", ("p1", "Senior", rate))},
        )
        assert collect_statuses(load_rate_files(spark, inbox, store)) == [status]


def test_cli_loads_mixed_inbox_and_rerun_is_idempotent(spark, inbox, tmp_path, capsys):
    (tmp_path / "companies.csv").write_text(
        "company_id,name,abrv,class_id\n1,Alder,ALD,1\n2,Birch,BIR,1\n"
    )
    (tmp_path / "classes.csv").write_bytes(b"class_id,abrv\r\n1,Prime\r\n")
    store_path = str(tmp_path / "store")
    reports_path = str(tmp_path / "reports")
    main(
        [
            "init",
            store_path,
            str(tmp_path / "companies.csv"),
            str(tmp_path / "classes.csv"),
        ]
    )
    main(["load", inbox, store_path, reports_path])
    assert "rate sheets: 2 loaded" in capsys.readouterr().out

    store = Store(spark, store_path)
    quarantined_files = store.read("quarantine").filter("row_no IS NULL").collect()
    assert {Path(row.source_path).name: row.reason for row in quarantined_files} == {
        "4__again.xlsx": "duplicate_mod",
        "5__notes.xlsx": "unrecognised",
        "6__empty.xlsx": "unreadable_file",
    }
    assert store.read("stored_files").select("file_id").distinct().count() == 4

    after_first_run = snapshot_store(store)
    assert (
        load_inbox(spark, inbox, store_path, reports_path).rate_sheet_path
        == f"{reports_path}/current_rate_sheet"
    )
    assert snapshot_store(store) == after_first_run
    assert_rows(
        COMPANY_LIST.read(spark, reports_path), [("Alder", "Prime"), ("Birch", "Prime")]
    )
    assert_rows(
        RATE_SHEET.read(spark, reports_path),
        [
            ("p1", "Senior", "Alder", 100, "Prime", "ALD-191001"),
            ("p3", "Staff", "Birch", 90, "Prime", "BIR-200101"),
        ],
    )


def test_cli_lists_and_runs_queries(spark, inbox, tmp_path, capsys):
    main(["queries"])
    assert "budget_rollup" in capsys.readouterr().out
    main(["scan", inbox, str(tmp_path / "sheet_cells.parquet")])
    main(["query", "mod_headers", str(tmp_path), "--output", str(tmp_path / "headers")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "headers")).select("workbook_id"),
        [(1,), (3,), (4,)],
    )
