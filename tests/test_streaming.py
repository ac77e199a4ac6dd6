"""Streaming job tests. Each batch runs on a new job instance, so every batch after the first also tests a restart."""

import os
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sheetledger.reports.exports import RATE_SHEET
from sheetledger.sources.filesystem import SharedPath
from sheetledger.sources.store import ConcurrentLoadError
from sheetledger.streaming.batch_table import BatchTable
from sheetledger.streaming.cost_lines import CostLinesJob
from sheetledger.streaming.daily_uploads import DailyUploadsJob
from sheetledger.streaming.inbox import ModInbox, RateInbox
from sheetledger.streaming.job import StreamJob, read_table_stream
from sheetledger.streaming.latest_rates import LatestRatesJob
from sheetledger.streaming.project_totals import ProjectTotalsJob
from tests.builders import (
    EXPENSES,
    TRAVEL,
    arrow_table,
    cell_rows,
    rate_sheet,
    sample_mod,
    table,
    write_files,
)
from tests.comparison import assert_rows
from tests.stores import SimulatedCrash, new_store


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that adds a Parquet file to a table's source folder and returns a stream over that folder."""

    def append_rows(name: str, rows: list[tuple]):
        folder = tmp_path / "arrivals" / name
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
        )
        return read_table_stream(spark, folder, name)

    return append_rows


def run(job: StreamJob, *streams) -> StreamJob:
    job.start(*streams).awaitTermination()
    return job


def run_and_crash(job: StreamJob, *streams) -> None:
    """Crash after processing a batch but before committing it to the checkpoint, so the next run replays it."""
    original_process = job.process

    def process_and_crash(batch, batch_id):
        original_process(batch, batch_id)
        raise SimulatedCrash("made up for the test")

    job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="made up for the test"):
        run(job, *streams)


def test_latest_rates(spark, tmp_path, deliver):
    def make_rate(staff_id: int, name: str | None, year: int | None) -> tuple:
        return staff_id, name, "Lead", 80.5, 1, year and date(year, 1, 1), None

    run(
        LatestRatesJob(spark, tmp_path),
        deliver(
            "staff_rates",
            [
                make_rate(1, "a", 2020),
                make_rate(2, "b", 2021),
                make_rate(3, None, 2021),
            ],
        ),
    )
    run_and_crash(
        LatestRatesJob(spark, tmp_path),
        deliver("staff_rates", [make_rate(4, "a", 2068), make_rate(5, "b", 2021)]),
    )
    job = run(
        LatestRatesJob(spark, tmp_path),
        deliver("staff_rates", [make_rate(6, "a", 1969), make_rate(7, "c", None)]),
    )
    assert_rows(
        job.table.read(),
        [make_rate(2, "b", 2021), make_rate(4, "a", 2068), make_rate(5, "b", 2021)],
    )


def test_latest_rates_batch_writes_only_changed_rows(spark, tmp_path, deliver):
    def make_rate(staff_id: int, year: int) -> tuple:
        return staff_id, f"p{staff_id % 2000}", "Lead", 80.5, 1, date(year, 1, 1), None

    run(
        LatestRatesJob(spark, tmp_path, n_partitions=2),
        deliver("staff_rates", [make_rate(n, 2020) for n in range(2000)]),
    )
    second_batch = [make_rate(n, 2021 if n % 2 else 2019) for n in range(2000, 2100)]
    job = run(
        LatestRatesJob(spark, tmp_path, n_partitions=7),
        deliver("staff_rates", second_batch),
    )
    assert_rows(job.table.changes(batch_id=1), second_batch[1::2])
    assert_rows(
        job.table.read().groupBy("effective_date").count(),
        [(date(2020, 1, 1), 1950), (date(2021, 1, 1), 50)],
    )


def test_project_totals_exclude_costs_until_their_event_arrives(
    spark, tmp_path, deliver
):
    def deliver_batch(costs: list[tuple], events: list[tuple]) -> tuple:
        return (
            deliver(
                "budget_costs",
                [(0, "work", 0, None, cost, event_id) for event_id, cost in costs],
            ),
            deliver(
                "budget_events",
                [
                    (event_id, "015", "7", day, None, "1", None, "mod")
                    for event_id, day in events
                ],
            ),
        )

    job = run(
        ProjectTotalsJob(spark, tmp_path),
        *deliver_batch(
            [(1, 1), (2, 20), (2, 20), (9, 7), (None, 7), (1, None)], [(1, None)]
        ),
    )
    assert_rows(job.totals.read(), [("015", "work", 1, 1, None)])
    run_and_crash(
        ProjectTotalsJob(spark, tmp_path),
        *deliver_batch([(2, 300)], [(2, date(2020, 1, 1)), (3, date(2024, 1, 1))]),
    )
    job = run(ProjectTotalsJob(spark, tmp_path), *deliver_batch([(1, -0.5)], []))
    assert_rows(job.totals.read(), [("015", "work", 5, 340.5, date(2020, 1, 1))])
    assert_rows(job.waiting(), [(9, "work", 1, 7)])


def test_events_share_state_rows_and_are_deduplicated(spark, tmp_path, deliver):
    event_ids = [*range(100), 2**62]
    missing_id = 2**62 + 1
    event_dates = {7: date(1969, 12, 31)}
    for _ in range(2):
        costs = deliver(
            "budget_costs",
            [(n, "work", 0, None, 2, n) for n in [*event_ids, missing_id, None]],
        )
        events = deliver(
            "budget_events",
            [
                (n, "015", "7", event_dates.get(n), None, "1", None, "mod")
                for n in event_ids
            ]
            * 2,
        )
        job = run(ProjectTotalsJob(spark, tmp_path, n_partitions=2), costs, events)
    assert_rows(job.totals.read(), [("015", "work", 202, 404, event_dates[7])])
    assert_rows(job.waiting(), [(missing_id, "work", 2, 4)])
    assert spark.read.format("statestore").load(str(job.progress)).count() == 2


def test_cost_line_is_written_once_when_its_last_cell_arrives(spark, tmp_path, deliver):
    def deliver_cells(travel: dict, expenses: dict):
        return deliver(
            "sheet_cells", cell_rows({1: {TRAVEL: travel, EXPENSES: expenses}})
        )

    job = run(
        CostLinesJob(spark, tmp_path),
        deliver_cells({"A23": "1.10", "U23": 850.25, "D24": "N/A"}, {"G19": "TBD"}),
    )
    assert job.table.read().collect() == []
    run_and_crash(
        CostLinesJob(spark, tmp_path),
        deliver_cells({"B23": "Alder", "D23": "Visit"}, {"A19": "x", "B19": "Birch"}),
    )
    job = run(
        CostLinesJob(spark, tmp_path),
        deliver_cells(
            {"U23": 850.25, "A24": 1, "B24": "Alder", "U24": 1}, {"D19": "Tape"}
        ),
    )
    assert_rows(
        job.table.read(),
        [
            (1, "travel", 23, "1.1", "Alder", "Visit", 850.25),
            (1, "expense", 19, None, "Birch", "Tape", None),
        ],
    )
    state = (
        spark.read.format("statestore")
        .load(str(job.progress))
        .selectExpr("to_json(value)")
        .collect()
    )
    assert [text in str(state) for text in ("Visit", "Tape", "850.25", "Alder")] == [
        False,
        False,
        False,
        True,
    ]
    assert not list(tmp_path.glob("progress/state/**/*.delta"))


def test_workbooks_share_state_rows_without_mixing_cost_lines(spark, tmp_path, deliver):
    line_keys = [
        (workbook_id, row_no)
        for workbook_id in [*range(-3, 200), 2**62 + 1]
        for row_no in (23, 63, 87)
    ]

    def deliver_columns(*columns: int):
        rows = [
            (n, TRAVEL, row_no, col_no, f"{n}/{row_no}")
            for n, row_no in line_keys
            for col_no in columns
        ]
        return deliver("sheet_cells", rows)

    for columns in [(1, 2), (4, 21), (1, 2, 4, 21)]:
        job = run(
            CostLinesJob(spark, tmp_path, n_partitions=2), deliver_columns(*columns)
        )
    expected = [
        (n, "travel", row_no, None, f"{n}/{row_no}", f"{n}/{row_no}", None)
        for n, row_no in line_keys
    ]
    assert_rows(job.table.read(), expected)
    assert spark.read.format("statestore").load(str(job.progress)).count() <= 10


def test_daily_uploads(spark, tmp_path, deliver):
    def deliver_files(*files: tuple):
        rows = [
            (workbook_id, "a.xlsx", datetime(2024, 3, day, 23, 59, tzinfo=UTC), content)
            for workbook_id, day, content in files
        ]
        return deliver("workbook_files", rows)

    run(
        DailyUploadsJob(spark, tmp_path),
        deliver_files((2, 9, b"abc"), (3, 8, b"abc"), (4, 8, None)),
    )
    run_and_crash(
        DailyUploadsJob(spark, tmp_path),
        deliver_files((5, 8, b""), (6, 1, b"abc"), (7, 9, b"d")),
    )
    job = run(DailyUploadsJob(spark, tmp_path), deliver_files((1, 1, b"d")))
    assert_rows(
        job.days.read(),
        [
            (date(2024, 3, 1), 2, 4, 0, 1),
            (date(2024, 3, 8), 3, 3, 2, 1),
            (date(2024, 3, 9), 2, 4, 0, 1),
        ],
    )


def test_mod_files_load_exactly_once_after_replay(spark, tmp_path):
    store = new_store(spark, tmp_path / "store")
    inbox = write_files(
        tmp_path / "inbox", {"1__a.xlsx": sample_mod(), "2__b.xlsx": b""}
    )
    run_and_crash(ModInbox(spark, tmp_path, inbox, store))
    write_files(
        Path(inbox),
        {
            "3__a.xlsx": sample_mod(),
            "4__b.xlsx": b"",
            "5__c.xlsx": rate_sheet("Alder", "01/01/20"),
        },
    )
    outcomes = run(ModInbox(spark, tmp_path, inbox, store)).outcomes.read()
    assert_rows(
        outcomes.select("workbook_id", "status", "stored_cost"),
        [
            (1, "loaded", 2952.25),
            (2, "unreadable_file", 0),
            (3, "duplicate_mod", 0),
            (4, "unreadable_file", 0),
            (5, "not_a_mod", 0),
        ],
    )
    row_counts = [
        store.read(name).count()
        for name in ("budget_costs", "archived_workbooks", "quarantine")
    ]
    assert row_counts == [7, 1, 3 + 4]


def test_rate_export_stays_up_to_date_after_replay(spark, tmp_path):
    store = new_store(spark, tmp_path / "store")
    reports = tmp_path / "reports"
    first_sheet = rate_sheet("Alder", "01/01/20", ("p1", "Lead", 100))
    inbox = write_files(tmp_path / "inbox", {"1__a.xlsx": first_sheet})
    run_and_crash(RateInbox(spark, tmp_path, inbox, store, reports))
    assert_rows(
        RATE_SHEET.read(spark, reports).select("staff_name", "rate"), [("p1", 100)]
    )
    late_sheet = rate_sheet("Alder", "01/01/19", ("p1", "Lead", 90), ("p2", "Lead", 70))
    write_files(Path(inbox), {"2__a.xlsx": first_sheet, "3__b.xlsx": late_sheet})
    run(RateInbox(spark, tmp_path, inbox, store, reports))
    assert_rows(
        RATE_SHEET.read(spark, reports).select("staff_name", "rate"),
        [("p1", 100), ("p2", 70)],
    )
    assert store.read("staff_rates").count() == 3
    export_paths = sorted(reports.rglob("*"))
    run(
        RateInbox(
            spark,
            tmp_path,
            write_files(Path(inbox), {"_again: é.xlsx": late_sheet}),
            store,
            reports,
        )
    )
    assert (
        sorted(reports.rglob("*")) == export_paths
        and store.read("quarantine").count() == 2
    )


class ReadStatusInbox(ModInbox):
    """Inbox stub that only reports whether each file is readable."""

    outcome_schema = "workbook_id bigint"

    def load(self, uploads, replay):
        return uploads.without_sheets(["No such sheet"], "readable")


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    inbox = write_files(tmp_path / "inbox", {"1__a.xlsx": sample_mod()})
    job = run(
        ReadStatusInbox(spark, tmp_path, inbox, new_store(spark, tmp_path / "store"))
    )
    write_files(Path(inbox), {"2__old.xlsx": sample_mod()})
    os.utime(Path(inbox, "2__old.xlsx"), (0, 0))
    assert_rows(
        run(job).outcomes.read().drop("path"), [(1, "readable"), (2, "readable")]
    )


def test_crash_between_file_discovery_and_load_loses_no_files(spark, tmp_path):
    class CrashingInbox(ReadStatusInbox):
        def load(self, uploads, replay):
            raise SimulatedCrash("made up for the test")

    inbox = tmp_path / "inbox"
    store = new_store(spark, tmp_path / "store")
    run_and_crash(
        CrashingInbox(
            spark, tmp_path / "job", write_files(inbox, {"1__a.xlsx": b""}), store
        )
    )
    for new_files in ({"2__b.xlsx": sample_mod()}, {}, {"3__c.xlsx": b""}):
        job = run(
            ReadStatusInbox(
                spark, tmp_path / "job", write_files(inbox, new_files), store
            )
        )
    assert_rows(
        job.outcomes.read().drop("path"),
        [(1, "unreadable_file"), (2, "readable"), (3, "unreadable_file")],
    )


def test_inbox_retries_on_concurrent_load_error(spark, tmp_path):
    class ConflictOnceInbox(ReadStatusInbox):
        attempts = 0

        def load(self, uploads, replay):
            self.attempts += 1
            if self.attempts == 1:
                raise ConcurrentLoadError
            return super().load(uploads, replay)

    inbox = write_files(tmp_path / "inbox", {"1__a.xlsx": sample_mod()})
    job = ConflictOnceInbox(
        spark, tmp_path, inbox, new_store(spark, tmp_path / "store")
    )
    query = job.start(every="1 second")
    query.processAllAvailable()
    query.stop()
    assert_rows(job.outcomes.read().drop("path"), [(1, "readable")])


def test_every_file_gets_an_outcome_regardless_of_name(spark, tmp_path):
    names = [
        "1__a+b 100%.xlsx",
        "2__é+ %20.xlsx",
        "_final.xlsx",
        ".draft.xlsx",
        "Mod 2: final.xlsx",
        "a.part",
    ]
    inbox = write_files(tmp_path / "in box", dict.fromkeys(names, sample_mod()))
    outcomes = run(
        ReadStatusInbox(spark, tmp_path, inbox, new_store(spark, tmp_path / "store"))
    ).outcomes.read()
    assert_rows(
        [(Path(row.path).name, row.status) for row in outcomes.collect()],
        [(n, "readable") for n in names],
    )


def test_file_is_reprocessed_only_if_overwritten(spark, tmp_path):
    inbox = Path(
        write_files(tmp_path / "inbox", {f"{n}__a.xlsx": b"" for n in range(1, 9)})
    )
    job = run(
        ReadStatusInbox(spark, tmp_path, inbox, new_store(spark, tmp_path / "store"))
    )
    (inbox / "1__a.xlsx").chmod(0o600)
    write_files(
        inbox, {"2__a.xlsx": sample_mod(), os.fsdecode(b"9__\xe9.xlsx"): sample_mod()}
    )
    assert_rows(
        run(job).outcomes.changes(batch_id=1).drop("path"),
        [(2, "readable"), (9, "readable")],
    )
    assert "arrived_ns" in (tmp_path / "progress/offsets/1").read_text()


def test_batch_table_ignores_replayed_writes_and_complete_adds_missing_keys(
    spark, tmp_path
):
    schema = "key int, n bigint"
    totals = BatchTable(
        SharedPath(spark, tmp_path), schema, merge=lambda df: df.groupBy("key").sum("n")
    )
    for batch_id in (0, 1, 1, 2, 2):
        totals.write(batch_id, table(spark, schema, [(batch_id % 2, 1)]))
    totals.complete(2, table(spark, schema, [(0, 1), (5, 1)]), key="key")
    assert_rows(totals.read(), [(0, 2), (1, 1), (5, 1)])
