"""Test bucket pruning and predicate pushdown: a small load into a large store reads only the data for its keys."""

import re
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from sheetledger.plans.mod_load import load_mods
from sheetledger.plans.rate_load import load_rate_sheets
from sheetledger.sources.buckets import CLUSTERINGS
from sheetledger.sources.store import Store
from tests.builders import COMPANIES, arrow_table, cells, rate_sheet, sample_mod, table
from tests.comparison import assert_rows, get_query_plan
from tests.stores import new_store

N_KEYS, N_BUCKETS = 400, 16
DAY = date(2020, 1, 1)
ROWS = {
    "staff_rates": [(n, "p1", None, 1, n, DAY, None) for n in range(N_KEYS)],
    "budget_events": [
        (n, "015", str(n), DAY, DAY, "1", None, "mod") for n in range(N_KEYS)
    ],
    "project_tasks": [(n, str(n), "015", "Stored", True) for n in range(N_KEYS)],
    "project_subtasks": [(n, 9, "Stored", True, n) for n in range(N_KEYS)],
    "quarantine": [
        (n, 2, None, None, None, None, None, "duplicate_mod", None, None, None)
        for n in range(N_KEYS)
    ],
    "loaded_mods": [(n, None, 0, 0, 0, 0, None, None, "other") for n in range(N_KEYS)],
    "loaded_rate_sheets": [
        (n, n, DAY, None, 0, 0, 0, None, "other") for n in range(N_KEYS)
    ],
}


def buckets_read(rows: DataFrame) -> set[str]:
    return {re.search(r"bucket=\d+", file)[0] for file in rows.inputFiles()}


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory) -> Store:
    store = Store.create(
        spark,
        tmp_path_factory.mktemp("s"),
        N_BUCKETS,
        companies=table(spark, "companies", COMPANIES),
    )
    load = store.begin_load()
    load.stage(**{name: table(spark, name, rows) for name, rows in ROWS.items()})
    load.commit()
    return store


@pytest.fixture
def scans(monkeypatch) -> dict[str, list[DataFrame]]:
    """Record every scan of a bucketed table, keyed by table name."""
    recorded_scans = defaultdict(list)
    original_scan = Store._scan

    def record_scan(store, name, *args, **kwargs):
        df = original_scan(store, name, *args, **kwargs)
        if name in CLUSTERINGS:
            recorded_scans[name].append(df)
        return df

    monkeypatch.setattr(Store, "_scan", record_scan)
    return recorded_scans


def get_scan_metrics(scans: dict[str, list[DataFrame]]) -> dict[str, tuple[int, int]]:
    """Return the number of buckets read and rows passed to downstream joins for each table."""
    return {
        name: (
            len(set().union(*map(buckets_read, table_scans))),
            sum(df.count() for df in table_scans),
        )
        for name, table_scans in scans.items()
    }


def test_lookup_uses_partition_pruning_and_predicate_pushdown(spark, large):
    rates = large.lookup(
        "staff_rates", table(spark, "company_id int", [(7,), (7,), (None,)])
    )
    assert_rows(rates, [ROWS["staff_rates"][7]])
    assert re.search(r"PartitionFilters: \[.*bucket", get_query_plan(rates))
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(company_id,7\)", get_query_plan(rates)
    )


def test_rate_sheet_load_reads_only_its_company_bucket(
    spark, large, large_input_plans, scans
):
    sheet = cells(spark, {5: rate_sheet("Birch", "01/01/20", ("p1", "Lead", 100))})
    assert (
        load_rate_sheets(sheet, large.fork()).first().status == "duplicate_rate_sheet"
    )
    assert get_scan_metrics(scans) == dict.fromkeys(
        ["staff_rates", "loaded_rate_sheets", "quarantine"], (1, 1)
    )


def test_mod_load_reads_and_shuffles_only_its_task_and_quarantine_rows(
    spark, large, large_input_plans, scans
):
    store = large.fork()
    batch = cells(spark, {5: sample_mod("TO 7 Mod 1: Again"), 900: sample_mod()})
    outcomes = load_mods(batch, store).select("workbook_id", "status", "n_items")
    expected_metrics = dict.fromkeys(
        ["budget_events", "project_tasks", "project_subtasks", "quarantine"], (1, 1)
    )
    assert get_scan_metrics(scans) == expected_metrics | {"loaded_mods": (2, 1)}
    assert_rows(outcomes, [(5, "duplicate_mod", 0), (900, "loaded", 9)])
    assert store.read_added("project_tasks").isEmpty()
    assert store.read("quarantine").filter("workbook_id = 5").count() == 1


def test_read_uses_data_skipping_within_bucket(spark, tmp_path):
    numbers = spark.range(0, 300_000, numPartitions=1).selectExpr(
        "id * 7919 % 300000 AS n"
    )
    events = numbers.selectExpr(
        "n AS event_id",
        "'015' AS proj_no",
        "string(n) AS task_no",
        "'1' AS event_no",
        "'mod' AS event_type",
    ).selectExpr("*", "NULL AS start_date", "NULL AS end_date", "NULL AS file_id")
    store = Store.create(spark, tmp_path, n_buckets=1, budget_events=events)
    result = store.read(
        "budget_events",
        near=table(spark, "proj_no string, task_no string", [("015", "123456")]),
    )
    assert [row.event_id for row in result.collect()] == [123456]
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 20_000


@pytest.mark.parametrize("n_keys", [0, 30, 300, 1000])
def test_lookup_is_consistent_across_in_list_range_and_no_pushdown(
    spark, large, tmp_path_factory, n_keys
):
    store = large.fork()
    if n_keys == 300:
        store = Store.create(
            spark,
            tmp_path_factory.mktemp("wide"),
            80,
            project_tasks=large.read("project_tasks"),
        )
    keys = table(
        spark,
        "project_no string, task_no string",
        [("015", str(3 * n)) for n in range(n_keys)],
    )
    assert_rows(
        store.lookup("project_tasks", keys), ROWS["project_tasks"][: 3 * n_keys : 3]
    )


def test_lookup_includes_externally_written_and_legacy_rows(spark, tmp_path):
    external, legacy, loaded = (
        (staff_id, "p1", None, 1, 7, DAY, None) for staff_id in (1, 50, 51)
    )
    store = new_store(spark, tmp_path / "old", staff_rates=[external])
    (tmp_path / "old/staff_rates/load=1").mkdir(parents=True)
    pq.write_table(
        arrow_table("staff_rates", [legacy]),
        tmp_path / "old/staff_rates/load=1/part.parquet",
    )
    (store.path / "_loads/1/record").create_json(
        {"staging": "published", "first_free_id": 2}
    )
    load = store.begin_load()
    assert load.first_free_id() == 51
    load.stage(staff_rates=table(spark, "staff_rates", [loaded]))
    load.commit()
    for version in (
        store,
        store.fork(),
        store.compact_into(tmp_path / "new", n_buckets=3),
    ):
        assert_rows(
            version.lookup("staff_rates", table(spark, "company_id bigint", [(7,)])),
            [external, legacy, loaded],
        )


def test_loads_append_files_to_buckets_without_adding_directories(spark, tmp_path):
    store = Store.create(spark, tmp_path, n_buckets=2)
    for _ in range(3):
        load = store.begin_load()
        load.stage(
            staff_rates=table(spark, "staff_rates", ROWS["staff_rates"]).repartition(4)
        )
        load.commit()
    files_per_bucket = Counter(
        file.parent.name for file in (tmp_path / "staff_rates").rglob("*.parquet")
    )
    assert files_per_bucket == {"bucket=0": 3, "bucket=1": 3} and not list(
        (tmp_path / "_staging").iterdir()
    )
