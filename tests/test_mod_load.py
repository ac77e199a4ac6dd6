from datetime import date

import pyarrow.parquet as pq
import pytest

from sheetledger.audits.integrity import check_referential_integrity
from sheetledger.layout import MOD_LAYOUT
from sheetledger.plans.mod_load import SentMods, load_mods, stage_mods
from sheetledger.plans.reconcile import table_growth
from sheetledger.plans.recovery import (
    CORRECTIONS_SCHEMA,
    recover_costs,
    recovery_report,
)
from sheetledger.schemas import ITEM_KEY
from sheetledger.sources.store import GENERATED_IDS
from tests.builders import (
    LABOR,
    TRAVEL,
    arrow_table,
    cell_rows,
    cells,
    sample_mod,
    table,
)
from tests.comparison import assert_rows, get_query_plan
from tests.stores import SimulatedCrash, CrashingStore, snapshot_store, new_store

SAMPLE_OUTCOME = (1, "loaded", "MOD2_015-7", 8, 6, 2952.25, 440.0, 1, 1)
DUPLICATE_OUTCOME = ("duplicate_mod", "MOD2_015-7", 0, 0, 0, 0, None, None)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """A store preloaded with the sample mod. Tests that load more data use a fork."""
    store = new_store(spark, tmp_path_factory.mktemp("store"))
    assert_rows(
        load_mods(cells(spark, {1: sample_mod()}), store.path), [SAMPLE_OUTCOME]
    )
    return store


def test_load_adds_expected_rows_to_each_table(loaded):
    growth = table_growth(
        {
            name: (loaded.read(name).limit(0), loaded.read(name))
            for name in GENERATED_IDS
        }
    )
    assert_rows(
        growth,
        [
            ("stored_files", 0, 1, None),
            ("staff_rates", 0, 0, None),
            ("budget_events", 0, 1, None),
            ("project_tasks", 0, 1, None),
            ("project_subtasks", 0, 2, None),
            ("project_items", 0, 8, None),
            ("deliverables", 0, 6, None),
            ("budget_costs", 0, 7, 2952.25),
        ],
    )


def test_costs_reference_item_subtask_and_company(loaded):
    costs = loaded.read("budget_costs").join(loaded.read("project_items"), ITEM_KEY)
    costs = costs.join(
        loaded.read("project_subtasks").select("sub_id", "sub_no"), "sub_id"
    )
    assert_rows(
        costs.select("item_type", "sub_no", "name", "company_id", "cost"),
        [
            ("work", 1, "Sampling", 1, 1322),
            ("work", 1, "Sampling", 2, 360),
            ("work", 1, "Analysis", 1, 0),
            ("work", 2, "Draft", 2, 300),
            ("travel", 1, "Site visit", 1, 850.25),
            ("expense", 1, "Driller's tape", 2, 120),
            ("expense", 2, "Printing", 1, 0),
        ],
    )
    assert check_referential_integrity(loaded.read).filter(
        "n_null + n_orphans > 0"
    ).collect() == [("companies.class_id", 6, 0, 1)]


def test_rejected_lines_are_quarantined_with_their_costs(loaded):
    assert_rows(
        loaded.read("quarantine").select(
            "item_type", "row_no", "company", "reason", "cost"
        ),
        [
            ("work", 12, "Ghost", "unknown_company", 100),
            ("travel", 24, "Ghost", "unknown_company", 300),
            ("travel", 26, None, "unknown_subtask", 40),
        ],
    )


def test_rerun_is_idempotent_and_copy_is_rejected_as_duplicate(spark, loaded):
    store = loaded.fork()
    batch = cells(spark, {1: sample_mod(), 2: sample_mod()})
    expected = [(1, *DUPLICATE_OUTCOME), (2, *DUPLICATE_OUTCOME)]
    assert_rows(load_mods(batch, store), expected)
    after_first_run = snapshot_store(store)
    assert [
        name
        for name, rows in snapshot_store(loaded).items()
        if rows != after_first_run[name]
    ] == ["quarantine"]
    assert_rows(store.read_added("quarantine").select("workbook_id"), [(2,)])
    assert_rows(load_mods(batch, store, replay=True), [SAMPLE_OUTCOME, expected[1]])
    assert snapshot_store(store) == after_first_run


def test_rerun_stages_only_missing_mods_unless_a_cell_changed(
    spark, tmp_path, monkeypatch
):
    def spy_stage_mods(load, mods, *args):
        staged_ids.append({row.workbook_id for row in mods.lines().collect()})
        return stage_mods(load, mods, *args)

    def run_load(**edits) -> list[tuple]:
        batch = cells(
            spark, {1: sample_mod("TO 7 Mod 1: stored already"), 2: sample_mod(**edits)}
        )
        outcomes = load_mods(batch.union(batch), store, replay=True).orderBy(
            "workbook_id"
        )
        return outcomes.select("status", "stored_cost").collect()

    staged_ids = []
    accepted = ("loaded", 2952.25)
    rejected = ("duplicate_mod", 0)
    monkeypatch.setattr("sheetledger.plans.mod_load.stage_mods", spy_stage_mods)
    store = new_store(
        spark, tmp_path, budget_events=[(1, "015", "7", None, None, "1", None, "mod")]
    )
    assert run_load() == run_load() == [rejected, accepted]
    pq.write_table(arrow_table("budget_events", []), tmp_path / "budget_events.parquet")
    assert run_load() == [accepted, accepted]
    assert run_load(labor={"F11": 11}) == [accepted, rejected]
    assert staged_ids == [{1, 2}, set(), {1}, {1, 2}]
    assert store.read("budget_costs").count() == 14


@pytest.mark.parametrize(
    ("hours", "status"), [("ten", "bad_number"), (11, "duplicate_mod")]
)
def test_mod_edited_after_load_is_revalidated(spark, loaded, hours, status):
    store = loaded.fork()
    outcomes = load_mods(
        cells(spark, {1: sample_mod(labor={"F11": hours})}), store, replay=True
    )
    assert_rows(outcomes, [(1, status, *DUPLICATE_OUTCOME[1:])])
    assert_rows(
        store.read_added("quarantine").select("workbook_id", "reason"), [(1, status)]
    )


def test_digest_detects_edits_without_extra_shuffle(spark, loaded, written):
    edits = [
        {"setup": {"C3": "Period 10/01/19 to 09/30/21"}},
        {"setup": {"C7": "Renamed"}},
        {"labor": {"F8": "p7"}},
        {"labor": {"C11": None, "D11": "Sampling"}},
        {"labor": {"C11": "Sampling", "D11": None}},
        # Different hours that add up to the same cost.
        {"labor": {"F11": 13.22, "G11": 0}},
        {"travel": {"U23": 850.26}},
        {"expenses": {"D20": "Copying"}},
        {},
    ]
    digests = []
    for edit in edits:
        mods = SentMods.of(
            cells(spark, {1: sample_mod(**edit)}), loaded, MOD_LAYOUT, None
        )
        digests.append(mods.with_digests(mods.checked()).first().digest)
    assert (
        len(set(digests)) == len(edits)
        and digests[-1] == loaded.read("loaded_mods").first().digest
    )
    assert "(distinct " not in get_query_plan(
        *written[-4:], mods.with_digests(mods.checked())
    )


def test_later_mod_adds_items_but_preserves_existing_task_and_subtasks(spark, loaded):
    store = loaded.fork()
    later_mod = sample_mod(
        "Task Order 7 Mod 3: Renamed", setup={"C7": "Renamed", "B9": 9, "C9": "Extras"}
    )
    outcomes = load_mods(cells(spark, {2: later_mod}), store)
    new_ids = store.read_added("budget_events").select("file_id", "event_id").first()
    assert_rows(outcomes, [(2, "loaded", "MOD3_015-7", 9, 7, 2992.25, 400, *new_ids)])
    assert_rows(store.read("project_tasks").select("name"), [("Soil Study",)])
    subtasks = store.read("project_subtasks").select("sub_no", "name")
    assert_rows(subtasks, [(1, "Field work"), (2, "Reporting"), (9, "Extras")])
    for name, (key, *_) in GENERATED_IDS.items():
        assert store.read(name).groupBy(key).count().filter("count > 1").collect() == []


def test_rerun_after_crash_matches_clean_load(spark, loaded, tmp_path):
    store = new_store(spark, tmp_path)
    batch = cells(spark, {1: sample_mod()})
    with pytest.raises(SimulatedCrash):
        load_mods(batch, CrashingStore(store, n_tables=4))
    assert (
        store.read("project_items").count(),
        store.read("budget_costs").count(),
    ) == (8, 0)
    assert_rows(load_mods(batch, store.path), [(1, *DUPLICATE_OUTCOME)])
    assert snapshot_store(store) == snapshot_store(loaded)


def test_ids_do_not_depend_on_partitioning_or_duplicate_cells(
    spark, loaded, tmp_path, large_input_plans
):
    store = new_store(spark, tmp_path)
    batch = cells(spark, {1: sample_mod()})
    load_mods(batch.union(batch).repartition(7), store)
    assert snapshot_store(store) == snapshot_store(loaded)


def test_deduplication_keeps_first_valid_mod_per_task_and_mod_number(spark, tmp_path):
    store = new_store(
        spark,
        tmp_path,
        budget_events=[(1, "015", "7", date(2019, 1, 1), None, "1", None, "mod")],
    )
    batch = {
        1: sample_mod("TO 7 Mod 1: stored already"),
        2: sample_mod("TO 07 Mod 1: another task"),
        3: sample_mod("TO 7 Mod 2: faulty", labor={"C19": None}),
        4: sample_mod("TO 7 Mod 2: very dear", labor={"F9": 9e8, "F11": 9e8}),
        5: sample_mod("TO 7 Mod 2: too late"),
    }
    statuses = ["duplicate_mod", "loaded", "missing_marker", "loaded", "duplicate_mod"]
    assert_rows(
        load_mods(cells(spark, batch), store).select("workbook_id", "status"),
        enumerate(statuses, 1),
    )
    assert store.read("quarantine").filter("reason = 'bad_amount'").isEmpty()
    assert_rows(
        store.read("budget_costs").filter("cost >= 1e12").select("cost"), [(8.1e17,)]
    )


def test_large_cell_indexes_do_not_exhaust_id_range(spark, tmp_path):
    store = new_store(spark, tmp_path)
    large_index = 2**31 - 2
    rows = cell_rows(
        {
            n: sample_mod(f"TO 7 Mod {n}: wide", labor={"K8": None, "L11": None})
            for n in (1, 2, 3)
        }
    )
    for n in (1, 2, 3):
        rows += [
            (n, LABOR, row_no, large_index, value)
            for row_no, value in {7: "Cedar", 9: "2", 11: "3"}.items()
        ]
        rows += [(n, LABOR, 8, large_index + 1, "-")]
        rows += [
            (n, TRAVEL, large_index, col_no, value)
            for col_no, value in {1: "1", 2: "Cedar", 4: "Far", 21: "4"}.items()
        ]
    outcomes = load_mods(table(spark, "sheet_cells", rows), store)
    assert_rows(outcomes.select("status", "stored_cost"), [("loaded", 2962.25)] * 3)
    cost_ids = [row.cost_id for row in store.read("budget_costs").collect()]
    assert len(set(cost_ids)) == 27 and max(cost_ids) < 10**6


def test_company_name_corrections_recover_quarantined_costs(spark, loaded):
    store = loaded.fork()
    recover_costs(
        table(spark, CORRECTIONS_SCHEMA, [("Ghost", 1), ("Ghost", 3), ("ghost", 3)]),
        store,
    )
    assert_rows(
        recovery_report(store).select("status", "company_id"),
        [("still_rejected", None)] * 2,
    )
    with pytest.raises(SimulatedCrash):
        recover_costs(
            table(spark, CORRECTIONS_SCHEMA, [("Ghost", 1)]),
            CrashingStore(store, n_tables=1),
        )
    recover_costs(table(spark, CORRECTIONS_SCHEMA, [("Ghost", 1)]), store)
    assert_rows(
        recovery_report(store),
        [
            (1, "work", 12, "Ghost", 100, "recovered", 1, "015", "7", "2", "1.2"),
            (1, "travel", 24, "Ghost", 300, "recovered", 1, "015", "7", "2", "2.1"),
        ],
    )
    assert_rows(
        store.read("quarantine").select("reason", "cost"), [("unknown_subtask", 40)]
    )
    assert_rows(
        store.read("budget_costs").selectExpr("count(DISTINCT cost_id)", "sum(cost)"),
        [(9, 3352.25)],
    )
