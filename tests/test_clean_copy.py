import json

from sheetledger.plans.clean_copy import write_deduplicated_copy
from sheetledger.sources.store import Store
from tests.comparison import assert_rows
from tests.stores import new_store


def test_merges_duplicates_and_remaps_foreign_keys(spark, tmp_path):
    store = new_store(
        spark,
        tmp_path / "old",
        project_tasks=[
            (1, "7", "015", "Soil", True),
            (2, "7", "015", "Again", False),
            (3, "07", "015", None, True),
        ],
        project_subtasks=[
            (10, 1, "Field", True, 2),
            (11, 1, "Site", True, 1),
            (12, 1, "a", True, 9),
        ],
        project_items=[
            (5, "work", "1.1", "Dig", True, 11),
            (5, "travel", "1.1", "Go", True, None),
        ],
        budget_costs=[
            (1, "work", 5, None, 9, None),
            (2, "work", 5, None, 9, None),
            (3, "travel", 5, None, 9, None),
        ],
    )
    assert_rows(
        write_deduplicated_copy(spark, store.path, tmp_path / "new"),
        [
            ("project_tasks", None, 2, "merged", 1),
            ("project_subtasks", None, 10, "moved", 1),
            ("project_subtasks", None, 11, "merged", 10),
            ("project_items", "work", 5, "moved", 10),
            ("budget_costs", None, 2, "merged", 1),
        ],
    )
    deduplicated_store = Store(spark, tmp_path / "new")
    assert_rows(
        deduplicated_store.read("project_subtasks"),
        [(10, 1, "Field", True, 1), (12, 1, "a", True, 9)],
    )
    assert_rows(
        deduplicated_store.read("project_items").select("name", "sub_id"),
        [("Dig", 10), ("Go", None)],
    )
    assert_rows(deduplicated_store.read("companies"), store.read("companies").collect())
    removed = {
        row.table_name: json.loads(row.row_json)
        for row in deduplicated_store.read("merged_rows").collect()
    }
    assert len(removed) == 3 and removed["project_tasks"]["name"] == "Again"
    assert store.read("project_tasks").count() == 3
    assert (
        write_deduplicated_copy(spark, deduplicated_store, tmp_path / "newer").collect()
        == []
    )
