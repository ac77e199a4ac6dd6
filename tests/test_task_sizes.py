"""Check that driver and per-task memory usage do not grow with input size."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from sheetledger.audits import queries as audits
from sheetledger.audits.spelling import company_name_suggestions, recoverable_costs
from sheetledger.audits.templates import profile_sheet_columns
from sheetledger.extract.labor import LaborSheets
from sheetledger.operators import joins, partitions
from sheetledger.operators.periods import prorate_by_month
from sheetledger.plans.queries import replay_rejected_costs
from tests.builders import cell_rows, cells, sample_mod, table, write_tables
from tests.comparison import assert_rows, get_query_plan


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 10)


@pytest.fixture
def all_tables_large(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)


@pytest.fixture
def misspelt_folder(tmp_path):
    return write_tables(
        tmp_path,
        sheet_cells=cell_rows({1: sample_mod()}),
        companies=[(7, "Ghosts", None, None)],
    )


def broadcast_columns(*dfs) -> set[str]:
    """Return the names of all columns broadcast in the query plans."""
    nodes = get_query_plan(*dfs).split("\n\n")
    broadcasts = (
        node for node in nodes if re.match(r"\s*\(\d+\) BroadcastExchange", node)
    )
    return {name for node in broadcasts for name in re.findall(r"(\w+)#\d+", node)}


def get_join_types(key: str, *dfs) -> set[str]:
    """Return the join strategies that the query plans use for joins on ``key``."""
    nodes = get_query_plan(*dfs).split("\n\n")
    return {
        node.split()[1] for node in nodes if "Left keys" in node and f"[{key}#" in node
    }


def get_max_shuffle_partitions(key: str, df) -> int:
    """Return the largest partition count among shuffles whose hash partitioning includes ``key``."""
    return max(
        map(
            int,
            re.findall(
                rf"hashpartitioning\([^()]*{key}#[^()]*, (\d+)\)", get_query_plan(df)
            ),
        )
    )


def test_partition_count_scales_with_row_count(spark, small_tasks):
    for n_rows, n_partitions in {80: 8, 240: 24}.items():
        df = partitions.repartition_by_row_count(spark.range(n_rows), n_rows, "id")
        assert len(set(df.select(spark_partition_id()).collect())) == n_partitions


def test_name_suggestions_do_not_broadcast_name_variants(spark, written):
    companies = table(
        spark, "companies", [(1, "Alder", None, None), (2, "Birch" * 30, None, None)]
    )
    mentions = table(spark, "company string", [("Aldar",), ("Birch" * 30 + "s",)])
    suggestions = company_name_suggestions(mentions, companies)
    assert get_join_types("signature", *written, suggestions) == {"SortMergeJoin"}
    assert_rows(
        suggestions.select("suggested_company_id", "distance"), [(1, 1), (2, 1)]
    )


def test_recoverable_costs_do_not_broadcast_name_variants(spark, written):
    schema = "workbook_id bigint, item_type string, reason string, company string, cost double"
    quarantine = table(spark, schema, [(1, "work", "unknown_company", "Aldar", 5.0)])
    result = recoverable_costs(
        quarantine, table(spark, "companies", [(1, "Alder", None, None)])
    )
    assert get_join_types("signature", *written, result) == {"SortMergeJoin"}
    assert_rows(result, [("Aldar", 1, 1, 5.0, 1, "Alder", 1)])


def test_cost_replay_does_not_broadcast_name_variants(spark, tmp_path, written):
    folder = write_tables(
        tmp_path,
        sheet_cells=cell_rows({1: sample_mod()}),
        companies=[(7, "Ghosts", None, None)],
    )
    report = replay_rejected_costs(spark, folder)
    assert get_join_types("signature", *written) == {"SortMergeJoin"}
    assert_rows(
        report.filter("status = 'recovered'").select("company_id", "cost"),
        [(7, 100), (7, 300)],
    )


def test_uses_sort_merge_join_above_broadcast_threshold(spark):
    large_df = spark.range(10**9)
    for n_rows, strategy in {
        joins.BROADCAST_ROWS: "BroadcastHashJoin",
        joins.BROADCAST_ROWS + 1: "SortMergeJoin",
    }.items():
        assert get_join_types(
            "id",
            large_df.join(joins.hint_sort_merge_if_large(spark.range(n_rows)), "id"),
        ) == {strategy}
        assert get_join_types(
            "id",
            large_df.join(joins.hint_sort_merge_if_large(spark.range(1), n_rows), "id"),
        ) == {strategy}


def test_recoverable_costs_do_not_broadcast_large_tables(
    spark, misspelt_folder, all_tables_large, written
):
    result = audits.recoverable_costs(spark, misspelt_folder)
    large_table_columns = {
        "stop_row",
        "stop_col",
        "company_id",
        "task_no",
        "wins",
        "task_id",
        "sub_id",
        "target",
        "probe",
    }
    assert broadcast_columns(*written, result) & large_table_columns == set()
    assert_rows(
        result.filter("distance IS NOT NULL"), [("Ghost", 2, 1, 400, 7, "Ghosts", 1)]
    )


def test_line_shuffles_exclude_row_blocks_column(
    spark, misspelt_folder, large_input_plans, written
):
    audits.recoverable_costs(spark, misspelt_folder)
    (lines,) = (df for df in written if "is_item" in df.columns)
    shuffles = [
        node
        for node in get_query_plan(lines).split("\n\n")
        if "hashpartitioning" in node and "item_no#" in node
    ]
    assert shuffles
    assert [node for node in shuffles if "row_blocks#" in node] == []


def test_cost_replay_does_not_broadcast_large_tables(
    spark, misspelt_folder, all_tables_large, written
):
    report = replay_rejected_costs(spark, misspelt_folder)
    assert broadcast_columns(report) == set()
    assert broadcast_columns(*written) & {"company", "company_id"} == set()
    recovered = report.filter("status = 'recovered'").select(
        "company_id", "cost", "event_no", "item_no"
    )
    assert_rows(recovered, [(7, 100, "2", "1.2"), (7, 300, "2", "2.1")])
    assert_rows(
        report.filter("status = 'still_rejected'").select("company").distinct(),
        [("Alder",), ("Birch",)],
    )


def test_labor_summary_partitions_scale_with_sheet_count(spark, small_tasks):
    small_df, large_df = (
        LaborSheets.from_cells(
            cells(spark, dict.fromkeys(range(n), sample_mod()))
        ).summary.drop("workbook_id")
        for n in (1, 3)
    )
    assert get_max_shuffle_partitions(
        "row_no", large_df
    ) >= 2 * get_max_shuffle_partitions("row_no", small_df)
    assert large_df.orderBy("row_no").collect() == [
        row for row in small_df.orderBy("row_no").collect() for _ in range(3)
    ]


def test_column_profile_partitions_scale_with_cell_count(spark, small_tasks):
    for n_cells, n_partitions in {40: 8, 80: 16}.items():
        column_cells = [
            (1, "Notes", row_no, 1, "text" if row_no % 2 else "5")
            for row_no in range(n_cells)
        ]
        profile = profile_sheet_columns(table(spark, "sheet_cells", column_cells * 2))
        assert get_max_shuffle_partitions("row_no", profile) == n_partitions
        assert_rows(profile, [("Notes", 1, n_cells, n_cells // 2, 4, 1, 2)])


def test_proration_partitions_scale_with_period_length(spark, small_tasks):
    schema = "staff int, start_date date, end_date date, hours double"
    for n_years, n_partitions in {1: 12, 2: 24}.items():
        periods = [
            (staff, date(2021, 1, 1), date(2020 + n_years, 12, 31), 365.0 * n_years)
            for staff in range(10)
        ]
        months = prorate_by_month(table(spark, schema, periods), ["staff"], "hours")
        assert get_max_shuffle_partitions("month_start", months) == n_partitions
        assert_rows(
            months.selectExpr("n_periods", "hours / day(last_day(month_start))"),
            [(1, 1.0)] * 120 * n_years,
        )
