"""Test the audits that have no SQL definition against brute-force results and injected faults."""

import re
from collections import Counter
from datetime import date
from itertools import combinations

import pytest

from sheetledger.audits import queries
from sheetledger.audits.resends import find_similar_mods
from sheetledger.audits.spelling import cluster_staff_names
from sheetledger.audits.staffing import group_by_shared_staff
from sheetledger.audits.templates import infer_sheet_layouts, realign_sheets
from sheetledger.definitions import load_sql_definition
from sheetledger.extract.labor import LaborSheets
from tests.brute_force import edit_distance, find_connected_components
from tests.builders import (
    COMPANIES,
    LABOR,
    RATES,
    TRAVEL,
    cell_rows,
    rate_sheet,
    sample_mod,
    table,
    write_tables,
)
from tests.comparison import assert_rows, connect


def test_shared_staff_groups(spark, folder):
    assignments = connect(folder).sql(
        f"""SELECT DISTINCT workbook_id, company, staff FROM ({load_sql_definition("staff_costs")})
            WHERE company IS NOT NULL AND staff != 'To Be Named' AND hours > 0"""
    )
    edges = [
        (workbook_id, tuple(staff_key))
        for workbook_id, *staff_key in assignments.fetchall()
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = []
    for workbook_id in {workbook_id for workbook_id, _ in edges}:
        workbooks = [node for node in components[workbook_id] if isinstance(node, int)]
        expected.append(
            (
                workbook_id,
                min(workbooks),
                len(workbooks),
                len(components[workbook_id]) - len(workbooks),
            )
        )
    assert_rows(queries.shared_staff_groups(spark, folder), expected)


def test_only_identified_staff_with_positive_hours_link_workbooks(spark):
    linked = [
        (9, "A", "p", 1.0),
        (4, "A", "p", 1.0),
        (4, "A", "q", 1.0),
        (4, "A", "q", 1.0),
        (7, "A", "q", 1.0),
    ]
    unlinked = [
        (2, "B", "p", 1.0),
        (2, "A", "p", 0.0),
        (2, "A", "q", -1.0),
        (2, "A", "q", None),
    ]
    unknown = [
        (n, company, staff, 1.0)
        for n in (1, 2, 4)
        for company, staff in [("A", "To Be Named"), (None, "p")]
    ]
    costs = table(
        spark,
        "workbook_id bigint, company string, staff string, hours double",
        linked + unlinked + unknown,
    )
    assert_rows(
        group_by_shared_staff(costs),
        [(4, 4, 3, 2), (7, 4, 3, 2), (9, 4, 3, 2), (2, 2, 1, 1)],
    )


def test_staff_name_groups(spark, folder):
    names = connect(folder).sql(
        "SELECT company_id, name FROM staff_rates WHERE company_id + length(name) IS NOT NULL"
    )
    counts = Counter(names.fetchall())
    normalized = {name: re.sub(r"\s+", " ", name.lower()).strip() for _, name in counts}
    edges = [
        (a, b)
        for a, b in combinations(counts, 2)
        if a[0] == b[0] and edit_distance(normalized[a[1]], normalized[b[1]]) <= 1
    ]
    expected = [
        (
            *key,
            counts[key],
            min(component, key=lambda member: (-counts[member], member))[1],
            len(component),
        )
        for key, component in find_connected_components(counts, edges).items()
    ]
    assert_rows(queries.staff_name_groups(spark, folder), expected)


def test_name_clusters_are_transitive_and_scoped_to_company(spark):
    names = [
        (1, "Ann"),
        (1, "Anne"),
        (1, "Anne"),
        (1, " ANNET"),
        (1, "Annett"),
        (2, "Ann"),
        (2, "Annet"),
        (None, "Ann"),
    ]
    rates = table(
        spark,
        "staff_rates",
        [(0, name, None, 1, company, date(2020, 1, 1), 1) for company, name in names],
    )
    clusters = (
        cluster_staff_names(rates)
        .select("company_id", "canonical_name", "group_size")
        .distinct()
    )
    assert_rows(clusters, [(1, "Anne", 4), (2, "Ann", 1), (2, "Annet", 1)])


def test_sheet_column_profile(spark, folder):
    exact_profile = connect(folder).sql(
        f"""SELECT sheet, col_no, count(*), count(num), max(length(value)), count(DISTINCT workbook_id),
                   count(DISTINCT value)
            FROM ({load_sql_definition("filled_cells")}) GROUP BY ALL"""
    )
    profile = sorted(queries.sheet_column_profile(spark, folder).collect())
    for row, expected in zip(profile, sorted(exact_profile.fetchall()), strict=True):
        assert row[:5] == expected[:5]
        assert row[5:] == pytest.approx(expected[5:], rel=0.05, abs=2)


def test_many_copies_within_same_task_are_not_paired(spark):
    n_copies = 20_000
    mods = spark.range(n_copies + 1).withColumnRenamed("id", "workbook_id")
    names_expr = "concat(transform(sequence(1, 19), n -> 'work ' || n), array('extra ' || workbook_id % 5000))"
    work_items = mods.selectExpr("workbook_id", f"explode({names_expr}) AS work_name")
    headers = mods.selectExpr(
        "*",
        "'ok' AS status",
        "'015' AS proj_no",
        "IF(workbook_id = 0, '8', '7') AS task_no",
    )
    pairs = find_similar_mods(work_items, headers)
    assert_rows(
        pairs.groupBy("workbook_a", "n_shared").count(),
        [(0, 20, 4), (0, 19, n_copies - 4)],
    )


def test_edited_copies_are_compared_only_with_their_template(spark):
    n_copies = 30_000
    mods = spark.range(n_copies + 1).withColumnRenamed("id", "workbook_id")
    names_expr = (
        "array('a', 'b', 'c', 'd', IF(workbook_id = 0, NULL, 'extra ' || workbook_id))"
    )
    headers = mods.selectExpr(
        "*", "'ok' AS status", "'015' AS proj_no", "string(workbook_id) AS task_no"
    )
    pairs = find_similar_mods(
        mods.selectExpr("workbook_id", f"explode({names_expr}) AS work_name"), headers
    )
    assert_rows(pairs.groupBy("workbook_a", "similarity").count(), [(0, 0.8, n_copies)])


def test_shifted_sheets_are_detected_and_load_after_realignment(spark):
    captions = {"A1": "Billing rates", "A9": "Person", "B9": "Title"}
    workbooks = {n: sample_mod(f"TO 7 Mod {n}: Study") for n in range(7)}
    workbooks |= {
        n: {RATES: rate_sheet(f"Firm {n}", f"01/{n}/20")[RATES] | captions}
        for n in range(10, 13)
    }
    offsets = {
        (1, LABOR): (1, 0),
        (2, LABOR): (-2, 3),
        (2, TRAVEL): (0, 1),
        (10, RATES): (2, 0),
    }
    rows = []
    for workbook_id, sheet, row_no, col_no, value in cell_rows(workbooks):
        row_offset, col_offset = offsets.get((workbook_id, sheet), (0, 0))
        rows.append(
            (workbook_id, sheet, row_no + row_offset, col_no + col_offset, value)
        )
    cells = table(spark, "sheet_cells", rows + rows[::3])

    layouts = infer_sheet_layouts(cells)
    assert_rows(
        layouts.drop("n_landmarks", "agreement"),
        [
            (*key, *offset, "bad_header" if key[1] == RATES else "missing_marker", "ok")
            for key, offset in offsets.items()
        ],
    )
    costs = LaborSheets.from_cells(realign_sheets(cells, layouts)).company_costs
    assert_rows(costs.groupBy("workbook_id").sum("cost"), [(n, 2082) for n in range(7)])


def test_realigned_mod_loads_same_as_unshifted_mod(spark, tmp_path):
    workbooks = {n: sample_mod(f"TO 7 Mod {n}: Study") for n in range(3)}
    rows = [
        (n, sheet, row_no + (n == 2), col_no, value)
        for n, sheet, row_no, col_no, value in cell_rows(workbooks)
    ]
    folder = write_tables(
        tmp_path,
        sheet_cells=[*rows, *rows[::4], (2, LABOR, 1, 1, None)],
        companies=COMPANIES,
    )
    expected = [
        (n, "loaded", f"MOD{n}_015-7", 8, 6, 2952.25, 440, n == 2) for n in workbooks
    ]
    assert_rows(queries.ingest_realigned_mods(spark, folder), expected)
