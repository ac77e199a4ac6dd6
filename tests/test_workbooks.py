import subprocess
import sys

import pytest
from pyspark import cloudpickle

from sheetledger.functions.cells import NULL_STRINGS
from sheetledger.sources import xlsx
from sheetledger.sources.inbox import TEMP_FILE_PATTERN
from sheetledger.sources.workbooks import Uploads, decode_workbooks, scan_workbooks
from tests.awkward_tables import generate_edge_case_workbooks
from tests.builders import (
    cell_rows,
    sample_mod,
    table,
    write_files,
    xlsx_bytes,
    xlsx_package,
)
from tests.comparison import assert_rows


@pytest.mark.parametrize("streamed_from", [0, xlsx.STREAMED_FROM_BYTES])
def test_reads_all_cell_types(monkeypatch, streamed_from):
    monkeypatch.setattr(xlsx, "STREAMED_FROM_BYTES", streamed_from)
    rows_xml = """
        <row r="2">
          <c r="A2" t="s"><v>1</v></c>
          <c r="B2" t="inlineStr"><is><r><t>in</t></r><r><rPr><b/></rPr><t xml:space="preserve">line </t></r></is></c>
          <c r="C2"><v>1.1000000000000001</v></c>
          <c r="D2" t="b"><v>0</v></c>
          <c r="E2" t="e"><f>1/0</f><v>#DIV/0!</v></c>
          <c r="F2"><f>C2*2</f></c>
          <c r="G2" s="1"/>
          <c r="AA2" t="str"><f>A2</f><v>saved</v></c>
          <c t="b"><v>1</v></c>
        </row>
        <row><c t="s"><v>0</v></c></row>"""
    shared_strings = [
        "<t>a_x000D_\nb _x005F_x0041_</t>",
        "<r><t>sha</t></r><r><t>red</t></r><rPh><t>reading aid</t></rPh>",
    ]
    assert list(
        xlsx.read_cells(xlsx_package({"Empty": "", "R&D": rows_xml}, shared_strings))
    ) == [
        ("R&D", 2, 1, "shared"),
        ("R&D", 2, 2, "inline "),
        ("R&D", 2, 3, "1.1000000000000001"),
        ("R&D", 2, 4, "FALSE"),
        ("R&D", 2, 27, "saved"),
        ("R&D", 2, 28, "TRUE"),
        ("R&D", 3, 1, "a\r\nb _x0041_"),
    ]


def test_decoder_runs_on_executors_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps((xlsx, xlsx_bytes({"Rates": {"B4": "x"}})))
    executor_script = (
        "import pickle, sys; sys.modules['sheetledger'] = None; decoder, content = pickle.load(sys.stdin.buffer); "
        "assert list(decoder.read_cells(content)) == [('Rates', 4, 2, 'x')]"
    )
    subprocess.run(
        [sys.executable, "-c", executor_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
    )


def test_folder_scan_round_trips_workbook_cells(spark, tmp_path):
    workbooks = generate_edge_case_workbooks(seed=2)
    names = [
        "{}__estimate (2).xlsx",
        "{}__copie révisée.XLSM",
        "2024/03/{}__[final] 100%.xlsx",
    ]
    inbox = write_files(
        tmp_path / "inbox",
        {names[n % 3].format(n): workbook for n, workbook in workbooks.items()},
    )
    expected = [
        (*cell, "ok")
        for cell in cell_rows(workbooks)
        if cell[-1] not in (None, *NULL_STRINGS)
    ]
    assert_rows(scan_workbooks(spark, inbox, tmp_path / "cells"), expected)
    assert spark.read.parquet(str(tmp_path / "cells")).count() == len(expected)


def test_each_unreadable_file_produces_one_row(spark, tmp_path):
    # The corrupt files are synthetic test data.
    valid_row = '<row r="1"><c r="A1"><v>7</v></c></row>'
    files = {
        "1__empty.xlsx": b"",
        "_deep/.er/2__empty.xlsm": b"",
        "3__cut.xlsx": xlsx_bytes(sample_mod())[:900],
        "4__text.txt": b"item,cost\n",
        "5__second sheet.xlsx": xlsx_package({"Good": valid_row, "Bad": "<row>"}),
        "6__lost string.xlsx": xlsx_package(
            {"Bad": '<row r="1"><c r="A1" t="s"><v>4</v></c></row>'}
        ),
        "7__good.xlsx": xlsx_package({"Good": valid_row}),
    }
    temp_files = {"8__uploading.xlsx.part": b"x", ".7__good.xlsx.crc": b""}
    inbox = write_files(tmp_path / "inbox", files | temp_files)
    unreadable = [(n, None, None, None, None, "unreadable_file") for n in range(1, 7)]
    scan = scan_workbooks(spark, inbox, tmp_path / "cells", ignore=TEMP_FILE_PATTERN)
    assert_rows(scan, [*unreadable, (7, "Good", 1, 1, "7", "ok")])
    assert_rows(
        scan_workbooks(
            spark, inbox, tmp_path / "fewer", sheets=["Rates"], ignore=TEMP_FILE_PATTERN
        ),
        unreadable,
    )
    assert scan_workbooks(spark, inbox, tmp_path / "all").count() == len(
        files | temp_files
    )


def test_workbook_larger_than_batch_is_decoded_atomically(spark):
    rows_xml = "".join(f"<row><c><v>{n}</v></c></row>" for n in range(1, 26))
    files = [
        (1, xlsx_package({"Long": rows_xml})),
        (2, xlsx_package({"Long": rows_xml, "Bad": "<row>"})),
        (3, None),
    ]
    scan = decode_workbooks(
        table(spark, "workbook_id bigint, content binary", files), batch_cells=10
    )
    unreadable = [(n, None, None, None, None, "unreadable_file") for n in (2, 3)]
    assert_rows(
        scan, [(1, "Long", n, 1, str(n), "ok") for n in range(1, 26)] + unreadable
    )


def test_each_file_gets_a_unique_id(spark, tmp_path):
    inbox = write_files(
        tmp_path,
        dict.fromkeys(
            ["5__a.xlsx", "5__b.xlsx", "_a: b.xlsx", "sub/.a.xlsx"], sample_mod()
        ),
    )
    ids = [
        row.workbook_id
        for row in Uploads.from_folder(spark, inbox).files.orderBy("path").collect()
    ]
    assert ids[0] == 5
    assert len(set(ids)) == 4 and min(ids[1:]) > 10**18


def test_empty_folder_returns_no_cells(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    assert scan_workbooks(spark, tmp_path / "inbox", tmp_path / "cells").collect() == []
