"""Build test workbooks and tables. All companies, people and amounts are fictional."""

import io
import os
import re
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZipFile, ZipInfo

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sheetledger.schemas import (
    COST_TYPE,
    MONEY_TYPE,
    STORE_TABLES,
    TABLES,
    WORKBOOK_TABLES,
    parse_column_types,
)

SETUP = "Task Order Setup"
LABOR = "Labor Hours and Deliverables"
TRAVEL = "Travel"
EXPENSES = "Expenses"
RATES = "Rates"

# Sheet name -> cell address -> value.
Workbook = dict[str, dict[str, object]]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY_TYPE: pa.decimal128(18, 6),
    COST_TYPE: pa.decimal128(31, 6),
}

CLASSES = [(1, "Prime"), (2, "Small"), (3, "Other")]
# Dune references a missing class, Elm is duplicated, and Ghost is deliberately absent.
COMPANIES = [
    (1, "Alder", "ALD", 1),
    (2, "Birch", "BIR", 2),
    (3, "Cedar", "CED", 3),
    (4, "Dune", "DUN", 9),
    (5, "Elm", "ELM", 2),
    (6, "Elm", "EL2", 2),
]

# File names that some tools treat as hidden, interpret as globs or cannot decode. The last two are Latin-1.
EDGE_CASE_FILE_NAMES = [
    "budget 2nd.part",
    ".x.crc",
    "_SUCCESS",
    "Mod 2: a,b {c,d} [e]?.xlsx",
    "two\nlines\\",
    "révisé.xlsx",
    "r%E9vis%E9.xlsx",
    os.fsdecode(b"r\xe9vis\xe9.xlsx"),
    os.fsdecode(b"\xe9t\xe9/no extension"),
]


def grid(columns: str, rows: Mapping[int, Iterable]) -> dict[str, object]:
    """Map cell addresses to row values using the given column letters. None values are skipped."""
    return {
        f"{column}{row_no}": value
        for row_no, values in rows.items()
        for column, value in zip(columns, values)
        if value is not None
    }


def sample_mod(
    title: str = "Task Order 7 Mod 2: Soil Study: Phase B",
    **edits: Mapping[str, object],
) -> Workbook:
    """Build a mod covering most rules. ``edits`` override cells in ``setup``, ``labor``, ``travel`` or ``expenses``.

    Its costs total 3392.25, of which 2952.25 can be stored.
    """
    setup = {
        "C1": title,
        "C2": "Project 4100-015",
        "C3": "Period 10/01/19 to 09/30/20",
    } | grid("BC", {7: [1, "Field work"], 8: [3, "."], 9: [2, "Reporting"], 10: [4]})
    roster = grid(
        "FGHIJKL",
        {
            7: ["Alder", "Alder", "Birch", "Ghost", "Birch", None, "Alder"],
            8: ["p1", "p2", "p3", "p4", "p5", "-", "p9"],
            9: [100, 80.5, 120, 50, None, None, 999],
        },
    )
    work_items = grid(
        "BCDEFGHIJKL",
        {
            10: [1, "Field work", None, 0],
            11: [
                "1.1000000000000001",
                "Sampling",
                "Field log",
                17,
                10,
                4,
                3,
                None,
                None,
                None,
                5,
            ],
            12: [1.2, "Analysis", None, None, 0, None, None, 2, 6],
            13: [None, "Subtotal", None, 25, 10],
            14: [2.1, "Draft", "Report", 2.5, None, None, 2.5],
            15: [2.9, "Proofing", None, 1],
            16: [2.3, "Footer", None, 8, 8],
            19: [3, "."],
        },
    )
    travel = grid(
        "ABDU",
        {
            23: [1.1, "Alder", "Site visit", 850.25],
            24: [2.1, "Ghost", "Hearing", 300],
            25: [2.2, "Birch", None, 100],
            26: [9.1, "Birch", "Extra trip", 40],
        },
    )
    expenses = grid(
        "ABDG",
        {
            19: [1.1, "Birch", "Driller's tape", 120],
            20: [2.1, "Alder", "Printing", 0],
            21: [None, None, "Total", 120],
        },
    )
    sheets = {
        "setup": (SETUP, setup),
        "labor": (LABOR, roster | work_items),
        "travel": (TRAVEL, travel),
    }
    sheets["expenses"] = (EXPENSES, expenses)
    return {
        sheet: {**cells, **edits.get(key, {})} for key, (sheet, cells) in sheets.items()
    }


def rate_sheet(company: str, effective_date: str, *staff: tuple) -> Workbook:
    header = {"B4": f"Company: {company}", "B5": f"Effective {effective_date}"}
    return {RATES: header | grid("ABC", dict(enumerate(staff, 10)))}


def position(address: str) -> tuple[int, int]:
    letters, digits = re.fullmatch("([A-Z]+)([0-9]+)", address).groups()
    return int(digits), sum(
        26**power * (ord(letter) - 64) for power, letter in enumerate(reversed(letters))
    )


def cell_rows(workbooks: Mapping[int, Workbook]) -> list[tuple]:
    return [
        (workbook_id, sheet, *position(address), None if value is None else str(value))
        for workbook_id, workbook in workbooks.items()
        for sheet, values in workbook.items()
        for address, value in values.items()
    ]


def arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. ``schema`` is a table name or a DDL schema string."""
    rows, columns = list(rows), {}
    for index, (name, dtype) in enumerate(
        parse_column_types(TABLES.get(schema, schema)).items()
    ):
        values = [row[index] for row in rows]
        if dtype in (MONEY_TYPE, COST_TYPE):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        columns[name] = pa.array(values, ARROW_TYPES[dtype])
    return pa.table(columns)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def cells(spark: SparkSession, workbooks: Mapping[int, Workbook]) -> DataFrame:
    return table(spark, "sheet_cells", cell_rows(workbooks))


def write_tables(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all workbook and store tables to ``folder`` as Parquet. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in WORKBOOK_TABLES | STORE_TABLES:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def xlsx_package(
    sheets: Mapping[str, str], shared_strings: Iterable[str] = ()
) -> bytes:
    """Build an XLSX archive from sheet row XML and shared string XML. Sheet parts are numbered in reverse tab order."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    package_xmlns = (
        'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    )
    rels_uri = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def build_relationships(*targets: tuple[str, str]) -> str:
        elements = "".join(
            f'<Relationship Id="rId{index}" Type="{rels_uri}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships {package_xmlns}>{elements}</Relationships>"

    parts = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="rId{index}"/>'
        for index, name in enumerate(sheets)
    )
    members = {
        "_rels/.rels": build_relationships(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_uri}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships(
            *(("worksheet", part) for part in parts), ("sharedStrings", "/xl/texts.xml")
        ),
        "xl/texts.xml": f"<sst {main_xmlns}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
    }
    for part, rows in zip(parts, sheets.values()):
        members[f"xl/{part}"] = (
            f"<worksheet {main_xmlns}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(ZipInfo(name), text)
    return buffer.getvalue()


def xlsx_bytes(workbook: Workbook) -> bytes:
    """Serialize a workbook to XLSX, storing text as shared strings and numbers as cell values."""
    shared_strings, sheets = [], {}
    for sheet, values in workbook.items():
        rows: dict[int, str] = {}
        for address in sorted(
            (address for address in values if values[address] is not None), key=position
        ):
            value, type_attr = values[address], ""
            if isinstance(value, str):
                shared_strings.append(f'<t xml:space="preserve">{escape(value)}</t>')
                value = len(shared_strings) - 1
                type_attr = ' t="s"'
            row_no = position(address)[0]
            rows[row_no] = (
                rows.get(row_no, "") + f'<c r="{address}"{type_attr}><v>{value}</v></c>'
            )
        sheets[sheet] = "".join(
            f'<row r="{row_no}">{row}</row>' for row_no, row in rows.items()
        )
    return xlsx_package(sheets, shared_strings)


def write_files(folder: Path, files: Mapping[str, Workbook | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content if isinstance(content, bytes) else xlsx_bytes(content)
        )
    return str(folder)
