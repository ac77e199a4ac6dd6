import csv
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from sheetledger.reports.exports import COMPANY_LIST, RATE_SHEET
from sheetledger.sources.csv_export import export_csv, read_csv
from tests.builders import table
from tests.comparison import assert_rows
from tests.stores import new_store

SCHEMA = "one string, other string"


def read_csv_records(folder: str) -> list[list[str]]:
    (file,) = Path(folder).glob("*.csv")
    with file.open(newline="", encoding="utf-8") as stream:
        return list(csv.reader(stream))


def test_arbitrary_text_round_trips_with_spark_and_stdlib_readers(spark, tmp_path):
    rng = Random(0)
    fragments = [
        ",",
        '"',
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\\",
        "#",
        "é",
        "😀",
        "'",
        "a",
        "NULL",
        "\ufeff",
        "\u2028",
        "\0",
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(500)),
        "x" * 40_000,
    ]
    rows = [*zip(texts, reversed(texts)), (None, None), ("", ""), ("One", "The Other")]
    path = export_csv(
        table(spark, SCHEMA, rows), tmp_path / "report", ["One", "The Other"]
    )
    assert_rows(read_csv(spark, path, SCHEMA, ["One", "The Other"]), rows)
    header, *records = read_csv_records(path)
    assert header == ["One", "The Other"]
    assert sorted(records) == sorted(
        [first or "", second or ""] for first, second in rows
    )


def test_export_overwrites_previous_output_only_on_success(spark, tmp_path):
    export_csv(table(spark, SCHEMA, [("old", "row")]), tmp_path / "report", ["A", "B"])
    path = export_csv(
        table(spark, SCHEMA, [("new", "row")]), tmp_path / "report", ["A", "B"]
    )
    with pytest.raises(PySparkException):
        export_csv(spark.range(1).selectExpr("id", "1 / id"), path, ["A", "B"])
    assert read_csv_records(path) == [["A", "B"], ["new", "row"]]


def test_rate_sheet_and_company_list_headers(spark, tmp_path):
    store = new_store(spark, tmp_path / "store")
    assert read_csv_records(RATE_SHEET.export(store, tmp_path)) == [
        [
            "Staff Name",
            "Professional Level",
            "Company",
            "Rate",
            "Company Class",
            "Rate Sheet",
        ]
    ]
    header, *companies = read_csv_records(COMPANY_LIST.export(store, tmp_path))
    assert header == ["Company", "Class"]
    assert sorted(companies) == [
        ["Alder", "Prime"],
        ["Birch", "Small"],
        ["Cedar", "Other"],
        *[["Elm", "Small"]] * 2,
    ]
