from datetime import UTC, date, datetime
from random import Random

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from sheetledger.functions import amounts, cells, dates, text
from sheetledger.session import changed_settings
from tests.builders import table


@pytest.fixture
def assert_maps(spark):
    def assert_mapping(expression: Column, expected: dict) -> None:
        rows = (
            table(spark, "value string", [(value,) for value in expected])
            .select("value", expression)
            .collect()
        )
        assert dict(rows) == expected

    return assert_mapping


def test_detects_blank_values(assert_maps):
    assert_maps(
        cells.is_not_blank(),
        {
            "": False,
            "N/A": False,
            "nan": False,
            None: None,
            " ": True,
            "na": True,
            "0": True,
        },
    )


def test_parses_numbers(assert_maps):
    valid_numbers = {
        "12": 12,
        "-0.25": -0.25,
        "+6.25E-2": 0.0625,
        "5.": 5,
        ".5": 0.5,
        "999999999.5": 999999999.5,
    }
    invalid_inputs = [
        "$1,200.00",
        "12,5",
        " 4",
        "4\n",
        "1e9",
        "-1e999",
        "Infinity",
        "1d",
        "0x1F",
        "٣",
        ".",
        "1e",
        "",
        None,
    ]
    assert_maps(cells.number("value"), valid_numbers | dict.fromkeys(invalid_inputs))


def test_rejects_long_invalid_number_without_regex_backtracking(assert_maps):
    assert_maps(cells.number("value"), {"1" * 200_000 + "x": None, "0" * 5000 + "7": 7})


def test_parses_item_numbers(assert_maps):
    assert_maps(
        cells.parse_subtask_number("value"),
        {"2.9": 2, "-1.9": -1, "0.5": 0, "2a": None},
    )
    assert_maps(
        cells.parse_integer("value"), {"8.0": 8, "8E0": 8, "8.5": None, " 8": None}
    )


def test_formats_item_numbers(assert_maps):
    expected = {
        "1.10": "1.1",
        "1.1000000000000001": "1.1",
        "2": "2.0",
        "0": "0.0",
        "1E7": "10000000.0",
        "2e-4": "0.0002",
    }
    assert_maps(cells.format_item_number("value"), expected | {"1.2.1": None})


def test_item_numbers_use_shortest_positional_notation_across_magnitudes(assert_maps):
    rng = Random(0)
    inputs = [
        f"{rng.uniform(-9, 9):.{rng.randrange(18)}f}e{rng.randrange(-30, 9)}"
        for _ in range(3000)
    ]
    assert_maps(
        cells.format_item_number("value"),
        {s: np.format_float_positional(float(s), trim="0") for s in inputs},
    )


def test_parses_header_text(assert_maps):
    assert_maps(
        text.extract_digits("value", 1),
        {"TO 04 mod 07 (rev 2)": "07", "TO 4": None, "٣ 4": None},
    )
    assert_maps(
        text.extract_project_number("value"),
        {"Job 88157": "157", "157 ": None, "157\n": None, "57": None},
    )
    assert_maps(
        text.extract_labelled_value("value"),
        {"a:\xa0b c\t: d": "b c", "a:": "", "a": None},
    )
    assert_maps(text.normalize_text("value"), {"\u2003 É\xa0\n B ": "é b"})
    assert_maps(
        text.file_stem("value"), {"A.B-200101.xlsx": "A", "MOD1_015-7": "MOD1_015-7"}
    )


def test_parses_date_tokens(assert_maps):
    assert_maps(
        dates.extract_date_token("value", 1),
        {"01/02/19-03/04/20": "03/04/20", "01/02/2019 to 03/04/20": None},
    )
    valid_dates = {
        "01/01/69": date(1969, 1, 1),
        "12/31/68": date(2068, 12, 31),
        "02/29/00": date(2000, 2, 29),
    }
    assert_maps(
        dates.parse_short_date("value"),
        valid_dates | dict.fromkeys(["02/30/19", "13/01/19", "00/10/19", None]),
    )


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 12, tzinfo=UTC),
    ]
    with changed_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        rows = (
            table(spark, "moment timestamp", zip(timestamps))
            .select(dates.to_utc_date("moment"))
            .collect()
        )
    assert [day for (day,) in rows] == [timestamp.date() for timestamp in timestamps]


def test_stable_sum_does_not_depend_on_row_order(spark):
    rng = Random(0)
    values = [rng.uniform(-1e5, 1e5) for _ in range(200)]
    rows = [
        (permutation_id, value)
        for permutation_id in range(10)
        for value in rng.sample(values, len(values))
    ]
    grouped = table(spark, "shuffle int, value double", rows).groupBy("shuffle")
    totals = grouped.agg(
        amounts.stable_sum("value").alias("stable"), F.sum("value").alias("plain")
    ).collect()
    assert len({row.plain for row in totals}) > 1
    assert list({row.stable for row in totals}) == [
        pytest.approx(sum(values), abs=1e-9)
    ]


def test_rates_are_compared_at_six_decimals(spark):
    cases = [(99.50000000000001, 99.5), (1.0000005, 1.0), (1.0, 1.000001), (1.0, None)]
    results = (
        table(spark, "a double, b double", cases)
        .select(amounts.compare_rates("a", "b", "none"))
        .collect()
    )
    assert [result for (result,) in results] == ["match", "above", "below", "none"]
