"""Generate small random tables with frequent key collisions, duplicates and missing values.

All data, including the deliberately malformed strings, is synthetic.
"""

from datetime import date, timedelta
from random import Random

from tests.builders import (
    EXPENSES,
    LABOR,
    RATES,
    SETUP,
    TRAVEL,
    Workbook,
    cell_rows,
    grid,
)

KNOWN_COMPANY_NAMES = [
    "Alder",
    "Birch, Ltd.",
    'Cedar "North"',
    "Dune Ingeniería",
    "Elm",
    "Elm",
    " Fir ",
]
WORKBOOK_COMPANY_NAMES = [
    *KNOWN_COMPANY_NAMES,
    "alder",
    "Birch,  Ltd",
    "Dune Ingenieria",
    "Ghost",
    "El",
    "N/A",
    None,
]
STAFF_NAMES = [
    "Ann Oak",
    "ann  oak",
    "Anne Oak",
    "Bo O'Neil",
    "Cy Ümit",
    "To Be Named",
    " Di\nRay ",
    None,
]
LEVELS = ["Junior Chemist", "Lead Chemist", "lead chemist", "Planner 3", None]
WORK_ITEM_NAMES = ["Sample", "Map", "Draft", "Check", "Model", "Inspect", None]
ITEM_NUMBERS = [
    "1.1",
    "1.10",
    "1.1000000000000001",
    "2",
    "2.9",
    "3.1",
    "9.1",
    "-0.5",
    "1E0",
    "+2.50",
    ".5",
    "",
    None,
]
AMOUNTS = [
    "0",
    "1",
    "2.5",
    "-2.5",
    "6.25E-2",
    "80.5",
    "99.500000000000014",
    "100",
    "128.76615",
    "nan",
    None,
]
INVALID_NUMBERS = [
    "$1,200.00",
    "12,5",
    " 4",
    "1e9",
    "TBD",
    "٣",
    "4\n",
    "Infinity",
    "1d",
    "0x1F",
]
PROJECTS = ["015", "042"]
TASKS = ["7", "07", "8"]
MODS = ["1", "01", "2", "3", "9", "10"]
DATES = [
    date(1969, 1, 1),
    date(2018, 12, 31),
    date(2020, 1, 1),
    date(2020, 7, 1),
    date(2023, 1, 1),
    date(2068, 1, 1),
]
ITEM_TYPE_VALUES = ["work", "work", "travel", "expense", "Work"]


class _RandomValueGenerator(Random):
    def sometimes(self, probability: float, rare_values: list, common_values: list):
        return self.choice(
            rare_values if self.random() < probability else common_values
        )

    def nullable(self, values):
        return self.sometimes(0.1, [None], list(values))

    def amount(self, invalid_probability: float) -> str | None:
        return self.sometimes(invalid_probability, INVALID_NUMBERS, AMOUNTS)

    def item_number(self) -> str | None:
        return self.sometimes(0.005, INVALID_NUMBERS, ITEM_NUMBERS)


def generate_edge_case_workbooks(seed: int) -> dict[int, Workbook]:
    rng, workbooks = _RandomValueGenerator(seed), {}
    for workbook_id in rng.sample(range(1, 1000), 80):
        generators = rng.choice(
            [
                [_generate_mod],
                [_generate_mod],
                [_generate_mod],
                [_generate_rate_sheet],
                [_generate_rate_sheet],
                [_generate_mod, _generate_rate_sheet],
                [],
            ]
        )
        workbook = {"Notes": {"A1": rng.choice(["Draft", "NULL"])}}
        for generate in generators:
            workbook |= generate(rng)
        workbooks[workbook_id] = rng.sometimes(
            0.15, list(workbooks.values()) or [workbook], [workbook]
        )
    return workbooks


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = _RandomValueGenerator(seed)
    choice, nullable = rng.choice, rng.nullable
    cells = cell_rows(generate_edge_case_workbooks(seed))
    cells += rng.sample(cells, len(cells) // 10)
    rng.shuffle(cells)

    def generate_event(event_id: int) -> tuple:
        start = date(2020, 1, 1) + timedelta(10 * rng.randrange(20))
        end = start + timedelta(choice([-1, 0, 8, 9, 30, 70]))
        mod_no = rng.sometimes(0.1, ["x", "1" * 19, "2\n"], MODS)
        return (
            event_id,
            choice(PROJECTS),
            choice(TASKS[1:]),
            nullable([start]),
            nullable([end]),
            mod_no,
            nullable(range(30)),
            "mod",
        )

    flags = [True, True, False]
    return {
        "sheet_cells": cells,
        "company_classes": [(1, "Prime"), (2, "Small"), (3, None), (4, "Unused")],
        "companies": [
            (company_id, name, nullable(["AB", "C.D"]), nullable([1, 2, 2, 3, 9]))
            for company_id, name in enumerate([*KNOWN_COMPANY_NAMES, None, ""])
        ],
        "stored_files": [
            (file_id, nullable([1, 2]), nullable(["AB-200101", "C", ""]), None)
            for file_id in range(25)
        ],
        "staff_rates": [
            (
                staff_id,
                choice([*STAFF_NAMES, ""]),
                choice(LEVELS),
                nullable([0, 8.05, 80.5, 99.5, 100, 301.5]),
                nullable(range(10)),
            )
            + (rng.sometimes(0.1, [None, *DATES], DATES[1:-1]), nullable(range(30)))
            for staff_id in range(250)
        ],
        "budget_events": [generate_event(event_id) for event_id in range(25)],
        "project_tasks": [
            (
                task_id,
                choice(TASKS),
                choice(PROJECTS),
                choice(WORK_ITEM_NAMES),
                nullable(flags),
            )
            for task_id in range(-1, 4)
        ],
        "project_subtasks": [
            (
                sub_id,
                rng.randrange(4),
                choice(WORK_ITEM_NAMES),
                nullable(flags),
                rng.randrange(-1, 6),
            )
            for sub_id in range(15)
        ],
        "project_items": [
            (
                item_id,
                item_type,
                nullable(["1.1", "2.0"]),
                nullable(WORK_ITEM_NAMES[:2]),
                nullable(flags),
                nullable([0, 1, 2, 3, 14, 15]),
            )
            for item_id in range(30)
            for item_type in dict.fromkeys(ITEM_TYPE_VALUES)
            if rng.random() < 0.9
        ],
        "deliverables": [
            (
                deliv_id,
                choice(WORK_ITEM_NAMES),
                nullable(flags),
                rng.randrange(33),
                nullable([True, False]),
                choice(ITEM_TYPE_VALUES),
            )
            for deliv_id in range(60)
        ],
        "budget_costs": [
            (
                cost_id,
                choice(ITEM_TYPE_VALUES),
                rng.randrange(33),
                nullable(range(10)),
                nullable([0, 5, -5, 10, 0.000001]),
                nullable(range(28)),
            )
            for cost_id in range(200)
        ],
    }


def _generate_mod(dice: _RandomValueGenerator) -> Workbook:
    choice = dice.choice
    title = f"Task {choice(TASKS)} mod {choice(MODS)} (rev 4)" + dice.sometimes(
        0.05, [""], [":", ":\xa0 Weirs\t: B"]
    )
    periods = [
        "01/31/20-03/01/20",
        "From 12/31/99 to 01/01/00 (02/30/20)",
        "03/01/20 to 02/01/20",
        "05/05/21 05/05/21",
    ]
    setup = {
        "C1": title,
        "C2": f"Job 88{choice(PROJECTS)}{dice.sometimes(0.05, [' ', chr(10)], [''])}",
        "C3": dice.sometimes(
            0.05, ["10/01/2019 to 09/30/2020", "02/29/21 to 03/01/21", None], periods
        ),
    }
    subtasks = {
        row: [
            choice(["1", "2", "2.0", "3", "0", "2.5", "2a", None]),
            choice([*WORK_ITEM_NAMES, "."]),
        ]
        for row in range(6, 10)
    }
    n_staff = dice.randrange(5)
    last_row = dice.randrange(10, 24)
    labor = grid(
        "FGHIJK",
        {
            7: [choice(WORKBOOK_COMPANY_NAMES) for _ in range(6)],
            8: [
                *(choice(STAFF_NAMES) for _ in range(n_staff)),
                dice.sometimes(0.05, ["- "], ["-"]),
                choice(["-", "Late"]),
            ],
            9: [dice.amount(0.01) for _ in range(6)],
        },
    )
    for row in range(10, last_row):
        hours = [dice.amount(0.003) for _ in range(6)]
        labor |= grid(
            "BCDEFGHIJK",
            {
                row: [
                    dice.item_number(),
                    choice(WORK_ITEM_NAMES),
                    choice(WORK_ITEM_NAMES),
                    dice.amount(0.1),
                    *hours,
                ]
            },
        )
    labor |= {
        f"C{last_row}": dice.sometimes(0.05, [".."], ["."]),
        "C6": ".",
        "D8": dice.sometimes(0.05, ["-"], [None]),
    }

    def generate_line_items(first_row: int) -> dict[int, list]:
        rows = range(first_row - 1, first_row + dice.randrange(6))
        return {
            row: [
                dice.item_number(),
                choice(WORKBOOK_COMPANY_NAMES),
                choice(WORK_ITEM_NAMES),
                dice.amount(0.15),
            ]
            for row in rows
        }

    return {
        SETUP: setup | grid("BC", subtasks),
        LABOR: labor,
        TRAVEL: grid("ABDU", generate_line_items(23)),
        EXPENSES: grid("ABDG", generate_line_items(19)),
    }


def _generate_rate_sheet(dice: _RandomValueGenerator) -> Workbook:
    effective_dates = [
        "01/01/20",
        "02/01/24",
        "02/01/24 until 01/01/25",
        "01/01/69",
        "12/31/68",
    ]
    separator = dice.sometimes(0.05, [" "], [":", ": "])
    header = {
        "B4": f"Company{separator}{dice.choice(WORKBOOK_COMPANY_NAMES)}{dice.choice(['', ' : rates'])}",
        "B5": dice.sometimes(0.1, ["13/01/20", "01/01/2020", None], effective_dates),
    }
    rows = {
        row: [
            dice.choice(STAFF_NAMES),
            dice.choice(LEVELS),
            dice.amount(0.2),
            dice.choice(LEVELS),
            dice.amount(0.2),
        ]
        for row in range(7, dice.randrange(9, 16))
    }
    return {RATES: header | grid("ABCDE", rows)}
