"""Cell layouts of the two workbook templates. Rows and columns are 1-based (column A is 1).

Extractors and loads take a layout as an argument, so a revised template only needs a new layout definition.
"""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Header:
    """Individual cells of a sheet, mapping field names to (row, column)."""

    sheet: str
    cells: Mapping[str, tuple[int, int]]


@dataclass(frozen=True)
class Block:
    """A region with one record per row starting at ``first_row``, mapping field names to columns."""

    sheet: str
    first_row: int
    columns: Mapping[str, int]


@dataclass(frozen=True)
class Band:
    """A region with one record per column starting at ``first_column``, mapping field names to rows."""

    sheet: str
    first_column: int
    rows: Mapping[str, int]


Region = Header | Block | Band


@dataclass(frozen=True)
class HoursMatrix:
    """A matrix with work items as rows and staff as columns. A marker cell terminates each axis."""

    work: Block
    staff: Band
    column_marker: str
    row_marker: str
    # Number of rows directly above the row marker that contain sheet totals rather than work items.
    footer_rows: int


@dataclass(frozen=True)
class ModLayout:
    """Layout of a task-order modification: header, subtasks, labor plan, travel and expenses."""

    header: Header
    subtasks: Block
    labor: HoursMatrix
    travel: Block
    expenses: Block

    @property
    def regions(self) -> list[Region]:
        return [
            self.header,
            self.subtasks,
            self.labor.work,
            self.labor.staff,
            self.travel,
            self.expenses,
        ]

    @property
    def sheets(self) -> set[str]:
        return {region.sheet for region in self.regions}

    @property
    def cost_blocks(self) -> dict[str, Block]:
        """The blocks with an explicit cost per line, keyed by item type."""
        return {"travel": self.travel, "expense": self.expenses}


@dataclass(frozen=True)
class RateLayout:
    """Layout of a company's rate sheet: header, rate per person and rate per professional level."""

    header: Header
    staff: Block
    levels: Block

    @property
    def regions(self) -> list[Region]:
        return [self.header, self.staff, self.levels]

    @property
    def sheets(self) -> set[str]:
        return {region.sheet for region in self.regions}


MOD_LAYOUT = ModLayout(
    header=Header(
        "Task Order Setup", {"title": (1, 3), "project": (2, 3), "period": (3, 3)}
    ),
    subtasks=Block("Task Order Setup", 7, {"number": 2, "name": 3}),
    labor=HoursMatrix(
        work=Block(
            "Labor Hours and Deliverables",
            7,
            {"number": 2, "work_name": 3, "deliv_name": 4, "total": 5},
        ),
        staff=Band(
            "Labor Hours and Deliverables", 6, {"company": 7, "staff": 8, "rate": 9}
        ),
        column_marker="-",
        row_marker=".",
        footer_rows=3,
    ),
    travel=Block("Travel", 23, {"number": 1, "company": 2, "name": 4, "cost": 21}),
    expenses=Block("Expenses", 19, {"number": 1, "company": 2, "name": 4, "cost": 7}),
)

RATE_LAYOUT = RateLayout(
    header=Header("Rates", {"sender": (4, 2), "effective": (5, 2)}),
    staff=Block("Rates", 10, {"name": 1, "level": 2, "rate": 3}),
    levels=Block("Rates", 8, {"level": 4, "rate": 5}),
)
