"""Pivot a long-format table of cells into records with named string columns.

Cells are filtered first, so predicates are pushed down to the Parquet scan, and then pivoted in a single aggregation
that also deduplicates them. Each record covers a few cells, never a whole workbook.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, when

from sheetledger.functions.cells import is_not_blank
from sheetledger.layout import Band, Block, Header, Region
from sheetledger.sources.scratch import materialize


def filled_cells(cells: DataFrame, sheet: str) -> DataFrame:
    """Return the non-blank cells of a sheet."""
    return cells.filter((col("sheet") == sheet) & is_not_blank())


def pivot_cells(
    cells: DataFrame, keys: Iterable[str], fields: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per ``keys``, filling each field from the cell that matches its SQL condition."""
    agg_exprs = [
        expr(f"max(IF({condition}, value, NULL)) AS {field}")
        for field, condition in fields.items()
    ]
    return cells.groupBy(*keys).agg(*agg_exprs)


def read_region(cells: DataFrame, region: Region) -> DataFrame:
    """Read a region's records from every workbook, with one string column per field and null for blank cells.

    A block yields one record per ``row_no`` and a band one per ``col_no``, provided at least one field is non-blank.
    A header yields one record for each workbook that has any non-blank cell on its sheet.
    """
    shape = _Shape.of(region)
    return pivot_cells(
        cells.filter(shape.holds & is_not_blank()),
        ["workbook_id", *shape.axis],
        shape.fields,
    )


def read_regions(cells: DataFrame, *regions: Region) -> list[DataFrame]:
    """Read several regions like ``read_region``, using one scan and one shuffle. The records are materialized."""
    shapes = [_Shape.of(region) for region in regions]
    # Regions may overlap, so emit one row for each region that contains the cell.
    region_tags = [
        when(
            shape.holds,
            expr(
                f"({region_idx} AS region, {shape.position} AS position, {shape.slot} AS slot)"
            ),
        )
        for region_idx, shape in enumerate(shapes)
    ]
    tagged_cells = (
        cells.filter(reduce(or_, (shape.holds for shape in shapes)) & is_not_blank())
        .select("workbook_id", "value", inline(array(*region_tags)))
        .filter("region IS NOT NULL")
    )
    slot_conditions = {
        f"slot_{slot}": f"slot = {slot}"
        for slot in range(max(len(shape.fields) for shape in shapes))
    }
    records = pivot_cells(
        tagged_cells, ["region", "workbook_id", "position"], slot_conditions
    )
    records = materialize(records.sortWithinPartitions("region"))
    return [
        records.filter(f"region = {region_idx}").selectExpr(
            "workbook_id",
            *(f"position AS {axis}" for axis in shape.axis),
            *(f"slot_{slot} AS {field}" for slot, field in enumerate(shape.fields)),
        )
        for region_idx, shape in enumerate(shapes)
    ]


def select_block_cells(
    cells: DataFrame, blocks: Mapping[str, Block], tag_col: str
) -> DataFrame:
    """Return the non-blank cells of non-overlapping blocks, with their ``field`` and the block name in ``tag_col``."""
    shapes = {name: _Shape.of(block) for name, block in blocks.items()}
    tag_exprs, field_exprs = [], []
    for name, shape in shapes.items():
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{field}'"
            for field, condition in shape.fields.items()
        )
        tag_exprs.append(when(shape.holds, name))
        field_exprs.append(when(shape.holds, expr(f"CASE {when_clauses} END")))
    return cells.filter(
        reduce(or_, (shape.holds for shape in shapes.values())) & is_not_blank()
    ).select(
        "workbook_id",
        coalesce(*tag_exprs).alias(tag_col),
        "row_no",
        coalesce(*field_exprs).alias("field"),
        "value",
    )


@dataclass(frozen=True)
class _Shape:
    """Cell predicates for a region: ``holds`` tests membership, and ``fields`` maps each field to its SQL condition."""

    holds: Column
    axis: tuple[str, ...]
    fields: Mapping[str, str]

    @classmethod
    def of(cls, region: Region) -> "_Shape":
        on_sheet = col("sheet") == region.sheet
        match region:
            case Header(cells=positions):
                fields = {
                    field: f"row_no = {row} AND col_no = {column}"
                    for field, (row, column) in positions.items()
                }
                return cls(on_sheet, (), fields)
            case Block(first_row=start, columns=positions):
                axis, field_axis = "row_no", "col_no"
            case Band(first_column=start, rows=positions):
                axis, field_axis = "col_no", "row_no"
        in_bounds = expr(
            f"{axis} >= {start} AND {field_axis} IN ({', '.join(map(str, positions.values()))})"
        )
        return cls(
            on_sheet & in_bounds,
            (axis,),
            {field: f"{field_axis} = {pos}" for field, pos in positions.items()},
        )

    @property
    def position(self) -> str:
        return self.axis[0] if self.axis else "0"

    @property
    def slot(self) -> str:
        return f"CASE {' '.join(f'WHEN {cond} THEN {slot}' for slot, cond in enumerate(self.fields.values()))} END"
