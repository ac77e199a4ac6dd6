"""Extract and validate complete mod workbooks."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from sheetledger.extract.labor import LaborSheets, find_end_markers
from sheetledger.extract.mods import parse_cost_lines, parse_headers, parse_subtasks
from sheetledger.functions.cells import row_hash
from sheetledger.layout import MOD_LAYOUT, ModLayout
from sheetledger.operators.sheets import read_regions
from sheetledger.session import run_concurrently
from sheetledger.sources.scratch import materialize

BLOCK_SIZE = 256


@dataclass(frozen=True)
class ExtractedMods:
    """The data extracted from a batch of mods. All but the hours is pivoted once and backed by a scratch table."""

    headers: DataFrame
    subtasks: DataFrame
    cost_lines: DataFrame
    labor: LaborSheets

    @classmethod
    def from_cells(
        cls, cells: DataFrame, layout: ModLayout = MOD_LAYOUT
    ) -> "ExtractedMods":
        matrix = layout.labor
        regions = [
            layout.header,
            layout.subtasks,
            matrix.work,
            matrix.staff,
            *layout.cost_blocks.values(),
        ]
        (header, subtasks, work, staff, *cost_dfs), markers = run_concurrently(
            cells.sparkSession,
            lambda: read_regions(cells, *regions),
            lambda: materialize(find_end_markers(cells, matrix)),
        )
        lines = (
            df.withColumn("item_type", lit(item_type))
            for item_type, df in zip(layout.cost_blocks, cost_dfs)
        )
        return cls(
            headers=parse_headers(header),
            subtasks=parse_subtasks(subtasks),
            cost_lines=parse_cost_lines(reduce(DataFrame.unionByName, lines)),
            labor=LaborSheets(cells, matrix, markers, work, staff),
        )

    def checked(self) -> DataFrame:
        """Return the headers with ``status`` set to the workbook's first validation error, or ``ok``.

        The errors are ``bad_header``, ``missing_marker`` (the labor sheet lacks an end marker) and ``bad_number``
        (an item number, labor rate or hours cell is neither blank nor numeric). ``last_row`` and ``last_col`` are the
        highest line and staff column positions. ``row_blocks`` and ``col_blocks`` list the occupied blocks of
        ``BLOCK_SIZE`` positions, always including block 0. ``records_hash`` is a checksum of the header, the
        status and all subtasks, staff columns, work items and cost lines.
        """

        def select_checks(
            df: DataFrame, row_expr: str, col_expr: str, is_invalid: str
        ) -> DataFrame:
            return df.selectExpr(
                "workbook_id", row_expr, col_expr, is_invalid, row_hash(*df.columns)
            )

        checks = [
            self.labor.bad_hours.selectExpr(
                "workbook_id", "row_no", "col_no", "true AS bad_number", "0L AS hash"
            ),
            select_checks(self.labor.staff_columns, "0", "col_no", "bad_rate"),
            select_checks(self.labor.work_items, "row_no", "0", "sub_no IS NULL"),
            select_checks(self.cost_lines, "row_no", "0", "sub_no IS NULL"),
            select_checks(self.subtasks, "row_no", "0", "false"),
        ]
        workbook_stats = (
            reduce(DataFrame.union, checks)
            .groupBy("workbook_id")
            .agg(
                expr("bool_or(bad_number) AS bad_number"),
                expr("bit_xor(hash) AS hash"),
                expr("max(row_no) AS last_row"),
                expr("max(col_no) AS last_col"),
                expr(f"collect_set(row_no div {BLOCK_SIZE}) AS row_blocks"),
                expr(f"collect_set(col_no div {BLOCK_SIZE}) AS col_blocks"),
            )
        )
        status_expr = """CASE WHEN status != 'ok' THEN status
                         WHEN stop_row IS NULL OR stop_col IS NULL THEN 'missing_marker'
                         WHEN bad_number THEN 'bad_number'
                         ELSE 'ok' END"""
        return (
            self.headers.join(self.labor.markers_to_join, "workbook_id", "left")
            .join(workbook_stats, "workbook_id", "left")
            .withColumn("status", expr(status_expr))
            .selectExpr(
                *self.headers.columns,
                f"{row_hash(*self.headers.columns, 'hash')} AS records_hash",
                *(
                    f"coalesce({column}, 0) AS {column}"
                    for column in ("last_row", "last_col")
                ),
                *(
                    f"sort_array(array_union(array(0L), coalesce({column}, array()))) AS {column}"
                    for column in ("row_blocks", "col_blocks")
                ),
            )
        )
