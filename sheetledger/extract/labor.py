"""Extract a mod's labor sheet: an hours matrix with work items as rows and staff as columns."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from sheetledger.functions.amounts import stable_sum
from sheetledger.functions.cells import (
    is_number,
    format_item_number,
    number,
    parse_subtask_number,
)
from sheetledger.layout import MOD_LAYOUT, HoursMatrix, ModLayout
from sheetledger.operators.joins import lookup, hint_sort_merge_if_large
from sheetledger.operators.partitions import repartition_by_row_count
from sheetledger.operators.sheets import filled_cells, read_region
from sheetledger.sources.scratch import materialize

ROW_KEY = ["workbook_id", "row_no"]
COLUMN_KEY = ["workbook_id", "col_no"]
AMOUNT_MAP_COLUMNS = ["staff_hours", "staff_cost", "company_cost"]


def find_end_markers(cells: DataFrame, matrix: HoursMatrix) -> DataFrame:
    """Find the staff (``stop_col``) and work (``stop_row``) end markers per workbook with either; null if missing."""
    is_staff_end = (col("value") == matrix.column_marker) & expr(
        f"row_no = {matrix.staff.rows['staff']}"
    )
    is_work_end = (col("value") == matrix.row_marker) & expr(
        f"col_no = {matrix.work.columns['work_name']} AND row_no >= {matrix.work.first_row}"
    )
    return (
        cells.filter((col("sheet") == matrix.work.sheet) & (is_staff_end | is_work_end))
        .groupBy("workbook_id")
        .agg(
            F.min(when(is_staff_end, col("col_no"))).alias("stop_col"),
            F.min(when(is_work_end, col("row_no"))).alias("stop_row"),
        )
    )


@dataclass(frozen=True)
class LaborSheets:
    """DataFrames derived from the labor sheets of all workbooks in ``cells``.

    Hours are joined to staff by column and to work items by row, never by workbook alone, so a single very large
    sheet does not cause partition skew.
    """

    cells: DataFrame
    matrix: HoursMatrix
    markers: DataFrame
    work_texts: DataFrame
    staff_texts: DataFrame

    @classmethod
    def from_cells(
        cls, cells: DataFrame, layout: ModLayout = MOD_LAYOUT
    ) -> "LaborSheets":
        matrix = layout.labor
        axes = read_region(cells, matrix.work), read_region(cells, matrix.staff)
        return cls(cells, matrix, materialize(find_end_markers(cells, matrix)), *axes)

    @cached_property
    def n_cells(self) -> int:
        """The number of cells in the labor sheets, including blanks and duplicates."""
        return self.cells.filter(col("sheet") == self.matrix.work.sheet).count()

    @cached_property
    def markers_to_join(self) -> DataFrame:
        """The markers, with a sort-merge hint if large. Cached so that they are counted once for all joins."""
        return hint_sort_merge_if_large(self.markers)

    @cached_property
    def staff_columns(self) -> DataFrame:
        """The roster, with ``bad_rate`` true where the rate cell is neither blank nor numeric."""
        is_invalid_rate = is_number("rate").eqNullSafe(False)
        return (
            lookup(self.staff_texts, self.markers_to_join, "workbook_id")
            .filter("col_no < stop_col")
            .select(
                *COLUMN_KEY,
                "company",
                "staff",
                number("rate").alias("rate"),
                is_invalid_rate.alias("bad_rate"),
            )
        )

    @cached_property
    def numbered_rows(self) -> DataFrame:
        """The rows above the footer that have an item number, with their ``stated_total`` and ``stop_col``."""
        return (
            lookup(
                self.work_texts.filter("number IS NOT NULL"),
                self.markers_to_join,
                "workbook_id",
            )
            .filter(f"row_no < stop_row - {self.matrix.footer_rows}")
            .select(
                *ROW_KEY,
                parse_subtask_number("number").alias("sub_no"),
                format_item_number("number").alias("work_no"),
                "work_name",
                "deliv_name",
                number("total").alias("stated_total"),
                "stop_col",
            )
        )

    @property
    def roster(self) -> DataFrame:
        """One row per staff column left of the marker: ``company``, ``staff`` and hourly ``rate``."""
        return self.staff_columns.drop("bad_rate")

    @property
    def work_items(self) -> DataFrame:
        """The active work items. Rows with a stated total of zero are excluded; rows with a blank total are kept."""
        return self.numbered_rows.filter("stated_total IS DISTINCT FROM 0").drop(
            "stated_total", "stop_col"
        )

    @property
    def hour_cells(self) -> DataFrame:
        """All non-blank cells that could be part of the matrix. ``hours`` is null for non-numeric values."""
        return (
            filled_cells(self.cells, self.matrix.work.sheet)
            .filter(
                f"col_no >= {self.matrix.staff.first_column} AND row_no >= {self.matrix.work.first_row}"
            )
            .select(*ROW_KEY, "col_no", number("value").alias("hours"))
        )

    @property
    def bad_hours(self) -> DataFrame:
        """The positions of non-numeric cells at the intersection of a work item row and a staff column."""
        non_numeric = lookup(
            self.hour_cells.filter("hours IS NULL"), self.work_items, ROW_KEY, "semi"
        )
        return lookup(non_numeric, self.roster, COLUMN_KEY, "semi").drop("hours")

    def hours_with(self, *roster_columns: str) -> DataFrame:
        """Join ``hour_cells`` to the given roster columns and deduplicate, without filtering to work item rows."""
        joined = lookup(
            self.hour_cells,
            self.roster.select(*COLUMN_KEY, *roster_columns),
            COLUMN_KEY,
        )
        # Shuffle once by sheet row; deduplication and all later joins and aggregations by row reuse the partitioning.
        return repartition_by_row_count(joined, self.n_cells, *ROW_KEY).distinct()

    @property
    def staff_costs(self) -> DataFrame:
        """One row per work item and staff column with hours, priced at the workbook's own rate."""
        return (
            self.hours_with("company", "staff", "rate")
            .join(self.work_items, ROW_KEY)
            .selectExpr(
                *ROW_KEY,
                "col_no",
                "work_no",
                "company",
                "staff",
                "hours",
                "rate",
                "hours * rate AS cost",
            )
        )

    @property
    def company_costs(self) -> DataFrame:
        """The cost of each work item per company, with the leftmost ``col_no`` in which the company has hours.

        Zero hours give a cost of 0; blank hours or rates give no row. ``hours_hash`` is a checksum of the hours.
        """
        return (
            self.hours_with("company", "rate")
            .groupBy(*ROW_KEY, "company")
            .agg(
                stable_sum("hours * rate").alias("cost"),
                expr("min(col_no) AS col_no"),
                expr("bit_xor(xxhash64(row_no, col_no, hours)) AS hours_hash"),
            )
            .filter("company IS NOT NULL AND cost IS NOT NULL")
            .join(self.work_items, ROW_KEY)
            .select(
                *ROW_KEY, "company", "col_no", "sub_no", "work_no", "cost", "hours_hash"
            )
        )

    @property
    def summary(self) -> DataFrame:
        """The work items with three name-to-amount maps, which default to empty rather than null.

        In ``staff_hours`` and ``staff_cost`` a duplicate name keeps its rightmost amount. ``company_cost`` sums all
        columns, including those with a duplicate or blank staff name. Each map's size is bounded by one sheet row.
        """
        unpivoted = self.hours_with("company", "staff", "rate").selectExpr(
            *ROW_KEY,
            "col_no",
            "hours",
            "hours * rate AS cost",
            "stack(2, true, staff, false, company) AS (is_staff, name)",
        )
        entries = (
            unpivoted.filter("name IS NOT NULL")
            .groupBy(*ROW_KEY, "is_staff", "name")
            .agg(
                expr(
                    "max_by(hours, IF(is_staff AND hours IS NOT NULL, col_no, NULL)) AS staff_hours"
                ),
                expr(
                    "max_by(cost, IF(is_staff AND cost IS NOT NULL, col_no, NULL)) AS staff_cost"
                ),
                stable_sum("IF(is_staff, NULL, cost)").alias("company_cost"),
            )
        )
        amount_maps = entries.groupBy(*ROW_KEY).agg(
            *(
                expr(
                    f"map_from_entries(collect_list(IF({amount} IS NULL, NULL, (name, {amount})))) AS {amount}"
                )
                for amount in AMOUNT_MAP_COLUMNS
            )
        )
        items = self.work_items
        return items.join(amount_maps, ROW_KEY, "left").selectExpr(
            *items.columns,
            *(f"coalesce({name}, map()) AS {name}" for name in AMOUNT_MAP_COLUMNS),
        )


def explode_summary(summary: DataFrame) -> DataFrame:
    """Explode the ``LaborSheets.summary`` maps into rows. An empty map gives one row with a null name and amount."""
    stack_args = ", ".join(f"'{name}', {name}" for name in AMOUNT_MAP_COLUMNS)
    return summary.selectExpr(
        *ROW_KEY,
        f"stack({len(AMOUNT_MAP_COLUMNS)}, {stack_args}) AS (map_name, amounts)",
    ).selectExpr(*ROW_KEY, "map_name", "explode_outer(amounts) AS (entry_name, amount)")
