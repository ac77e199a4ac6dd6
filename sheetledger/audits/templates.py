"""Detect template drift before loading by profiling columns and finding shifted sheets."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, hll_sketch_estimate

from sheetledger.extract.rates import extract_rate_headers
from sheetledger.extract.validation import ExtractedMods
from sheetledger.functions.cells import is_not_blank, is_number
from sheetledger.functions.sketches import distinct_sketch
from sheetledger.layout import MOD_LAYOUT, RATE_LAYOUT, ModLayout, RateLayout
from sheetledger.operators.joins import get_last_per_key, lookup
from sheetledger.operators.partitions import repartition_by_row_count
from sheetledger.schemas import CELL_KEY
from sheetledger.session import run_concurrently
from sheetledger.sources.scratch import materialize

SHEET_KEY = ["workbook_id", "sheet"]
OFFSET_COLUMNS = ["row_offset", "col_offset"]


def profile_sheet_columns(cells: DataFrame) -> DataFrame:
    """Compute exact cell and numeric counts, max length, and approximate distinct counts per sheet name and column."""
    cell_metrics = cells.filter(is_not_blank()).select(
        *CELL_KEY,
        is_number("value").alias("is_number"),
        expr("length(value) AS size"),
        expr("xxhash64(value) AS text"),
    )
    # Repartition first: duplicates are rare, so map-side deduplication would only make each task buffer all its input.
    return (
        repartition_by_row_count(cell_metrics, cells.count(), *CELL_KEY)
        .distinct()
        .groupBy("sheet", "col_no")
        .agg(
            expr("count(*) AS n_cells"),
            expr("count_if(is_number) AS n_numbers"),
            expr("max(size) AS max_length"),
            hll_sketch_estimate(distinct_sketch("workbook_id")).alias("n_workbooks"),
            hll_sketch_estimate(distinct_sketch("text")).alias("n_values"),
        )
    )


def infer_template_anchors(cells: DataFrame, sheets: Collection[str]) -> DataFrame:
    """Infer a template's fixed labels and their positions: ``sheet``, ``value``, ``home_row`` and ``home_col``.

    An anchor is a non-numeric value that appears in the same cell in more than half of the workbooks with that sheet.
    Values that qualify at multiple positions are ambiguous and are excluded.
    """
    non_blank_cells = cells.filter(col("sheet").isin(*sheets) & is_not_blank())
    workbook_counts = non_blank_cells.groupBy("sheet").agg(
        expr("count(DISTINCT workbook_id) AS n_workbooks")
    )
    return materialize(
        non_blank_cells.filter(~is_number("value"))
        .groupBy("sheet", "value", "row_no", "col_no")
        .agg(expr("count(DISTINCT workbook_id) AS n_holders"))
        .transform(lookup, workbook_counts, "sheet")
        .filter("2 * n_holders > n_workbooks")
        .groupBy("sheet", "value")
        .agg(
            expr("count(*) AS n_homes"),
            expr("min(row_no) AS home_row"),
            expr("min(col_no) AS home_col"),
        )
        .filter("n_homes = 1")
        .drop("n_homes")
    )


def detect_sheet_offsets(
    cells: DataFrame, anchors: DataFrame, min_anchors: int = 2
) -> DataFrame:
    """Find sheets whose contents are shifted down by ``row_offset`` rows and right by ``col_offset`` columns.

    Each anchor found on a sheet votes for the offset between its actual and expected positions. The offset with the
    most votes is selected, with ties going to the smaller offset. ``agreement`` is its share of the votes; anchors that
    did not move, such as a title above an inserted row, lower it.
    """
    matches = lookup(
        cells.filter(is_not_blank() & ~is_number("value")), anchors, ["sheet", "value"]
    )
    votes = (
        matches.selectExpr(
            *SHEET_KEY,
            "value",
            "row_no - home_row AS row_offset",
            "col_no - home_col AS col_offset",
        )
        .groupBy(*SHEET_KEY, *OFFSET_COLUMNS)
        .agg(expr("count(DISTINCT value) AS n_landmarks"))
    )
    order_by = ["n_landmarks", "-abs(row_offset) - abs(col_offset)", *OFFSET_COLUMNS]
    vote_totals = votes.groupBy(*SHEET_KEY).agg(expr("sum(n_landmarks) AS n_votes"))
    return (
        get_last_per_key(votes, SHEET_KEY, order_by)
        .filter(
            f"n_landmarks >= {min_anchors} AND (row_offset != 0 OR col_offset != 0)"
        )
        .join(vote_totals, SHEET_KEY)
        .selectExpr(
            *SHEET_KEY,
            *OFFSET_COLUMNS,
            "n_landmarks",
            "n_landmarks / n_votes AS agreement",
        )
    )


def realign_sheets(cells: DataFrame, offsets: DataFrame) -> DataFrame:
    """Subtract the offsets from cell positions so shifted sheets can be loaded. Other sheets pass through unchanged."""
    return lookup(
        cells, offsets.select(*SHEET_KEY, *OFFSET_COLUMNS), SHEET_KEY, "left"
    ).selectExpr(
        *SHEET_KEY,
        "row_no - coalesce(row_offset, 0) AS row_no",
        "col_no - coalesce(col_offset, 0) AS col_no",
        "value",
    )


def infer_sheet_layouts(
    cells: DataFrame,
    anchors: DataFrame | None = None,
    mod_layout: ModLayout = MOD_LAYOUT,
    rate_layout: RateLayout = RATE_LAYOUT,
) -> DataFrame:
    """Return one row per shifted sheet, with its offsets and validation status before and after realignment.

    The workbook is validated as submitted and again after ``realign_sheets``; ``status_as_sent`` and
    ``status_realigned`` are ``ok`` or the first validation error. Anchors are inferred from ``cells`` by default. If
    the batch is very small or mostly shifted, pass ``anchors`` inferred from known-good workbooks.
    """
    if anchors is None:
        anchors = infer_template_anchors(cells, mod_layout.sheets | rate_layout.sheets)
    offsets = materialize(detect_sheet_offsets(cells, anchors))
    affected_cells = materialize(
        lookup(cells, offsets.select("workbook_id").distinct(), "workbook_id", "semi")
    )

    def validate_workbooks(workbook_cells: DataFrame, status_column: str) -> DataFrame:
        mods = ExtractedMods.from_cells(workbook_cells, mod_layout).checked()
        rate_sheets = extract_rate_headers(workbook_cells, rate_layout)
        return mods.selectExpr(
            "workbook_id", "true AS is_mod", f"status AS {status_column}"
        ).union(
            rate_sheets.selectExpr(
                "workbook_id", "false", "IF(company IS NULL, 'bad_header', 'ok')"
            )
        )

    original_statuses, realigned_statuses = run_concurrently(
        cells.sparkSession,
        partial(validate_workbooks, affected_cells, "status_as_sent"),
        partial(
            validate_workbooks,
            realign_sheets(affected_cells, offsets),
            "status_realigned",
        ),
    )
    join_key = ["workbook_id", "is_mod"]
    shifted = offsets.withColumn("is_mod", col("sheet").isin(*mod_layout.sheets))
    return (
        shifted.join(original_statuses, join_key, "left")
        .join(realigned_statuses, join_key, "left")
        .drop("is_mod")
    )
