"""Detect and repair layout drift, so that modified workbooks can be read with the standard template layout.

A shifted sheet is usually rejected, but an inserted column is worse: the cost is then read from an empty column, and
the lines are silently dropped. Both are detected from the captions. Their rows give the sheet's row offset, and each
caption maps one sheet column to its template column. A cost block with missing captions can still be located by the
width of its lines.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

from sheetledger.functions.cells import is_not_blank, is_number
from sheetledger.layout import Band, Block, Region
from sheetledger.operators.joins import get_first_per_key, get_last_per_key, lookup
from sheetledger.schemas import CELL_KEY
from sheetledger.sources.scratch import materialize, materialize_all

SHEET_KEY = ["workbook_id", "sheet"]

# A single caption match may be a false positive, since any cell could contain the same text.
MIN_CAPTIONS = 2

_NORMALIZED_TEXT_EXPR = r"lower(btrim(value, ' :.\t\r\n\u00a0')) AS wording"
_PLACEMENT_KEY = [*SHEET_KEY, "row_offset"]
_CAPTION_COUNT_EXPR = "count(DISTINCT home_row, home_col) AS n_captions"

# For each pair of adjacent anchors: the number of inserted columns, and whether a caption between them is missing.
_ANCHOR_GAPS_EXPR = """transform(slice(anchors, 2, size(anchors)), (next, n) -> named_struct(
    'is_reversed', next.home_col < anchors[n].home_col OR next.col_no = anchors[n].col_no,
    'growth', next.col_no - anchors[n].col_no - next.home_col + anchors[n].home_col,
    'hides_column', exists(home_cols, home -> home > anchors[n].home_col AND home < next.home_col)))"""


def infer_captions(
    cells: DataFrame, regions: Sequence[Region], min_fraction: float = 0.7
) -> DataFrame:
    """Infer the ``sheet``, ``value``, ``home_row`` and ``home_col`` of the captions that label ``regions``.

    A caption appears above a list column, or left of a field, in at least ``min_fraction`` of the workbooks with that
    sheet, so most of ``cells`` must follow the template. Titles are excluded because they may not shift with the data.
    """
    non_blank = cells.filter(
        F.col("sheet").isin([region.sheet for region in regions]) & is_not_blank()
    )
    workbook_counts = non_blank.groupBy("sheet").agg(
        expr("count(DISTINCT workbook_id) AS n_workbooks")
    )
    return materialize(
        non_blank.filter(
            reduce(or_, map(_is_caption_position, regions)) & ~is_number("value")
        )
        .groupBy("sheet", "value", "row_no", "col_no")
        .agg(expr("count(DISTINCT workbook_id) AS n_holders"))
        .transform(lookup, workbook_counts, "sheet")
        .filter(F.col("n_holders") >= min_fraction * F.col("n_workbooks"))
        .selectExpr("sheet", "value", "row_no AS home_row", "col_no AS home_col")
    )


@dataclass(frozen=True)
class Repairs:
    """The layout drift detected per sheet, and the cells that contain duplicate captions (``pasted``).

    ``sheets`` has one row per non-empty template sheet in each workbook. The sheet is shifted down by ``row_offset``
    and right by ``col_offset``; both are null if it cannot be aligned. ``anchors`` maps the ``col_no`` of each matched
    column to its template column, ``home_col``. An aligned sheet ``is_clear`` unless it has an isolated caption above
    the others, reordered columns, or a missing caption where columns were inserted. Drift beyond the outermost
    captions is undetectable, so columns there are assumed to have the same offset as those captions.
    """

    sheets: DataFrame
    pasted: DataFrame

    @classmethod
    def find(
        cls, cells: DataFrame, captions: DataFrame, cost_blocks: Iterable[Block] = ()
    ) -> "Repairs":
        """Detect drift, treating the topmost set of captions as the header and any lower set as a duplicate.

        Caption matching ignores case and surrounding spaces, colons and dots. If the sheet of one of ``cost_blocks``
        has no caption set, its first numbered line is assumed to be the first row of the block.
        """
        matches = _match_captions(cells, captions)
        placements = materialize(
            matches.groupBy(*_PLACEMENT_KEY).agg(expr(_CAPTION_COUNT_EXPR))
        )
        candidates = placements.filter(F.col("n_captions") >= MIN_CAPTIONS)
        headers = get_first_per_key(candidates, SHEET_KEY, ["row_offset"])
        duplicates = lookup(
            matches,
            candidates.join(headers, _PLACEMENT_KEY, "anti"),
            _PLACEMENT_KEY,
            "semi",
        ).select(*CELL_KEY)
        anchors = (
            lookup(matches, headers, _PLACEMENT_KEY, "semi")
            .groupBy(*SHEET_KEY, "home_col")
            .agg(expr("min(col_no) AS col_no"))
            .groupBy(*SHEET_KEY)
            .agg(expr("sort_array(collect_list((col_no, home_col))) AS anchors"))
        )
        template = captions.groupBy("sheet").agg(
            expr("count(*) AS n_due"), expr("collect_set(home_col) AS home_cols")
        )
        sheets = lookup(
            cells.filter(is_not_blank()).select(*SHEET_KEY).distinct(),
            template,
            "sheet",
        )
        min_offsets = placements.groupBy(*SHEET_KEY).agg(
            expr("min(row_offset) AS topmost")
        )
        alignments = headers.join(anchors, SHEET_KEY).join(min_offsets, SHEET_KEY)
        for block in cost_blocks:
            fallback = _locate_block_by_width(cells, block).join(
                headers, SHEET_KEY, "anti"
            )
            alignments = alignments.unionByName(
                fallback.selectExpr("*", "0L AS n_captions", "row_offset AS topmost")
            )
        for sheet_stats in (
            alignments,
            duplicates.groupBy(*SHEET_KEY).agg(expr("count(*) AS n_pasted")),
        ):
            sheets = sheets.join(sheet_stats, SHEET_KEY, "left")
        is_ambiguous = "exists(gaps, gap -> gap.is_reversed OR gap.growth != 0 AND gap.hides_column)"
        sheet_drift = sheets.withColumn("gaps", expr(_ANCHOR_GAPS_EXPR)).selectExpr(
            *SHEET_KEY,
            "row_offset",
            "anchors[0].col_no - anchors[0].home_col AS col_offset",
            "aggregate(gaps, 0, (n, gap) -> n + greatest(gap.growth, 0)) AS n_inserted_columns",
            "n_due - coalesce(n_captions, 0) AS n_lost_captions",
            "coalesce(n_pasted, 0) AS n_pasted_captions",
            f"(row_offset = topmost AND NOT {is_ambiguous}) IS TRUE AS is_clear",
            "anchors",
        )
        return cls(*materialize_all(sheet_drift, duplicates))

    def apply(self, cells: DataFrame) -> DataFrame:
        """Realign ``cells`` to the template, dropping inserted columns, duplicate captions and out-of-bounds cells.

        Sheets that have no unambiguous alignment, or are not part of the template, are not shifted.
        """
        alignments = self.sheets.filter("is_clear").select(*_PLACEMENT_KEY, "anchors")
        adjacent_anchors = {
            "before": expr(
                "coalesce(array_max(filter(anchors, anchor -> anchor.col_no <= col_no)), anchors[0])"
            ),
            "after": expr(
                "array_min(filter(anchors, anchor -> anchor.col_no > col_no))"
            ),
        }
        template_position = {
            "row_no": expr("row_no - coalesce(row_offset, 0)"),
            "col_no": expr("col_no - coalesce(before.col_no - before.home_col, 0)"),
        }
        return (
            lookup(
                lookup(cells, self.pasted, CELL_KEY, "anti"),
                alignments,
                SHEET_KEY,
                "left",
            )
            .withColumns(adjacent_anchors)
            .withColumns(template_position)
            .filter(
                "row_no > 0 AND col_no > 0 AND (after IS NULL OR col_no < after.home_col)"
            )
            .select(*cells.columns)
        )


def _is_caption_position(region: Region) -> Column:
    """True where a cell is at an expected caption position for ``region``."""
    row, column = F.col("row_no"), F.col("col_no")
    if isinstance(region, Block):
        in_position = (row == region.first_row - 1) & column.isin(
            *region.columns.values()
        )
    elif isinstance(region, Band):
        in_position = row.isin(*region.rows.values()) & (
            column == region.first_column - 1
        )
    else:
        in_position = reduce(
            or_,
            (
                (row == row_no) & (column == col_no - 1)
                for row_no, col_no in region.cells.values()
            ),
        )
    return (F.col("sheet") == region.sheet) & in_position


def _locate_block_by_width(cells: DataFrame, block: Block) -> DataFrame:
    """Return ``row_offset`` and ``anchors`` for sheets where most numbered lines match the width of ``block``.

    An inserted column widens the lines and cannot be located, so sheets with one are excluded.
    """
    first_col = min(block.columns.values())
    last_col = max(block.columns.values())
    anchor_exprs = (
        f"(start + {col - first_col} AS col_no, {col} AS home_col)"
        for col in (first_col, last_col)
    )
    return (
        cells.filter((F.col("sheet") == block.sheet) & is_not_blank())
        .groupBy(*SHEET_KEY, "row_no")
        .agg(
            expr(
                f"IF(max(col_no) - min(col_no) = {last_col - first_col}, min(col_no), NULL) AS start"
            ),
            (F.min(when(is_number("value"), F.col("col_no"))) == F.min("col_no")).alias(
                "is_numbered"
            ),
        )
        .filter("is_numbered")
        .groupBy(*SHEET_KEY)
        .agg(
            expr(f"min(row_no) - {block.first_row} AS row_offset"),
            expr("min(start) AS start"),
            expr("min(start) = max(start) AND 2 * count(start) > count(*) AS fits"),
        )
        .filter("fits")
        .selectExpr(*_PLACEMENT_KEY, f"array({', '.join(anchor_exprs)}) AS anchors")
    )


def _match_captions(cells: DataFrame, captions: DataFrame) -> DataFrame:
    """Match each cell to at most one caption by text, preferring the row offset with the most matched captions."""
    normalized = cells.filter(is_not_blank()).selectExpr(
        *CELL_KEY, _NORMALIZED_TEXT_EXPR
    )
    candidates = materialize(
        lookup(
            normalized,
            captions.selectExpr("*", _NORMALIZED_TEXT_EXPR),
            ["sheet", "wording"],
        ).selectExpr(
            *CELL_KEY, "home_row", "home_col", "row_no - home_row AS row_offset"
        )
    )
    scored = lookup(
        candidates,
        candidates.groupBy(*_PLACEMENT_KEY).agg(expr(_CAPTION_COUNT_EXPR)),
        _PLACEMENT_KEY,
    )
    best_matches = get_last_per_key(
        scored, CELL_KEY, ["n_captions", "-abs(row_offset)", "home_row", "home_col"]
    )
    return materialize(best_matches.drop("n_captions"))
