"""Load workbooks whose layout has drifted from the template."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr, lit

from sheetledger.extract.drift import Repairs
from sheetledger.layout import ModLayout, RateLayout
from sheetledger.operators.joins import lookup
from sheetledger.plans.mod_load import load_mods
from sheetledger.plans.rate_load import load_rate_sheets
from sheetledger.sources.filesystem import Location
from sheetledger.sources.scratch import materialize, scratch_scope
from sheetledger.sources.store import Store

UNCLEAR_LAYOUT = "unclear_layout"

_IS_CHANGED = "row_offset != 0 OR n_pasted_captions > 0 OR exists(anchors, anchor -> anchor.col_no != anchor.home_col)"


def load_repaired(
    cells: DataFrame,
    store: Store | Location,
    layout: ModLayout | RateLayout,
    captions: DataFrame,
) -> DataFrame:
    """Realign the mods or rate sheets in ``cells`` to ``layout`` using its ``captions``, then load them.

    Returns the standard load outcomes with a ``repaired`` flag per workbook. To avoid loading amounts from the wrong
    column, a workbook with any ambiguous sheet is quarantined as ``unclear_layout``.
    """
    is_mod_layout = isinstance(layout, ModLayout)
    load_fn = load_mods if is_mod_layout else load_rate_sheets
    cells = cells.filter(col("sheet").isin(*layout.sheets))
    with scratch_scope() as scope:
        repairs = Repairs.find(
            cells, captions, layout.cost_blocks.values() if is_mod_layout else ()
        )
        workbooks = materialize(
            repairs.sheets.groupBy("workbook_id").agg(
                bool_or(col("sheet") == layout.header.sheet).alias("has_header"),
                expr("every(is_clear) AS is_clear"),
                expr(f"every(is_clear) AND any({_IS_CHANGED}) AS repaired"),
            )
        )
        status = lit(UNCLEAR_LAYOUT).alias("status")
        ambiguous = workbooks.filter("has_header AND NOT is_clear").select(
            "workbook_id", status
        )
        repaired_cells = materialize(
            repairs.apply(lookup(cells, ambiguous, "workbook_id", "anti"))
        )
        outcomes = load_fn(repaired_cells, store, layout, strays=ambiguous)
        flagged_outcomes = outcomes.join(
            workbooks.select("workbook_id", "repaired"), "workbook_id", "left"
        )
        return scope.keep(materialize(flagged_outcomes.fillna(False, "repaired")))
