"""Replace stored mods and rate sheets with corrected workbooks that the standard loads reject as duplicates.

A correction is a valid workbook whose business key (``subject``) already exists in the store. Mods are keyed by
project, task and mod number. Rate sheets are keyed by company and date, and must contain at least one rate. Deletes
and inserts share a single load, so an interrupted job either has no effect or is completed by the next one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from sheetledger.extract.mods import mod_headers
from sheetledger.extract.rates import resolve_rate_headers
from sheetledger.functions.amounts import stable_sum
from sheetledger.layout import MOD_LAYOUT, RATE_LAYOUT, ModLayout, RateLayout
from sheetledger.operators.joins import get_last_per_key, lookup
from sheetledger.plans.intake import UPLOAD_KEY, flag_duplicate_uploads
from sheetledger.plans.mod_load import SentMods, stage_mods
from sheetledger.plans.rate_load import (
    RateSheets,
    stage_rate_sheets,
    select_rate_history_keys,
)
from sheetledger.schemas import ITEM_KEY, MOD_KEY
from sheetledger.session import run_concurrently
from sheetledger.sources.filesystem import Location
from sheetledger.sources.scratch import materialize, materialize_all, scratch_scope
from sheetledger.sources.store import Load, Store
from sheetledger.sources.workbooks import FIRST_UNNUMBERED_ID, Uploads

METRIC_COLUMNS = ["n_removed", "n_added", "old_amount", "new_amount", "n_items_removed"]
RATE_KEY = ["company_id", "effective_date"]


def replace_workbooks(
    cells: DataFrame,
    store: Store | Location,
    mod_layout: ModLayout = MOD_LAYOUT,
    rate_layout: RateLayout = RATE_LAYOUT,
    files: DataFrame | None = None,
) -> DataFrame:
    """Apply the latest correction per business key in ``cells``. Other workbooks are left for the standard loads.

    A rate sheet correction removes the rates for its company and date. A mod correction removes the mod's events,
    their costs, and any items and deliverables left without costs. Tasks, subtasks and registered files are retained.
    Removed rows are saved to ``replaced_<table>``, with the correction's id in ``replaced_by``. The corrections are
    then loaded as usual, and archived if ``files`` provides their paths.

    Returns each correction's ``workbook_id`` and ``kind`` (``mod`` or ``rate_sheet``), the count and sum of the costs
    or rates removed and added, and ``n_items_removed``. A workbook is never applied twice, or after one with a higher
    id. Reruns are idempotent and return the same report. A workbook already stored by a standard load reports zeros.
    """
    store = Store.open(cells.sparkSession, store)
    with scratch_scope() as scope:
        corrections = _replace_rates(cells, store, rate_layout, files).union(
            _replace_mods(cells, store, mod_layout, files)
        )
        log = store.read("replacements", near=corrections.select("workbook_id"))
        report = corrections.join(log, [*UPLOAD_KEY, "kind"], "left").select(
            "workbook_id", "kind", *METRIC_COLUMNS
        )
        return scope.keep(materialize(report.fillna(0)))


def replace_files(
    spark: SparkSession, inbox: Location, store: Store | Location
) -> DataFrame:
    """Run ``replace_workbooks`` on a folder or a single file, adding each correction's ``path`` to the report."""
    with scratch_scope() as scope:
        uploads = Uploads.from_folder(spark, inbox)
        report = replace_workbooks(uploads.cells, store, files=uploads.files)
        return scope.keep(
            materialize(
                report.join(uploads.files.select("workbook_id", "path"), "workbook_id")
            )
        )


def find_stored_versions(
    cells: DataFrame,
    store: Store,
    mod_layout: ModLayout = MOD_LAYOUT,
    rate_layout: RateLayout = RATE_LAYOUT,
) -> DataFrame:
    """Find the stored files that match each workbook's business key, for comparison before replacement.

    Each row has ``workbook_id``, ``kind``, the stored ``file_id``, ``file_name`` and ``path``, and ``n_rows``, the
    file's event or rate count for that key. Only headers are parsed, and store reads are pruned by their keys.
    """
    mods, sheets = materialize_all(
        mod_headers(cells, mod_layout).select("workbook_id", *MOD_KEY),
        select_rate_history_keys(
            resolve_rate_headers(cells, store.read("companies"), rate_layout),
            "workbook_id",
        ),
    )

    def find_versions(
        headers: DataFrame, kind: str, table: str, key: Sequence[str]
    ) -> DataFrame:
        files = (
            store.lookup(table, headers.select(*key)).groupBy(*key, "file_id").count()
        )
        return lookup(headers, files, key).selectExpr(
            "workbook_id", f"'{kind}' AS kind", "file_id", "count AS n_rows"
        )

    versions = find_versions(mods, "mod", "budget_events", MOD_KEY).union(
        find_versions(sheets, "rate_sheet", "staff_rates", RATE_KEY)
    )
    enriched_versions = lookup(versions, store.read("stored_files"), "file_id", "left")
    return enriched_versions.select(
        "workbook_id", "kind", "file_id", "file_name", "path", "n_rows"
    )


@dataclass(frozen=True)
class _Corrections:
    """The ``latest`` correction per business key, flagged ``is_repeat`` if it has already been loaded."""

    latest: DataFrame

    @classmethod
    def among(
        cls,
        resubmitted: DataFrame,
        kind: str,
        key: Sequence[str],
        load: Load,
        log_table: str,
        from_files: bool,
    ) -> "_Corrections":
        latest = get_last_per_key(
            resubmitted.select(*key, *UPLOAD_KEY, "turn"), key, ["turn"]
        )
        latest = materialize(
            latest.selectExpr(
                "*", f"'{kind}' AS kind", f"to_json(({', '.join(key)})) AS subject"
            )
        )
        applied = load.read("replacements", near=latest.select("subject"))
        if from_files:
            applied = applied.filter(f"workbook_id < {FIRST_UNNUMBERED_ID}L")
        max_applied_ids = applied.groupBy("subject").agg(
            expr("max(workbook_id) AS newest")
        )
        current = latest.join(max_applied_ids, "subject", "left").filter(
            "(workbook_id < newest) IS NOT TRUE"
        )
        return cls(
            materialize(
                flag_duplicate_uploads(
                    current, load.read(log_table, near=latest.select("workbook_id"))
                )
            )
        )

    @property
    def due(self) -> DataFrame:
        return self.latest.filter("NOT is_repeat").withColumn(
            "replaced_by", col("workbook_id")
        )

    @property
    def names(self) -> DataFrame:
        return self.latest.select(*UPLOAD_KEY, "kind")

    def commit(
        self,
        load: Load,
        removed: DataFrame,
        amount_column: str,
        *extra_metrics: DataFrame,
    ) -> None:
        """Log per-workbook metrics for the ``removed`` rows along with ``extra_metrics``, then commit the load."""
        log = removed.groupBy(expr("replaced_by AS workbook_id")).agg(
            expr("count(*) AS n_removed"),
            expr(f"double(sum({amount_column})) AS old_amount"),
        )
        log = self.due.join(log, "workbook_id", "left")
        for metrics in extra_metrics:
            log = log.join(metrics, "workbook_id", "left")
        load.stage(replacements=log.fillna(0, METRIC_COLUMNS))
        load.commit()


def _replace_rates(
    cells: DataFrame, store: Store, layout: RateLayout, files: DataFrame | None
) -> DataFrame:
    load = store.begin_load()
    sheets, _ = run_concurrently(
        store.spark,
        lambda: RateSheets.of(cells, store, layout, files),
        load.first_free_id,
    )
    valid_sheets = select_rate_history_keys(
        sheets.checked.filter("status = 'ok' AND n_stored > 0"), *UPLOAD_KEY, "turn"
    )
    stored = materialize(store.lookup("staff_rates", valid_sheets.select(*RATE_KEY)))
    resubmitted = lookup(
        valid_sheets, stored.select(*RATE_KEY).distinct(), RATE_KEY, "semi"
    )
    corrections = _Corrections.among(
        resubmitted,
        "rate_sheet",
        RATE_KEY,
        load,
        "loaded_rate_sheets",
        files is not None,
    )
    if not corrections.due.isEmpty():
        rates = lookup(
            stored, corrections.due.select(*RATE_KEY, "replaced_by"), RATE_KEY
        )
        load.remove(staff_rates=rates)
        insert_metrics = stage_rate_sheets(
            load, sheets.only(corrections.due)
        ).selectExpr(
            "workbook_id",
            "n_stored AS n_added",
            "rate_sum AS new_amount",
            "0 AS n_items_removed",
        )
        corrections.commit(load, rates, "rate", insert_metrics)
    return corrections.names


def _replace_mods(
    cells: DataFrame, store: Store, layout: ModLayout, files: DataFrame | None
) -> DataFrame:
    """Replace stored mods with their corrections.

    Headers are cheap to read, so they are used to filter to resubmitted mods before validation and pricing.
    """
    load = store.begin_load()
    headers = materialize(
        mod_headers(cells, layout)
        .filter("status = 'ok'")
        .select("workbook_id", *MOD_KEY)
    )
    stored = materialize(store.lookup("budget_events", headers.select(*MOD_KEY)))
    resubmitted = lookup(
        headers, stored.select(*MOD_KEY).distinct(), MOD_KEY, "semi"
    ).select("workbook_id")
    mod_cells = materialize(lookup(cells, resubmitted, "workbook_id", "semi"))
    mods, _ = run_concurrently(
        store.spark,
        lambda: SentMods.of(mod_cells, store, layout, files),
        load.first_free_id,
    )
    validated, _ = run_concurrently(store.spark, mods.checked, mods.lines)
    valid_mods = mods.with_digests(validated.filter("status = 'ok'"))
    corrections = _Corrections.among(
        valid_mods, "mod", MOD_KEY, load, "loaded_mods", files is not None
    )
    if corrections.due.isEmpty():
        return corrections.names

    events = materialize(
        lookup(stored, corrections.due.select(*MOD_KEY, "replaced_by"), MOD_KEY)
    )
    candidate_costs = store.read("budget_costs", near=events.select("event_id"))
    costs = materialize(
        lookup(candidate_costs, events.select("event_id", "replaced_by"), "event_id")
    )
    orphaned_items = materialize(_find_orphaned_items(costs, events, store))
    # An item orphaned by several corrections is counted for each, but its history records the lowest workbook id.
    replaced_by_per_item = orphaned_items.groupBy(*ITEM_KEY).agg(
        expr("min(replaced_by) AS replaced_by")
    )
    items, deliverables = (
        lookup(
            store.read(table, near=orphaned_items.select(*ITEM_KEY)),
            replaced_by_per_item,
            ITEM_KEY,
        )
        for table in ("project_items", "deliverables")
    )
    load.remove(
        budget_events=events,
        budget_costs=costs,
        project_items=items,
        deliverables=deliverables,
    )
    stage_mods(load, mods.only(corrections.due))

    new_costs = load.read_staged("mod_lines").filter("cost_id IS NOT NULL")
    insert_metrics = new_costs.groupBy("workbook_id").agg(
        expr("count(*) AS n_added"), stable_sum("cost").alias("new_amount")
    )
    removed_items = orphaned_items.join(
        load.read_staged("replaced_project_items").select(*ITEM_KEY), ITEM_KEY
    )
    item_counts = removed_items.groupBy(expr("replaced_by AS workbook_id")).agg(
        expr("count(*) AS n_items_removed")
    )
    corrections.commit(load, costs, "cost", insert_metrics, item_counts)
    return corrections.names


def _find_orphaned_items(
    costs: DataFrame, events: DataFrame, store: Store
) -> DataFrame:
    """Return items with no costs left once ``costs`` are removed, one row per item and ``replaced_by``."""
    all_costs = store.lookup("budget_costs", costs.select(*ITEM_KEY))
    referenced_items = (
        lookup(all_costs, events.select("event_id"), "event_id", "anti")
        .select(*ITEM_KEY)
        .distinct()
    )
    return lookup(
        costs.select(*ITEM_KEY, "replaced_by").distinct(),
        referenced_items,
        ITEM_KEY,
        "anti",
    )
