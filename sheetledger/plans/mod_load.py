"""Load task-order modifications into the budget store.

Loads are append-only. Every mod adds its own event, items, deliverables and costs; tasks and subtasks are inserted
only if absent, so their first version is kept.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from sheetledger import __version__
from sheetledger.extract.companies import resolve_companies
from sheetledger.extract.mods import LINE_KEY
from sheetledger.extract.validation import BLOCK_SIZE, ExtractedMods
from sheetledger.functions.amounts import stable_sum
from sheetledger.functions.cells import row_hash
from sheetledger.functions.sketches import multiset_digest
from sheetledger.layout import MOD_LAYOUT, ModLayout
from sheetledger.operators.joins import (
    get_first_per_key,
    get_last_per_key,
    lookup,
    hint_sort_merge_if_large,
)
from sheetledger.plans import intake
from sheetledger.plans.intake import LOADED
from sheetledger.schemas import (
    CELL_KEY,
    MOD_FILE,
    MOD_KEY,
    TABLES,
    TASK_KEY,
    empty_table,
)
from sheetledger.session import run_concurrently
from sheetledger.sources.filesystem import Location
from sheetledger.sources.scratch import materialize, scratch_scope
from sheetledger.sources.store import Load, Store

SUBTASK_KEY = ["task_id", "sub_no"]
METRIC_COLUMNS = ["n_items", "n_deliverables", "stored_cost", "rejected_cost"]

# A mod's ids form a grid with one row per sheet row. In each row, the work, travel and expense items take the first
# three offsets. Labor costs follow, each at the offset of its company's leftmost staff column.
# Empty row and column blocks are skipped, so grid size depends on a mod's line count, not on the lines' positions.
ITEM_TYPE_INDEX = "CASE item_type WHEN 'work' THEN 0 WHEN 'travel' THEN 1 ELSE 2 END"
N_ITEM_TYPES = 3
ID_GRID_COLUMNS = ["first_id", "ids_per_row", "row_blocks", "col_blocks"]


def load_mods(
    cells: DataFrame,
    store: Store | Location,
    layout: ModLayout = MOD_LAYOUT,
    files: DataFrame | None = None,
    strays: DataFrame | None = None,
    replay: bool = False,
    one_by_one: bool = False,
) -> DataFrame:
    """Validate, price and store all mods in ``cells``, and return each workbook's outcome.

    The outcome has ``status``, ``file_name``, ``n_items``, ``n_deliverables``, ``stored_cost``, ``rejected_cost``, and
    a loaded mod's new ``file_id`` and ``event_id``. Rejected records go to the ``quarantine`` table. If ``files`` gives
    the workbooks' paths, the loaded ones are archived. ``strays`` (``workbook_id``, ``status``) lists non-mod files to
    quarantine and report. A mod that an earlier run has loaded is a ``duplicate_mod``, unless this is a ``replay``
    of that run.

    A line may reference a subtask declared by any loaded mod in the batch. With ``one_by_one``, subtasks from later
    mods are ignored, which gives the same result as loading the mods sequentially, but still in one job.

    Without ``files``, each mod's validation result and digest are saved with the load. A rerun on identical cells
    checks all mods against the store again, but extracts and prices only those missing from it.
    """
    store = Store.open(cells.sparkSession, store)
    with scratch_scope() as scope:
        load = store.begin_load()
        fingerprint = _compute_fingerprint(cells, layout) if files is None else None
        checkpoint = load.resume_work(fingerprint) if fingerprint else None

        def read_mods() -> SentMods:
            if checkpoint is None:
                return SentMods.of(cells, store, layout, files)
            return SentMods.resumed(checkpoint, cells, store, layout)

        mods, _ = run_concurrently(store.spark, read_mods, load.first_free_id)
        outcomes = stage_mods(load, mods, strays, replay, one_by_one)
        if fingerprint and checkpoint is None:
            load.save_work(fingerprint, mods.with_digests(mods.checked()))
        load.commit()
        return scope.keep(outcomes)


def _compute_fingerprint(cells: DataFrame, layout: ModLayout) -> str:
    """Return a hash of all cells, the layout and the package version."""
    hashes = cells.selectExpr(f"{row_hash(*CELL_KEY, 'value')} AS hash")
    return sha256(
        repr(
            (__version__, layout, hashes.agg(multiset_digest("hash")).first()[0])
        ).encode()
    ).hexdigest()


@dataclass(frozen=True)
class SentMods:
    """Submitted mods, with their validation results (``checked``), declared ``subtasks`` and priced ``lines``.

    Validation and pricing are evaluated lazily, so that a load can run them concurrently.
    """

    checked: Callable[[], DataFrame]
    subtasks: DataFrame
    lines: Callable[[], DataFrame]
    files: DataFrame | None

    @classmethod
    def of(
        cls, cells: DataFrame, store: Store, layout: ModLayout, files: DataFrame | None
    ) -> "SentMods":
        mods = ExtractedMods.from_cells(cells, layout)
        get_lines = cache(
            lambda: materialize(_build_priced_lines(mods, store.read("companies")))
        )
        return cls(
            cache(lambda: materialize(intake.with_load_order(mods.checked(), files))),
            mods.subtasks,
            get_lines,
            files,
        )

    @classmethod
    def resumed(
        cls, validated: DataFrame, cells: DataFrame, store: Store, layout: ModLayout
    ) -> "SentMods":
        """Resume from saved validation results and digests, extracting lines only for mods that would load now."""
        events = store.read(
            "budget_events", near=validated.filter("status = 'ok'").select(*MOD_KEY)
        )
        pending_ids = materialize(
            flag_duplicate_mods(validated, events, "turn")
            .filter(f"status = '{LOADED}'")
            .select("workbook_id")
        )
        pending_cells = (
            cells.limit(0)
            if pending_ids.isEmpty()
            else lookup(cells, pending_ids, "workbook_id", "semi")
        )
        return replace(
            cls.of(pending_cells, store, layout, None), checked=lambda: validated
        )

    def with_digests(self, validated: DataFrame) -> DataFrame:
        if "digest" in validated.columns:
            return validated
        if self.files is not None:
            return validated.join(intake.select_file_digests(self.files), "workbook_id")
        hours_hashes = (
            self.lines()
            .groupBy("workbook_id")
            .agg(expr("bit_xor(hours_hash) AS hours_hash"))
        )
        digest = expr("hex(xxhash64(records_hash, hours_hash))")
        return (
            validated.join(hours_hashes, "workbook_id", "left")
            .withColumn("digest", digest)
            .drop("hours_hash")
        )

    def only(self, workbooks: DataFrame) -> "SentMods":
        return replace(
            self, checked=lambda: self.checked().join(workbooks, "workbook_id", "semi")
        )


def stage_mods(
    load: Load,
    mods: SentMods,
    strays: DataFrame | None = None,
    replay: bool = False,
    one_by_one: bool = False,
) -> DataFrame:
    """Stage all rows that ``load_mods`` appends, and return the outcomes."""
    batch, priced_lines = run_concurrently(
        load.store.spark, lambda: _Batch.admit(mods, load), mods.lines
    )
    store, accepted = load.store, batch.accepted

    def stage_budget() -> DataFrame:
        statuses, _ = run_concurrently(
            store.spark,
            lambda: materialize(
                intake.flag_duplicate_uploads(
                    mods.with_digests(batch.judged), batch.earlier_loads
                )
            ),
            lambda: load.stage(
                mod_lines=_assign_line_ids(priced_lines, batch, one_by_one)
            ),
        )
        lines = load.read_staged("mod_lines")
        tables = _build_budget_tables(statuses.filter(f"status = '{LOADED}'"), lines)

        def stage_quarantine() -> None:
            rejected = intake.build_quarantine_rows(
                statuses,
                _get_rejected_lines(lines),
                MOD_FILE,
                store,
                mods.files,
                strays,
            )
            load.stage(quarantine=rejected)

        def build_outcomes() -> DataFrame:
            # A mod whose event was deleted manually is reloaded and logged twice, so keep only the latest entry.
            load_log = get_last_per_key(
                batch.earlier_loads.unionByName(tables["loaded_mods"]),
                intake.UPLOAD_KEY,
                ["event_id"],
            )
            columns = [
                "workbook_id",
                "status",
                "stored_file_name AS file_name",
                *METRIC_COLUMNS,
                "file_id",
                "event_id",
            ]
            outcomes = intake.outcomes(
                statuses, strays, load_log.drop("file_name"), METRIC_COLUMNS, replay
            )
            return materialize(outcomes.selectExpr(*columns))

        return run_concurrently(
            store.spark, build_outcomes, stage_quarantine, lambda: load.stage(**tables)
        )[0]

    return run_concurrently(
        store.spark,
        stage_budget,
        lambda: load.stage(**batch.registers(mods.files, store)),
        lambda: intake.log_reserved_ids(accepted, load),
    )[0]


def register_mods(
    cells: DataFrame, store: Store, layout: ModLayout = MOD_LAYOUT
) -> Store:
    """Return a fork of ``store`` with only the mods' files, events, tasks and subtasks loaded. Pricing is skipped."""
    fork = store.fork()
    with scratch_scope():
        load = fork.begin_load()
        batch = _Batch.admit(SentMods.of(cells, fork, layout, None), load)
        empty_lines = empty_table(fork.spark, TABLES["mod_lines"])
        unpriced_mods = _aggregate_load_metrics(
            batch.accepted.withColumn("digest", lit(None)), empty_lines
        )
        load.stage(loaded_mods=unpriced_mods, **batch.registers(None, fork))
        load.commit()
    return fork


def flag_duplicate_mods(
    validated: DataFrame,
    events: DataFrame,
    order_column: str = "workbook_id",
    n_mods: int | None = None,
) -> DataFrame:
    """Replace the ``ok`` status of validated mods with ``loaded`` or ``duplicate_mod``.

    Valid mods are deduplicated by project, task and mod number: a stored event takes precedence, then the lowest
    ``order_column``. An invalid workbook does not block a later valid one. Pass ``n_mods`` to avoid a count.
    """
    n_mods = validated.count() if n_mods is None else n_mods
    candidates = validated.filter("status = 'ok'").select(*MOD_KEY, order_column)
    mod_keys = hint_sort_merge_if_large(candidates.select(*MOD_KEY).distinct(), n_mods)
    existing = lookup(events, mod_keys, MOD_KEY, "semi").selectExpr(*MOD_KEY, "NULL")
    new_mods = (
        candidates.union(existing)
        .groupBy(*MOD_KEY)
        .agg(
            expr(f"min({order_column}) AS {order_column}"),
            expr(f"count({order_column}) = count(*) AS wins"),
        )
        .filter("wins")
    )
    status = expr(
        f"CASE WHEN wins THEN '{LOADED}' WHEN status = 'ok' THEN 'duplicate_mod' ELSE status END"
    )
    flagged = validated.join(
        hint_sort_merge_if_large(new_mods.select(order_column, "wins"), n_mods),
        order_column,
        "left",
    )
    return flagged.withColumn("status", status).select(*validated.columns)


@dataclass(frozen=True)
class _Batch:
    """Mods with their load status and task and subtask ids resolved. Store reads are pruned by the mods' keys."""

    judged: DataFrame
    accepted: DataFrame
    subtasks: DataFrame
    earlier_loads: DataFrame
    n_mods: int

    @classmethod
    def admit(cls, mods: SentMods, load: Load) -> "_Batch":
        validated = mods.checked()
        valid_mods = validated.filter("status = 'ok'")
        events, tasks, load_log, n_mods = run_concurrently(
            load.store.spark,
            lambda: load.read("budget_events", near=valid_mods.select(*MOD_KEY)),
            lambda: load.read(
                "project_tasks",
                near=valid_mods.selectExpr("proj_no AS project_no", "task_no"),
            ),
            lambda: load.read("loaded_mods", near=validated.select("workbook_id")),
            validated.count,
        )
        mods_with_id_counts = validated.selectExpr(
            "*",
            f"{N_ITEM_TYPES} + {_grid_offset_sql('last_col', 'col_blocks')} AS ids_per_row",
        ).selectExpr(
            "*",
            f"({_grid_offset_sql('last_row', 'row_blocks')} + 1) * ids_per_row AS n_ids",
        )
        statuses = materialize(
            intake.reserve_ids(
                flag_duplicate_mods(mods_with_id_counts, events, "turn", n_mods),
                load.first_free_id(),
            )
        )
        accepted = materialize(
            _with_task_ids(statuses.filter(f"status = '{LOADED}'"), tasks, n_mods)
        )
        stored_tasks = accepted.filter(f"task_id < {load.first_free_id()}L").select(
            "task_id"
        )
        stored_subtasks = load.read("project_subtasks", near=stored_tasks)
        subtasks = materialize(
            _merge_subtasks(mods.subtasks, accepted, stored_subtasks, n_mods)
        )
        return cls(statuses, accepted, subtasks, load_log, n_mods)

    def registers(self, files: DataFrame | None, store: Store) -> dict[str, DataFrame]:
        """Return the new rows that need no pricing, by table. Staging selects each table's columns by name."""
        mods = self.accepted
        new_tasks = self.accepted.filter("task_id = first_id")
        return intake.build_file_tables(mods, MOD_FILE, files, store) | {
            "budget_events": mods.selectExpr(
                "*",
                "first_id AS event_id",
                "first_id AS file_id",
                "'mod' AS event_type",
            ),
            "project_tasks": new_tasks.selectExpr(
                "*", "proj_no AS project_no", "true AS active"
            ),
            "project_subtasks": self.subtasks.filter("is_new").selectExpr(
                "*", "true AS active"
            ),
        }


def _grid_offset_sql(position: str, blocks: str) -> str:
    return f"((array_position({blocks}, {position} div {BLOCK_SIZE}) - 1) * {BLOCK_SIZE} + {position} % {BLOCK_SIZE})"


def _with_task_ids(
    accepted: DataFrame, stored_tasks: DataFrame, n_mods: int
) -> DataFrame:
    """Add ``task_id``. New ids exceed all stored ones, so the minimum is the stored task's, or else the first mod's."""
    task_keys = hint_sort_merge_if_large(accepted.select(*TASK_KEY).distinct(), n_mods)
    existing = lookup(
        stored_tasks.selectExpr("project_no AS proj_no", "task_no", "task_id"),
        task_keys,
        TASK_KEY,
        "semi",
    )
    candidates = accepted.select(*TASK_KEY, "first_id").union(existing)
    task_ids = candidates.groupBy(*TASK_KEY).agg(expr("min(first_id) AS task_id"))
    return lookup(accepted, hint_sort_merge_if_large(task_ids, n_mods), TASK_KEY)


def _merge_subtasks(
    declared_subtasks: DataFrame,
    accepted: DataFrame,
    stored_subtasks: DataFrame,
    n_mods: int,
) -> DataFrame:
    """Return one row per subtask of the accepted mods' tasks, preferring the stored row, then the first declared."""
    mods = accepted.select("workbook_id", "task_id", *ID_GRID_COLUMNS)
    incoming = lookup(
        declared_subtasks.filter("sub_no IS NOT NULL"),
        hint_sort_merge_if_large(mods, n_mods),
        "workbook_id",
    ).selectExpr(
        *SUBTASK_KEY,
        f"first_id + {_grid_offset_sql('row_no', 'row_blocks')} AS sub_id",
        "name",
        "true AS is_new",
    )
    existing = lookup(
        stored_subtasks,
        hint_sort_merge_if_large(mods.select("task_id").distinct(), n_mods),
        "task_id",
        "semi",
    )
    return get_first_per_key(
        incoming.union(existing.selectExpr(*SUBTASK_KEY, "sub_id", "NULL", "false")),
        SUBTASK_KEY,
        ["sub_id"],
    )


def _build_priced_lines(mods: ExtractedMods, companies: DataFrame) -> DataFrame:
    """Return every item and cost of the mods, with its company resolved.

    A travel or expense line is an item and a cost in one row. A work item has one row, plus a cost row per company.
    """
    work_items = mods.labor.work_items.selectExpr(
        "workbook_id",
        "'work' AS item_type",
        "row_no",
        "sub_no",
        "work_no AS item_no",
        "work_name AS name",
        "deliv_name",
    )
    labor_costs = mods.labor.company_costs.drop("work_no").selectExpr(
        "*", "'work' AS item_type"
    )
    lines = (
        mods.cost_lines.selectExpr("*", "name AS deliv_name")
        .unionByName(work_items, allowMissingColumns=True)
        .unionByName(labor_costs, allowMissingColumns=True)
    )
    return resolve_companies(lines, companies)


def _assign_line_ids(
    priced_lines: DataFrame, batch: _Batch, one_by_one: bool
) -> DataFrame:
    """Return the lines of the accepted mods, with their assigned ids or their rejection reason."""
    mods = hint_sort_merge_if_large(
        batch.accepted.select("workbook_id", "task_id", "n_ids", *ID_GRID_COLUMNS),
        batch.n_mods,
    )
    row_offset = _grid_offset_sql("row_no", "row_blocks")
    col_offset = _grid_offset_sql("col_no", "col_blocks")
    # The block arrays grow with the mod's size, so drop them to avoid shuffling a copy with every line.
    lines = (
        lookup(priced_lines, mods, "workbook_id")
        .selectExpr(
            "*",
            f"first_id + {row_offset} * ids_per_row AS row_id",
            f"{col_offset} AS col_place",
        )
        .drop("row_blocks", "col_blocks")
    )
    lines = lookup(
        lines,
        hint_sort_merge_if_large(batch.subtasks.select(*SUBTASK_KEY, "sub_id")),
        SUBTASK_KEY,
        "left",
    )
    if one_by_one:
        # Ids are reserved in load order, so a subtask with an id above the mod's range comes from a later mod.
        lines = lines.withColumn(
            "sub_id", expr("IF(sub_id < first_id + n_ids, sub_id, NULL)")
        )
    reason = """CASE WHEN sub_id IS NULL THEN 'unknown_subtask'
                     WHEN company IS NULL THEN NULL
                     WHEN cost IS NULL THEN 'bad_amount'
                     ELSE company_fault END"""
    return lines.selectExpr("*", f"{reason} AS reason").selectExpr(
        "*",
        "col_no IS NULL AS is_item",
        "first_id AS event_id",
        f"IF(sub_id IS NULL, NULL, row_id + {ITEM_TYPE_INDEX}) AS item_id",
        f"""IF(company IS NULL OR reason IS NOT NULL, NULL,
               row_id + coalesce({N_ITEM_TYPES - 1} + col_place, {ITEM_TYPE_INDEX})) AS cost_id""",
    )


def _build_budget_tables(accepted: DataFrame, lines: DataFrame) -> dict[str, DataFrame]:
    """Build the rows to append for the priced lines, by table."""
    items = lines.filter("is_item AND item_id IS NOT NULL").selectExpr(
        "*", "true AS active"
    )
    return {
        "project_items": items,
        "deliverables": items.filter("deliv_name IS NOT NULL").selectExpr(
            "item_id AS deliv_id",
            "deliv_name AS name",
            "active",
            "item_id",
            "false AS complete",
            "item_type",
        ),
        "budget_costs": lines.filter("cost_id IS NOT NULL"),
        "loaded_mods": _aggregate_load_metrics(accepted, lines),
    }


def _get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return rejected lines, with costs summed per line if the subtask is unknown, otherwise per line and company."""
    return (
        lines.filter("reason IS NOT NULL")
        .groupBy(
            *LINE_KEY,
            "event_id",
            "item_id",
            "reason",
            expr("IF(sub_id IS NULL, NULL, company) AS company"),
        )
        .agg(expr("max(name) AS name"), stable_sum("cost").alias("cost"))
    )


def _aggregate_load_metrics(accepted: DataFrame, lines: DataFrame) -> DataFrame:
    totals = lines.groupBy("workbook_id").agg(
        expr("count_if(is_item AND item_id IS NOT NULL) AS n_items"),
        expr(
            "count_if(deliv_name IS NOT NULL AND item_id IS NOT NULL) AS n_deliverables"
        ),
        stable_sum("IF(reason IS NULL, cost, 0)").alias("stored_cost"),
        stable_sum("IF(reason IS NULL, 0, cost)").alias("rejected_cost"),
    )
    mod_metadata = accepted.selectExpr(
        *intake.UPLOAD_KEY,
        "stored_file_name AS file_name",
        "first_id AS file_id",
        "first_id AS event_id",
    )
    return mod_metadata.join(totals, "workbook_id", "left").fillna(0)
