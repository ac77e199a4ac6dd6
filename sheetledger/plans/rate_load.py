"""Load rate sheets into the effective-dated staff rate history."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sheetledger.extract.rates import resolve_rate_headers, extract_staff_rate_lines
from sheetledger.functions.amounts import stable_sum
from sheetledger.functions.cells import row_hash
from sheetledger.functions.text import file_stem
from sheetledger.layout import RATE_LAYOUT, RateLayout
from sheetledger.operators.joins import lookup
from sheetledger.plans import intake
from sheetledger.plans.intake import LOADED
from sheetledger.schemas import RATE_SHEET_FILE
from sheetledger.session import run_concurrently
from sheetledger.sources.filesystem import Location
from sheetledger.sources.scratch import materialize, materialize_all, scratch_scope
from sheetledger.sources.store import Load, Store

SHEET_KEY = ["company_id", "effect_date"]
METRIC_COLUMNS = ["n_stored", "rate_sum", "n_rejected"]


def load_rate_sheets(
    cells: DataFrame,
    store: Store | Location,
    layout: RateLayout = RATE_LAYOUT,
    files: DataFrame | None = None,
    strays: DataFrame | None = None,
    replay: bool = False,
) -> DataFrame:
    """Append the rates from all valid rate sheets in ``cells`` and return each workbook's outcome.

    The result has ``status``, ``company_id``, ``effect_date``, ``file_name``, ``n_stored``, ``rate_sum``,
    ``n_rejected`` and, for loaded sheets, the new ``file_id``. Backdated and future-dated sheets load normally.
    Rejected records are written to the ``quarantine`` table. If ``files`` provides the source paths, loaded workbooks
    are archived. ``strays`` (``workbook_id``, ``status``) lists additional files to quarantine and report. A sheet
    whose rates were stored by an earlier run is marked ``duplicate_rate_sheet``, unless this is a ``replay`` of that
    run.
    """
    store = Store.open(cells.sparkSession, store)
    with scratch_scope() as scope:
        load = store.begin_load()
        sheets, _ = run_concurrently(
            store.spark,
            lambda: RateSheets.of(cells, store, layout, files),
            load.first_free_id,
        )
        outcomes = stage_rate_sheets(load, sheets, strays, replay)
        load.commit()
        return scope.keep(outcomes)


@dataclass(frozen=True)
class RateSheets:
    """A batch of submitted rate sheets.

    ``checked`` holds the headers, validated against the company master list, with their load metrics. ``lines`` holds
    the staff rate lines.
    """

    checked: DataFrame
    lines: DataFrame
    files: DataFrame | None

    @classmethod
    def of(
        cls, cells: DataFrame, store: Store, layout: RateLayout, files: DataFrame | None
    ) -> "RateSheets":
        headers, lines = materialize_all(
            resolve_rate_headers(cells, store.read("companies"), layout),
            extract_staff_rate_lines(cells, layout),
        )
        sheets = _with_load_metrics(headers, lines).withColumn(
            "file_name", file_stem("stored_file_name")
        )
        if files is None:
            sheets = sheets.withColumn(
                "digest",
                expr(f"hex({row_hash('company', 'effect_date', 'lines_hash')})"),
            )
        else:
            sheets = sheets.join(intake.select_file_digests(files), "workbook_id")
        return cls(materialize(intake.with_load_order(sheets, files)), lines, files)

    def only(self, workbooks: DataFrame) -> "RateSheets":
        return replace(
            self, checked=self.checked.join(workbooks, "workbook_id", "semi")
        )


def stage_rate_sheets(
    load: Load,
    sheets: RateSheets,
    strays: DataFrame | None = None,
    replay: bool = False,
) -> DataFrame:
    """Stage all writes for ``load_rate_sheets`` and return the outcomes.

    Rate history is read only for the submitting companies.
    """
    store, validated = load.store, sheets.checked
    history, load_log = run_concurrently(
        store.spark,
        lambda: load.read(
            "staff_rates",
            near=select_rate_history_keys(validated.filter("status = 'ok'")),
        ),
        lambda: load.read("loaded_rate_sheets", near=validated.select("workbook_id")),
    )
    sheets_with_ids = intake.reserve_ids(
        _flag_duplicate_sheets(validated, history), load.first_free_id()
    )
    statuses = materialize(intake.flag_duplicate_uploads(sheets_with_ids, load_log))

    accepted = statuses.filter(f"status = '{LOADED}' AND NOT is_repeat").withColumn(
        "file_id", col("first_id")
    )
    enriched_lines = lookup(
        sheets.lines,
        accepted.select("workbook_id", "company", *SHEET_KEY, "file_id"),
        "workbook_id",
    )
    rejected_lines = enriched_lines.filter("rate IS NULL").selectExpr(
        "workbook_id", "row_no", "company", "name", "'bad_amount' AS reason"
    )

    def stage_tables() -> None:
        load.stage(
            **intake.build_file_tables(accepted, RATE_SHEET_FILE, sheets.files, store),
            staff_rates=enriched_lines.filter("rate IS NOT NULL").selectExpr(
                "*", "file_id + row_no AS staff_id", "effect_date AS effective_date"
            ),
            quarantine=intake.build_quarantine_rows(
                statuses, rejected_lines, RATE_SHEET_FILE, store, sheets.files, strays
            ),
            loaded_rate_sheets=accepted,
        )

    def build_report() -> DataFrame:
        updated_log = load_log.union(accepted.select(*load_log.columns)).drop(
            *SHEET_KEY, "file_name"
        )
        outcomes = intake.outcomes(
            statuses.drop(*METRIC_COLUMNS), strays, updated_log, METRIC_COLUMNS, replay
        )
        return materialize(
            outcomes.select(
                "workbook_id",
                "status",
                *SHEET_KEY,
                "file_name",
                *METRIC_COLUMNS,
                "file_id",
            )
        )

    return run_concurrently(
        store.spark,
        build_report,
        stage_tables,
        lambda: intake.log_reserved_ids(accepted, load),
    )[0]


def select_rate_history_keys(sheets: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the company and date from ``sheets``, using the rate history's column names."""
    return sheets.selectExpr(
        "company_id", "effect_date AS effective_date", *extra_columns
    )


def _with_load_metrics(headers: DataFrame, lines: DataFrame) -> DataFrame:
    metrics = lines.groupBy("workbook_id").agg(
        expr("count(rate) AS n_stored"),
        stable_sum("rate").alias("rate_sum"),
        expr("count_if(rate IS NULL) AS n_rejected"),
        expr("max(row_no) + 1L AS n_ids"),
        expr(f"bit_xor({row_hash(*lines.columns)}) AS lines_hash"),
    )
    return headers.join(metrics, "workbook_id", "left").fillna(
        dict.fromkeys(METRIC_COLUMNS, 0) | {"n_ids": 1}
    )


def _flag_duplicate_sheets(sheets: DataFrame, history: DataFrame) -> DataFrame:
    """Resolve the status ``ok`` to ``loaded`` or ``duplicate_rate_sheet``.

    A sheet is a duplicate if its company and date already have rates, either in the history or in an earlier sheet of
    the batch. A sheet with no rates therefore does not block its corrected version.
    """
    valid_sheets = sheets.filter("status = 'ok'")
    stored_keys = history.selectExpr(
        "company_id", "effective_date AS effect_date", "NULL AS turn"
    )
    first_occurrences = (
        valid_sheets.filter("n_stored > 0")
        .select(*SHEET_KEY, "turn")
        .union(
            lookup(
                stored_keys,
                valid_sheets.select(*SHEET_KEY).distinct(),
                SHEET_KEY,
                "semi",
            )
        )
        .groupBy(*SHEET_KEY)
        .agg(
            expr("min(turn) AS first_with_rates"),
            expr("count(turn) < count(*) AS is_stored"),
        )
    )
    status = f"""CASE WHEN status != 'ok' THEN status
                      WHEN is_stored OR first_with_rates < turn THEN 'duplicate_rate_sheet'
                      ELSE '{LOADED}' END"""
    return (
        lookup(sheets, first_occurrences, SHEET_KEY, "left")
        .withColumn("status", expr(status))
        .select(*sheets.columns)
    )
