"""Stream workbooks from an inbox directory, loading each exactly once across restarts.

Files are read from the ``inbox`` data source. Loads are idempotent, so replaying a batch after a failure at any point
adds no duplicate rows and reports the same outcomes.
"""

from abc import abstractmethod
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sheetledger.layout import MOD_LAYOUT, RATE_LAYOUT, ModLayout, RateLayout
from sheetledger.plans.inbox import load_mod_uploads, load_rate_uploads
from sheetledger.reports.exports import RATE_SHEET
from sheetledger.schemas import TABLES
from sheetledger.sources.filesystem import Location, SharedPath
from sheetledger.sources.inbox import watch_files
from sheetledger.sources.store import ConcurrentLoadError, Store
from sheetledger.sources.workbooks import Uploads, identify_files
from sheetledger.streaming.batch_table import BatchTable
from sheetledger.streaming.job import StreamJob

MAX_ATTEMPTS = 10


class InboxStream(StreamJob):
    """Loads each micro-batch of new files into ``store`` and records each file's outcome and path in ``outcomes``.

    An overwritten file is treated as new. Every poll lists the entire inbox, so remove files that already have an
    outcome to keep polling cheap.
    """

    outcome_schema: str

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        inbox: Location,
        store: Store | Location,
    ):
        super().__init__(spark, location)
        self.inbox = inbox
        self.store = Store.open(spark, store)
        self.outcomes = BatchTable(
            self.path / "outcomes", f"{self.outcome_schema}, status string, path string"
        )

    @abstractmethod
    def load(self, uploads: Uploads, replay: bool) -> DataFrame:
        """Load one batch and return an outcome per file. If ``replay`` is true, it may already have been loaded."""

    def start(
        self, every: str | None = None, ignore_pattern: str | None = None
    ) -> StreamingQuery:
        """Start the stream. File names matching ``ignore_pattern`` are skipped, so in-progress uploads can use them."""
        # Without this setting, a query on a Python source stops after a replayed batch and leaves newer files
        # unprocessed. Spark only reads the setting after the query starts, so use a dedicated session.
        session = self.spark.newSession()
        session.conf.set(
            "spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true"
        )
        return self._start(watch_files(session, self.inbox, ignore_pattern), every)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_files_df = self._detach(batch_df)
        start_marker = self.path / "begun" / str(batch_id)
        if new_files_df.isEmpty():
            return
        replay = start_marker.exists()
        start_marker.make_folder()
        uploads = Uploads.from_files(identify_files(new_files_df))
        files_df = uploads.files.selectExpr("workbook_id", "path", "sha256 AS digest")
        self.outcomes.complete(
            batch_id,
            self._load_in_turn(uploads, replay).join(files_df, "workbook_id"),
            key="path",
        )

    def _load_in_turn(self, uploads: Uploads, replay: bool) -> DataFrame:
        """Load with retries, since inboxes sharing a store can conflict. A conflicting attempt commits nothing."""
        for _ in range(MAX_ATTEMPTS - 1):
            with suppress(ConcurrentLoadError):
                return self.load(uploads, replay)
        return self.load(uploads, replay)


class ModInbox(InboxStream):
    """Loads incoming mods into the budget store."""

    outcome_schema = TABLES["loaded_mods"]

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        inbox: Location,
        store: Store | Location,
        layout: ModLayout = MOD_LAYOUT,
    ):
        super().__init__(spark, location, inbox, store)
        self.layout = layout

    def load(self, uploads: Uploads, replay: bool) -> DataFrame:
        return load_mod_uploads(uploads, self.store, self.layout, replay)


class RateInbox(InboxStream):
    """Loads incoming rate sheets and keeps the exported rate report in ``report_folder`` up to date."""

    outcome_schema = TABLES["loaded_rate_sheets"]

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        inbox: Location,
        store: Store | Location,
        report_folder: Location,
        layout: RateLayout = RATE_LAYOUT,
    ):
        super().__init__(spark, location, inbox, store)
        self.report_folder = report_folder
        self.layout = layout

    def load(self, uploads: Uploads, replay: bool) -> DataFrame:
        outcomes_df = load_rate_uploads(uploads, self.store, self.layout, replay)
        report_exists = (
            SharedPath(self.spark, self.report_folder) / RATE_SHEET.name
        ).exists()
        if not (report_exists and outcomes_df.filter("n_stored > 0").isEmpty()):
            RATE_SHEET.export(self.store, self.report_folder)
        return outcomes_df
