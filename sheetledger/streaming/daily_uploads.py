"""Monitor the workbook inbox: count files, bytes, empty uploads and byte-identical duplicates per UTC day."""

from collections.abc import Iterator
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sheetledger.functions.dates import to_utc_date
from sheetledger.streaming.batch_table import BatchTable
from sheetledger.streaming.job import StreamJob, pre_aggregate_partitions

METRIC_COLUMNS = ["n_files", "n_bytes", "n_empty", "n_resent"]
DAILY_METRICS_SCHEMA = "upload_day date, " + ", ".join(
    f"{metric} bigint" for metric in METRIC_COLUMNS
)
STATE_SCHEMA = "workbook_id bigint, upload_day date"


class DailyUploadsJob(StreamJob):
    """Maintains daily upload metrics in ``days``. Files count toward the day they were received, even if processed late.

    Among non-empty files with identical content, the lowest ``workbook_id`` is the original and the rest are resends.
    Originals are tracked in streaming state, keyed by SHA-256. If a lower id arrives later, the previous original's
    day is corrected. Each micro-batch appends per-day deltas.
    """

    @cached_property
    def days(self) -> BatchTable:
        return BatchTable(
            self.path / "days", DAILY_METRICS_SCHEMA, merge=_sum_daily_metrics
        )

    def start(self, files_df: DataFrame, every: str | None = None) -> StreamingQuery:
        def compute_deltas(
            key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            previous = original = state.getOption
            deltas = []
            for batch in batches:
                for _, size, day, workbook_id, n_files in batch.to_numpy().tolist():
                    deltas.append(
                        (
                            day,
                            n_files,
                            n_files * size,
                            0 if size else n_files,
                            n_files if size else 0,
                        )
                    )
                    if size and (original is None or workbook_id < original[0]):
                        original = workbook_id, day
            if original != previous:
                state.update(original)
                deltas += [
                    (upload[1], 0, 0, 0, delta)
                    for upload, delta in ((original, -1), (previous, 1))
                    if upload
                ]
            yield pd.DataFrame(deltas, columns=["upload_day", *METRIC_COLUMNS])

        file_stats_df = files_df.withColumn(
            "upload_day", to_utc_date("received_at")
        ).selectExpr(
            "sha2(content, 256) AS digest",
            "coalesce(length(content), 0) AS size",
            "upload_day",
            "workbook_id",
            "1L AS n_files",
        )
        deltas_df = (
            pre_aggregate_partitions(file_stats_df, workbook_id="min", n_files="sum")
            .groupBy("digest")
            .applyInPandasWithState(
                compute_deltas,
                DAILY_METRICS_SCHEMA,
                STATE_SCHEMA,
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        return self._start(deltas_df, every)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.write(batch_id, _sum_daily_metrics(self._detach(batch_df)))


def _sum_daily_metrics(changes: DataFrame) -> DataFrame:
    return changes.groupBy("upload_day").agg(
        *(F.sum(metric).alias(metric) for metric in METRIC_COLUMNS)
    )
