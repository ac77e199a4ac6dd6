"""Maintain each person's latest rate rows from a stream of rate history."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from sheetledger.operators.joins import lookup
from sheetledger.reports.current_rates import latest_rates
from sheetledger.schemas import TABLES
from sheetledger.streaming.batch_table import BatchTable
from sheetledger.streaming.job import StreamJob

LATEST_RATE_KEY = ["name", "effective_date"]


class LatestRatesJob(StreamJob):
    """Keeps the rows with the latest effective date for each name, including ties.

    Streaming state holds the maximum date per name, and map-side aggregation reduces hot keys. Each batch appends only
    its rows with those dates to ``table``, which filters out superseded rows on read.
    """

    @cached_property
    def table(self) -> BatchTable:
        return BatchTable(
            self.path / "latest_rates", TABLES["staff_rates"], merge=latest_rates
        )

    def start(self, rates_df: DataFrame, every: str | None = None) -> StreamingQuery:
        valid_df = rates_df.dropna(subset=LATEST_RATE_KEY)
        latest_dates_df = valid_df.groupBy("name").agg(
            expr("max(effective_date) AS effective_date")
        )
        combined_df = latest_dates_df.withColumn("is_state", lit(True)).unionByName(
            valid_df, allowMissingColumns=True
        )
        return self._start(combined_df, every, output_mode="update")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        combined_df = self._detach(batch_df)
        self.table.write(
            batch_id,
            lookup(
                combined_df.filter("is_state IS NULL"),
                combined_df.filter("is_state"),
                LATEST_RATE_KEY,
                "semi",
            ),
        )
