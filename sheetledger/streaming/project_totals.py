"""Maintain running budget totals per project from separate cost and event streams."""

import decimal
import json
from collections.abc import Iterator
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date, expr, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sheetledger.schemas import parse_column_types, conform_to_schema
from sheetledger.streaming.batch_table import BatchTable
from sheetledger.streaming.job import StreamJob, pre_aggregate_partitions, state_bucket

AMOUNTS_SCHEMA = "item_type string, n_costs bigint, cost decimal(38,6)"
PROJECT_TOTALS_SCHEMA = f"proj_no string, {AMOUNTS_SCHEMA}, last_start_date date"
EVENT_TOTALS_SCHEMA = f"event_id bigint, {AMOUNTS_SCHEMA}"
STATE_SCHEMA = f"events string, waiting array<struct<{EVENT_TOTALS_SCHEMA}>>"

# Determines an event's state bucket in the checkpoint, so this must not change between runs of a job.
EVENTS_PER_RANGE = 256


class ProjectTotalsJob(StreamJob):
    """Maintains ``totals`` per project and item type. A cost is included once both it and its event have arrived.

    A stream-stream join would retain every cost indefinitely and put all costs for an event in one partition.
    Instead, costs are pre-aggregated before the shuffle, and the sums stay in state only until their event arrives.
    Many events share a state bucket. Each batch appends its increments to the totals.
    """

    @cached_property
    def totals(self) -> BatchTable:
        return BatchTable(
            self.path / "totals", PROJECT_TOTALS_SCHEMA, merge=_aggregate_project_totals
        )

    def waiting(self) -> DataFrame:
        """Read from the state store the cost totals whose event has not arrived yet."""
        state_df = self.spark.read.format("statestore").load(str(self.progress))
        return state_df.selectExpr("inline(value.groupState.waiting)")

    def start(
        self, costs_df: DataFrame, events_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        output_schema = f"{AMOUNTS_SCHEMA}, proj_no string, start_day int"
        columns = list(parse_column_types(output_schema))
        decimal_context = decimal.Context(prec=38)

        def match_costs_to_events(
            key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            saved_events, saved_sums = state.getOption or ("[]", [])
            seen_events = dict(json.loads(saved_events))
            sums = {
                (event_id, item_type): (n_costs, cost)
                for event_id, item_type, n_costs, cost in saved_sums
            }
            for batch in batches:
                for (
                    event_id,
                    item_type,
                    n_costs,
                    cost,
                    proj_no,
                    start_day,
                    _,
                ) in batch.to_numpy().tolist():
                    if n_costs:
                        prev_count, prev_cost = sums.get((event_id, item_type), (0, 0))
                        sums[event_id, item_type] = (
                            prev_count + n_costs,
                            decimal_context.add(prev_cost, cost),
                        )
                    else:
                        seen_events.setdefault(
                            event_id,
                            (proj_no, None if pd.isna(start_day) else int(start_day)),
                        )
            pending, matched = [], []
            for (event_id, item_type), amounts in sums.items():
                if event_id in seen_events:
                    matched.append((item_type, *amounts, *seen_events[event_id]))
                else:
                    pending.append((event_id, item_type, *amounts))
            state.update((json.dumps(list(seen_events.items())), pending))
            if matched:
                yield pd.DataFrame(matched, columns=columns, dtype=object)

        valid_costs_df = costs_df.where("cost IS NOT NULL").withColumn(
            "n_costs", lit(1)
        )
        partial_sums_df = pre_aggregate_partitions(
            conform_to_schema(valid_costs_df, EVENT_TOTALS_SCHEMA),
            n_costs="sum",
            cost="sum",
        )
        event_rows_df = events_df.selectExpr(
            "event_id", "0L AS n_costs", "proj_no", "unix_date(start_date) AS start_day"
        )
        matched_df = (
            partial_sums_df.unionByName(event_rows_df, allowMissingColumns=True)
            .where("event_id IS NOT NULL")
            .withColumn("state_no", state_bucket(f"event_id div {EVENTS_PER_RANGE}"))
            .groupBy("state_no")
            .applyInPandasWithState(
                match_costs_to_events,
                output_schema,
                STATE_SCHEMA,
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        return self._start(
            matched_df.withColumn("last_start_date", date_from_unix_date("start_day")),
            every,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.write(batch_id, _aggregate_project_totals(self._detach(batch_df)))


def _aggregate_project_totals(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy("proj_no", "item_type").agg(
        expr("sum(n_costs) AS n_costs"),
        expr("sum(cost) AS cost"),
        expr("max(last_start_date) AS last_start_date"),
    )
