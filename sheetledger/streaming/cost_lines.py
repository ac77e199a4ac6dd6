"""Assemble travel and expense lines from individual cells that may be out of order, late or duplicated."""

import json
from collections.abc import Iterator
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sheetledger.extract.mods import LINE_FIELDS, LINE_KEY, parse_cost_lines
from sheetledger.layout import MOD_LAYOUT, ModLayout
from sheetledger.operators.sheets import select_block_cells
from sheetledger.streaming.batch_table import BatchTable
from sheetledger.streaming.job import StreamJob, state_bucket

LINE_SCHEMA = "workbook_id bigint, item_type string, row_no int, item_no string, company string, name string, cost double"
STATE_SCHEMA = "done string, waiting string"

# These determine where a line is stored in checkpointed state, so they must not change between runs of a job.
ROWS_PER_CHUNK = 64
WORKBOOKS_PER_RANGE = 64


class CostLinesJob(StreamJob):
    """Buffers incomplete lines in streaming state and writes completed ones to ``table``.

    Once a line is emitted, its values are evicted from state. A single bit is retained to deduplicate later copies
    of its cells.

    Many sheets share a state key, and a very large sheet is split across keys by row chunk. Workbooks with adjacent
    ids are grouped together, so a batch of recent uploads updates few keys.
    """

    @cached_property
    def table(self) -> BatchTable:
        return BatchTable(self.path / "cost_lines", LINE_SCHEMA)

    def start(
        self,
        cells_df: DataFrame,
        every: str | None = None,
        layout: ModLayout = MOD_LAYOUT,
    ) -> StreamingQuery:
        def assemble_lines(
            key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            saved_bitmaps, saved_pending = map(
                json.loads, state.getOption or ("[]", "[]")
            )
            emitted_bitmaps = {
                tuple(chunk_key): bitmap for chunk_key, bitmap in saved_bitmaps
            }
            pending_lines = {
                tuple(line_key): fields for line_key, fields in saved_pending
            }
            completed_lines = []
            for batch in batches:
                columns = (
                    batch[name].tolist() for name in (*LINE_KEY, "field", "value")
                )
                for workbook_id, item_type, row_no, field, value in zip(*columns):
                    chunk_key = workbook_id, item_type, row_no // ROWS_PER_CHUNK
                    bitmap, row_bit = (
                        emitted_bitmaps.get(chunk_key, 0),
                        1 << row_no % ROWS_PER_CHUNK,
                    )
                    if not bitmap & row_bit:
                        line_key = workbook_id, item_type, row_no
                        fields = pending_lines.setdefault(line_key, {})
                        fields[field] = value
                        if len(fields) == len(LINE_FIELDS):
                            emitted_bitmaps[chunk_key] = bitmap | row_bit
                            completed_lines.append(
                                (
                                    *line_key,
                                    *map(pending_lines.pop(line_key).get, LINE_FIELDS),
                                )
                            )
            state.update(
                (
                    json.dumps(list(emitted_bitmaps.items())),
                    json.dumps(list(pending_lines.items())),
                )
            )
            if completed_lines:
                yield pd.DataFrame(completed_lines, columns=[*LINE_KEY, *LINE_FIELDS])

        schema = "workbook_id bigint, item_type string, row_no int" + "".join(
            f", {name} string" for name in LINE_FIELDS
        )
        state_key = state_bucket(
            f"workbook_id div {WORKBOOKS_PER_RANGE}", f"row_no div {ROWS_PER_CHUNK}"
        )
        raw_lines_df = (
            select_block_cells(cells_df, layout.cost_blocks, "item_type")
            .withColumn("state_no", state_key)
            .groupBy("state_no")
            .applyInPandasWithState(
                assemble_lines,
                schema,
                STATE_SCHEMA,
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        return self._start(parse_cost_lines(raw_lines_df), every)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_id, batch_df)
