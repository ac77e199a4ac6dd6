"""Pack document pieces into training sequences using bounded-space best-fit bin packing.

See Csirik and Johnson, "Bounded Space On-line Bin Packing: Best is Better than First" (2001).
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from sheetledger.llm.tables import checkpoint


class BestFitPacker:
    """Online best-fit bin packer that keeps at most ``max_open`` bins open.

    Bit n of ``free_bits`` is set if an open bin has remaining capacity n. The best fit is the lowest set bit at or above
    the item's length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open: int):
        self.capacity, self.max_open = capacity, max_open
        self.free_bits = self.n_open = self.n_bins = 0
        self.bins_by_free: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset within it."""
        if candidate_bits := self.free_bits >> length << length:
            free_space = _lowest_set_bit(candidate_bits)
            bin_id = self._take(free_space)
        else:
            if self.n_open == self.max_open and length < self.capacity:
                self._take(_lowest_set_bit(self.free_bits))
            bin_id, free_space = self.n_bins, self.capacity
            self.n_bins += 1
        if free_space > length:
            self.bins_by_free[free_space - length].append(bin_id)
            self.free_bits |= 1 << free_space - length
            self.n_open += 1
        return bin_id, self.capacity - free_space

    def _take(self, free_space: int) -> int:
        bin_ids = self.bins_by_free[free_space]
        if len(bin_ids) == 1:
            self.free_bits ^= 1 << free_space
        self.n_open -= 1
        return bin_ids.pop()


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    max_open: int = 256,
    lane_pieces: int = 16_384,
    run_pieces: int = 1024,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, replacing any existing columns with those names.

    Each ``length`` must be between 1 and ``capacity``. Pieces are hashed into shards (``lane``) of about ``lane_pieces``
    rows, even if rows are duplicated, and each shard streams through its own ``BestFitPacker``. Within a shard, runs of
    about ``run_pieces`` rows are sorted longest first, so short pieces fill most bins before they have to close.

    Every piece is placed exactly once, and the pieces in a sequence are contiguous. Sequence ids are unique but not
    consecutive. Shards, runs and tie-breaking are based on input position, so the layout depends on input partitioning.
    """
    row = struct("*").dropFields("sequence_id", "offset").alias("row")
    indexed_df = checkpoint(
        pieces.select(row, monotonically_increasing_id().alias("arrival"))
    )
    n_pieces, n_valid = indexed_df.selectExpr(
        "count(*)", f"count_if(row.length BETWEEN 1 AND {capacity})"
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )
    n_shards = 1 + n_pieces // lane_pieces
    run_id = pmod(F.hash("arrival"), 1 + n_pieces // n_shards // run_pieces)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = packer = None
        for batch in batches:
            placements = []
            for shard, length in zip(
                batch["lane"].to_pylist(), batch["row"].field("length").to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity, max_open)
                placements.append(packer.place(length))
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_ids = bin_ids * n_shards + batch["lane"].to_numpy()
            yield pa.record_batch(
                {"row": batch["row"], "sequence_id": sequence_ids, "offset": offsets}
            )

    schema = (
        StructType([indexed_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        indexed_df.withColumn("lane", pmod(xxhash64("arrival"), n_shards))
        .repartition("lane")
        .sortWithinPartitions("lane", run_id, desc("row.length"), "arrival")
        .mapInArrow(pack_batches, schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with the concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    return (
        packed.groupBy("sequence_id")
        .agg(expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces, binary(''), (joined, piece) -> concat(joined, piece.ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
