"""A read-only string-to-string map, stored as sorted arrays of 64-bit digests in memory-mapped files.

Spark partitions the entries into shards by their XXH64 key, and tasks write each shard as one Arrow file of keys,
strings and values sorted by key. A lookup binary-searches the keys and then verifies the stored string, so a hash
collision costs one extra comparison and never returns a wrong result.
"""

import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    inline,
    pmod,
    shiftrightunsigned,
    transform,
    xxhash64,
)

from sheetledger.llm.arrays import lengths_to_offsets, find_run_starts
from sheetledger.llm.texts import CachedBroadcast, struct_array
from sheetledger.operators.joins import lookup
from sheetledger.sources.files import FileClient, qualify_path
from sheetledger.sources.filesystem import Location, SharedPath

SHARD_BYTES = 32 << 20
MAX_MAPPED_BYTES = 256 << 20

# Fixed overhead per entry: one key and two string offsets.
_ENTRY_BYTES = 16


@dataclass(frozen=True)
class DigestArray:
    """A handle to a stored map. ``shards`` lists each shard's file name in ``folder``, or None for an empty shard."""

    folder: str
    shards: list[str | None]
    n_bytes: int
    key_bits: int

    @classmethod
    def build(
        cls,
        entries: DataFrame,
        folder: Location,
        shard_bytes: int = SHARD_BYTES,
        key_bits: int = 64,
    ) -> "DigestArray":
        """Write ``entries``, each a unique ``text`` with its ``value``, to a folder accessible to all executors.

        Each task attempt writes its own file, and only files from successful attempts are recorded in the manifest.
        """
        spark = entries.sparkSession
        n_bytes = (
            entries.selectExpr(
                f"sum({_ENTRY_BYTES} + octet_length(text) + octet_length(value))"
            ).first()[0]
            or 0
        )
        array = cls(
            qualify_path(spark, folder),
            [None] * (1 + n_bytes // shard_bytes),
            n_bytes,
            key_bits,
        )

        def write_shard(shard: pa.Table) -> pa.Table:
            shard_id = shard["shard"][0].as_py()
            sink = pa.BufferOutputStream()
            sorted_shard = shard.drop_columns("shard").sort_by("key").combine_chunks()
            with pa.ipc.new_file(sink, sorted_shard.schema) as writer:
                writer.write_table(sorted_shard)
            filename = f"shard-{shard_id}-{uuid.uuid4().hex}.arrow"
            FileClient().write(f"{array.folder}/{filename}", sink.getvalue())
            return pa.table({"shard": [shard_id], "name": [filename]})

        text = col("text")
        keyed = entries.select(
            array._shard(text).alias("shard"),
            array._key(text).alias("key"),
            text,
            "value",
        )
        for shard_id, filename in (
            keyed.groupBy("shard")
            .applyInArrow(write_shard, "shard long, name string")
            .collect()
        ):
            array.shards[shard_id] = filename
        (SharedPath(spark, folder) / "array.json").create_json(asdict(array))
        return array

    @classmethod
    def open(cls, spark: SparkSession, folder: Location) -> "DigestArray":
        """Open the array that ``build`` wrote to ``folder``, even if the folder has since been moved."""
        return cls(
            **(SharedPath(spark, folder) / "array.json").read_json()
            | {"folder": qualify_path(spark, folder)}
        )

    def find(
        self,
        df: DataFrame,
        texts: Column,
        output_col: str,
        max_mapped_bytes: int = MAX_MAPPED_BYTES,
    ) -> DataFrame:
        """Look up ``texts``, an array of distinct strings, and add the (``text``, ``value``) matches as ``output_col``.

        If the array fits in ``max_mapped_bytes``, every task memory-maps all shards and no shuffle is needed. Otherwise
        the distinct strings are repartitioned by shard, and the results are joined back.
        """
        spark = df.sparkSession
        if self.n_bytes <= max_mapped_bytes:
            return df.withColumn(
                output_col, self._probe(spark, texts, n_open=len(self.shards))
            )
        with_queries = df.withColumn("_asked", texts)
        shard = self._shard(col("text"))
        queries = (
            with_queries.select("_asked")
            .distinct()
            .withColumn("text", explode("_asked"))
        )
        partitioned = (
            queries.select("text")
            .distinct()
            .repartition(len(self.shards), shard)
            .sortWithinPartitions(shard)
        )
        entries = partitioned.select(
            inline(self._probe(spark, F.array("text"), n_open=1))
        )
        matches = (
            lookup(queries, entries, "text")
            .groupBy("_asked")
            .agg(expr("collect_list((text, value)) AS _found"))
        )
        with_matches = lookup(with_queries, matches, "_asked", "left")
        return with_matches.withColumn(
            output_col, expr("coalesce(_found, array())")
        ).drop("_asked", "_found")

    def _key(self, text: Column) -> Column:
        return shiftrightunsigned(xxhash64(text), 64 - self.key_bits)

    def _shard(self, text: Column) -> Column:
        return pmod(self._key(text), len(self.shards))

    def _probe(self, spark: SparkSession, texts: Column, n_open: int) -> Column:
        shard_cache = CachedBroadcast(spark, _MappedShardCache(self, n_open))

        def probe(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for keys, text_lists in batches:
                queries = text_lists.flatten()
                hits, values = shard_cache.value.search(
                    keys.flatten().to_numpy(), queries
                )
                hit_counts = np.bincount(
                    pc.list_parent_indices(text_lists).to_numpy()[hits],
                    minlength=len(text_lists),
                )
                yield pa.ListArray.from_arrays(
                    lengths_to_offsets(hit_counts),
                    struct_array(text=queries.take(hits), value=values),
                )

        keys = transform(texts, lambda text: self._key(text))
        return arrow_udf(probe, "array<struct<text: string, value: string>>")(
            keys, texts
        )


class _MappedShardCache:
    """A per-worker FIFO cache of up to ``n_open`` shards, whose columns are zero-copy views of memory-mapped files."""

    def __init__(self, array: DigestArray, n_open: int):
        self._array, self._n_open = array, n_open
        self._open: dict[str, pa.RecordBatch] = {}

    def search(self, keys: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return the indices of the ``texts`` present in the map, in ascending order, and their values."""
        shard_ids = keys % len(self._array.shards)
        shard_order = np.lexsort([keys, shard_ids])
        hits = [np.zeros(0, np.int64)]
        values = [pa.array([], pa.string())]
        for pending in np.split(shard_order, find_run_starts(shard_ids[shard_order]))[
            1:
        ]:
            if not (filename := self._array.shards[shard_ids[pending[0]]]):
                continue
            shard = self._mapped(filename)
            stored_keys = shard["key"].to_numpy()
            cursors, ends = (
                np.searchsorted(stored_keys, keys[pending], side)
                for side in ("left", "right")
            )
            while (has_candidates := cursors < ends).any():
                pending, cursors, ends = (
                    pending[has_candidates],
                    cursors[has_candidates],
                    ends[has_candidates],
                )
                is_match = pc.equal(
                    shard["text"].take(cursors), texts.take(pending)
                ).to_numpy(zero_copy_only=False)
                hits.append(pending[is_match])
                values.append(shard["value"].take(cursors[is_match]).cast(pa.string()))
                cursors = np.where(is_match, ends, cursors + 1)
        order = np.argsort(positions := np.concatenate(hits))
        return positions[order], pa.concat_arrays(values).take(order)

    def _mapped(self, filename: str) -> pa.RecordBatch:
        if filename not in self._open:
            if len(self._open) == self._n_open:
                del self._open[next(iter(self._open))]
            self._open[filename] = pa.ipc.open_file(
                FileClient().map(f"{self._array.folder}/{filename}")
            ).get_batch(0)
        return self._open[filename]
