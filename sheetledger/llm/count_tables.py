"""A stupid-backoff model stored as count tables with one row per n-gram, which can be saved and reused across corpora.

Exploded n-grams are aggregated into one table per hash range and joined to it, then token scores are summed per
document. N-grams are pre-aggregated per block of documents, so even the most frequent word produces one row per block,
which avoids key skew. Hash ranges are processed sequentially. To score a corpus only once, ``language_model`` gives the
same results from packed rows and uses about half the disk space.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from sheetledger.llm.arrays import combine_hashes, concat_ranges, find_run_starts
from sheetledger.llm.language_model import BLOCK_BYTES, build_token_blocks, unpack
from sheetledger.llm.tables import checkpoint
from sheetledger.sources.filesystem import Location, SharedPath
from sheetledger.sources.scratch import release

NUM_HASH_RANGES = 3

_GRAMS_PER_ROW = 4096


@dataclass(frozen=True)
class NgramCounts:
    """N-gram counts up to ``order`` over ``n_tokens`` tokens, as one table of ``gram`` and ``count`` per hash range."""

    tables: list[DataFrame]
    order: int
    n_tokens: int

    @classmethod
    def of(
        cls, corpus: DataFrame, order: int = 3, block_bytes: int = BLOCK_BYTES
    ) -> "NgramCounts":
        """Count the n-grams in the ``text`` column of ``corpus``. The result can be reused to score other tables."""
        blocks = _build_indexed_blocks(
            corpus.select(lit(0).alias("doc_id"), "text"), block_bytes
        )
        counts = _count_ngrams(blocks, order, min_count=1)
        release(blocks)
        return counts

    @classmethod
    def read(cls, spark: SparkSession, folder: Location) -> "NgramCounts":
        """Load the counts that ``write`` saved to ``folder``."""
        root = SharedPath(spark, folder)
        metadata = (root / "_model.json").read_json()
        table = spark.read.schema("gram long, count long, part int").parquet(str(root))
        return cls(
            [
                table.filter(col("part") == part).drop("part")
                for part in range(metadata.pop("n_parts"))
            ],
            **metadata,
        )

    def write(self, folder: Location) -> None:
        """Save the counts to a new ``folder`` as one Parquet table partitioned by hash range."""
        root = SharedPath(self.tables[0].sparkSession, folder)
        parts = (
            table.withColumn("part", lit(part))
            for part, table in enumerate(self.tables)
        )
        reduce(DataFrame.union, parts).write.partitionBy("part").parquet(str(root))
        metadata = {
            "order": self.order,
            "n_tokens": self.n_tokens,
            "n_parts": len(self.tables),
        }
        (root / "_model.json").create_json(metadata)

    def score(
        self, docs: DataFrame, alpha: float = 0.4, block_bytes: int = BLOCK_BYTES
    ) -> DataFrame:
        """Score ``docs`` against these counts. The schema and edge-case handling match ``compute_backoff_scores``."""
        blocks = _build_indexed_blocks(docs, block_bytes)
        return _score_documents(
            blocks, _join_counts(blocks, self), self, alpha, leave_out=False
        )


def compute_leave_one_out_scores(
    docs: DataFrame, order: int = 3, alpha: float = 0.4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score each row as ``compute_backoff_scores`` does, using the n-gram counts of all other rows."""
    blocks = _build_indexed_blocks(docs, block_bytes)
    # Singleton n-grams can be pruned: they occur in no other row, so they score as unseen either way.
    counts = _count_ngrams(blocks, order, min_count=2)
    joined_counts = _join_counts(blocks, counts)
    release(*counts.tables)
    return _score_documents(blocks, joined_counts, counts, alpha, leave_out=True)


def _build_indexed_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    return checkpoint(
        build_token_blocks(docs, block_bytes).withColumn(
            "block", monotonically_increasing_id()
        )
    )


def _hash_ngrams(block: dict, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return an (order, token) mask of the positions where an n-gram ends in the block, and those n-grams' hashes."""
    tokens = np.frombuffer(block["vocabulary"], np.uint64)[unpack(block["tokens"])]
    ngrams = [tokens]
    for _ in range(order - 1):
        ngrams.append(combine_hashes(np.roll(ngrams[-1], 1), tokens))
    is_ngram_end = (
        concat_ranges(0, unpack(block["lengths"])) >= np.arange(order)[:, None]
    )
    return is_ngram_end, np.stack(ngrams)[is_ngram_end]


def _explode_ngrams(
    blocks: DataFrame, order: int, part: int, n_parts: int
) -> DataFrame:
    """Emit a row per ``block`` and distinct ``gram`` in a hash range, with its in-block rank (``slot``) and ``count``."""
    min_hash = np.uint64((part << 64) // n_parts)
    max_hash = np.uint64((part + 1 << 64) // n_parts - 1)

    def count_block_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            ngrams = _hash_ngrams(block, order)[1]
            ngrams.sort()
            ngrams = ngrams[: ngrams.searchsorted(max_hash, "right")]
            run_starts = find_run_starts(ngrams)
            n_below_range = run_starts.searchsorted(ngrams.searchsorted(min_hash))
            run_starts = run_starts[n_below_range:]
            row_starts = np.arange(0, len(run_starts), _GRAMS_PER_ROW)
            offsets = np.append(row_starts, len(run_starts)).astype(np.int32)
            yield pa.record_batch(
                {
                    "block": np.full(len(row_starts), block["block"]),
                    "first_slot": row_starts + n_below_range,
                    "grams": pa.ListArray.from_arrays(
                        offsets, ngrams[run_starts].view(np.int64)
                    ),
                    "counts": pa.ListArray.from_arrays(
                        offsets, np.diff(run_starts, append=len(ngrams))
                    ),
                }
            )

    return (
        blocks.select("block", "vocabulary", "tokens", "lengths")
        .mapInArrow(
            count_block_ngrams,
            "block long, first_slot long, grams array<long>, counts array<long>",
        )
        .select(
            "block", "first_slot", "counts", posexplode("grams").alias("at", "gram")
        )
        .selectExpr("block", "gram", "first_slot + at AS slot", "counts[at] AS count")
    )


def _count_ngrams(blocks: DataFrame, order: int, min_count: int) -> NgramCounts:
    def build_count_table(part: int) -> DataFrame:
        totals = (
            _explode_ngrams(blocks, order, part, NUM_HASH_RANGES)
            .groupBy("gram")
            .agg(F.sum("count").alias("count"))
        )
        return checkpoint(totals.filter(col("count") >= min_count))

    n_tokens = blocks.selectExpr("nvl(sum(n_tokens), 0)").first()[0]
    return NgramCounts(
        [build_count_table(part) for part in range(NUM_HASH_RANGES)], order, n_tokens
    )


def _join_counts(blocks: DataFrame, counts: NgramCounts) -> DataFrame:
    """Return ``block``, ``slot`` and the corpus ``count`` for each n-gram present in the count tables."""

    def join_hash_range(part: int, table: DataFrame) -> DataFrame:
        block_ngrams = _explode_ngrams(
            blocks, counts.order, part, len(counts.tables)
        ).drop("count")
        return checkpoint(block_ngrams.join(table, "gram").drop("gram"))

    return reduce(
        DataFrame.union,
        (join_hash_range(part, table) for part, table in enumerate(counts.tables)),
    )


def _score_documents(
    blocks: DataFrame,
    joined_counts: DataFrame,
    counts: NgramCounts,
    alpha: float,
    leave_out: bool,
) -> DataFrame:
    order = counts.order
    n_corpus_tokens = counts.n_tokens

    def apply_backoff(block: pa.Table, matched_counts: pa.Table) -> pa.Table:
        return _find_longest_seen_ngrams(
            block.to_pylist()[0], matched_counts, order, n_corpus_tokens, leave_out
        )

    doc_scores = (
        blocks.drop("doc_ids")
        .groupBy("block")
        .cogroup(joined_counts.groupBy("block"))
        .applyInArrow(
            apply_backoff,
            "block long, row int, count long, context long, n_backoffs int",
        )
        .groupBy("block", "row")
        .agg(
            expr("count(*) AS n_tokens"),
            expr("count_if(count = 0) AS n_unseen"),
            expr(
                f"sum(log10(greatest(count, 1) / context) + n_backoffs * log10({alpha})) AS log10_score"
            ),
        )
    )
    return (
        blocks.select("block", posexplode("doc_ids").alias("row", "doc_id"))
        .join(doc_scores, ["block", "row"], "left")
        .selectExpr(
            "doc_id",
            *(
                f"nvl({name}, 0) AS {name}"
                for name in ("n_tokens", "n_unseen", "log10_score")
            ),
        )
        .withColumn("log10_per_token", expr("try_divide(log10_score, n_tokens)"))
        .withColumn("perplexity", expr("power(10, -log10_per_token)"))
    )


def _find_longest_seen_ngrams(
    block: dict,
    matched_counts: pa.Table,
    order: int,
    n_corpus_tokens: int,
    leave_out: bool,
) -> pa.Table:
    """Return each token's ``row``, longest seen n-gram ``count``, ``context`` count and ``n_backoffs``."""
    lengths = unpack(block["lengths"])
    rows = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    is_ngram_end, ngrams = _hash_ngrams(block, order)
    sort_idx = np.argsort(ngrams, kind="stable")
    positions = np.flatnonzero(is_ngram_end)[sort_idx]
    ngrams = ngrams[sort_idx]
    block_counts = np.diff(find_run_starts(ngrams), append=len(ngrams))
    totals = np.zeros(len(block_counts), np.int64)
    totals[matched_counts["slot"].to_numpy()] = matched_counts["count"].to_numpy()
    totals = totals.repeat(block_counts)
    if leave_out:
        in_doc_counts = np.diff(
            find_run_starts(ngrams, np.tile(rows, order)[positions]), append=len(ngrams)
        )
        totals = np.maximum(totals - in_doc_counts.repeat(in_doc_counts), 0)
    counts_by_order = np.zeros(is_ngram_end.shape, np.int64)
    counts_by_order.ravel()[positions] = totals

    count = counts_by_order[0].copy()
    context = np.maximum(n_corpus_tokens - leave_out * lengths, 1)[rows]
    for lower_order, higher_order in zip(counts_by_order, counts_by_order[1:]):
        seen = np.flatnonzero(higher_order)
        count[seen], context[seen] = higher_order[seen], lower_order[seen - 1]
    n_backoffs = (is_ngram_end & (counts_by_order == 0)).sum(axis=0, dtype=np.int32)
    block_ids = np.full(len(rows), block["block"])
    return pa.table(
        {
            "block": block_ids,
            "row": rows,
            "count": count,
            "context": context,
            "n_backoffs": n_backoffs,
        }
    )
