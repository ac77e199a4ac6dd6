"""Score documents with a stupid-backoff n-gram model (Brants et al., "Large Language Models in Machine Translation").

The model is fully distributed. For each order, the exploded n-grams are shuffled by hash; each hash partition is
aggregated into a shard of the count table and joined back to the n-grams; the joined counts are then shuffled back to
their documents for scoring. One row per n-gram would be ten times the size of the corpus, so rows hold packed arrays of
n-grams, pre-aggregated within a block of documents. Even the most frequent word therefore takes one entry per block.
For counts that can be persisted, queried and reused, see ``count_tables``.
"""

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from sheetledger.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
)
from sheetledger.llm.tables import checkpoint, text_or_empty
from sheetledger.llm.texts import Words, hash_strings, iter_text_slices

BLOCK_BYTES = 4 << 20
PARTITION_GRAMS = 1 << 20


def compute_backoff_scores(
    docs: DataFrame,
    training_docs: DataFrame | None = None,
    order: int = 3,
    alpha: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Score each row of ``docs`` with a stupid-backoff n-gram model.

    Returns ``doc_id``, ``n_tokens``, ``n_unseen``, ``log10_score``, ``log10_per_token`` and ``perplexity``.

    Counts come from all of ``training_docs`` or, if omitted, from the other rows of ``docs`` (leave-one-out): a row's
    own n-grams are excluded, but those of its duplicates still count. Tokens are lower-cased words stripped of leading
    and trailing punctuation; punctuation-only words are left unchanged. N-grams are identified by 64-bit hashes.

    A token's score is the count of its longest seen n-gram divided by the count of that n-gram's context, times
    ``alpha`` for each backoff step. An unseen word gets a pseudocount of ``alpha``. A null, empty or blank text has no
    tokens, a score of 0, and null ``log10_per_token`` and ``perplexity``. Each task holds one block, or one document if
    that is larger.
    """
    blocks = build_token_blocks(docs, block_bytes).selectExpr(
        "*", "true AS scored", f"{training_docs is None} AS counted"
    )
    if training_docs is not None:
        training_texts = training_docs.select(
            lit(None).cast(docs.schema["doc_id"].dataType).alias("doc_id"), "text"
        )
        blocks = blocks.union(
            build_token_blocks(training_texts, block_bytes).selectExpr(
                "*", "false", "true"
            )
        )
    blocks = checkpoint(blocks.withColumn("block", monotonically_increasing_id()))
    n_tokens, n_train_tokens = blocks.selectExpr(
        "nvl(sum(n_tokens), 0)", "nvl(sum(IF(counted, n_tokens, 0)), 0)"
    ).first()
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(4 * n_tasks, n_tokens // PARTITION_GRAMS)
    counts = reduce(
        DataFrame.union,
        (
            checkpoint(_join_counts(_explode_ngrams(blocks, n, n_partitions)))
            for n in range(order, 0, -1)
        ),
    )

    def score_block(block: pa.Table, joined_counts: pa.Table) -> pa.Table:
        return _score_documents(
            block, joined_counts.sort_by("part"), order, alpha, n_train_tokens
        )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, n_unseen long, log10_score double"
    return (
        blocks.filter("scored")
        .groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(score_block, schema)
        .withColumn("log10_per_token", expr("try_divide(log10_score, n_tokens)"))
        .withColumn("perplexity", expr("power(10, -log10_per_token)"))
    )


def build_token_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize ``docs`` into blocks of whole documents, dictionary-encoded against each block's hashed vocabulary."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], block_bytes):
                words = Words.of(batch["text"][row_slice])
                trimmed = pc.utf8_trim(
                    pc.utf8_lower(words.vocabulary), string.punctuation
                )
                normalized = pc.if_else(
                    pc.equal(trimmed, ""), words.vocabulary, trimmed
                ).dictionary_encode()
                block = {
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(words.per_text)], batch["doc_id"][row_slice]
                    ),
                    "n_tokens": [len(words.ids)],
                    "lengths": [compress_integers(words.per_text)],
                    "vocabulary": [hash_strings(normalized.dictionary).tobytes()],
                    "tokens": [
                        compress_integers(normalized.indices.to_numpy()[words.ids])
                    ],
                }
                yield pa.record_batch(block)

    id_type = dict(docs.dtypes)["doc_id"]
    schema = f"doc_ids array<{id_type}>, n_tokens long, lengths binary, vocabulary binary, tokens binary"
    return docs.select("doc_id", text_or_empty()).mapInArrow(tokenize, schema)


def _hash_ngrams(block: dict, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the end positions and hashes of the n-grams in a block."""
    hashes = tokens = np.frombuffer(block["vocabulary"], np.uint64)[
        unpack(block["tokens"])
    ]
    for _ in range(n - 1):
        hashes = combine_hashes(np.roll(hashes, 1), tokens)
    ends = np.flatnonzero(concat_ranges(0, unpack(block["lengths"])) >= n - 1)
    return ends, hashes[ends]


def _explode_ngrams(blocks: DataFrame, n: int, n_partitions: int) -> DataFrame:
    """Emit one row per block and hash range (``part``), with the sorted distinct ``grams`` and their ``counts``."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            hashes, counts = np.unique(_hash_ngrams(block, n)[1], return_counts=True)
            partition_ids = ((hashes >> 32) * n_partitions >> 32).astype(np.int64)
            starts = find_run_starts(partition_ids)
            if len(starts):
                yield pa.record_batch(
                    {
                        "part": partition_ids[starts],
                        "block": np.full(len(starts), block["block"]),
                        "grams": [
                            chunk.tobytes() for chunk in np.split(hashes, starts[1:])
                        ],
                        "counts": [
                            compress_integers(chunk)
                            for chunk in np.split(counts * block["counted"], starts[1:])
                        ],
                        "wanted": np.full(len(starts), block["scored"]),
                    }
                )

    schema = "part long, block long, grams binary, counts binary, wanted boolean"
    return blocks.drop("doc_ids").mapInArrow(explode, schema).withColumn("n", lit(n))


def _join_counts(exploded: DataFrame) -> DataFrame:
    """Aggregate counts within each hash partition and merge-join the totals to the n-grams of the scored blocks."""

    def count_and_join(partition: pa.Table) -> pa.Table:
        block_hashes = [
            np.frombuffer(hashes, np.uint64)
            for hashes in partition["grams"].to_pylist()
        ]
        hashes = np.concatenate(block_hashes)
        sort_order = np.argsort(hashes, kind="stable")
        starts = find_run_starts(hashes[sort_order])
        counts = np.concatenate(
            [unpack(counts) for counts in partition["counts"].to_pylist()]
        )
        count_table = np.add.reduceat(counts[sort_order], starts)
        counts[sort_order] = np.repeat(count_table, np.diff(starts, append=len(hashes)))
        packed = [
            compress_integers(chunk)
            for chunk in np.split(
                counts, lengths_to_offsets([len(chunk) for chunk in block_hashes])[1:-1]
            )
        ]
        return (
            partition.select(["block", "n", "part"])
            .append_column("counts", [packed])
            .filter(partition["wanted"])
        )

    return exploded.groupBy("part").applyInArrow(
        count_and_join, "block long, n int, part long, counts binary"
    )


def _score_documents(
    row: pa.Table,
    joined_counts: pa.Table,
    order: int,
    alpha: float,
    n_train_tokens: int,
) -> pa.Table:
    block = row.drop_columns("doc_ids").to_pylist()[0]
    lengths = unpack(block["lengths"])
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)

    def get_leave_one_out_counts(n: int) -> tuple[np.ndarray, np.ndarray]:
        ends, hashes = _hash_ngrams(block, n)
        sort_order = np.argsort(hashes, kind="stable")
        positions = ends[sort_order]
        hashes = hashes[sort_order]
        packed = joined_counts.filter(pc.field("n") == n)["counts"].to_pylist()
        totals = np.concatenate([np.zeros(0, np.int64), *map(unpack, packed)])
        in_doc_counts = np.diff(
            find_run_starts(hashes, doc_indices[positions]), append=len(hashes)
        )
        counts = np.zeros(len(doc_indices), np.int64)
        in_block_counts = np.diff(find_run_starts(hashes), append=len(hashes))
        counts[positions] = totals.repeat(in_block_counts) - block[
            "counted"
        ] * in_doc_counts.repeat(in_doc_counts)
        return ends, counts

    _, counts = get_leave_one_out_counts(1)
    n_unseen = np.bincount(doc_indices[counts == 0], minlength=len(lengths))
    scores = (
        np.where(counts > 0, counts, alpha)
        / np.maximum(n_train_tokens - block["counted"] * lengths, 1)[doc_indices]
    )
    for n in range(2, order + 1):
        context_counts, (ends, counts) = counts, get_leave_one_out_counts(n)
        seen = np.flatnonzero(counts)
        scores[ends] *= alpha
        scores[seen] = counts[seen] / context_counts[seen - 1]
    log_scores = np.bincount(doc_indices, np.log10(scores), len(lengths)).astype(float)
    doc_ids = pc.list_flatten(row["doc_ids"])
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_tokens": lengths,
            "n_unseen": n_unseen,
            "log10_score": log_scores,
        }
    )


def compress_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd after a byte shuffle, which groups their bytes by significance."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    byte_planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(byte_planes, axis=1).view(f"<u{packed[0]}").ravel().astype(np.int64)
