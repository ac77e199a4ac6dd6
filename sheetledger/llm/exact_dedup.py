"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A text's fingerprint is the sum of its UTF-8 bytes times successive powers of a base, modulo a prime. A chunk's partial
hash is its own polynomial multiplied by the base raised to its byte offset, so the chunks of a large document can be
hashed by different tasks and summed. Fingerprints only identify candidates: texts are considered equal after all their
chunks have been compared, so a hash collision adds work but never drops a document.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    length,
    monotonically_increasing_id,
    struct,
    when,
)

from sheetledger.llm.tables import (
    checkpoint,
    document_key,
    deduplicate_by_key,
    select_keyed_texts,
)
from sheetledger.operators.joins import lookup
from sheetledger.operators.key_filter import prefilter_by_keys

HASH_BASE = 0x1F3D5B79A2C4E681
HASH_MODULUS = (1 << 61) - 1
CHUNK_BYTES = 1 << 15

# Powers are split into three limbs so the floating-point dot product with a chunk of up to 2^24 bytes is exact.
_LIMB_BITS = 21


def compute_fingerprints(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = HASH_MODULUS
) -> DataFrame:
    """Return ``key`` and ``fingerprint`` (``n_bytes`` and ``polynomial``) for each distinct document."""
    is_multi_chunk = col("n_bytes") > chunk_bytes
    map_side_hash = _share(
        when(~is_multi_chunk, col("chunk")), chunk_bytes, modulus
    ).alias("share")
    shuffled_chunks = (
        _explode_chunks(_encode_texts(docs), chunk_bytes)
        .select(
            "key",
            "n_bytes",
            "offset",
            map_side_hash,
            when(is_multi_chunk, col("chunk")).alias("chunk"),
        )
        .distinct()
    )
    return (
        shuffled_chunks.withColumn(
            "share", col("share") + _share(col("chunk"), chunk_bytes, modulus)
        )
        .groupBy("key", "n_bytes")
        .agg(
            expr(
                f"bigint(sum(CAST(share AS decimal(19, 0))) % {modulus}) AS polynomial"
            )
        )
        .select("key", struct("n_bytes", "polynomial").alias("fingerprint"))
    )


def assign_text_classes(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = HASH_MODULUS
) -> DataFrame:
    """Return ``key`` and ``text_class`` for each distinct document. Classes are equal if and only if the texts are.

    Hash collisions are detected by comparing the min and max chunk per fingerprint and offset. With partial
    aggregation, a group of any size shuffles only two chunks per task. Where min and max differ, the group is split by
    each member's variant of that chunk. Texts with a unique fingerprint are pruned at scan time, to the extent that a
    bounded-size filter can identify them.
    """
    fingerprints = checkpoint(compute_fingerprints(docs, chunk_bytes, modulus))
    duplicate_fingerprints = (
        fingerprints.groupBy("fingerprint").count().filter("count > 1")
    )
    candidates = checkpoint(
        lookup(fingerprints, duplicate_fingerprints, "fingerprint", "left_semi")
    )
    texts = prefilter_by_keys(
        _encode_texts(docs), candidates.select("key"), candidates.count()
    )
    chunks = _explode_chunks(lookup(texts, candidates, "key"), chunk_bytes)
    chunk_keys = ["fingerprint", "offset"]
    collisions = checkpoint(
        chunks.groupBy(*chunk_keys)
        .agg(expr("min(chunk) < max(chunk) AS differs"))
        .filter("differs")
    )
    if collisions.isEmpty():
        return fingerprints.withColumnRenamed("fingerprint", "text_class")

    colliding_chunks = checkpoint(
        lookup(chunks, collisions, chunk_keys, "left_semi").distinct()
    )
    variants = colliding_chunks.groupBy(*chunk_keys, "chunk").agg(
        F.min("key").alias("first_owner")
    )
    doc_variants = (
        lookup(colliding_chunks, variants, [*chunk_keys, "chunk"])
        .groupBy("key")
        .agg(expr("sort_array(collect_list(struct(offset, first_owner))) AS choices"))
    )
    return lookup(fingerprints, doc_variants, "key", "left").selectExpr(
        "key", "struct(fingerprint, choices) AS text_class"
    )


def find_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[Column] = (),
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = HASH_MODULUS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each row, followed by the columns in ``carry``.

    Texts are compared without normalization, and null equals empty. Exactly one row is kept per group of equal texts,
    even if rows or ids are duplicated: one with the largest id, where null sorts lowest.
    """
    row_no = monotonically_increasing_id().alias("row_no")
    rows = checkpoint(
        docs.select(document_key(), row_no, struct("doc_id", *carry).alias("row"))
    )
    members = lookup(rows, assign_text_classes(docs, chunk_bytes, modulus), "key")
    groups = members.groupBy("text_class").agg(
        expr("max(struct(key.doc_id, row_no)) AS keeper"),
        expr("count(*) AS group_size"),
    )
    return lookup(members, groups, "text_class").select(
        "row.doc_id",
        expr("keeper.doc_id AS keep_id"),
        "group_size",
        expr("row_no = keeper.row_no AS kept"),
        *(col("row")[name].alias(name) for name in docs.select(*carry).columns),
    )


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Deduplicate ``docs`` to one row per distinct text, chosen as in ``find_exact_duplicates``."""
    return deduplicate_by_key(
        docs,
        assign_text_classes(docs, chunk_bytes)
        .groupBy("text_class")
        .agg(F.max("key").alias("key")),
    )


def _encode_texts(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).selectExpr("key", "binary(text) AS data")


def _explode_chunks(encoded: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``data`` into one row per ``chunk``, with ``offset`` and ``n_bytes``. Empty data gives one empty chunk."""
    return (
        encoded.withColumn("n_bytes", length("data"))
        .withColumn(
            "offset",
            expr(f"explode(sequence(0, greatest(n_bytes - 1, 0), {chunk_bytes}))"),
        )
        .withColumn("chunk", expr(f"substring(data, offset + 1, {chunk_bytes})"))
        .drop("data")
    )


def _share(chunk: Column, chunk_bytes: int, modulus: int) -> Column:
    """Return a chunk's partial hash (its polynomial shifted by ``offset``), or 0 for a null chunk."""
    powers = np.array(
        [
            *accumulate(
                repeat(HASH_BASE, chunk_bytes - 1),
                lambda a, b: a * b % modulus,
                initial=1,
            )
        ],
        np.int64,
    )

    def hash_chunks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        limbs = (
            (powers[:, None] >> _LIMB_BITS * np.arange(3)) % (1 << _LIMB_BITS)
        ).astype(float)

        def hash_chunk(data: bytes, offset: int) -> int:
            low, middle, high = map(
                int, np.frombuffer(data, np.uint8).astype(float) @ limbs[: len(data)]
            )
            return (
                (low + (middle << _LIMB_BITS) + (high << 2 * _LIMB_BITS))
                * pow(HASH_BASE, offset, modulus)
                % modulus
            )

        for chunks, offsets in batches:
            pairs = zip(chunks, offsets.to_pylist())
            yield pa.array(
                [
                    hash_chunk(data.as_py(), offset) if data.is_valid else 0
                    for data, offset in pairs
                ],
                pa.int64(),
            )

    return arrow_udf(hash_chunks, "long")(chunk, "offset")
