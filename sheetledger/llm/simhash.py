"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits."""

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from sheetledger.llm.bk_tree import find_hamming_edges
from sheetledger.llm.tables import checkpoint, document_key, deduplicate_by_key
from sheetledger.llm.texts import map_texts
from sheetledger.operators.components import connected_components
from sheetledger.operators.joins import lookup

SEED = 42

# Hash long texts in chunks that end at whitespace, to avoid holding all their words in memory at once.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit fingerprint: a bit is set if it is set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. A null text, or one with no words, has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(data, shingle_words)
                for data in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, "long")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    shard_size: int = 1024,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Documents are connected if their fingerprints are within Hamming distance ``radius``, and each connected component
    is identified by its smallest id. Null, empty and blank texts share fingerprint 0 and so are connected. Duplicate
    rows are preserved. ``component_id`` ignores null ids, so it is null only if all ids in the component are null.
    See ``find_hamming_edges`` for ``shard_size`` and ``broadcast_bytes``.
    """
    members_df = _assign_components(
        docs, shingle_words, radius, shard_size, broadcast_bytes
    )
    stats_df = members_df.groupBy("component").agg(
        F.min("key.doc_id").alias("component_id"), count("*").alias("component_size")
    )
    return lookup(members_df, stats_df, "component").select(
        "key.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    shard_size: int = 1024,
    broadcast_bytes: int = 8 << 20,
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the smallest id, nulls last."""
    members_df = _assign_components(
        docs, shingle_words, radius, shard_size, broadcast_bytes
    )
    keys_df = members_df.groupBy("component").agg(
        expr("min_by(key, struct(isnull(key.doc_id), key)) AS key")
    )
    return deduplicate_by_key(docs, keys_df)


def _assign_components(
    docs: DataFrame,
    shingle_words: int,
    radius: int,
    shard_size: int,
    broadcast_bytes: int,
) -> DataFrame:
    hashed_df = checkpoint(
        docs.select(
            document_key(), simhash(col("text"), shingle_words).alias("fingerprint")
        )
    )
    components_df = connected_components(
        find_hamming_edges(hashed_df, radius, shard_size, broadcast_bytes)
    )
    members_df = lookup(
        hashed_df,
        components_df.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        "left",
    )
    return members_df.withColumn("component", coalesce("component", "fingerprint"))


def _compute_fingerprint(data: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(data, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _iter_shingles(data: bytes, size: int) -> Iterator[Iterable[bytes]]:
    words, is_short_text = [], True
    for chunk in _CHUNK_PATTERN.finditer(data):
        words += chunk[0].lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(size))))
            words, is_short_text = words[len(words) - size + 1 :], False
    if words and is_short_text:
        yield [b" ".join(words)]
