"""Prefilter a large table by the keys of a smaller one, so that a subsequent join shuffles few unmatched rows.

The filter is a blocked Bloom filter stored as a table of 64-bit words: a key's hash selects one word and a few bits in
it. It is built with an aggregation and probed with a broadcast semi join. Spark's built-in runtime filters require a
selective predicate on the smaller side, which a table of keys does not have. See Putze, Sanders and Singler, "Cache-,
Hash- and Space-Efficient Bloom Filters" (2007).
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from sheetledger.sources.scratch import materialize

# Maximum size of the broadcast filter, in rows of two integers each.
MAX_WORDS = 1 << 20

# The false positive rate is about 1% until the filter reaches its maximum size, and about 50% once it is saturated.
_KEYS_PER_WORD, _KEYS_PER_FULL_WORD = 4, 32
_BITS_PER_KEY, _PLACE_BITS = 3, 6


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, n_keys: int, max_words: int = MAX_WORDS
) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df`` on all its columns (null-safe), plus some false positives.

    ``n_keys`` is only used to size the filter, so an estimate is sufficient. If that many keys would saturate a filter
    of ``max_words`` words, no filter is built and all rows are returned.
    """
    if mismatched := set(keys_df.dtypes) - set(df.dtypes):
        raise TypeError(
            f"equal values hash alike only if their types are equal; the rows have no {sorted(mismatched)}"
        )
    if n_keys > _KEYS_PER_FULL_WORD * max_words:
        return df
    digest = xxhash64(*keys_df.columns)
    word_idx = shiftrightunsigned(digest, _BITS_PER_KEY * _PLACE_BITS) % min(
        1 + n_keys // _KEYS_PER_WORD, max_words
    )
    offsets = (
        shiftrightunsigned(digest, n * _PLACE_BITS).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), offset) for offset in offsets),
    )
    bloom = materialize(
        keys_df.groupBy(word_idx.alias("_filter_word")).agg(
            bit_or(mask).alias("_filter_bits")
        )
    )
    might_contain = (word_idx == bloom["_filter_word"]) & (
        bitwise_not(bloom["_filter_bits"]).bitwiseAND(mask) == 0
    )
    return df.join(broadcast(bloom), might_contain, "semi")
