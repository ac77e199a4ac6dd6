"""Fixed-size set sketches and digests. All support map-side aggregation, so hot keys do not cause skew."""

from pyspark.sql import Column
from pyspark.sql.functions import array, expr

# 2^14 buckets: a standard error of 0.8% in at most 16 KB per group.
SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a non-null column into a mergeable HyperLogLog sketch for ``hll_sketch_estimate``."""
    # Hash first so that the sketch counts empty strings, which it would otherwise skip.
    return expr(f"hll_sketch_agg(xxhash64({column}), {SKETCH_BITS})")


def member_hash(*columns: str) -> Column:
    """Compute a 192-bit hash of one set member for ``set_digest``. The columns must not be null."""
    column_list = ", ".join(columns)
    return expr(
        f"(xxhash64(1, {column_list}) AS a, xxhash64(2, {column_list}) AS b, xxhash64(3, {column_list}) AS c)"
    )


def set_digest(hash_col: str) -> Column:
    """Aggregate distinct ``member_hash`` values into an order-independent digest. Equal sets have equal digests."""
    return expr(
        f"(bit_xor({hash_col}.a) AS a, bit_xor({hash_col}.b) AS b, bit_xor({hash_col}.c) AS c)"
    )


def multiset_digest(hash_col: str) -> Column:
    """Aggregate 64-bit hashes in any order, including duplicates. Sums 16-bit chunks to avoid overflow."""
    return array(
        *(
            expr(f"sum(shiftright({hash_col}, {shift}) & 65535)")
            for shift in range(0, 64, 16)
        )
    )
