"""Skew-resistant joins and per-key row selection that avoid sending a hot key to a single task.

Nothing in this module forces a broadcast. Spark broadcasts a side if its estimated size is small, and shuffles otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, last

from sheetledger.sources.scratch import materialize

# Approximate number of rows per side in each tile of a many-to-many join.
TILE_ROWS = 1000
# A broadcast hash table with this many narrow rows takes about 20 MB.
BROADCAST_ROWS = 100_000


def hint_sort_merge_if_large(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Add a sort-merge join hint to ``df`` if it has more than ``BROADCAST_ROWS`` rows.

    Spark estimates a table's size from its files. IDs and repeated strings take a few bytes per row on disk, but over
    a hundred once broadcast. Triggers a count unless ``n_rows`` provides an estimate.
    """
    n_rows = df.count() if n_rows is None else n_rows
    return df.hint("merge") if n_rows > BROADCAST_ROWS else df


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``table`` that has few rows per key, allowing Spark to split the hot keys of ``rows``.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from the join's own
    shuffle and the next operator does not rely on its partitioning. Aggregating by the join key immediately before
    or after the join silently disables this. An extra join column that is always zero but cannot be constant-folded
    leaves the result unchanged and gives the join a partitioning that no other operator shares.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    dummy_key = expr(f"hash({keys[0]}) & 0")
    joined = rows.withColumn("_route", dummy_key).join(
        table.withColumn("_route", dummy_key), [*keys, "_route"], how
    )
    return joined.drop("_route")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting keys that have many rows on both sides.

    Such keys have a small input but a huge output, so AQE does not detect the skew. Their matches are split into a
    grid of tiles: each side is salted along its own axis and replicated along the other, and the tiles are distributed
    across the cluster. Both sides are read more than once, so they should be cheap to compute or materialized. Neither
    is broadcast, because Spark's size estimates do not account for exploded rows.
    """
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged_keys = left.selectExpr(*keys, "1 AS is_left").union(
        right.selectExpr(*keys, "0 AS is_left")
    )
    grid_sizes = (
        tagged_keys.groupBy(*keys)
        .agg(expr("sum(is_left) AS n_left"), expr("sum(1 - is_left) AS n_right"))
        .filter(f"double(n_left - 1) * (n_right - 1) >= {tile_rows**2}")
        .selectExpr(
            *keys,
            f"least(ceil(n_left / {tile_rows}), {n_partitions}) AS _down",
            f"least(ceil(n_right / {tile_rows}), {n_partitions}) AS _across",
        )
    )
    if grid_sizes.isEmpty():
        return lookup(left, right.hint("merge"), keys)
    grid_sizes = materialize(grid_sizes)

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return lookup(df, grid_sizes, keys, "left").selectExpr(
            *df.columns,
            f"pmod(xxhash64({', '.join(df.columns)}), coalesce({salt_col}, 1)) AS {salt_col}",
            f"explode(sequence(0L, coalesce({replica_col}, 1) - 1)) AS {replica_col}",
        )

    tile_keys = [*keys, "_down", "_across"]
    left_tiles = salt_and_replicate(left, "_down", "_across").repartition(
        n_partitions, *tile_keys
    )
    right_tiles = salt_and_replicate(right, "_across", "_down").repartition(
        n_partitions, *tile_keys
    )
    return left_tiles.join(right_tiles.hint("merge"), tile_keys).drop(
        "_down", "_across"
    )


def get_first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest ``order`` for each key, using map-side aggregation instead of a window."""
    return _select_one_per_key("min_by", rows, keys, order)


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order`` for each key."""
    return _select_one_per_key("max_by", rows, keys, order)


def _select_one_per_key(
    agg_func: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    value_cols = ", ".join(column for column in rows.columns if column not in keys)
    agg_expr = expr(
        f"{agg_func}(struct({value_cols}), struct({', '.join(order)})) AS chosen"
    )
    return rows.groupBy(*keys).agg(agg_expr).selectExpr(*keys, "chosen.*")


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from: str,
) -> DataFrame:
    """Left join each row to the ``history`` record for its key that was in effect on ``date_col``.

    ``history`` must have one row per key and ``valid_from`` date. Only a key's distinct dates are matched against its
    history, so a window partition holds at most two rows per calendar day regardless of how many rows share the key.
    """
    fields = ", ".join(column for column in history.columns if column not in keys)
    changes = history.selectExpr(
        *keys,
        f"{valid_from} AS {date_col}",
        "false AS _asked",
        f"struct({fields}) AS _version",
    )
    lookup_dates = rows.selectExpr(*keys, date_col, "true AS _asked").distinct()
    window = (
        Window.partitionBy(*keys)
        .orderBy(date_col, "_asked")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    effective_versions = (
        changes.unionByName(lookup_dates, allowMissingColumns=True)
        .withColumn("_version", last("_version", ignorenulls=True).over(window))
        .filter("_asked")
        .selectExpr(*keys, date_col, "_version.*")
    )
    return lookup(rows, effective_versions, [*keys, date_col], "left")
