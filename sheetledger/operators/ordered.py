"""Running totals, lags and exact medians over arbitrarily large groups.

A window partitioned by key, like Spark's exact ``median``, processes each key in a single task. These operators instead
split the rows into evenly sized range partitions, apply a window within each, and carry over values from preceding
partitions using a per-partition summary.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, spark_partition_id

from sheetledger.sources.scratch import materialize


def add_running_sums_and_lags(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str] = (),
    lags: Sequence[str] = (),
) -> DataFrame:
    """Add running sums and lagged values per key in ascending ``order``, which should have no ties.

    For each (non-null) column in ``sums``, adds ``running_<column>``, up to and including the current row, and
    ``total_<column>``, over all rows of the key. For each column in ``lags``, adds ``previous_<column>``, which is null
    on a key's first row.
    """
    key_sql = ", ".join(keys)
    order_sql = ", ".join(order)
    # Range boundaries are sampled, so materialize to ensure both downstream steps see the same partitions.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )

    summaries = partitioned.groupBy(*keys, "_slice").agg(
        *(expr(f"sum({column}) AS _sum_{column}") for column in sums),
        *(
            expr(f"max_by({column}, struct({order_sql})) AS _last_{column}")
            for column in lags
        ),
    )
    summary_window = f"PARTITION BY {key_sql} ORDER BY _slice"
    preceding_window = (
        f"{summary_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    carryover = summaries.selectExpr(
        f"struct({key_sql}, _slice) AS _part",
        f"count(*) OVER (PARTITION BY {key_sql}) AS _n_slices",
        *(
            f"sum(_sum_{column}) OVER ({preceding_window}) AS _before_{column}"
            for column in sums
        ),
        *(
            f"sum(_sum_{column}) OVER (PARTITION BY {key_sql}) AS _total_{column}"
            for column in sums
        ),
        *(
            f"lag(_last_{column}) OVER ({summary_window}) AS _carried_{column}"
            for column in lags
        ),
    ).filter("_n_slices > 1")

    # Safe to broadcast: only a partition's first and last keys can span partitions, giving at most two rows for each.
    joined = partitioned.selectExpr("*", f"struct({key_sql}, _slice) AS _part").join(
        broadcast(carryover), "_part", "left"
    )
    local_window = f"PARTITION BY {key_sql}, _slice"
    ordered_window = f"{local_window} ORDER BY {order_sql}"
    sum_window = f"{ordered_window} ROWS UNBOUNDED PRECEDING"
    return joined.selectExpr(
        *df.columns,
        *(
            f"sum({column}) OVER ({sum_window}) + coalesce(_before_{column}, 0) AS running_{column}"
            for column in sums
        ),
        *(
            f"coalesce(_total_{column}, sum({column}) OVER ({local_window})) AS total_{column}"
            for column in sums
        ),
        *(
            f"IF(row_number() OVER ({ordered_window}) = 1, _carried_{column}, lag({column}) OVER ({ordered_window}))"
            f" AS previous_{column}"
            for column in lags
        ),
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the exact ``median`` and the count ``n_values`` of the non-null values for each key.

    For an even count, the median is the mean of the two middle values.
    """
    counts = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(expr("count(*) AS n"))
    )
    middle_values = add_running_sums_and_lags(
        counts, keys, [value_col], sums=["n"]
    ).filter("2 * (running_n - n) <= total_n AND total_n <= 2 * running_n")
    return middle_values.groupBy(*keys).agg(
        expr(f"(min({value_col}) + max({value_col})) / 2 AS median"),
        expr("max(total_n) AS n_values"),
    )
