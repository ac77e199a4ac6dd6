"""Size shuffle partitions by row count.

Spark sizes tasks by compressed bytes. This produces oversized tasks when rows compress very well, as cell data does,
or are about to be exploded.
"""

from math import ceil

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` to process about ``n_rows`` rows, adding partitions to keep task size bounded."""
    if n_rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores * ceil(n_rows / (ROWS_PER_TASK * n_cores)), *keys)
