"""Bucket and sort tables by their lookup key, so that a small batch scans only a small part of a table.

Rows are hash-partitioned by key into ``bucket=<n>`` folders and sorted by key within each file. A lookup converts the
batch's keys into literal predicates, which let Spark prune buckets and let Parquet skip non-matching row groups and
pages. A batch with too many keys for that uses a range predicate and a Bloom filter instead, so the amount of table
data shuffled still depends only on the batch size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, pmod, struct

from sheetledger.operators.key_filter import prefilter_by_keys
from sheetledger.sources.filesystem import SharedPath

# Maximum number of values in a key column's IN predicate. Above this, a range predicate is used.
MAX_LISTED_VALUES = 256
# At this many keys per bucket, only 2% of the buckets can still be pruned.
KEYS_PER_BUCKET = 4
# Below this size on disk, shuffling a table is faster than building a Bloom filter for it.
MIN_NARROWED_BYTES = 8 << 20


@dataclass(frozen=True)
class BucketSelection:
    """Filters for a key lookup: the ``buckets`` to scan (None for all) and the row-level ``condition``."""

    buckets: Sequence[int] | None
    condition: Column


@dataclass(frozen=True)
class Clustering:
    """A table's hash bucketing columns and secondary sort columns. With none, the table is a single bucket."""

    bucket_by: tuple[str, ...] = ()
    then_by: tuple[str, ...] = ()

    def bucket(self, n_buckets: int) -> Column:
        return pmod(F.hash(*self.bucket_by), n_buckets).alias("bucket")

    def deal(self, df: DataFrame, n_buckets: int) -> DataFrame:
        """Repartition ``df`` so that each task handles one bucket. This works because Spark uses the same hash."""
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartition(n_buckets * max(1, n_cores // n_buckets), *self.bucket_by)

    def write(
        self, df: DataFrame, folder: SharedPath, n_buckets: int, is_dealt: bool = False
    ) -> None:
        """Write a new table. Rebalancing produces one file per small bucket and splits buckets skewed by a hot key."""
        if not self.bucket_by:
            df.write.parquet(str(folder))
            return
        bucketed_df = df.select("*", self.bucket(n_buckets))
        partitioned_df = (
            bucketed_df if is_dealt else bucketed_df.hint("rebalance", "bucket")
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "bucket", *self.bucket_by, *self.then_by
        )
        sorted_df.write.partitionBy("bucket").parquet(str(folder))

    def select(self, keys: DataFrame, n_buckets: int) -> BucketSelection | None:
        """Build filters that keep a superset of the rows matching ``keys``, or return None if there are too many keys.

        The keys must match the table's column types. The number collected to the driver is capped at the filter limit.
        """
        limit = max(MAX_LISTED_VALUES, KEYS_PER_BUCKET * n_buckets)
        can_prune_buckets = bool(self.bucket_by) and set(self.bucket_by) <= set(
            keys.columns
        )
        bucket_columns = [self.bucket(n_buckets)] if can_prune_buckets else []
        key_rows = (
            keys.dropna()
            .distinct()
            .limit(limit + 1)
            .select("*", *bucket_columns)
            .collect()
        )
        if len(key_rows) > limit:
            return None
        conditions = []
        for column in keys.columns:
            values = sorted({key[column] for key in key_rows})
            use_isin = len(values) <= MAX_LISTED_VALUES
            conditions.append(
                col(column).isin(values)
                if use_isin
                else col(column).between(values[0], values[-1])
            )
        return BucketSelection(
            sorted({key.bucket for key in key_rows}) if can_prune_buckets else None,
            reduce(and_, conditions),
        )


def prune_by_keys(df: DataFrame, keys: DataFrame, n_bytes: int) -> DataFrame:
    """Return a superset of the rows in ``df`` matching any number of ``keys``. ``n_bytes`` is the table's size on disk.

    The key range is pushed down to the file scan. IDs increase with each load, so an ID range skips most of a table.
    """
    if n_bytes < MIN_NARROWED_BYTES:
        return df
    keys = keys.dropna()
    min_max_exprs = (struct(F.min(column), F.max(column)) for column in keys.columns)
    n_keys, *ranges = keys.agg(count("*"), *min_max_exprs).first()
    in_range = reduce(
        and_,
        (col(column).between(*bounds) for column, bounds in zip(keys.columns, ranges)),
    )
    return prefilter_by_keys(df.filter(in_range), keys, n_keys)


_BY_WORKBOOK = Clustering(("workbook_id",))

# Tables not listed here are looked up by IDs that increase with each load, so file statistics suffice for data skipping.
CLUSTERINGS = {
    "staff_rates": Clustering(("company_id",), then_by=("effective_date",)),
    "budget_events": Clustering(("proj_no", "task_no"), then_by=("event_no",)),
    "project_tasks": Clustering(("project_no", "task_no")),
    "project_subtasks": Clustering(("task_id",), then_by=("sub_no",)),
    "archived_workbooks": _BY_WORKBOOK,
    "quarantine": _BY_WORKBOOK,
    "loaded_mods": _BY_WORKBOOK,
    "loaded_rate_sheets": _BY_WORKBOOK,
}


def get_clustering(table: str) -> Clustering:
    return CLUSTERINGS.get(table, Clustering())
