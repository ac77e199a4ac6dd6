"""Base class for streaming jobs, and stream readers with explicit schemas."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from sheetledger.schemas import TABLES
from sheetledger.session import changed_settings
from sheetledger.sources.filesystem import Location, SharedPath
from sheetledger.sources.scratch import materialize, scratch_scope

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# Late data is never dropped, so streaming state never expires and must be stored off-heap.
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# Checkpointed state is keyed by bucket number, so this must not change between runs of a job.
N_STATE_BUCKETS = 8192


def read_table_stream(
    spark: SparkSession,
    folder: Location,
    table: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of ``table``."""
    # By default Spark skips files more than a week older than the newest one, which can happen with copied files.
    reader = spark.readStream.schema(TABLES[table]).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(str(folder))


def pre_aggregate_partitions(df: DataFrame, **aggregations: str) -> DataFrame:
    """Apply ``sum``, ``min`` or ``max`` to the given columns within each task, grouping by all other columns.

    A streaming query cannot aggregate before a stateful update. This map-side aggregation is used instead, so a hot
    key reaches the stateful operator as one row per Arrow batch.
    """
    columns = df.columns
    keys = [column for column in df.columns if column not in aggregations]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            aggregated = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate(list(aggregations.items()))
            )
            yield from aggregated.rename_columns([*keys, *aggregations]).select(
                columns
            ).cast(batch.schema).to_batches()

    return df.mapInArrow(aggregate_batches, df.schema)


def state_bucket(*key_exprs: str) -> Column:
    """Hash the SQL expressions ``key_exprs`` into one of ``N_STATE_BUCKETS`` state buckets.

    Serializing a group's state to Python costs far more than processing a row, so keys with few rows should share one.
    """
    return expr(f"pmod(xxhash64({', '.join(key_exprs)}), {N_STATE_BUCKETS})")


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in one directory and resumes from it on restart.

    Each job's ``start`` takes ``every``, a trigger interval such as ``"5 minutes"``. If omitted, the job processes all
    available data and stops. Per-key state is kept in Spark's state store, whose partition count is fixed by
    ``n_partitions`` on the first run and defaults to one per core.
    """

    def __init__(
        self, spark: SparkSession, location: Location, n_partitions: int | None = None
    ):
        self.spark = spark
        self.n_partitions = n_partitions or spark.sparkContext.defaultParallelism
        self.path = SharedPath(spark, location)
        self.progress = self.path / "progress"

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure this is called again with the same batch."""

    def _start(
        self, stream_df: DataFrame, every: str | None, output_mode: str = "append"
    ) -> StreamingQuery:
        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(batch_df, batch_id)

        session = stream_df.sparkSession
        provider = session.conf.get(STATE_STORE_PROVIDER_KEY)
        settings = {
            STATE_STORE_PROVIDER_KEY: (
                ROCKSDB_PROVIDER if "HDFSBacked" in provider else provider
            ),
            "spark.sql.shuffle.partitions": str(self.n_partitions),
        }
        with changed_settings(session, settings):
            return (
                stream_df.writeStream.foreachBatch(process_with_cleanup)
                .outputMode(output_mode)
                .option("checkpointLocation", str(self.progress))
                .trigger(
                    **({"processingTime": every} if every else {"availableNow": True})
                )
                .start()
            )

    def _detach(self, batch_df: DataFrame) -> DataFrame:
        """Materialize a batch once in the job's session, since the streaming session may have AQE disabled."""
        return materialize(batch_df, self.spark)
