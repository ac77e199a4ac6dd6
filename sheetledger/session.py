"""Create and configure the Spark session, and run independent Spark actions concurrently."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Static settings that can only be set at Spark startup.
STARTUP_SETTINGS = {
    "spark.app.name": "sheetledger",
    "spark.ui.enabled": "false",
    # A load generates more classes than the default cache size of 100, so a stream would recompile them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every Column operation makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows with the same key compress well, so a hot partition looks far less skewed by size than by row count.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.codegen.useIdInClassName": "false",
    # Cells compress so well in Parquet that estimates based on file size alone would broadcast oversized tables.
    "spark.sql.sources.fileCompressionFactor": "10",
    # For the same reason, even a few megabytes of cells are worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with ``settings``, using ``SQL_DEFAULTS`` for keys not set there or in the cluster config."""
    merged_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.config(map=merged_settings).getOrCreate()
    cluster_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in merged_settings and not cluster_conf.contains(key):
            spark.conf.set(key, value)
    return spark


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


@contextmanager
def activated(spark: SparkSession) -> Iterator[None]:
    """Temporarily make ``spark`` this thread's active session, which some APIs use instead of their own session."""
    session_class = getattr(spark._jvm, "org.apache.spark.sql.SparkSession")
    previous_session = session_class.getActiveSession()
    session_class.setActiveSession(spark._jsparkSession)
    try:
        yield
    finally:
        session_class.setActiveSession(
            previous_session.get() if previous_session.isDefined() else None
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently and return their results in input order.

    Their jobs share the cluster instead of waiting on each other's straggler tasks. They inherit the caller's
    job group and tags, so cancelling the caller also cancels them.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
