"""Dry-run a load without modifying the store."""

from pyspark.sql import SparkSession

from sheetledger.plans.mod_load import load_mods, register_mods
from sheetledger.sources.filesystem import Location
from sheetledger.sources.store import Store, read_cells


def fork_store_with_mods(spark: SparkSession, folder: Location) -> Store:
    """Return a fork of the store in ``folder`` with that folder's pending mods loaded."""
    store = Store(spark, folder).fork()
    load_mods(read_cells(spark, folder), store)
    return store


def fork_store_with_events(spark: SparkSession, folder: Location) -> Store:
    """Like ``fork_store_with_mods``, but skip items and costs to avoid the pricing step."""
    return register_mods(read_cells(spark, folder), Store(spark, folder))
