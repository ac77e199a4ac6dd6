"""Queries that round-trip data through the sinks, using a folder of store tables as input."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetledger.schemas import MONEY_TYPE, cast_decimals_to_double
from sheetledger.sources.filesystem import Location
from sheetledger.sources.scratch import materialize, get_scratch_root
from sheetledger.sources.store import read_tables

logger = logging.getLogger(__name__)

# Use CLOB because Derby's VARCHAR limit is slightly below the maximum length of a spreadsheet cell.
DERBY_STAFF_RATES = """
CREATE TABLE staff_rates (
    staff_id BIGINT NOT NULL, name CLOB, level CLOB, rate DECIMAL(18, 6), company_id BIGINT, effective_date DATE,
    file_id BIGINT
)
"""
