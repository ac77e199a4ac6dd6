"""Export reports as CSV folders that spreadsheets and other tools can read back losslessly."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sheetledger.schemas import parse_column_types
from sheetledger.sources.filesystem import Location, SharedPath

# Standard CSV. Spark's defaults would escape quotes with a backslash, drop NUL and trim surrounding whitespace.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(report: DataFrame, path: Location, header: Sequence[str]) -> str:
    """Write ``report`` with ``header`` to the folder ``path``, replacing the previous export, and return the path.

    A failed job leaves the previous export readable. A small report is one file; a large one is written in parallel.
    """
    target = SharedPath(report.sparkSession, path)
    with target.replacement() as staging_path:
        report.toDF(*header).hint("rebalance").write.options(**CSV_DIALECT).csv(
            str(staging_path)
        )
    return str(target)


def read_csv(
    spark: SparkSession,
    path: Location,
    schema: str,
    header: Sequence[str] | None = None,
) -> DataFrame:
    """Read CSV using ``schema``. The header row must match ``header``, which defaults to the schema's column names."""
    columns = parse_column_types(schema)
    csv_schema = ", ".join(
        f"`{name}` {dtype}"
        for name, dtype in zip(header or columns, columns.values(), strict=True)
    )
    # Unquoted empty fields are always null. A nullValue that never occurs stops quoted empty strings becoming null too.
    reader = spark.read.options(
        **CSV_DIALECT, multiLine="true", nullValue=uuid.uuid4().hex
    )
    return reader.csv(str(path), csv_schema, enforceSchema=False, mode="FAILFAST").toDF(
        *columns
    )
