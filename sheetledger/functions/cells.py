"""Classify and parse cell text: blanks, numbers and item numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Strings that spreadsheets and their exporters use for missing values. A space is not treated as missing.
NULL_STRINGS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
NUMBER_LIMIT = 1e9


def is_not_blank(column: str = "value") -> Column:
    """True where the text is not blank. Null for null input, which a filter treats as false."""
    null_literals = ", ".join(f"'{text}'" for text in NULL_STRINGS)
    return expr(f"{column} NOT IN ({null_literals})")


def is_number(column: str) -> Column:
    """True where the whole text is a plain or scientific decimal below 10^9. False for ``$1,200.00`` and `` 5``."""
    return expr(
        f"{column} RLIKE r'{NUMBER_PATTERN}' AND abs(try_cast({column} AS double)) < {NUMBER_LIMIT}D"
    )


def number(column: str) -> Column:
    """Parse the text as a double, or return null if it is not numeric."""
    return when(is_number(column), expr(f"try_cast({column} AS double)"))


def parse_subtask_number(column: str) -> Column:
    """Parse the subtask from a ``subtask.item`` number by truncating toward zero, so 2.9 gives 2."""
    return number(column).cast("int")


def parse_integer(column: str) -> Column:
    """Parse the text as an int if it is a whole number (``8.0`` gives 8), otherwise return null."""
    return when(
        expr(f"try_cast({column} AS double) % 1 = 0"), parse_subtask_number(column)
    )


def format_item_number(column: str) -> Column:
    """Format as the shortest plain decimal that round-trips, with at least one decimal place; null if not numeric.

    This removes floating-point noise: ``1.10`` and ``1.1000000000000001`` both give ``1.1``, and ``2`` gives ``2.0``.
    """
    value = f"try_cast({column} AS double)"
    value_str = f"CAST({value} AS string)"
    # The JVM formats very small and very large values with an exponent, and sometimes with a redundant last digit.
    # For those, increase the precision until the string parses back to the same double.
    decimals = f"greatest(1, digits - floor(log10(abs({value}))))"
    candidates = f"transform(sequence(-1, 17), digits -> printf('%.' || {decimals} || 'f', {value}))"
    formatted = expr(
        f"""IF(length({value_str}) <= 16 AND NOT contains({value_str}, 'E'), {value_str},
               get(filter({candidates}, attempt -> double(attempt) = {value}), 0))"""
    )
    return when(is_number(column), formatted)


def row_hash(*columns: str) -> str:
    """Build SQL for a null-aware 64-bit row hash. Plain ``xxhash64`` skips nulls, losing which field was null."""
    return f"xxhash64({', '.join(f'{column} IS NULL, {column}' for column in columns)})"
