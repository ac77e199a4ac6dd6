"""Date parsing for workbook headers, and calendar arithmetic on periods."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, lit, regexp_extract_all

# MM/DD/YY. The negative lookahead prevents 10/01/2019 from being parsed as a date in 2020.
DATE_TOKEN_PATTERN = "[0-9]{2}/[0-9]{2}/[0-9]{2}(?![0-9])"

MICROSECONDS_PER_DAY = 86_400_000_000


def extract_date_token(text: Column | str, index: int) -> Column:
    """Extract the ``MM/DD/YY`` token at zero-based ``index``, or null if out of range."""
    return get(regexp_extract_all(text, lit(DATE_TOKEN_PATTERN), 0), index)


def parse_short_date(column: str) -> Column:
    """Parse a ``MM/DD/YY`` token as a date, or null if invalid. Years 69-99 map to 19xx, all others to 20xx."""
    year = f"IF(right({column}, 2) >= '69', '19', '20') || right({column}, 2)"
    return expr(
        f"try_cast({year} || '-' || replace(left({column}, 5), '/', '-') AS date)"
    )


def to_utc_date(column: str) -> Column:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    micros = f"unix_micros({column})"
    midnight = f"{micros} - pmod({micros}, {MICROSECONDS_PER_DAY})"
    return expr(
        f"date_from_unix_date(CAST(({midnight}) DIV {MICROSECONDS_PER_DAY} AS int))"
    )
