"""Extract values from the free text in workbook headers, and build canonical file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    date_format,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    split,
    substring_index,
    trim,
)

# Every code point with Unicode's White_Space property. Spark's trim only removes ASCII spaces.
WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, WHITESPACE_CODE_POINTS))


def extract_digits(text: Column | str, index: int) -> Column:
    """Extract the digit sequence at zero-based ``index``, keeping leading zeros, or null if out of range."""
    return get(regexp_extract_all(text, lit("[0-9]+"), 0), index)


def extract_project_number(text: Column | str) -> Column:
    """Extract the last three characters if they are all digits, otherwise return null."""
    return regexp_substr(text, lit(r"[0-9]{3}\z"))


def extract_labelled_value(text: Column | str) -> Column:
    """Extract the trimmed value from ``label: value`` or ``label: value: remark``, or null if there is no colon."""
    return btrim(get(split(text, ":", 3), 1), lit(WHITESPACE))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text, collapse whitespace to single spaces and trim it. Accents are preserved."""
    return trim(regexp_replace(lower(text), f"[{WHITESPACE}]+", " "))


def mod_file_name(
    proj_no: Column | str, task_no: Column | str, event_no: Column | str
) -> Column:
    """Build a modification's canonical file name: ``MOD<event_no>_<proj_no>-<task_no>``."""
    return concat(lit("MOD"), event_no, lit("_"), proj_no, lit("-"), task_no)


def rate_file_name(company_abrv: Column | str, effect_date: Column | str) -> Column:
    """Build a rate sheet's canonical file name: ``<abrv>-<yyMMdd>.xlsx``, or null if either input is null."""
    return concat(
        company_abrv, lit("-"), date_format(effect_date, "yyMMdd"), lit(".xlsx")
    )


def file_stem(name: Column | str) -> Column:
    """Return the part of a file name before the first dot."""
    return substring_index(name, ".", 1)
