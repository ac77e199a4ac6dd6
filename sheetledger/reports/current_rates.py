"""Current and point-in-time billing rate reports, and the company list.

These reports identify a person by exact name match alone, regardless of company.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetledger.operators.joins import lookup

RATE_REPORT_TABLES = ("staff_rates", "companies", "company_classes", "stored_files")
NAME_AND_DATE = ["name", "effective_date"]
REPORT_COLUMNS = [
    "name AS staff_name",
    "level AS professional_level",
    "company",
    "rate",
    "company_class",
    "rate_sheet",
]


def join_company_classes(
    companies: DataFrame, classes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join companies to their classes, returning ``company_id``, ``company``, ``class_id`` and ``company_class``.

    With a ``left`` join, the class columns are null for unmatched classes.
    """
    class_lookup = classes.selectExpr(
        "class_id", "class_id AS known_class_id", "abrv AS company_class"
    )
    return lookup(companies, class_lookup, "class_id", how).selectExpr(
        "company_id", "name AS company", "known_class_id AS class_id", "company_class"
    )


def company_list(companies: DataFrame, classes: DataFrame) -> DataFrame:
    """Return every company with a known business class, whether or not it has staff or costs."""
    return join_company_classes(companies, classes).select("company", "company_class")


def get_latest_effective_dates(rates: DataFrame) -> DataFrame:
    """Return the latest ``effective_date`` per name, including future dates."""
    return (
        rates.dropna(subset=NAME_AND_DATE)
        .groupBy("name")
        .agg(expr("max(effective_date) AS effective_date"))
    )


def latest_rates(rates: DataFrame) -> DataFrame:
    """Return the rows with the latest effective date per name, including ties.

    A ranking window would give the same result, but would send all ties for a placeholder name to one skewed task.
    """
    return lookup(
        rates, get_latest_effective_dates(rates), NAME_AND_DATE, "semi"
    ).select(*rates.columns)


def current_rate_sheet(
    rates: DataFrame, companies: DataFrame, classes: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each person's latest rate with level, company, company class and source rate sheet.

    The latest rows are selected before the joins. If their company, class or file is unmatched, the person is dropped
    with no fallback to an older rate. ``rate_report_warnings`` lists these people.
    """
    return _with_sources(latest_rates(rates), companies, classes, files).selectExpr(
        *REPORT_COLUMNS
    )


def rates_as_of(
    rates: DataFrame,
    companies: DataFrame,
    classes: DataFrame,
    files: DataFrame,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Return the point-in-time rate report for each of ``as_of_dates``.

    A single aggregation finds each name's effective date for all requested dates.
    """
    if not as_of_dates:
        raise ValueError("give at least one day")
    as_of_structs = ", ".join(
        f"(DATE'{day}' AS as_of, max(IF(effective_date <= DATE'{day}', effective_date, NULL)) AS effective_date)"
        for day in sorted(set(as_of_dates))
    )
    candidates = rates.filter(
        f"name IS NOT NULL AND effective_date <= DATE'{max(as_of_dates)}'"
    )
    dates = (
        candidates.groupBy("name")
        .agg(expr(f"array({as_of_structs}) AS dates"))
        .selectExpr("name", "inline(dates)")
    )
    return _with_sources(
        lookup(candidates, dates, NAME_AND_DATE), companies, classes, files
    ).selectExpr("as_of", *REPORT_COLUMNS, "effective_date")


def rate_report_warnings(
    rates: DataFrame, companies: DataFrame, classes: DataFrame, files: DataFrame
) -> DataFrame:
    """Flag names with data quality issues that affect the current rate report.

    ``tied``: the name has multiple latest rows. ``dropped``: none of its latest rows appear in the report.
    ``shared_name``: multiple companies have listed the name. ``stale``: the company has a newer sheet without it.
    """
    valid_rates = rates.dropna(subset=NAME_AND_DATE)
    people = valid_rates.groupBy("name").agg(
        expr("max(effective_date) AS effective_date"),
        expr("min(company_id) IS DISTINCT FROM max(company_id) AS shared_name"),
    )
    last_sheets = valid_rates.groupBy("company_id").agg(
        expr("max(effective_date) AS last_sheet_date")
    )
    latest = lookup(
        lookup(valid_rates, people, NAME_AND_DATE), last_sheets, "company_id", "left"
    )
    return (
        _with_sources(latest, companies, classes, files, "left")
        .groupBy("name")
        .agg(
            expr("max(effective_date) AS latest_date"),
            expr("count(*) > 1 AS tied"),
            expr("count_if(class_id IS NOT NULL AND has_file) = 0 AS dropped"),
            expr("bool_or(shared_name) AS shared_name"),
            expr("count_if(last_sheet_date > effective_date) > 0 AS stale"),
        )
        .filter("tied OR dropped OR shared_name OR stale")
    )


def _with_sources(
    rates: DataFrame,
    companies: DataFrame,
    classes: DataFrame,
    files: DataFrame,
    how: str = "inner",
) -> DataFrame:
    sheets = files.selectExpr("file_id", "file_name AS rate_sheet", "true AS has_file")
    return lookup(
        lookup(rates, join_company_classes(companies, classes), "company_id", how),
        sheets,
        "file_id",
        how,
    )
