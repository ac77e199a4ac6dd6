"""Reports on how each company's rates change between rate sheets.

Every window here runs over rows already deduplicated to one per date, so the number of dates bounds the window
partition size, regardless of how many rows a company or a placeholder name has.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetledger.operators.joins import get_last_per_key
from sheetledger.operators.ordered import exact_median
from sheetledger.operators.versions import compare_versions
from sheetledger.sources.scratch import materialize

LISTING_KEY = ["company_id", "name", "effective_date"]


def deduplicate_rates(rates: DataFrame) -> DataFrame:
    """Return one ``level`` and ``rate`` per company, name and date, keeping the most recently stored duplicate."""
    valid_rates = _filter_valid_rates(rates).select(
        *LISTING_KEY, "staff_id", "level", "rate"
    )
    return get_last_per_key(valid_rates, LISTING_KEY, ["staff_id"]).drop("staff_id")


def rate_periods(rates: DataFrame) -> DataFrame:
    """Return validity periods per company and person, one row per run of dates with the same level and rate.

    ``valid_to`` is the day before the next period starts, or null for the latest period. A person's absence from a
    sheet does not close their period.
    """
    person_window = "PARTITION BY company_id, name"
    date_window = f"{person_window} ORDER BY effective_date"
    run_starts = (
        deduplicate_rates(rates)
        .selectExpr(
            "*",
            f"(level, rate) IS DISTINCT FROM lag((level, rate)) OVER ({date_window}) AS starts_run",
            f"row_number() OVER ({date_window}) AS position",
            f"count(*) OVER ({person_window}) + 1 AS end_position",
        )
        .filter("starts_run")
    )
    return run_starts.selectExpr(
        "company_id",
        "name",
        "effective_date AS valid_from",
        f"date_sub(lead(effective_date) OVER ({date_window}), 1) AS valid_to",
        "level",
        "rate",
        f"coalesce(lead(position) OVER ({date_window}), end_position) - position AS n_dates",
    )


def rate_sheet_changes(rates: DataFrame) -> DataFrame:
    """List changes since a company's previous sheet: ``joined``, ``left``, ``level_changed`` or ``rate_changed``."""
    change_expr = """CASE WHEN old_rate IS NULL THEN 'joined'
                     WHEN new_rate IS NULL THEN 'left'
                     WHEN old_level IS DISTINCT FROM new_level THEN 'level_changed'
                     WHEN old_rate != new_rate THEN 'rate_changed' END"""
    diff_columns = ["old_level", "new_level", "old_rate", "new_rate"]
    return (
        _compare_consecutive_sheets(rates)
        .selectExpr(
            "company_id",
            "effective_date",
            "name",
            "previous_date",
            f"{change_expr} AS change",
            *diff_columns,
        )
        .filter("change IS NOT NULL")
    )


def rate_escalation(rates: DataFrame) -> DataFrame:
    """Summarize each sheet's rate changes for people who were at the same level on the previous sheet."""
    group_keys = ["company_id", "effective_date", "previous_date"]
    retained_staff = materialize(
        _compare_consecutive_sheets(rates)
        .filter("old_level = new_level AND old_rate > 0 AND new_rate > 0")
        .selectExpr(
            *group_keys,
            "sign(new_rate - old_rate) AS direction",
            "double(new_rate) / double(old_rate) AS ratio",
        )
    )
    change_stats = retained_staff.groupBy(*group_keys).agg(
        expr("count_if(direction > 0) AS n_raised"),
        expr("count_if(direction < 0) AS n_cut"),
        expr("max(ratio) AS max_ratio"),
    )
    return change_stats.join(
        exact_median(retained_staff, group_keys, "ratio"), group_keys
    ).selectExpr(
        *group_keys,
        "n_values AS n_people",
        "n_raised",
        "n_cut",
        "median AS median_ratio",
        "max_ratio",
    )


def _filter_valid_rates(rates: DataFrame) -> DataFrame:
    return rates.filter(
        " AND ".join(f"{column} IS NOT NULL" for column in (*LISTING_KEY, "rate"))
    )


def _compare_consecutive_sheets(rates: DataFrame) -> DataFrame:
    sheets = (
        _filter_valid_rates(rates).select("company_id", "effective_date").distinct()
    )
    version_pairs = sheets.selectExpr(
        "*",
        "lag(effective_date) OVER (PARTITION BY company_id ORDER BY effective_date) AS previous_date",
    )
    return compare_versions(
        deduplicate_rates(rates),
        version_pairs,
        ["company_id"],
        "effective_date",
        "previous_date",
        ["name"],
    )
