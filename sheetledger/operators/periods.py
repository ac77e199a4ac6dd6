"""Operators on periods that run from ``start_date`` to ``end_date``, inclusive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetledger.operators.partitions import repartition_by_row_count
from sheetledger.sources.scratch import materialize


def prorate_by_month(
    periods: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Prorate each row's ``amount_col`` evenly over its days and sum it by key and calendar month.

    Returns the keys, ``month_start``, ``n_periods`` (rows overlapping the month) and ``amount_col``. Periods with a
    null date or an end before their start are dropped. Identical periods are aggregated before being split into months.
    """
    totals = materialize(
        periods.filter("start_date <= end_date")
        .groupBy(*keys, "start_date", "end_date")
        .agg(expr("count(*) AS n_periods"), expr(f"double(sum({amount_col})) AS whole"))
    )
    last_offset = (
        "12 * (year(end_date) - year(start_date)) + month(end_date) - month(start_date)"
    )
    n_months = totals.selectExpr(f"coalesce(sum({last_offset} + 1), 0)").first()[0]
    months = totals.selectExpr(
        "*", f"explode(sequence(0, {last_offset})) AS offset"
    ).selectExpr("*", "add_months(trunc(start_date, 'month'), offset) AS month_start")
    overlap_days = "datediff(least(end_date, last_day(month_start)), greatest(start_date, month_start)) + 1"
    prorated = months.selectExpr(
        *keys,
        "month_start",
        "n_periods",
        f"whole * ({overlap_days}) / (datediff(end_date, start_date) + 1) AS share",
    )
    return (
        repartition_by_row_count(prorated, n_months, *keys, "month_start")
        .groupBy(*keys, "month_start")
        .agg(expr("sum(n_periods) AS n_periods"), expr(f"sum(share) AS {amount_col}"))
    )


def merge_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or adjacent periods into contiguous spans (gaps and islands).

    Returns the keys, ``span_start``, ``span_end``, ``n_periods`` and ``lapse_days``, the gap in days since the previous
    span. Periods are first aggregated by start date, so a window partition has at most one row per calendar day.
    """
    periods_by_start = (
        periods.filter("start_date <= end_date")
        .groupBy(*keys, "start_date")
        .agg(expr("max(end_date) AS end_date"), expr("count(*) AS n_periods"))
    )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY start_date"
    prev_max_end = f"max(end_date) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        periods_by_start.selectExpr(
            "*", f"datediff(start_date, {prev_max_end}) - 1 AS gap"
        )
        .selectExpr("*", f"count_if(gap > 0) OVER ({window}) AS span")
        .groupBy(*keys, "span")
        .agg(
            expr("min(start_date) AS span_start"),
            expr("max(end_date) AS span_end"),
            expr("sum(n_periods) AS n_periods"),
            expr("max(IF(gap > 0, gap, NULL)) AS lapse_days"),
        )
        .drop("span")
    )
