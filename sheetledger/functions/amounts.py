"""Deterministic arithmetic on hours and money, independent of row order and floating-point noise."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

from sheetledger.schemas import MONEY_TYPE


def stable_sum(amount: str) -> Column:
    """Sum a double SQL expression to twelve decimal places, independent of row order.

    The last digits of a plain sum of doubles depend on row order, so a retried task could round a stored cost
    differently. Integer-valued doubles add exactly, so the integer and fractional parts (scaled by 1e12) are summed
    separately. This is several times faster than casting every amount to a decimal.
    """
    integer_part = f"rint({amount})"
    return expr(
        f"sum({integer_part}) + sum(rint((({amount}) - {integer_part}) * 1e12D)) / 1e12D"
    )


def compare_rates(rate: str, reference_rate: str, default_status: str) -> Column:
    """Return ``match``, ``above`` or ``below`` after rounding both rates to six decimals, half away from zero."""
    difference = (
        f"CAST({rate} AS {MONEY_TYPE}) - CAST({reference_rate} AS {MONEY_TYPE})"
    )
    status = expr(
        f"CASE sign({difference}) WHEN 0 THEN 'match' WHEN 1 THEN 'above' WHEN -1 THEN 'below' END"
    )
    return coalesce(status, lit(default_status))
