"""Market rate statistics across companies: percentiles, outliers and headcounts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from sheetledger.functions.sketches import distinct_sketch
from sheetledger.operators.joins import lookup
from sheetledger.operators.ordered import exact_median
from sheetledger.reports.current_rates import join_company_classes

PEER_GROUP = ["level", "rate_year"]
PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}


def rate_percentiles(rates: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute approximate rate percentiles per level and year.

    Each percentile is an observed rate, with a relative rank error of at most ``rank_error``.
    """
    percentiles = percentile_approx(
        expr("double(rate)"), list(PERCENTILES.values()), int(1 / rank_error)
    )
    return (
        _with_peer_group(rates)
        .groupBy(*PEER_GROUP)
        .agg(
            expr("count(*) AS n_rates"),
            expr("min(rate) AS min_rate"),
            expr("max(rate) AS max_rate"),
            percentiles.alias("bands"),
        )
        .selectExpr(
            *PEER_GROUP,
            "n_rates",
            "min_rate",
            *(f"bands[{index}] AS {name}" for index, name in enumerate(PERCENTILES)),
            "max_rate",
        )
    )


def rate_outliers(rates: DataFrame, factor: float = 3, min_peers: int = 5) -> DataFrame:
    """Find likely typos: rates more than ``factor`` times above or below the exact median for their level and year."""
    peer_rates = _with_peer_group(rates)
    medians = exact_median(peer_rates, PEER_GROUP, "rate").filter(
        f"n_values >= {min_peers}"
    )
    return (
        lookup(peer_rates, medians, PEER_GROUP)
        .filter(f"rate > {factor} * median OR rate * {factor} < median")
        .selectExpr(
            "staff_id",
            "name",
            *PEER_GROUP,
            "rate",
            "median AS median_rate",
            "n_values AS n_peers",
        )
    )


def staff_headcounts(
    rates: DataFrame, companies: DataFrame, classes: DataFrame
) -> DataFrame:
    """Estimate distinct names per business class and year. A null class or year marks a total over that dimension.

    One HyperLogLog sketch is built per class and year, and the sketches are merged to compute the totals.
    """
    valid_rates = rates.filter("name IS NOT NULL AND effective_date IS NOT NULL")
    return (
        lookup(valid_rates, join_company_classes(companies, classes), "company_id")
        .groupBy("class_id", expr("year(effective_date) AS rate_year"))
        .agg(expr("count(*) AS n_rows"), distinct_sketch("name").alias("people"))
        .cube("class_id", "rate_year")
        .agg(
            expr("sum(n_rows) AS n_rows"),
            expr("hll_sketch_estimate(hll_union_agg(people)) AS n_people"),
        )
    )


def _with_peer_group(rates: DataFrame) -> DataFrame:
    valid_rates = rates.filter(
        "level IS NOT NULL AND rate IS NOT NULL AND effective_date IS NOT NULL"
    )
    return valid_rates.selectExpr("*", "year(effective_date) AS rate_year")
