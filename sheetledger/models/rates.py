"""Model billing rates as the product of company, professional level and year factors."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sheetledger.operators.effects import summarize_effects, fit_effects
from sheetledger.operators.joins import lookup

RATE_FACTORS = ["level", "company_id", "rate_year"]
TREND_HORIZON = 10


def filter_valid_rates(rates: DataFrame) -> DataFrame:
    """Keep positive rates with a non-null company, level and date, and add ``rate_year``."""
    valid_df = rates.filter(
        "company_id IS NOT NULL AND level IS NOT NULL AND effective_date IS NOT NULL AND rate > 0"
    )
    return valid_df.selectExpr("*", "year(effective_date) AS rate_year")


def aggregate_log_rates(rates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sufficient statistics for a fit per key: row count as ``weight`` and mean log rate as ``value``."""
    return rates.groupBy(*keys).agg(
        expr("count(*) AS weight"), expr("avg(ln(rate)) AS value")
    )


def compute_rate_benchmarks(rates: DataFrame, tolerance: float = 0.0009) -> DataFrame:
    """Compute the actual rate (geometric mean) and the three-factor benchmark rate per company, level and year.

    ``level_factor`` is in currency units per hour; the other two factors are multipliers around 1.
    """
    fit = fit_effects(
        aggregate_log_rates(filter_valid_rates(rates), RATE_FACTORS),
        RATE_FACTORS,
        tolerance,
    )
    return fit.selectExpr(
        "company_id",
        "level",
        "rate_year",
        "weight AS n_rates",
        "exp(value) AS actual_rate",
        "exp(company_id_effect) AS company_factor",
        "exp(level_effect) AS level_factor",
        "exp(rate_year_effect) AS year_factor",
    ).selectExpr("*", "company_factor * level_factor * year_factor AS benchmark_rate")


@dataclass(frozen=True)
class RateForecast:
    """A log-rate model with company and level effects and a linear trend fitted to the year effects."""

    fit: DataFrame
    typical_level: float
    typical_company: float
    intercept: float
    slope: float
    first_year: int
    last_year: int

    @classmethod
    def learn(
        cls, rates: DataFrame, horizon: int = TREND_HORIZON
    ) -> "RateForecast | None":
        """Fit to the output of ``filter_valid_rates``, or return None if it is empty.

        The trend is fitted to years within ``horizon`` of the median year, which excludes outliers such as mistyped
        centuries. It is extrapolated at most ``horizon`` years beyond the fitted years.
        """
        fit = fit_effects(
            aggregate_log_rates(rates, RATE_FACTORS), RATE_FACTORS, tolerance=0.02
        )
        mean_exprs = (
            expr(f"sum(weight * {factor}_effect) / sum(weight)")
            for factor in RATE_FACTORS
        )
        # One row per calendar year.
        by_year = sorted(
            fit.groupBy("rate_year").agg(F.sum("weight"), *mean_exprs).collect()
        )
        if not by_year:
            return None
        years, weights, level_effects, company_effects, year_effects = np.array(
            by_year, dtype=float
        ).T
        median_year = years[np.searchsorted(weights.cumsum(), weights.sum() / 2)]
        in_horizon = abs(years - median_year) <= horizon
        if in_horizon.sum() > 1:
            slope, intercept = np.polyfit(
                years[in_horizon],
                year_effects[in_horizon],
                1,
                w=np.sqrt(weights[in_horizon]),
            )
        else:
            slope = 0.0
            intercept = year_effects[in_horizon][0]
        mean_effects = (
            float(np.average(values, weights=weights))
            for values in (level_effects, company_effects)
        )
        first_year = int(years[in_horizon][0]) - horizon
        last_year = int(years[in_horizon][-1]) + horizon
        return cls(
            fit, *mean_effects, float(intercept), float(slope), first_year, last_year
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rate`` from company, level and date. Unseen companies and levels use the mean effect."""
        with_effects = df
        for factor in ("level", "company_id"):
            with_effects = lookup(
                with_effects,
                summarize_effects(self.fit, factor).drop("weight"),
                factor,
                "left",
            )
        year = f"least(greatest(year(effective_date), {self.first_year}), {self.last_year})"
        log_rate = f"""coalesce(level_effect, {self.typical_level}D)
                       + coalesce(company_id_effect, {self.typical_company}D)
                       + {self.intercept}D + {self.slope}D * {year}"""
        # Clamp to the range of a stored rate.
        return with_effects.selectExpr(
            *df.columns,
            f"least(greatest(exp({log_rate}), 1e-6D), 1e12D) AS predicted_rate",
        )


def predict_rates(
    rates: DataFrame, cutoff: date, horizon: int = TREND_HORIZON
) -> DataFrame:
    """Return each rate dated on or after ``cutoff`` with a prediction from earlier rates (null if there are none).

    Company and level effects are fitted to all earlier rates. See ``RateForecast.learn`` for the trend's ``horizon``.
    """
    valid_df = filter_valid_rates(rates)
    holdout_df = valid_df.filter(f"effective_date >= DATE'{cutoff}'")
    forecast = RateForecast.learn(
        valid_df.filter(f"effective_date < DATE'{cutoff}'"), horizon
    )
    predicted = (
        forecast.predict(holdout_df)
        if forecast
        else holdout_df.selectExpr("*", "double(NULL) AS predicted_rate")
    )
    return predicted.select("staff_id", "rate", "predicted_rate")
