"""Map company-specific level titles to a common seniority ladder, so rates are comparable across companies.

A title such as ``Jr. Chemist`` or ``Chemist 2`` consists of a role and a grade. Grades with a seniority keyword map
directly to a rung. For other grades (numeric, company-specific or missing), the rung is inferred from the rate premium
after controlling for company, role and year, using a linear fit to the premiums of the keyword-matched grades.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    try_element_at,
    when,
)

from sheetledger.functions.text import normalize_text
from sheetledger.models.rates import aggregate_log_rates, filter_valid_rates
from sheetledger.operators.effects import summarize_effects, fit_effects
from sheetledger.operators.joins import lookup

# Rungs in ascending order of seniority, each with the keywords that map a title to it.
SENIORITY_LADDER = {
    "entry": ("trainee", "intern", "apprentice", "graduate"),
    "junior": ("junior", "assistant"),
    "career": ("career", "intermediate", "mid"),
    "senior": ("senior", "lead"),
    "principal": ("principal", "chief", "head"),
    "fellow": ("fellow", "distinguished"),
}

NUMERAL_PATTERN = "[0-9]+|i{1,3}|iv|vi{0,3}|ix|x"
# Fallback log-rate step between rungs, used when there are too few keyword-matched grades to estimate it.
DEFAULT_LOG_RATE_STEP = log(1.25)
LEVEL_FACTORS = ["grade", "role", "rate_year", "company_id"]


def parse_titles(
    df: DataFrame, ladder: Mapping[str, Sequence[str]] = SENIORITY_LADDER
) -> DataFrame:
    """Parse ``level`` into ``role``, ``grade`` and ``worded_rung`` (1-based, or null) columns.

    The role is the last word that is neither a numeral nor a seniority keyword, and the grade is all other words.
    Text after a dash or in parentheses is ignored. An abbreviation such as ``Chf.`` counts as a seniority keyword
    if it matches the keywords of exactly one rung.
    """
    rung_patterns = [
        "|".join(_word_pattern(word) for word in keywords)
        for keywords in ladder.values()
    ]
    grade_pattern = rf"\A(?:{NUMERAL_PATTERN}|{'|'.join(rung_patterns)})\z"
    title = regexp_replace(normalize_text("level"), r"(?s)\([^)]*+\)| \p{Pd} .*", " ")
    matched_rungs = array_compact(
        array(
            *(
                when(_has_word(pattern), rung)
                for rung, pattern in enumerate(rung_patterns, 1)
            )
        )
    )
    return (
        df.withColumn(
            "words", regexp_extract_all(title, lit(r"[\p{L}\p{M}]+\.?|[0-9]+"), 0)
        )
        .withColumn(
            "role",
            try_element_at(
                F.filter("words", lambda word: ~word.rlike(grade_pattern)), lit(-1)
            ),
        )
        .fillna("", "role")
        .withColumn("grade", expr("array_join(array_remove(words, role), ' ')"))
        .withColumn("worded_rung", when(size(matched_rungs) == 1, matched_rungs[0]))
        .drop("words")
    )


def harmonize_levels(
    rates: DataFrame, ladder: Mapping[str, Sequence[str]] = SENIORITY_LADDER
) -> DataFrame:
    """Return one row per company and level title with its ``role``, ``rung`` (1-based) and ``rung_name``.

    ``basis`` records whether the rung came from the ``wording`` or the ``rates``; both columns are null if the rung
    cannot be determined. ``typical_rate`` is the title's geometric mean rate adjusted to an average year's prices.
    Use it to compare companies on the same role and rung.
    """
    title_key = ["company_id", "level"]
    log_rates = parse_titles(
        aggregate_log_rates(filter_valid_rates(rates), [*title_key, "rate_year"]),
        ladder,
    )
    fit = fit_effects(log_rates, LEVEL_FACTORS, tolerance=0.02)
    rate_stats = fit.groupBy(*title_key).agg(
        expr("sum(weight) AS n_rates"),
        expr(
            "exp(sum(weight * (value - rate_year_effect)) / sum(weight)) AS typical_rate"
        ),
    )
    titles = parse_titles(rates.select(*title_key).dropna().distinct(), ladder).join(
        rate_stats, title_key, "left"
    )
    titles = lookup(titles, summarize_effects(fit, "grade"), "grade", "left")

    intercept, slope = _fit_seniority_trend(fit, len(ladder))
    nearest_rung = f"least(greatest(round((grade_effect - {intercept}D) / {slope}D), 1), {len(ladder)})"
    inferred_rung = f"IF(grade_effect IS NULL, NULL, {nearest_rung})"
    with_rung = titles.selectExpr(
        "*", f"coalesce(worded_rung, int({inferred_rung})) AS rung"
    )
    return with_rung.withColumn(
        "rung_name", get(lit(list(ladder)), expr("rung - 1"))
    ).selectExpr(
        "company_id",
        "level",
        "nullif(role, '') AS role",
        "rung",
        "rung_name",
        "CASE WHEN worded_rung IS NOT NULL THEN 'wording' WHEN rung IS NOT NULL THEN 'rates' END AS basis",
        "coalesce(n_rates, 0) AS n_rates",
        "typical_rate",
    )


def _word_pattern(word: str) -> str:
    """Build a regex for ``word`` or an abbreviation: its first letter, one or more others in order, and a dot."""
    return rf"{word}|{word[0]}(?!\.){''.join(letter + '?' for letter in word[1:])}\."


def _has_word(pattern: str) -> Column:
    return col("grade").rlike(f"(?:^| )(?:{pattern})(?: |$)")


def _fit_seniority_trend(fit: DataFrame, n_rungs: int) -> tuple[float, float]:
    """Regress the grade premium on rung and return the intercept and slope."""
    intercept, slope, mean_effect = fit.selectExpr(
        "regr_intercept(grade_effect, worded_rung)",
        "regr_slope(grade_effect, worded_rung)",
        "avg(grade_effect)",
    ).first()
    if slope is not None and slope > 0:
        return intercept, slope
    return (mean_effect or 0.0) - DEFAULT_LOG_RATE_STEP * (
        n_rungs + 1
    ) / 2, DEFAULT_LOG_RATE_STEP
