"""Test approximate aggregates against exact results, and models against holdout data or synthetic ground truth."""

from datetime import date
from itertools import product
from random import Random

import numpy as np
import pytest

from sheetledger.models import queries as models
from sheetledger.models.item_costs import estimate_item_costs
from sheetledger.models.levels import harmonize_levels, parse_titles
from sheetledger.models.rates import predict_rates
from sheetledger.models.segments import SHARE_COLUMNS, segment_companies
from sheetledger.reports import queries as reports
from sheetledger.reports.market import PERCENTILES, rate_percentiles
from tests.builders import table
from tests.comparison import assert_rows, connect

CUTOFF = date(2023, 1, 1)
USABLE_RATES = "FROM staff_rates WHERE company_id + length(level) + year(effective_date) IS NOT NULL AND rate > 0"


def median_log_error(estimates, actual) -> float:
    return np.median(abs(np.log(estimates / actual)))


def test_rate_percentiles(spark):
    rng = Random(0)
    groups = {
        str(size): sorted(rng.randrange(10**6) / 100 for _ in range(size))
        for size in (1, 2, 7, 60_000)
    }
    rows = [
        (0, None, level, rate, None, CUTOFF, None)
        for level, rates in groups.items()
        for rate in [*rates, None]
    ]
    percentile_rows = rate_percentiles(
        table(spark, "staff_rates", rows).repartition(5)
    ).collect()
    assert {row.level for row in percentile_rows} == set(groups)
    for row in percentile_rows:
        rates = groups[row.level]
        assert (row.n_rates, float(row.min_rate), float(row.max_rate)) == (
            len(rates),
            rates[0],
            rates[-1],
        )
        for name, quantile in PERCENTILES.items():
            assert (
                abs(rates.index(row[name]) + 1 - quantile * len(rates))
                <= 0.01 * len(rates) + 1
            )


def test_staff_headcounts(spark, folder):
    exact = connect(folder).sql(
        """SELECT class_id, year(effective_date) AS rate_year, count(*), count(DISTINCT s.name)
           FROM staff_rates s JOIN companies USING (company_id) JOIN company_classes USING (class_id)
           WHERE s.name IS NOT NULL AND effective_date IS NOT NULL GROUP BY CUBE (class_id, rate_year)"""
    )
    estimated = {
        row[:3]: row.n_people
        for row in reports.staff_headcounts(spark, folder).collect()
    }
    assert estimated == pytest.approx(
        {row[:3]: row[3] for row in exact.fetchall()}, rel=0.05, abs=2
    )


def test_rate_benchmarks_have_zero_mean_residual_per_company_level_and_year(
    spark, folder
):
    factor_columns = {
        "company_id": "company_factor",
        "level": "level_factor",
        "rate_year": "year_factor",
    }
    benchmarks = models.rate_benchmarks(spark, folder).toPandas()
    rates = connect(folder).sql(
        f"SELECT *, year(effective_date) AS rate_year, ln(rate) AS log_rate {USABLE_RATES}"
    )
    joined = rates.df().merge(
        benchmarks, on=list(factor_columns), how="outer", validate="many_to_one"
    )
    assert len(joined) == benchmarks.n_rates.sum()
    joined["error"] = joined.log_rate - np.log(joined.benchmark_rate)
    for key, factor in factor_columns.items():
        assert joined.groupby(key).error.mean().abs().max() <= 0.001
        assert benchmarks.groupby(key)[factor].nunique().max() == 1
    assert np.allclose(
        benchmarks[list(factor_columns.values())].prod(axis=1),
        benchmarks.benchmark_rate,
    )
    assert np.allclose(
        joined.groupby(list(factor_columns)).log_rate.transform("mean"),
        np.log(joined.actual_rate),
    )


def test_rate_predictions_outperform_median_baseline_on_holdout(spark, sample_folder):
    holdout = models.predict_rates(spark, sample_folder).toPandas()
    training_sql = f"{USABLE_RATES} AND effective_date < '{CUTOFF}'"
    [(median,)] = (
        connect(sample_folder).sql(f"SELECT median(rate) {training_sql}").fetchall()
    )
    assert median_log_error(
        holdout.predicted_rate, holdout.rate
    ) <= 0.35 * median_log_error(float(median), holdout.rate)


def test_rate_predictions_extrapolate_trend_and_handle_unseen_values(spark):
    training_rows = [
        (n, "p", "Lead", round(100 * 1.1**n, 6), 1, date(2020 + n, 1, 1), 1)
        for n in range(3)
    ]
    mistyped_century = (3, "p", "Lead", 121, 1, date(1969, 1, 1), 1)
    holdout_rows = [
        (10, "p", "Lead", 9, 1, CUTOFF, 1),
        (11, "p", "New", 9, 2, CUTOFF, 1),
        (12, "p", "Lead", 9, 1, date.max, 1),
    ]
    rates = table(
        spark, "staff_rates", [*training_rows, mistyped_century, *holdout_rows]
    )
    predicted = dict(predict_rates(rates, CUTOFF).drop("rate").collect())
    assert predicted == pytest.approx({10: 133.1, 11: 133.1, 12: 121 * 1.1**10})
    assert_rows(
        predict_rates(table(spark, "staff_rates", holdout_rows[:1]), CUTOFF),
        [(10, 9, None)],
    )


def test_item_estimates_outperform_per_type_median_baseline_on_holdout(
    spark, sample_folder
):
    holdout = models.estimate_item_costs(spark, sample_folder).toPandas()
    totals = (
        connect(sample_folder)
        .sql(
            f"""SELECT event_id, item_type, item_id, start_date < '{CUTOFF}' AS known, sum(cost)::DOUBLE AS total
            FROM budget_costs JOIN budget_events USING (event_id) JOIN project_items USING (item_type, item_id)
            WHERE start_date IS NOT NULL AND name IS NOT NULL GROUP BY ALL HAVING total > 0"""
        )
        .df()
    )
    assert_rows(
        holdout.iloc[:, :4].values, totals[~totals.known].drop(columns="known").values
    )
    medians = holdout.item_type.map(
        totals[totals.known].groupby("item_type").total.median()
    )
    assert median_log_error(
        holdout.estimated_cost, holdout.cost
    ) <= 0.5 * median_log_error(medians, holdout.cost)


@pytest.mark.parametrize("known_costs", [[], [50], [50, 5000]])
def test_item_estimates_ignore_case_and_handle_small_training_sets(spark, known_costs):
    names = [
        "Filters 1 µm",
        "Drill rig",
        "Filters 1 µm",
        "Filters 1 µm".upper(),
        "never seen",
        "",
    ]
    items = table(
        spark,
        "project_items",
        [(n, "expense", None, name, True, 1) for n, name in enumerate(names)],
    )
    events = table(
        spark,
        "budget_events",
        [(n, "1", "1", date(2022 + n, 1, 1), None, "1", 1, "mod") for n in (0, 1)],
    )
    costs = [(n, "expense", n, 1, cost, 0) for n, cost in enumerate(known_costs)]
    costs += [(n, "expense", n, 1, 7, 1) for n in range(2, 6)]
    result = estimate_item_costs(
        table(spark, "budget_costs", costs), events, items, CUTOFF
    )
    estimates = [row.estimated_cost for row in result.orderBy("item_id").collect()]
    assert len(estimates) == 4 and estimates[0] == estimates[1]
    assert all(
        49 < estimate < 5001 if known_costs else estimate is None
        for estimate in estimates
    )


def test_company_segments_converge_to_compact_clusters(spark, sample_folder):
    companies = models.company_segments(spark, sample_folder).toPandas()
    shares = companies[SHARE_COLUMNS].to_numpy()
    centroids = companies.groupby("segment")[SHARE_COLUMNS].mean()
    assert np.allclose(shares.sum(axis=1), 1)
    assert (
        list(centroids.index) == [0, 1, 2]
        and centroids.labor_share.is_monotonic_decreasing
    )
    distances = np.linalg.norm(shares[:, None] - centroids.to_numpy(), axis=2)
    assigned_distances = distances[np.arange(len(shares)), companies.segment]
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.02
    assert (assigned_distances**2).sum() <= 0.5 * (
        (shares - shares.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("travel_costs", "segments"),
    [([0], [0]), ([0, 0, 5], [0, 0, 1]), ([*[0] * 50, 0.001, 900], [*[0] * 50, 1, 2])],
)
def test_distinct_cost_mixes_get_separate_segments_up_to_cluster_count(
    spark, travel_costs, segments
):
    costs = [
        (0, item_type, 0, n, cost, 0)
        for n, travel_cost in enumerate(travel_costs)
        for item_type, cost in [("work", 9), ("travel", travel_cost)]
    ]
    actual = segment_companies(table(spark, "budget_costs", costs)).select(
        "company_id", "segment"
    )
    assert_rows(actual, enumerate(segments))


def test_parse_titles(spark):
    titles = [
        ("Chf. Chemist", "chemist", "chf.", 5),
        ("Chemist III", "chemist", "iii", None),
        ("PLANNER,\xa0 Senior (field)", "planner", "senior", 4),
        ("Jr. Drafter - reports to the lead,\nweekends excluded", "drafter", "jr.", 2),
        ("Int. Drafter", "drafter", "int.", None),
        ("Fellow", "", "fellow", 6),
        ("", "", "", None),
    ]
    assert_rows(parse_titles(table(spark, "level string", titles)), titles)


def test_harmonize_levels_recovers_seniority_for_all_title_formats(spark):
    title_formats = [
        ["Trainee {}", "Junior {}", "Career {}", "Lead {}", "Chief {}", "Fellow {}"],
        ["Trn. {}", "Jr. {}", "Car. {}", "Ld. {}", "Chf. {}", "Fel. {}"],
        ["{} 6", "{} 5", "{} 4", "{} 3", "{} 2", "{} 1"],
        ["Tin {}", "Iron {}", "Bronze {}", "Silver {}", "Gold {}", "Platinum {}"],
    ]
    rng, rows, expected = Random(0), [], {}
    for company_id in range(200):
        company_factor = rng.lognormvariate(0, 0.2)
        for (role, base_rate), rank in rng.sample(
            list(product({"Chemist": 80, "Drafter": 45}.items(), range(1, 7))), 6
        ):
            level = title_formats[company_id % 4][rank - 1].format(role)
            year = rng.randrange(2016, 2024)
            rate = (
                base_rate
                * 1.28**rank
                * company_factor
                * 1.03 ** (year - 2016)
                * rng.lognormvariate(0, 0.05)
            )
            rows.append(
                (0, "p", level, round(rate, 2), company_id, date(year, 1, 1), 1)
            )
            expected[company_id, level] = (
                role.lower(),
                rank,
                "wording" if company_id % 4 < 2 else "rates",
            )
    harmonized = harmonize_levels(table(spark, "staff_rates", rows)).collect()
    assert {
        (row.company_id, row.level): (row.role, row.rung, row.basis)
        for row in harmonized
    } == expected


def test_harmonize_levels_handles_titles_without_valid_rates(spark):
    valid_rows = [
        (1, "Junior Chemist", 80),
        (1, "Lead Chemist", 130),
        (2, "Chemist 4", 131),
        (2, "Chemist 4", 131),
    ]
    invalid_rows = [
        (3, "Chief Chemist", 0),
        (3, "Chemist 4", None),
        (3, "Wizard", -5),
        (3, None, 90),
        (None, "Chemist 4", 9),
    ]
    rates = table(
        spark,
        "staff_rates",
        [
            (0, None, level, rate, company_id, CUTOFF, 1)
            for company_id, level, rate in valid_rows + invalid_rows
        ],
    )
    assert_rows(
        harmonize_levels(rates).where("company_id = 3").drop("company_id"),
        [
            ("Chief Chemist", "chemist", 5, "principal", "wording", 0, None),
            ("Chemist 4", "chemist", 4, "senior", "rates", 0, None),
            ("Wizard", "wizard", None, None, None, 0, None),
        ],
    )
