"""Segment companies by the labor, travel and expense shares of their budgets."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from sheetledger.reports.budgets import COST_CATEGORIES, sum_costs_by_category
from sheetledger.session import run_concurrently
from sheetledger.sources.scratch import materialize

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 200
SHARE_COLUMNS = [f"{category}_share" for category in COST_CATEGORIES]


def segment_companies(
    costs: DataFrame, n_segments: int = 3, n_starts: int = 3
) -> DataFrame:
    """Return each company's share of positive costs per category and its k-means ``segment``.

    Companies are weighted equally. k-means can converge to a local optimum, so the best of ``n_starts`` runs is kept.
    Segments are numbered from 0 in descending order of labor share.
    """
    totals = sum_costs_by_category(
        costs.filter("company_id IS NOT NULL AND cost > 0"), "company_id"
    )
    shares = (
        f"double({category}_cost) / double(total_cost) AS {category}_share"
        for category in COST_CATEGORIES
    )
    companies = materialize(totals.selectExpr("company_id", *shares))
    centroids = sorted(
        _fit_centroids(companies.select(*SHARE_COLUMNS), n_segments, n_starts),
        reverse=True,
    )
    if len(centroids) < 2:
        return companies.selectExpr("*", "0 AS segment")
    distances = (
        " + ".join(
            f"pow({col} - {coord}D, 2)" for col, coord in zip(SHARE_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    candidates = ", ".join(
        f"({distance} AS distance, {i} AS segment)"
        for i, distance in enumerate(distances)
    )
    return companies.selectExpr("*", f"least({candidates}).segment AS segment")


def _fit_centroids(
    shares: DataFrame, n_segments: int, n_starts: int
) -> list[tuple[float, ...]]:
    distinct_shares = shares.distinct().take(n_segments + 1)
    if len(distinct_shares) <= n_segments or n_segments == 1:
        return [tuple(row) for row in distinct_shares[:n_segments]]
    points = shares.select(array_to_vector(array(*SHARE_COLUMNS)).alias("features"))
    estimators = (
        KMeans(k=n_segments, seed=seed, initSteps=3, maxIter=MAX_ITERATIONS, tol=1e-4)
        for seed in range(n_starts)
    )
    models = run_concurrently(
        shares.sparkSession,
        *(partial(estimator.fit, points) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    if best_model.summary.numIter >= MAX_ITERATIONS:
        logger.warning(
            "the segments had not settled after %d steps of k-means", MAX_ITERATIONS
        )
    return [tuple(centroid.tolist()) for centroid in best_model.clusterCenters()]
