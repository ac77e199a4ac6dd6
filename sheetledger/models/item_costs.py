"""Estimate an item's typical cost from its type and name."""

import logging
from datetime import date

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetledger.operators.joins import lookup
from sheetledger.reports.budgets import sum_costs
from sheetledger.schemas import ITEM_KEY
from sheetledger.sources.scratch import materialize

logger = logging.getLogger(__name__)

# The item type, plus each word of the name prefixed with the type. Uppercasing also normalizes variants like µ and μ.
TERMS_EXPR = r"""array_prepend(
    transform(regexp_extract_all(upper(name), r'[\p{L}\p{M}\p{N}]+', 0), word -> item_type || ' ' || word),
    item_type)"""


def estimate_item_costs(
    costs: DataFrame,
    events: DataFrame,
    items: DataFrame,
    cutoff: date,
    n_features: int = 2**16,
    ridge: float = 1.0,
    max_iterations: int = 200,
    max_extrapolation: float = 1.0,
) -> DataFrame:
    """Return actual and estimated item costs for mods starting on or after ``cutoff``, training on earlier mods.

    Fits a ridge regression of log cost on hashed words, so each word has a multiplicative effect and the model has
    ``n_features`` weights regardless of vocabulary size. ``ridge`` is the regularization strength, expressed as an
    equivalent number of items. The estimate is null only if there is no training data.

    If the fit does not converge within ``max_iterations``, it is still used and a warning is logged. Word effects can
    compound without limit, so estimates are clamped to the training range, widened by a factor ``max_extrapolation``.
    """
    totals = sum_costs(costs, "event_id", *ITEM_KEY).filter("cost > 0")
    totals = lookup(
        totals, events.select("event_id", "start_date").dropna(), "event_id"
    )
    totals = lookup(totals, items.select(*ITEM_KEY, "name").dropna(), ITEM_KEY)
    examples = materialize(
        totals.selectExpr(
            "event_id",
            *ITEM_KEY,
            "cost",
            "name",
            f"start_date < DATE'{cutoff}' AS known",
        )
    )
    holdout_df = examples.filter("NOT known")

    # Items with the same type and name have identical features, so aggregate them into one weighted row.
    train_df = materialize(
        examples.filter("known")
        .groupBy("item_type", "name")
        .agg(expr("double(count(*)) AS weight"), expr("avg(ln(cost)) AS label"))
    )
    n_train, min_label, max_label = train_df.selectExpr(
        "sum(weight)", "min(label)", "max(label)"
    ).first()
    if not n_train:
        return holdout_df.selectExpr(
            "event_id", *ITEM_KEY, "cost", "double(NULL) AS estimated_cost"
        )

    def featurize(df: DataFrame) -> DataFrame:
        hashing_tf = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=n_features, binary=True
        )
        return hashing_tf.transform(df.withColumn("terms", expr(TERMS_EXPR)))

    model = LinearRegression(
        weightCol="weight",
        regParam=ridge / n_train,
        standardization=False,
        solver="l-bfgs",
        maxIter=max_iterations,
        tol=1e-4,
    ).fit(featurize(train_df))
    if model.summary.totalIterations >= max_iterations:
        logger.warning(
            "The item cost model did not converge in %d iterations.", max_iterations
        )
    clamped = f"least(greatest(prediction, {min_label}D - ln({max_extrapolation})), {max_label}D + ln({max_extrapolation}))"
    estimates = model.transform(featurize(holdout_df))
    return estimates.selectExpr(
        "event_id", *ITEM_KEY, "cost", f"exp({clamped}) AS estimated_cost"
    )
