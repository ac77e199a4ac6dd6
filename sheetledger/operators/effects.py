"""Fit an additive model with one effect per categorical factor using weighted least squares.

The cardinality of a factor such as company grows with the data, so the effects are never collected into a vector.
They stay in a DataFrame, and the normal equations are solved with the conjugate gradient method, preconditioned by the
weights. The solver uses the Chronopoulos and Gear (1989) variant, which needs one global aggregation per iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from sheetledger.operators.joins import lookup
from sheetledger.sources.scratch import materialize, release, scratch_scope

# Solver state per factor level: total weight, effect estimate, weighted sum of cell residuals, search direction,
# and the decrease in that sum per unit step along the search direction.
_STATE_COLUMNS = ["weight", "effect", "excess", "direction", "response"]


def fit_effects(
    cells: DataFrame, factors: Sequence[str], tolerance: float, max_iter: int = 1000
) -> DataFrame:
    """Add a ``<factor>_effect`` column per factor and the ``residual`` of ``value`` after subtracting all effects.

    ``cells`` has one row per combination of the (non-null) factors, with a ``weight`` and a mean ``value``. The fit
    converges when the mean residual of every factor level is within ``tolerance`` of zero. Components that cannot be
    attributed to a single factor, such as the overall mean, are assigned to the first. Each iteration scans the cells
    once and joins them to the effects once per factor.
    """
    level_cols = [f"_{factor}" for factor in factors]
    with scratch_scope() as scope:
        design = materialize(
            cells.selectExpr(
                "*", *(f"'{factor}=' || {factor} AS _{factor}" for factor in factors)
            )
        )
        state = _compute_response(
            _initialize_effects(design, level_cols), design, level_cols
        )
        alpha = prev_gamma = None
        for _ in range(max_iter):
            max_residual, gamma, delta = state.selectExpr(
                "max(abs(excess / weight))",
                "sum(excess * excess / weight)",
                "sum(reply * excess / weight)",
            ).first()
            if (max_residual or 0) <= tolerance:
                effect_cols = [f"{factor}_effect" for factor in factors]
                fitted = _join_factor_values(
                    design, state.select("unknown", "effect"), level_cols, effect_cols
                )
                residual_expr = f"value - ({' + '.join(effect_cols)}) AS residual"
                return scope.keep(
                    materialize(
                        fitted.selectExpr(*cells.columns, residual_expr, *effect_cols)
                    )
                )
            beta = gamma / prev_gamma if prev_gamma else 0.0
            alpha, prev_gamma = (
                gamma / (delta - (beta * gamma / alpha if beta else 0)),
                gamma,
            )
            updated = state.selectExpr(
                "unknown",
                "weight",
                "effect",
                "excess",
                f"excess / weight + {beta}D * direction AS direction",
                f"reply + {beta}D * response AS response",
            )
            updated = updated.withColumn(
                "effect", expr(f"effect + {alpha}D * direction")
            )
            updated = updated.withColumn(
                "excess", expr(f"excess - {alpha}D * response")
            )
            prev_state, state = state, _compute_response(updated, design, level_cols)
            release(prev_state)
    raise RuntimeError(
        f"the effects of {', '.join(factors)} did not settle within {max_iter} steps"
    )


def summarize_effects(df: DataFrame, factor: str) -> DataFrame:
    """Return one row per level of ``factor`` with its effect and total ``weight``."""
    return df.groupBy(factor).agg(
        expr(f"max({factor}_effect) AS {factor}_effect"), expr("sum(weight) AS weight")
    )


def _join_factor_values(
    cells: DataFrame,
    values: DataFrame,
    level_cols: Sequence[str],
    aliases: Sequence[str],
) -> DataFrame:
    for level_col, alias in zip(level_cols, aliases):
        cells = lookup(cells, values.toDF(level_col, alias), level_col)
    return cells


def _initialize_effects(cells: DataFrame, level_cols: Sequence[str]) -> DataFrame:
    """Initialize the first factor's effects to the weighted mean of each level, and all other effects to zero."""
    first_col = level_cols[0]
    means = cells.groupBy(first_col).agg(
        expr("sum(weight * value) / sum(weight) AS mean")
    )
    exploded = lookup(cells, means, first_col).selectExpr(
        "*", f"explode(array({', '.join(level_cols)})) AS unknown"
    )
    initial_state = exploded.groupBy("unknown").agg(
        expr("double(sum(weight)) AS weight"),
        expr(f"max(IF(unknown = {first_col}, mean, 0)) AS effect"),
        expr("sum(weight * (value - mean)) AS excess"),
    )
    return materialize(
        initial_state.selectExpr("*", "0D AS direction", "0D AS response")
    )


def _compute_response(
    state: DataFrame, cells: DataFrame, level_cols: Sequence[str]
) -> DataFrame:
    """Add ``reply``, the product of the normal matrix and the preconditioned residual, to ``state``.

    This is how much each ``excess`` would decrease if every effect were increased by its mean residual simultaneously.
    """
    step_cols = [f"{level_col}_step" for level_col in level_cols]
    terms = _join_factor_values(
        cells, state.selectExpr("unknown", "excess / weight"), level_cols, step_cols
    ).selectExpr(
        f"explode(array({', '.join(level_cols)})) AS unknown",
        f"weight * ({' + '.join(step_cols)}) AS reply",
    )
    combined = state.unionByName(terms, allowMissingColumns=True)
    return materialize(
        combined.groupBy("unknown").agg(
            *(F.sum(column).alias(column) for column in [*_STATE_COLUMNS, "reply"])
        )
    )
