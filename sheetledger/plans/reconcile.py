"""Control totals for reconciling the store before and after a load."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def table_growth(snapshots: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Return ``n_before``, ``n_after`` and, for cost tables, ``cost_after`` from each (before, after) snapshot pair."""
    count_dfs = []
    for name, (before, after) in snapshots.items():
        cost, default_cost = (
            ("cost", "0") if "cost" in after.columns else ("NULL", "NULL")
        )
        # Add a zero-count placeholder row so that empty tables still appear in the result.
        count_dfs += [
            after.sparkSession.range(0, 1, numPartitions=1).selectExpr(
                f"'{name}'", "0", "0", default_cost
            ),
            before.selectExpr(f"'{name}'", "1", "0", "NULL"),
            after.selectExpr(f"'{name}'", "0", "1", cost),
        ]
    agg_exprs = [
        "sum(old) AS n_before",
        "sum(new) AS n_after",
        "double(sum(cost)) AS cost_after",
    ]
    combined = reduce(DataFrame.union, count_dfs).toDF(
        "table_name", "old", "new", "cost"
    )
    return combined.groupBy("table_name").agg(*map(expr, agg_exprs))
