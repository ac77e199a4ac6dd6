"""Detect resubmitted workbooks: exact duplicates, revisions of the same mod, and near duplicates across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetledger.functions.cells import is_not_blank
from sheetledger.functions.sketches import member_hash, set_digest
from sheetledger.operators.joins import lookup, tiled_join
from sheetledger.operators.set_similarity import find_similar_sets
from sheetledger.schemas import CELL_KEY, MOD_KEY
from sheetledger.sources.scratch import materialize


def duplicate_workbooks(cells: DataFrame) -> DataFrame:
    """For each workbook, return the count and lowest ID of the workbooks with identical non-blank cells.

    Workbooks are compared by a 192-bit digest of their cells. Hashes are shuffled instead of cell values, and no
    workbook or duplicate group is ever collected into a single task.
    """
    digests = (
        cells.filter(is_not_blank())
        .select(
            "workbook_id",
            member_hash("sheet", "row_no", "col_no", "value").alias("cell"),
        )
        .distinct()
        .groupBy("workbook_id")
        .agg(expr("count(*) AS n_cells"), set_digest("cell").alias("digest"))
    )
    content_key = ["n_cells", "digest"]
    groups = digests.groupBy(*content_key).agg(
        expr("min(workbook_id) AS first_workbook_id"), expr("count(*) AS n_copies")
    )
    return lookup(digests, groups, content_key).select(
        "workbook_id", "first_workbook_id", "n_copies", "n_cells"
    )


def resent_mod_changes(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the cells in which a mod differs from the first workbook with the same project, task and mod number."""
    mods = materialize(headers.filter("status = 'ok'").select("workbook_id", *MOD_KEY))
    mod_stats = mods.groupBy(*MOD_KEY).agg(
        expr("min(workbook_id) AS first_workbook_id"), expr("count(*) AS n_sent")
    )
    versions = materialize(
        lookup(mods, mod_stats.filter("n_sent > 1"), MOD_KEY).select(
            "workbook_id", "first_workbook_id"
        )
    )
    version_cells = materialize(
        lookup(cells.filter(is_not_blank()), versions, "workbook_id")
    )

    is_resubmission = "workbook_id != first_workbook_id"
    original_cells = version_cells.filter(f"NOT {is_resubmission}").drop("workbook_id")
    baseline_cells = tiled_join(
        versions.filter(is_resubmission), original_cells, ["first_workbook_id"]
    )
    diff_key = [*CELL_KEY, "first_workbook_id"]
    return (
        baseline_cells.selectExpr(*diff_key, "value AS old_value", "NULL AS new_value")
        .union(
            version_cells.filter(is_resubmission).selectExpr(*diff_key, "NULL", "value")
        )
        .groupBy(*diff_key)
        .agg(expr("max(old_value) AS old_value"), expr("max(new_value) AS new_value"))
        .filter("old_value IS DISTINCT FROM new_value")
    )


def find_similar_mods(
    work_items: DataFrame,
    headers: DataFrame,
    threshold: float = 0.8,
    min_names: int = 3,
) -> DataFrame:
    """Find all pairs of mods from different tasks whose work names have a Jaccard similarity of at least ``threshold``.

    A mod's scope is its set of work names. Identical scopes are deduplicated before the similarity join, and only the
    matching scope pairs are expanded back into workbook pairs.
    """
    if min_names < 2:
        raise ValueError("a scope needs at least two names")
    names = materialize(
        work_items.selectExpr("workbook_id", "work_name AS member").dropna().distinct()
    )
    tasks = headers.filter("status = 'ok'").selectExpr(
        "workbook_id", "proj_no || '-' || task_no AS task"
    )
    mods = (
        names.withColumn("hashes", member_hash("member"))
        .groupBy("workbook_id")
        .agg(expr("count(*) AS size"), set_digest("hashes").alias("digest"))
        .filter(f"size >= {min_names}")
        .join(tasks, "workbook_id")
    )
    scopes = mods.groupBy("size", "digest").agg(
        expr("min(workbook_id) AS set_id"),
        expr(
            "IF(min(task) = max(task), min(task), 'scope ' || min(workbook_id)) AS owner"
        ),
    )
    mods = materialize(lookup(mods, scopes, ["size", "digest"]).drop("digest"))

    canonical_mods = mods.filter("workbook_id = set_id")
    similar_pairs = find_similar_sets(
        lookup(names, canonical_mods.drop("task"), "workbook_id").drop("workbook_id"),
        threshold,
    )
    exact_pairs = canonical_mods.filter("owner != task").selectExpr(
        "set_id", "set_id", "size", "1D"
    )
    return _expand_to_workbook_pairs(
        materialize(similar_pairs.union(exact_pairs)), mods
    )


def _expand_to_workbook_pairs(scope_pairs: DataFrame, mods: DataFrame) -> DataFrame:
    """Expand scope pairs into workbook pairs, filtering by task first so same-task workbooks are never paired."""
    left_mods = mods.selectExpr(
        "set_id AS set_a", "task AS task_a", "workbook_id AS one"
    )
    right_mods = mods.selectExpr(
        "set_id AS set_b", "task AS task_b", "workbook_id AS other"
    )
    pairs = tiled_join(scope_pairs, left_mods, ["set_a"])
    pairs = tiled_join(pairs, right_mods.drop("other").distinct(), ["set_b"])
    pairs = materialize(
        pairs.filter("IF(set_a = set_b, task_a < task_b, task_a != task_b)")
    )
    return tiled_join(pairs, right_mods, ["set_b", "task_b"]).selectExpr(
        "least(one, other) AS workbook_a",
        "greatest(one, other) AS workbook_b",
        "n_shared",
        "similarity",
    )
