"""Compare consecutive versions of a list, such as a company's rate sheets or a task's modifications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sheetledger.operators.joins import lookup


def compare_versions(
    entries: DataFrame,
    versions: DataFrame,
    group_cols: Sequence[str],
    version_col: str,
    prev_col: str,
    keys: Sequence[str],
) -> DataFrame:
    """Full outer join each version's entries to those of the previous version.

    ``entries`` has one row per ``group_cols``, ``version_col`` and ``keys``. ``versions`` has ``group_cols``,
    ``version_col`` and the previous version in ``prev_col``. First versions have a null ``prev_col`` and produce no
    rows. Every other column of ``entries`` is returned as ``old_<column>`` and ``new_<column>``, with nulls on the side
    where the key is missing.
    """
    value_cols = [
        column
        for column in entries.columns
        if column not in (*group_cols, version_col, *keys)
    ]
    versions = versions.filter(f"{prev_col} IS NOT NULL").select(
        *group_cols, version_col, prev_col
    )
    join_keys = [*group_cols, version_col, prev_col, *keys]

    def select_entries(prefix: str, join_col: str) -> DataFrame:
        matched = lookup(
            entries.withColumnRenamed(version_col, join_col),
            versions,
            [*group_cols, join_col],
        )
        return matched.selectExpr(
            *join_keys, *(f"{column} AS {prefix}_{column}" for column in value_cols)
        )

    return select_entries("old", prev_col).join(
        select_entries("new", version_col), join_keys, "full"
    )
