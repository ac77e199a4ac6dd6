"""Write a deduplicated copy of the store."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, struct

from sheetledger.operators.joins import lookup
from sheetledger.schemas import STORE_TABLES, AUDIT_TABLES
from sheetledger.sources.filesystem import Location
from sheetledger.sources.scratch import materialize, materialize_all, scratch_scope
from sheetledger.sources.store import Store

# Tables in which rows that differ only by ID are treated as duplicates.
TABLES_ALLOWING_DUPLICATES = ("staff_rates", "deliverables", "budget_costs")


def write_deduplicated_copy(
    spark: SparkSession, store: Store | Location, location: Location
) -> DataFrame:
    """Copy ``store`` to an empty ``location``, merging duplicates into the row with the lowest ID.

    Tasks are deduplicated by project and task number, and their subtasks are reparented. Subtasks are then deduplicated
    by task and subtask number, and their items are reparented. Tables in ``TABLES_ALLOWING_DUPLICATES`` are
    deduplicated on all columns except the ID, using null-safe equality.

    The copy stores the removed rows in ``merged_rows``. Its ``merge_log``, which is returned, lists each ``merged`` or
    ``moved`` row with its surviving row or new parent. Both tables cover this run only. The source is not modified.
    """
    source = Store.open(spark, store)
    inputs = {table: source.read(table) for table in STORE_TABLES | AUDIT_TABLES}
    with scratch_scope():
        dedup_keys = {"project_tasks": ["project_no", "task_no"]} | {
            table: inputs[table].columns[1:] for table in TABLES_ALLOWING_DUPLICATES
        }
        mappings = dict(
            zip(
                dedup_keys,
                materialize_all(
                    *(
                        _build_merge_mapping(inputs[table], keys)
                        for table, keys in dedup_keys.items()
                    )
                ),
            )
        )
        outputs = inputs | {
            "project_subtasks": _remap_parent_ids(
                inputs["project_subtasks"], mappings["project_tasks"]
            )
        }
        mappings["project_subtasks"] = materialize(
            _build_merge_mapping(outputs["project_subtasks"], ["task_id", "sub_no"])
        )
        outputs["project_items"] = _remap_parent_ids(
            inputs["project_items"], mappings["project_subtasks"]
        )
        outputs["recovered_costs"] = _remap_parent_ids(
            inputs["recovered_costs"], mappings["budget_costs"]
        )

        changes, removed = [], []
        for table, mapping in mappings.items():
            id_col = inputs[table].columns[0]
            outputs[table] = outputs[table].join(mapping, id_col, "anti")
            changes.append(
                mapping.selectExpr(
                    f"'{table}'", "NULL", id_col, "'merged'", "target_id"
                )
            )
            duplicates = inputs[table].join(mapping, id_col, "semi")
            removed.append(
                duplicates.selectExpr(f"'{table}'", id_col, "to_json(struct(*))")
            )
        subtasks = outputs["project_subtasks"].filter("moved")
        items = outputs["project_items"].filter("moved")
        changes.append(
            subtasks.selectExpr(
                "'project_subtasks'", "NULL", "sub_id", "'moved'", "task_id"
            )
        )
        changes.append(
            items.selectExpr(
                "'project_items'", "item_type", "item_id", "'moved'", "sub_id"
            )
        )
        for table, dfs in {"merge_log": changes, "merged_rows": removed}.items():
            outputs[table] = reduce(DataFrame.union, dfs).toDF(*inputs[table].columns)
        return Store.create(spark, location, source.n_buckets, **outputs).read(
            "merge_log"
        )


def _build_merge_mapping(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map the ID (first column) of each duplicate row to the ID of the surviving row, returned as ``target_id``."""
    id_col = df.columns[0]
    keyed = df.select(id_col, struct(*keys).alias("entry"))
    duplicates = (
        keyed.groupBy("entry")
        .agg(F.min(id_col).alias("target_id"), count("*").alias("n"))
        .filter("n > 1")
    )
    return (
        lookup(keyed, duplicates, "entry")
        .filter(f"{id_col} != target_id")
        .select(id_col, "target_id")
    )


def _remap_parent_ids(children: DataFrame, mapping: DataFrame) -> DataFrame:
    """Remap the foreign key in ``children`` to the surviving parent IDs and flag changed rows as ``moved``."""
    fk_col = mapping.columns[0]
    joined = lookup(children, mapping, fk_col, "left").withColumn(
        fk_col, coalesce("target_id", fk_col)
    )
    return joined.selectExpr(*children.columns, "target_id IS NOT NULL AS moved")
