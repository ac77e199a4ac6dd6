"""Copy a whole store from or to a relational budget database.

The store keeps all three item types in one table, and their costs in another. A database with foreign keys needs a
table per type, so these tables are split by item type on export and unioned on import.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from sheetledger.schemas import STORE_TABLES, parse_column_types
from sheetledger.sources.database import Database
from sheetledger.sources.filesystem import Location
from sheetledger.sources.store import Store


@dataclass(frozen=True)
class TableMapping:
    """Maps the database table ``name`` to the store's ``table``, optionally filtered to one ``item_type``."""

    name: str
    table: str
    item_type: str | None = None
    # Maps store column names to database column names, where they differ.
    renamed: Mapping[str, str] = field(default_factory=dict)

    def rows_from(self, store: Store) -> DataFrame:
        df = store.read(self.table)
        if self.item_type:
            df = df.filter(col("item_type") == self.item_type).drop("item_type")
        return df.withColumnsRenamed(self.renamed)

    def read(self, database: Database) -> DataFrame:
        column_types = parse_column_types(STORE_TABLES[self.table])
        if self.item_type:
            del column_types["item_type"]
        db_columns = [self.renamed.get(column, column) for column in column_types]
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in zip(db_columns, column_types.values())
        )
        df = database.read(self.name, schema, split_by=db_columns[0]).toDF(
            *column_types
        )
        return df.withColumn("item_type", lit(self.item_type)) if self.item_type else df


# In dependency order: each table follows the tables that its foreign keys reference.
TABLE_MAPPINGS = (
    TableMapping("info.company_classes", "company_classes"),
    TableMapping("info.companies", "companies"),
    TableMapping("info.files", "stored_files"),
    TableMapping("info.staff", "staff_rates"),
    TableMapping("project.tasks", "project_tasks"),
    TableMapping("project.subtasks", "project_subtasks"),
    TableMapping(
        'project."work"',
        "project_items",
        "work",
        {"item_id": "work_id", "item_no": "work_no"},
    ),
    TableMapping(
        "project.travel",
        "project_items",
        "travel",
        {"item_id": "travel_id", "item_no": "travel_no"},
    ),
    TableMapping(
        "project.expenses",
        "project_items",
        "expense",
        {"item_id": "expense_id", "item_no": "expense_no"},
    ),
    TableMapping(
        "project.deliverables",
        "deliverables",
        renamed={"item_id": "id", "item_type": "type"},
    ),
    TableMapping("budget.events", "budget_events"),
    TableMapping(
        "budget.labor",
        "budget_costs",
        "work",
        {"cost_id": "labor_id", "item_id": "work_id"},
    ),
    TableMapping(
        "budget.trips",
        "budget_costs",
        "travel",
        {"cost_id": "trip_id", "item_id": "travel_id"},
    ),
    TableMapping(
        "budget.purchases",
        "budget_costs",
        "expense",
        {"cost_id": "purchase_id", "item_id": "expense_id"},
    ),
)


def export_to_database(
    store: Store, database: Database, mappings: Sequence[TableMapping] = TABLE_MAPPINGS
) -> dict[str, DataFrame]:
    """Append the store to the database's existing tables, and return the rejected rows by table.

    Where the ids are primary keys, a second export inserts only new rows. Items and costs whose type has no mapped
    table are returned as rejected under the name of the store's table.
    """
    rejected = {
        mapping.name: database.append(mapping.rows_from(store), mapping.name)
        for mapping in mappings
    }
    for table in dict.fromkeys(
        mapping.table for mapping in mappings if mapping.item_type
    ):
        mapped_types = [
            mapping.item_type for mapping in mappings if mapping.table == table
        ]
        unmapped_rows = store.read(table).filter(~col("item_type").isin(mapped_types))
        rejected[table] = unmapped_rows.withColumn(
            "refusal", lit("no table for this item type")
        )
    return rejected


def import_from_database(
    database: Database,
    location: Location,
    mappings: Sequence[TableMapping] = TABLE_MAPPINGS,
) -> Store:
    """Create a store from the database's tables.

    Ids are preserved, unless the cost tables use separate sequences and their ids collide. Cost ids are then
    interleaved to make them unique, which is safe because no foreign key references a cost.
    """
    dfs_by_table: dict[str, list[DataFrame]] = {}
    for mapping in mappings:
        dfs_by_table.setdefault(mapping.table, []).append(mapping.read(database))
    cost_dfs = dfs_by_table.get("budget_costs", [])
    if (
        cost_dfs
        and not _union_by_name(cost_dfs)
        .groupBy("cost_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        dfs_by_table["budget_costs"] = [
            df.withColumn("cost_id", expr(f"{len(cost_dfs)} * cost_id + {offset}"))
            for offset, df in enumerate(cost_dfs)
        ]
    return Store.create(
        database.spark,
        location,
        **{table: _union_by_name(dfs) for table, dfs in dfs_by_table.items()},
    )


def _union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
