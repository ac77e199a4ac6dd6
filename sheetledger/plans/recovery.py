"""Reprocess quarantined costs once their company names are corrected, without rereading the workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from sheetledger.extract.mods import LINE_KEY
from sheetledger.operators.joins import lookup, hint_sort_merge_if_large
from sheetledger.operators.ordered import add_running_sums_and_lags
from sheetledger.schemas import ITEM_KEY, MOD_KEY
from sheetledger.sources.filesystem import Location
from sheetledger.sources.scratch import materialize, scratch_scope
from sheetledger.sources.store import Store

CORRECTIONS_SCHEMA = "company string, company_id bigint"


def recover_costs(corrections: DataFrame, store: Store | Location) -> None:
    """Load costs rejected as ``unknown_company`` whose ``company`` value exactly matches a correction.

    Each cost is added to its original item and event and released from quarantine in a single load, so reruns are
    idempotent. Corrections that map a name to conflicting ids, or to an id missing from the master list, are ignored.
    """
    store = Store.open(corrections.sparkSession, store)
    company_mapping = (
        corrections.groupBy("company")
        .agg(
            expr(
                "IF(min(company_id) = max(company_id), min(company_id), NULL) AS company_id"
            )
        )
        .join(store.read("companies").hint("merge"), "company_id", "semi")
    )
    with scratch_scope():
        load = store.begin_load()
        corrected = lookup(
            _read_unknown_company_costs(store), company_mapping.hint("merge"), "company"
        ).withColumn("n", lit(1))
        numbered = add_running_sums_and_lags(
            corrected, ["reason"], [*ITEM_KEY, "company"], sums=["n"]
        )
        costs = materialize(
            numbered.selectExpr(
                "*", f"{load.first_free_id()}L + running_n - 1 AS cost_id"
            )
        )
        if not costs.isEmpty():
            load.stage(budget_costs=costs, recovered_costs=costs)
            load.commit()


def recovery_report(store: Store) -> DataFrame:
    """Report every cost ever rejected as ``unknown_company`` as either ``still_rejected`` or ``recovered``.

    Recovered costs include the company, mod and item they are stored under.
    """
    costs = hint_sort_merge_if_large(store.read("budget_costs").drop("cost"))
    recovered = store.read("recovered_costs").drop(*ITEM_KEY).join(costs, "cost_id")
    recovered = lookup(
        recovered, hint_sort_merge_if_large(store.read("budget_events")), "event_id"
    )
    recovered = lookup(
        recovered, hint_sort_merge_if_large(store.read("project_items")), ITEM_KEY
    ).selectExpr(
        *LINE_KEY,
        "company",
        "cost",
        "'recovered' AS status",
        "company_id",
        *MOD_KEY,
        "item_no",
    )
    unresolved = _read_unknown_company_costs(store).selectExpr(
        *LINE_KEY, "company", "cost", "'still_rejected' AS status"
    )
    return recovered.unionByName(unresolved, allowMissingColumns=True)


def _read_unknown_company_costs(store: Store) -> DataFrame:
    """Read costs quarantined as ``unknown_company``, excluding those from replaced mods."""
    rejected = store.read("quarantine").filter(
        "reason = 'unknown_company' AND item_type IS NOT NULL"
    )
    replaced = hint_sort_merge_if_large(
        store.read("replaced_budget_events").select("event_id")
    )
    return lookup(rejected, replaced, "event_id", "anti")
