"""Fuzzy matching for company and staff name variants that exact matching in the loads and reports misses."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetledger.extract.labor import LaborSheets
from sheetledger.extract.mods import extract_expense_lines, extract_travel_lines
from sheetledger.extract.rates import extract_rate_headers
from sheetledger.functions.amounts import stable_sum
from sheetledger.functions.text import normalize_text
from sheetledger.layout import MOD_LAYOUT, RATE_LAYOUT, ModLayout, RateLayout
from sheetledger.operators.components import connected_components
from sheetledger.operators.edit_distance import (
    find_fuzzy_matches,
    find_single_edit_edges,
)
from sheetledger.operators.joins import get_first_per_key, lookup
from sheetledger.sources.scratch import materialize, materialize_all


def extract_company_mentions(
    cells: DataFrame,
    mod_layout: ModLayout = MOD_LAYOUT,
    rate_layout: RateLayout = RATE_LAYOUT,
) -> DataFrame:
    """Return one row per non-null ``company`` in the staff columns, travel and expense lines, and rate-sheet headers."""
    sources = [
        LaborSheets.from_cells(cells, mod_layout).roster,
        extract_travel_lines(cells, mod_layout),
        extract_expense_lines(cells, mod_layout),
        extract_rate_headers(cells, rate_layout),
    ]
    return reduce(
        DataFrame.union, (source.select("company") for source in sources)
    ).dropna()


def suggest_companies(
    names: DataFrame, companies: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Add the closest master company by edit distance for each ``company``, or nulls if none is within ``max_edits``.

    Case and whitespace are normalized before matching. Ties are broken by the lowest company ID.
    """
    targets = companies.filter("name IS NOT NULL").select(
        normalize_text("name").alias("target"), "company_id", "name"
    )
    probes, targets = materialize_all(
        names.withColumn("probe", normalize_text("company")),
        get_first_per_key(targets, ["target"], ["company_id"]),
    )
    matches = find_fuzzy_matches(
        probes.selectExpr("probe AS text").distinct(),
        targets.selectExpr("target AS text"),
        max_edits,
    )
    # Use sort-merge joins: both sides grow with the number of names, so a broadcast would cost memory and save little.
    best_matches = get_first_per_key(
        lookup(matches, targets.hint("merge"), "target"),
        ["probe"],
        ["distance", "company_id"],
    )
    return lookup(probes, best_matches.hint("merge"), "probe", "left").selectExpr(
        *names.columns,
        "company_id AS suggested_company_id",
        "name AS suggested_name",
        "distance"
    )


def company_name_suggestions(
    mentions: DataFrame, companies: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return company names that have no exact match in the master list, with mention counts and suggested matches."""
    mention_counts = mentions.groupBy("company").agg(expr("count(*) AS n_uses"))
    master_names = companies.selectExpr(
        "name AS company", "true AS is_listed"
    ).distinct()
    # Avoid an anti join: Spark would push it below the aggregation and repeat it for each source of mentions.
    unmatched = (
        mention_counts.join(master_names.hint("merge"), "company", "left")
        .filter("is_listed IS NULL")
        .drop("is_listed")
    )
    return suggest_companies(unmatched, companies, max_edits)


def recoverable_costs(
    quarantine: DataFrame, companies: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Sum the quarantined costs for each unknown company name, and suggest a master company.

    The totals show the cost impact of each misspelling, which helps prioritize correction requests to senders.
    """
    quarantined_costs = (
        quarantine.filter("reason = 'unknown_company' AND item_type IS NOT NULL")
        .groupBy("company")
        .agg(
            expr("count(*) AS n_costs"),
            expr("count(DISTINCT workbook_id) AS n_mods"),
            stable_sum("cost").alias("cost"),
        )
    )
    return suggest_companies(quarantined_costs, companies, max_edits)


def cluster_staff_names(rates: DataFrame) -> DataFrame:
    """Cluster each company's staff names into connected components, linking names that are one edit apart.

    Case and whitespace are normalized before matching. A cluster's ``canonical_name`` is its most frequent spelling,
    with ties going to the first in code point order.
    """
    names = materialize(
        rates.filter("company_id IS NOT NULL AND name IS NOT NULL")
        .groupBy("company_id", "name")
        .agg(expr("count(*) AS n_rows"))
        .withColumn("text", normalize_text("name"))
    )
    edges = find_single_edit_edges(
        names.select("company_id", "text").distinct(), ["company_id"]
    )
    components = connected_components(
        edges.selectExpr(
            "company_id || ' ' || probe AS one", "company_id || ' ' || target AS other"
        )
    )
    clustered = lookup(
        names.selectExpr("*", "company_id || ' ' || text AS node"),
        components,
        "node",
        "left",
    ).selectExpr("company_id", "name", "n_rows", "coalesce(component, node) AS person")
    cluster_stats = clustered.groupBy("person").agg(
        expr("min_by(name, struct(-n_rows, name)) AS canonical_name"),
        expr("count(*) AS group_size"),
    )
    return lookup(clustered, cluster_stats, "person").drop("person")
