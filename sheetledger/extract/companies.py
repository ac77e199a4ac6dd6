"""Resolve company names in workbooks against the manually maintained master list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetledger.operators.joins import lookup, hint_sort_merge_if_large


def resolve_companies(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``company_id`` and ``company_abrv`` where ``company`` exactly matches a single master list name.

    Otherwise both are null and ``company_fault`` is ``unknown_company`` or ``ambiguous_company``. The master list
    is aggregated to one row per name first, so duplicate names cannot fan out the join.
    """
    by_name = companies.groupBy(expr("name AS company")).agg(
        expr("count(*) AS n_listed"),
        expr("IF(count(*) = 1, min(company_id), NULL) AS company_id"),
        expr("IF(count(*) = 1, min(abrv), NULL) AS company_abrv"),
    )
    error = expr(
        "CASE WHEN n_listed IS NULL THEN 'unknown_company' WHEN n_listed > 1 THEN 'ambiguous_company' END"
    )
    resolved = lookup(
        df, hint_sort_merge_if_large(by_name, companies.count()), "company", "left"
    )
    return resolved.withColumn("company_fault", error).drop("n_listed")
