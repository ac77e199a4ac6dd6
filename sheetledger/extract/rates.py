"""Extract headers, staff rates and level rates from company rate sheets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetledger.extract.companies import resolve_companies
from sheetledger.functions.cells import number
from sheetledger.functions.dates import extract_date_token, parse_short_date
from sheetledger.functions.text import extract_labelled_value, rate_file_name
from sheetledger.layout import RATE_LAYOUT, Block, RateLayout
from sheetledger.operators.sheets import read_region


def extract_rate_headers(
    cells: DataFrame, layout: RateLayout = RATE_LAYOUT
) -> DataFrame:
    """Extract one ``company`` and ``effect_date`` per rate sheet. Both are null if either cannot be parsed."""
    return (
        read_region(cells, layout.header)
        .withColumns(
            {
                "company": extract_labelled_value("sender"),
                "effect_date": extract_date_token("effective", 0),
            }
        )
        .withColumn("effect_date", parse_short_date("effect_date"))
        .selectExpr(
            "workbook_id",
            "IF(effect_date IS NULL, NULL, company) AS company",
            "IF(company IS NULL, NULL, effect_date) AS effect_date",
        )
    )


def resolve_rate_headers(
    cells: DataFrame, companies: DataFrame, layout: RateLayout = RATE_LAYOUT
) -> DataFrame:
    """Return one row per rate sheet, with its company resolved against the master list.

    ``status`` is ``bad_header``, ``unknown_company``, ``ambiguous_company`` or ``ok``. Only ``ok`` rows have a
    ``company_id`` and a canonical file name.
    """
    return resolve_companies(extract_rate_headers(cells, layout), companies).select(
        "workbook_id",
        expr(
            "IF(company IS NULL, 'bad_header', coalesce(company_fault, 'ok')) AS status"
        ),
        "company",
        "effect_date",
        "company_id",
        rate_file_name("company_abrv", "effect_date").alias("stored_file_name"),
    )


def extract_staff_rate_lines(
    cells: DataFrame, layout: RateLayout = RATE_LAYOUT
) -> DataFrame:
    """Extract each person's ``name``, ``level`` and ``rate``. Non-numeric rates become null."""
    return _extract_rate_lines(cells, layout.staff)


def extract_level_rates(
    cells: DataFrame, layout: RateLayout = RATE_LAYOUT
) -> DataFrame:
    """Extract the ``rate`` for each professional ``level``. Non-numeric rates become null."""
    return _extract_rate_lines(cells, layout.levels)


def _extract_rate_lines(cells: DataFrame, block: Block) -> DataFrame:
    return (
        read_region(cells, block)
        .dropna(subset=list(block.columns))
        .withColumn("rate", number("rate"))
    )
