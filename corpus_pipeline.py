"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage but the last
only filters rows. Stages accept nulls in any column, duplicate rows and extra columns, and return no rows for empty
input. Each text is read in full by a single task, regardless of its length.
"""

from pyspark.sql import DataFrame, SparkSession

from sheetledger.llm.decontamination import drop_contaminated
from sheetledger.llm.exact_dedup import drop_exact_duplicates
from sheetledger.llm.language_id import fit_languages, filter_languages
from sheetledger.llm.queries import (
    MAX_DIFFERING_BITS,
    SHINGLE_WORDS,
    packing_plan,
    read_table,
)
from sheetledger.llm.simhash import drop_near_duplicates
from sheetledger.llm.tables import checkpoint
from sheetledger.sources.scratch import release, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the ``lang`` labels and drop texts that are null, have no letters or match no language.

    If no row has a ``lang`` label, as in a raw crawl, every text containing a letter is kept.
    """
    return filter_languages(
        docs, fit_languages(docs, docs.selectExpr("doc_id", "lang AS label"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the highest ID per text."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping one row with the lowest ID per SimHash cluster."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DIFFERING_BITS)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, after which the
    upstream intermediate results are released.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoints = []
    for _, stage in STAGES:
        with scratch_scope() as scope:
            docs = scope.keep(checkpoint(stage(spark, docs, sf_dir)))
        release(*previous_checkpoints)
        previous_checkpoints = [docs]
    return docs
