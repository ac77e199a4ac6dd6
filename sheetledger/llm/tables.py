"""DataFrame helpers for document keys, deduplication and size-bounded training samples."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    inline,
    lit,
    min_by,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from sheetledger.operators.joins import lookup
from sheetledger.session import changed_settings
from sheetledger.sources.scratch import materialize


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory and clean up its upstream shuffle files immediately."""
    with changed_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows)


def text_or_empty() -> Column:
    return coalesce("text", lit("")).alias("text")


def document_key() -> Column:
    """Build a non-null ``key`` from the document id and a hash that distinguishes texts sharing that id."""
    return struct("doc_id", xxhash64(text_or_empty()).alias("variant")).alias("key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``key`` and ``text`` for exploding. Without the generator, Spark rehashes the text per exploded row."""
    return docs.select(inline(array(struct(document_key(), text_or_empty()))))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``key`` and nest the input columns in ``row`` to avoid name collisions with operator columns."""
    return docs.select(document_key(), struct("*").alias("row"))


def deduplicate_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per ``key`` in ``keys_df``, breaking ties by a hash of the non-text columns.

    A single aggregation both deduplicates the rows and matches them to the keys, so the texts are shuffled only once.
    """
    ranked_df = select_keyed_rows(docs).withColumn(
        "rank", xxhash64(to_json(col("row").dropFields("text")))
    )
    return (
        ranked_df.unionByName(
            keys_df.selectExpr("key", "true AS wanted"), allowMissingColumns=True
        )
        .groupBy("key")
        .agg(min_by("row", "rank").alias("row"), F.max("wanted").alias("wanted"))
        .filter("wanted AND row IS NOT NULL")
        .select("row.*")
    )


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False,
) -> DataFrame:
    """Sample the full ``text``, ``label`` and ``draw`` of up to ``max_rows`` documents and ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``label``. Null ids, null labels and ids with conflicting labels are ignored, and
    duplicate texts count once. Rows with the lowest ``draw``, a hash of the id, are selected, so the sample is
    independent of partitioning. If ``balanced``, rare labels get as many rows as common ones, where available.
    """
    labels_df = (
        labels.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .filter("label = other")
        .join(docs.select("doc_id").distinct(), "doc_id")
        .selectExpr(
            "doc_id",
            "label",
            "double(shiftrightunsigned(xxhash64(doc_id), 11)) AS draw",
        )
    )
    if balanced:
        labels_df = lookup(
            labels_df, labels_df.groupBy("label").count(), "label"
        ).withColumn("draw", expr("draw * count"))
    sampled_labels_df = (
        labels_df.select("doc_id", "label", "draw").orderBy("draw").limit(max_rows)
    )
    sample_df = checkpoint(
        docs.select("doc_id", text_or_empty())
        .join(broadcast(sampled_labels_df), "doc_id")
        .filter(octet_length("text") <= max_bytes)
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text", "label")
        .agg(F.min("draw").alias("draw"))
    )
    sizes = (
        sample_df.selectExpr("draw", "octet_length(text) AS size")
        .toArrow()
        .sort_by("draw")
    )
    cutoff = int(
        np.searchsorted(np.cumsum(sizes["size"].to_numpy()), max_bytes, "right")
    )
    return (
        sample_df
        if cutoff == len(sizes)
        else sample_df.filter(col("draw") < sizes["draw"][cutoff].as_py())
    )
