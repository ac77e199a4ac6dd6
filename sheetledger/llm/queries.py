"""Run operators with production settings on a folder's ``documents``, ``labels``, ``benchmark`` and ``pages``."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from sheetledger.llm.decontamination import flag_contamination
from sheetledger.llm.exact_dedup import find_exact_duplicates
from sheetledger.llm.language_id import fit_languages, identify_languages
from sheetledger.llm.language_model import compute_backoff_scores
from sheetledger.llm.line_dedup import dedup_lines
from sheetledger.llm.packing import pack_pieces
from sheetledger.llm.quality import fit_quality, score_quality
from sheetledger.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from sheetledger.llm.simhash import find_near_duplicates
from sheetledger.llm.tables import text_or_empty
from sheetledger.llm.tokenization import tokenize_and_chunk
from sheetledger.llm.toxicity import fit_toxicity, score_toxicity
from sheetledger.llm.url_filter import (
    ALLOW,
    BLOCK,
    RuleList,
    classify_urls,
    build_domain_blocklist,
)

DECISION_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_DIFFERING_BITS = 3, 2
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_ID = 0
URL_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality. Labels for 20% of the documents are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(0, of=5)
    labels = (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "quality AS label")
    )
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id", held_out, "score", _predicted_label()
    )


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its connected component of near duplicates."""
    components_df = find_near_duplicates(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return components_df.withColumn(
        "fingerprint", expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic. Labels for 25% of the documents are held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(2, of=4)
    labels = (
        read_table(spark, folder, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored_df.select(
        "doc_id", held_out, "score", _predicted_label(), size("hits").alias("n_hits")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's stupid-backoff score and perplexity, using trigram counts from all other documents."""
    return compute_backoff_scores(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's canonical copy and the number of documents with identical text."""
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    return find_exact_duplicates(read_table(spark, folder, "documents"), carry=[digest])


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on ``lang`` with 20% of the documents held out."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(0, of=5)
    model = fit_languages(
        docs, docs.filter(~held_out).selectExpr("doc_id", "lang AS label")
    )
    return identify_languages(docs, model).select(
        "doc_id", held_out, "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return the benchmark items found in each document, with their positions."""
    return flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove each document's lines that duplicate an earlier line, exactly or within an edit distance of two."""
    return dedup_lines(read_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per known secret pattern, a digest of those matches, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    known_kinds = [rule.kind for rule in SECRET_PATTERNS]
    return scan_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packing_plan(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Return the position of each chunk of ``docs`` in a training sequence, with a checksum of its token ids.

    The tokenizer is loaded from ``tokenizer_folder``, falling back to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = Path(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = tokenize_and_chunk(
        docs, tokenizer_file, SEQUENCE_LENGTH, END_ID, by_word=True
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents and pack them into sequences of 2048 tokens."""
    return packing_plan(read_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a domain blocklist built from the crawl."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = RuleList.build(
        spark.createDataFrame(list(URL_RULES.items()), "rule string, verdict string")
    )
    classified_df = classify_urls(
        pages, rules, RuleList.build(build_domain_blocklist(pages))
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict", "listed")


def _is_held_out(remainder: int, of: int) -> Column:
    """Derive ``held_out`` from a checksum of the id. A null id yields null, so it is also excluded from training."""
    return (crc32(col("doc_id").cast("string")) % of == remainder).alias("held_out")


def _predicted_label() -> Column:
    return (col("score") >= DECISION_THRESHOLD).cast("int").alias("predicted")
