import hashlib
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from sheetledger.definitions import load_sql_definition
from sheetledger.llm import queries
from sheetledger.llm.exact_dedup import (
    HASH_BASE,
    HASH_MODULUS,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_text,
)

ROWS = EDGE_CASE_ROWS + [
    (10, LONG_TEXT),
    (11, LONG_TEXT[:-1] + "!"),
    (12, generate_text(1).upper()),
    (12, generate_text(1).upper()),
]
DIGEST_EXPR = "sha2(coalesce(text, ''), 256) AS text_sha256"


def sql_reference_result(table: pa.Table) -> Counter:
    return Counter(
        duckdb.connect()
        .register("documents", table)
        .sql(load_sql_definition("exact_copies"))
        .fetchall()
    )


def python_reference_result(rows: list[tuple]) -> Counter:
    expected = Counter()
    for text in {text or "" for _, text in rows}:
        ids = [doc_id for doc_id, other in rows if (other or "") == text]
        canonical_id, *duplicate_ids = sorted(
            ids, key=lambda doc_id: (doc_id is not None, doc_id), reverse=True
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected[canonical_id, canonical_id, len(ids), True, digest] += 1
        expected.update(
            (doc_id, canonical_id, len(ids), False, digest) for doc_id in duplicate_ids
        )
    return expected


def test_sample_matches_sql_reference(spark, sample_folder):
    expected = sql_reference_result(pq.read_table(f"{sample_folder}/documents.parquet"))
    assert collect_multiset(queries.exact_copies(spark, sample_folder)) == expected


@pytest.mark.parametrize("chunk_bytes", [7, 4096])
def test_chunked_hash_matches_full_text_polynomial_hash(spark, chunk_bytes):
    texts = ["", "é😀" * 9, generate_text(1), "x" * 14]
    fingerprints_df = compute_fingerprints(
        documents(spark, [*enumerate(texts)] * 2), chunk_bytes
    )
    expected_hashes = [
        sum(byte * HASH_BASE**i for i, byte in enumerate(text.encode())) % HASH_MODULUS
        for text in texts
    ]
    assert collect_multiset(
        fingerprints_df, "key.doc_id", "fingerprint.polynomial"
    ) == Counter(enumerate(expected_hashes))


@pytest.mark.parametrize(
    "modulus", [HASH_MODULUS, 1], ids=["no collisions", "equal lengths collide"]
)
def test_edge_case_rows(spark, large_input_plans, modulus):
    rows = ROWS + [
        (20 + n, "ab"[n % 2] + "c" * 2000 + "de"[n % 3 % 2]) for n in range(12)
    ]
    result_df = find_exact_duplicates(
        documents(spark, rows), [expr(DIGEST_EXPR)], chunk_bytes=1000, modulus=modulus
    )
    assert (
        collect_multiset(result_df)
        == sql_reference_result(pa.table(list(zip(*rows)), ["doc_id", "text"]))
        == python_reference_result(rows)
    )


def test_texts_are_filtered_before_comparison_shuffle(
    spark, large_input_plans, written
):
    find_exact_duplicates(documents(spark, ROWS))
    (comparison_df,) = [df for df in written if "differs" in df.columns]
    plan = comparison_df._jdf.queryExecution().executedPlan().toString()
    join_subplan = plan.partition("SortMergeJoin")[2].partition("Generate inline")[0]
    assert join_subplan.rindex("Exchange hashpartitioning") < join_subplan.index(
        "BroadcastHashJoin"
    )
    assert "ShuffledHashJoin" not in plan


def test_keeps_one_row_per_distinct_text(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [2, 3, 3, None, 6, 7, 8, 10, 11, 12]
    )


def test_empty_input(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
