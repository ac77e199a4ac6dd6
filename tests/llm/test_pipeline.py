from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, documents, generate_text

SCHEMA = "doc_id long, text string, lang string"
ITEM = generate_text(0, 40, "de")


def write_tables(spark, folder, rows):
    documents(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, ITEM)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rows = [
        (doc_id, text, None if doc_id == 3 else "en") for doc_id, text in EDGE_CASE_ROWS
    ]
    rows += [
        (20, generate_text(7, 3000), "en"),
        (21, generate_text(7, 3000).upper(), "en"),
        (22, f"{generate_text(8)} {ITEM}", "en"),
    ]
    folder = write_tables(
        spark, tmp_path, rows + [(23, generate_text(9, 50, "de"), "de")]
    )
    docs_df, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, folder).write.parquet(f"{folder}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{folder}/{name}")
        assert docs_df.schema == input_df.schema
        dropped_ids[name] = Counter(
            row.doc_id
            for row in (
                Counter(input_df.collect()) - Counter(docs_df.collect())
            ).elements()
        )
    assert dropped_ids == {
        "language_id": Counter([5, 6, 7, None]),
        "exact_dedup": Counter([1, 1, None]),
        "simhash_near_dedup": Counter([21]),
        "decontamination": Counter([22]),
    }
    first_pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, folder).filter(
        "piece = 0"
    )
    assert collect_multiset(first_pieces_df, "doc_id") == collect_multiset(
        docs_df, "doc_id"
    )


def test_language_filter_keeps_non_blank_texts_without_labels(spark, caplog):
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, documents(spark, [(*row, None) for row in EDGE_CASE_ROWS], SCHEMA), ""
    )
    assert collect_multiset(filtered_df, "doc_id", "text") == Counter(
        row for row in EDGE_CASE_ROWS if (row[1] or "").strip()
    )
    assert "no language was learned" in caplog.text


@pytest.mark.parametrize("n_documents", [0, 4])
def test_run_packs_remaining_documents(spark, tmp_path, n_documents):
    rows = [
        (1, generate_text(1), "en"),
        (2, generate_text(1), "en"),
        (3, ITEM, "de"),
        (4, "", "en"),
    ][:n_documents]
    packed = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows)).collect()
    assert [(row.doc_id, row.piece, row.offset) for row in packed] == [
        (2, 0, 0)
    ] * bool(rows)
