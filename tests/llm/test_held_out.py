import zlib

import pytest

from sheetledger.llm import queries
from tests.llm.corpora import generate_text


@pytest.mark.parametrize(
    ("query", "remainder", "n_folds"),
    [
        (queries.quality_scores, 0, 5),
        (queries.toxicity_scores, 2, 4),
        (queries.language_predictions, 0, 5),
    ],
)
def test_held_out_labels_do_not_affect_scores(
    spark, tmp_path, query, remainder, n_folds
):
    held_out_ids = {
        doc_id
        for doc_id in range(80)
        if zlib.crc32(str(doc_id).encode()) % n_folds == remainder
    }

    def compute_scores(folder, flipped_ids):
        label_by_id = {
            doc_id: doc_id % 2 ^ (doc_id in flipped_ids) for doc_id in range(80)
        }
        docs = [
            (
                doc_id,
                generate_text(doc_id, 20, ["en", "de"][doc_id % 2]),
                ["en", "de"][label_by_id[doc_id]],
            )
            for doc_id in label_by_id
        ]
        labels = [(doc_id, label, label) for doc_id, label in label_by_id.items()]
        tables = {
            "documents": spark.createDataFrame(
                docs, "doc_id long, text string, lang string"
            ),
            "labels": spark.createDataFrame(
                labels, "doc_id long, quality int, toxic int"
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{folder}/{name}.parquet")
        return query(spark, str(folder)).orderBy("doc_id").collect()

    baseline = compute_scores(tmp_path / "honest", flipped_ids=())
    assert {row.doc_id for row in baseline if row.held_out} == held_out_ids
    assert compute_scores(tmp_path / "flipped", flipped_ids=held_out_ids) == baseline
