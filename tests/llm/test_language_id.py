import base64
import random

import numpy as np
import pyarrow as pa
import pytest

from sheetledger.llm import queries
from sheetledger.llm.language_id import (
    NGRAM_HASH_BITS,
    MAX_NGRAM_ORDER,
    LanguageModel,
    fit_languages,
    identify_languages,
    filter_languages,
    compute_spectra,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    documents,
    labels,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    languages = ["en"] * 80 + ["de"] * 30 + ["ru"] * 4
    docs_df = documents(
        spark,
        [
            (100 + n, generate_text(n, 5 + n % 60, lang))
            for n, lang in enumerate(languages)
        ]
        + EDGE_CASE_ROWS,
    )
    labels_df = labels(
        spark,
        [*enumerate(languages, 100), (5, "xx"), (6, "xx"), (1, None), (None, "de")],
        "string",
    )
    return fit_languages(docs_df, labels_df, max_rows=70, n_landmarks=18)


def test_kernel_counts_shared_ngrams():
    def extract_ngrams(text):
        return {
            f" {text} "[i : i + n]
            for i in range(len(text) + 1)
            for n in range(1, MAX_NGRAM_ORDER + 1)
        }

    texts = ["banana", "", "bandana", "a", "", "нан на"]
    spectra = compute_spectra(pa.array([text.upper() for text in texts]))
    assert (spectra @ spectra.T).tolist() == [
        [len(extract_ngrams(left) & extract_ngrams(right)) for right in texts]
        for left in texts
    ]


def test_spectrum_is_independent_of_other_texts_in_batch():
    texts = ["ab", LONG_TEXT[:65530], "", "xyz", LONG_TEXT[:70000] + " щ"]
    assert np.array_equal(
        compute_spectra(pa.array(texts)),
        np.vstack([compute_spectra(pa.array([text])) for text in texts]),
    )


def test_learns_rare_languages(model):
    expected = [lang for lang in SYLLABLES for _ in range(10)]
    predictions = model.predict(
        pa.array([generate_text(900 + n, 8, lang) for n, lang in enumerate(expected)])
    )
    assert (
        model.languages == ["de", "en", "ru"]
        and predictions.field("lang_pred").to_pylist() == expected
    )


@pytest.mark.parametrize("lang", ["en", "de"])
def test_predicts_dominant_language_for_long_text(model, lang):
    text = generate_text(5, 300_000, lang)
    noise = base64.b64encode(random.Random(0).randbytes(75_000)).decode()
    texts = [
        text[:3000],
        text + noise,
        generate_text(6, 2000, "ru") + text,
        "0 1 " * 100_000 + text[:20_000],
    ]
    short_pred, *long_preds = model.predict(pa.array(texts)).to_pylist()
    assert all(
        pred["lang_pred"] == lang and pred["score"] > 0.85 * short_pred["score"]
        for pred in long_preds
    )


def test_ties_resolve_to_first_language():
    uniform_model = LanguageModel(
        ["de", "en"], np.ones((1 << NGRAM_HASH_BITS, 2), np.float32)
    )
    assert uniform_model.predict(pa.array(["words"])).field(
        "lang_pred"
    ).to_pylist() == ["de"]


def test_held_out_documents_are_classified(spark, sample_folder):
    docs_df = queries.read_table(spark, sample_folder, "documents")
    predictions = (
        queries.language_predictions(spark, sample_folder)
        .join(docs_df.select("doc_id", "lang"), "doc_id")
        .toPandas()
    )
    assert len(predictions) == docs_df.count() and predictions.score.between(0, 1).all()
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() >= 0.98


def test_filters_out_text_in_unknown_script(spark, model):
    docs_df = documents(
        spark,
        [(1, "καλημέρα σας φίλοι μου πώς είστε σήμερα"), (2, generate_text(77, 6))],
    )
    assert [row.doc_id for row in filter_languages(docs_df, model).collect()] == [2]


def test_edge_case_rows(spark, model):
    rows = EDGE_CASE_ROWS + [(20, "123 ?! ½"), (21, generate_text(0, 30, "de"))]
    docs_df = documents(spark, rows)
    predictions = (
        identify_languages(docs_df, model)
        .select("doc_id", "lang_pred", "score")
        .collect()
    )
    assert [row.doc_id for row in predictions] == [doc_id for doc_id, _ in rows]
    assert [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ] == [(n, 0) for n in (5, 6, 7, None, 20)]
    assert filter_languages(docs_df, model, min_score=0).count() == len(rows) - 5
    assert (
        filter_languages(docs_df, model, ["de"], min_score=0.8).collect()
        == docs_df.where("doc_id = 21").collect()
    )


def test_empty_training_set(spark):
    empty_df = documents(spark, [])
    model = fit_languages(empty_df, labels(spark, [], "string"))
    assert identify_languages(empty_df, model).collect() == []
    assert model.predict(pa.array(["words"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]


def test_predictions_match_ridge_regression_on_ngram_sets(spark):
    def kernel(left_texts, right_texts):
        def extract_ngrams(text):
            return {
                f" {text} "[i : i + n]
                for i in range(len(text) + 1)
                for n in range(1, MAX_NGRAM_ORDER + 1)
            }

        left_sets, right_sets = (
            [extract_ngrams(text.replace("ß", "s")) for text in texts]
            for texts in (left_texts, right_texts)
        )
        return np.array(
            [
                [
                    len(left & right) / (len(left) * len(right)) ** 0.5
                    for right in right_sets
                ]
                for left in left_sets
            ]
        )

    languages = sorted(SYLLABLES) * 5
    train_texts = [generate_text(n, 25, lang) for n, lang in enumerate(languages)]
    test_texts = [
        generate_text(50 + n, 3 + 2 * n, lang) for n, lang in enumerate(languages)
    ]
    dual_coefs = np.linalg.solve(
        kernel(train_texts, train_texts) + 0.05 * np.eye(15), np.tile(np.eye(3), (5, 1))
    )
    expected_scores = kernel(test_texts, train_texts) @ dual_coefs
    fitted_model = fit_languages(
        documents(spark, enumerate(train_texts)),
        labels(spark, enumerate(languages), "string"),
    )
    predictions = (
        identify_languages(documents(spark, enumerate(test_texts)), fitted_model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang_pred for row in predictions] == [
        languages[best_index] for best_index in expected_scores.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        expected_scores.max(axis=1).clip(0, 1), abs=0.02
    )
