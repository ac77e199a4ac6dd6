import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import xxhash

from sheetledger.llm import queries
from sheetledger.llm.logistic import fit_logistic
from sheetledger.llm.quality import (
    FEATURE_BITS,
    NUM_FOLDS,
    SHAPE_RULES,
    dual_coordinate_descent,
    fit_quality,
    log_count_ratios,
    ngram_indicators,
    score_quality,
)
from sheetledger.llm.tables import sample_labelled_docs
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    labels,
    generate_text,
)


def test_held_out_documents_are_classified(spark, sample_folder):
    labels_df = queries.read_table(spark, sample_folder, "labels")
    scored = (
        queries.quality_scores(spark, sample_folder)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    held_out = scored[scored.held_out & scored.quality.notna()]
    assert len(scored) == queries.read_table(spark, sample_folder, "documents").count()
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9


def test_coordinate_descent_minimises_hinge_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(80, 4))
    targets = np.sign(features @ [1, -2, 0, 1] + rng.normal(size=80))
    weights, bias = dual_coordinate_descent(
        [np.arange(4)] * 80, features, targets, 4, cost=0.5, tolerance=1e-4
    )

    def loss(params):
        return (
            params @ params / 2
            + 0.5
            * np.maximum(0, 1 - targets * (features @ params[:4] + params[4])).sum()
        )

    solution = np.append(weights, bias)
    assert all(
        loss(solution) <= loss(solution + step) + 1e-3
        for step in rng.normal(scale=0.03, size=(500, 5))
    )


def test_log_count_ratios_favour_class_containing_ngram():
    ratios = log_count_ratios(
        np.array([[0, 1], [0, 1], [1, 2], [1, 2]]), np.array([True, True, False, False])
    )
    assert ratios[:3] == pytest.approx([np.log(3), 0, -np.log(3)])


def test_ngrams_are_independent_of_other_texts_in_batch():
    texts = [
        "a b a b a b",
        "",
        "a b",
        generate_text(1),
        "b",
        "a b c a b c",
        generate_text(1),
    ]
    assert ngram_indicators(pa.array(texts)).to_pylist() == [
        ngram_indicators(pa.array([t]))[0].as_py() for t in texts
    ]


def test_sampling_respects_limits_and_skips_invalid_labels(spark):
    docs_df = documents(
        spark,
        [(n, f"text {n:05}") for n in range(50)] + [(None, "no id"), (3, "text 00003")],
    )
    invalid_labels = [(None, 1), (0, None), (1, 0), (1, 1), (99, 1)]
    assert collect_multiset(
        sample_labelled_docs(
            docs_df, labels(spark, invalid_labels + [(3, 1)] * 2), 9, 999
        ),
        "text",
    ) == {("text 00003",): 1}
    all_labels_df = labels(spark, [(n, int(n < 3)) for n in range(50)])
    assert sample_labelled_docs(docs_df, all_labels_df, 20, 75).count() == 7
    assert collect_multiset(
        sample_labelled_docs(docs_df, all_labels_df, 20, 999, balanced=True), "label"
    ) == {(1,): 3, (0,): 17}


def test_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = fit_quality(
        docs_df,
        labels(spark, [(1, 1), (3, 1), (5, 0), (8, 0), (-9, 1), (None, 0), (2, None)]),
    )
    scored = score_quality(docs_df, model).select("doc_id", "score").collect()
    assert [row.doc_id for row in scored] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 < row.score < 1 for row in scored)
    assert len({row.score for row in scored if row.doc_id in (5, 6, 7)}) == 1


def test_empty_training_set(spark):
    empty_df = documents(spark, [])
    model = fit_quality(empty_df, labels(spark, []))
    assert score_quality(empty_df, model).collect() == []
    assert (
        score_quality(documents(spark, [(1, "some words")]), model).first().score == 0.5
    )


def ngrams(text):
    words, shapes, repetition_tags, seen_phrases = (
        text.lower().split(),
        text.split(),
        [],
        set(),
    )
    for pattern, replacement in SHAPE_RULES:
        shapes = [regex.sub(pattern, replacement, shape) for shape in shapes]
    for i, word in enumerate(words):
        phrase = tuple(words[max(i - 2, 0) : i + 1])
        repetition_tags.append(
            "stutter"
            if i and word == words[i - 1]
            else "again" if phrase in seen_phrases else "new"
        )
        seen_phrases.add(phrase)
    streams = [
        (words, (1, 2)),
        (shapes, (1, 2, 4)),
        (repetition_tags, (1, 2, 4, 8, 16, 32, 64, 128)),
    ]
    return {
        (stream_index, *tokens[i : i + n])
        for stream_index, (tokens, orders) in enumerate(streams)
        for n in orders
        for i in range(len(tokens) - n + 1)
    }


def test_indicators_match_ngram_sets_within_one_hash_collision():
    texts = [
        "",
        "Buy NOW, buy now 4 $5!",
        "so so so",
        "a b c " * 50,
        generate_text(1),
        generate_text(1).title(),
        generate_text(2, 30, "ru"),
    ]
    feature_sets = [
        set(indices) for indices in ngram_indicators(pa.array(texts)).to_pylist()
    ]
    expected = [len(ngrams(left) & ngrams(right)) for left in texts for right in texts]
    assert [
        len(left & right) for left in feature_sets for right in feature_sets
    ] == pytest.approx(expected, abs=1)


def fit_reference_classifier(examples):
    """Fit a pure-Python NBSVM on (text, +1/-1 label) pairs and return a function that computes a text's margin."""
    positive_counts, negative_counts = (
        Counter(
            ngram
            for text, label in examples
            if label == target
            for ngram in ngrams(text)
        )
        for target in (1, -1)
    )
    normalizer = (negative_counts.total() + 2**FEATURE_BITS) / (
        positive_counts.total() + 2**FEATURE_BITS
    )

    def vectorize(text):
        ratios = {
            ngram: math.log(
                normalizer * (positive_counts[ngram] + 1) / (negative_counts[ngram] + 1)
            )
            for ngram in ngrams(text)
        }
        norm = math.hypot(*ratios.values())
        return {ngram: ratio / norm for ngram, ratio in ratios.items()} | {"bias": 1}

    def compute_margin(features):
        return sum(weights[ngram] * value for ngram, value in features.items())

    weights = Counter()
    dual_coefs = Counter()
    train_rows = [(vectorize(text), target) for text, target in examples]
    for i, (features, target) in [*enumerate(train_rows)] * 60:
        delta = (
            min(max(dual_coefs[i] + (1 - target * compute_margin(features)) / 2, 0), 1)
            - dual_coefs[i]
        )
        dual_coefs[i] += delta
        weights.update(
            {ngram: delta * target * value for ngram, value in features.items()}
        )
    return lambda text: compute_margin(vectorize(text))


def test_scores_match_reference_svm_within_solver_tolerance(spark):
    def generate_spam(seed):
        return f"{generate_text(seed, 3).upper()} $9!! " * 6

    rows = [(n, generate_text(n, 25) if n % 2 else generate_spam(n)) for n in range(36)]
    hash_ordered_rows = sorted(
        rows, key=lambda row: xxhash.xxh64_intdigest(row[0].to_bytes(8, "little"), 42)
    )
    examples = [
        (text, 2 * (n % 2) - 1)
        for n, text in sorted(hash_ordered_rows, key=lambda row: row[0] % 2)
    ]
    fold_models = [
        fit_reference_classifier(
            [example for i, example in enumerate(examples) if i % NUM_FOLDS != fold]
        )
        for fold in range(NUM_FOLDS)
    ]
    calibration_features = np.array(
        [(fold_models[i % NUM_FOLDS](text), 1) for i, (text, _) in enumerate(examples)]
    )
    slope, intercept = fit_logistic(
        calibration_features,
        np.array([target > 0 for _, target in examples]),
        np.array([3.0, 0.0]),
        0.1,
    )
    compute_margin = fit_reference_classifier(examples)
    texts = [
        "",
        generate_text(90),
        generate_spam(91),
        f"{generate_text(92, 30)} {generate_spam(93)[:30]}",
        "word",
    ]
    expected = [
        1 / (1 + math.exp(-slope * compute_margin(text) - intercept)) for text in texts
    ]

    model = fit_quality(
        documents(spark, rows), labels(spark, [(n, n % 2) for n, _ in rows])
    )
    scored_df = score_quality(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        expected, abs=0.03
    )
