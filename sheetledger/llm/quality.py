"""A quality classifier: a support vector machine on n-gram indicators scaled by Naive Bayes log-count ratios.

The model follows Wang and Manning, "Baselines and Bigrams" (2012). Training follows Hsieh et al., "A Dual
Coordinate Descent Method for Large-scale Linear SVM" (2008). Scoring is one pass over the corpus with no shuffle.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sheetledger.llm.arrays import (
    GOLDEN_RATIO_64,
    combine_hashes,
    find_run_starts,
    sorted_distinct,
)
from sheetledger.llm.logistic import fit_logistic, sigmoid
from sheetledger.llm.tables import sample_labelled_docs
from sheetledger.llm.texts import CachedBroadcast, Words, hash_strings, map_texts
from sheetledger.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

FEATURE_BITS = 20
NUM_FOLDS = 3

# A word shape keeps punctuation and collapses letters and digits to their character class: "Hello," becomes "Aa,".
SHAPE_RULES = (
    (r"[\p{Ll}\p{Lo}]+", "a"),
    (r"\p{Lu}\p{Lu}+", "AA"),
    (r"\p{Lu}", "A"),
    (r"\p{N}+", "0"),
)


@dataclass(frozen=True)
class QualityModel:
    """The log-count ratio and the weight of every hashed n-gram, and the bias of the calibrated margin."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margin(self, feature_ids: np.ndarray) -> float:
        """Return the margin of a text, given the feature ids of its n-grams."""
        return (
            float(
                _scale_features(feature_ids, self.ratios)
                @ self.weights.take(feature_ids)
            )
            + self.bias
        )


@scratch_scope()
def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_bytes: int = 48 << 20,
    cost: float = 1.0,
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``label`` 1 or 0), using a bounded sample from ``sample_labelled_docs``.

    Margins are calibrated to probabilities by cross-validation. ``cost`` weights the hinge loss relative to the L2
    penalty. If there are no usable labels, every text scores 0.5.
    """
    sample_df = sample_labelled_docs(docs, labels, max_rows, max_bytes)
    indicators = map_texts(col("text"), ngram_indicators, "array<int>").alias(
        "indicators"
    )
    table = (
        sample_df.select("draw", (col("label") == 1).alias("good"), indicators)
        .toArrow()
        .sort_by("draw")
    )
    features = _to_feature_arrays(table["indicators"])
    targets = table["good"].to_numpy()
    fold_ids = np.argsort(np.argsort(targets, kind="stable")) % NUM_FOLDS
    cv_margins = np.zeros(len(targets))
    for fold in range(NUM_FOLDS):
        svm = _fit_svm(
            list(compress(features, fold_ids != fold)), targets[fold_ids != fold], cost
        )
        cv_margins[fold_ids == fold] = [
            svm.margin(feature_ids)
            for feature_ids in compress(features, fold_ids == fold)
        ]
    slope, intercept = fit_logistic(
        np.column_stack([cv_margins, np.ones(len(targets))]),
        targets,
        np.array([3.0, 0.0]),
        0.1,
    )
    svm = _fit_svm(features, targets, cost)
    return QualityModel(
        svm.ratios,
        (slope * svm.weights).astype(np.float32),
        slope * svm.bias + intercept,
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, to ``docs``, replacing any existing column of that name.

    Each row is scored independently on its full text, so null ids and duplicate rows are preserved. A null or empty
    text has no n-grams, so its score depends only on the bias.
    """
    broadcast_model = CachedBroadcast(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                np.fromiter(
                    map(
                        broadcast_model.value.margin,
                        _to_feature_arrays(ngram_indicators(texts)),
                    ),
                    float,
                )
            )
        )

    return docs.withColumn("score", map_texts(col("text"), score_batch, "double"))


def ngram_indicators(texts: pa.Array) -> pa.ListArray:
    """Return the sorted, distinct feature ids of the hashed n-grams in each text."""
    words = Words.of(texts)
    row_ids = words.rows.astype(np.uint64)
    key_arrays = []
    for tokens, orders in _iter_token_streams(words, row_ids):
        ngrams, order = tokens, 1
        while order <= max(orders):
            if order in orders:
                keys = (row_ids[order - 1 :] << FEATURE_BITS) | (
                    ngrams * GOLDEN_RATIO_64 >> 64 - FEATURE_BITS
                )
                key_arrays.append(
                    sorted_distinct(
                        keys[row_ids[: len(ngrams)] == row_ids[order - 1 :]]
                    )
                )
            ngrams = combine_hashes(ngrams[:-order], ngrams[order:])
            order = 2 * order
    keys = sorted_distinct(np.concatenate(key_arrays)).astype(np.int64)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << FEATURE_BITS)
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), (keys % (1 << FEATURE_BITS)).astype(np.int32)
    )


def _iter_token_streams(
    words: Words, row_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, Sequence[int]]]:
    """Yield the lowercase word, word shape and repetition streams, each with its n-gram orders (powers of two).

    Word shapes and repetition signal low quality better than the words themselves, and generalise across languages.
    """
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.ids]
    yield word_hashes, (1, 2)

    shapes = words.vocabulary
    for pattern, replacement in SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    yield ~hash_strings(shapes)[words.ids], (1, 2, 4)

    word_keys = combine_hashes(row_ids, word_hashes)
    padded_keys = np.pad(word_keys, (2, 0))
    trigrams = combine_hashes(
        combine_hashes(padded_keys[:-2], padded_keys[1:-1]), word_keys
    )
    sort_order = np.argsort(trigrams, kind="stable")
    repetition_codes = np.ones(len(word_keys), np.uint64)
    repetition_codes[sort_order[find_run_starts(trigrams[sort_order])]] = 2
    repetition_codes[1:][word_keys[1:] == word_keys[:-1]] = 3
    yield repetition_codes, (1, 2, 4, 8, 16, 32, 64, 128)


def log_count_ratios(
    features: Sequence[np.ndarray], targets: np.ndarray, smoothing: float = 1.0
) -> np.ndarray:
    """Return the log ratio of each n-gram's smoothed relative frequency in positive versus negative examples."""
    positive_counts, negative_counts = np.full((2, 1 << FEATURE_BITS), smoothing)
    for feature_ids, is_positive in zip(features, targets):
        (positive_counts if is_positive else negative_counts)[feature_ids] += 1
    return np.log(
        positive_counts
        / positive_counts.sum()
        / (negative_counts / negative_counts.sum())
    ).astype(np.float32)


def _to_feature_arrays(indicators: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [feature_ids.values.to_numpy() for feature_ids in indicators]


def _scale_features(feature_ids: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Scale a text's indicators by their ratios, then L2-normalise so that short and long texts are comparable."""
    values = ratios.take(feature_ids)
    return values / max(np.linalg.norm(values), 1e-12)


def _fit_svm(
    features: Sequence[np.ndarray], targets: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(features, targets)
    values = [_scale_features(feature_ids, ratios) for feature_ids in features]
    weights, bias = dual_coordinate_descent(
        features, values, np.where(targets, 1.0, -1.0), len(ratios), cost
    )
    return QualityModel(ratios, weights, bias)


def dual_coordinate_descent(
    columns: Sequence[np.ndarray],
    values: Sequence[np.ndarray],
    signs: np.ndarray,
    n_columns: int,
    cost: float,
    tolerance: float = 0.1,
    max_epochs: int = 1000,
) -> tuple[np.ndarray, float]:
    """Find the weights and bias minimising half their squared norm plus ``cost`` times the hinge loss on sparse rows.

    Uses shrinking: rows beyond the margin leave the active set and are rechecked once the others have converged.
    """
    weights = np.zeros(n_columns, np.float32)
    bias = 0.0
    duals = np.zeros(len(signs))
    hessian_diag = [1.0 + float(row @ row) for row in values]
    rng = np.random.default_rng(0)
    active = np.ones(len(signs), bool)
    for _ in range(max_epochs):
        max_violation, is_full_pass = 0.0, active.all()
        for row in rng.permutation(np.flatnonzero(active)).tolist():
            gradient = (
                signs[row] * (weights.take(columns[row]) @ values[row] + bias) - 1
            )
            delta = (
                min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
                - duals[row]
            )
            active[row] = delta != 0 or abs(gradient) < tolerance
            if delta:
                duals[row] += delta
                weights[columns[row]] += float(delta * signs[row]) * values[row]
                bias += delta * signs[row]
                max_violation = max(max_violation, abs(delta) * hessian_diag[row])
        if max_violation < tolerance:
            if is_full_pass:
                return weights, bias
            active[:] = True
    logger.warning("The quality classifier did not converge in %d epochs.", max_epochs)
    return weights, bias
