"""Language identification with a string kernel.

The kernel of two texts is the number of distinct character n-grams they share, for all lengths up to
``MAX_NGRAM_ORDER`` (a binary blended spectrum kernel), normalized so that self-similarity is 1. A one-vs-rest ridge
regression is fitted per language in the span of a few landmark texts (the Nystroem approximation).

A long text contains nearly every n-gram, so it is split into windows that cover the whole text and is represented by
the mean of their spectra, weighted by letter count.
"""

import logging
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from sheetledger.llm.tables import sample_labelled_docs
from sheetledger.llm.texts import (
    Characters,
    CachedBroadcast,
    folded,
    map_texts,
    struct_array,
    iter_text_slices,
)
from sheetledger.sources.scratch import scratch_scope

logger = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 4
NGRAM_HASH_BITS = 16
WINDOW_SIZE = 4096

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_SIZE = 1 << 16
# Each text uses a full row of the presence matrix regardless of its length, so limit the short texts per slice.
_ROW_BYTES = 1 << 14


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``projection`` is the landmarks' normalized spectra times the dual weights, with one column per language. By
    associativity, a spectrum times ``projection`` equals its kernel row against the landmarks times the dual weights.
    """

    languages: list[str]
    projection: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        outputs = _project_windows(
            texts, lambda spectra: spectra @ self.projection, len(self.languages)
        ).astype(float)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        language = np.where(
            has_letter, np.array(self.languages)[outputs.argmax(axis=1)], UNDETERMINED
        )
        score = np.where(language != UNDETERMINED, outputs.max(axis=1).clip(0, 1), 0.0)
        return struct_array(
            lang_pred=pa.array(language, pa.string()), score=score.round(4)
        )


def compute_spectra(texts: pa.Array) -> np.ndarray:
    """Return a binary vector of hashed n-grams for each text, ignoring case and treating non-letters as spaces."""
    characters = Characters.of(texts)
    symbols = characters.translated(
        lambda character: folded(character) if character.isalpha() else ord(" ")
    )
    # N-grams that cross a text boundary are written to an extra row, which is discarded.
    presence = np.zeros((len(texts) + 1) << NGRAM_HASH_BITS, bool)
    bounds = characters.starts - 1
    discard_offset = len(texts) << NGRAM_HASH_BITS
    for start in range(0, bounds[-1], _CHUNK_SIZE):
        size = min(_CHUNK_SIZE, bounds[-1] - start)
        row_offsets = np.repeat(
            np.arange(len(texts)) << NGRAM_HASH_BITS,
            np.diff(np.clip(bounds - start, 0, size)),
        )
        chunk = np.pad(
            symbols[start : start + size + MAX_NGRAM_ORDER], (0, MAX_NGRAM_ORDER)
        )
        hashes = np.zeros(size, np.uint32)
        for shift in range(MAX_NGRAM_ORDER):
            hashes += chunk[shift : shift + size]
            hashes *= _HASH_MULTIPLIER
            if shift > 1:
                crossings = bounds - start - (shift - 1)
                row_offsets[crossings[(crossings >= 0) & (crossings < size)]] = (
                    discard_offset
                )
            presence[row_offsets + (hashes >> 32 - NGRAM_HASH_BITS)] = True
    return (
        presence[:discard_offset]
        .reshape(len(texts), -1)
        .view(np.uint8)
        .astype(np.float32)
    )


def compute_normalized_spectra(texts: pa.Array) -> np.ndarray:
    """Return L2-normalized spectra averaged over each text's windows. The dot product of two rows is their kernel."""
    return _project_windows(texts, lambda spectra: spectra, 1 << NGRAM_HASH_BITS)


def _project_windows(
    texts: pa.Array, linear_map: Callable[[np.ndarray], np.ndarray], output_dim: int
) -> np.ndarray:
    """Apply ``linear_map`` to each text's normalized spectrum, processing windows in batches of bounded size."""
    windows, text_indices, weights = [], [], []
    for row, text in enumerate(texts.to_pylist()):
        n_windows = 1 + len(text) // WINDOW_SIZE
        bounds = [len(text) * i // n_windows for i in range(n_windows + 1)]
        text_windows = [text[start:end] for start, end in zip(bounds, bounds[1:])]
        windows += text_windows
        text_indices += [row] * n_windows
        weights += [1.0] if n_windows == 1 else _compute_window_weights(text_windows)
    windows = pa.array(windows, pa.string())
    means = np.zeros((len(texts), output_dim), np.float32)
    for batch_slice in iter_text_slices(windows, row_bytes=_ROW_BYTES):
        spectra = compute_spectra(windows[batch_slice])
        scales = np.array(weights[batch_slice], np.float32) / np.sqrt(
            spectra.sum(axis=1)
        )
        for text_index, scale, projected in zip(
            text_indices[batch_slice], scales, linear_map(spectra)
        ):
            means[text_index] += scale * projected
    return means


def _compute_window_weights(windows: list[str]) -> list[float]:
    characters = Characters.of(pa.array(windows))
    n_letters = np.add.reduceat(
        characters.translated(str.isalpha, np.int32), characters.starts[:-1]
    )
    return (n_letters / max(n_letters.sum(), 1)).tolist()


@scratch_scope()
def fit_languages(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4000,
    max_bytes: int = 32 << 20,
    n_landmarks: int = 192,
    ridge: float = 0.05,
) -> LanguageModel:
    """Fit a language classifier on a balanced sample of ``docs``, capped by ``max_rows`` and ``max_bytes``.

    ``labels`` has columns ``doc_id`` and ``label``. Texts without letters are excluded from training. If none remain,
    the model predicts ``und`` for every text.
    """
    sample = sample_labelled_docs(
        docs, labels, max_rows, max_bytes, balanced=True
    ).where(col("text").rlike(r"\p{L}"))
    labels_pdf = sample.select("draw", "label").toPandas().sort_values("draw")
    if labels_pdf.empty:
        return LanguageModel(
            [UNDETERMINED], np.zeros((1 << NGRAM_HASH_BITS, 1), np.float32)
        )
    interleaved = labels_pdf.assign(
        turn=labels_pdf.groupby("label").cumcount()
    ).sort_values(["turn", "draw"])
    landmark_docs = (
        sample.where(col("draw").isin(interleaved["draw"].head(n_landmarks).tolist()))
        .toArrow()
        .sort_by("draw")
    )
    landmarks = compute_normalized_spectra(landmark_docs["text"].combine_chunks())
    active_features = np.flatnonzero(landmarks.any(axis=0))
    landmarks = landmarks[:, active_features]
    landmarks_broadcast = CachedBroadcast(
        docs.sparkSession, (active_features, landmarks)
    )

    def compute_kernel_rows(texts: pa.Array) -> pa.Array:
        columns, basis = landmarks_broadcast.value
        return pa.array(
            list(compute_normalized_spectra(texts).take(columns, axis=1) @ basis.T),
            pa.list_(pa.float32()),
        )

    kernel_row = map_texts(
        col("text"), compute_kernel_rows, "array<float>", _ROW_BYTES
    ).alias("kernel")
    table = sample.select("draw", "label", kernel_row).toArrow().sort_by("draw")
    kernel = (
        pc.list_flatten(table["kernel"])
        .to_numpy()
        .reshape(len(table), -1)
        .astype(float)
    )
    languages, label_indices = np.unique(table["label"].to_numpy(), return_inverse=True)
    penalty = ridge * (landmarks @ landmarks.T + 1e-4 * np.eye(len(landmarks)))
    dual_weights = np.linalg.solve(
        kernel.T @ kernel + penalty, kernel.T @ np.eye(len(languages))[label_indices]
    )
    projection = np.zeros((1 << NGRAM_HASH_BITS, len(languages)), np.float32)
    projection[active_features] = landmarks.T @ dual_weights.astype(np.float32)
    return LanguageModel(languages.tolist(), projection)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns to ``docs``, replacing any existing columns with those names.

    ``score`` is the top language's regression output, clipped to [0, 1]; it is near 0 for a text unlike any landmark.
    Ties are broken alphabetically. Null texts and texts without letters get ``und`` with score 0. Each row is
    classified independently on its full text, without truncation, so null ids and duplicate rows are preserved.
    """
    passthrough = struct("*").dropFields("lang_pred", "score").alias("row")
    return docs.select(
        passthrough, _predict_language(docs, model).alias("prediction")
    ).select("row.*", "prediction.*")


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: any the model knows) with at least ``min_score``.

    Texts without letters are always dropped. If ``languages`` is None and the model has learned no languages, there is
    no basis for filtering the remaining texts, so they are all kept and a warning is logged.
    """
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    if languages is None and not allowed_languages:
        logger.warning(
            "no language was learned, so only the texts without a letter are dropped"
        )
        return docs.where(col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs, model)
    return docs.where(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    model_broadcast = CachedBroadcast(docs.sparkSession, model)
    return_type = "struct<lang_pred: string, score: double>"
    return map_texts(
        col("text"),
        lambda texts: model_broadcast.value.predict(texts),
        return_type,
        _ROW_BYTES,
    )
