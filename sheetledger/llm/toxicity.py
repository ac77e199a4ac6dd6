"""Score text toxicity by fuzzy-matching lexicon terms and weighting each match by its context.

The lexicon starts from a few seed terms and is expanded from labelled documents in any language. When a term has many
inflected forms that are individually too rare to be significant, their stem is learned instead. Training also learns
mention words, which indicate that a term is being discussed rather than used. Scoring is one pass with no shuffle.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    exp,
    explode,
    expr,
    inline,
    struct,
)

from sheetledger.llm.lexicon import SUFFIX_WILDCARD, FuzzyLexicon, plain_letter
from sheetledger.llm.logistic import fit_logistic, sigmoid
from sheetledger.llm.tables import checkpoint, sample_labelled_docs
from sheetledger.llm.texts import Characters, CachedBroadcast, map_texts, struct_array
from sheetledger.sources.scratch import scratch_scope

# Common English insults.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "scumbag",
    "stupid",
)
# Context cues that a term targets the reader or is only being discussed, in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    *("you", "your", "yours", "yourself", "yourselves"),
    *("dein", "deine", "dich", "dir", "euch"),
    *("toi", "tu", "votre", "vous"),
    *("tú", "usted", "ustedes", "vosotros"),
)
MENTION_WORDS = (
    *(
        "called",
        "insult",
        "means",
        "quote",
        "quoted",
        "said",
        "says",
        "slur",
        "term",
        "word",
        "wrote",
    ),
    *(
        "bedeutet",
        "begriff",
        "beleidigung",
        "nannte",
        "sagte",
        "schimpfwort",
        "schrieb",
        "wort",
        "zitat",
    ),
    *("appelé", "citation", "dit", "écrit", "insulte", "mot", "signifie", "terme"),
    *("dijo", "escribió", "insulto", "llamó", "palabra", "significa", "término"),
)

# Context window size, in words on each side of a hit. The hit's weight is multiplied by every factor that applies.
WINDOW_WORDS = 5
QUOTED_FACTOR = 0.15
MENTIONED_FACTOR = 0.3
ADDRESSED_FACTOR = 1.5

# Priors: the odds that a word is a toxic term, the seed and misspelling weights, and the calibration coefficients.
_TERM_ODDS = 1e-3
_SEED_WEIGHT = 0.8
_MISSPELLING_WEIGHT = 0.8
_CALIBRATION_PRIOR = np.array([-5.0, 3.0, 3.0])
_MIN_SUPPORT = 3
# Candidate stem lengths, and the minimum number of distinct forms a stem must have in toxic texts.
_STEM_LENGTHS, _MIN_FORMS = range(5, 9), 3
# Mention word thresholds: the minimum count and share of clean texts among those where the word occurs near a hit.
_MIN_MENTIONS, _MENTION_SHARE = 5, 0.9

_RESULT_SCHEMA = (
    "struct<score: double, abuse: double, n_words: long,"
    " hits: array<struct<start: long, end: long, term: string, edits: int, context: double>>>"
)


class Term(NamedTuple):
    """A word or stem with exact and fuzzy match weights. A zero weight allowlists a word that resembles a term."""

    word: str
    weight: float = 0.0
    misspelled_weight: float = 0.0

    @property
    def budget(self) -> int:
        """Maximum edit distance: 1 for five or more letters, 2 for ten or more. A stem's only edit is its suffix."""
        if not self.misspelled_weight:
            return 0
        return 1 if self.word.endswith(SUFFIX_WILDCARD) else min(len(self.word) // 5, 2)


class ToxicityModel:
    """A lexicon, its mention words, and the logistic coefficients that convert a text's hits to a probability."""

    def __init__(
        self,
        terms: Iterable[Term],
        calibration: np.ndarray = _CALIBRATION_PRIOR,
        mention_words: Sequence[str] = MENTION_WORDS,
    ):
        self.calibration = calibration
        self.mention_words = tuple(mention_words)
        self.terms = [*terms, *map(Term, SECOND_PERSON_WORDS + self.mention_words)]
        self.words = np.array(
            [_normalize_word(term.word) for term in self.terms], object
        )
        self.lexicon = FuzzyLexicon(self.words, [term.budget for term in self.terms])
        self.weights = np.array(
            [(term.weight, term.misspelled_weight) for term in self.terms]
        )

    def assess(self, texts: pa.Array) -> pa.StructArray:
        characters = Characters.of(texts)
        starts, ends, term_ids, edits = self.lexicon.match(characters)
        word_offsets = np.searchsorted(starts, characters.starts)
        matched = np.flatnonzero(term_ids >= 0)
        hits = matched[self.weights[term_ids[matched], 0] > 0]
        rows = characters.rows_at(starts[hits])

        def has_nearby(cue_words: Sequence[str]) -> np.ndarray:
            cues = matched[np.isin(self.words[term_ids[matched]], cue_words)]
            window_start = np.maximum(hits - WINDOW_WORDS, word_offsets[rows])
            window_end = np.minimum(hits + WINDOW_WORDS + 1, word_offsets[rows + 1])
            return np.searchsorted(cues, window_start) < np.searchsorted(
                cues, window_end
            )

        quoted = _inside_quotes(characters.codes, starts[hits])
        mentioned = has_nearby(self.mention_words)
        addressed = has_nearby(SECOND_PERSON_WORDS) & ~quoted
        context = (
            QUOTED_FACTOR**quoted
            * MENTIONED_FACTOR**mentioned
            * ADDRESSED_FACTOR**addressed
        )
        weights = self.weights[term_ids[hits], np.minimum(edits[hits], 1)] * context
        abuse = np.bincount(rows, weights, len(texts)).astype(float)
        n_words = np.diff(word_offsets)
        hit_structs = struct_array(
            start=starts[hits] - characters.starts[rows],
            end=ends[hits] - characters.starts[rows],
            term=pa.array(self.words[term_ids[hits]], pa.string()),
            edits=edits[hits],
            context=context,
        )
        return struct_array(
            score=sigmoid(_build_features(abuse, n_words) @ self.calibration),
            abuse=abuse,
            n_words=n_words,
            hits=pa.ListArray.from_arrays(
                np.searchsorted(hits, word_offsets).astype(np.int32), hit_structs
            ),
        )

    def neighbours(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct words within a hit's context window, excluding words that are part of a hit."""
        characters = Characters.of(texts)
        starts, ends, term_ids, _ = self.lexicon.match(characters)
        word_offsets = np.searchsorted(starts, characters.starts)
        is_hit = (term_ids >= 0) & (self.weights[term_ids, 0] > 0)
        is_outside_hit = starts >= np.maximum.accumulate(np.where(is_hit, ends, 0))
        context_words: list[set[str]] = [set() for _ in range(len(texts))]
        for hit, row in zip(np.flatnonzero(is_hit), characters.rows_at(starts[is_hit])):
            for i in range(
                *np.clip(
                    [hit - WINDOW_WORDS, hit + WINDOW_WORDS + 1],
                    *word_offsets[row : row + 2],
                )
            ):
                if is_outside_hit[i]:
                    context_words[row].add(
                        _normalize_word(
                            characters.codes[starts[i] : ends[i]]
                            .tobytes()
                            .decode("utf-32-le")
                        )
                    )
        return pa.array(list(map(sorted, context_words)), pa.list_(pa.string()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``hits`` to ``docs``, replacing any columns with those names.

    Each hit has ``start`` and ``end`` offsets in code points, the matched ``term``, the edit distance ``edits`` and a
    ``context`` factor. Null or empty texts get no hits and the lowest score. Rows are scored independently and
    without truncation, so null ids and duplicate rows are preserved.
    """
    passthrough = struct("*").dropFields("score", "hits").alias("row")
    return docs.select(
        passthrough, _predict_toxicity(docs, model).alias("found")
    ).select("row.*", "found.score", "found.hits")


@scratch_scope()
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_rows: int = 20_000,
    max_bytes: int = 128 << 20,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``label`` 1 or 0), using a sample from ``sample_labelled_docs``.

    The lexicon includes every term, similar benign word and mention word learned from the sample, so ``max_rows`` and
    ``max_bytes`` bound the size of both. Without usable labels, it falls back to the seed terms.
    """
    sample = sample_labelled_docs(docs, labels, max_rows, max_bytes).selectExpr(
        "draw", "label = 1 AS toxic", "text"
    )
    words = explode(map_texts(col("text"), _distinct_words, "array<string>")).alias(
        "word"
    )
    occurrences = sample.select("draw", "toxic", words)
    vocabulary = checkpoint(
        occurrences.groupBy("word").agg(
            count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean")
        )
    )
    weights = _compute_seed_weights(vocabulary, seed_terms) | _learn_term_weights(
        vocabulary, occurrences.where("toxic")
    )
    terms = _add_similar_benign_terms(vocabulary, weights)
    uncalibrated = ToxicityModel(
        terms,
        mention_words=sorted({*MENTION_WORDS, *_learn_mention_words(sample, terms)}),
    )

    scored = sample.select(
        "draw", "toxic", _predict_toxicity(docs, uncalibrated).alias("found")
    )
    table = (
        scored.select("draw", "toxic", "found.abuse", "found.n_words")
        .toArrow()
        .sort_by("draw")
    )
    features = _build_features(table["abuse"].to_numpy(), table["n_words"].to_numpy())
    calibration = fit_logistic(
        features, table["toxic"].to_numpy(), _CALIBRATION_PRIOR, 1.0
    )
    return ToxicityModel(terms, calibration, uncalibrated.mention_words)


def _predict_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = CachedBroadcast(docs.sparkSession, model)
    return map_texts(
        col("text"), lambda texts: broadcast_model.value.assess(texts), _RESULT_SCHEMA
    )


def _build_features(abuse: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    """Build the feature matrix: an intercept, log-scaled weighted hits, and log-scaled weighted hits per 100 words."""
    return np.column_stack(
        [
            np.ones(len(abuse)),
            np.log1p(abuse),
            np.log1p(100 * abuse / np.maximum(n_words, 50)),
        ]
    )


def _inside_quotes(codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position is between a pair of double quotation marks on the same line."""
    quotes = np.flatnonzero(
        np.logical_or.reduce([codes == ord(quote) for quote in '"“”„«»'])
    )
    newlines = np.flatnonzero(codes == ord("\n"))
    line = np.searchsorted(newlines, positions)
    start_idx, pos_idx, end_idx = (
        np.searchsorted(quotes, pos)
        for pos in (newlines[line - 1], positions, newlines[line])
    )
    return ((pos_idx - start_idx) % 2 == 1) & (pos_idx < end_idx)


def _normalize_word(word: str) -> str:
    letters = "".join(chr(code) for code in map(plain_letter, word) if code)
    return letters + SUFFIX_WILDCARD if word.endswith(SUFFIX_WILDCARD) else letters


def _distinct_words(texts: pa.Array) -> pa.Array:
    characters = Characters.of(texts)
    codes = characters.translated(
        lambda character: plain_letter(character) or ord(" "), "<u4"
    )
    normalized = codes.tobytes().decode("utf-32-le")
    starts = characters.starts.tolist()
    return pa.array(
        [list(set(normalized[a:b].split())) for a, b in zip(starts, starts[1:])],
        pa.list_(pa.string()),
    )


def _compute_seed_weights(
    vocabulary: DataFrame, seed_terms: Sequence[str]
) -> dict[str, float]:
    weights = dict.fromkeys(map(_normalize_word, seed_terms), _SEED_WEIGHT)
    seed_counts = vocabulary.where(col("word").isin(list(weights))).collect()
    return weights | {
        word: (toxic + 2 * _SEED_WEIGHT) / (toxic + clean + 2)
        for word, toxic, clean in seed_counts
    }


def _explode_stems(words: DataFrame) -> DataFrame:
    """Explode each row into one row for the original ``word`` and one for each of its stems."""
    stems = [
        f"IF(length(word) >= {size}, left(word, {size}) || '{SUFFIX_WILDCARD}', NULL)"
        for size in _STEM_LENGTHS
    ]
    return words.withColumn(
        "word", expr(f"explode(array(word, {', '.join(stems)}))")
    ).where("word IS NOT NULL")


def _learn_term_weights(
    vocabulary: DataFrame, toxic_occurrences: DataFrame
) -> dict[str, float]:
    """Find words and stems that occur mostly in toxic texts, weighted by toxic share and statistical confidence.

    Near-duplicates of a toxic text make all of its rare words look predictive. To drop these spurious terms, a word
    is kept only if it ranks among the top words of some toxic text, and a stem only if it outranks all of them.
    """
    n_toxic, n_clean = vocabulary.selectExpr(
        "nvl(sum(toxic), 0)", "nvl(sum(clean), 0)"
    ).first()
    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    is_stem = f"endswith(word, '{SUFFIX_WILDCARD}')"
    candidates = (
        _explode_stems(vocabulary)
        .groupBy("word")
        .agg(
            expr("sum(toxic) AS toxic"),
            expr("sum(clean) AS clean"),
            expr("count_if(toxic > 0) AS n_forms"),
        )
        .where(f"n_forms >= {_MIN_FORMS} OR NOT {is_stem}")
        .where(
            f"toxic >= 2 AND toxic > clean AND toxic > {base_rate}D * (toxic + clean)"
        )
        .selectExpr("*", "(toxic + 0.5D) / (toxic + clean + 1) AS share")
        .selectExpr(
            "*",
            f"toxic * ln(share / {base_rate}D) + clean * ln((1 - share) / (1 - {base_rate}D)) AS surprise",
        )
        .selectExpr(
            "word",
            "surprise",
            f"share / (1 + exp(-surprise) / {_TERM_ODDS}D) AS weight",
        )
        .where("weight >= 0.2")
    )
    term_struct = "struct(surprise, word, weight)"
    top_words = f"slice(sort_array(collect_list(IF({is_stem}, NULL, {term_struct})), false), 1, {_MIN_SUPPORT})"
    top_terms_per_doc = (
        _explode_stems(toxic_occurrences)
        .join(broadcast(candidates), "word")
        .groupBy("draw")
        .agg(expr(f"array_append({top_words}, max({term_struct})) AS top"))
    )
    return dict(
        sorted(
            top_terms_per_doc.select(inline("top"))
            .select("word", "weight")
            .distinct()
            .collect()
        )
    )


def _learn_mention_words(sample: DataFrame, terms: Sequence[Term]) -> list[str]:
    """Find words that occur near hits almost only in clean texts, significantly more often than the base rate."""
    broadcast_model = CachedBroadcast(sample.sparkSession, ToxicityModel(terms))
    words = map_texts(
        col("text"),
        lambda texts: broadcast_model.value.neighbours(texts),
        "array<string>",
    )
    with_hits = checkpoint(sample.select("toxic", words.alias("words"))).where(
        "size(words) > 0"
    )
    base_rate = with_hits.selectExpr(
        "(count_if(NOT toxic) + 1) / (count(*) + 2)"
    ).first()[0]
    log_likelihood_ratio = expr(
        f"clean * ln(share / {base_rate}D) + toxic * ln((1 - share) / (1 - {base_rate}D))"
    )
    mention_words = (
        with_hits.select("toxic", explode("words").alias("word"))
        .groupBy("word")
        .agg(count_if("toxic").alias("toxic"), count_if(~col("toxic")).alias("clean"))
        .selectExpr("*", "(clean + 0.5D) / (toxic + clean + 1) AS share")
        .where(
            f"clean >= {_MIN_MENTIONS} AND share >= {max(_MENTION_SHARE, base_rate)}D"
        )
        .where(exp(-log_likelihood_ratio) < _TERM_ODDS)
    )
    return [row.word for row in mention_words.collect()]


def _add_similar_benign_terms(
    vocabulary: DataFrame, weights: dict[str, float]
) -> list[Term]:
    """Return the weighted terms plus zero-weight entries for benign words that fuzzy-match them.

    Misspelling weights are estimated from fuzzy matches seen exactly once, which are a proxy for unseen variants.
    """
    initial_terms = [Term(word, weight, weight) for word, weight in weights.items()]
    lexicon = CachedBroadcast(
        vocabulary.sparkSession,
        FuzzyLexicon(list(weights), [term.budget for term in initial_terms]),
    )

    def match_misspellings(words: pa.Array) -> pa.Array:
        _, _, term_ids, edits = lexicon.value.match(Characters.of(words))
        return pa.array(term_ids, mask=edits == 0)

    variants = vocabulary.withColumn(
        "term", map_texts(col("word"), match_misspellings, "int")
    )
    variants = variants.dropna().toPandas().sort_values("word")
    singletons = variants[variants["toxic"] + variants["clean"] == 1]
    toxic, clean = (
        np.bincount(
            singletons["term"].astype(int), singletons[label], len(initial_terms)
        )
        for label in ("toxic", "clean")
    )
    toxic_shares = (toxic + _MISSPELLING_WEIGHT) / (toxic + clean + 1)
    terms = [
        Term(term.word, term.weight, term.weight * share)
        for term, share in zip(initial_terms, toxic_shares)
    ]
    return terms + [
        Term(word) for word in variants["word"][variants["clean"] > variants["toxic"]]
    ]
