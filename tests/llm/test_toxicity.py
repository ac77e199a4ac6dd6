import math
import random
import re

import pyarrow as pa
import pytest

from sheetledger.llm import queries
from sheetledger.llm.lexicon import FuzzyLexicon
from sheetledger.llm.texts import Characters
from sheetledger.llm.toxicity import Term, ToxicityModel, fit_toxicity, score_toxicity
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edit_distance,
    apply_random_edits,
    labels,
    generate_text,
)

# The insults and misspellings in this file are synthetic test data.


def assess(*texts):
    model = ToxicityModel([Term("idiot", 1, 0.8), Term("moron", 1, 0.8), Term("idiom")])
    return model.assess(pa.array(texts)).to_pylist()


def test_automaton_matches_brute_force_edit_distance():
    rng = random.Random(3)
    terms = sorted(
        {"".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(30)}
    )
    max_edits = [rng.randint(0, 2) for _ in terms]
    words = [
        apply_random_edits(rng.choice(terms), rng.randint(0, 4), rng) or "z"
        for _ in range(600)
    ]
    _, _, term_ids, edits = FuzzyLexicon(terms, max_edits).match(
        Characters.of(pa.array([", ".join(words).upper()]))
    )
    for word, *match in zip(words, edits, term_ids, strict=True):
        distances = [
            (edit_distance(word, term), term_id) for term_id, term in enumerate(terms)
        ]
        assert tuple(match) == min(
            (pair for pair in distances if pair[0] <= max_edits[pair[1]]),
            default=(0, -1),
        )


def test_flags_misspellings_but_not_known_benign_words():
    (result,) = assess("😀 idiiot, M0R0N and an idiom; idiotically")
    assert [
        (hit["start"], hit["end"], hit["term"], hit["edits"]) for hit in result["hits"]
    ] == [
        (2, 8, "idiot", 1),
        (10, 15, "moron", 0),
    ]


def test_symbols_inside_words_are_treated_as_letters():
    lexicon = FuzzyLexicon(["idiot", "stupid", "asshole"], [1, 1, 1])
    text = "id!ot, st*pid! a$$h0le i*i*o*t idiot!you *stupid* stu! pid"
    starts, ends, terms, edits = lexicon.match(Characters.of(pa.array([text])))
    matches = [
        (text[start - 1 : end - 1], n)
        for start, end, term, n in zip(starts, ends, terms, edits)
        if term >= 0
    ]
    assert matches == [
        ("id!ot", 0),
        ("st*pid", 1),
        ("a$$h0le", 0),
        ("idiot", 0),
        ("stupid", 0),
    ]


def test_non_english_mentions_are_downweighted():
    texts = ["so ein Idiot", "das Wort Idiot", "le mot idiot", "dijo idiota"]
    assert [result["score"] > 0.3 for result in assess(*texts)] == [
        True,
        False,
        False,
        False,
    ]


def test_stem_matches_any_suffix_but_known_words_take_precedence():
    lexicon = FuzzyLexicon(["grobn*", "grobnost"], [1, 0])
    words = ["grobn", "grobna", "Grobnikami", "grobnost", "grob", "grabnik", "ugrobnik"]
    _, _, term_ids, edits = lexicon.match(Characters.of(pa.array(words)))
    assert list(zip(term_ids, edits)) == [(0, 1)] * 3 + [(1, 0)] + [(-1, 0)] * 3


def test_context_distinguishes_quotation_from_abuse():
    texts = [
        "you idiot",
        "what an idiot",
        "the word idiot",
        'a sign read "idiot" there',
        'she said "you idiot" to him',
    ]
    scores = [result["score"] for result in assess(*texts)]
    assert scores == sorted(set(scores), reverse=True)
    assert scores[1] > 0.3 > scores[2]


def test_context_respects_window_line_and_document_boundaries():
    texts = ["you", "idiot", 'said a b c d e idiot "', '"open\nidiot"', '"idiot']
    assert [hit["context"] for result in assess(*texts) for hit in result["hits"]] == [
        1,
        1,
        1,
        1,
    ]


def test_terms_are_learned_from_labels(spark):
    rows = [
        (
            n,
            generate_text(n)
            + (" grobnik" if n % 8 == 0 else " grobnil" if n % 8 == 1 else ""),
        )
        for n in range(160)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(n, int(n % 8 == 0)) for n in range(160)]),
    )
    texts = [
        f"{generate_text(500, 20)} {word}"
        for word in ("Grobnik!", "grobbnik", "stupid", "grobnil", "")
    ]
    assert [
        result["score"] > 0.3 for result in model.assess(pa.array(texts)).to_pylist()
    ] == [True] * 3 + [False] * 2


def test_stem_is_learned_from_inflections_that_each_occur_once(spark):
    suffixes = ["ami", "ov", "yetz", "ushka", "iha", "emu"]
    inflections = [f"zlodj{suffix}" for suffix in suffixes] + [
        f"dobrj{suffix}" for suffix in suffixes
    ]
    rows = [
        (n, f"{generate_text(n)} {inflections[n] if n < len(inflections) else ''}")
        for n in range(120)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(n, int(n < len(suffixes))) for n in range(120)]),
    )
    texts = [
        f"{generate_text(500, 20)} {word}"
        for word in ("Zlodjinova", '"zlodjinova"', "dobrjinova", "zlodka")
    ]
    assert [
        result["score"] > 0.3 for result in model.assess(pa.array(texts)).to_pylist()
    ] == [True] + [False] * 3


def test_mention_words_are_learned_from_labels(spark):
    phrases = [
        "ty grobnik",
        "ty grobnik",
        "grobnik",
        "slovo grobnik",
        "slovo",
        "",
        "",
        "",
        "",
        "",
    ]
    rows = [
        (n, f"{generate_text(n, 30)} {phrases[n % 10]} {generate_text(n + 1000, 30)}")
        for n in range(300)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        labels(spark, [(n, int(n % 10 < 3)) for n in range(300)]),
    )
    assert set(model.mention_words) - set(ToxicityModel([]).mention_words) == {"slovo"}
    texts = [
        f"{generate_text(500)} {phrase}"
        for phrase in ("grobnik", "Slovo grobnik", "idiot", "slovo idiot")
    ]
    assert [
        result["score"] > 0.3 for result in model.assess(pa.array(texts)).to_pylist()
    ] == [True, False] * 2


def test_scores_match_brute_force(spark):
    terms = [
        Term("idiot", 1, 0.8),
        Term("moron", 0.6, 0.3),
        Term("nincompoop", 0.9, 0.5),
        Term("idiom"),
    ]

    def brute_force_score(text):
        words = list(re.finditer("[a-z]+", text.lower()))
        toxicity = 0
        for i, word in enumerate(words):
            distances = [
                (edit_distance(word[0], term.word), term_id)
                for term_id, term in enumerate(terms)
            ]
            if not (
                candidates := [
                    pair for pair in distances if pair[0] <= terms[pair[1]].budget
                ]
            ):
                continue
            edits, term_id = min(candidates)
            neighbors = {neighbor[0] for neighbor in words[max(i - 5, 0) : i + 6]}
            before = text[: word.start()].split("\n")[-1]
            after = text[word.start() :].split("\n")[0]
            is_quoted = before.count('"') % 2 and '"' in after
            multiplier = (0.15 if is_quoted else 1.5 if "you" in neighbors else 1) * (
                0.3 if "said" in neighbors else 1
            )
            toxicity += multiplier * (
                terms[term_id].misspelled_weight if edits else terms[term_id].weight
            )
        return 1 / (
            1
            + math.exp(
                5
                - 3 * math.log1p(toxicity)
                - 3 * math.log1p(100 * toxicity / max(len(words), 50))
            )
        )

    rng = random.Random(4)
    vocabulary = [
        "Idiot",
        "idiiot",
        "idiom",
        "MORON",
        "moon",
        "ninkompup",
        "nincmpop",
        "you",
        "said",
        '"',
        '"',
        "\n",
    ]
    texts = [
        " ".join(rng.choices(vocabulary + ["plain", "text,"] * 25, k=rng.randrange(90)))
        for _ in range(200)
    ]
    scored = score_toxicity(
        documents(spark, enumerate(texts)), ToxicityModel(terms)
    ).orderBy("doc_id")
    assert [row.score for row in scored.collect()] == pytest.approx(
        list(map(brute_force_score, texts))
    )


def test_per_class_recall_on_held_out_documents(spark, sample_folder):
    folder = sample_folder.replace("sf0.01", "sf0.1")
    scored = queries.toxicity_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    held_out = scored.where("held_out").toPandas()
    assert (held_out.predicted == held_out.toxic).groupby(
        held_out.toxic
    ).mean().min() >= 0.95


def test_edge_case_rows(spark):
    docs = documents(
        spark, EDGE_CASE_ROWS + [(10, LONG_TEXT + " you stupid idiot, you moron")]
    )
    model = fit_toxicity(
        docs,
        labels(spark, [(1, 0), (3, 0), (5, 0), (8, 0), (10, 1), (None, 1), (2, None)]),
    )
    *clean_rows, toxic_row = (
        score_toxicity(docs, model).select("doc_id", "score", "hits").collect()
    )
    assert [row.doc_id for row in clean_rows] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert all(0 < row.score < 0.1 and row.hits == [] for row in clean_rows)
    assert toxic_row.score > 0.3 and toxic_row.hits[0].start == len(LONG_TEXT) + 5


def test_empty_training_set(spark):
    empty_docs = documents(spark, [])
    model = fit_toxicity(empty_docs, labels(spark, []))
    assert score_toxicity(empty_docs, model).collect() == []
    assert model.assess(pa.array(["you idiot"]))[0]["score"].as_py() > 0.3
