import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest

from sheetledger.llm import queries
from sheetledger.llm.secret_scan import (
    ALLOWLIST_PATTERNS,
    ENTROPY_RULES,
    find_secrets,
    redact_secrets,
    scan_secrets,
    window_entropies,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents

# All credentials in this file are synthetic test data.
RANDOM_TOKEN = "q7Zr2LxW9vKp4TnB8mYc3HdF"
ALLOW_LIST = [re.compile(pattern) for pattern in ALLOWLIST_PATTERNS]


def extract_secrets(text, allow_list=ALLOW_LIST):
    return [
        (kind, text[start:end]) for kind, start, end in find_secrets(text, allow_list)
    ]


def expected_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def test_incremental_entropy_matches_full_recomputation():
    text = "".join(random.Random(0).choices("aab0123XYZ", k=300))
    window_counts = [Counter(text[i : i + 16]).values() for i in range(len(text) - 15)]
    expected = [
        -sum(n / 16 * math.log2(n / 16) for n in counts) for counts in window_counts
    ]
    assert list(window_entropies(text, 16)) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('é API_KEY" : "zzzzzzzzzzzz" x', [("assign", 'API_KEY" : "zzzzzzzzzzzz')]),
        ("password=zzzzzzzzzzz", []),
        ("token=token: zzzzzzzzzzzzzzzz", []),
        ("ſecret=zzzzzzzzzzzzzzzz", []),
        (f"AKIA{'Z' * 13} AKIA{'Z' * 14}", [("access", f"AKIA{'Z' * 14}")]),
        (f"secret={'9f' * 8}", [("assign", f"secret={'9f' * 8}"), ("hex", "9f" * 8)]),
        (f"key {RANDOM_TOKEN}==.", [("entropy_base64", f"{RANDOM_TOKEN}==")]),
        ("x" * 500 + RANDOM_TOKEN, [("entropy_base64", "x" * 500 + RANDOM_TOKEN)]),
        ("seed K5XW4ZT7NBQ2DLRM", [("entropy_base32", "K5XW4ZT7NBQ2DLRM")]),
        ("mac 9F1C08B4E1D9A083", [("entropy_hex", "9F1C08B4E1D9A083")]),
        (f"token={RANDOM_TOKEN}", [("assign", f"token={RANDOM_TOKEN}")]),
        (
            "Heizoelrueckstossabdaempfung a-quick-brown-fox-jumps-lazily ThisIsAQuickBrownFox",
            [],
        ),
    ],
)
def test_detects_secret_spans(text, expected):
    assert extract_secrets(text) == expected


def test_allow_list_suppresses_only_entropy_spans():
    allowed_text = f"sha256-{RANDOM_TOKEN} {RANDOM_TOKEN}EXAMPLE"
    assert (
        extract_secrets(allowed_text) == []
        and len(extract_secrets(allowed_text, allow_list=[])) == 2
    )
    assert extract_secrets("password=EXAMPLEEXAMPLE") == [
        ("assign", "password=EXAMPLEEXAMPLE")
    ]


@pytest.mark.parametrize(
    "public",
    ["123e4567-e89b-42d3-a456-426614174000", "examples", "0123456789/changeme"],
)
def test_allow_list_match_does_not_suppress_adjacent_token(public):
    url = f"https://made.up/internalServices/webHooks/{public}"
    assert extract_secrets(url) == []
    assert extract_secrets(f"{url}/{RANDOM_TOKEN}") == [
        ("entropy_base64", f"/{RANDOM_TOKEN}")
    ]
    assert extract_secrets(f"{RANDOM_TOKEN}/{public}") == [
        ("entropy_base64", f"{RANDOM_TOKEN}/")
    ]


def test_detects_random_tokens_with_high_recall():
    rng = random.Random(1)
    tokens = [
        "".join(rng.choices(string.ascii_letters + string.digits, k=32))
        for _ in range(500)
    ]
    assert sum(bool(extract_secrets(token)) for token in tokens) >= 490


@pytest.mark.parametrize(
    ("digits", "length", "share"),
    [
        ("", 16, 0.9),
        ("", 20, 0.95),
        ("", 32, 0.99),
        (string.digits, 16, 0.93),
        (string.digits, 19, 0.95),
    ],
)
def test_detects_short_and_letter_only_tokens(digits, length, share):
    rng = random.Random(length)
    tokens = [
        "".join(rng.choices(string.ascii_letters + digits, k=length))
        for _ in range(1000)
    ]
    assert sum(
        ("entropy_base64", token) in extract_secrets(token) for token in tokens
    ) >= share * len(tokens)


@pytest.mark.parametrize(
    "name",
    [
        "ThisIsAQuickBrownFox",
        "getHTTPResponseBodyAsJson",
        "SPDX-License-Identifier",
        "org/Apache/Spark4/README",
    ],
)
def test_allow_list_suppresses_identifiers(name):
    assert extract_secrets(name) == [] and extract_secrets(name, allow_list=[]) == [
        ("entropy_base64", name)
    ]


def test_sample_matches_reference_regexes(spark, sample_folder):
    texts = dict(
        queries.read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    results = queries.secret_spans(spark, sample_folder).collect()
    assert len(results) == len(texts) and any(row.n_assign for row in results)
    for row in results:
        spans = expected_spans(texts[row.doc_id])
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = Counter(span[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            counts["assign"],
            counts["access"],
            counts["hex"],
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert set(expected) <= set(row.spans.split(","))


def test_redacts_secrets_and_preserves_edge_case_rows(spark):
    secret_text = f"{LONG_TEXT} 😀 secret={'9f' * 8} and {RANDOM_TOKEN}."
    *clean_rows, redacted = redact_secrets(
        documents(spark, EDGE_CASE_ROWS + [(10, secret_text)]), "#"
    ).collect()
    assert [(row.doc_id, row.text, row.secrets) for row in clean_rows] == [
        (*row, []) for row in EDGE_CASE_ROWS
    ]
    assert (
        redacted.text == f"{LONG_TEXT} 😀 # and #."
        and redacted.secrets[0].start == len(LONG_TEXT) + 3
    )
    assert scan_secrets(documents(spark, [])).collect() == []


def test_entropy_spans_match_brute_force():
    def matches_entropy_rule(window, rule):
        entropy = -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )
        return entropy >= rule.min_bits and rule.mixed.match(window)

    def brute_force_spans(text):
        spans = expected_spans(text)
        for rule in ENTROPY_RULES:
            for run in rule.run.finditer(text):
                windows = (
                    run[0][i : i + rule.window]
                    for i in range(len(run[0]) - rule.window + 1)
                )
                uncovered_offsets = set(range(*run.span())) - {
                    i for _, start, end in spans for i in range(start, end)
                }
                if uncovered_offsets and any(
                    matches_entropy_rule(window, rule) for window in windows
                ):
                    spans.append((rule.kind, *run.span()))
        return sorted(spans, key=lambda span: span[1])

    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits + "+/",
        string.hexdigits,
        string.ascii_lowercase,
        "aB3",
    ]
    tokens = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(8, 40)))
        for _ in range(900)
    ]
    texts = [
        "".join(token + rng.choice(" ./\n") for token in tokens[i : i + 3])
        for i in range(0, 900, 3)
    ]
    assert [find_secrets(text, []) for text in texts] == [
        brute_force_spans(text) for text in texts
    ]
    assert (
        sum(len(brute_force_spans(text)) - len(expected_spans(text)) for text in texts)
        > 100
    )
