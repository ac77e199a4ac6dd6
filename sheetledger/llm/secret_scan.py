"""Detect credentials in text: known formats by regex, and other random-looking strings by sliding-window entropy."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sheetledger.llm.texts import map_texts


@dataclass(frozen=True)
class SecretPattern:
    """Flags the full match of ``pattern`` as a secret if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: re.Pattern
    min_length: int
    group: int = 0


@dataclass(frozen=True)
class EntropyRule:
    """Flags a ``run`` match if any ``window`` reaches ``min_bits`` of entropy per character and matches ``mixed``."""

    kind: str
    run: re.Pattern
    window: int
    min_bits: float
    mixed: re.Pattern


_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

SECRET_PATTERNS = (
    SecretPattern(
        "assign", re.compile(_ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 12, group=2
    ),
    SecretPattern("access", re.compile(r"AKIA[A-Z0-9]+"), 18),
    SecretPattern("hex", re.compile(r"[0-9a-f]{16,}"), 16),
)

_MIXED_CHARS_PATTERN = re.compile(r"(?=.*[A-Za-z]\d+[A-Za-z])|(?=.*[a-z])(?=.*[A-Z])")

# Rules are ordered widest window first, and the first match is reported. About 95% of random windows reach each
# threshold. Long words can reach it too, so a window must also mix letters with digits, or upper with lower case.
ENTROPY_RULES = (
    EntropyRule(
        "entropy_base64",
        re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}"),
        20,
        3.75,
        _MIXED_CHARS_PATTERN,
    ),
    EntropyRule(
        "entropy_base32",
        re.compile(r"[A-Z2-7]{16,}"),
        16,
        3.25,
        re.compile(r"(?:.*?[A-Z]\d){2}"),
    ),
    EntropyRule(
        "entropy_hex",
        re.compile(r"[0-9A-Fa-f]{16,}"),
        16,
        2.8,
        re.compile(r"(?:.*?[A-Fa-f]\d){2}"),
    ),
    EntropyRule(
        "entropy_base64",
        re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}"),
        16,
        3.45,
        _MIXED_CHARS_PATTERN,
    ),
)

# Between separators, an identifier is single-case, or camel case with a vowel in each word and at most one acronym.
_WORDS_PATTERN = r"(?:(?=[AEIOUY]|[A-Z]?[a-z]*?[aeiouy])[A-Z]?[a-z]++)*+"
_IDENTIFIER_PART_PATTERN = rf"(?:[A-Z]?[a-z]++|[A-Z]++|{_WORDS_PATTERN}(?:[A-Z]{{1,5}}(?![a-z]))?{_WORDS_PATTERN})\d*+"

# Common high-entropy false positives: UUIDs, placeholders, alphabet sequences, integrity hashes, and identifiers or
# paths made of words. Each pattern exempts only the characters that it matches.
ALLOWLIST_PATTERNS = (
    r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    r"(?i)(?<![a-z0-9])[a-z0-9]*?(example|placeholder|changeme|abcdefghij|0123456789)[a-z0-9]*",
    r"^sha(1|256|384|512)-.*",
    rf"^(?>{_IDENTIFIER_PART_PATTERN}[+/_-])*+{_IDENTIFIER_PART_PATTERN}=*$",
)

_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_SPANS_SQL_TYPE = "array<struct<kind: string, start: long, end: long>>"


def scan_secrets(
    docs: DataFrame, allowlist_patterns: tuple[str, ...] = ALLOWLIST_PATTERNS
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) spans, replacing any existing column of that name.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by rule order in this module.
    Matches of known patterns may overlap and are always reported. An entropy span is added unless earlier spans cover
    it. Matches of ``allowlist_patterns`` are removed from each entropy candidate before the rest is scanned. A null or
    empty text has no spans. Each row is scanned independently and in full, so null ids and duplicates are preserved.
    """
    allowlist = [re.compile(pattern) for pattern in allowlist_patterns]

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text, allowlist) for text in texts.to_pylist()],
            _SPANS_ARROW_TYPE,
        )

    return docs.withColumn(
        "secrets", map_texts(col("text"), scan_batch, _SPANS_SQL_TYPE)
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[SECRET]",
    allowlist_patterns: tuple[str, ...] = ALLOWLIST_PATTERNS,
) -> DataFrame:
    """Scan as in ``scan_secrets`` and replace spans in ``text`` with ``mask``, merging overlaps. Null stays null."""
    allowlist = [re.compile(pattern) for pattern in allowlist_patterns]

    def redact_text(text: str) -> tuple[str, list]:
        spans = find_secrets(text, allowlist)
        segments = []
        cursor = 0
        for _, start, end in spans:
            segments += [text[cursor:start]] * (start >= cursor)
            cursor = max(cursor, end)
        return mask.join([*segments, text[cursor:]]), spans

    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist()),
            pa.struct({"text": pa.string(), "spans": _SPANS_ARROW_TYPE}),
        )

    redacted_col = map_texts(
        col("text"), redact_batch, f"struct<text: string, spans: {_SPANS_SQL_TYPE}>"
    )
    output_cols = {
        "text": expr("nvl2(text, secrets.text, NULL)"),
        "secrets": col("secrets.spans"),
    }
    return docs.withColumn("secrets", redacted_col).withColumns(output_cols)


def find_secrets(text: str, allowlist: list[re.Pattern]) -> list[tuple[str, int, int]]:
    spans = [
        (rule.kind, *match.span())
        for rule in SECRET_PATTERNS
        for match in rule.pattern.finditer(text)
        if len(match[rule.group]) >= rule.min_length
    ]
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    for kind, start, end in _find_high_entropy_spans(text, allowlist):
        if 0 in covered[start:end]:
            spans.append((kind, start, end))
            covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span[1])


def _find_candidates(text: str, allowlist: list[re.Pattern]) -> Iterator[re.Match]:
    """Yield long runs of token characters, excluding plain words and allowlisted substrings."""
    pending_ranges = [(0, len(text))]
    while pending_ranges:
        for candidate in _CANDIDATE_PATTERN.finditer(text, *pending_ranges.pop()):
            if candidate[0].isalpha() and candidate[0][1:].islower():
                continue
            matches = (
                match
                for pattern in allowlist
                for match in pattern.finditer(candidate[0])
            )
            if not (
                allowed_spans := sorted(match.span() for match in matches if match[0])
            ):
                yield candidate
                continue
            offset, cursor = candidate.start(), 0
            for start, end in [*allowed_spans, (len(candidate[0]), 0)]:
                pending_ranges.append((offset + cursor, offset + start))
                cursor = max(cursor, end)


def _find_high_entropy_spans(
    text: str, allowlist: list[re.Pattern]
) -> Iterator[tuple[str, int, int]]:
    for candidate in _find_candidates(text, allowlist):
        for rule in ENTROPY_RULES:
            for run in rule.run.finditer(text, *candidate.span()):
                windows = enumerate(window_entropies(run[0], rule.window), run.start())
                if any(
                    bits >= rule.min_bits
                    and rule.mixed.match(text, pos, pos + rule.window)
                    for pos, bits in windows
                ):
                    yield rule.kind, *run.span()


def window_entropies(text: str, window_size: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window. Each step updates only two counts and their terms."""
    terms = [
        count * math.log2(count) if count else 0.0 for count in range(window_size + 1)
    ]
    counts: Counter[str] = Counter()
    total = 0.0
    for position, char_in in enumerate(text):
        counts[char_in] += 1
        total += terms[counts[char_in]] - terms[counts[char_in] - 1]
        if position >= window_size - 1:
            yield math.log2(window_size) - total / window_size
            char_out = text[position - window_size + 1]
            total -= terms[counts[char_out]] - terms[counts[char_out] - 1]
            counts[char_out] -= 1
