"""Small corpora. All their texts are made up for the tests."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "ly", "and", "ou", "st", "ed", "ea"],
    "de": ["sch", "ung", "ei", "ü", "keit", "ch", "ver", "ß", "ä", "tz"],
    "ru": ["ст", "ов", "на", "ый", "пр", "же", "ли", "ка", "що", "ть"],
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "score",
    "label",
    "fingerprint",
    "offset",
    "length",
    "line",
    "hits",
    "secrets",
    "kept",
    "a.b",
]


def generate_text(seed: int, n_words: int = 60, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, alphabet: str = "abéz"
) -> str:
    for _ in range(n_edits):
        offset = rng.randrange(len(text) + 1)
        n_inserted, n_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:offset]
            + rng.choice(alphabet) * n_inserted
            + text[offset + n_deleted :]
        )
    return text


LONG_TEXT = "\n".join(generate_text(1000 + line, 400) for line in range(450))

EDGE_CASE_ROWS = [
    (1, generate_text(1)),
    (1, generate_text(1)),
    (2, generate_text(1)),
    (3, generate_text(3)),
    (3, generate_text(33)),
    (None, generate_text(4)),
    (None, generate_text(3)),
    (5, None),
    (6, ""),
    (7, " \t\n"),
    (8, "Ünï\x00 😀 İ 中文"),
    (-9, LONG_TEXT),
    (None, None),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a two-partition DataFrame with extra columns whose names collide with those the operators use."""
    df = spark.createDataFrame(list(rows), schema).coalesce(2)
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def labels(
    spark: SparkSession, rows: Iterable[tuple], label_type: str = "int"
) -> DataFrame:
    return spark.createDataFrame(list(rows), f"doc_id long, label {label_type}")


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def edit_distance(source: str, target: str, anywhere: bool = False) -> int:
    """Compute the Levenshtein distance. If ``anywhere``, match ``source`` to the closest substring of ``target``."""
    row = [0] * (len(target) + 1) if anywhere else list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
