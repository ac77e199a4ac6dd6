import random
from collections import Counter

import numpy as np
import pytest

from sheetledger.llm import qgram_index, queries
from sheetledger.llm.decontamination import (
    LeakRule,
    flag_contamination,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    edit_distance,
    apply_random_edits,
    generate_text,
)

BENCHMARK_ITEMS = [generate_text(n, 25 + 20 * n, "de") for n in range(4)]


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def symbols(text):
    return np.array([ord(char) for char in text], np.uint32)


@pytest.mark.parametrize("seed", range(8))
def test_qgram_filter_finds_all_matches_within_edit_budget(monkeypatch, seed):
    monkeypatch.setattr(qgram_index, "_MAX_HITS", 50)
    rng = random.Random(seed)
    passages = [
        "".join(rng.choices("abéz", k=rng.randint(12, 60))) for _ in range(12)
    ] + ["a" * 20]
    text = "".join(
        apply_random_edits(passage, rng.randint(0, 12), rng) + "z" * rng.randrange(9)
        for passage in passages
    )
    index = qgram_index.PassageIndex(
        [symbols(passage) for passage in passages], q=4, edit_rate=0.15
    )
    matches = index.occurrences(symbols(f"{'-' * 10}{text}{'-' * 10}")).tolist()
    for passage_id, passage in enumerate(passages):
        min_distance = edit_distance(passage, text, anywhere=True)
        actual_distance = min(
            (edits for matched_id, _, _, edits in matches if matched_id == passage_id),
            default=None,
        )
        assert actual_distance == (
            min_distance if min_distance <= index.budgets[passage_id] else None
        )
    padded = f"{'-' * 10}{text}{'-' * 10}"
    assert all(
        edit_distance(passages[matched_id], padded[start:end]) <= edits
        for matched_id, start, end, edits in matches
    )


def min_excerpt_edit_distance(passage, text, min_length, edit_rate):
    """Return the minimum distance of any excerpt within its edit budget, or None. Uses a full DP table per offset."""
    distances = []
    for start in range(len(passage) - min_length + 1):
        row = [0] * (len(text) + 1)
        for length, passage_char in enumerate(passage[start:], 1):
            prev_row, row = row, [length]
            for j, text_char in enumerate(text):
                row.append(
                    min(
                        prev_row[j] + (passage_char != text_char),
                        prev_row[j + 1] + 1,
                        row[j] + 1,
                    )
                )
            if length >= min_length and min(row) <= edit_rate * length:
                distances.append(min(row))
    return min(distances, default=None)


@pytest.mark.parametrize("seed", range(6))
def test_edited_excerpts_at_every_offset_match_brute_force(seed):
    rng = random.Random(seed)
    passage = "".join(rng.choices("abéz", k=60))
    index = qgram_index.PassageIndex(
        [symbols(passage)], q=4, edit_rate=0.125, min_length=20
    )
    for start in range(45):
        # The corrupted excerpts are synthetic test data.
        excerpt = apply_random_edits(
            passage[start : start + rng.randint(16, 48)], rng.randint(0, 9), rng
        )
        text = f"-----{excerpt}-----"
        matches = index.occurrences(symbols(text))
        assert min(matches[:, 3], default=None) == min_excerpt_edit_distance(
            passage, text, 20, 0.125
        )


@pytest.mark.parametrize("length", [159, 700])
def test_detects_verbatim_excerpts_at_every_offset(spark, length):
    item = "".join(random.Random(length).choices("abcdefghijklmnop", k=length))
    starts = range(length - 79)
    items_df = benchmark(spark, [(0, item)])
    too_short = [(-1, f"zzzz {item[start : start + 71]} zzzz") for start in starts]
    docs_df = documents(
        spark,
        [(start, f"zzzz {item[start : start + 80]} zzzz") for start in starts]
        + too_short,
    )
    coverage_df = find_leaks(docs_df, items_df).selectExpr(
        "doc_id", "start <= 5 AND end >= 85 AS covers", "edits"
    )
    assert collect_multiset(coverage_df) == Counter(
        (start, True, 0) for start in starts
    )
    assert collect_multiset(
        drop_contaminated(docs_df, items_df), "doc_id", "text"
    ) == Counter(too_short)


def test_leak_rule_is_consistent_across_text_and_item_lengths(spark):
    rng = random.Random(0)
    items = [
        "".join(rng.choices("abcdefghijklmnop", k=length))
        for length in (5, 19, 20, 45, 79, 80, 95, 200)
    ]
    # The corrupted excerpts are synthetic test data.
    cases = [
        (
            item_id,
            apply_random_edits(
                item[start:][: rng.choice([5, 40, 72, 79, 90, 200])],
                rng.choice([0, 0, 2, 9]),
                rng,
            ),
        )
        for item_id, item in enumerate(items)
        for start in [0] * 8 + [1, 3, 7, 12]
    ] + [(7, items[7][50:129]), (7, items[7][50:121])]

    def is_contaminated(item, text):
        return (
            item == text
            if len(item) < 20
            else min_excerpt_edit_distance(item, text, min(len(item), 80), 0.1)
            is not None
        )

    flagged_df = flag_contamination(
        documents(spark, enumerate(text for _, text in cases)),
        benchmark(spark, enumerate(items)),
    )
    expected = [
        (doc_id, is_contaminated(items[item_id], text))
        for doc_id, (item_id, text) in enumerate(cases)
    ]
    assert collect_multiset(flagged_df, "doc_id", "contaminated") == Counter(expected)
    assert [is_leak for _, is_leak in expected[-2:]] == [True, False]


def test_short_items_require_exact_whole_word_match(spark):
    items_df = benchmark(
        spark,
        [
            (0, "Who wrote Moby Dick?"),
            (1, "白鲸是谁写的"),
            (2, "who wrote moby-dick"),
            (3, "?!"),
        ],
    )
    texts = [
        "Q: WHO wrote\nMoby Dick",
        "who wrote Moby Dickens",
        "请问白鲸是谁写的呢",
        "who wrote",
        "Moby Dick",
        "?!",
    ]
    docs_df = documents(spark, enumerate(texts)).coalesce(1)
    assert collect_multiset(find_leaks(docs_df, items_df)) == Counter(
        [(0, 0, 3, 22, 0), (0, 2, 3, 22, 0), (2, 1, 2, 8, 0)]
    )
    assert [row.doc_id for row in drop_contaminated(docs_df, items_df).collect()] == [
        1,
        3,
        4,
        5,
    ]


def test_edit_budget_scales_with_excerpt_length(spark):
    item = "".join(random.Random(0).choices("abcdefghijklmnop", k=700))
    # Synthetic 120-character excerpts with 12 or 13 substitutions in the middle, too many for any 80-character window.
    rows = [
        (n, item[start : start + 54] + "z" * n + item[start + 54 + n : start + 120])
        for start in range(581)
        for n in (12, 13)
    ]
    flagged_df = flag_contamination(
        documents(spark, rows), benchmark(spark, [(0, item)])
    )
    assert collect_multiset(flagged_df, "doc_id", "contaminated") == {
        (12, True): 581,
        (13, False): 581,
    }


@pytest.mark.parametrize(
    "rule",
    [LeakRule(), LeakRule(index_length=800)],
    ids=["one index", "several indexes"],
)
def test_detects_exact_copies_edited_copies_and_excerpts(spark, rule):
    texts = [
        f"😀 {BENCHMARK_ITEMS[3]}. {generate_text(1)}",
        BENCHMARK_ITEMS[1].replace("ß", "ẞ").upper().replace(" ", ",\n  "),
        generate_text(2) + apply_random_edits(BENCHMARK_ITEMS[2], 20, random.Random(1)),
        LONG_TEXT + BENCHMARK_ITEMS[3][100:330],
        BENCHMARK_ITEMS[0][:80],
        BENCHMARK_ITEMS[0][80:],
        generate_text(99, 300, "de") + " short items",
    ]
    items_df = benchmark(
        spark,
        [
            *enumerate(BENCHMARK_ITEMS),
            (4, "short item"),
            (5, None),
            (6, ""),
            (3, BENCHMARK_ITEMS[3]),
        ],
    )
    docs_df = documents(spark, enumerate(texts)).coalesce(1)
    leaks = find_leaks(docs_df, items_df, rule).collect()
    assert sorted(
        row.doc_id for row in drop_contaminated(docs_df, items_df, rule).collect()
    ) == [4, 5, 6]
    assert sorted({(leak.doc_id, leak.item_id) for leak in leaks}) == [
        (0, 3),
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert [tuple(leak) for leak in leaks if leak.doc_id == 0] == [
        (0, 3, 2, 2 + len(BENCHMARK_ITEMS[3]), 0)
    ]


def test_flags_sample_documents_containing_benchmark_items(spark, sample_folder):
    items = [
        row.text.lower().split()
        for row in queries.read_table(spark, sample_folder, "benchmark").collect()
    ]
    docs = queries.read_table(spark, sample_folder, "documents").collect()
    normalized = {row.doc_id: " ".join(row.text.lower().split()) for row in docs}
    expected = Counter(
        (doc_id, any(" ".join(item) in text for item in items))
        for doc_id, text in normalized.items()
    )
    assert (
        collect_multiset(
            queries.benchmark_contamination(spark, sample_folder),
            "doc_id",
            "contaminated",
        )
        == expected
    )


def test_handles_edge_case_rows(spark):
    contaminated_rows = [
        (1, BENCHMARK_ITEMS[0]),
        (1, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1] + BENCHMARK_ITEMS[0]),
    ]
    docs_df = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    items_df = benchmark(spark, [(None, BENCHMARK_ITEMS[0]), (1, BENCHMARK_ITEMS[1])])
    expected = Counter(
        [(doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS] + [(1, 1), (1, 1), (None, 2)]
    )
    assert (
        collect_multiset(flag_contamination(docs_df, items_df), "doc_id", "n_items")
        == expected
    )
    clean_df = drop_contaminated(docs_df, items_df)
    assert clean_df.columns == docs_df.columns and collect_multiset(
        clean_df, "doc_id", "text"
    ) == Counter(EDGE_CASE_ROWS)


def test_handles_empty_tables(spark):
    assert (
        flag_contamination(
            documents(spark, []), benchmark(spark, enumerate(BENCHMARK_ITEMS))
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, enumerate(BENCHMARK_ITEMS)), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_multiple_indexes_scan_corpus_once(spark, written):
    docs_df = documents(
        spark, enumerate([*BENCHMARK_ITEMS, generate_text(99, 300, "de"), None])
    )
    items_df = benchmark(spark, list(enumerate(BENCHMARK_ITEMS)))
    rule = LeakRule(index_length=100)
    assert collect_multiset(
        find_leaks(docs_df, items_df, rule), "doc_id", "item_id"
    ) == {(n, n): 1 for n in range(len(BENCHMARK_ITEMS))}
    assert sum("key" in df.columns for df in written) == 1
    clean_df = drop_contaminated(docs_df, items_df, rule)
    assert collect_multiset(clean_df, "doc_id") == {
        (len(BENCHMARK_ITEMS),): 1,
        (len(BENCHMARK_ITEMS) + 1,): 1,
    }
    assert "Exchange" not in clean_df._jdf.queryExecution().executedPlan().toString()
