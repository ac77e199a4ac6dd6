import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, explode

from sheetledger.llm import line_dedup
from sheetledger.llm.line_dedup import (
    banded_edit_distance,
    dedup_lines,
    find_similar_lines,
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


def generate_similar_lines(n):
    rng = random.Random(n)
    base_lines = [
        "".join(rng.choices("abé😀 ", k=rng.randint(5, 24))) for _ in range(10)
    ] + ["a" * 12, ""]
    return [
        apply_random_edits(rng.choice(base_lines), rng.randint(0, 3), rng)
        for _ in range(n)
    ]


def test_banded_distance_matches_full_edit_distance(spark):
    rng, bands = random.Random(0), [0, 1, 2, 5, 30]
    pairs = [
        (line, apply_random_edits(line, rng.randint(0, 7), rng))
        for line in generate_similar_lines(600)
    ]
    pairs += [
        ("", ""),
        ("", "ab"),
        (generate_text(1), apply_random_edits(generate_text(1), 25, rng)),
        (generate_text(1), generate_text(2)),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    actual = pairs_df.select(
        *(banded_edit_distance(col("one"), col("other"), band) for band in bands)
    ).collect()
    assert [list(row) for row in actual] == [
        [min(edit_distance(*pair), band + 1) for band in bands] for pair in pairs
    ]


@pytest.mark.parametrize("max_edits", [1, 3])
def test_join_finds_every_similar_pair(spark, max_edits):
    lines = generate_similar_lines(200)
    distinct_lines = [line for line in dict.fromkeys(lines) if len(line) >= 6]
    pairs = [
        (later, earlier, edit_distance(earlier, later))
        for earlier, later in combinations(distinct_lines, 2)
    ]
    result_df = find_similar_lines(
        documents(spark, enumerate(lines)), max_edits, min_length=6
    )
    assert collect_multiset(result_df) == Counter(
        pair for pair in pairs if pair[2] <= max_edits
    )


def test_edit_threshold_scales_with_shorter_line_length(spark):
    lines = list(
        dict.fromkeys(
            generate_similar_lines(200)
            + [generate_text(1)[:length] for length in range(8, 24)]
        )
    )
    pairs = [
        (later, earlier, edit_distance(earlier, later))
        for earlier, later in combinations(lines, 2)
    ]
    expected = Counter(
        pair
        for pair in pairs
        if pair[2] <= min(len(pair[0]) // 10, len(pair[1]) // 10, 2)
    )
    assert {10, 19, 20} <= {
        min(len(later), len(earlier)) for later, earlier, _ in expected
    }
    assert (
        collect_multiset(find_similar_lines(documents(spark, enumerate(lines))))
        == expected
    )


def test_dedup_matches_brute_force_without_python_udfs(
    spark, large_input_plans, monkeypatch
):
    lines = generate_similar_lines(240)
    checkpoint_inputs = []
    original_checkpoint = line_dedup.checkpoint
    monkeypatch.setattr(
        line_dedup,
        "checkpoint",
        lambda df: checkpoint_inputs.append(df) or original_checkpoint(df),
    )

    def should_keep(index):
        line = lines[index]
        near_matches = (
            min(len(line), len(other)) >= 8 and edit_distance(line, other) <= 2
            for other in lines[:index]
        )
        return not line.strip() or not (line in lines[:index] or any(near_matches))

    docs_df = documents(
        spark,
        [(start, "\n".join(lines[start : start + 6])) for start in range(0, 240, 6)],
    )
    retained_lines = {
        start: [lines[i] for i in range(start, start + 6) if should_keep(i)]
        for start in range(0, 240, 6)
    }
    result_df = dedup_lines(docs_df, min_length=8)
    expected = Counter(
        (doc_id, "\n".join(doc_lines), 6, 6 - len(doc_lines))
        for doc_id, doc_lines in retained_lines.items()
    )
    assert (
        collect_multiset(result_df, "doc_id", "text", "n_lines", "n_removed")
        == expected
    )
    plan_text = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*checkpoint_inputs, result_df]
    )
    assert not any(
        operator in plan_text
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def generate_templated_lines(
    n, template, field_length, alphabet="abcdefghijklmnopqrstuvwxyzé😀"
):
    rng = random.Random(template)
    return [
        template.format(
            *("".join(rng.choices(alphabet, k=field_length)) for _ in range(3))
        )
        for _ in range(n)
    ]


def test_splitting_skewed_buckets_preserves_all_pairs(spark, monkeypatch, written):
    monkeypatch.setattr(line_dedup, "CROWD_LINES", 25)
    rng = random.Random(0)
    lines = generate_templated_lines(
        50, "Posted in the forum by {}", 6, "ab😀"
    ) + generate_templated_lines(40, "{} wrote this to {}", 4)
    lines += generate_templated_lines(
        40, "aaaaaaaaaaaaaaaaaaaa{}", 3, "abcd"
    ) + generate_similar_lines(60)
    lines = list(
        dict.fromkeys(
            lines
            + [apply_random_edits(line, rng.randint(1, 3), rng) for line in lines[::2]]
        )
    )
    pairs = [
        (later, earlier, edit_distance(earlier, later))
        for earlier, later in combinations(lines, 2)
    ]
    expected = Counter(
        pair
        for pair in pairs
        if pair[2] <= min(len(pair[0]) // 10, len(pair[1]) // 10, 2)
    )
    assert (
        collect_multiset(find_similar_lines(documents(spark, enumerate(lines))))
        == expected
    )
    assert sum("keys" in df.columns for df in written) > 1


def test_templated_lines_are_not_paired(spark, written):
    lines = generate_templated_lines(1500, "All rights are reserved by the {}", 24)
    lines += generate_templated_lines(
        1500, "{} has answered the question that was put to everybody by {}", 12
    )
    near_duplicate = lines[0][:-3] + "??" + lines[0][-1]
    assert collect_multiset(
        find_similar_lines(documents(spark, enumerate([*lines, near_duplicate])))
    ) == {(near_duplicate, lines[0], 2): 1}
    bucket_sizes_df = (
        written[-1].select(explode("buckets.segment")).groupBy("col").count()
    )
    assert bucket_sizes_df.selectExpr("sum(count * count)").first()[0] < len(lines)
    plan_text = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in written
    )
    assert not any(
        operator in plan_text
        for operator in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )


def test_edge_case_rows(spark):
    last_line = LONG_TEXT.rpartition("\n")[2]
    rows = EDGE_CASE_ROWS + [(20, f"own\n\n{last_line}\n{last_line}!\n\nown\n")]
    actual = dedup_lines(documents(spark, rows)).collect()
    duplicate_rows = [(2, generate_text(1)), (None, generate_text(3))]
    expected = [
        (row[0], "") if row in duplicate_rows else row for row in EDGE_CASE_ROWS
    ] + [(20, "own\n\n\n")]
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(expected)
    rows_by_id = {row.doc_id: row for row in actual}
    assert [rows_by_id[doc_id].n_lines for doc_id in (5, 6, 7, 20)] == [0, 0, 2, 7]
    assert [tuple(line) for line in rows_by_id[20].removed] == [
        (2, -9, 449, 0, 0),
        (3, -9, 449, 1, 1),
        (5, 20, 0, 0, 0),
    ]


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
