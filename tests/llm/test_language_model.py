import math
import string
from collections import Counter

import pytest

from sheetledger.llm import queries
from sheetledger.llm.count_tables import NgramCounts, compute_leave_one_out_scores
from sheetledger.llm.language_model import compute_backoff_scores
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def tokens(text):
    words = [word.decode().lower() for word in (text or "").encode().split()]
    return [word.strip(string.punctuation) or word for word in words]


def ngram_counts(texts, order):
    """Count n-grams up to the given order. The empty tuple maps to the total token count."""
    return Counter(
        tuple(words[end - n : end])
        for words in map(tokens, texts)
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def expected_scores(rows, order, train_rows=None):
    counts = ngram_counts(
        [text for _, text in (rows if train_rows is None else train_rows)], order
    )
    for doc_id, text in rows:
        held_out_counts, words = ngram_counts(
            [text] if train_rows is None else [], order
        ), tokens(text)

        def score(ngram):
            if count := counts[ngram] - held_out_counts[ngram]:
                return count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
            return 0.4 * (
                score(ngram[1:])
                if len(ngram) > 1
                else 1 / max(counts[()] - held_out_counts[()], 1)
            )

        log_score = sum(
            math.log10(score(tuple(words[max(end - order, 0) : end])))
            for end in range(1, len(words) + 1)
        )
        yield doc_id, len(words), sum(
            counts[word,] == held_out_counts[word,] for word in words
        ), log_score


def assert_scores(result_df, expected):
    def sort_key(row):
        return str(row[0]), row[1], row[3]

    for row, expected_row in zip(
        sorted(result_df.collect(), key=sort_key),
        sorted(expected, key=sort_key),
        strict=True,
    ):
        assert tuple(row)[:4] == pytest.approx(expected_row)
        assert row.perplexity == (
            pytest.approx(10 ** (-expected_row[3] / expected_row[1]))
            if expected_row[1]
            else None
        )


def test_sample_matches_brute_force(spark, sample_folder):
    rows = (
        queries.read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_scores(
        queries.language_model_scores(spark, sample_folder), expected_scores(rows, 3)
    )


def test_edge_case_rows_across_multiple_blocks(spark):
    rows = EDGE_CASE_ROWS + [(20, "the " * 500), (21, "The, the"), (22, "... !")]
    assert_scores(
        compute_backoff_scores(documents(spark, rows), order=2, block_bytes=40),
        expected_scores(rows, 2),
    )


@pytest.mark.parametrize("n_training", [0, 30])
def test_scores_against_training_corpus(spark, n_training):
    rows = [(n, generate_text(n)) for n in range(25, 35)]
    train_rows = [(n, generate_text(n, 90)) for n in range(n_training)]
    result_df = compute_backoff_scores(
        documents(spark, rows), documents(spark, train_rows), order=4, block_bytes=2000
    )
    assert_scores(result_df, expected_scores(rows, 4, train_rows))


def test_count_tables_round_trip_and_score_new_corpus(spark, tmp_path):
    train_rows = [(n, generate_text(n % 12, 90)) for n in range(20)]
    rows = [(1, generate_text(3)), (2, None), (3, generate_text(40))]
    NgramCounts.of(documents(spark, train_rows), block_bytes=2000).write(
        tmp_path / "model"
    )
    counts = NgramCounts.read(spark, tmp_path / "model")
    expected = ngram_counts([text for _, text in train_rows], 3)
    assert counts.n_tokens == expected.pop(())
    assert sorted(
        row["count"] for table in counts.tables for row in table.collect()
    ) == sorted(expected.values())
    assert_scores(
        counts.score(documents(spark, rows)), expected_scores(rows, 3, train_rows)
    )


def test_count_tables_use_native_spark_aggregations_and_joins(
    spark, large_input_plans, written
):
    scores_df = compute_leave_one_out_scores(
        documents(spark, EDGE_CASE_ROWS), block_bytes=400
    )
    _, count_plan, *_, join_plan, sum_plan = (
        str(df._jdf.queryExecution().optimizedPlan()) for df in [*written, scores_df]
    )
    assert "Generate" in count_plan and "Aggregate [gram" in count_plan
    assert "Generate" in join_plan and "Join Inner, (gram" in join_plan
    assert "Aggregate [block" in sum_plan
    assert_scores(scores_df, expected_scores(EDGE_CASE_ROWS, 3))


def test_symbol_only_text_has_higher_perplexity_than_prose(spark):
    texts = [
        "!!! ??? ### ...",
        "--- *** $$$ %%%",
        "the cat sat on the mat",
        "the dog sat on the rug",
    ]
    *symbol_rows, cat_row, dog_row = (
        compute_backoff_scores(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        row.n_unseen == 4
        and row.perplexity > max(cat_row.perplexity, dog_row.perplexity)
        for row in symbol_rows
    )


def test_empty_input(spark):
    assert compute_backoff_scores(documents(spark, [])).collect() == []
