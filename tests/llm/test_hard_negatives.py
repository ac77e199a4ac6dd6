import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from sheetledger.llm.hard_negatives import MiningConfig, mine_hard_negatives
from sheetledger.llm.residues import ResidueSystem
from tests.llm.corpora import collect_multiset

SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_negatives(
    rows: list[tuple], anchor_modulus: int, config: MiningConfig
) -> Counter:
    valid_rows = [
        (vec_id, [math.floor(config.scale * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = Counter()
    for i, (anchor_id, anchor, anchor_label) in enumerate(valid_rows):
        if anchor_id % anchor_modulus:
            continue
        ranking = sorted(
            (-sum(a * b for a, b in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, vector, label in valid_rows[:i] + valid_rows[i + 1 :]
        )
        for positive_score, positive_id in [
            (-score, vec_id) for score, vec_id, same_label in ranking if same_label
        ][: config.n_positives]:
            negatives = [
                (vec_id, -score)
                for score, vec_id, same_label in ranking
                if not same_label
                and config.min_percent * positive_score
                <= -100 * score
                <= config.max_percent * positive_score
            ]
            for rank, (negative_id, negative_score) in enumerate(
                negatives[: config.n_negatives], 1
            ):
                triplets[
                    anchor_id,
                    positive_id,
                    rank,
                    negative_id,
                    positive_score,
                    negative_score,
                ] += 1
    return triplets


def collect_mined_negatives(
    spark,
    rows: list[tuple],
    anchor_modulus: int,
    config: MiningConfig = MiningConfig(),
    **options
) -> Counter:
    conflicting_columns = dict.fromkeys(
        ["serial", "is_anchor", "score", "rank", "lane"], lit("extra")
    )
    vectors_df = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    return collect_multiset(
        mine_hard_negatives(
            vectors_df, col("vec_id") % anchor_modulus == 0, config, **options
        )
    )


@pytest.mark.parametrize(
    ("width", "magnitude"), [(1, 1), (64, 150), (3000, 125), (2500, 10**6), (7, 10**9)]
)
def test_inner_products_are_exact_beyond_float_precision(width, magnitude):
    rng = np.random.default_rng(width)
    left, right = (
        rng.integers(-magnitude, magnitude + 1, (n_rows, width)) for n_rows in (9, 40)
    )
    left[0], left[1], right[0], right[1] = magnitude, -magnitude, magnitude, 0
    system = ResidueSystem.for_products(left, right)
    products = system.inner_products(system.encode(left), system.encode(right))
    assert system.encode(left).dtype == np.float32
    assert products.tolist() == (left.astype(object) @ right.astype(object).T).tolist()


def test_small_vectors_use_few_primes_and_int64_overflow_raises():
    assert (
        len(
            ResidueSystem.for_products(
                np.full((1, 64), 32), np.full((1, 64), 32)
            ).primes
        )
        == 3
    )
    with pytest.raises(OverflowError):
        ResidueSystem.for_products(np.array([[4e9]]), np.array([[4e9]]))


@pytest.mark.parametrize("tile_components", [1 << 22, 70])
def test_tiled_mining_matches_brute_force_on_ties_and_edge_cases(
    spark, large_input_plans, tile_components
):
    rng = random.Random(1)
    rows = [
        (n, [rng.randint(-2, 3) / 7 for _ in range(5)], rng.choice("abc"))
        for n in range(-20, 130)
    ]
    rows += [(n, rows[20][1], rng.choice("ab")) for n in range(200, 280)]
    rows += [
        rows[20],
        rows[21],
        (10, [0.5] * 5, "b"),
        (None, [0.5] * 5, "a"),
        (300, None, "a"),
        (310, [1.0], None),
    ]
    rows += [
        (320, [0.1, None], "a"),
        (330, [math.nan], "a"),
        (340, [-math.inf], "b"),
        (350, [], "a"),
    ]
    rows += [(360, [0.4, 0.4], "b"), (370, [0.2] * 7, "c"), (380, [0.3] * 5, "alone")]
    expected = brute_force_negatives(rows, 10, MiningConfig())
    assert len(expected) > 1000
    assert (
        collect_mined_negatives(spark, rows, 10, tile_components=tile_components)
        == expected
    )


def test_score_bounds_are_inclusive_for_large_scores(spark):
    magnitude = 10**8
    scores = {1: 29, 2: 30, 3: 90, 4: 91, 5: -50}
    rows = [
        (0, [magnitude + 1.0], "a"),
        (7, [100.0 * magnitude], "a"),
        (8, [-100.0], "a"),
    ]
    rows += [
        (vec_id, [float(score * magnitude)], "b") for vec_id, score in scores.items()
    ]
    score_unit = magnitude * (magnitude + 1)
    assert collect_mined_negatives(spark, rows, 100, MiningConfig(scale=1)) == Counter(
        [
            (0, 7, 1, 3, 100 * score_unit, 90 * score_unit),
            (0, 7, 2, 2, 100 * score_unit, 30 * score_unit),
        ]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], "a"), (2, [1.0], "b")], [(0, [1.0], "a")]]
)
def test_returns_empty_without_rows_anchors_or_positives(spark, rows):
    assert collect_mined_negatives(spark, rows, 100) == Counter()
