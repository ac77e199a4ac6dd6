import hashlib
from collections import Counter
from itertools import batched

import pytest
from pyspark.sql.functions import col, lit

from sheetledger.llm.merkle import Manifest
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, documents, generate_text

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
GROUP_SIZES = {"en": 70, "de": 9, "Z": 8, "￿": 1, "😀": 2, "": 1, "fr": 64, "es": 3}
ROWS = [(doc_id, "web", None, None, text) for doc_id, text in EDGE_CASE_ROWS] + [
    (1000 * group - n, None, lang, n, generate_text(n, 5).title())
    for group, (lang, size) in enumerate(GROUP_SIZES.items(), 1)
    for n in range(size)
]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def tree(level: list[str], arity: int) -> tuple[str, list[tuple]]:
    """Build a Merkle tree bottom-up and return its root and each leaf's inclusion proof."""
    positions, proofs = list(range(len(level))), [()] * len(level)
    while len(level) > 1:
        sibling_groups = list(batched(level, arity))
        for leaf, (parent, offset) in enumerate(
            divmod(position, arity) for position in positions
        ):
            proofs[leaf] += (
                (
                    offset,
                    sibling_groups[parent][:offset]
                    + sibling_groups[parent][offset + 1 :],
                ),
            )
        level, positions = [digest(*siblings) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return level[0], proofs


def brute_force_root_and_proofs(rows: list[tuple], arity: int) -> tuple[str, Counter]:
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, hash_leaf(row))
    )
    groups = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    subtrees = [tree([hash_leaf(row) for row in group], arity) for group in groups]
    root, subroot_proofs = tree([subroot for subroot, _ in subtrees], arity)
    return root, Counter(
        (row[0], hash_leaf(row), subroot, leaf_proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, leaf_proof in zip(group, proofs)
    )


def collect_proofs(proofs_df) -> Counter:
    return Counter(
        (
            row.doc_id,
            row.leaf,
            row.subroot,
            tuple((step.position, tuple(step.siblings)) for step in row.proof),
        )
        for row in proofs_df.collect()
    )


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory) -> Manifest:
    folder = tmp_path_factory.mktemp("manifest")
    Manifest.build(documents(spark, ROWS, SCHEMA)).write(folder)
    return Manifest.read(spark, folder)


@pytest.mark.parametrize(
    ("rows", "arity"),
    [
        (ROWS, 8),
        (ROWS[:1], 8),
        ([ROWS[0], ROWS[-1]], 8),
        (ROWS[:1] * 20 + ROWS[2:5], 3),
    ],
    ids=["odd rows", "one row", "lone leaves", "one group of repeats"],
)
def test_proofs_match_bottom_up_reference(spark, large_input_plans, rows, arity):
    docs_df = (
        documents(spark, rows, SCHEMA)
        .withColumns({"route": lit(1), "leaf": lit(1)})
        .repartition(3)
    )
    manifest, (root, expected) = Manifest.build(
        docs_df, arity=arity
    ), brute_force_root_and_proofs(rows, arity)
    verified_df = manifest.verify(manifest.entries.withColumn("claimed", col("leaf")))
    assert (manifest.root, collect_proofs(verified_df)) == (root, expected)
    assert collect_multiset(verified_df, "folded_root", "verified") == Counter(
        {(root, True): len(rows)}
    )
    assert set(collect_multiset(manifest.nodes, "digest").values()) <= {1}


def test_saved_manifest_generates_proofs_for_requested_entries(spark, saved):
    requested_ids = [1000, 931, 4000, None]
    requests_df = saved.entries.filter(
        col("doc_id").isin(requested_ids) | col("doc_id").isNull()
    ).drop("leaf")
    unmatched_df = spark.createDataFrame(
        [(0, None), (0, ""), (0, "77"), (0, "0000000")], requests_df.schema
    )
    proofs_df = saved.prove(requests_df.union(unmatched_df))
    assert collect_proofs(proofs_df.filter("leaf IS NOT NULL")) == Counter(
        p for p in brute_force_root_and_proofs(ROWS, 8)[1] if p[0] in requested_ids
    )
    assert collect_multiset(
        proofs_df.filter("doc_id = 0"), "leaf", "subroot", "proof"
    ) == Counter({(None, None, None): 4})


def test_verify_copy_fails_only_for_modified_or_unknown_rows(spark, saved):
    # These modifications are synthetic test data.
    modified_rows = [
        (*ROWS[20][:4], ROWS[20][4].lower()),
        (5, "web", None, None, ""),
        (6, "web", "en", None, ""),
    ]
    unknown_rows = [(77, "web", None, None, "new"), (None, "web", None, None, "new")]
    verification_df = saved.verify_copy(
        documents(spark, ROWS[:30] + modified_rows + unknown_rows, SCHEMA)
    )
    result_df = verification_df.selectExpr(
        "claimed", "verified", "folded_root IS NOT NULL AS is_known"
    )
    expected = [
        (hash_leaf(row), row in ROWS, row not in unknown_rows)
        for row in ROWS[:30] + modified_rows + unknown_rows
    ]
    assert collect_multiset(result_df) == Counter(expected)


def test_empty_manifest_has_no_root(spark, tmp_path):
    Manifest.build(documents(spark, [], SCHEMA)).write(tmp_path)
    manifest = Manifest.read(spark, tmp_path)
    assert (manifest.root, manifest.prove(manifest.entries).collect()) == (None, [])
    assert collect_multiset(
        manifest.verify_copy(documents(spark, ROWS[:1], SCHEMA)), "verified"
    ) == Counter([(False,)])
