import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from sheetledger.llm import queries
from sheetledger.llm.bk_tree import FAN_OUT, build_tree, find_hamming_edges, search_tree
from sheetledger.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, collect_multiset, documents, generate_text


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def groups(values, edges):
    components = {value: frozenset([value]) for value in values}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(values, radius):
    return groups(
        values,
        [
            (a, b)
            for a in values
            for b in values
            if a < b and (a ^ b).bit_count() <= radius
        ],
    )


def expected_components(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    components = group_by_hamming_distance({value for _, value in fingerprints}, 2)
    component_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        component_ids.setdefault(components[value], doc_id)
    return Counter(
        (doc_id, value, component_ids.get(components[value]))
        for doc_id, value in fingerprints
    )


def generate_clustered_values(n):
    rng = random.Random(n)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(values) < n:
        values.append(
            rng.choice(values)
            ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 4))})
        )
    return sorted(set(values))


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_radius_search_matches_brute_force(radius):
    values = generate_clustered_values(400)
    tree = build_tree(np.array(values, np.uint64))
    nodes = tree["value"].tolist()
    assert all(
        (nodes[slot // FAN_OUT] ^ value).bit_count() == slot % FAN_OUT
        for value, slot in tree[1:].tolist()
    )
    matches = [
        (values[probe], nodes[node])
        for probe, node in zip(*search_tree(tree, np.uint64(values), radius))
    ]
    assert sorted(matches) == [
        (a, b) for a in values for b in values if (a ^ b).bit_count() <= radius
    ]


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_oversized_buckets_preserve_connected_components(
    spark, large_input_plans, broadcast_bytes
):
    values = generate_clustered_values(600)
    df = spark.createDataFrame(
        [(int(value),) for value in np.uint64(values).view(np.int64)],
        "fingerprint long",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_hamming_edges(df, 2, 8, broadcast_bytes).collect()
    ]
    assert groups(values, edges) == group_by_hamming_distance(values, 2)


def test_sample_matches_brute_force(spark, sample_folder):
    rows = (
        queries.read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = Counter(
        (doc_id, f"{value:016x}", component)
        for doc_id, value, component in expected_components(rows)
    )
    assert (
        collect_multiset(
            queries.simhash_components(spark, sample_folder),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == expected
    )


def test_deduplicates_edge_case_rows_and_near_duplicates(spark):
    rows = (
        EDGE_CASE_ROWS
        + [(20 + n, f"{generate_text(7, 3000)} ending{n}") for n in range(6)]
        + [(30, "Two WORDS"), (31, "É\xa0x")]
    )
    docs = documents(spark, rows)
    expected = expected_components(rows)
    results = find_near_duplicates(docs).collect()
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in results
        )
        == expected
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [1, 3, 3, None, 5, 8, -9, 20, 30, 31]
    )


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
