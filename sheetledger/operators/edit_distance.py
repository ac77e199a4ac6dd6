"""Find all pairs of strings within a given edit distance without a cross join. There are no false negatives.

An edit inserts, deletes or substitutes one code point. Each string is assigned signatures such that any two matching
strings share at least one, and only strings with a common signature are compared.
"""

from collections.abc import Sequence
from itertools import count
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from sheetledger.operators.joins import lookup, tiled_join
from sheetledger.operators.partitions import repartition_by_row_count

# Deletion variants are highly selective, but their number grows with string length, so these limits cap their use.
MAX_SHORT_TEXT_LENGTH = 128
VARIANTS_PER_TEXT = 10_000


def find_fuzzy_matches(
    probes: DataFrame, targets: DataFrame, max_edits: int
) -> DataFrame:
    """Return ``probe``, ``target`` and ``distance`` for all pairs within ``max_edits``.

    Both inputs must have distinct ``text`` values. Two matching strings become equal after deleting at most
    ``max_edits`` characters from each. These deletion variants retain almost the entire string, so names that only
    share a word such as "Services" are never compared. Long strings would produce too many variants and are matched
    on segments instead.
    """
    cutoff = next(
        n
        for n in count()
        if n == MAX_SHORT_TEXT_LENGTH
        or comb(n + max_edits, max_edits) > VARIANTS_PER_TEXT
    )
    # Force a sort-merge join: Spark's size estimate misses the hundreds of variants per string, so it would broadcast.
    variant_candidates = lookup(
        _generate_deletion_variants(
            probes.filter(f"length(text) <= {cutoff + max_edits}"), max_edits, "probe"
        ),
        _generate_deletion_variants(
            targets.filter(f"length(text) <= {cutoff}"), max_edits, "target"
        ).hint("merge"),
        "signature",
    )
    segment_candidates = _find_segment_candidates(
        probes, targets, [], max_edits, longer_than=cutoff
    )
    return _verify_candidates(
        variant_candidates.select("probe", "target").union(segment_candidates),
        max_edits,
    )


def find_single_edit_edges(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return edges (``keys``, ``probe``, ``target``) with the same connected components as all single-edit pairs.

    A string's signatures are its splits into a prefix and a suffix with at most one character dropped between them.
    All strings that share a signature are within one edit of each other, so linking each to the group's minimum
    connects them without enumerating every pair.
    """
    splits = (
        texts.filter(f"length(text) <= {MAX_SHORT_TEXT_LENGTH}")
        .selectExpr(*keys, "text", "explode(sequence(0, 2 * length(text))) AS cut")
        .selectExpr(
            *keys,
            "text",
            "left(text, cut DIV 2) AS head",
            "substring(text, (cut + 3) DIV 2) AS tail",
        )
    )
    signature_cols = [*keys, "head", "tail"]
    # Almost all signatures are unique to one string. Counting by hash filters those out at a fraction of the cost.
    hashed = splits.withColumn("digest", xxhash64(*signature_cols))
    shared = lookup(
        hashed, hashed.groupBy("digest").count().filter("count > 1"), "digest", "semi"
    )
    min_texts = shared.groupBy(*signature_cols).agg(expr("min(text) AS target"))
    edges = lookup(shared, min_texts, signature_cols).selectExpr(
        *keys, "text AS probe", "target"
    )
    long_edges = _verify_candidates(
        _find_segment_candidates(
            texts, texts, keys, 1, longer_than=MAX_SHORT_TEXT_LENGTH
        ),
        1,
    ).drop("distance")
    return edges.union(long_edges).filter("probe != target")


def _generate_deletion_variants(
    texts: DataFrame, max_edits: int, text_alias: str
) -> DataFrame:
    length_counts = texts.groupBy(F.length("text")).count().collect()
    n_variants = sum(
        n_texts * comb(length + 1, max_edits) for length, n_texts in length_counts
    )
    variants = repartition_by_row_count(texts, n_variants, "text").selectExpr(
        "text", "text AS variant", "1 AS position"
    )
    for _ in range(max_edits):
        # Deleting left to right generates each combination of positions once. The position past the end is a no-op.
        variants = variants.selectExpr(
            "text",
            "variant",
            "explode(sequence(position, length(variant) + 1)) AS position",
        ).selectExpr("text", "overlay(variant, '', position, 1) AS variant", "position")
    return variants.selectExpr(
        f"text AS {text_alias}", "xxhash64(variant) AS signature"
    )


def _find_segment_candidates(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    max_edits: int,
    longer_than: int,
) -> DataFrame:
    """Return candidate pairs for targets whose length exceeds ``longer_than``.

    When a target is split into ``max_edits + 1`` segments, any matching string contains at least one of them
    unchanged, shifted by at most ``max_edits`` positions (Li et al., "Pass-Join", 2011).
    """
    segment_expr = f"explode(sequence(0, {max_edits})) AS piece"
    offset_expr = f"explode(sequence({-max_edits}, {max_edits}))"
    start, end = (
        f"({index}) * size DIV {max_edits + 1}" for index in ("piece", "piece + 1")
    )
    signature_expr = f"xxhash64(size, piece, substring(text, {start} + shift + 1, {end} - {start})) AS signature"
    target_signatures = (
        targets.filter(f"length(text) > {longer_than}")
        .selectExpr(*keys, "text", "length(text) AS size", "0 AS shift", segment_expr)
        .selectExpr(*keys, "text AS target", signature_expr)
    )
    probe_signatures = (
        probes.filter(f"length(text) > {longer_than - max_edits}")
        .selectExpr(*keys, "text", f"{offset_expr} AS growth")
        .selectExpr(*keys, "text", "length(text) + growth AS size", segment_expr)
        .selectExpr("*", f"{offset_expr} AS shift")
        .selectExpr(*keys, "text AS probe", signature_expr)
    )
    return tiled_join(probe_signatures, target_signatures, ["signature", *keys]).select(
        *keys, "probe", "target"
    )


def _verify_candidates(candidates: DataFrame, max_edits: int) -> DataFrame:
    distances = candidates.distinct().selectExpr(
        "*", f"levenshtein(probe, target, {max_edits}) AS distance"
    )
    return distances.filter("distance >= 0")
