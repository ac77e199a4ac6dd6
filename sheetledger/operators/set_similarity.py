"""Find all pairs of sets with a high Jaccard similarity, exactly and without a cross join.

Uses prefix filtering: with members sorted by ascending frequency, two sets with sufficient overlap must share members
in their prefixes, so members that occur in almost every set never generate candidates. One shared rare member is not
selective enough when the vocabulary is small, so candidates must share two (Wang et al., "Local Similarity Search
for Unstructured Text", 2016).
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetledger.operators.joins import lookup, tiled_join
from sheetledger.operators.ordered import add_running_sums_and_lags
from sheetledger.sources.scratch import materialize

SET_COLUMNS = ("set_id", "size", "owner")
MEMBERS_PER_CLASS = 16


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Return pairs (``set_a`` < ``set_b``) that meet ``threshold``, with their ``n_shared`` and ``similarity``.

    ``members`` has one row per ``set_id`` and ``member``, with the set's ``size`` (at least 2) and ``owner``. Sets
    with the same owner are not compared.
    """
    if not 0.5 < threshold <= 1:
        raise ValueError("the threshold must be above 0.5 and at most 1")
    min_sim = Fraction(str(threshold))
    frequencies = (
        members.groupBy("member")
        .agg(expr("count(*) AS frequency"))
        .filter("frequency > 1")
    )
    shared_members = lookup(members, frequencies, "member").selectExpr(
        "*", "1 AS members"
    )
    ranked = add_running_sums_and_lags(
        shared_members, ["set_id"], ["frequency", "member"], sums=["members"]
    )
    candidates = materialize(
        _find_candidate_pairs(materialize(_build_signatures(ranked, min_sim)), min_sim)
    )

    set_a_members = tiled_join(
        candidates, members.selectExpr("set_id AS set_a", "member"), ["set_a"]
    )
    intersection = lookup(
        set_a_members,
        members.selectExpr("set_id AS set_b", "member"),
        ["set_b", "member"],
        "semi",
    )
    return (
        intersection.groupBy("set_a", "set_b", "both_sizes")
        .agg(expr("count(*) AS n_shared"))
        .filter(
            f"n_shared * {min_sim.denominator} >= (both_sizes - n_shared) * {min_sim.numerator}"
        )
        .selectExpr(
            "set_a",
            "set_b",
            "n_shared",
            "n_shared / (both_sizes - n_shared) AS similarity",
        )
    )


def _build_signatures(ranked: DataFrame, min_sim: Fraction) -> DataFrame:
    """Hash pairs of prefix members into signatures such that similar sets share at least one.

    To keep the signature count linear in the set size, members are hashed into ``k`` classes and paired only within a
    class: of the first ``k + 1`` members that two sets share, two must be in the same class. ``k`` is a power of two
    determined by the smaller set of a pair, so each set uses the fewest classes that any matching set could require.
    ``reach`` is an upper bound on an overlap that begins with the signature's members.
    """

    def n_classes_sql(size_col: str) -> str:
        return (
            f"shiftleft(1L, int(log2(greatest(1, {size_col} DIV {MEMBERS_PER_CLASS}))))"
        )

    prefixes = ranked.selectExpr(
        *SET_COLUMNS,
        "running_members AS position",
        "xxhash64(member) AS code",
        f"(size * {min_sim.numerator} + {min_sim.denominator - 1}) DIV {min_sim.denominator} AS least_overlap",
        f"total_members - greatest(0, running_members - {n_classes_sql('size')} - 1) AS reach",
    ).filter("reach >= least_overlap")
    # Each class holds about a dozen prefix members regardless of the set size.
    classes = prefixes.groupBy(
        *SET_COLUMNS, expr(f"pmod(code, {n_classes_sql('least_overlap')}) AS class")
    ).agg(expr("sort_array(collect_list((position, code, reach))) AS classmates"))
    return (
        classes.selectExpr(
            *SET_COLUMNS, "classmates", "posexplode(classmates) AS (n_before, second)"
        )
        .selectExpr(
            *SET_COLUMNS, "second", "explode(slice(classmates, 1, n_before)) AS first"
        )
        .selectExpr(
            *SET_COLUMNS,
            "xxhash64(first.code, second.code) AS signature",
            "second.reach",
        )
    )


def _find_candidate_pairs(signatures: DataFrame, min_sim: Fraction) -> DataFrame:
    """Return pairs of sets with different owners that share a signature whose overlap bounds meet the threshold.

    Two filters avoid quadratic self-joins within large groups. Edited copies of one template differ too much to match
    each other, so none of them qualifies as the smaller set of a pair. Sets belonging to a signature's most frequent
    owner are joined only to sets of other owners.
    """

    def meets_threshold_sql(overlap: str, total_size: str) -> str:
        return f"{overlap} * {min_sim.numerator + min_sim.denominator} >= ({total_size}) * {min_sim.numerator}"

    main_owners = (
        signatures.groupBy("signature", "owner")
        .count()
        .groupBy("signature")
        .agg(
            expr("max_by(owner, (count, owner)) AS main_owner"),
            expr("count(*) AS n_owners"),
        )
        .filter("n_owners > 1")
    )
    shared = materialize(
        lookup(signatures, main_owners, "signature").selectExpr(
            "*", "owner = main_owner AS is_main"
        )
    )
    smaller_sets = shared.filter(meets_threshold_sql("reach", "2 * size")).selectExpr(
        "signature",
        *(
            f"{column} AS smaller_{column}"
            for column in (*SET_COLUMNS, "reach", "is_main")
        ),
    )
    larger_sets = shared.selectExpr(
        "signature",
        *SET_COLUMNS,
        "reach",
        "explode(IF(is_main, array(false), array(false, true))) AS smaller_is_main",
    )
    return (
        tiled_join(smaller_sets, larger_sets, ["signature", "smaller_is_main"])
        .filter(
            "owner != smaller_owner AND (smaller_size < size OR smaller_size = size AND smaller_set_id < set_id)"
        )
        .filter(
            meets_threshold_sql("least(reach, smaller_reach)", "size + smaller_size")
        )
        .selectExpr(
            "least(set_id, smaller_set_id) AS set_a",
            "greatest(set_id, smaller_set_id) AS set_b",
            "size + smaller_size AS both_sizes",
        )
        .distinct()
    )
