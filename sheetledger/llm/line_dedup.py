"""Remove exact and near-duplicate lines from a corpus, keeping the first occurrence. No Python runs on executors.

Candidate generation follows Li et al., "Pass-Join" (2011): if a line is split into k + 1 segments, k edits leave at
least one segment intact and near its original position. Candidates are verified with the banded variant of Myers's
bit-vector algorithm (Hyyrö, 2003). Lines are shuffled as 128-bit digests; text is fetched only for candidates.

Lines generated from the same template share a segment and form a skewed bucket, called a ``crowd`` in column names.
These buckets are re-indexed after stripping their common text, so their cost is linear rather than quadratic.
"""

from collections.abc import Callable
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    first,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    reverse,
    sequence,
    shiftright,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sheetledger.llm.tables import checkpoint, document_key, select_keyed_texts
from sheetledger.operators.joins import lookup

DIGEST_COLUMNS = ["line_hash", "line_check"]

# Each bucket's self-join is split into tiles with about this many lines per side.
TILE_LINES = 256

# Skew threshold: above this many lines, re-segmenting a bucket is cheaper than self-joining it.
CROWD_LINES = 1024

# A template with several fields can take a round or two of splitting before the fields separate its lines.
_LENIENT_SPLIT_ROUNDS = 3

IndexEntryBuilder = Callable[[Column, Column, Column], Column]


def dedup_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, length_per_edit: int = 10
) -> DataFrame:
    """Deduplicate lines, returning ``doc_id``, remaining ``text``, ``n_lines``, ``n_removed`` and ``removed`` per row.

    Lines are split on line feeds and ordered by document id (nulls last), then by zero-based ``line_no``. A line is
    removed if an earlier line is identical or within the edit budget of the shorter of the two. The budget is
    ``max_edits`` for lines of at least ``min_length`` characters, and otherwise one edit per ``length_per_edit``
    characters, capped at ``max_edits``. No two remaining lines are within budget, except for blank lines, which are
    always kept. In ``removed``, an exact duplicate references its first occurrence. A near duplicate references the
    earliest similar line, with their edit ``distance`` and the number of earlier similar lines in ``n_links``.

    Null text stays null; null and empty texts have no lines. Rows with the same id and text are treated as one
    document, and each receives its result. A very long text is split by a single task, which holds a few copies of it.
    """
    budgets = _compute_edit_budgets(max_edits, min_length, length_per_edit)
    occurrences = _extract_line_occurrences(docs, budgets)
    candidate_lines = _find_candidate_lines(occurrences)
    exact_duplicates = (
        lookup(
            occurrences,
            candidate_lines.filter("copies > 1").hint("merge"),
            DIGEST_COLUMNS,
        )
        .filter("place != first")
        .selectExpr(
            "place", "struct(first AS source, 0 AS distance) AS link", "0L AS n_links"
        )
    )
    near_duplicates = (
        _find_similar_pairs(docs, candidate_lines, budgets)
        .groupBy(expr("later.first AS place"))
        .agg(
            expr("min(struct(earlier.first AS source, distance)) AS link"),
            expr("count(*) AS n_links"),
        )
    )
    removal_expr = """struct(place.line_no, link.source.key.doc_id AS source_doc_id, link.source.line_no AS source_line_no,
                        link.distance, n_links)"""
    removals = (
        exact_duplicates.union(near_duplicates)
        .groupBy("place.key")
        .agg(expr(f"sort_array(collect_set({removal_expr})) AS removed"))
    )
    return _remove_lines(
        lookup(
            docs.select(document_key(), "text"), removals.hint("merge"), "key", "left"
        )
    )


def find_similar_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20, length_per_edit: int = 10
) -> DataFrame:
    """Return all non-identical pairs that ``dedup_lines`` matches, as ``line``, ``earlier_line`` and ``distance``."""
    budgets = _compute_edit_budgets(max_edits, min_length, length_per_edit)
    pairs = _find_similar_pairs(
        docs, _find_candidate_lines(_extract_line_occurrences(docs, budgets)), budgets
    )
    return pairs.selectExpr("later.line", "earlier.line AS earlier_line", "distance")


def banded_edit_distance(one: Column, other: Column, max_edits: int) -> Column:
    """Compute the edit distance between two strings in code points, capped at ``max_edits`` + 1.

    A single bit vector holds the vertical deltas of the 2 * ``max_edits`` + 1 central diagonals of the DP matrix and
    slides down one row per character. The distance is accumulated along the diagonal that ends in the last cell.
    """
    if not 0 <= max_edits <= 30:
        raise ValueError(
            "the band must fit in a word, so max_edits must be from 0 to 30"
        )
    band_mask = (1 << 2 * max_edits + 1) - 1
    upper_mask = (1 << max_edits) - 1

    def bitwise_or(*masks: Column) -> Column:
        return reduce(lambda left, right: left.bitwiseOR(right), masks)

    def build_match_masks(row_chars: Column) -> Column:
        def build_mask(char: Column, col_idx: Column) -> Column:
            lanes = range(2 * max_edits + 1)
            return sum(
                when(
                    get(row_chars, col_idx + (k - max_edits)) == char, 1 << k
                ).otherwise(0)
                for k in lanes
            )

        return transform(_split_characters(other), build_mask)

    def advance_column(state: Column, match_mask: Column) -> Column:
        def build_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = bitwise_or(
                state.falls,
                bitwise_or(diagonal_zero, state.rises).bitwiseXOR(band_mask),
            )
            shifted_zero = shiftright(diagonal_zero, 1)
            return struct(
                bitwise_or(
                    state.rises.bitwiseAND(diagonal_zero),
                    bitwise_or(shifted_zero, horizontal_pos).bitwiseXOR(band_mask),
                ).alias("rises"),
                shifted_zero.bitwiseAND(horizontal_pos).alias("falls"),
                (
                    state.edits
                    + (diagonal_zero.bitwiseAND(state.goal) == 0).cast("int")
                ).alias("edits"),
                state.goal.alias("goal"),
            )

        carry_bits = (match_mask.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
            state.rises
        )
        return _let(
            bitwise_or(carry_bits, match_mask, state.falls).bitwiseAND(band_mask),
            build_next_state,
        )

    length_diff = F.length(one) - F.length(other)
    initial_state = struct(
        lit(band_mask - upper_mask).cast("long").alias("rises"),
        lit(upper_mask).cast("long").alias("falls"),
        F.abs(length_diff).alias("edits"),
        call_function("shiftleft", lit(1).cast("long"), length_diff + max_edits).alias(
            "goal"
        ),
    )
    edits = aggregate(
        _let(_split_characters(one), build_match_masks), initial_state, advance_column
    ).edits
    return least(when(F.abs(length_diff) <= max_edits, edits), lit(max_edits + 1))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), body)[0]


def _split_characters(line: Column) -> Column:
    return F.slice(split(line, ""), 1, F.length(line))


def _split_lines() -> Column:
    return split("text", "\n")


def _compute_edit_budgets(
    max_edits: int, min_length: int, length_per_edit: int
) -> dict[int, int]:
    """Map each edit budget, in ascending order, to the minimum line length it applies to."""
    scaled_lengths = {
        edits: edits * length_per_edit for edits in range(1, max_edits + 1)
    }
    budgets = {
        edits: length for edits, length in scaled_lengths.items() if length < min_length
    }
    budgets.setdefault(max_edits, min_length)
    return budgets


def _extract_line_occurrences(docs: DataFrame, budgets: dict[int, int]) -> DataFrame:
    """Return the position (``place``), digest and index keys (``segments``) of every non-blank line."""
    return checkpoint(
        select_keyed_texts(docs)
        .select("key", posexplode(_split_lines()).alias("line_no", "line"))
        .filter(col("line").rlike(r"\S"))
        .withColumn("length", F.length("line"))
        .select(
            expr("struct(isnull(key.doc_id) AS nameless, key, line_no) AS place"),
            *(
                xxhash64(lit(seed), "line").alias(name)
                for seed, name in enumerate(DIGEST_COLUMNS)
            ),
            _index_keys(budgets).alias("segments"),
        )
    )


def _key_without_position(key: Column, start: Column, size: Column) -> Column:
    return key


def _key_with_position(key: Column, start: Column, size: Column) -> Column:
    return struct(key.alias("segment"), start.alias("start"), size.alias("size"))


def _index_keys(
    budgets: dict[int, int], entry: IndexEntryBuilder = _key_without_position
) -> Column:
    """Build a line's segment keys for its own edit budget and for that of any shorter line it could match."""
    key_arrays = []
    for (edits, min_length), next_min_length in zip_longest(
        budgets.items(), list(budgets.values())[1:]
    ):
        keys = _segment_keys(edits, min_length, entry)
        key_arrays.append(
            keys
            if next_min_length is None
            else when(col("length") < next_min_length + edits, keys)
        )
    return flatten(array_compact(array(key_arrays)))


def _max_segment_shifts(max_edits: int) -> list[int]:
    return [min(segment, max_edits - segment) for segment in range(max_edits + 1)]


def _min_splittable_length(max_edits: int) -> int:
    return max_edits + 1 + sum(_max_segment_shifts(max_edits))


def _segment_keys(max_edits: int, min_length: int, entry: IndexEntryBuilder) -> Column:
    """Build index keys from the ``line`` and ``length`` columns so that any two similar lines share at least one.

    Lines in the same length class are segmented identically, and a line near the lower bound of its class is also
    indexed in the class below. At least one intact segment has no more edits than segments on either side of it. Each
    segment is therefore located from the nearer end of the line and indexed at every shift those edits could cause.
    """
    shifts = _max_segment_shifts(max_edits)
    if min_length < _min_splittable_length(max_edits):
        raise ValueError(
            f"lines of {min_length} characters are too short to be cut for {max_edits} edits"
        )
    line, length = col("line"), col("length")

    def build_keys(class_min_length: Column) -> Column:
        size = floor((class_min_length - sum(shifts)) / len(shifts)).cast("int")
        entries = []
        for segment, n_shifts in enumerate(shifts):
            edge_offset = n_shifts * size + sum(shifts[:n_shifts])
            start = (
                edge_offset
                if segment == n_shifts
                else length - edge_offset - size - n_shifts
            )
            for shift in range(n_shifts + 1):
                # Slicing bytes takes constant time and is equivalent to slicing characters for ASCII.
                as_bytes, as_text = (
                    substring(column, start + shift + 1, size)
                    for column in (line.cast("binary"), line)
                )
                segment_bytes = when(octet_length(line) == length, as_bytes).otherwise(
                    as_text.cast("binary")
                )
                entries.append(
                    entry(
                        xxhash64(class_min_length, lit(segment), segment_bytes),
                        start + shift,
                        size,
                    )
                )
        return array(entries)

    length_classes = (
        greatest(n - n % max(4 * max_edits, 1), lit(min_length))
        for n in (length, length - max_edits)
    )
    return when(
        length >= min_length,
        flatten(transform(array_distinct(array(*length_classes)), build_keys)),
    )


def _find_candidate_lines(occurrences: DataFrame) -> DataFrame:
    """Return distinct lines that have multiple ``copies`` or share ``buckets``, with their ``first`` occurrence.

    A bucket consists of a segment key and the number of tiles per side of its self-join.
    """
    probes = occurrences.select(explode("segments").alias("segment"), *DIGEST_COLUMNS)
    index = (
        probes.groupBy("segment")
        .agg(
            expr("min(line_hash) < max(line_hash) AS is_shared"), expr("count(*) AS n")
        )
        .filter("is_shared")
        .select("segment", _n_tiles(occurrences.sparkSession))
    )
    hits = lookup(probes, index.hint("merge"), "segment").selectExpr(
        *DIGEST_COLUMNS, "(segment, n_tiles) AS bucket"
    )
    return checkpoint(
        occurrences.drop("segments")
        .unionByName(hits, allowMissingColumns=True)
        .groupBy(*DIGEST_COLUMNS)
        .agg(
            expr("min(place) AS first"),
            expr("count(place) AS copies"),
            expr("collect_set(bucket) AS buckets"),
        )
        .filter("copies > 1 OR size(buckets) > 0")
    )


def _n_tiles(spark: SparkSession) -> Column:
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return expr(f"least(ceil(n / {TILE_LINES}), ceil(sqrt({n_partitions}))) AS n_tiles")


def _split_skewed_buckets(near: DataFrame, budgets: dict[int, int]) -> DataFrame:
    """Split the skewed ``buckets`` in ``near`` into smaller ones so that any two similar lines still share a bucket.

    Removing an intact, aligned segment preserves the edit distance of two lines, so their remainders also share a
    segment. Splitting a bucket of truly similar lines would only replicate it, so a bucket is left unchanged if the
    split does not reduce its pair count.
    """
    memberships = near.select("line_id", inline("buckets"))
    n_tiles = _n_tiles(near.sparkSession)
    skewed_buckets = checkpoint(
        memberships.groupBy("segment")
        .agg(expr("count(*) AS n"))
        .filter(f"n > {CROWD_LINES}")
    )
    assignments = [lookup(memberships, skewed_buckets, "segment", "left_anti")]
    n_rounds = 0
    entries = near.select(
        "line_id", "line", inline(_index_keys(budgets, _key_with_position))
    )
    while not skewed_buckets.isEmpty():
        n_rounds += 1
        skewed_entries = checkpoint(lookup(entries, skewed_buckets, "segment"))
        remainders = checkpoint(_resegment_lines(skewed_entries, max(budgets)))
        entries = remainders.select("line_id", "line", inline("keys"))
        sub_buckets = checkpoint(
            _evaluate_splits(remainders, patient=n_rounds <= _LENIENT_SPLIT_ROUNDS)
        )
        unsplit_buckets = (
            sub_buckets.filter("futile").selectExpr("crowd AS segment").distinct()
        )
        needs_split = expr(f"divisible AND n > {CROWD_LINES}")
        final_buckets = (
            sub_buckets.filter("NOT futile")
            .filter(~needs_split)
            .select("segment", n_tiles)
        )
        assignments.append(
            lookup(skewed_entries, unsplit_buckets, "segment", "left_semi").select(
                "line_id", "segment", n_tiles
            )
        )
        assignments.append(
            lookup(entries.select("line_id", "segment"), final_buckets, "segment")
        )
        skewed_buckets = (
            sub_buckets.filter("NOT futile").filter(needs_split).select("segment", "n")
        )
    if not n_rounds:
        return near
    buckets = expr("collect_set((segment, n_tiles)) AS buckets")
    buckets_by_line = (
        reduce(DataFrame.unionByName, assignments).groupBy("line_id").agg(buckets)
    )
    return checkpoint(
        near.drop("buckets").join(buckets_by_line.hint("merge"), "line_id")
    )


def _resegment_lines(skewed_entries: DataFrame, max_edits: int) -> DataFrame:
    """Strip the common text from each ``line`` in a skewed bucket and build new ``keys`` from the remainder.

    Removes the shared segment, plus any bucket-wide prefix and suffix of the text before and after it. Remainders too
    short to segment, and any that could match them, share a key of size 0. ``crowd`` and ``n_crowd`` hold the original
    bucket's key and size.
    """
    sides = {
        "before": expr("substr(line, 1, start)"),
        "after": expr("substr(line, start + size + 1)"),
    }
    affix_lengths = skewed_entries.groupBy("segment").agg(
        *(_common_affix_lengths(side).alias(name) for name, side in sides.items())
    )
    remainder = concat(
        *(_strip_affixes(side, col(name)) for name, side in sides.items())
    )

    def build_entry(key: Column, start: Column, size: Column) -> Column:
        return _key_with_position(xxhash64("crowd", key), start, size)

    min_length = _min_splittable_length(max_edits)
    zero = lit(0)
    fallback_keys = when(
        col("length") < min_length + max_edits, array(build_entry(zero, zero, zero))
    )
    keys = flatten(
        array_compact(
            array(_segment_keys(max_edits, min_length, build_entry), fallback_keys)
        )
    )
    return (
        lookup(skewed_entries, affix_lengths, "segment")
        .select(
            "line_id",
            expr("segment AS crowd"),
            expr("n AS n_crowd"),
            remainder.alias("line"),
        )
        .distinct()
        .withColumn("length", F.length("line"))
        .withColumn("keys", keys)
    )


def _common_affix_lengths(text: Column) -> Column:
    """Aggregate texts into the lengths of their common prefix (``head``) and non-overlapping suffix (``tail``)."""

    def common_prefix_length(column: Column) -> Column:
        char_matches = zip_with(
            _split_characters(F.min(column)),
            _split_characters(F.max(column)),
            lambda one, other: one.eqNullSafe(other),
        )
        return array_position(array_append(char_matches, False), False).cast("int") - 1

    prefix_length = common_prefix_length(text)
    suffix_length = least(
        common_prefix_length(reverse(text)), F.min(F.length(text)) - prefix_length
    )
    return struct(prefix_length.alias("head"), suffix_length.alias("tail"))


def _strip_affixes(text: Column, affix_lengths: Column) -> Column:
    return substring(
        text,
        affix_lengths["head"] + 1,
        F.length(text) - affix_lengths["head"] - affix_lengths["tail"],
    )


def _evaluate_splits(remainders: DataFrame, patient: bool) -> DataFrame:
    """Return sub-buckets with ``n`` > 1 lines, flagged ``futile`` if splitting their parent left no fewer pairs.

    If ``patient`` is set, ``divisible`` sub-buckets holding at least 90% of their parent are left out of the pair count.
    """
    sub_buckets = (
        remainders.select("crowd", "n_crowd", inline("keys"))
        .groupBy("crowd", "n_crowd", "segment")
        .agg(expr("count(*) AS n"), expr("min(size) > 0 AS divisible"))
        .filter("n > 1")
    )
    pair_fraction = (
        f"IF({patient} AND divisible AND n >= 0.9 * n_crowd, 0, power(n / n_crowd, 2))"
    )
    return lookup(
        sub_buckets,
        sub_buckets.groupBy("crowd").agg(expr(f"sum({pair_fraction}) >= 1 AS futile")),
        "crowd",
    )


def _bigram_parity(line: Column) -> Column:
    """Compute a 64-bit signature in which each character bigram flips one bit. An edit changes at most four bits."""

    def compute_parity(characters: Column) -> Column:
        def flip_bit(acc: Column, i: Column) -> Column:
            bigram_hash = F.hash(get(characters, i - 1), get(characters, i))
            return acc.bitwiseXOR(
                call_function("shiftleft", lit(1).cast("long"), bigram_hash)
            )

        return aggregate(
            sequence(lit(0), F.size(characters)), lit(0).cast("long"), flip_bit
        )

    return _let(split(line, ""), compute_parity)


def _attach_line_text(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Fetch the text of each line, returning ``first``, ``buckets`` and ``line``.

    Uses an aggregation instead of a join so that duplicate rows are collapsed before the shuffle.
    """
    requested_lines = lines.selectExpr("first.key", "(first, buckets) AS wanted")
    by_document = (
        docs.select(document_key(), "text")
        .unionByName(requested_lines, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            first("text", ignorenulls=True).alias("text"),
            collect_list("wanted").alias("wanted"),
        )
        .filter("size(wanted) > 0")
    )

    def fetch_text(doc_lines: Column) -> Column:
        return transform(
            "wanted",
            lambda line: line.withField("line", doc_lines[line["first"]["line_no"]]),
        )

    return by_document.select(inline(_let(_split_lines(), fetch_text)))


def _find_similar_pairs(
    docs: DataFrame, lines: DataFrame, budgets: dict[int, int]
) -> DataFrame:
    """Return each similar pair's ``later`` and ``earlier`` line, with their ``first`` occurrences and ``distance``.

    Each pair is emitted only from the shared bucket with the lowest key, and is prefiltered by length and bigram parity.
    """
    line, max_edits = col("line"), max(budgets)
    shorter_length = least("one_length", "other_length")
    budget = coalesce(
        *(
            when(shorter_length >= length, edits)
            for edits, length in reversed(budgets.items())
        )
    )
    line_columns = {
        "line_id": monotonically_increasing_id(),
        "length": F.length(line),
        "parity": _bigram_parity(line),
    }
    bucketed_lines = checkpoint(
        _attach_line_text(docs, lines.filter("size(buckets) > 0")).withColumns(
            line_columns
        )
    )
    bucketed_lines = _split_skewed_buckets(bucketed_lines, budgets)

    def assign_tiles(side: str, hashed_axis: str, replicated_axis: str) -> DataFrame:
        return bucketed_lines.select("*", inline("buckets")).selectExpr(
            "segment",
            f"pmod(xxhash64(line_id), n_tiles) AS {hashed_axis}",
            f"explode(sequence(0L, n_tiles - 1)) AS {replicated_axis}",
            *(f"{name} AS {side}_{name}" for name in line_columns),
            f"buckets.segment AS {side}_segments",
        )

    candidates = (
        assign_tiles("one", "down", "across")
        .join(
            assign_tiles("other", "across", "down").hint("merge"),
            ["segment", "down", "across"],
        )
        .withColumn("budget", budget)
        .filter(
            "one_line_id < other_line_id AND abs(one_length - other_length) <= budget"
        )
        .filter("bit_count(one_parity ^ other_parity) <= 4 * budget")
        .filter("segment = array_min(array_intersect(one_segments, other_segments))")
    )
    for side in ("one", "other"):
        texts = bucketed_lines.selectExpr(
            f"line_id AS {side}_line_id", f"(first, line) AS {side}"
        )
        candidates = lookup(candidates, texts, f"{side}_line_id")
    # Wrap the distance in an array, because filtering on a plain column would compute it twice.
    distance = array(
        banded_edit_distance(col("one.line"), col("other.line"), max_edits)
    )
    return candidates.select(
        greatest("one", "other").alias("later"),
        least("one", "other").alias("earlier"),
        explode(F.filter(distance, lambda edits: edits <= col("budget"))).alias(
            "distance"
        ),
    )


def _remove_lines(docs: DataFrame) -> DataFrame:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), F.size(lines) - 1), "removed.line_no"
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return docs.select(
        "key.doc_id",
        when(col("removed").isNull(), col("text"))
        .otherwise(_let(_split_lines(), join_remaining_lines))
        .alias("text"),
        expr(
            r"IF(text != '', octet_length(text) - octet_length(replace(text, '\n')) + 1, 0) AS n_lines"
        ),
        expr("coalesce(array_size(removed), 0) AS n_removed"),
        expr("coalesce(removed, array()) AS removed"),
    )
