"""Mine hard negatives for contrastive training: rows with a different label that score almost as high as a positive.

Vectors are quantised and multiplied exactly, so ranks and ties are deterministic across machines and partitionings.
Anchors are hash-partitioned into blocks and all candidate rows into lanes, both of bounded size. Each task scores one
tile (a block-lane pair) and emits only the top-k candidates per score window. No vectors are broadcast or collected.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    forall,
    monotonically_increasing_id,
    row_number,
)

from sheetledger.llm.residues import ResidueSystem
from sheetledger.llm.tables import checkpoint

_ANCHORS_AT_ONCE, _ROWS_AT_ONCE = 32, 2048


@dataclass(frozen=True)
class MiningConfig:
    """Settings for hard negative mining. Each vector component x is quantised to ``floor(scale * x)``.

    A negative must score between ``min_percent`` and ``max_percent`` of its positive's score. The upper bound excludes
    rows so close to the anchor that they are probably mislabelled, and the lower bound excludes easy negatives.
    """

    scale: int = 256
    n_positives: int = 5
    n_negatives: int = 10
    min_percent: int = 30
    max_percent: int = 90


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    config: MiningConfig = MiningConfig(),
    tile_components: int = 1 << 22,
) -> DataFrame:
    """Return ranked hard negatives for each anchor-positive pair.

    The output columns are ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    ``vectors`` needs an integer ``vec_id``, an ``embedding`` and a ``label``; other columns are ignored. Candidates are
    sorted by descending inner product with the anchor, then by ascending id. An anchor's positives are the top rows
    with its label, excluding itself. For each positive, the top rows with a different label inside the score window
    set by ``config`` are ranked from 1.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Short or empty vectors are
    zero-padded. Rows are not deduplicated, so an anchor's duplicate can be its positive. A positive with a negative
    score has an empty window, and empty input returns no rows. Each task holds about ``tile_components`` vector
    components per side, or a single vector if that is longer. Raises if scores could overflow 64 bits.
    """
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    candidates = checkpoint(
        vectors.select(
            col("vec_id").cast("long"),
            "label",
            "embedding",
            is_anchor.alias("is_anchor"),
        )
        .filter(expr("vec_id IS NOT NULL AND label IS NOT NULL") & is_finite)
        .withColumn("serial", monotonically_increasing_id())
    )
    search = _TiledSearch.over(candidates, config.scale, tile_components)
    anchors = candidates.filter("is_anchor")

    unbounded_window = expr(
        f"array(named_struct('number', 0, 'low', {-(2**63)}L, 'high', {2**63 - 1}L))"
    )
    positives = checkpoint(
        search.best(
            anchors.withColumn("windows", unbounded_window),
            config.n_positives,
            same_label=True,
        ).selectExpr(
            "serial",
            "rank AS number",
            "anchor_id",
            "vec_id AS positive_id",
            "score AS positive_score",
        )
    )
    low, high = (
        f"decimal_score * {percent} / 100"
        for percent in (config.min_percent, config.max_percent)
    )
    score_windows = (
        positives.withColumn(
            "decimal_score", col("positive_score").cast("decimal(19,0)")
        )
        .groupBy("serial")
        .agg(
            expr(
                f"collect_list((number, bigint(ceil({low})) AS low, bigint(floor({high})) AS high)) AS windows"
            )
        )
    )
    negatives = search.best(
        anchors.join(score_windows, "serial"), config.n_negatives, same_label=False
    )
    return positives.join(negatives.drop("anchor_id"), ["serial", "number"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


@dataclass(frozen=True)
class _TiledSearch:
    """Tiled top-k search. Rows are hash-partitioned on ``serial``, so frequent labels, ids or vectors cause no skew."""

    rows: DataFrame
    scale: int
    n_blocks: int
    n_lanes: int

    @classmethod
    def over(cls, rows: DataFrame, scale: int, tile_components: int) -> "_TiledSearch":
        n_rows, n_anchors, dim = rows.selectExpr(
            "count(*)", "count_if(is_anchor)", "max(size(embedding))"
        ).first()
        rows_per_side = max(1, tile_components // (dim or 1))
        n_blocks = 1 + n_anchors // rows_per_side
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        return cls(
            rows, scale, n_blocks, max(1 + n_rows // rows_per_side, n_cores // n_blocks)
        )

    def best(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows in each of the anchors' score ``windows``, with their ``score`` and ``rank``."""
        scale = self.scale

        def assign_tiles(
            df: DataFrame, axis: str, n_buckets: int, other_axis: str, n_replicas: int
        ) -> DataFrame:
            # Both sides come from the same table, so re-alias the columns to avoid self-join ambiguity.
            return df.selectExpr(
                *(f"{column} AS {column}" for column in df.columns),
                f"int(pmod(xxhash64(serial), {n_buckets})) AS {axis}",
                f"explode(sequence(0, {n_replicas - 1})) AS {other_axis}",
            )

        def search(block: pa.Table, lane: pa.Table) -> pa.Table:
            return _search_tile(block, lane.sort_by("vec_id"), scale, k, same_label)

        blocks = assign_tiles(
            anchors, "block", self.n_blocks, "lane", self.n_lanes
        ).groupBy("block", "lane")
        lanes = assign_tiles(
            self.rows, "lane", self.n_lanes, "block", self.n_blocks
        ).groupBy("block", "lane")
        rank_window = Window.partitionBy("serial", "number").orderBy(
            desc("score"), "vec_id"
        )
        return (
            blocks.cogroup(lanes)
            .applyInArrow(
                search,
                "serial long, anchor_id long, number int, vec_id long, score long",
            )
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
        )


def _search_tile(
    anchors: pa.Table, rows: pa.Table, scale: int, k: int, same_label: bool
) -> pa.Table:
    """Return the top ``k`` rows per anchor and window. ``rows`` must be sorted by id so the stable sort breaks ties."""
    label_set = pc.unique(anchors["label"])
    anchor_labels, labels = (
        pc.index_in(side["label"], label_set).fill_null(-1).to_numpy()
        for side in (anchors, rows)
    )
    anchor_serials = anchors["serial"].to_numpy()
    serials = rows["serial"].to_numpy()
    results = [np.zeros((4, 0), np.int64)]
    for anchor, (scores, windows) in enumerate(
        zip(_iter_scores(anchors, rows, scale), anchors["windows"].to_pylist())
    ):
        eligible = ((labels == anchor_labels[anchor]) == same_label) & (
            serials != anchor_serials[anchor]
        )
        for window in windows:
            candidates = np.flatnonzero(
                eligible & (scores >= window["low"]) & (scores <= window["high"])
            )
            if len(candidates) > k:
                candidates = candidates[
                    scores[candidates] >= np.partition(scores[candidates], -k)[-k]
                ]
            top_k = candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
            results.append(
                np.stack(
                    np.broadcast_arrays(anchor, window["number"], top_k, scores[top_k])
                )
            )
    anchor, window_number, row, score = np.concatenate(results, axis=1)
    return pa.table(
        {
            "serial": anchor_serials[anchor],
            "anchor_id": anchors["vec_id"].take(anchor),
            "number": window_number.astype(np.int32),
            "vec_id": rows["vec_id"].take(row),
            "score": score,
        }
    )


def _iter_scores(anchors: pa.Table, rows: pa.Table, scale: int) -> Iterator[np.ndarray]:
    """Yield each anchor's scores against all rows, multiplying in chunks that fit in the CPU cache."""
    if not (len(anchors) and len(rows)):
        return
    dim = min(
        pc.max(pc.list_value_length(side["embedding"])).as_py()
        for side in (anchors, rows)
    )
    matrices = [_quantise(side["embedding"], dim, scale) for side in (anchors, rows)]
    residue_system = ResidueSystem.for_products(*matrices)
    left, right = map(residue_system.encode, matrices)
    row_chunks = np.split(right, range(_ROWS_AT_ONCE, len(rows), _ROWS_AT_ONCE), axis=1)
    for anchor_chunk in np.split(
        left, range(_ANCHORS_AT_ONCE, len(anchors), _ANCHORS_AT_ONCE), axis=1
    ):
        yield from np.hstack(
            [
                residue_system.inner_products(anchor_chunk, row_chunk)
                for row_chunk in row_chunks
            ]
        )


def _quantise(vectors: pa.ChunkedArray, dim: int, scale: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    if dim:
        lengths = pc.list_value_length(vectors).to_numpy()
        matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(
            pc.list_slice(vectors, 0, dim)
        ).to_numpy()
    return np.floor(matrix * scale)
