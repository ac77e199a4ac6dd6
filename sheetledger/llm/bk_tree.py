"""Find 64-bit fingerprints within a Hamming radius of each other using sharded Burkhard-Keller trees (BK-trees)."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    pmod,
    xxhash64,
)

from sheetledger.llm.arrays import concat_ranges
from sheetledger.llm.tables import checkpoint
from sheetledger.operators.components import local_connected_components
from sheetledger.operators.joins import lookup

# A tree is stored as an array of nodes, root first. A node's slot is its parent's index times FAN_OUT plus its distance
# to that parent. Nodes are sorted by slot, so the children within a distance range are contiguous in the array.
NODE_DTYPE = np.dtype([("value", "<u8"), ("slot", "<i4")])
FAN_OUT = 65


def build_tree(values: np.ndarray) -> np.ndarray:
    """Build a BK-tree from distinct ``values`` level by level, assigning each slot to the first value mapped to it."""
    tree, size = np.zeros(len(values), NODE_DTYPE), 0
    slots = np.full(len(values), -1)
    while len(values):
        level_slots, first_idx, parents = np.unique(
            slots, return_index=True, return_inverse=True
        )
        level = tree[size : size + len(level_slots)]
        level["value"], level["slot"] = values[first_idx], level_slots
        slots = (size + parents) * FAN_OUT + np.bitwise_count(
            values ^ level["value"][parents]
        )
        values = np.delete(values, first_idx)
        slots = np.delete(slots, first_idx)
        size = size + len(level_slots)
    return tree


def search_tree(
    tree: np.ndarray, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe indices and node indices of all pairs within ``radius``.

    By the triangle inequality, a probe at distance d from a node only needs to follow edges d - radius to d + radius.
    """
    values = tree["value"].copy()
    slots = tree["slot"].astype(np.int64)
    probe_idx = np.arange(len(probes))
    node_idx = np.zeros(len(probes), np.int64)
    matches = []
    while len(probe_idx):
        distance = np.bitwise_count(probes[probe_idx] ^ values[node_idx]).astype(
            np.int64
        )
        matches.append((probe_idx[distance <= radius], node_idx[distance <= radius]))
        starts = np.searchsorted(
            slots, node_idx * FAN_OUT + np.maximum(distance - radius, 1)
        )
        ends = np.searchsorted(
            slots,
            node_idx * FAN_OUT + np.minimum(distance + radius, FAN_OUT - 1),
            "right",
        )
        probe_idx = np.repeat(probe_idx, ends - starts)
        node_idx = concat_ranges(starts, ends - starts)
    return tuple(np.concatenate(side) for side in zip(*matches))


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, shard_size: int, broadcast_bytes: int
) -> DataFrame:
    """Return edges with the same connected components as the graph of ``fingerprint`` pairs within ``radius`` bits.

    Searching every tree for every value would take quadratic time. Values are therefore bucketed into cells so that
    any two within the radius share a cell, and each value probes only the trees in its own cells. Large cells are split
    into shards of about ``shard_size``. The trees are broadcast if they fit in ``broadcast_bytes``; otherwise they are
    shuffle-joined to their probes. Each search emits a spanning forest of its matches rather than every pair.
    """
    distinct = fingerprints.select("fingerprint").distinct()
    n_values = distinct.count()
    masks = _block_masks(radius)
    n_cells = 1 + 2 * n_values // shard_size
    cells = [
        pmod(xxhash64(col("fingerprint").bitwiseAND(mask)), n_cells)
        + mask_idx * n_cells
        for mask_idx, mask in enumerate(masks)
    ]
    entries = distinct.select("fingerprint", explode(array(*cells)).alias("cell"))
    shard_counts = entries.groupBy("cell").agg(
        ceil(count("*") / shard_size).alias("n_shards")
    )
    trees = checkpoint(
        lookup(entries, shard_counts, "cell")
        .groupBy("cell", expr("pmod(xxhash64(fingerprint), n_shards) AS shard"))
        .agg(collect_list("fingerprint").alias("members"))
        .select(
            "cell", "shard", arrow_udf(_build_trees, "binary")("members").alias("tree")
        )
    )
    probes = trees.selectExpr(
        "cell", "explode(sequence(0L, shard)) AS shard", "tree AS probes"
    )
    if n_values * len(masks) * NODE_DTYPE.itemsize <= broadcast_bytes:
        trees = broadcast(trees)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, probe_tree in zip(batch["tree"], batch["probes"]):
                nodes = np.frombuffer(tree.as_py(), NODE_DTYPE)
                probe_values = np.frombuffer(probe_tree.as_py(), NODE_DTYPE)[
                    "value"
                ].copy()
                probe_idx, node_idx = search_tree(nodes, probe_values, radius)
                src = probe_values[probe_idx]
                dst = nodes["value"][node_idx]
                if (is_different := src != dst).any():
                    yield _build_spanning_forest(src[is_different], dst[is_different])

    shard_pairs = probes.repartition("cell", "shard").join(trees, ["cell", "shard"])
    return shard_pairs.select("tree", "probes").mapInArrow(
        search, "one long, other long"
    )


def _block_masks(radius: int) -> list[int]:
    """Return a mask for each pair of the radius + 2 bit blocks. Values within the radius match on at least one pair."""
    blocks = [
        sum(1 << bit for bit in range(first_bit, 64, radius + 2))
        for first_bit in range(radius + 2)
    ]
    return (
        np.array([left | right for left, right in combinations(blocks, 2)], np.uint64)
        .view(np.int64)
        .tolist()
    )


def _build_trees(members: pa.Array) -> pa.Array:
    return pa.array(
        [
            build_tree(shard.values.to_numpy().view(np.uint64)).tobytes()
            for shard in members
        ],
        pa.binary(),
    )


def _build_spanning_forest(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    values, endpoints = np.unique(
        np.concatenate([src, dst]).view(np.int64), return_inverse=True
    )
    roots = values[local_connected_components(len(values), *endpoints.reshape(2, -1))]
    return pa.record_batch(
        {"one": values[values != roots], "other": roots[values != roots]}
    )
