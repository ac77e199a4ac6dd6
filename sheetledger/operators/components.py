"""Connected components for graphs with arbitrarily long paths and high-degree nodes.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014), which need a number of iterations logarithmic in the longest path and never add edges. Between iterations,
each task contracts its own edges locally, which eliminates most of those iterations.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetledger.operators.joins import lookup
from sheetledger.sources.scratch import materialize, release

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(edges: DataFrame, chunk_size: int = 1_000_000) -> DataFrame:
    """Return every ``node`` linked to another node, with the minimum node it is connected to as ``component``.

    ``edges`` has two columns of the same orderable type. A task holds about ``chunk_size`` edges in memory at a time.
    """
    src, dst = edges.columns
    graph = edges.selectExpr(
        f"greatest({src}, {dst}) AS high", f"least({src}, {dst}) AS low"
    ).filter("high != low")
    materialized = graph = materialize(graph)
    while True:
        # Larger chunks contract more edges, so coalesce to as few partitions as the chunk size allows.
        chunks = graph.hint("rebalance", "low").coalesce(
            1 + materialized.count() // chunk_size
        )
        graph = materialize(_collapse_chunks(chunks, chunk_size))
        release(materialized)
        materialized = graph
        labels = (
            graph.selectExpr("explode(array(high, low)) AS node", "low")
            .groupBy("node")
            .agg(expr("min(low) AS component"), expr("min(low) = max(low) AS settled"))
        )
        if labels.filter("NOT settled").isEmpty():
            return labels.drop("settled")
        graph = _small_star(_large_star(graph))


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, for an in-memory graph with nodes numbered from 0."""
    root = np.arange(n_nodes)
    while not np.array_equal(root[src], root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(expr("min(low) AS least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(
        edges,
        _find_min_neighbours(edges).withColumnRenamed("high", "low"),
        "low",
        "left",
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = lookup(edges, _find_min_neighbours(edges), "high")
    return joined.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _collapse_chunks(edges: DataFrame, chunk_size: int) -> DataFrame:
    """Replace each chunk's edges with direct edges from every node to the minimum node reachable in that chunk."""

    def collapse(chunk: pa.Table) -> pa.RecordBatch:
        endpoints = pa.chunked_array(chunk["high"].chunks + chunk["low"].chunks)
        nodes = endpoints.unique().sort()
        root = local_connected_components(
            len(nodes), *pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
        )
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            {"high": nodes.take(non_roots), "low": nodes.take(root[non_roots])}
        )

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += batch.num_rows
            if n_buffered >= chunk_size:
                yield collapse(pa.Table.from_batches(buffer))
                buffer, n_buffered = [], 0
        if n_buffered:
            yield collapse(pa.Table.from_batches(buffer))

    return edges.mapInArrow(collapse_partition, edges.schema)
