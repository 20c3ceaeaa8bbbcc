"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from docsink.operators.arrow import Chunks, map_chunks
from docsink.operators.skew import join_lookup
from docsink.storage import ScratchTables, materialize

EDGES_PER_PIECE = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_piece: int = EDGES_PER_PIECE
) -> DataFrame:
    """Label each ``node`` that has an edge with its ``component``, the smallest reachable node.

    ``edges`` must have non-null integer columns ``a`` and ``b``. Each iteration sorts the edges by
    node to co-locate neighbours, then contracts each batch of about ``edges_per_piece`` edges to
    its local roots (the smallest node of each local component). Roots that share a node form the
    next, smaller graph. The edges of a high-degree node are spread across several batches, and
    every iteration is materialized.
    """
    with ScratchTables(edges.sparkSession) as scratch:
        levels = []
        while not levels or not edges.isEmpty():
            roots = scratch.table(_local_roots(edges, edges_per_piece), "local-roots")
            parents = roots.groupBy("node").agg(F.min("root").alias("component"))
            levels.append(parents)
            joined = roots.join(parents, "node").where(col("root") != col("component"))
            contracted = joined.select(
                col("root").alias("a"), col("component").alias("b")
            )
            edges = scratch.table(contracted.distinct(), "contracted-edges")

        components = levels.pop()
        for parents in reversed(levels):
            final_labels = components.toDF("component", "final")
            resolved = join_lookup(parents, final_labels, "component", ["node"])
            component = coalesce("final", "component").alias("component")
            components = scratch.table(resolved.select("node", component), "resolved")
        return materialize(components, "components")


def _local_roots(edges: DataFrame, edges_per_piece: int) -> DataFrame:
    endpoints = [col("a").cast("long"), col("b").cast("long")]
    symmetric_edges = edges.select(*endpoints).union(edges.select(*reversed(endpoints)))
    sorted_edges = symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions(
        "a", "b"
    )
    contract_fn = partial(_contract_pieces, edges_per_piece)
    return map_chunks(sorted_edges, contract_fn, "node BIGINT, root BIGINT")


def _contract_pieces(size: int, chunks: Chunks) -> Chunks:
    buffer, n_buffered = [], 0
    for batch in (
        chunk[i : i + size] for chunk in chunks for i in range(0, len(chunk), size)
    ):
        buffer.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= size:
            yield _contract(pa.Table.from_batches(buffer))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _contract(pa.Table.from_batches(buffer))


def _contract(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the smallest node reachable through ``edges``, using union-find."""
    endpoints = np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    a, b = node_indices.reshape(endpoints.shape)
    parent = np.arange(len(nodes))
    while (unmerged := a != b).any():
        a, b = a[unmerged], b[unmerged]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        a, b = parent[a], parent[b]
    return pa.record_batch({"node": nodes, "root": nodes[parent]})
