"""Connected components for clustering near-duplicate pairs.

Duplicate clusters are dense, so each task first contracts its edges to star graphs, with one edge per node. The
remaining edges are merged across tasks in a few iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.operators.skew import HotKeys, join_lookup
from lakeweir.session import materialize, materialize_as_table


def compute_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the non-root nodes of an edge list and their roots. A root is the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints[: len(left)], endpoints[len(left) :]
    parent = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges to stars, and flag the single edge of each node assigned to this partition."""
    buffered_batches = list(batches)
    if buffered_batches:
        node, other = (
            column.to_numpy()
            for column in pa.Table.from_batches(buffered_batches).columns
        )
        leaves, roots = compute_star_edges(node, other)
        yield pa.record_batch(
            {"node": leaves, "other": roots, "is_dealt": np.isin(leaves, node)}
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    partitioned_edges = edges.select("node", "other").repartition("node")
    return materialize_as_table(
        partitioned_edges.mapInArrow(
            _merge_partition, "node bigint, other bigint, is_dealt boolean"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, 1, other, 0) AS (node, is_leaf)")
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.max("is_leaf").alias("is_leaf")
    )
    return degrees.filter("is_leaf = 1 AND degree > 1").count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``group_first`` to ``nodes``: the minimum ``first`` value in each node's connected component.

    ``nodes`` has one row per 64-bit ``node``. In ``edges``, each ``node`` is larger than its ``other``. Edges are
    partitioned by their larger endpoint to avoid skew on the root of a large component. Each iteration also applies
    pointer jumping, so a chain converges in about log n iterations.
    """
    edges = _contract_edges(edges)
    while not _is_star_forest(edges):
        parents = edges.filter("is_dealt").selectExpr(
            "node AS other", "other AS parent"
        )
        edges_with_parent = join_lookup(edges, parents, ["other"], ["node"])
        edges = _contract_edges(
            edges_with_parent.withColumn("other", F.coalesce("parent", "other"))
        )

    roots = edges.selectExpr("node", "other AS centre")
    nodes_with_root = materialize(
        nodes.join(roots, "node", "left").withColumn(
            "centre", F.coalesce("centre", "node")
        )
    )
    min_ids = materialize(
        nodes_with_root.groupBy("centre").agg(F.min("first").alias("group_first"))
    )
    return join_lookup(
        nodes_with_root,
        min_ids,
        ["centre"],
        ["node"],
        "inner",
        HotKeys.find(roots, ["centre"]),
    ).drop("centre")
