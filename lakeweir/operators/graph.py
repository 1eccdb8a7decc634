"""Iterative graph algorithms: connected components and multi-source shortest paths.

Both take edges as a DataFrame of ``source`` and ``target`` and iterate until convergence. Each iteration is
materialized to shared storage, which truncates the lineage and limits recomputation after an executor
failure to one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.operators.shape import union_all
from lakeweir.operators.skew import HotKeys, add_group_aggregates, join_lookup
from lakeweir.session import materialize, materialize_as_table

_HOPS_PER_PASS = 4


def _make_edge(node: str | Column, other: str | Column) -> Column:
    node, other = (
        F.col(endpoint) if isinstance(endpoint, str) else endpoint
        for endpoint in (node, other)
    )
    return F.struct(node.alias("node"), other.alias("other"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.inline(F.array(_make_edge("node", "other"), _make_edge("other", "node")))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("other") < F.col("node")).alias("is_leaf"),
        )
    )
    return degrees.filter("is_leaf AND degree > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each connected ``node`` with its ``component``, identified by the component's smallest node.

    The smallest node itself is omitted from the result.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and a chain takes about log n iterations.
    """
    canonical_edges = edges.filter(F.col("source") != F.col("target")).select(
        F.greatest("source", "target").alias("node"),
        F.least("source", "target").alias("other"),
    )
    current_edges = materialize(canonical_edges.distinct())
    min_neighbour_agg = {"smallest": F.min("other")}
    while not _is_star_forest(current_edges):
        neighbours = _symmetrize_edges(current_edges)
        hot_nodes = HotKeys.find(neighbours, ["node"])
        large_stars = (
            add_group_aggregates(
                neighbours, ["node"], min_neighbour_agg, ["other"], hot_nodes
            )
            .filter(F.col("other") > F.col("node"))
            .selectExpr(
                "other AS node", "least(node, smallest) AS other", "node AS via"
            )
        )
        small_stars = add_group_aggregates(
            large_stars, ["node"], min_neighbour_agg, ["via"], hot_nodes
        ).select(
            F.inline(
                F.array(_make_edge("node", "smallest"), _make_edge("other", "smallest"))
            )
        )
        current_edges = materialize_as_table(
            small_stars.filter(F.col("node") != F.col("other")).distinct()
        )
    return current_edges.withColumnRenamed("other", "component")


def group_by_shared_values(memberships: DataFrame) -> DataFrame:
    """Group nodes that share a non-null ``value``, directly or transitively.

    Returns one row per ``node`` in ``memberships``, with its ``component`` and ``component_size``.
    Nodes that share a value are connected to the smallest of them rather than pairwise.
    """
    node_values = materialize(memberships.select("node", "value").distinct())
    edges = add_group_aggregates(
        node_values.filter(F.col("value").isNotNull()),
        ["value"],
        {"target": F.min("node")},
        ["node"],
    )
    components = connected_components(edges.withColumnRenamed("node", "source"))
    labelled_nodes = (
        node_values.select("node").distinct().join(components, "node", "left")
    )
    labelled_nodes = labelled_nodes.withColumn(
        "component", F.coalesce("component", "node")
    )
    hot_components = HotKeys.find(components, ["component"])
    return add_group_aggregates(
        labelled_nodes,
        ["component"],
        {"component_size": F.count("*")},
        ["node"],
        hot_components,
    )


def find_nearest_origin(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from ``origins``, using breadth-first search with no depth limit.

    ``hops`` is the shortest distance from any origin (0 for the origins themselves), and ``origin`` is the
    smallest origin at that distance. Only newly visited nodes are expanded, so the search terminates on cycles.
    """

    def keep_shortest_paths(paths: DataFrame) -> DataFrame:
        return (
            paths.groupBy("node")
            .agg(F.min(F.struct("hops", "origin")).alias("best"))
            .select("node", "best.*")
        )

    def expand_frontier(paths: DataFrame) -> DataFrame:
        outgoing_edges = join_lookup(
            distinct_edges, paths, ["node"], ["target"], "inner", hot_nodes
        )
        return keep_shortest_paths(
            outgoing_edges.selectExpr("target AS node", "hops + 1 AS hops", "origin")
        )

    distinct_edges = materialize(
        edges.filter("source != target")
        .selectExpr("source AS node", "target")
        .distinct()
    )
    hot_nodes = HotKeys.find(distinct_edges, ["node"])
    visited = materialize(
        keep_shortest_paths(
            origins.select(
                "node", F.lit(0).alias("hops"), F.col("node").alias("origin")
            )
        )
    )
    depth = 0
    while not (frontier := visited.filter(F.col("hops") == depth)).isEmpty():
        path_dfs = [visited]
        for _ in range(_HOPS_PER_PASS):
            frontier = expand_frontier(frontier)
            path_dfs.append(frontier)
        visited = materialize(keep_shortest_paths(union_all(path_dfs)))
        depth += _HOPS_PER_PASS
    return visited
