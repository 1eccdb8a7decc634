"""Near-duplicate detection for embeddings, using a join on spherical-cap filters followed by exact verification.

Identical vectors are deduplicated first, and each distinct vector is list-decoded to the filters it passes. Near
duplicates share dozens of filters but only need comparing once, so filters are ranked by descending size and a pair is
verified in its first shared filter. An embedding is shuffled only to the filters where it may have new candidate pairs.
The members of a filter are compared in tiles of bounded size, which spreads a large cluster over many tasks. A tile
returns neighbour counts and a star graph per component instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.components import connected_components, compute_star_edges
from lakeweir.llm.product_code import FILTERS_PER_CODE, product_codes
from lakeweir.llm.vectors import as_matrix, is_finite_nonzero, normalize_rows
from lakeweir.llm.words import lengths_to_offsets
from lakeweir.operators.skew import HotKeys, broadcast_if_small, join_lookup
from lakeweir.session import materialize, materialize_as_table
from lakeweir.workers import ship_library

# A vector passes filters scoring within this margin of its best, in standard deviations of the score difference
# between two vectors at the threshold. A single code then misses about 4% of such pairs, and far fewer closer ones.
_MARGIN = 0.6

_DECODE_BATCH_SIZE = 1024

# Vectors are compared only within a scope, so the scope is part of the filter key.
_FILTER_KEYS = ["scope", "filter"]


def assign_filters(
    vectors: pa.Array, threshold: float, n_codes: int, seed: int
) -> pa.Array:
    """Return the IDs of the filters that each vector passes across all codes, in ascending order."""
    lengths = vectors.value_lengths().to_numpy()
    row_indices, filter_ids = [], []
    for dimensions in np.unique(lengths).tolist():
        same_dim_rows = np.flatnonzero(lengths == dimensions)
        margin = _MARGIN * sqrt(2 * (1 - threshold) / dimensions) + 1e-6
        for rows in np.split(
            same_dim_rows,
            range(_DECODE_BATCH_SIZE, len(same_dim_rows), _DECODE_BATCH_SIZE),
        ):
            unit_vectors = normalize_rows(as_matrix(vectors.take(rows)))
            for code_index, code in enumerate(product_codes(dimensions, n_codes, seed)):
                matched_indices, filters = code.decode(unit_vectors, margin)
                row_indices.append(rows[matched_indices])
                filter_ids.append(code_index * FILTERS_PER_CODE + filters)
    row_indices = np.concatenate(row_indices)
    filter_ids = np.concatenate(filter_ids)
    offsets = lengths_to_offsets(
        np.bincount(row_indices, minlength=len(vectors))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, filter_ids[np.argsort(row_indices, kind="stable")]
    )


def _shares_earlier_filter(
    earlier_filters: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking the (left, right) pairs that share a higher-ranked filter."""
    filter_ids, columns = np.unique(
        earlier_filters.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(earlier_filters), len(filter_ids)), np.float32)
    membership[
        np.repeat(
            np.arange(len(earlier_filters)), np.diff(earlier_filters.offsets.to_numpy())
        ),
        columns,
    ] = 1
    return membership[left] @ membership[right].T > 0


def _verify_tile(
    members: pa.StructArray, is_diagonal: bool, threshold: float
) -> list[np.ndarray] | None:
    """Return a tile's matched nodes, their neighbour counts weighted by ``copies``, and their component roots.

    A pair is counted only in its first shared filter, to avoid double counting.
    """
    is_left = members.field("is_left").to_numpy(zero_copy_only=False)
    left = np.flatnonzero(is_left)
    right = np.flatnonzero(is_left == is_diagonal)
    is_edge = ~_shares_earlier_filter(members.field("earlier"), left, right)
    if is_diagonal:
        is_edge &= left[:, None] < right
    if not is_edge.any():
        return None
    unit_vectors = normalize_rows(as_matrix(members.field("embedding")))
    is_edge &= unit_vectors[left] @ unit_vectors[right].T >= threshold
    src, dst = (
        side[indices]
        for side, indices in zip((left, right), np.nonzero(is_edge), strict=True)
    )

    nodes = members.field("node").to_numpy()
    copies = members.field("copies").to_numpy()
    n_links = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    root_nodes = nodes.copy()
    leaves, roots = compute_star_edges(src, dst)
    root_nodes[leaves] = nodes[roots]
    return [
        values[n_links > 0].astype(np.int64) for values in (nodes, n_links, root_nodes)
    ]


def _verify_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = zip(batch["members"], batch["is_diagonal"].to_pylist(), strict=True)
        verified = (
            _verify_tile(members.values, is_diagonal, threshold)
            for members, is_diagonal in tiles
        )
        if columns := list(zip(*filter(None, verified), strict=True)):
            yield pa.record_batch(
                list(map(np.concatenate, columns)), names=["node", "n_links", "other"]
            )


def _build_filter_memberships(
    entries: DataFrame, filter_sizes: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return one row per vector and shared filter, with its higher-ranked (``earlier``) and top (``home``) filters."""
    ranked = F.sort_array(
        F.collect_list(F.struct((-F.col("count")).alias("rank"), "filter"))
    ).alias("ranked")
    shared = (
        join_lookup(entries, filter_sizes, _FILTER_KEYS, ["node"], "inner", hot_keys)
        .groupBy("node", "scope")
        .agg(ranked)
    )
    return shared.select(
        "*", F.posexplode("ranked.filter").alias("place", "filter")
    ).selectExpr(
        "node",
        *_FILTER_KEYS,
        "ranked[0] AS home",
        "slice(ranked.filter, 1, place) AS earlier",
    )


def _split_filters(members: DataFrame, tile_size: int, hot_keys: HotKeys) -> DataFrame:
    """Split each filter into parts, assigning each member a ``part`` and the ``other_parts`` to compare against.

    Members from the top-ranked home filter (``settled_home``) are already compared with each other there, so they are
    compared only with the remaining members.
    """
    by_home = members.groupBy(*_FILTER_KEYS, "home").count()
    sizes = by_home.groupBy(*_FILTER_KEYS).agg(
        F.sum("count").alias("size"), F.min(F.struct("home", "count")).alias("best")
    )
    n_settled = F.expr("IF(best.home.filter != filter, best.count, 0)")
    plans = sizes.select(
        *_FILTER_KEYS,
        F.when(n_settled > 0, F.col("best.home")).alias("settled_home"),
        F.ceil((F.col("size") - n_settled) / tile_size).alias("n_open"),
        F.ceil(n_settled / tile_size).alias("n_settled"),
    )
    return join_lookup(
        members,
        broadcast_if_small(plans.filter("n_open > 0")),
        _FILTER_KEYS,
        ["node"],
        "inner",
        hot_keys,
    ).selectExpr(
        *("node", "filter", "earlier"),
        "IF(home = settled_home, n_open + pmod(xxhash64(node), n_settled), pmod(xxhash64(node), n_open)) AS part",
        "sequence(0L, n_open + IF(home = settled_home, 0, n_settled) - 1) AS other_parts",
    )


def _build_tiles(distinct_vectors: DataFrame, tile_size: int) -> DataFrame:
    """Group vectors into tiles, one for each pair of filter parts that must be compared."""
    entries = distinct_vectors.select(
        "node", "scope", F.explode("filters").alias("filter")
    )
    filter_sizes = broadcast_if_small(
        entries.groupBy(*_FILTER_KEYS).count().filter("count > 1")
    )
    hot_keys = HotKeys.find(filter_sizes, _FILTER_KEYS, counted_in="count")
    parts = _split_filters(
        materialize_as_table(
            _build_filter_memberships(entries, filter_sizes, hot_keys)
        ),
        tile_size,
        hot_keys,
    )
    assignments = parts.join(distinct_vectors, "node").withColumn(
        "other_part", F.explode("other_parts")
    )
    member = F.struct(
        "node",
        "copies",
        F.expr("part <= other_part AS is_left"),
        "earlier",
        "embedding",
    )
    low = F.least("part", "other_part").alias("low")
    high = F.greatest("part", "other_part").alias("high")
    tiles = assignments.groupBy(*_FILTER_KEYS, low, high).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    return tiles.filter("size(members) > 1").selectExpr(
        "members", "low = high AS is_diagonal"
    )


def _deduplicate_vectors(
    valid_vectors: DataFrame, threshold: float, n_codes: int, seed: int
) -> DataFrame:
    """Merge identical vectors into one ``node`` with its minimum ID (``first``), row count (``copies``) and ``filters``."""

    def decode(embeddings: pa.Array) -> pa.Array:
        return assign_filters(embeddings, threshold, n_codes, seed)

    grouped = valid_vectors.groupBy("digest", "scope", "embedding")
    deduplicated = grouped.agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies")
    )
    decoded = deduplicated.withColumn(
        "filters", F.arrow_udf(decode, "array<bigint>")("embedding")
    )
    return materialize_as_table(
        decoded.withColumn("node", F.monotonically_increasing_id())
    )


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: Column | None = None,
    n_codes: int = 4,
    tile_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows with the same non-null ``within`` value and ``embedding`` cosine similarity of at least ``threshold``.

    Each output row has ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (the smallest ID in its
    component) and ``kept`` (whether it has that ID). Similarities are verified in double precision, so there are no
    false positives. Each of the ``n_codes`` reduces the false negative rate at the threshold about 25-fold; four codes
    miss a few pairs per million.

    A vector that is null, empty or zero, or has a null or non-finite element, matches nothing, and vectors of
    different lengths are not compared. Duplicate rows are all returned and match each other. ``component_id`` is null
    only if every ID in the component is null. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is a cosine above 0 and at most 1")
    ship_library(vectors.sparkSession)
    within = F.lit(0) if within is None else within
    is_valid = within.isNotNull() & is_finite_nonzero(F.col("embedding"))
    scope = F.when(
        is_valid, F.struct(within.alias("within"), F.size("embedding").alias("length"))
    )
    scoped_vectors = vectors.select("vec_id", scope.alias("scope"), "embedding")
    digest = F.array(
        *(F.xxhash64(F.lit(salt), "scope", "embedding") for salt in range(2))
    )
    valid_vectors = scoped_vectors.filter("scope IS NOT NULL").withColumn(
        "digest", digest
    )
    distinct_vectors = _deduplicate_vectors(valid_vectors, threshold, n_codes, seed)

    verify = partial(_verify_tiles, threshold=threshold)
    matches = materialize(
        _build_tiles(distinct_vectors, tile_size).mapInArrow(
            verify, "node bigint, n_links bigint, other bigint"
        )
    )
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = distinct_vectors.join(degrees, "node", "left").selectExpr(
        "node", "first", "digest", "coalesce(n_links, 0) + copies - 1 AS n_links"
    )
    components = connected_components(nodes, matches.filter("node != other"))
    component_lookup = components.selectExpr(
        "digest", "n_links", "group_first AS component_id"
    )

    clustered = join_lookup(
        valid_vectors.select("vec_id", "digest"),
        component_lookup,
        ["digest"],
        ["vec_id"],
        "inner",
    ).drop("digest")
    invalid_rows = scoped_vectors.filter("scope IS NULL").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return clustered.unionByName(invalid_rows).withColumn(
        "kept", F.expr("vec_id <=> component_id")
    )
