"""Near-duplicate document detection using SimHash fingerprints and a binary trie self-join.

Distinct fingerprints form the leaves of a trie, most significant bit first. The join traverses node pairs level by
level and prunes a pair once the Hamming distance between its prefixes exceeds the threshold. Spark joins the upper
levels until both subtrees of a pair fit in one task, which then traverses the rest locally. The search is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.components import connected_components, compute_star_edges
from lakeweir.llm.words import (
    hash_strings,
    segment_histograms,
    lengths_to_offsets,
    split_words,
    make_text_udf,
)
from lakeweir.operators.shape import union_all
from lakeweir.operators.skew import broadcast_if_small, join_lookup
from lakeweir.session import materialize, materialize_as_table
from lakeweir.sources.local import create_local_df
from lakeweir.workers import ship_library

BITS = 64

# Number of trie levels traversed per Spark iteration.
_STRIDE = 4

# Maximum number of node pairs a task expands at once.
_FRONTIER = 2**16

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Return each text's SimHash as a signed integer. A bit is set if over half of the shingle hashes have it set."""
    words, lengths = split_words(pc.ascii_lower(texts))
    n_shingles = np.maximum(lengths - shingle_words + 1, np.minimum(lengths, 1))
    widths = np.repeat(np.minimum(lengths, shingle_words), n_shingles)
    starts = np.arange(len(widths)) + np.repeat(
        lengths_to_offsets(lengths - n_shingles)[:-1], n_shingles
    )
    offsets = lengths_to_offsets(widths)
    tokens = words.cast(pa.large_binary()).take(
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], widths)
    )
    shingles = pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, tokens),
        pa.scalar(b" ", pa.large_binary()),
    )

    hash_bytes = hash_strings(shingles).astype("<u8").view(np.uint8).reshape(-1, 8)
    bit_counts = np.hstack(
        [
            segment_histograms(values, n_shingles, 256) @ _BYTE_TO_BITS
            for values in hash_bytes.T
        ]
    )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


class _Trie:
    """An implicit binary trie over a sorted array. Each node is the index range of the values sharing a prefix."""

    def __init__(self, values: np.ndarray):
        self.values = np.sort(values.view(np.uint64))

    def children(
        self, start: np.ndarray, end: np.ndarray, depth: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the index ranges of each node's children for bit 0 and bit 1. Ranges may be empty."""
        shift = BITS - 1 - depth
        split = np.searchsorted(
            self.values, ((self.values[start] >> shift) | 1) << shift
        )
        return [(start, split), (split, end)]


def iter_hamming_pairs(
    left_values: np.ndarray, right_values: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of unequal values within Hamming distance ``max_distance``, one from each subtree at ``depth``.

    If both subtrees are the same, each pair is yielded only once.
    """
    left = _Trie(left_values)
    right = _Trie(right_values)
    distance = (
        (int(left.values[0]) ^ int(right.values[0])) >> (BITS - depth)
    ).bit_count()
    stack = [
        (
            depth,
            np.array([[0], [len(left_values)], [0], [len(right_values)], [distance]]),
        )
    ]
    while stack:
        depth, pairs = stack.pop()
        is_leaf_pair = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        left_leaves = left.values[pairs[0, is_leaf_pair]]
        right_leaves = right.values[pairs[2, is_leaf_pair]]
        is_match = (left_leaves != right_leaves) & (
            np.bitwise_count(left_leaves ^ right_leaves) <= max_distance
        )
        if is_match.any():
            yield left_leaves[is_match].view(np.int64), right_leaves[is_match].view(
                np.int64
            )
        if is_leaf_pair.all():
            continue

        left_start, left_end, right_start, right_end, distance = pairs[:, ~is_leaf_pair]
        right_children = right.children(right_start, right_end, depth)
        candidates = []
        for left_bit, (start, end) in enumerate(
            left.children(left_start, left_end, depth)
        ):
            for right_bit, (other_start, other_end) in enumerate(right_children):
                child_distance = distance + (left_bit != right_bit)
                is_reversed = (distance == 0) & (left_bit > right_bit)
                is_candidate = (
                    (start < end)
                    & (other_start < other_end)
                    & (child_distance <= max_distance)
                    & ~is_reversed
                )
                indices = np.flatnonzero(is_candidate)
                candidates.append(
                    [
                        field[indices]
                        for field in (
                            start,
                            end,
                            other_start,
                            other_end,
                            child_distance,
                        )
                    ]
                )
        frontier = np.concatenate(candidates, axis=1)
        stack += [
            (depth + 1, frontier[:, i : i + _FRONTIER])
            for i in range(0, frontier.shape[1], _FRONTIER)
        ]


def _link_subtrees(
    batches: Iterator[pa.RecordBatch], depth: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(
            batch["left_values"], batch["right_values"], strict=True
        ):
            nodes = neighbors = np.empty(0, np.int64)
            for src, dst in iter_hamming_pairs(
                left.values.to_numpy(), right.values.to_numpy(), depth, max_distance
            ):
                nodes, neighbors = compute_star_edges(
                    np.concatenate([nodes, src]), np.concatenate([neighbors, dst])
                )
            yield pa.record_batch({"node": nodes, "other": neighbors})


def _expand_child_pairs(
    pairs: DataFrame, children: DataFrame, max_distance: int
) -> DataFrame:
    """Expand node pairs by one stride, looking up only the child prefixes within ``max_distance``."""
    xor_masks = [mask for mask in range(2**_STRIDE) if mask.bit_count() <= max_distance]
    left_children = children.select(
        F.shiftrightunsigned("prefix", _STRIDE).alias("left"), "prefix", "is_large"
    )
    candidates = pairs.join(left_children, "left").withColumn(
        "flip", F.explode(F.lit(xor_masks))
    )
    prefix_xor = F.shiftleft(F.expr("left ^ right"), _STRIDE).bitwiseOR(F.col("flip"))
    left_child = F.col("prefix")
    right_child = F.col("prefix").bitwiseXOR(prefix_xor)
    is_reversed = F.expr("left = right") & (left_child > right_child)
    return (
        candidates.filter((F.bit_count(prefix_xor) <= max_distance) & ~is_reversed)
        .select(left_child.alias("left"), right_child.alias("right"), "is_large")
        .join(
            children.selectExpr("prefix AS right", "is_large AS other_is_large"),
            "right",
        )
        .selectExpr("left", "right", "is_large OR other_is_large AS is_large")
    )


def build_similarity_edges(
    values: DataFrame, max_distance: int, subtree_size: int
) -> DataFrame:
    """Build edges connecting distinct 64-bit ``node`` values within Hamming distance ``max_distance``.

    Each edge links ``node`` to a smaller ``other``. The edges give the same connected components as the full set of
    matching pairs, with fewer rows. To handle skew, any trie node with over ``subtree_size`` leaves is split further.
    """
    ship_library(values.sparkSession)
    pairs = create_local_df(values.sparkSession, [(0, 0)], "left bigint, right bigint")
    edge_dfs = []
    for depth in range(_STRIDE, BITS + 1, _STRIDE):
        leaves = values.select(
            "node", F.shiftrightunsigned("node", BITS - depth).alias("prefix")
        )
        children = materialize(
            leaves.groupBy("prefix").agg(
                (F.count("*") > subtree_size).alias("is_large")
            )
        )
        child_pairs = materialize_as_table(
            _expand_child_pairs(pairs, children, max_distance)
        )

        small_subtree_leaves = leaves.join(
            broadcast_if_small(children.filter("NOT is_large")), "prefix", "left_semi"
        )
        subtrees = small_subtree_leaves.groupBy("prefix").agg(F.collect_list("node"))
        subtree_pairs = (
            child_pairs.filter("NOT is_large")
            .join(subtrees.toDF("left", "left_values"), "left")
            .join(subtrees.toDF("right", "right_values"), "right")
        )
        build_edges = partial(_link_subtrees, depth=depth, max_distance=max_distance)
        edge_dfs.append(
            subtree_pairs.mapInArrow(build_edges, "node bigint, other bigint")
        )

        pairs = child_pairs.filter("is_large").drop("is_large")
        if pairs.count() == 0:
            break
        active_nodes = broadcast_if_small(
            pairs.select(F.explode(F.array("left", "right")).alias("prefix")).distinct()
        )
        values = materialize(
            leaves.join(active_nodes, "prefix", "left_semi").select("node")
        )
    return union_all(edge_dfs)


def _document_sort_key() -> Column:
    """Return a key that identifies a document and sorts by ascending id, nulls last, then by text hash."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("has_no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def _fingerprint_and_cluster(
    docs: DataFrame, shingle_words: int, max_distance: int, subtree_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's fingerprint (``node``) and each fingerprint's cluster representative (``group_first``)."""
    if shingle_words < 1 or max_distance < 0 or subtree_size < 1:
        raise ValueError(
            "Shingles and subtrees need a size of at least 1, and the distance cannot be negative"
        )
    ship_library(docs.sparkSession)
    simhash_udf = make_text_udf(
        partial(fingerprints, shingle_words=shingle_words), "bigint"
    )
    hashes = materialize(
        docs.select(
            _document_sort_key().alias("identity"),
            simhash_udf(F.col("text")).alias("node"),
        )
    )
    vertices = materialize(hashes.groupBy("node").agg(F.min("identity").alias("first")))
    return hashes, connected_components(
        vertices, build_similarity_edges(vertices, max_distance, subtree_size)
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtree_size: int = 2**17,
) -> DataFrame:
    """Return each row's ``doc_id``, its hexadecimal ``fingerprint``, and the ``component_id`` of its cluster.

    Shingles are n-grams of ``shingle_words`` ASCII-lowercased words; a shorter text forms a single shingle. Documents
    are linked if their fingerprints are within Hamming distance ``max_distance``. Each cluster is a connected
    component, labeled with its smallest id.

    Null or blank texts have fingerprint zero and are clustered normally. A tie in the majority vote leaves a bit unset.
    Texts are never truncated, and duplicate rows are preserved. ``component_id`` is null only if every id in the
    cluster is null. Columns other than ``doc_id`` and ``text`` are ignored. Empty input returns an empty DataFrame.
    """
    hashes, clusters = _fingerprint_and_cluster(
        docs, shingle_words, max_distance, subtree_size
    )
    component_ids = clusters.selectExpr("node", "group_first.doc_id AS component_id")
    return join_lookup(hashes, component_ids, ["node"], ["identity"], "inner").select(
        "identity.doc_id",
        F.lower(F.lpad(F.hex("node"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtree_size: int = 2**17,
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_simhash`` cluster, preserving all columns.

    Exactly one row is kept per cluster, even with duplicate rows, duplicate ids or null ids.
    """
    _, clusters = _fingerprint_and_cluster(
        docs, shingle_words, max_distance, subtree_size
    )
    representatives = clusters.filter("first = group_first").selectExpr(
        "first AS identity"
    )
    rows = docs.select(
        _document_sort_key().alias("identity"), F.struct("*").alias("row")
    ).dropDuplicates(["identity"])
    return rows.join(representatives, "identity", "left_semi").select("row.*")
