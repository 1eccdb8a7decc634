"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeweir.llm import queries
from lakeweir.llm.embedding_dedup import cluster_embeddings, assign_filters
from lakeweir.llm.product_code import ProductCode
from lakeweir.llm.vectors import normalize_rows
from lakeweir.sources.local import create_local_df
from tests.brute_force.values import key_by
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_VECTORS,
    is_valid_vector,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def make_clustered_rows():
    """Generate clusters of varying dimension with similarities above and below the threshold, plus edge cases."""
    rng, vectors = np.random.default_rng(5), []
    for dimensions, n_members in [
        (64, 150),
        *[(64, 6)] * 20,
        (40, 12),
        (8, 20),
        (2, 10),
        (1, 3),
    ]:
        centroid = normalize_rows(rng.standard_normal((1, dimensions)))
        noise = (
            rng.standard_normal((n_members, dimensions))
            * rng.uniform(0.08, 0.2, (n_members, 1))
            / dimensions**0.5
        )
        vectors += (
            ((centroid + noise) * 10.0 ** rng.integers(-30, 30, (n_members, 1)))
            .astype(np.float32)
            .tolist()
        )
    rows = [(i * 7 % 1009, vector, int(i % 5 == 0)) for i, vector in enumerate(vectors)]
    edge_cases = [
        (2000 + i, vector, 0) for i, vector in enumerate(EDGE_CASE_VECTORS * 2)
    ]
    duplicates = [(3000 + i, vectors[1], 0) for i in range(200)]
    return [
        *rows,
        *edge_cases,
        *duplicates,
        rows[2],
        (None, vectors[3], 0),
        (None, None, 0),
        (4000, vectors[1], None),
        (4001, vectors[1], None),
    ]


def reference_duplicate_groups(rows):
    adjacency = np.zeros((len(rows), len(rows)), bool)
    blocking_keys = [
        (label, len(vector)) if label is not None and is_valid_vector(vector) else None
        for _, vector, label in rows
    ]
    for blocking_key in set(blocking_keys) - {None}:
        indices = [i for i, key in enumerate(blocking_keys) if key == blocking_key]
        vectors = np.array([rows[i][1] for i in indices])
        norms = np.linalg.norm(vectors, axis=1)
        adjacency[np.ix_(indices, indices)] = (
            vectors @ vectors.T / np.outer(norms, norms) >= 0.98
        )
    np.fill_diagonal(adjacency, False)
    ids = [row[0] for row in rows]
    return [
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in zip(
            ids, adjacency.sum(axis=1), reference_connected_components(adjacency, ids)
        )
    ]


def test_list_decoding_returns_exactly_the_filters_above_cap_threshold():
    code = ProductCode(32, (0, 0))
    unit_vectors = normalize_rows(np.random.default_rng(1).standard_normal((60, 32)))
    first, second = np.split(code.words, 2)
    directions = (first[:, None] + second).reshape(-1, 32)
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1, abs=1e-5)
    cosines = unit_vectors @ directions.T
    margins = cosines - np.minimum(code.cap, cosines.max(axis=1) - 0.02)[:, None]
    decoded_mask = np.zeros(cosines.shape, bool)
    decoded_mask[code.decode(unit_vectors, 0.02)] = True
    assert (
        decoded_mask[margins > 1e-5].all() and not decoded_mask[margins < -1e-5].any()
    )


@pytest.mark.parametrize("dimensions", [64, 384])
def test_pairs_at_threshold_share_a_filter_and_unrelated_pairs_do_not(dimensions):
    rng = np.random.default_rng(2)
    vectors = normalize_rows(rng.standard_normal((2000, dimensions)))
    noise = rng.standard_normal((2000, dimensions))
    neighbors = 0.98 * vectors + (1 - 0.98**2) ** 0.5 * normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    filters, neighbor_filters = (
        assign_filters(pa.array(batch.tolist()), 0.98, 4, 0).to_pylist()
        for batch in (vectors, neighbors)
    )
    assert all(set(left) & set(right) for left, right in zip(filters, neighbor_filters))
    assert not any(
        set(left) & set(right) for left, right in zip(filters, neighbor_filters[1:])
    )


def test_clusters_match_brute_force_when_hot_filters_are_tiled(partitioned):
    rows = make_clustered_rows()
    embeddings_df = with_conflicting_columns(
        create_local_df(partitioned, rows, EMBEDDINGS_SCHEMA)
    )
    assert_rows_equal(
        cluster_embeddings(embeddings_df, within=F.col("label"), tile_size=16),
        reference_duplicate_groups(rows),
    )


def test_empty_input_returns_no_clusters(spark):
    assert_rows_equal(
        cluster_embeddings(create_local_df(spark, [], EMBEDDINGS_SCHEMA)), []
    )


def test_embedding_duplicates_query_matches_brute_force(spark, sample):
    rows = list(map(key_by("vec_id", "embedding", "label"), sample["embeddings"]))
    assert_rows_equal(
        queries.embedding_duplicates(spark, sample.path),
        reference_duplicate_groups(rows),
    )
