"""Tests for nearest neighbour search, checked against brute-force scoring."""

import numpy as np
import pytest

from lakeweir.llm import queries
from lakeweir.llm.neighbours import CurveSettings, nearest_neighbours
from lakeweir.sources.local import create_local_df
from tests.brute_force.values import key_by, group_by
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_VECTORS,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_dicts


def check_neighbours_and_get_recall(neighbours, vectors, k):
    """Validate neighbour ranks and scores for each query (every 20th vector) and return recall@k."""
    neighbours_by_query = group_by(
        sorted(neighbours, key=key_by("rank")), key_by("query_id")
    )
    assert sorted(neighbours_by_query) == [
        (vec_id,) for vec_id in range(0, len(vectors), 20)
    ]
    n_hits = 0
    for (query_id,), rows in neighbours_by_query.items():
        scores = vectors @ vectors[query_id]
        neighbour_ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, k + 1)) and len(
            {query_id, *neighbour_ids}
        ) == k + 1
        assert [row["score"] for row in rows] == pytest.approx(
            sorted(scores[neighbour_ids], reverse=True), rel=1e-12
        )
        scores[query_id] = -np.inf
        n_hits += len(set(neighbour_ids) & set(np.argsort(-scores)[:k]))
    return n_hits / (k * len(neighbours_by_query))


def search_neighbours(spark, rows, k, **settings):
    vectors_df = with_conflicting_columns(
        create_local_df(spark, [(*row, None) for row in rows], EMBEDDINGS_SCHEMA)
    )
    return nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        k,
        settings=CurveSettings(**settings),
    )


def test_clustered_vectors_reach_high_recall_with_small_window(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((100, 32))[
        rng.integers(100, size=6000)
    ] + 0.15 * rng.standard_normal((6000, 32))
    vectors = (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(float)
    )
    result = search_neighbours(spark, enumerate(vectors.tolist()), 10, probe_queries=60)
    assert (
        result.window < 100
        and check_neighbours_and_get_recall(
            collect_dicts(result.neighbours), vectors, 10
        )
        >= 0.9
    )


def test_maintains_recall_for_unequal_norms_across_segments(partitioned):
    rng = np.random.default_rng(2)
    vectors = (
        (rng.standard_normal((4000, 24)) * rng.lognormal(0, 0.5, (4000, 1)))
        .astype(np.float32)
        .astype(float)
    )
    result = search_neighbours(
        partitioned,
        enumerate(vectors.tolist()),
        10,
        probe_queries=60,
        segment_rows=100,
        fit_rows=300,
    )
    assert (
        result.recall >= 0.96
        and check_neighbours_and_get_recall(
            collect_dicts(result.neighbours), vectors, 10
        )
        >= 0.9
    )


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(partitioned):
    result = search_neighbours(
        partitioned,
        [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(1000)],
        3,
        segment_rows=16,
    )
    expected = [
        (query_id, rank, rank - (query_id > 0))
        for query_id in range(0, 1000, 20)
        for rank in (1, 2, 3)
    ]
    assert_rows_equal(result.neighbours.drop("score"), expected)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    rows = [
        (0, [1.0] * 8),
        (0, [1.0] * 8),
        (1, [-2.0] * 8),
        (2, [0.5] * 8),
        (2, [0.25] * 8),
        (None, [9.0] * 8),
        (-20, [1.0]),
    ]
    rows += [(20 * i, vector) for i, vector in enumerate(EDGE_CASE_VECTORS, 1)]
    assert_rows_equal(
        search_neighbours(spark, rows, 20).neighbours,
        [(0, 1, 2, 4.0), (0, 2, 1, -16.0)],
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, [1.0])], [(0, [1.0])]],
    ids=["no rows", "no queries", "only the query"],
)
def test_returns_no_neighbours_without_candidates_or_queries(spark, rows):
    assert_rows_equal(search_neighbours(spark, rows, 20).neighbours, [])


def test_embedding_neighbours_query_meets_recall_threshold(spark, sample):
    vectors = np.array(
        [row["embedding"] for row in sorted(sample["embeddings"], key=key_by("vec_id"))]
    )
    assert (
        check_neighbours_and_get_recall(
            collect_dicts(queries.embedding_neighbours(spark, sample.path)), vectors, 20
        )
        >= 0.9
    )
