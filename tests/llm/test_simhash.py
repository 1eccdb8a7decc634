"""Tests for SimHash near-duplicate clustering, checked against brute-force pairwise fingerprint comparison."""

import random

import numpy as np
import pytest
import xxhash

from lakeweir.llm import queries, simhash
from lakeweir.sources.local import create_local_df
from tests.brute_force.values import key_by
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    reference_connected_components,
    make_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_dicts

BASE_TEXT = make_prose("base", 600)
ROWS = [
    *(
        (
            doc_id,
            (
                make_prose(doc_id % 30, 50).upper()
                if doc_id % 2
                else make_prose(doc_id % 30, 50)
            ),
        )
        for doc_id in range(45)
    ),
    *((doc_id, f"{BASE_TEXT} {make_prose(doc_id, 4)}") for doc_id in range(100, 140)),
    *((doc_id, "the same text over and over") for doc_id in range(200, 260)),
    *make_edge_case_rows(),
]


def reference_fingerprint(text):
    words = split_words(text)
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def within_hamming_distance(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance


def reference_duplicate_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    group_ids = reference_connected_components(
        within_hamming_distance(fingerprints, 2), [doc_id for doc_id, _ in rows]
    )
    return [
        (doc_id, f"{fingerprint:016x}", group_id)
        for (doc_id, _), fingerprint, group_id in zip(rows, fingerprints, group_ids)
    ]


def make_clustered_fingerprints(seed):
    """Generate fingerprints by random walks of 1-3 bit flips per step, some limited to the highest or lowest bits."""
    rng, fingerprints = random.Random(seed), set()
    for fingerprint in [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(30))]:
        bits = rng.choice([range(64), range(58, 64), range(6)])
        for _ in range(25):
            fingerprints.add(fingerprint)
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(bits, rng.randrange(1, 4))
            )
    return sorted(fingerprints)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_trie_search_yields_each_pair_within_max_distance_once(
    max_distance, monkeypatch
):
    monkeypatch.setattr(simhash, "_FRONTIER", 100)
    fingerprints = np.array(make_clustered_fingerprints(1), np.uint64)
    actual_pairs = [
        pair
        for batch in simhash.iter_hamming_pairs(
            fingerprints, fingerprints, 0, max_distance
        )
        for pair in zip(*(endpoints.view(np.uint64) for endpoints in batch))
    ]
    assert sorted(actual_pairs) == [
        (fingerprints[i], fingerprints[j])
        for i, j in np.argwhere(
            np.triu(within_hamming_distance(fingerprints, max_distance), 1)
        )
    ]


def test_splitting_oversized_subtrees_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(2)
    node_ids = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges = collect_dicts(
        simhash.build_similarity_edges(
            create_local_df(spark, zip(node_ids), "node bigint"), 2, subtree_size=26
        )
    )
    adjacency = np.eye(len(fingerprints), dtype=bool)
    for edge in edges:
        endpoints = node_ids.index(edge["node"]), node_ids.index(edge["other"])
        adjacency[endpoints] = adjacency[endpoints[::-1]] = True
    assert reference_connected_components(
        adjacency, node_ids
    ) == reference_connected_components(
        within_hamming_distance(fingerprints, 2), node_ids
    )


def test_groups_match_brute_force_on_duplicates_and_edge_case_rows(partitioned):
    expected = reference_duplicate_groups(ROWS)
    assert (
        len({fingerprint for _, fingerprint, group_id in expected if group_id == 100})
        > 3
    )
    assert_rows_equal(
        simhash.cluster_by_simhash(
            with_conflicting_columns(make_documents_df(partitioned, ROWS))
        ),
        expected,
    )


def test_deduplication_keeps_one_complete_row_per_group(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, ROWS))
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is None, row[0]))
    representative_indices = reference_connected_components(
        within_hamming_distance(
            [reference_fingerprint(text) for _, text in sorted_rows], 2
        ),
        range(len(ROWS)),
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "identity"),
        [(*sorted_rows[i], "identity") for i in set(representative_indices)],
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(simhash.cluster_by_simhash(make_documents_df(spark, [])), [])


def test_simhash_duplicates_query_matches_brute_force_on_full_corpus(spark, sample):
    assert_rows_equal(
        queries.simhash_duplicates(spark, sample.path),
        reference_duplicate_groups(
            list(map(key_by("doc_id", "text"), sample["documents"]))
        ),
    )
