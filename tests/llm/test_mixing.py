"""Tests for source mixing, checked against sorting each source by its sampling hash."""

from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from lakeweir.llm import mixing, queries
from lakeweir.sources.local import create_local_df
from tests.brute_force.values import key_by, group_by
from tests.llm.corpus import (
    assert_native,
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_dicts

SOURCES = ["hot"] * 12 + ["Z", "a", "é", None] * 2
ROWS = [
    *(
        (doc_id, make_prose(doc_id, 5 + doc_id % 40), SOURCES[doc_id % len(SOURCES)])
        for doc_id in range(1000)
    ),
    *((*row, "odd") for row in make_edge_case_rows()),
    (2000, "a tiny source", "\U0001f600"),
    (2001, make_prose("small", 2500), "￿"),
    (2002, None, "without words"),
]


def reference_targets(rows, share=1.0):
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
    uncapped_weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([1, 2, 3]),
        )
    )
    targets = dict.fromkeys(source_sizes, 0.0)
    unallocated = share * sum(source_sizes.values())
    while unallocated > 0 and uncapped_weights:
        words_per_weight = unallocated / sum(uncapped_weights.values())
        unallocated = 0
        for source in list(uncapped_weights):
            targets[source] += words_per_weight * uncapped_weights[source]
            if targets[source] > 3 * source_sizes[source]:
                unallocated += targets[source] - 3 * source_sizes[source]
                targets[source] = 3 * source_sizes[source]
                del uncapped_weights[source]
    return targets


def assert_meets_targets(mix_rows, input_rows, share=1.0):
    targets = reference_targets(input_rows, share)
    assert Counter(map(key_by("doc_id", "size"), mix_rows)) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in input_rows
    )
    for (source,), source_rows in group_by(mix_rows, key_by("source")).items():
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert all(
            row["target"] == pytest.approx(targets[source])
            and row["taken"] <= 3 * row["size"]
            for row in source_rows
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(row["size"] for row in source_rows) / 2 + 1
        )


@pytest.fixture(scope="module")
def nested(partitioned):
    docs_df = with_conflicting_columns(make_documents_df(partitioned, ROWS))
    mix_df = mixing.mix_sources(
        docs_df,
        mixing.assign_cyclic_weights(docs_df, [1, 2, 3]),
        shares=[0.1, 1.0, 5.0],
    )
    return collect_dicts(
        mix_df.withColumn(
            "hash", F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "text"), 8)
        )
    )


@pytest.mark.parametrize("share", [0.1, 1.0, 5.0])
def test_each_source_is_within_half_a_document_of_capped_target(nested, share):
    assert_meets_targets([row for row in nested if row["share"] == share], ROWS, share)


def test_partial_epoch_samples_documents_in_hash_order(nested):
    for source_rows in group_by(nested, key_by("source", "share")).values():
        copies = [row["copies"] for row in sorted(source_rows, key=key_by("hash"))]
        assert copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1


def test_larger_mix_is_superset_of_smaller_and_preserves_extra_columns(nested):
    for doc_rows in group_by(nested, key_by("doc_id", "text")).values():
        copies = [row["copies"] for row in sorted(doc_rows, key=key_by("share"))]
        assert copies == sorted(copies)
    assert {(row["draw"], row["_key"], row["a.b`c"]) for row in nested} == {
        ("draw", "_key", "a.b`c")
    }


def test_resampling_repeats_rows_unchanged_regardless_of_partitioning(
    spark, nested, capsys
):
    docs_df = with_conflicting_columns(make_documents_df(spark, ROWS[::-1]))
    resampled_df = mixing.resample_documents(
        docs_df, mixing.assign_cyclic_weights(docs_df, [1, 2, 3])
    )
    expected = [
        (row["doc_id"], row["text"], "copies")
        for row in nested
        if row["share"] == 1
        for _ in range(row["copies"])
    ]
    assert resampled_df.columns == docs_df.columns
    assert_rows_equal(resampled_df.select("doc_id", "text", "copies"), expected)
    assert_native(resampled_df, capsys)


def test_excludes_source_without_weight(spark):
    docs_df = make_documents_df(spark, [(1, "a b", "listed"), (2, "c d", "unlisted")])
    mix_df = mixing.mix_sources(
        docs_df,
        create_local_df(spark, [("listed", 1.0)], "source string, weight double"),
    )
    assert_rows_equal(mix_df.select("doc_id", "copies"), [(1, 2), (2, 0)])


def test_empty_input_returns_empty_mix(spark):
    docs_df = make_documents_df(spark, [])
    assert_rows_equal(
        mixing.mix_sources(docs_df, mixing.assign_cyclic_weights(docs_df, [1])), []
    )


def test_source_mix_query_meets_targets_on_full_corpus(spark, sample):
    assert_meets_targets(
        collect_dicts(queries.source_mix(spark, sample.path)),
        list(map(key_by("doc_id", "text", "source"), sample["documents"])),
    )
