"""Tests for language-model scores against the smoothing formula applied to raw n-gram counts."""

import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakeweir.llm import queries
from lakeweir.llm.automaton import BackoffAutomaton, Ngrams, DirichletSmoothing
from lakeweir.llm.language_model import score_documents
from lakeweir.llm.shared_counts import Sharding
from tests.brute_force.values import key_by
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    get_query_plan,
    make_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows_equal, collect_dicts

START, END = "start of text", "end of text"
COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
)


def reference_scores(rows, order, smoothing=DirichletSmoothing()):
    def extract_ngrams(text):
        tokens = (START, *split_words(text), END)
        return [tokens[max(end - order, 0) : end] for end in range(2, len(tokens) + 1)]

    train_ngrams = [
        ngram[i:]
        for _, text, held_out in rows
        if not held_out
        for ngram in extract_ngrams(text)
        for i in range(len(ngram))
    ]
    counts = Counter(train_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
    vocabulary_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (
                context_counts[()] + 0.5 * (vocabulary_size + 1)
            )
        prior = (
            smoothing.strength * max(context_counts[ngram[:-1]], 1) ** smoothing.growth
        )
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + prior
        )

    for doc_id, text, held_out in rows:
        unigrams = [ngram[-1:] for ngram in extract_ngrams(text)]
        scores = [
            sum(log10(probability(ngram)) for ngram in ngrams)
            for ngrams in (unigrams, extract_ngrams(text))
        ]
        yield doc_id, held_out, len(unigrams), sum(
            unigram in counts for unigram in unigrams
        ), context_counts[()], *scores


def assert_scores(actual, expected):
    def sort_key(row):
        return repr(row[:3])

    for row, expected_row in zip(
        sorted(map(key_by(*COLUMNS), actual), key=sort_key),
        sorted(expected, key=sort_key),
        strict=True,
    ):
        assert row[:5] == expected_row[:5] and row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


@pytest.mark.parametrize(
    ("order", "block_bytes", "fan_in"),
    [(1, 10**6, 99), (2, 10**6, 99), (3, 5000, 99), (3, 5000, 4), (5, 40_000, 3)],
)
def test_scores_match_reference_across_block_sizes_and_fan_in(
    partitioned, order, block_bytes, fan_in
):
    rows = [
        *((i, make_prose(i % 70, i * 3 % 200)) for i in range(100)),
        *make_edge_case_rows(),
    ]
    docs_df = with_conflicting_columns(make_documents_df(partitioned, rows))
    scores_df = score_documents(
        docs_df,
        F.col("doc_id") % 4 == 1,
        order,
        block_bytes=block_bytes,
        max_fan_in=fan_in,
    )
    flagged_rows = [
        (doc_id, text, doc_id is not None and doc_id > 0 and doc_id % 4 == 1)
        for doc_id, text in rows
    ]
    assert_scores(collect_dicts(scores_df), reference_scores(flagged_rows, order))


@pytest.mark.parametrize("context", ["", "a", "a b", "b b", "new a", "new new"])
def test_next_token_probabilities_sum_to_one_with_backoff(context):
    train_texts = ["a b c a b", "b a a", "c"]
    next_words = ["a", "b", "c", "unseen", ""]
    texts = pa.array([*train_texts, *(f"{context} {word}" for word in next_words)])
    ngrams = Ngrams(texts, np.arange(len(texts)) < len(train_texts), order=3)
    log_probs = BackoffAutomaton(
        ngrams, ngrams.counts, 12, 4, DirichletSmoothing()
    ).read(ngrams.tokens)
    next_token_indices = np.cumsum(ngrams.lengths)[len(train_texts) - 1 : -1] + len(
        context.split()
    )
    assert (10 ** log_probs[next_token_indices]).sum() == pytest.approx(1)


def test_shards_per_block_are_bounded_at_any_corpus_size():
    for n_blocks in (1, 5000, 2 * 10**7):
        sharding = Sharding.plan(n_blocks, 3, 2**13)
        assert (
            sharding.ngram_shards.stop < 2**13
            and sharding.fan_in ** (sharding.n_relays + 1) >= n_blocks
        )


def test_empty_training_set_gives_every_token_probability_one(spark):
    scores_df = score_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]), F.lit(True)
    )
    assert_rows_equal(
        scores_df,
        [(1, True, 3, 0, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0, 0.0, 0.0, 1.0)],
    )


def test_empty_input_returns_no_scores(spark):
    assert_rows_equal(score_documents(make_documents_df(spark, [])), [])


def test_corpus_model_outperforms_unigram_baseline_and_reuses_shuffle(
    spark, sample, capsys
):
    scores_df = queries.language_model_scores(spark, sample.path)
    actual = collect_dicts(scores_df)
    rows = [
        (doc["doc_id"], doc["text"], zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 1)
        for doc in sample["documents"]
    ]
    assert_scores(actual, reference_scores(rows, 3))
    assert (
        np.mean([row["score"] > row["base_score"] for row in actual if row["held_out"]])
        > 0.85
    )
    assert "ReusedExchange" in get_query_plan(scores_df, capsys)
