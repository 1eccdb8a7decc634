"""Tests for helpers shared by the LLM operators."""

import random
from itertools import accumulate, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeweir.llm import tokens
from lakeweir.llm.components import connected_components
from lakeweir.llm.hilbert import hilbert_keys
from lakeweir.llm.ordering import add_running_total
from lakeweir.llm.queries import END_ID
from lakeweir.llm.sampling import collect_labelled_sample
from lakeweir.llm.words import WordIndex, iter_chunks
from lakeweir.sources.local import create_local_df
from lakeweir.workers import ship_library
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    make_prose,
    vocabulary_path,
)
from tests.support import assert_rows_equal

TEXTS = st.lists(
    st.text(
        st.sampled_from("aAsΣ'1. \t\n\x0b\x1c\x85 ́ ") | st.characters(codec="utf-8")
    ),
    min_size=1,
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_index_splits_on_ascii_whitespace_only(texts):
    words = WordIndex.of(pa.array(["skipped", *texts])[1:])
    assert words.lengths.tolist() == [len(text.encode().split()) for text in texts]
    assert [
        word.encode() for word in words.vocabulary.take(words.ids).to_pylist()
    ] == " ".join(texts).encode().split()


def test_chunks_cover_each_text_once_and_split_near_size_limit():
    texts = pa.array(["aaaa", "", "b" * 50, "cc", "dddd", "eeeeeee"])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunks(texts, 10)] == [
        (0, 3),
        (3, 5),
        (5, 6),
    ]


@settings(deadline=None, database=None)
@given(TEXTS, st.sampled_from(["word_bpe_49k.json", "byte_bpe_50k.json"]))
def test_encoder_matches_reference_tokenizer(texts, vocabulary_file):
    texts = [*texts, *EDGE_CASE_TEXTS[1:-1]]
    ids, lengths = tokens.encoder(vocabulary_path(vocabulary_file)).encode(
        pa.array(texts), END_ID
    )
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [
        reference_token_ids(text, vocabulary_file) for text in texts
    ]


def test_encoder_handles_words_containing_internal_separator():
    text = "left ¦ right a¦b ¦¦ " + make_prose("separator", 400)
    assert tokens.Encoder(vocabulary_path()).encode(pa.array([text]), END_ID)[
        0
    ].tolist() == reference_token_ids(text)


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 20)
    encoder = tokens.Encoder(vocabulary_path())
    for text in (make_prose(seed, 60) for seed in range(5)):
        assert encoder.encode(pa.array([text]), END_ID)[
            0
        ].tolist() == reference_token_ids(text)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 5), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    keys = hilbert_keys((cells + 0.5) / 2**bits, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_running_total_accumulates_across_range_partitions(partitioned):
    amounts = [random.Random(seed).randrange(5) for seed in range(500)]
    df = create_local_df(partitioned, enumerate(amounts), "place int, amount int")
    assert_rows_equal(
        add_running_total(df, ["place"], F.col("amount"), "before"),
        zip(range(500), amounts, accumulate([0, *amounts])),
    )


def test_connected_components_handles_long_chain_and_large_star(partitioned):
    ship_library(partitioned)
    chain = random.Random(1).sample(range(-150, 150), 300)
    star = range(1000, 3000)
    edges = [(max(pair), min(pair)) for pair in pairwise(chain)] + [
        (leaf, star[0]) for leaf in star[1:]
    ]
    nodes_df = create_local_df(
        partitioned,
        [(node, -node) for node in [*chain, *star, 500]],
        "node bigint, first bigint",
    )
    components_df = connected_components(
        nodes_df, create_local_df(partitioned, edges, "node bigint, other bigint")
    )
    expected = (
        [(node, -149) for node in chain]
        + [(node, -2999) for node in star]
        + [(500, -500)]
    )
    assert_rows_equal(components_df.select("node", "group_first"), expected)


def test_labelled_sample_is_bounded_and_weights_sum_to_class_sizes(spark):
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, "x" * (10 if doc_id % 10 else 400))
            for doc_id in [*range(200), 1, 1]
        ],
    )
    labels = [(doc_id, int(doc_id % 10 == 0)) for doc_id in range(300)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (3, 7),
    ]
    sample = collect_labelled_sample(
        docs_df,
        create_local_df(spark, labels, "doc_id bigint, label int"),
        40,
        4000,
        seed=0,
    )
    assert np.bincount(sample.labels).tolist() == [20, 5]
    assert np.bincount(sample.labels, sample.weights) == pytest.approx([179, 20])
