"""Tests for sequence packing, checked by reconstructing documents and sequences from the packed pieces."""

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from lakeweir.llm import queries
from lakeweir.llm.packing import assemble_sequences, pack_documents
from lakeweir.llm.queries import END_ID
from tests.brute_force.values import key_by, group_by
from tests.llm.corpus import (
    WORDS,
    make_documents_df,
    unpack_token_ids,
    make_edge_case_rows,
    reference_token_ids,
    make_prose,
    vocabulary_path,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_dicts

ROWS = [
    *((doc_id, make_prose(doc_id, doc_id % 90)) for doc_id in range(150)),
    *make_edge_case_rows(),
]


def assert_full_and_contiguous(pieces, sequence_length):
    sequences = group_by(sorted(pieces, key=key_by("offset")), key_by("sequence_id"))
    assert sorted(sequences) == [
        (sequence_id,) for sequence_id in range(len(sequences))
    ]
    for (sequence_id,), sequence_pieces in sequences.items():
        *offsets, end = accumulate(
            (piece["length"] for piece in sequence_pieces), initial=0
        )
        assert [piece["offset"] for piece in sequence_pieces] == offsets
        assert (
            end == sequence_length
            or 0 < end < sequence_length
            and sequence_id == len(sequences) - 1
        )


@pytest.fixture(scope="module")
def pieces(partitioned):
    return pack_documents(
        with_conflicting_columns(make_documents_df(partitioned, ROWS)),
        vocabulary_path(),
        END_ID,
        128,
    )


def test_packs_every_token_exactly_once_in_curve_key_order(pieces):
    sorted_pieces = sorted(collect_dicts(pieces), key=key_by("sequence_id", "offset"))
    reconstructed = []
    for piece in sorted_pieces:
        if piece["start"] == 0:
            reconstructed.append((piece["doc_id"], piece["doc_tokens"], []))
        assert (piece["start"], piece["length"]) == (
            len(reconstructed[-1][2]),
            len(unpack_token_ids(piece["token_ids"])),
        )
        reconstructed[-1][2].extend(unpack_token_ids(piece["token_ids"]))
    expected = [
        (doc_id, len(reference_token_ids(text)), reference_token_ids(text))
        for doc_id, text in ROWS
    ]
    assert sorted(reconstructed, key=repr) == sorted(expected, key=repr)
    assert_full_and_contiguous(sorted_pieces, 128)
    assert sorted_pieces == sorted(sorted_pieces, key=key_by("curve_key"))


def test_assemble_sequences_concatenates_pieces_and_appends_padding(pieces):
    token_stream = [
        token
        for piece in sorted(collect_dicts(pieces), key=key_by("sequence_id", "offset"))
        for token in unpack_token_ids(piece["token_ids"])
    ]
    sequences = sorted(
        collect_dicts(assemble_sequences(pieces, 70_000, 128)),
        key=key_by("sequence_id"),
    )
    assert [
        token for row in sequences for token in unpack_token_ids(row["token_ids"])
    ] == token_stream + [70_000] * (-len(token_stream) % 128)
    assert sum(row["n_tokens"] for row in sequences) == len(token_stream)
    assert all(
        row["boundaries"][0] == 0 and len(row["boundaries"]) == len(row["doc_ids"])
        for row in sequences
    )


def test_packs_same_topic_documents_together(spark):
    rows = [
        (doc_id, make_prose(doc_id, 150, WORDS[doc_id % 6 * 2 :][:2] + ["and"]))
        for doc_id in range(180)
    ]
    packed = collect_dicts(
        pack_documents(
            make_documents_df(spark, rows), vocabulary_path(), END_ID
        ).filter("start = 0")
    )
    topics = [
        piece["doc_id"] % 6
        for piece in sorted(packed, key=key_by("sequence_id", "offset"))
    ]
    assert np.mean(np.diff(topics) == 0) > 0.8


def test_spread_repeats_packs_duplicates_into_separate_sequences(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, make_prose(doc_id, 10)) for doc_id in range(60)] * 3
    )
    packed = collect_dicts(
        pack_documents(docs_df, vocabulary_path(), END_ID, 256, spread_repeats=True)
    )
    assert Counter(piece["lap"] for piece in packed if piece["start"] == 0) == {
        0: 60,
        1: 60,
        2: 60,
    }
    assert len(set(map(key_by("doc_id", "sequence_id"), packed))) == len(packed)


def test_empty_input_returns_no_pieces(spark):
    assert_rows_equal(
        pack_documents(make_documents_df(spark, []), vocabulary_path(), END_ID), []
    )


def test_packed_sequences_query_packs_full_corpus(spark, sample):
    packed = collect_dicts(queries.packed_sequences(spark, sample.path))
    token_ids_by_doc = {
        doc["doc_id"]: np.array(reference_token_ids(doc["text"]), "<u4")
        for doc in sample["documents"]
    }
    assert_full_and_contiguous(packed, 4096)
    assert sum(piece["length"] for piece in packed) == sum(
        map(len, token_ids_by_doc.values())
    )
    for piece in packed:
        assert piece["ids_crc32"] == zlib.crc32(
            token_ids_by_doc[piece["doc_id"]][piece["start"] :][: piece["length"]]
        )
