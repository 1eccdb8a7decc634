"""Training sequence packing that groups similar documents into the same context window.

Each document's hashed bag of tokens is projected to a few dimensions, and the points are ordered along a Hilbert
curve. The documents are concatenated in that order and split every ``sequence_length`` tokens, so every sequence
except the last is full.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.hilbert import hilbert_keys, to_unit_cube
from lakeweir.llm.ordering import add_running_total
from lakeweir.llm.tokens import TOKEN_TYPE, encoder
from lakeweir.llm.words import (
    segment_histograms,
    pack,
    splitmix64,
    make_text_udf,
    unpack,
)
from lakeweir.operators.shape import add_row_numbers
from lakeweir.session import materialize_as_table
from lakeweir.workers import ship_library

_HASH_BUCKETS = 512


@cache
def _random_projection(dimensions: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((_HASH_BUCKETS, dimensions))


def compute_curve_keys(
    token_ids: np.ndarray, lengths: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Compute each document's Hilbert key from the concatenated token ids and per-document lengths."""
    buckets = (splitmix64(np.arange(int(token_ids.max()) + 1)) % _HASH_BUCKETS).astype(
        np.int16
    )
    unit_vectors = np.sqrt(
        segment_histograms(buckets[token_ids], lengths, _HASH_BUCKETS)
        / lengths[:, None]
    )
    return hilbert_keys(
        to_unit_cube(unit_vectors @ _random_projection(dimensions, seed))
    )


def _encode(
    texts: pa.Array, tokenizer_path: str, end_id: int, dimensions: int, seed: int
) -> pa.Array:
    token_ids, lengths = encoder(tokenizer_path).encode(texts, end_id)
    fields = [
        compute_curve_keys(token_ids, lengths, dimensions, seed),
        lengths,
        pack(token_ids, lengths),
    ]
    return pa.StructArray.from_arrays(fields, ["curve_key", "doc_tokens", "ids"])


def _widen_token_ids(packed: Column, id_type: np.dtype) -> Column:
    def widen(values: pa.Array) -> pa.Array:
        token_ids, offsets = unpack(values, id_type)
        return pack(token_ids.astype(TOKEN_TYPE), np.diff(offsets))

    return F.arrow_udf(widen, "binary")(packed)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 4096,
    dimensions: int = 8,
    spread_repeats: bool = False,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and split it at sequence boundaries, returning one row per chunk.

    A chunk has its document's ``doc_id``, ``doc_tokens``, ``curve_key`` and ``lap``; its ``start`` in the document and
    its ``length``; its ``sequence_id`` and ``offset`` in that sequence; and ``token_ids``, as little-endian 32-bit
    integers.

    Documents with the same curve key are ordered by id, nulls first, and may span many tasks. Duplicate rows are
    therefore all packed next to each other. With ``spread_repeats``, each duplicate goes into the next pass over the
    curve (``lap``) instead. This is intended for mixes that deliberately repeat documents a few times.

    Null or empty text produces only ``end_id``. Long text spans as many sequences as needed. Columns other than
    ``doc_id`` and ``text`` are ignored, and empty input produces an empty result.
    """
    if sequence_length < 1:
        raise ValueError("A sequence must hold at least one token")
    ship_library(docs.sparkSession)
    id_type = encoder(tokenizer_path).id_type
    encode_udf = make_text_udf(
        partial(
            _encode,
            tokenizer_path=tokenizer_path,
            end_id=end_id,
            dimensions=dimensions,
            seed=seed,
        ),
        "curve_key bigint, doc_tokens bigint, ids binary",
    )
    encoded = docs.select(
        "doc_id",
        F.xxhash64("text").alias("digest"),
        encode_udf(F.col("text")).alias("encoded"),
    )
    row_id = F.monotonically_increasing_id().alias("row_no")
    materialized = materialize_as_table(
        encoded.select(row_id, "doc_id", "digest", "encoded.*")
    )

    # Sort only the keys and join the token ids back afterwards, so the tokens are shuffled only once.
    sort_columns = ["curve_key", "doc_id", "digest"]
    if spread_repeats:
        keys = add_row_numbers(
            materialized.drop("ids"), ["row_no"], "lap", within=sort_columns
        ).withColumn("lap", F.expr("lap - 1"))
    else:
        keys = materialized.drop("ids").withColumn("lap", F.expr("0L"))
    doc_offsets = add_running_total(
        keys, ["lap", *sort_columns, "row_no"], F.col("doc_tokens"), "first_token"
    )

    doc_start = F.col("first_token")
    doc_end = F.expr("first_token + doc_tokens")
    sequence_ids = F.sequence(
        *(
            F.call_function("div", position, F.lit(sequence_length))
            for position in (doc_start, doc_end - 1)
        )
    )
    sequence_start = F.col("sequence_id") * sequence_length
    chunk_start = F.greatest(doc_start, sequence_start)
    start_in_doc = chunk_start - doc_start
    chunk_length = F.least(doc_end, sequence_start + sequence_length) - chunk_start
    chunk_token_ids = F.substr(
        "ids", start_in_doc * id_type.itemsize + 1, chunk_length * id_type.itemsize
    )
    return (
        doc_offsets.join(materialized.select("row_no", "ids"), "row_no")
        .withColumn("sequence_id", F.explode(sequence_ids))
        .select(
            "doc_id",
            start_in_doc.alias("start"),
            chunk_length.alias("length"),
            "doc_tokens",
            "sequence_id",
            (chunk_start - sequence_start).alias("offset"),
            "lap",
            "curve_key",
            _widen_token_ids(chunk_token_ids, id_type).alias("token_ids"),
        )
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_length: int = 4096
) -> DataFrame:
    """Concatenate the chunks from ``pack_documents`` into one row per sequence.

    ``token_ids`` is right-padded with ``pad_id``, ``n_tokens`` is the token count before padding, and ``boundaries``
    lists the start offset of each chunk, for building attention masks.
    """
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id")))
    concatenated_ids = F.expr("listagg(token_ids) WITHIN GROUP (ORDER BY offset)")
    padding = F.lit(np.array(pad_id, TOKEN_TYPE).tobytes())
    return chunks.groupBy("sequence_id").agg(
        F.rpad(concatenated_ids, sequence_length * TOKEN_TYPE.itemsize, padding).alias(
            "token_ids"
        ),
        F.sum("length").alias("n_tokens"),
        sorted_chunks["offset"].alias("boundaries"),
        sorted_chunks["doc_id"].alias("doc_ids"),
    )
