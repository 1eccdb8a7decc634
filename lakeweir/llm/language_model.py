"""Document scoring with an n-gram language model trained on the same corpus.

The model grows with the corpus, so it stays distributed. Documents are hash-partitioned into blocks. Each block counts
its own n-grams and looks up their corpus-wide counts through ``shared_counts``. It then builds only the part of
the backoff automaton that its texts need, and uses it to score them.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.automaton import BackoffAutomaton, Ngrams, DirichletSmoothing
from lakeweir.llm.shared_counts import (
    REQUEST_SCHEMA,
    Sharding,
    resolve_count_requests,
    decode_response_counts,
    make_requests,
)
from lakeweir.workers import ship_library


def _extract_ngrams(block: pa.Table, order: int) -> Ngrams:
    return Ngrams(block["text"].combine_chunks(), ~block["held_out"].to_numpy(), order)


def _sort_by_hash(ngrams: Ngrams) -> tuple[np.ndarray, np.ndarray]:
    """Return the unigram IDs and the higher-order n-gram IDs, each sorted by hash."""
    bigram_start = ngrams.n_words
    return 1 + np.argsort(ngrams.hashes[1:bigram_start]), bigram_start + np.argsort(
        ngrams.hashes[bigram_start:]
    )


def _build_count_requests(block: pa.Table, order: int, sharding: Sharding) -> pa.Table:
    def build_requests(ids: np.ndarray, keys: np.ndarray, shards: range) -> pa.Table:
        return make_requests(
            block["block"][0].as_py(),
            keys,
            ngrams.counts[ids],
            sharding.cut(keys, shards),
        )

    ngrams = _extract_ngrams(block, order)
    word_ids, ngram_ids = _sort_by_hash(ngrams)
    word_requests = build_requests(
        word_ids, ngrams.hashes[word_ids], sharding.word_shards
    )
    ngram_requests = build_requests(
        ngram_ids, sharding.ngram_keys(ngrams.hashes[ngram_ids]), sharding.ngram_shards
    )
    return pa.concat_tables([word_requests, ngram_requests])


def _score_block(
    block: pa.Table,
    responses: pa.Table,
    order: int,
    sharding: Sharding,
    smoothing: DirichletSmoothing,
) -> pa.Table:
    ngrams = _extract_ngrams(block, order)
    counts = np.zeros_like(ngrams.counts)
    counts[np.concatenate(_sort_by_hash(ngrams))] = decode_response_counts(responses)
    word_responses = responses.filter(
        responses["shard"].to_numpy() < sharding.n_word_shards
    )
    n_tokens, n_distinct = (
        word_responses[name].to_numpy().sum() for name in ("n_tokens", "n_distinct")
    )

    automaton = BackoffAutomaton(ngrams, counts, n_tokens, n_distinct, smoothing)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "held_out": block["held_out"],
            "n_tokens": ngrams.lengths,
            "n_known": ngrams.sum_by_text(np.minimum(counts[ngrams.tokens], 1)),
            "train_tokens": np.full(len(block), n_tokens),
            "base_score": ngrams.sum_by_text(automaton.word_weight[ngrams.tokens]),
            "score": ngrams.sum_by_text(automaton.read(ngrams.tokens)),
        }
    )


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    order: int = 3,
    smoothing: DirichletSmoothing = DirichletSmoothing(),
    block_bytes: int = 6 * 2**20,
    max_fan_in: int = 2**13,
) -> DataFrame:
    """Train an unpruned n-gram model on every ``text`` that is not ``held_out``, and score all documents.

    Each text is tokenized into words, with A-Z lowercased, plus one end token. Each output row has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total training tokens),
    ``base_score`` (unigram log10 probability), ``score`` (log10 probability under the full model) and ``perplexity``.
    To score one corpus with a model of another, union them and hold out the first. ``block_bytes`` is the target amount
    of text per task, and ``max_fan_in`` limits how many blocks send counts to one task; neither affects the scores.

    A null or blank text has only its end token, and long texts are never truncated. A null ``held_out`` is treated as
    false. Duplicate rows are each counted and scored, and ``doc_id`` may be null. With no training data,
    every token has probability 1. Other columns are ignored, and empty input produces empty output.
    """
    if order < 1 or max_fan_in < 2:
        raise ValueError(
            "The order of a model is at least 1, and the fan-in at least 2"
        )
    ship_library(docs.sparkSession)
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        (
            F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
        ).alias("held_out"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    n_blocks = ceil(
        (rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1) / block_bytes
    )
    sharding = Sharding.plan(n_blocks, order, max_fan_in)

    # Count requests and scoring reuse the same shuffle. The hash includes the input partition ID to spread duplicate rows.
    block_id = F.pmod(
        F.xxhash64("doc_id", "text", F.spark_partition_id()), F.lit(n_blocks)
    )
    blocks = rows.withColumn("block", block_id).repartition("block").groupBy("block")
    responses = resolve_count_requests(
        blocks.applyInArrow(
            lambda texts: _build_count_requests(texts, order, sharding), REQUEST_SCHEMA
        ),
        sharding,
    )
    scores = blocks.cogroup(responses.groupBy("asker")).applyInArrow(
        lambda texts, counts: _score_block(texts, counts, order, sharding, smoothing),
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
        "score double",
    )
    return scores.withColumn(
        "perplexity", F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
    )
