"""Aggregate counts of hashed keys across blocks, and return to each block the global totals for its own keys.

Keys are range-partitioned into shards by hash. A block sends each shard one *request*, a row with its sorted keys in
that range and their counts, and receives one *response*. A key therefore costs its shard one entry per block,
regardless of its frequency.

With very many blocks and as many shards, requests would shrink to one key each. *Relays* then form an aggregation tree:
each merges several blocks' requests for a wide key range and forwards them to finer-grained shards. No task ever holds
more than ``fan_in`` requests, and the totals do not depend on the number of relays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeweir.llm.words import lengths_to_offsets

REQUEST_SCHEMA = "shard bigint, asker bigint, gaps binary, counts binary"

# Besides the requested counts, a response holds its shard's total count and number of keys with a nonzero count.
RESPONSE_SCHEMA = (
    "shard bigint, asker bigint, counts binary, n_tokens bigint, n_distinct bigint"
)

# Words are shuffled as 64-bit hashes. Longer n-grams keep this many bits beyond those that select their shard, so that
# about one in a million collides and shares its count with another.
_FINGERPRINT_BITS = 41

# Blocks per shard, for words or for n-grams of one order, sized so that a shard holds a few million entries.
_BLOCKS_PER_WORD_SHARD = 10
_BLOCKS_PER_NGRAM_SHARD = 3


@dataclass(frozen=True)
class Sharding:
    """The shard layout for one level of requesters: word shards first, then the shards for all longer n-grams.

    Each of the ``n_relays`` remaining levels merges ``fan_in`` requesters and splits every shard ``fan_in`` ways.
    """

    n_word_shards: int
    n_ngram_shards: int
    n_relays: int
    fan_in: int

    @classmethod
    def plan(cls, n_blocks: int, order: int, max_fan_in: int) -> Sharding:
        n_levels = next(depth for depth in count(1) if max_fan_in**depth >= n_blocks)
        fan_in = ceil(n_blocks ** (1 / n_levels))
        n_ngram_shards = ceil(fan_in * max(order - 1, 1) / _BLOCKS_PER_NGRAM_SHARD)
        return cls(
            ceil(fan_in / _BLOCKS_PER_WORD_SHARD), n_ngram_shards, n_levels - 1, fan_in
        )

    @property
    def word_shards(self) -> range:
        return range(self.n_word_shards)

    @property
    def ngram_shards(self) -> range:
        return range(self.n_word_shards, self.n_word_shards + self.n_ngram_shards)

    def beyond_relay(self) -> Sharding:
        """Return the shard layout for the next relay level."""
        n_splits = self.fan_in
        return Sharding(
            self.n_word_shards * n_splits,
            self.n_ngram_shards * n_splits,
            self.n_relays - 1,
            self.fan_in,
        )

    def ngram_keys(self, hashes: np.ndarray) -> np.ndarray:
        """Clear the unneeded low bits of n-gram hashes to save space."""
        n_final_shards = self.n_ngram_shards * self.fan_in**self.n_relays
        unused_bits = max(64 - _FINGERPRINT_BITS - n_final_shards.bit_length(), 0)
        return hashes >> unused_bits << unused_bits

    def cut(self, keys: np.ndarray, shards: range) -> Iterator[tuple[int, slice]]:
        """Partition sorted keys into ``(shard, slice)`` pairs. All keys must belong to the given range of shards.

        Word shards are yielded even when empty, because their responses also carry their part of the corpus totals.
        """
        is_word_range = shards.start in self.word_shards
        full_range = self.word_shards if is_word_range else self.ngram_shards
        shard_ids = full_range.start + (((keys >> 32) * len(full_range)) >> 32).astype(
            np.int64
        )
        offsets = lengths_to_offsets(
            np.bincount(shard_ids - shards.start, minlength=len(shards))
        )
        for index in np.flatnonzero((np.diff(offsets) > 0) | is_word_range).tolist():
            yield shards[index], slice(offsets[index], offsets[index + 1])


def _compress_arrays(arrays: Iterable[np.ndarray]) -> list[bytes]:
    """Byte-shuffle and compress integer arrays, so that unused bytes take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(
            values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
        )
        for values in arrays
    ]


def _decompress_arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    byte_planes = (
        np.frombuffer(decompressor.decompress(compressed.as_py()), np.uint8)
        for compressed in column
    )
    return [values.reshape(8, -1).T.ravel().view("<u8") for values in byte_planes]


def make_requests(
    requester_id: int,
    keys: np.ndarray,
    counts: np.ndarray,
    shard_slices: Iterable[tuple[int, slice]],
) -> pa.Table:
    """Build one request for each ``(shard, slice)`` pair from ``Sharding.cut``."""
    shard_slices = dict(shard_slices)
    key_deltas = _compress_arrays(
        np.diff(keys[span], prepend=np.uint64(0)) for span in shard_slices.values()
    )
    return pa.table(
        {
            "shard": np.array(list(shard_slices), np.int64),
            "asker": np.full(len(shard_slices), requester_id),
            "gaps": pa.array(key_deltas, pa.binary()),
            "counts": pa.array(
                _compress_arrays(counts[span] for span in shard_slices.values()),
                pa.binary(),
            ),
        }
    )


def decode_response_counts(answers: pa.Table) -> np.ndarray:
    """Decode the totals from all responses to one requester, ordered by shard and key."""
    return np.concatenate(
        _decompress_arrays(answers.sort_by("shard")["counts"])
    ).astype(np.int64)


class _MergedRequests:
    """Requests for one shard, merged into sorted distinct ``keys`` and their summed ``counts``."""

    def __init__(self, requests: pa.Table):
        requested_keys = [
            np.cumsum(deltas) for deltas in _decompress_arrays(requests["gaps"])
        ]
        self._senders = {name: requests[name] for name in ("shard", "asker")}
        self._bounds = lengths_to_offsets([len(keys) for keys in requested_keys])
        requested_keys = np.concatenate(requested_keys)
        self.keys, self._places = np.unique(requested_keys, return_inverse=True)
        self.counts = np.bincount(
            self._places, np.concatenate(_decompress_arrays(requests["counts"]))
        ).astype(np.int64)

    def answers(self, totals: np.ndarray, n_tokens: int, n_distinct: int) -> pa.Table:
        """Build one response per request, given the totals for all ``keys``."""
        counts = _compress_arrays(
            totals[self._places[start:end]] for start, end in pairwise(self._bounds)
        )
        shard_stats = {
            "n_tokens": np.full(len(counts), n_tokens),
            "n_distinct": np.full(len(counts), n_distinct),
        }
        return pa.table({**self._senders, "counts": counts, **shard_stats})


def _build_responses(requests: pa.Table) -> pa.Table:
    merged = _MergedRequests(requests)
    return merged.answers(
        merged.counts, merged.counts.sum(), np.count_nonzero(merged.counts)
    )


def _relay_responses(requests: pa.Table, answers: pa.Table) -> pa.Table:
    shard_stats = (
        answers[name].to_numpy().sum() for name in ("n_tokens", "n_distinct")
    )
    return _MergedRequests(requests).answers(
        decode_response_counts(answers), *shard_stats
    )


def resolve_count_requests(requests: DataFrame, sharding: Sharding) -> DataFrame:
    """Aggregate the counts in all requests and return one response per request."""
    if not sharding.n_relays:
        return requests.groupBy("shard").applyInArrow(_build_responses, RESPONSE_SCHEMA)
    fan_in = sharding.fan_in
    next_sharding = sharding.beyond_relay()

    def forward_requests(group: pa.Table) -> pa.Table:
        merged = _MergedRequests(group)
        first_shard = group["shard"][0].as_py() * fan_in
        shard_slices = next_sharding.cut(
            merged.keys, range(first_shard, first_shard + fan_in)
        )
        return make_requests(
            group["relay"][0].as_py(), merged.keys, merged.counts, shard_slices
        )

    # Forwarding requests and relaying responses reuse the same shuffle.
    partitioned = requests.withColumn(
        "relay", F.expr(f"asker div {fan_in}")
    ).repartition("shard", "relay")
    requests_by_relay = partitioned.groupBy("shard", "relay")
    responses = resolve_count_requests(
        requests_by_relay.applyInArrow(forward_requests, REQUEST_SCHEMA), next_sharding
    )
    responses_by_relay = responses.withColumn(
        "parent", F.expr(f"shard div {fan_in}")
    ).groupBy("parent", "asker")
    return requests_by_relay.cogroup(responses_by_relay).applyInArrow(
        _relay_responses, RESPONSE_SCHEMA
    )
