"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from tokenizers import Tokenizer

from lakeweir.llm.words import WordIndex, pack, unpack

# The dtype of token ids in the binary columns that operators return.
TOKEN_TYPE = np.dtype("<u4")

# Each worker caches token ids for this many words (64 MB). A word's 128-bit hash provides its slot index and tag.
_CACHED_WORDS = 2**21
_CACHED_BYTES = 23
_CACHE_SLOT_DTYPE = np.dtype(
    [("tag", "<u8"), ("size", "u1"), ("ids", "u1", _CACHED_BYTES)]
)

# Uncached words are encoded in batches of this size, joined by a rare separator and then split on its token ids.
_WORD_BATCH_SIZE = 128
_SEPARATOR = " ¦ ".encode()

# Sample text with every kind of ASCII whitespace, used to detect whether a tokenizer is whitespace-sensitive.
_PROBE_TEXT = (
    " The cat's  hat,\tcosts 12 50\n\n(so   they say) .\r\nÉté\x0b\x0cfin -- é́ ́x "
)


class Encoder:
    """A tokenizer that encodes Arrow batches.

    Most words in a corpus are repeats. If the tokenizer ignores whitespace, a text's token ids are the concatenation
    of its words' ids, so each distinct word is encoded once and cached. Otherwise, whole texts are encoded directly.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._slots = np.zeros(_CACHED_WORDS, _CACHE_SLOT_DTYPE)
        self.id_type = (
            np.dtype("<u2") if self._tokenizer.get_vocab_size() <= 2**16 else TOKEN_TYPE
        )
        self._separator_ids, text_ids, *word_ids = self._encode(
            [_SEPARATOR, _PROBE_TEXT.encode(), *_PROBE_TEXT.encode().split()]
        )
        added_tokens = [
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._drops_white_space = text_ids == b"".join(word_ids) and all(
            token.split() == [token] for token in added_tokens
        )

    def _encode(self, texts: list[bytes]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            list(map(bytes.decode, texts)), add_special_tokens=False
        )
        return [
            np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
        ]

    def _encode_new(self, words: list[bytes]) -> Iterator[bytes]:
        """Yield each word's token ids, encoding a batch word by word if the separator's ids occur elsewhere in it."""
        batches = [
            words[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(words), _WORD_BATCH_SIZE)
        ]
        for batch in batches:
            parts = self._separator_ids and self._encode([_SEPARATOR.join(batch)])[
                0
            ].split(self._separator_ids)
            is_valid_split = len(parts) == len(batch) and not any(
                len(part) % self.id_type.itemsize for part in parts
            )
            yield from parts if is_valid_split else self._encode(batch)

    def _remember(
        self, slot_indices: np.ndarray, tags: np.ndarray, encoded: list[bytes]
    ) -> None:
        """Cache encoded words, overwriting existing entries. Encodings too large for a slot are skipped."""
        sizes = np.fromiter(map(len, encoded), np.int64)
        slots = np.empty(len(encoded), _CACHE_SLOT_DTYPE)
        slots["tag"], slots["size"] = tags, sizes
        slots["ids"] = (
            np.array(encoded, f"S{_CACHED_BYTES}")
            .view(np.uint8)
            .reshape(-1, _CACHED_BYTES)
        )
        self._slots[slot_indices[sizes <= _CACHED_BYTES]] = slots[
            sizes <= _CACHED_BYTES
        ]

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        slot_hashes, tags = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), "<u8")
            .reshape(-1, 2)
            .T
        )
        slot_indices = (slot_hashes % len(self._slots)).astype(np.int64)
        slots = self._slots.take(slot_indices)
        hits = np.flatnonzero(slots["tag"] == tags)
        misses = np.flatnonzero(slots["tag"] != tags)
        new_ids = list(self._encode_new([words[i] for i in misses.tolist()]))
        self._remember(slot_indices[misses], tags[misses], new_ids)

        sizes = slots["size"][hits]
        cached_ids = pack(
            slots["ids"][hits][np.arange(_CACHED_BYTES) < sizes[:, None]], sizes
        )
        all_ids = pa.concat_arrays([cached_ids, pa.array(new_ids, pa.binary())]).cast(
            pa.large_binary()
        )
        return all_ids.take(np.argsort(np.concatenate([hits, misses]), kind="stable"))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and per-text counts that include it."""
        if self._drops_white_space:
            word_index = WordIndex.of(texts)
            parts = self._encode_words(_as_bytes(word_index.vocabulary)).take(
                word_index.ids
            )
            text_boundaries = np.cumsum(word_index.lengths)
        else:
            parts = pa.array(self._encode(_as_bytes(texts)), pa.large_binary())
            text_boundaries = np.arange(1, len(texts) + 1)
        ids, offsets = unpack(parts, self.id_type)
        end_offsets = offsets[text_boundaries]
        return (
            np.insert(ids, end_offsets, self.id_type.type(end_id)),
            np.diff(end_offsets, prepend=0) + 1,
        )


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """Load a vocabulary file once per process. The file must be at this path on every machine."""
    return Encoder(path)


def _as_bytes(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
