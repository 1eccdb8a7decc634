"""Vectorized word tokenization. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Use the same seed as Spark's xxhash64 so that Python and JVM hashes match.
HASH_SEED = 42

# Intermediate arrays are about 20x the size of the input text, so Arrow batches are split into chunks of this size.
MAX_CHUNK_BYTES = 2 * 2**20


def word_count(text: Column) -> Column:
    """Count the words in a text on the JVM, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def sanitize_utf8(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack each consecutive segment of a numeric array into one binary value."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpack(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary or string values into a flat numeric array and the offsets of each value within it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    flat_values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return flat_values, (offsets - offsets[0]) // dtype.itemsize


def iter_chunks(texts: pa.Array, max_bytes: int = MAX_CHUNK_BYTES) -> Iterator[slice]:
    """Slice a batch into chunks of whole texts. A chunk exceeds ``max_bytes`` by at most the size of its last text."""
    chunk_ids = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // max_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], data_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a sanitized text column in chunks."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in iter_chunks(texts)])

    return lambda text: F.arrow_udf(process_batch, data_type)(sanitize_utf8(text))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 of each string's UTF-8 bytes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(HASH_SEED)), np.uint64, len(strings)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    lengths = np.diff(lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()])
    return (words if is_word.all() else words.filter(is_word)), lengths


@dataclass(frozen=True)
class WordIndex:
    """Dictionary-encoded words for a batch of texts, so expensive operations run once per distinct word."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordIndex:
        words, lengths = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    @cached_property
    def text_no(self) -> np.ndarray:
        """The index of the source text for each word in ``ids``."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)


def segment_histograms(
    values: np.ndarray, lengths: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return one histogram row per consecutive segment. All values must be less than ``n_bins``."""
    row_offsets = np.repeat(np.arange(len(lengths)) * n_bins, lengths)
    return np.bincount(row_offsets + values, minlength=len(lengths) * n_bins).reshape(
        len(lengths), n_bins
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)
