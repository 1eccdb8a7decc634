"""Feature extraction for the two quality-scoring views: content (the text) and page (metadata and layout)."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakeweir.functions.columns import column
from lakeweir.llm.words import (
    WordIndex,
    hash_strings,
    segment_histograms,
    lengths_to_offsets,
    unpack,
)

# Byte classes for bigram counts. All other bytes, mainly those of non-ASCII letters, share one extra class.
_SYMBOLS = "#$%&*+<=>@\\^_`{|}~"
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".,",
    "!?",
    _SYMBOLS,
)
_N_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)

_WORD_BUCKETS = 128
_ATTRIBUTE_BUCKETS = 128

# Each layout statistic is binarized against all of these thresholds.
_SIZE_BIN_EDGES = np.sqrt(2) ** np.arange(1, 29)


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Compute byte-class bigram frequencies, hashed word frequencies and repetition rates for each text."""
    text_bytes, offsets = unpack(texts, np.dtype(np.uint8))
    n_bytes = np.diff(offsets)
    classes = _BYTE_TO_CLASS[text_bytes]
    prev_classes = np.roll(classes, 1)
    prev_classes[offsets[:-1][n_bytes > 0]] = _BYTE_TO_CLASS[ord("\n")]
    bigram_freqs = (
        segment_histograms(
            prev_classes * _N_BYTE_CLASSES + classes, n_bytes, _N_BYTE_CLASSES**2
        )
        / np.maximum(n_bytes, 1)[:, None]
    )

    words = WordIndex.of(texts)
    n_texts = len(texts)
    vocab_size = max(len(words.vocabulary), 1)
    n_words = np.maximum(words.lengths, 1)
    buckets = (hash_strings(words.vocabulary) % _WORD_BUCKETS).astype(np.int64)
    word_freqs = (
        segment_histograms(buckets[words.ids], words.lengths, _WORD_BUCKETS)
        / n_words[:, None]
    )

    word_keys = words.text_no * vocab_size + words.ids
    word_bigram_keys = (word_keys[:-1] * vocab_size + words.ids[1:])[
        np.diff(words.text_no) == 0
    ]
    repetition_rates = [
        np.bincount(keys[1:][np.diff(keys) == 0] // text_stride, minlength=n_texts)
        / n_words
        for keys, text_stride in (
            (np.sort(word_keys), vocab_size),
            (np.sort(word_bigram_keys), vocab_size**2),
        )
    ]
    freq_features = [np.sqrt(bigram_freqs), np.sqrt(word_freqs), word_freqs.max(axis=1)]
    return np.column_stack(
        [*freq_features, *repetition_rates, *np.square(repetition_rates)]
    )


def hash_attributes(docs: DataFrame, column_names: Sequence[str]) -> Column:
    """Hash each metadata column's name with its value. Numeric values are first bucketed on a log scale."""

    def hash_column(name: str) -> Column:
        value = column(name)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = F.floor(2 * F.log2(F.abs(value.cast("double")) + 1))
        return F.xxhash64(F.lit(name), value.cast("string"))

    return F.array(*map(hash_column, column_names)).cast("array<bigint>")


def extract_page_features(texts: pa.Array, attributes: pa.Array) -> np.ndarray:
    """Compute hashed metadata and line layout features for each page, independent of which words it contains."""
    buckets = attributes.flatten().to_numpy() % _ATTRIBUTE_BUCKETS
    bucket_counts = segment_histograms(
        buckets, attributes.value_lengths().to_numpy(), _ATTRIBUTE_BUCKETS
    )

    lines = pc.split_pattern(texts, "\n")
    n_lines = lines.value_lengths().to_numpy()
    line_lengths = pc.binary_length(lines.flatten()).to_numpy()
    n_bytes = pc.binary_length(texts).to_numpy()
    n_spaces = pc.count_substring(texts, " ").to_numpy()
    max_line_length = np.maximum.reduceat(
        line_lengths, lengths_to_offsets(n_lines)[:-1]
    )
    layout_stats = (
        n_lines,
        n_bytes / n_lines,
        max_line_length,
        n_bytes / (n_spaces + n_lines),
    )
    return np.column_stack(
        [bucket_counts, *(stat[:, None] > _SIZE_BIN_EDGES for stat in layout_stats)]
    ).astype(np.float64)
