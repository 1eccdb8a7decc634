"""A text classifier that feeds mean-pooled character n-gram embeddings into a linear softmax layer.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017), with subword features from
Bojanowski et al., "Enriching Word Vectors with Subword Information" (2017). An out-of-vocabulary word, such as a
misspelled insult, still shares most of its n-grams, and therefore their embeddings, with words seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeweir.llm.linear import Adam, softmax
from lakeweir.llm.words import WordIndex, hash_strings, lengths_to_offsets, iter_chunks

# Word boundary markers. They are outside the Unicode range, so they cannot occur in the input.
_WORD_START, _WORD_END = 0x110000, 0x110001

# Fibonacci hashing multiplier (2 ** 64 divided by the golden ratio): odd, with well-mixed bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubwordSettings:
    """Model and training hyperparameters.

    A few words determine the class of a long text, so a group-lasso penalty weighted by ``sparsity`` keeps all other
    subword embeddings at zero. Each of the ``rounds`` extends the active set with the ``candidates`` whose gradient
    most exceeds their penalty, then trains the active embeddings and the softmax layer for ``steps`` iterations.
    Embeddings are constrained to contribute only toward class 1, so benign words cannot cancel out a toxic one.
    """

    shortest: int = 3
    longest: int = 6
    bucket_bits: int = 21
    dimensions: int = 8
    sparsity: float = 0.15
    rounds: int = 3
    candidates: int = 600
    steps: int = 100
    learning_rate: float = 0.03
    seed: int = 0


def _segment_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(lengths), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums


def _hash_subwords(
    vocabulary: pa.Array, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each word and its character n-grams as a flat array, and the count per word."""
    code_points = np.frombuffer(
        "".join(vocabulary.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    offsets = lengths_to_offsets(lengths)
    is_char = np.ones(offsets[-1], bool)
    is_char[offsets[:-1]] = is_char[offsets[1:] - 1] = False
    padded = np.full(offsets[-1] + settings.longest, _WORD_END, np.uint32)
    padded[offsets[:-1]] = _WORD_START
    padded[np.flatnonzero(is_char)] = code_points
    remaining_chars = np.repeat(offsets[1:], lengths) - np.arange(offsets[-1])

    # One row per start position and one column per n-gram size. The last column holds the whole word at word starts.
    sizes = range(settings.shortest, settings.longest + 1)
    shift = np.uint64(64 - settings.bucket_bits)
    buckets = np.full((offsets[-1], len(sizes) + 1), -1, np.int32)
    buckets[offsets[:-1], -1] = hash_strings(vocabulary) >> shift
    hashes = np.zeros(offsets[-1], np.uint64)
    for size in range(1, settings.longest + 1):
        hashes = (hashes + padded[size - 1 :][: offsets[-1]]) * _MULTIPLIER
        if size in sizes:
            buckets[:, sizes.index(size)] = np.where(
                remaining_chars >= size, (hashes >> shift).astype(np.int32), -1
            )
    return buckets[buckets >= 0], 1 + sum(
        np.maximum(lengths - size + 1, 0) for size in sizes
    )


class SubwordBags:
    """A sparse matrix of relative subword frequencies per text, factored into text-word and word-subword matrices."""

    def __init__(self, texts: pa.Array, settings: SubwordSettings):
        word_index = WordIndex.of(pc.utf8_lower(texts))
        vocab_size = max(len(word_index.vocabulary), 1)
        self._buckets, self._buckets_per_word = _hash_subwords(
            word_index.vocabulary, settings
        )
        text_word_keys, counts = np.unique(
            word_index.text_no * vocab_size + word_index.ids, return_counts=True
        )
        self._words = (text_word_keys % vocab_size).astype(np.int32)
        self._words_per_text = np.bincount(
            text_word_keys // vocab_size, minlength=len(texts)
        )
        self.sizes = _segment_sum(
            counts * self._buckets_per_word[self._words], self._words_per_text
        )
        self._shares = (counts / np.repeat(self.sizes, self._words_per_text)).astype(
            np.float32
        )

    def spread(self, per_text: np.ndarray, per_bucket: np.ndarray) -> None:
        """Scatter-add each text's value into ``per_bucket`` in place, weighted by relative subword frequency."""
        per_word = np.zeros(len(self._buckets_per_word), np.float32)
        np.add.at(
            per_word,
            self._words,
            np.repeat(per_text, self._words_per_text) * self._shares,
        )
        np.add.at(
            per_bucket, self._buckets, np.repeat(per_word, self._buckets_per_word)
        )

    def matrix(self, buckets: np.ndarray) -> np.ndarray:
        """Return a dense text-by-bucket matrix of relative frequencies. ``buckets`` must be in ascending order."""
        hits = np.flatnonzero(np.isin(self._buckets, buckets, kind="table"))
        word_offsets = np.searchsorted(hits, lengths_to_offsets(self._buckets_per_word))
        n_hits = np.diff(word_offsets)[self._words]
        indices = np.arange(n_hits.sum()) + np.repeat(
            word_offsets[self._words] - lengths_to_offsets(n_hits)[:-1], n_hits
        )
        rows = np.repeat(
            np.repeat(np.arange(len(self.sizes)), self._words_per_text), n_hits
        )
        flat_indices = (
            rows * len(buckets) + np.searchsorted(buckets, self._buckets[hits])[indices]
        )
        frequencies = np.bincount(
            flat_indices,
            np.repeat(self._shares, n_hits),
            len(self.sizes) * len(buckets),
        )
        return frequencies.astype(np.float32).reshape(len(self.sizes), len(buckets))


@dataclass(frozen=True)
class SubwordClassifier:
    """A binary softmax classifier with ``embeddings`` for the sorted ``buckets``. All other embeddings are zero."""

    settings: SubwordSettings
    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, bags: SubwordBags) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        pooled = bags.matrix(self.buckets).astype(np.float64) @ self.embeddings
        return softmax(pooled @ self.output + self.bias)[:, 1]

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        weights: np.ndarray,
        settings: SubwordSettings,
    ) -> SubwordClassifier:
        """Train on texts labeled 0 or 1. If either class is missing, the model predicts the smoothed class 1 prior."""
        output = np.random.default_rng(settings.seed).standard_normal(
            (settings.dimensions, 2), np.float32
        )
        bias = np.log(np.bincount(labels, weights, 2) + [0.9, 0.1]).astype(np.float32)
        model = cls(
            settings,
            np.empty(0, np.int32),
            np.empty((0, settings.dimensions), np.float32),
            output,
            bias,
        )
        if len(np.unique(labels)) < 2:
            return model

        batches = [
            (chunk, SubwordBags(texts[chunk], settings)) for chunk in iter_chunks(texts)
        ]
        weights = (weights / weights.mean()).astype(np.float32)

        def sum_by_bucket(per_text: np.ndarray) -> np.ndarray:
            sums = np.zeros(2**settings.bucket_bits, np.float32)
            for chunk, bags in batches:
                bags.spread(per_text[chunk].astype(np.float32), sums)
            return sums

        # Scale features so one subword in a median-length text has value 1. Gradient noise grows as sqrt(count).
        scale = np.float32(
            max(np.median(np.concatenate([bags.sizes for _, bags in batches])), 1)
        )
        penalties = settings.sparsity * np.sqrt(scale * sum_by_bucket(weights) + 10)
        residuals = weights * (np.average(labels, weights=weights) - labels)
        for _ in range(settings.rounds):
            scores = -scale * sum_by_bucket(residuals) / penalties
            scores[model.buckets] = np.inf
            top_indices = np.argsort(-scores[scores > 1], kind="stable")[
                : len(model.buckets) + settings.candidates
            ]
            buckets = np.sort(np.flatnonzero(scores > 1)[top_indices]).astype(np.int32)
            embeddings = np.zeros((len(buckets), settings.dimensions), np.float32)
            embeddings[np.searchsorted(buckets, model.buckets)] = (
                model.embeddings / scale
            )

            features = np.concatenate(
                [scale * bags.matrix(buckets) for _, bags in batches]
            )
            residuals = _run_gradient_descent(
                features,
                labels,
                weights,
                penalties[buckets],
                (embeddings, output, bias),
                settings,
            )
            is_active = np.linalg.norm(embeddings, axis=1) > settings.learning_rate / 10
            model = cls(
                settings,
                buckets[is_active],
                scale * embeddings[is_active],
                output,
                bias,
            )
        return model


def _run_gradient_descent(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
    parameters: tuple[np.ndarray, np.ndarray, np.ndarray],
    settings: SubwordSettings,
) -> np.ndarray:
    """Jointly train the embeddings, output layer and bias in place, and return each text's weighted residual."""
    embeddings, output, bias = parameters
    optimizers = [Adam(param) for param in parameters]
    one_hot_labels = np.eye(2, dtype=np.float32)[labels]
    for lr in np.linspace(settings.learning_rate, 0, settings.steps, endpoint=False):
        # Normalize the output layer, or it could grow while the embeddings shrink to avoid the penalty.
        output /= np.linalg.norm(output)
        pooled = features @ embeddings
        residuals = weights[:, None] * (
            softmax(pooled @ output + bias) - one_hot_labels
        )
        lasso_grad = (
            penalties[:, None]
            * embeddings
            / (np.linalg.norm(embeddings, axis=1, keepdims=True) + lr / 2)
        )
        gradients = (
            features.T @ residuals @ output.T + lasso_grad,
            pooled.T @ residuals,
            residuals.sum(axis=0),
        )
        for optimizer, gradient in zip(optimizers, gradients, strict=True):
            optimizer.step(gradient, lr)
        embeddings[embeddings @ (output[:, 1] - output[:, 0]) < 0] = 0
    return residuals[:, 1]
