"""Training for the licence scan's paragraph classifier: a sparse multinomial logistic regression on word n-grams.

The small training set is generated from the templates and a bounded number of background paragraphs. Weights are
non-negative, so an n-gram can only add evidence for a licence, and surrounding text cannot mask a notice.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from lakeweir.llm.linear import Adam, softmax

UNKNOWN = "unknown"

_VARIANTS_PER_TEXT = 24
_WORD_DROPOUT = 0.1
_CALIBRATION_STRIDE = 4
_TRAINING_STEPS = 250
_LEARNING_RATE = 0.3
_L1_PENALTY = 0.3
_L2_PENALTY = 0.05
_MIN_WEIGHT = 0.05
_TEMPERATURES = np.geomspace(0.25, 4, 33)


def words_of(text: str) -> list[str]:
    """Tokenize text into lowercase alphanumeric words, normalizing "licence" to "license"."""
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def extract_bigrams(words: Sequence[str]) -> set[str]:
    """Return the distinct word bigrams."""
    return {f"{first} {second}" for first, second in pairwise(words)}


def extract_ngrams(words: Sequence[str]) -> set[str]:
    """Return the distinct unigrams and bigrams."""
    return {*words, *extract_bigrams(words)}


def build_vocabulary(templates: Mapping[str, Sequence[str]]) -> list[str]:
    """Return the sorted n-grams of all templates. These are the model's only features."""
    return sorted(
        {
            ngram
            for texts in templates.values()
            for text in texts
            for ngram in extract_ngrams(words_of(text))
        }
    )


@dataclass(frozen=True)
class LicenseModel:
    """The calibrated ``bias`` and per-n-gram ``weights``, each with one value per class, starting with ``UNKNOWN``."""

    templates: Mapping[str, Sequence[str]]
    bias: list[float]
    weights: dict[str, list[float]]

    @property
    def classes(self) -> list[str]:
        return [UNKNOWN, *self.templates]


def _examples(
    templates: Mapping[str, Sequence[str]],
    hard_negatives: Iterable[str],
    background: Sequence[set[str]],
    seed: int,
) -> list[tuple[set[str], int]]:
    """Label background paragraphs as unknown, and augment the other texts with word dropout and background n-grams."""
    rng = np.random.default_rng(seed)
    examples = [(ngrams, 0) for ngrams in background]
    for label, texts in enumerate([hard_negatives, *templates.values()]):
        for words in map(words_of, texts):
            for variant in range(_VARIANTS_PER_TEXT):
                masked_words = [
                    "" if rng.random() < _WORD_DROPOUT else word for word in words
                ]
                context_ngrams = (
                    background[rng.integers(len(background))]
                    if variant % 3 == 0
                    else set()
                )
                examples.append((extract_ngrams(masked_words) | context_ngrams, label))
    return examples


def train_license_model(
    templates: Mapping[str, Sequence[str]],
    hard_negatives: Iterable[str],
    background: Iterable[Iterable[str]],
    seed: int = 0,
) -> LicenseModel:
    """Train on the templates, using ``hard_negatives`` and the n-grams of ``background`` paragraphs as negatives.

    A quarter of the examples is held out to calibrate the probabilities with temperature scaling.
    """
    vocabulary = build_vocabulary(templates)
    feature_index = {ngram: index for index, ngram in enumerate(vocabulary)}
    unigrams = [{ngram} for ngram in vocabulary if " " not in ngram]
    examples = _examples(
        templates, hard_negatives, [set(), *unigrams, *map(set, background)], seed
    )
    features = np.zeros((len(examples), len(vocabulary)), np.float32)
    for row, (ngrams, _) in zip(features, examples, strict=True):
        row[[feature_index[ngram] for ngram in ngrams if ngram in feature_index]] = 1
    targets = np.eye(len(templates) + 1, dtype=np.float32)[
        [label for _, label in examples]
    ]
    is_held_out = np.arange(len(examples)) % _CALIBRATION_STRIDE == 1

    train_features = features[~is_held_out]
    train_targets = targets[~is_held_out]
    weights = np.zeros((len(vocabulary), targets.shape[1]), np.float32)
    bias = np.zeros(targets.shape[1], np.float32)
    weight_optimizer = Adam(weights)
    bias_optimizer = Adam(bias)
    for learning_rate in np.linspace(
        _LEARNING_RATE, 0, _TRAINING_STEPS, endpoint=False
    ):
        errors = softmax(train_features @ weights + bias) - train_targets
        weight_optimizer.step(
            train_features.T @ errors + _L1_PENALTY + _L2_PENALTY * weights,
            learning_rate,
        )
        bias_optimizer.step(errors.sum(axis=0), learning_rate)
        np.maximum(weights, 0, out=weights)
        weights[:, 0] = 0
    weights[weights < _MIN_WEIGHT] = 0

    logits = (features[is_held_out] @ weights + bias).astype(np.float64)
    temperature = max(
        _TEMPERATURES,
        key=lambda value: np.log(
            softmax(logits / value)[targets[is_held_out] == 1]
        ).sum(),
    )
    scaled_weights = np.round(weights / temperature, 4).tolist()
    nonzero_weights = {
        ngram: row
        for ngram, row in zip(vocabulary, scaled_weights, strict=True)
        if any(row)
    }
    return LicenseModel(
        templates, np.round(bias / temperature, 4).tolist(), nonzero_weights
    )
