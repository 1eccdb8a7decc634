"""A weighted automaton with failure arcs for the subset of an n-gram model needed by one block of texts.

Every n-gram shorter than the model's order is a state, and the empty n-gram is the root. An n-gram seen in
training is an arc from its context, weighted by its smoothed log-probability. When a state has no arc for a word, its
failure arc backs off to the state without the oldest word and applies the backoff weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lakeweir.llm.words import WordIndex, hash_strings, lengths_to_offsets, splitmix64

_ROOT = 0

# End-of-text token, also the context of the next text's first word. Hashed as a space, which is never a word.
_BOUNDARY = 1

# The token stream is split into lanes of this length for vectorized processing.
_LANE_TOKENS = 128


@dataclass(frozen=True)
class DirichletSmoothing:
    """Interpolation under a Dirichlet prior: ``P(w | h) = (c(hw) + a P(w | h')) / (c(h) + a)``.

    ``h'`` is the context ``h`` without its oldest word. The prior mass ``a = strength * c(h) ** growth`` approximates
    the number of distinct words that can follow ``h``, which grows with its count. Unigrams use additive smoothing with
    ``pseudo_count``. Only raw counts are needed, so no task has to hold every continuation of a frequent context.
    """

    strength: float = 10.0
    growth: float = 0.7
    pseudo_count: float = 0.5


class Ngrams:
    """The distinct n-grams in a batch of texts, with IDs starting at 1, ordered by length, context and last word.

    A word's ID is its unigram ID. ``context``, ``word``, ``suffix`` (the n-gram without its oldest word),
    ``hashes`` and ``counts`` (in the training texts) are indexed by n-gram ID.
    """

    def __init__(self, texts: pa.Array, is_training: np.ndarray, order: int):
        words = WordIndex.of(pc.ascii_lower(texts))
        self.lengths = words.lengths + 1
        self.tokens = np.insert(
            words.ids + (_BOUNDARY + 1), np.cumsum(words.lengths), _BOUNDARY
        )
        self.n_words = len(words.vocabulary) + _BOUNDARY + 1
        self.levels = [slice(1, self.n_words)]

        is_training_token = np.repeat(is_training, self.lengths)
        self.hashes = np.concatenate(
            [hash_strings(pa.array(["", " "])), hash_strings(words.vocabulary)]
        )
        self.context = self.suffix = np.full(self.n_words, _ROOT, np.int32)
        self.word = np.arange(self.n_words, dtype=np.int32)
        self.counts = np.bincount(
            self.tokens[is_training_token], minlength=self.n_words
        )

        ngram_ids = self.tokens
        for _ in range(order - 1):
            ngram_ids = self._add_level(ngram_ids, is_training_token)

    def _add_level(
        self, ngram_ids: np.ndarray, is_training_token: np.ndarray
    ) -> np.ndarray:
        """Extend the n-gram ending at each token by the next token, without crossing text boundaries."""
        prev_ids = np.roll(ngram_ids, 1)
        positions = np.flatnonzero(
            (self.word[prev_ids] > _BOUNDARY) | (prev_ids == _BOUNDARY)
        )
        keys, inverse = np.unique(
            self.arc_keys(prev_ids[positions], self.tokens[positions]),
            return_inverse=True,
        )
        context, word = (
            part.astype(np.int32) for part in np.divmod(keys, self.n_words)
        )
        suffix = np.empty_like(context)
        suffix[inverse] = ngram_ids[positions]

        first_id = len(self.word)
        self.levels.append(slice(first_id, first_id + len(keys)))
        self.context, self.word = np.append(self.context, context), np.append(
            self.word, word
        )
        self.suffix = np.append(self.suffix, suffix)
        self.hashes = np.append(
            self.hashes, splitmix64(self.hashes[context]) ^ self.hashes[word]
        )
        self.counts = np.append(
            self.counts,
            np.bincount(inverse[is_training_token[positions]], minlength=len(keys)),
        )

        extended_ids = np.full_like(ngram_ids, _ROOT)
        extended_ids[positions] = first_id + inverse
        return extended_ids

    def arc_keys(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Encode each (state, word) pair as a single integer key."""
        return states.astype(np.int64) * self.n_words + words

    def sum_by_text(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(token_values, lengths_to_offsets(self.lengths)[:-1])


class BackoffAutomaton:
    """A backoff automaton built from n-gram ``counts`` in a corpus of ``n_tokens`` with vocabulary size ``n_distinct``."""

    def __init__(
        self,
        ngrams: Ngrams,
        counts: np.ndarray,
        n_tokens: int,
        n_distinct: int,
        smoothing: DirichletSmoothing,
    ):
        self._ngrams = ngrams
        self._order = len(ngrams.levels)
        n_states = ngrams.levels[-1].start
        prior = (
            smoothing.strength * np.maximum(counts[:n_states], 1) ** smoothing.growth
        )
        mass = counts[:n_states] + prior
        self._failure_weight = np.log10(prior / mass)

        probability = (counts + smoothing.pseudo_count) / (
            n_tokens + smoothing.pseudo_count * (n_distinct + 1)
        )
        for level in ngrams.levels[1:]:
            context = ngrams.context[level]
            probability[level] = (
                counts[level] + prior[context] * probability[ngrams.suffix[level]]
            ) / mass[context]
        self.word_weight = np.log10(probability[: ngrams.n_words])

        # The root also has an arc for each out-of-vocabulary word, so backoff always terminates.
        arcs = np.flatnonzero((counts > 0) | (ngrams.context == _ROOT)).astype(np.int32)
        self._arcs = pd.Index(ngrams.arc_keys(ngrams.context[arcs], ngrams.word[arcs]))
        self._arc_weight = np.log10(probability[arcs])
        self._start = _BOUNDARY if self._order > 1 else _ROOT
        longest_state = np.where(arcs < n_states, arcs, ngrams.suffix[arcs])
        self._arc_target = np.where(
            ngrams.word[arcs] == _BOUNDARY, self._start, longest_state
        )

    def _step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Consume one word per lane, update ``states`` in place, and return each lane's total arc weight."""
        weights = np.zeros(len(states))
        lanes = np.arange(len(states))
        while len(lanes):
            arcs = self._arcs.get_indexer(
                self._ngrams.arc_keys(states[lanes], words[lanes])
            )
            matched = lanes[arcs >= 0]
            lanes = lanes[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self._arc_weight[arcs]
            states[matched] = self._arc_target[arcs]
            weights[lanes] += self._failure_weight[states[lanes]]
            states[lanes] = self._ngrams.suffix[states[lanes]]
        return weights

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Traverse the tokens from left to right and return the log10 probability of each.

        A state depends on at most ``order - 1`` words, so overlapping the lanes by that many tokens puts each in the
        correct state for its own first token. The number of steps is therefore independent of text length.
        """
        overlap = self._order - 1
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _LANE_TOKENS), constant_values=_BOUNDARY
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_TOKENS
        )[::_LANE_TOKENS]
        states = np.full(len(lanes), self._start)
        weights = [self._step(states, words) for words in lanes.T]
        return np.column_stack(weights[overlap:]).ravel()[: len(tokens)]
