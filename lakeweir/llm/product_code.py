"""Spherical-cap filters whose directions form a random product code.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with applications to lattice
sieving" (2016). The space is randomly rotated and split into blocks, each with its own random codewords. A filter's
direction concatenates one codeword per block, so there are billions of filters, but a vector's cosine similarity to a
filter is just the sum of its per-block scores. Matching filters can therefore be enumerated without scanning the rest.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from lakeweir.llm.vectors import normalize_rows
from lakeweir.llm.words import lengths_to_offsets

_WORDS_PER_BLOCK = 256
_MAX_BLOCKS = 4

# With fewer dimensions per block, this many codewords would be too close together to distinguish vectors.
_DIMENSIONS_PER_BLOCK = 16

FILTERS_PER_CODE = _WORDS_PER_BLOCK**_MAX_BLOCKS


class ProductCode:
    """A family of filters. ``cap`` is the cosine threshold at which they together cover 10% of the sphere."""

    def __init__(self, dimensions: int, seed: tuple[int, int]):
        rng = np.random.default_rng(seed)
        self.n_blocks = int(
            np.clip(dimensions // _DIMENSIONS_PER_BLOCK, 1, _MAX_BLOCKS)
        )
        rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
        codewords = [
            normalize_rows(rng.standard_normal((_WORDS_PER_BLOCK, len(axes)))) @ axes
            for axes in np.array_split(rotation, self.n_blocks)
        ]
        self.words = (np.concatenate(codewords) / np.sqrt(self.n_blocks)).astype(
            np.float32
        )
        probes = normalize_rows(rng.standard_normal((512, dimensions)))
        self.cap = float(np.quantile(self._scores(probes).max(axis=2).sum(axis=1), 0.9))

    def _scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors.astype(np.float32) @ self.words.T).reshape(
            len(unit_vectors), self.n_blocks, _WORDS_PER_BLOCK
        )

    def decode(
        self, unit_vectors: np.ndarray, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and filter ids of all vector-filter pairs whose cosine similarity reaches ``cap``.

        If a vector passes no filter by at least ``margin``, its threshold is lowered until it does, so every vector
        matches a filter. Candidates are extended block by block, and a prefix is pruned when even the best codewords
        of the remaining blocks could not bring it up to the threshold.
        """
        scores = self._scores(unit_vectors)
        max_scores = scores.max(axis=2)
        slack = np.maximum(max_scores.sum(axis=1) - self.cap, margin)
        row_idx = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        remaining_slack = slack
        for block in range(self.n_blocks):
            candidate_rows, codeword_ids = np.nonzero(
                scores[:, block] >= (max_scores[:, block] - slack)[:, None]
            )
            score_gaps = (
                max_scores[candidate_rows, block]
                - scores[candidate_rows, block, codeword_ids]
            )
            candidate_offsets = np.searchsorted(
                candidate_rows, np.arange(len(unit_vectors) + 1)
            )
            n_candidates = np.diff(candidate_offsets)[row_idx]
            prefix_idx = np.repeat(np.arange(len(row_idx)), n_candidates)
            candidate_idx = (
                np.arange(len(prefix_idx))
                + (candidate_offsets[row_idx] - lengths_to_offsets(n_candidates)[:-1])[
                    prefix_idx
                ]
            )
            within_slack = score_gaps[candidate_idx] <= remaining_slack[prefix_idx]
            prefix_idx = prefix_idx[within_slack]
            candidate_idx = candidate_idx[within_slack]
            row_idx = row_idx[prefix_idx]
            remaining_slack = remaining_slack[prefix_idx] - score_gaps[candidate_idx]
            filter_ids = (
                filter_ids[prefix_idx] * _WORDS_PER_BLOCK + codeword_ids[candidate_idx]
            )
        return row_idx, filter_ids


@lru_cache(maxsize=4)
def product_codes(dimensions: int, n_codes: int, seed: int) -> list[ProductCode]:
    """Return independent product codes. They are deterministic given the seed, so each task builds them locally."""
    return [ProductCode(dimensions, (seed, code_idx)) for code_idx in range(n_codes)]
