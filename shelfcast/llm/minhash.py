"""Word shingling, MinHash signatures, and Bayesian pruning of candidate pairs."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
    run_start_mask,
)
from shelfcast.llm.text import Words, window_fingerprints

# Number of signature values compared per pruning step.
_STEP = 32


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash LSH configuration for near-duplicate detection.

    Two texts are similar if their shingle sets, with `shingle_words` lowercase words per shingle,
    have a Jaccard similarity of at least `threshold`.

    A signature has `n_bands` bands of `band_values` 16-bit values. A pair is a candidate if it
    matches on a full band; at similarity 0.8, the defaults miss 3 pairs per million. A candidate is
    pruned once its probability of reaching the threshold falls below `tolerance`.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_values: int = 5
    tolerance: float = 1e-6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_values) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and shingles and bands must not be empty."
            )

    @property
    def n_values(self) -> int:
        return self.n_bands * self.band_values

    def shingles(
        self, texts: pa.Array | pa.ChunkedArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with offsets. A short text yields one shingle."""
        words = Words.of(pc.utf8_lower(texts))
        padding = self.shingle_words - 1
        padded = np.zeros(len(words.starts) + padding * len(texts), np.uint64)
        padded[
            np.arange(len(words.starts))
            + padding * offsets_to_segment_ids(words.bounds)
        ] = words.fingerprints()
        n_words = np.diff(words.bounds)
        n_shingles = np.maximum(n_words - padding, n_words > 0)
        starts = concat_ranges(
            words.bounds[:-1] + padding * np.arange(len(texts)), n_shingles
        )
        shingle_hashes = window_fingerprints(padded, self.shingle_words)[starts]
        offsets = lengths_to_offsets(n_shingles)
        for segment in np.split(shingle_hashes, offsets[1:-1]):
            segment.sort()
        is_first_occurrence = run_start_mask(shingle_hashes)
        is_first_occurrence[offsets[:-1][n_shingles > 0]] = True
        return shingle_hashes[is_first_occurrence], offsets - np.searchsorted(
            np.flatnonzero(~is_first_occurrence), offsets
        )

    def signatures(self, shingle_hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute a row of 16-bit MinHash values per set. `starts` holds each set's offset; sets must be non-empty."""
        hashes32 = shingle_hashes.astype(np.uint32)
        min_hashes = np.empty((self.n_values, len(starts)), np.uint32)
        permuted = np.empty_like(hashes32)
        multipliers = (
            mix64(np.arange(1, self.n_values + 1, dtype=np.uint64)).astype(np.uint32)
            | 1
        )
        for row, multiplier in zip(min_hashes, multipliers, strict=True):
            np.minimum.reduceat(
                np.multiply(hashes32, multiplier, out=permuted), starts, out=row
            )
        return mix64(min_hashes.T.astype(np.uint64)).astype(np.uint16, order="C")

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return P(similarity >= threshold) under a uniform prior, computing the Beta tail as a binomial sum."""
        trials = n_compared + 1
        p = min(self.threshold, 0.999)
        return sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(n_matches + 1)
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Map the number of values compared to the minimum matches needed for a posterior of at least `tolerance`."""
        return {
            n_compared: next(
                (
                    m
                    for m in range(n_compared)
                    if self.posterior(m, n_compared) >= self.tolerance
                ),
                n_compared,
            )
            for n_compared in [*range(_STEP, self.n_values, _STEP), self.n_values]
        }

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally and return the row index pairs that may still reach the threshold."""
        n_matches = np.zeros(len(left), np.int16)
        start = 0
        for n_compared, min_matches in self.least_matches.items():
            values = signatures[:, start:n_compared]
            n_matches += (values[left] == values[right]).sum(axis=1, dtype=np.int16)
            is_candidate = n_matches >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            n_matches = n_matches[is_candidate]
            start = n_compared
        return left, right
