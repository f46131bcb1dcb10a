"""Shingle sets and b-bit MinHash sketches (Li and König, WWW 2010), computed on executors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from maltlake.llm.words import split_words

# Odd multiplier (2^64 divided by the golden ratio) used to combine a sequence of hashes.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Permute shingles in batches so the intermediate products fit in the CPU cache.
_SHINGLES_PER_BATCH = 256


@dataclass(frozen=True)
class MinHash:
    """Similarity settings and MinHash sketching for near-duplicate detection.

    Two texts match if the Jaccard similarity of their ``shingle_words``-word shingle sets is at least ``threshold``.
    The LSH band size and estimated-similarity cutoff are chosen so that a pair exactly at the threshold has a
    false-negative probability of at most ``miss_rate``. That probability is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 256
    bits: int = 2
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and at most 1"
            )
        if self.permutations < 64 or self.permutations % 64 or not 1 <= self.bits <= 8:
            raise ValueError(
                "permutations must be a multiple of 64, and bits from 1 to 8"
            )

    def band_rows(self) -> int:
        """Return the largest band size (fewest false positives) with a false-negative rate within ``miss_rate / 2``."""
        band_sizes = range(1, self.permutations + 1)
        miss_rates = (
            (1 - self.threshold**size) ** (self.permutations // size)
            for size in band_sizes
        )
        return max(1, sum(rate <= self.miss_rate / 2 for rate in miss_rates))

    def min_estimate(self) -> float:
        """Return the estimated-similarity cutoff that rejects at most ``miss_rate / 2`` of pairs at the threshold."""
        n = self.permutations
        match_prob = self.threshold + (1 - self.threshold) / 2**self.bits
        binomial_pmf = (
            math.comb(n, k) * match_prob**k * (1 - match_prob) ** (n - k)
            for k in range(n)
        )
        return self._corrected(
            sum(
                tail_prob <= self.miss_rate / 2
                for tail_prob in accumulate(binomial_pmf)
            )
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes.

        A non-blank text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = split_words(texts)
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )[words.codes]
        for start, stop in pairwise(words.offsets.tolist()):
            width = max(1, min(self.shingle_words, stop - start))
            shingles = np.sort(
                _combine_hashes(
                    [hashes[start + i : stop - width + 1 + i] for i in range(width)]
                )
            )
            yield np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute the LSH band keys and b-bit signature of each shingle set.

        Band keys use the full MinHash values. Signatures keep only their low bits, packed as bit planes.
        """
        multipliers = (
            np.random.default_rng(self.seed).integers(
                0, 1 << 64, self.permutations, np.uint64
            )
            | 1
        )
        min_hashes = np.full(
            (len(shingle_sets), self.permutations), np.iinfo(np.uint64).max, np.uint64
        )
        for doc_min_hashes, shingles in zip(min_hashes, shingle_sets, strict=True):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                permuted = (
                    shingles[start : start + _SHINGLES_PER_BATCH, None] * multipliers
                )
                np.minimum(doc_min_hashes, permuted.min(axis=0), out=doc_min_hashes)
        # With multiply-shift hashing, only the upper 32 bits of each product are well mixed.
        min_hashes >>= 32
        band_size = self.band_rows()
        num_bands = self.permutations // band_size
        band_keys = _combine_hashes(
            [
                np.arange(num_bands, dtype=np.uint64),
                *(
                    min_hashes[:, i : num_bands * band_size : band_size]
                    for i in range(band_size)
                ),
            ]
        )
        return band_keys, np.hstack(
            [
                np.packbits((min_hashes >> bit & 1).astype(bool), axis=1)
                for bit in range(self.bits)
            ]
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of each signature pair from the number of matching b-bit values."""
        bit_planes = (
            (left ^ right)
            .view(np.uint64)
            .reshape(len(left), self.bits, self.permutations // 64)
        )
        num_mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=1)).sum(
            axis=1, dtype=np.int64
        )
        return self._corrected(self.permutations - num_mismatches)

    def _corrected(self, num_matches: int | np.ndarray) -> float | np.ndarray:
        """Convert a match count to a similarity estimate, correcting for low-bit hash collisions."""
        collision_prob = 2.0**-self.bits
        return (num_matches / self.permutations - collision_prob) / (1 - collision_prob)


def _combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    combined = hash_arrays[0]
    for hashes in hash_arrays[1:]:
        combined = combined * _HASH_MULTIPLIER + hashes
    return combined
