"""Shingle sets and their b-bit MinHash signatures (Li and König, WWW 2010)."""

from __future__ import annotations

from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa

from missionlake.llm import arrays
from missionlake.llm.words import NON_SPACE, Words

# Pairs estimated up to this many standard deviations below the threshold are still verified on the full sets.
_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH for matching texts whose shingle sets have a Jaccard similarity of at least ``threshold_percent``.

    Words are split on ASCII whitespace, and A-Z is lowercased. With the defaults, the false negative probability is
    1 in 160,000 for a pair exactly at the threshold, and less than 1 in 10 billion at 85% similarity.
    """

    threshold_percent: int = 75
    shingle_words: int = 5
    hashes: int = 256
    bits: int = 2
    bands: int = 32
    band_rows: int = 4

    def __post_init__(self) -> None:
        if self.hashes % 64 or self.bands * self.band_rows > self.hashes:
            raise ValueError(
                "The hashes must be a multiple of 64 and suffice for the bands."
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, with per-text offsets."""
        shingle_hashes, sizes = [], []
        for chunk in arrays.slice_by_bytes(texts, 1 << 20):
            words = Words(texts[chunk], NON_SPACE)
            shingle_starts, hashes = words.shingles(self.shingle_words)
            offsets = np.searchsorted(shingle_starts, words.offsets)
            for start, end in zip(
                offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
            ):
                hashes[start:end].sort()
            is_first = np.ones(len(hashes) + 1, bool)
            is_first[1:-1] = hashes[1:] != hashes[:-1]
            is_first[offsets] = True
            unique_indexes = np.flatnonzero(is_first[:-1])
            shingle_hashes.append(hashes[unique_indexes])
            sizes.append(np.diff(np.searchsorted(unique_indexes, offsets)))
        return np.concatenate(shingle_hashes), arrays.lengths_to_offsets(
            np.concatenate(sizes)
        )

    def minima(self, shingle_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's rehashed minimum under each of the ``hashes`` permutations."""
        non_empty = np.flatnonzero(np.diff(offsets))
        seeds = arrays.mixed(
            np.arange(1, self.hashes + 1, dtype=np.uint64) * arrays.GOLDEN_GAMMA
        )
        min_hashes = np.zeros((self.hashes, len(offsets) - 1), np.uint64)
        values = shingle_hashes.astype(np.uint32)
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        # The values are already hashed, so multiplying by an odd number is a good enough permutation.
        for permutation, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            min_hashes[permutation, non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return arrays.mixed(np.ascontiguousarray(min_hashes.T) + seeds)

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band for each set. Different bands produce different keys."""
        banded = minima[:, : self.bands * self.band_rows].reshape(
            -1, self.bands, self.band_rows
        )
        return banded.sum(axis=2).view(np.int64)

    def signatures(self, minima: np.ndarray) -> np.ndarray:
        """Pack the lowest ``bits`` of the minima into bit planes, where each word holds the same bit of 64 minima."""
        planes = [
            np.packbits((minima >> bit & 1).astype(bool), axis=1)
            for bit in range(self.bits)
        ]
        return np.stack(planes, axis=1).view(np.uint64)

    def unpacked(self, signatures: pa.Array) -> np.ndarray:
        """Deserialize signatures from bytes."""
        return (
            arrays.flatten_bytes(signatures)[0]
            .copy()
            .view(np.uint64)
            .reshape(-1, self.bits, self.hashes // 64)
        )

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of every pair of left and right signatures.

        The estimate is corrected for chance collisions in the low bits of different minima.
        """
        mismatch_counts = np.zeros((len(left), len(right)), np.uint16)
        for word in range(self.hashes // 64):
            mismatch_bits = left[:, 0, word, None] ^ right[:, 0, word]
            for bit in range(1, self.bits):
                mismatch_bits |= left[:, bit, word, None] ^ right[:, bit, word]
            mismatch_counts += np.bitwise_count(mismatch_bits)
        return 1 - mismatch_counts / np.float32(self.hashes * (1 - 0.5**self.bits))

    @property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a pair to qualify for exact verification."""
        threshold = self.threshold_percent / 100
        no_collision_prob = 1 - 0.5**self.bits
        mismatch_prob = (1 - threshold) * no_collision_prob
        return (
            threshold
            - _DEVIATIONS
            * sqrt(mismatch_prob * (1 - mismatch_prob) / self.hashes)
            / no_collision_prob
        )
