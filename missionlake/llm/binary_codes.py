"""Binary quantization of vectors, and an index for finding all codes within a Hamming radius."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from missionlake.llm import arrays

_ITERATIONS = 30


@dataclass(frozen=True)
class Quantizer:
    """Encodes unit vectors as binary codes, using the signs of their rotated principal components."""

    mean: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, num_bits: int) -> Quantizer:
        """Fit the projection by iterative quantization (Gong and Lazebnik, CVPR 2011).

        Alternates between taking the signs and finding the rotation that minimizes the quantization error.
        Codes with more bits than input dimensions use several rotations, each with its own random initialization.
        """
        mean = unit_vectors.mean(axis=0)
        centered = unit_vectors - mean
        axes = np.linalg.eigh(centered.T @ centered).eigenvectors[:, ::-1][:, :num_bits]
        components = centered @ axes
        num_components = axes.shape[1]
        rng, rotations = np.random.default_rng(0), []
        for _ in range(-(-num_bits // num_components)):
            rotation = np.linalg.qr(rng.normal(size=(num_components, num_components))).Q
            for _ in range(_ITERATIONS):
                u, _, vh = np.linalg.svd(
                    components.T @ np.copysign(1.0, components @ rotation)
                )
                rotation = u @ vh
            rotations.append(rotation)
        return cls(mean, axes @ np.hstack(rotations)[:, :num_bits])

    @property
    def bits(self) -> int:
        return self.projection.shape[1]

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as a row of packed 64-bit words."""
        return np.packbits(
            (unit_vectors - self.mean) @ self.projection > 0, axis=1
        ).view(np.uint64)


def hamming_distance(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    return sum(
        np.bitwise_count(codes[:, i] ^ word).astype(np.int32)
        for i, word in enumerate(query)
    )


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing, with one hash table per code substring (Norouzi, Punjani and Fleet, CVPR 2012).

    The tables are stored contiguously: ``rows`` holds the row indices of every bucket, and ``offsets`` marks the
    bucket boundaries.
    """

    codes: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray
    substring_bits: int

    @classmethod
    def build(cls, codes: np.ndarray, substring_bits: int) -> MultiIndex:
        buckets = _compute_buckets(codes, substring_bits)
        rows = np.argsort(buckets.T, axis=1, kind="stable").ravel()
        offsets = arrays.lengths_to_offsets(
            np.bincount(buckets.ravel(), minlength=buckets.shape[1] << substring_bits)
        )
        return cls(
            codes, rows.astype(np.int32), offsets.astype(np.int32), substring_bits
        )

    def within(self, queries: np.ndarray, radius: int) -> Iterator[np.ndarray]:
        """For each query, yield exactly the rows whose code is within Hamming distance ``radius``.

        With m substrings and ``radius = m * r + a``, a matching code differs in at most r bits on one of the first
        a + 1 substrings, or in at most r - 1 on one of the others. Otherwise the total distance would exceed
        the radius (pigeonhole principle).
        """
        query_buckets = _compute_buckets(queries, self.substring_bits)
        base_radius, remainder = divmod(radius, query_buckets.shape[1])
        radii = base_radius - (np.arange(query_buckets.shape[1]) > remainder)
        table_ids, flip_masks = np.nonzero(
            np.bitwise_count(np.arange(1 << self.substring_bits)) <= radii[:, None]
        )
        for query, buckets in zip(queries, query_buckets, strict=True):
            probe_buckets = buckets[table_ids] ^ flip_masks
            starts = self.offsets[probe_buckets]
            is_candidate = np.zeros(len(self.codes), bool)
            is_candidate[
                self.rows[
                    arrays.concat_ranges(
                        starts, self.offsets[probe_buckets + 1] - starts
                    )
                ]
            ] = True
            candidates = np.flatnonzero(is_candidate)
            yield candidates[
                hamming_distance(self.codes.take(candidates, axis=0), query) <= radius
            ]


def _compute_buckets(codes: np.ndarray, substring_bits: int) -> np.ndarray:
    """Return each code's bucket index in every hash table."""
    substrings = codes.view(f"<u{substring_bits // 8}")
    return substrings + (np.arange(substrings.shape[1]) << substring_bits)
