"""Elias-Fano encoding of sorted integers, using about ``2 + log2(mean gap)`` bits per value (Vigna, WSDM 2013).

Each value's offset from the first is split into high and low bits. The low bits are bit-packed contiguously. For the
high bits, the i-th value sets bit ``high + i`` of a bit vector, so they can be recovered from the i-th set bit.

Layout, all little-endian: the header, the high bits in 64-bit words, the rank directory, the low bits.
"""

from __future__ import annotations

import struct

import numpy as np

# Fields: first value, value count, block count and number of low bits per value.
_HEADER = struct.Struct("<qQII")
# Words per block. The rank directory stores the number of set bits before each block as a 32-bit integer.
_BLOCK_WORDS = 8


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of signed 64-bit integers."""
    values = np.asarray(values, np.int64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("The values must be in ascending order.")
    count = len(values)
    if not count:
        return _HEADER.pack(0, 0, 0, 0)
    offsets = values.view(np.uint64) - values[:1].view(np.uint64)
    low_bits = max((int(offsets[-1]) // count).bit_length() - 1, 0)
    set_positions = (offsets >> low_bits).astype(np.int64) + np.arange(count)
    num_blocks = int(set_positions[-1]) // (64 * _BLOCK_WORDS) + 1
    high = np.zeros(num_blocks * 64 * _BLOCK_WORDS, bool)
    high[set_positions] = True
    directory = np.searchsorted(
        set_positions, np.arange(num_blocks) * 64 * _BLOCK_WORDS
    ).astype("<u4")
    low = _unpack_bits(offsets)[:, :low_bits]
    parts = (
        np.packbits(high, bitorder="little"),
        directory,
        np.packbits(low, bitorder="little"),
    )
    return _HEADER.pack(values[0], count, num_blocks, low_bits) + b"".join(
        part.tobytes() for part in parts
    )


class EliasFano:
    """Random-access reader for an Elias-Fano sequence that decodes only the requested values."""

    def __init__(self, encoded: bytes) -> None:
        self._first, self._count, num_blocks, self._low_bits = _HEADER.unpack_from(
            encoded
        )
        self._high = np.frombuffer(
            encoded, "<u8", num_blocks * _BLOCK_WORDS, _HEADER.size
        ).reshape(num_blocks, _BLOCK_WORDS)
        self._directory = np.frombuffer(
            encoded, "<u4", num_blocks, _HEADER.size + self._high.nbytes
        )
        self._low = np.frombuffer(encoded, np.uint8)[
            _HEADER.size + self._high.nbytes + self._directory.nbytes :
        ]

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, index: int) -> int:
        return int(self.select(np.array([index]))[0])

    def select(self, indexes: np.ndarray) -> np.ndarray:
        """Return the values at the given indexes."""
        if np.any((indexes < 0) | (indexes >= self._count)):
            raise IndexError(f"There are {self._count} values.")
        high = (self._position_of_one(indexes) - indexes).astype(np.uint64)
        shifts = np.arange(self._low_bits)
        bit_positions = indexes[:, None] * self._low_bits + shifts
        low = (
            ((self._low[bit_positions >> 3] >> (bit_positions & 7) & 1) << shifts)
            .sum(axis=1)
            .astype(np.uint64)
        )
        return (high << self._low_bits | low).view(np.int64) + self._first

    def _position_of_one(self, ranks: np.ndarray) -> np.ndarray:
        """Locate the set bit of each rank: find its block in the directory, its word by popcount, and then the bit."""
        rows = np.arange(len(ranks))
        block = np.searchsorted(self._directory, ranks, "right") - 1
        ranks = ranks - self._directory[block]
        popcounts = np.bitwise_count(self._high[block])
        cumulative_counts = popcounts.cumsum(axis=1, dtype=np.int64)
        word = (cumulative_counts <= ranks[:, None]).sum(axis=1)
        ranks -= cumulative_counts[rows, word] - popcounts[rows, word]
        bit = (
            _unpack_bits(self._high[block, word]).cumsum(axis=1, dtype=np.uint8)
            <= ranks[:, None]
        ).sum(axis=1)
        return (block * _BLOCK_WORDS + word) * 64 + bit


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
