"""Vectorized word tokenization and hashing for batches of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from missionlake.llm import arrays

_ALL_BITS = np.uint64(2**64 - 1)
_WHITE_SPACE = b" \t\n\v\f\r"

# Byte classes that define a word. Every byte of a non-ASCII character is above 127, so characters are never split.
NON_SPACE = arrays.make_byte_class(
    bytes(value for value in range(256) if value not in _WHITE_SPACE)
)
ALPHANUMERIC = arrays.make_byte_class(
    b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
)


class Words:
    """The tokenized words of an array of texts, ASCII-lowercased and indexed consecutively across all texts.

    ``starts`` and ``ends`` are byte offsets into ``data``, the concatenated texts. ``text_offsets`` holds the text
    boundaries as byte offsets, ``offsets`` holds them as word indices, and ``counts`` is the word count per text.
    """

    def __init__(self, texts: pa.Array, byte_class: bytes) -> None:
        self.data, self.text_offsets = arrays.flatten_bytes(texts)
        # Pad the buffer so that an 8-byte read is valid at any offset.
        self._lowered = self.data.tobytes().lower() + b" " * 8
        in_word = arrays.byte_class_mask(self._lowered, byte_class)
        continues_word = np.zeros(len(in_word), bool)
        continues_word[1:] = in_word[1:] & in_word[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(in_word > continues_word)
        self.ends = np.flatnonzero(in_word[:-1] > continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.owners(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word: the sum of the position-dependent hashes of its 8-byte blocks."""
        lengths = self.ends - self.starts
        hashes = self._block_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        if len(long_words):
            tail_block_counts = (lengths[long_words] - 1) // 8
            starts = np.repeat(
                self.starts[long_words], tail_block_counts
            ) + 8 * arrays.concat_ranges(1, tail_block_counts)
            tail_hashes = self._block_hashes(
                starts, np.repeat(self.ends[long_words], tail_block_counts) - starts
            )
            hashes[long_words] += np.add.reduceat(
                tail_hashes, arrays.lengths_to_offsets(tail_block_counts)[:-1]
            )
        return hashes

    def stem_hashes(self, prefix_length: int) -> np.ndarray:
        """Hash the first ``prefix_length`` bytes (at most 8) of each word."""
        return self._block_hashes(
            self.starts, np.minimum(self.ends - self.starts, prefix_length)
        )

    def window_hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every word n-gram. N-grams never cross text boundaries."""
        ngram_starts = arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - n + 1, 0)
        )
        window_count = max(len(self.hashes) - n + 1, 0)
        combined = self.hashes[:window_count].copy()
        for offset in range(1, n):
            combined *= arrays.GOLDEN_GAMMA
            combined += self.hashes[offset : offset + window_count]
        return ngram_starts, arrays.mixed(combined[ngram_starts])

    def shingles(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``window_hashes``, but a text with 1 to ``n - 1`` words produces one shingle of all its words."""
        ngram_starts, hashes = self.window_hashes(n)
        short_texts = np.flatnonzero((self.counts > 0) & (self.counts < n))
        if not len(short_texts):
            return ngram_starts, hashes
        starts = self.offsets[short_texts]
        combined = np.zeros(len(short_texts), np.uint64)
        for offset in range(n - 1):
            has_word = self.counts[short_texts] > offset
            combined[has_word] = (
                combined[has_word] * arrays.GOLDEN_GAMMA
                + self.hashes[starts[has_word] + offset]
            )
        insert_indices = np.searchsorted(ngram_starts, starts)
        return np.insert(ngram_starts, insert_indices, starts), np.insert(
            hashes, insert_indices, arrays.mixed(combined)
        )

    def spelled(self) -> pa.Array:
        """Return the lowercased words as a binary array."""
        boundaries = np.concatenate(
            [[0], np.column_stack([self.starts, self.ends]).ravel()]
        )
        with_separators = arrays.to_binary_array(
            np.frombuffer(self._lowered, np.uint8), boundaries
        )
        return with_separators.take(np.arange(1, len(with_separators), 2))

    def _block_hashes(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        uint64_view = np.ndarray(
            len(self._lowered) - 7, "<u8", self._lowered, strides=(1,)
        )
        remaining_bytes = remaining_bytes.astype(np.uint64)
        blocks = uint64_view[starts] & (
            _ALL_BITS >> (64 - 8 * np.minimum(remaining_bytes, 8))
        )
        return arrays.mixed(blocks + remaining_bytes * arrays.GOLDEN_GAMMA)
