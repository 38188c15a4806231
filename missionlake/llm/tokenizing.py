"""Encode texts as token IDs using a ``tokenizers`` vocabulary file.

Most words in a corpus repeat, so texts are split at boundaries no token can cross and each chunk's IDs are kept in an
LRU cache. On a cache miss, a chunk that is a single plain word goes directly to the tokenizer's model. Both fast
paths are validated on a probe text; if they would change the IDs, the encoder falls back to tokenizing whole texts.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from missionlake.llm import arrays

# Recommended input size per call, since every call scans the entire chunk cache.
SLICE_BYTES = 4 << 20
# Cache entries take about 50 bytes each. Chunks above the length limit rarely repeat.
_REMEMBERED_CHUNKS = 1 << 19
_MAX_CACHED_LENGTH = 48

_BLANKS = arrays.make_byte_class(b" \n")
# Possible leading bytes of UTF-8 whitespace and of special tokens.
_POSSIBLE_NON_WORD_BYTES = arrays.make_byte_class(
    bytes(range(33)) + b"\xc2\xe1\xe2\xe3" + b"<["
)
_LETTERS = arrays.make_byte_class(string.ascii_letters.encode())
_PUNCTUATION = arrays.make_byte_class(b".,;:!?#$%&*")
# The Latin, Greek and Cyrillic letters, no two of which combine under normalization.
_PLAIN_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]
_PROBE_TEXT = "It's a Test, isn't it?\nYes:  camelCase.\n\n \n\tNo; 3.14 #1 R&D 5% a*b $x!! \xa0  \u0301e ΣΑΣ Émile end. \n"


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast the tokenizer file, whose size is bounded by the vocabulary, and return an encoder getter for tasks."""
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda: _get_encoder(definition.value)


class Encoder:
    """A caching encoder matching ``Tokenizer.encode(text, add_special_tokens=False)`` without padding or truncation."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.id_count = self._tokenizer.get_vocab_size()
        self._model = self._tokenizer.model
        pieces_by_letter = {letter: self._pieces(letter) for letter in _PLAIN_LETTERS}
        letter_map = {
            letter: pieces[0]
            for letter, pieces in pieces_by_letter.items()
            if len(pieces) == 1
        }
        self._plain_word = re.compile(f" ?[{''.join(letter_map)}]+")
        self._spelling = str.maketrans(letter_map | {" ": "".join(self._pieces(" "))})
        self._known = pa.record_batch(
            {name: pa.array([], pa.large_binary()) for name in ("chunk", "ids")}
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = (
            _PROBE_TEXT + "".join(f"a  {token} b{token}c " for token in added_tokens)
        ).encode()
        chunks = _split_into_chunks(pa.array([probe]))[0].to_pylist()
        self.takes_shortcuts = b"".join(
            map(self._chunk_ids, chunks)
        ) == self._whole_ids(probe)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token IDs, with ``end_id`` after each text, and per-text offsets. Nulls are treated as empty."""
        if self.takes_shortcuts:
            chunks, text_offsets = _split_into_chunks(texts)
            chunks = chunks.dictionary_encode()
            packed_ids = self._recalled(chunks.dictionary).take(chunks.indices)
            # Arrow would otherwise retain the memory allocated for its hash tables.
            pa.default_memory_pool().release_unused()
        else:
            binary_texts = arrays.to_binary_array(*arrays.flatten_bytes(texts))
            text_offsets = np.arange(len(texts) + 1)
            packed_ids = pa.array(
                [self._whole_ids(text) for text in binary_texts.to_pylist()],
                pa.large_binary(),
            )
        ids, byte_offsets = arrays.flatten_bytes(packed_ids)
        offsets = byte_offsets[text_offsets] // 4
        return np.insert(ids.view(np.uint32), offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def _recalled(self, chunks: pa.Array) -> pa.Array:
        """Look up or compute the token IDs of distinct chunks as bytes, evicting least recently used cache entries."""
        chunk_indices = (
            pc.index_in(self._known["chunk"], chunks).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[chunk_indices >= 0]] = np.flatnonzero(
            chunk_indices >= 0
        )
        is_miss = pa.array(cache_indices < 0)
        new_ids = [
            self._chunk_ids(chunk)
            for chunk in chunks.filter(is_miss).to_numpy(zero_copy_only=False)
        ]
        ids = self._known["ids"].take(pa.array(cache_indices, mask=cache_indices < 0))
        ids = pc.replace_with_mask(ids, is_miss, pa.array(new_ids, ids.type))
        recent_entries = pa.record_batch({"chunk": chunks, "ids": ids})
        recent_entries = recent_entries.filter(
            pc.less_equal(pc.binary_length(chunks), _MAX_CACHED_LENGTH)
        )
        self._known = self._known.filter(chunk_indices < 0)
        self._known = pa.concat_batches([recent_entries, self._known])[
            :_REMEMBERED_CHUNKS
        ]
        return ids

    def _chunk_ids(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if not self._plain_word.fullmatch(text):
            return self._whole_ids(chunk)
        return array(
            "I",
            [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ],
        ).tobytes()

    def _whole_ids(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return array("I", encoding.ids).tobytes()

    def _pieces(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ``text`` into the pieces passed to the model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism because each task has only one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(definition)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks and return them with each text's offset into the chunk array.

    Splits occur before the last space or newline preceding a word (and also after it, if it is a newline), and
    between a letter and a following punctuation mark.
    """
    data, offsets = arrays.flatten_bytes(texts)
    raw = data.tobytes()
    is_boundary = np.zeros(len(raw) + 1, bool)
    is_boundary[:-2] = (
        arrays.byte_class_mask(raw, _BLANKS)[:-1]
        > arrays.byte_class_mask(raw, _POSSIBLE_NON_WORD_BYTES)[1:]
    )
    # Ignore the lookahead at a text's last byte, since the following byte belongs to the next text.
    is_boundary[offsets - 1] = False
    is_boundary[1:] |= is_boundary[:-1] & (data == ord("\n"))
    is_boundary[1:-1] |= (
        arrays.byte_class_mask(raw, _LETTERS)[:-1]
        & arrays.byte_class_mask(raw, _PUNCTUATION)[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, boundaries), np.searchsorted(
        boundaries, offsets
    )
