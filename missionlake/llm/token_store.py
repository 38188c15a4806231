"""Binary storage for token IDs: one flat array per file, with Elias-Fano encoded document boundaries.

The file layout, all little-endian, is: token IDs (16-bit if the vocabulary fits, otherwise 32-bit), document
boundaries, document IDs (also Elias-Fano encoded) and a footer. Token IDs come first so that a trainer can
memory-map the file directly. Each boundary takes about 12 bits, compared with 64 in a plain offset table.
"""

from __future__ import annotations

import struct
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.llm import arrays, elias_fano, tokenizing
from missionlake.llm.elias_fano import EliasFano
from missionlake.llm.shared_files import SharedFolder
from missionlake.llm.tasks import Columns, map_partitions, estimate_task_count
from missionlake.operators.sequences import Sequences, agg_preceding

_MAGIC = b"TOKENEF1"
# Footer fields: boundary index bytes, document ID index bytes, null document ID count, bytes per token, magic.
_FOOTER = struct.Struct("<QQII8s")
_MANIFEST_SCHEMA = "file string, task int, place int, documents bigint, tokens bigint"
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

_INPUT_BYTES_PER_TASK = 16 << 20
_TOKENS_PER_READ = 1 << 22
_DOCUMENTS_PER_READ = 1 << 14


def write_tokens(
    docs: DataFrame,
    folder: str,
    vocabulary_path: str,
    end_id: int = 0,
    tokens_per_file: int = 1 << 25,
) -> None:
    """Tokenize each ``text``, append ``end_id`` and write the token IDs in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` come first. Rows with duplicate IDs are
    all written, ordered by text hash. Output rolls over to a new file once ``tokens_per_file`` is reached, and
    documents never span files. Empty input produces only an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = SharedFolder(spark, folder)
    get_encoder = tokenizing.broadcast_encoder(spark, vocabulary_path)
    target.create(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, file_index = [], 0
        for batch in batches:
            for row_slice in arrays.slice_by_bytes(
                batch["text"], min(tokenizing.SLICE_BYTES, tokens_per_file)
            ):
                token_ids, offsets = get_encoder().encode(
                    batch["text"][row_slice], end_id
                )
                dtype = (
                    "<u2"
                    if max(get_encoder().id_count - 1, end_id) < 1 << 16
                    else "<u4"
                )
                doc_ids = batch["doc_id"][row_slice].drop_null().to_numpy().copy()
                buffer.append(
                    _EncodedDocuments(
                        doc_ids, np.diff(offsets), token_ids.astype(dtype)
                    )
                )
                if sum(len(encoded.ids) for encoded in buffer) >= tokens_per_file:
                    yield _write_file(target, file_index, buffer)
                    buffer, file_index = [], file_index + 1
        if buffer:
            yield _write_file(target, file_index, buffer)

    df = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    sort_keys = "doc_id", F.xxhash64("text")
    sorted_df = df.repartitionByRange(
        estimate_task_count(docs, _INPUT_BYTES_PER_TASK), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    target.commit(map_partitions(sorted_df, write_partition, _MANIFEST_SCHEMA))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` with its ``documents`` and ``tokens`` counts and global token offset ``start``."""
    files_df = SharedFolder(spark, folder).manifest(spark, _MANIFEST_SCHEMA)
    ordered = Sequences.of(
        files_df, [], ["task", "place"], files_df.count()
    ).with_running(start=agg_preceding(F.sum, "tokens"))
    return ordered.rows.select("file", "documents", "tokens", "start").fillna(0)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    Token IDs are returned as little-endian unsigned 32-bit integers, regardless of their stored width.
    """
    source = SharedFolder(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with source.open(entry["file"]) as stream:
                for doc_ids, boundaries, token_ids in TokenFile(stream).scan():
                    yield {
                        "doc_id": doc_ids,
                        "start": entry["start"] + boundaries[:-1],
                        "n_tokens": np.diff(boundaries),
                        "ids": arrays.to_binary_array(
                            token_ids.astype("<u4"), boundaries - boundaries[0]
                        ),
                    }

    file_count = source.manifest(spark, _MANIFEST_SCHEMA).count()
    return map_partitions(
        token_files(spark, folder).repartition(max(file_count, 1)),
        read_partition,
        _DOCUMENT_SCHEMA,
    )


class TokenFile:
    """A token file as a sequence of per-document token arrays. Only the two encoded indexes are kept in memory."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        footer_offset = stream.size() - _FOOTER.size
        if footer_offset < 0 or not (
            footer := stream.read_at(_FOOTER.size, footer_offset)
        ).endswith(_MAGIC):
            raise ValueError("This is not a whole token file.")
        boundary_bytes, doc_id_bytes, self._nameless, self._width, _ = _FOOTER.unpack(
            footer
        )
        self.boundaries = EliasFano(
            stream.read_at(
                boundary_bytes, footer_offset - doc_id_bytes - boundary_bytes
            )
        )
        self._doc_ids = EliasFano(
            stream.read_at(doc_id_bytes, footer_offset - doc_id_bytes)
        )

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self._ids(*self.boundaries.select(np.array([index, index + 1])))

    def indexes_of(self, doc_id: int) -> range:
        """Return the positions of the documents with the given ID."""
        start = bisect_left(self._doc_ids, doc_id)
        end = bisect_right(self._doc_ids, doc_id)
        return range(self._nameless + start, self._nameless + end)

    def scan(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield all documents in size-bounded batches of (document IDs, boundaries, token IDs)."""
        start = 0
        while start < len(self):
            boundaries = self.boundaries.select(
                np.arange(start, min(start + _DOCUMENTS_PER_READ, len(self)) + 1)
            )
            boundaries = boundaries[
                : np.searchsorted(boundaries, boundaries[0] + _TOKENS_PER_READ) + 1
            ]
            positions = start - self._nameless + np.arange(len(boundaries) - 1)
            non_null_ids = pa.array(self._doc_ids.select(positions[positions >= 0]))
            doc_ids = pa.concat_arrays(
                [pa.nulls(len(positions) - len(non_null_ids), pa.int64()), non_null_ids]
            )
            yield doc_ids, boundaries, self._ids(boundaries[0], boundaries[-1])
            start += len(positions)

    def _ids(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(
            self._stream.read_at((end - start) * self._width, start * self._width),
            f"<u{self._width}",
        )


class _EncodedDocuments(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def _write_file(
    target: SharedFolder, place: int, batches: list[_EncodedDocuments]
) -> Columns:
    doc_ids, lengths, tokens = zip(*batches, strict=True)
    doc_ids = np.concatenate(doc_ids)
    boundaries = arrays.lengths_to_offsets(np.concatenate(lengths))
    indexes = elias_fano.encode(boundaries), elias_fano.encode(doc_ids)
    doc_count = len(boundaries) - 1
    partition = TaskContext.get().partitionId()
    footer = _FOOTER.pack(
        *map(len, indexes), doc_count - len(doc_ids), tokens[0].itemsize, _MAGIC
    )
    name = target.write(
        f"{partition:07}-{place:04}-{{}}.tokens",
        [*(ids.data.cast("B") for ids in tokens), *indexes, footer],
    )
    return {
        "file": [name],
        "task": [partition],
        "place": [place],
        "documents": [doc_count],
        "tokens": boundaries[-1:],
    }
