"""Find rows with possibly duplicate hashes, using a seen-once and a seen-twice Bloom filter.

Both are blocked Bloom filters: a hash selects one 64-bit word and sets one bit in each of its four 16-bit lanes.
Two pairs of filters merge word by word: a bit is seen twice if either pair saw it twice or both saw it once. Each
task can therefore build its own partial filters, which are merged in fixed-size shards regardless of the total
size. This is robust to skew: a hash shared by a third of all rows costs each task only one word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missionlake.llm import arrays
from missionlake.llm.tasks import Columns, map_groups, map_partitions
from missionlake.operators.joins import SaltedRows
from missionlake.runtime.scratch import materialize_with_count

# At this load factor, the false positive rate for unique hashes is about 0.1%.
HASHES_PER_WORD = 2
WORDS_PER_SHARD = 1 << 18
# Broadcast the seen-twice filter if it has at most this many populated words.
BROADCAST_WORDS = 1 << 21

_WORDS_PER_FLUSH = 1 << 20
_QUARTERS = range(4)
_WORD_DTYPE = np.dtype([("word", "<i8"), ("once", "<i8"), ("twice", "<i8")])


def find_duplicate_candidates(
    rows: DataFrame, count: int, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Return all rows with a duplicate ``key``, plus a few false positives.

    ``rows`` should be cheap to scan, and ``count`` is its row count. If the seen-twice filter is too large to
    broadcast, the join is salted by ``spread_by`` instead.
    """
    mask = " | ".join(
        f"shiftleft(1L, {16 * n} + int(shiftright(xxhash64({key}, 1), {4 * n}) & 15))"
        for n in _QUARTERS
    )
    probes = rows.selectExpr(
        "*",
        f"pmod(xxhash64({key}), {count // HASHES_PER_WORD + 1}L) AS word",
        f"{mask} AS bits",
    )
    partials = map_partitions(
        probes.select("word", "bits"),
        _build_partial_filters,
        "shard bigint, words binary",
    )
    seen_twice, num_words = materialize_with_count(
        map_groups(
            partials, "shard", _build_seen_twice_filter, "word bigint, twice bigint"
        )
    )
    if num_words <= BROADCAST_WORDS:
        joined = probes.join(F.broadcast(seen_twice), "word")
    else:
        joined = SaltedRows(probes, ["word"], spread_by, count).join(seen_twice)
    return joined.filter("bits & ~twice = 0").select(*rows.columns)


def _build_partial_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield the populated words of a task's partial filters, grouped by shard."""
    while True:
        buffer, num_buffered = [], 0
        while (
            num_buffered < _WORDS_PER_FLUSH
            and (batch := next(batches, None)) is not None
        ):
            words = np.zeros(len(batch), _WORD_DTYPE)
            words["word"], words["once"] = batch["word"], batch["bits"]
            buffer.append(words)
            num_buffered += len(words)
        if not buffer:
            return
        words = _merge_filter_words(np.concatenate(buffer))
        shard_ids = words["word"] // WORDS_PER_SHARD
        offsets = arrays.run_offsets(shard_ids)
        yield {
            "shard": shard_ids[offsets[:-1]],
            "words": arrays.to_binary_array(words, offsets),
        }


def _build_seen_twice_filter(shard: pa.Table) -> Columns:
    words = _merge_filter_words(
        np.frombuffer(b"".join(shard["words"].to_pylist()), _WORD_DTYPE)
    )
    # Drop words with an all-zero 16-bit lane, since no hash can match them.
    words = words[
        np.all([words["twice"] >> 16 * n & 0xFFFF for n in _QUARTERS], axis=0)
    ]
    return {"word": words["word"], "twice": words["twice"]}


def _merge_filter_words(words: np.ndarray) -> np.ndarray:
    """Reduce to one entry per word index. Each pass merges adjacent pairs, halving each run of duplicates."""
    words = words[np.argsort(words["word"])]
    while len(offsets := arrays.run_offsets(words["word"])) <= len(words):
        is_second = arrays.concat_ranges(0, np.diff(offsets)) % 2 == 1
        second_indices = np.flatnonzero(is_second)
        seen_once = words["once"]
        seen_twice = words["twice"]
        seen_twice[second_indices - 1] |= seen_twice[second_indices] | (
            seen_once[second_indices - 1] & seen_once[second_indices]
        )
        seen_once[second_indices - 1] |= seen_once[second_indices]
        words = words[~is_second]
    return words
