"""Detect benchmark contamination in training documents and remove the affected spans or documents.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. The hashes of all benchmark word
n-grams are broadcast, so documents are scanned without a shuffle. Each hash match is verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missionlake.llm import arrays
from missionlake.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    join_findings,
    replace_text,
)
from missionlake.llm.tasks import Columns, unique_column_name, with_text_columns
from missionlake.llm.words import ALPHANUMERIC, Words
from missionlake.runtime.scratch import materialized

# A block's n-gram index is about eight times the size of its text.
BLOCK_BYTES = 16 << 20

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_LEAK_SCHEMA = (
    f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, item_ids array<string>"
)
_LEAK_COLUMNS = ("n_words", "n_hit", "spans", "item_ids")
_ITEM_OVERHEAD = 32


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with the n-gram overlap between their ``text`` and a benchmark of ``item_id`` and ``text``.

    Adds or overwrites these columns: ``n_words``; ``n_hit``, the number of words covered by a matching n-gram;
    ``spans``, the runs of matched words as UTF-8 byte offsets; and ``item_ids``, sorted as strings.

    An item shorter than ``ngram_size`` words is a single n-gram. Null and empty texts have no words and never match.
    Duplicate items count once, and items with a null id match but are not listed. Each row of ``docs`` is evaluated
    independently, regardless of its id or length. An empty benchmark produces no matches.

    At most ``block_bytes`` of the benchmark, plus its longest item, are collected and broadcast at a time.
    A larger benchmark needs one pass over the documents per block and gives the same result. Only the matches from
    earlier passes are materialized, and they are joined to the documents for the final pass.
    """
    *earlier_blocks, last_block = _split_benchmark(benchmark, block_bytes)
    empty_matches = {
        "spans": F.array().cast(_SPANS_TYPE),
        "item_ids": F.array().cast("array<string>"),
    }

    def scan_documents(
        df: DataFrame, items: DataFrame, earlier_matches: dict[str, Column]
    ) -> DataFrame:
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _NgramIndex(items.toArrow(), ngram_size)
        )
        return with_text_columns(
            df,
            partial(_scan_block, broadcast_index),
            _LEAK_SCHEMA,
            *earlier_matches.values(),
        )

    if not earlier_blocks:
        return scan_documents(docs, last_block, empty_matches)
    block_matches = (
        scan_documents(select_keyed_text(docs), items, empty_matches)
        .filter("n_hit > 0")
        .drop("text")
        for items in earlier_blocks
    )
    agg_exprs = (
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
        for name in empty_matches
    )
    matches = (
        reduce(DataFrame.union, map(materialized, block_matches))
        .groupBy(*DOCUMENT_KEY)
        .agg(*agg_exprs)
    )
    joined, finding_col = join_findings(docs, matches)
    earlier_matches = {
        name: F.coalesce(F.col(finding_col)[name], empty)
        for name, empty in empty_matches.items()
    }
    return scan_documents(joined, last_block, earlier_matches).drop(finding_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    ngram_size: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove the documents or spans flagged by ``find_leaks``, preserving the input columns.

    Each removed span is replaced with a newline. The words on either side become adjacent and are not rescanned.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"Remove 'documents' or 'spans', not {remove!r}.")
    # Temporarily rename input columns that would collide with those added by find_leaks.
    temp_names = {
        name: unique_column_name(docs, f"_{name}")
        for name in docs.columns
        if name.lower() in _LEAK_COLUMNS
    }
    annotated = find_leaks(
        docs.withColumnsRenamed(temp_names), benchmark, ngram_size, block_bytes
    )
    cleaned = (
        annotated.filter("n_hit = 0")
        if remove == "documents"
        else replace_text(annotated, _remove_leaked_spans())
    )
    return cleaned.drop(*_LEAK_COLUMNS).withColumnsRenamed(
        {temp_name: name for name, temp_name in temp_names.items()}
    )


class _NgramIndex:
    """Index of distinct benchmark n-grams, sorted by hash, with the words and source items of each."""

    def __init__(self, items: pa.Table, size: int) -> None:
        words = Words(items["text"].combine_chunks(), ALPHANUMERIC)
        starts, hashes = words.shingles(size)
        order = np.argsort(hashes, kind="stable")
        starts, hashes = starts[order], hashes[order]
        self._words = words.spelled().cast(pa.binary())
        self._items = words.owners[starts].astype(np.int32)
        self._item_ids = items["item_id"].combine_chunks()
        sizes = np.minimum(words.counts[self._items], size)
        # Deduplicate adjacent n-grams only if their words are equal, so hash collisions are not merged.
        candidates = (
            np.flatnonzero((hashes[1:] == hashes[:-1]) & (sizes[1:] == sizes[:-1])) + 1
        )
        duplicates = candidates[
            _word_runs_equal(
                self._words,
                starts[candidates],
                self._words,
                starts[candidates - 1],
                sizes[candidates],
            )
        ]
        unique_indexes = np.delete(np.arange(len(hashes)), duplicates)
        self._item_offsets = np.append(unique_indexes, len(hashes)).astype(np.int32)
        self._hashes = hashes[unique_indexes]
        self._firsts = starts[unique_indexes].astype(np.int32)
        self.sizes = sizes[unique_indexes].astype(np.int16)
        self._distinct_sizes = np.unique(self.sizes).tolist()
        # This prefilter rejects at least 90% of absent hashes before the slower binary search.
        self._is_taken = np.zeros(
            1 << max(20, (10 * len(unique_indexes)).bit_length()), bool
        )
        self._is_taken[self._slots(self._hashes)] = True

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and the n-gram id of every match in ``words``."""
        starts = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for size in self._distinct_sizes:
            all_starts, all_hashes = words.window_hashes(size)
            candidates = np.flatnonzero(self._is_taken[self._slots(all_hashes)])
            starts.append(all_starts[candidates])
            hashes.append(all_hashes[candidates])
        hashes = np.concatenate(hashes)
        lower_bounds = np.searchsorted(self._hashes, hashes)
        match_counts = np.searchsorted(self._hashes, hashes, "right") - lower_bounds
        starts = np.repeat(np.concatenate(starts), match_counts)
        ngram_ids = arrays.concat_ranges(lower_bounds, match_counts)
        if not len(starts):
            return starts, ngram_ids
        in_bounds = (
            starts + self.sizes[ngram_ids] <= words.offsets[words.owners[starts] + 1]
        )
        starts = starts[in_bounds]
        ngram_ids = ngram_ids[in_bounds]
        is_match = _word_runs_equal(
            words.spelled(),
            starts,
            self._words,
            self._firsts[ngram_ids],
            self.sizes[ngram_ids],
        )
        return starts[is_match], ngram_ids[is_match]

    def item_ids(self, windows: np.ndarray) -> list[str]:
        windows = arrays.distinct(windows)
        starts = self._item_offsets[windows]
        items = arrays.distinct(
            self._items[
                arrays.concat_ranges(starts, self._item_offsets[windows + 1] - starts)
            ]
        )
        return self._item_ids.take(items).drop_null().to_pylist()

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64(len(self._is_taken) - 1)).view(np.int64)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Yield the benchmark in blocks, deduplicating and hash-partitioning it if it exceeds ``block_bytes``.

    The block count grows until each block's measured size is within ``block_bytes`` plus the longest item.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    ).dropna(subset="text")
    size = (
        F.length("text")
        + F.coalesce(F.octet_length("item_id"), F.lit(0))
        + _ITEM_OVERHEAD
    )
    total_bytes, max_item_bytes = items.agg(F.sum(size), F.max(size)).first()
    if (total_bytes or 0) <= block_bytes:
        yield items
        return
    items, num_blocks = materialized(items.distinct()), total_bytes // block_bytes + 1
    while True:
        block = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        if (
            items.groupBy(block)
            .agg(F.sum(size).alias("size"))
            .filter(F.col("size") > block_bytes + max_item_bytes)
            .isEmpty()
        ):
            yield from (
                items.filter(block == block_id) for block_id in range(num_blocks)
            )
            return
        num_blocks += num_blocks // 4 + 1


def _scan_block(
    windows: Broadcast,
    texts: pa.Array,
    earlier_spans: pa.Array,
    earlier_items: pa.Array,
) -> Columns:
    """Match the texts against one benchmark block and merge in the matches from earlier blocks."""
    words = Words(texts, ALPHANUMERIC)
    match_starts, ngram_ids = windows.value.occurrences(words)
    item_ids = earlier_items.to_pylist()
    order = np.argsort(match_starts)
    text_indexes = words.owners[match_starts[order]]
    boundaries = arrays.run_offsets(text_indexes)
    for start, end in zip(boundaries[:-1], boundaries[1:], strict=True):
        item_ids[text_indexes[start]] = sorted(
            {
                *item_ids[text_indexes[start]],
                *windows.value.item_ids(ngram_ids[order[start:end]]),
            }
        )

    is_hit = np.zeros(len(words.starts), bool)
    is_hit[arrays.concat_ranges(match_starts, windows.value.sizes[ngram_ids])] = True
    base_offsets = words.text_offsets[
        arrays.owners(earlier_spans.value_lengths().to_numpy())
    ]
    span_bounds = earlier_spans.flatten().flatten()
    starts, ends = (
        np.searchsorted(words.starts, base_offsets + bound.to_numpy())
        for bound in span_bounds
    )
    is_hit[arrays.concat_ranges(starts, ends - starts)] = True
    hit_indexes = np.flatnonzero(is_hit)
    return {
        "n_words": words.counts,
        "n_hit": np.diff(np.searchsorted(hit_indexes, words.offsets)),
        "spans": _build_hit_spans(words, hit_indexes),
        "item_ids": item_ids,
    }


def _build_hit_spans(words: Words, hit_indexes: np.ndarray) -> pa.Array:
    # Gaps and islands: this key is constant across consecutive words of one text and increases everywhere else.
    run_offsets = arrays.run_offsets(
        hit_indexes - np.arange(len(hit_indexes)) + words.owners[hit_indexes]
    )
    first_words = hit_indexes[run_offsets[:-1]]
    last_words = hit_indexes[run_offsets[1:] - 1]
    base_offsets = words.text_offsets[words.owners[first_words]]
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_words] - base_offsets,
            words.ends[last_words] - base_offsets,
        ],
        ["start", "end"],
    )
    return arrays.to_list_array(
        spans, np.diff(np.searchsorted(first_words, words.offsets))
    )


def _word_runs_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of left and right word runs is equal, given their start indexes and sizes."""
    equal = pc.equal(
        left.take(arrays.concat_ranges(left_starts, sizes)),
        right.take(arrays.concat_ranges(right_starts, sizes)),
    )
    mismatched_runs = arrays.owners(sizes)[~equal.to_numpy(zero_copy_only=False)]
    return np.bincount(mismatched_runs, minlength=len(sizes)) == 0


def _remove_leaked_spans() -> Column:
    starts = F.array_prepend("spans.end", 0)
    ends = F.array_append("spans.start", F.octet_length("text"))
    encoded = F.col("text").cast("binary")
    clean_parts = F.zip_with(
        starts, ends, lambda start, end: F.substring(encoded, start + 1, end - start)
    )
    return F.when(F.col("n_hit") == 0, F.col("text")).otherwise(
        F.array_join(clean_parts.cast("array<string>"), "\n")
    )
