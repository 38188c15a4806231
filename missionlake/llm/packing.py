"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Each sequence starts with the longest remaining piece. A subset-sum search over the other lengths, using an integer as
a bitset, finds the combination that leaves the least slack. Those pieces are then removed from the remaining counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missionlake.llm import arrays, tokenizing
from missionlake.llm.tasks import Columns, map_groups, map_partitions
from missionlake.runtime.scratch import materialize_with_metrics

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = (
    "pool bigint, length bigint, sequence_ids array<bigint>, offsets array<bigint>"
)


def tokenize_and_split(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the tokens only if they exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` within the document, ``length``, and ``ids`` as little-endian
    unsigned 32-bit integers. A null or empty text produces only ``end_id``. Each row is processed independently, even
    if its id is null or duplicated. Other columns are ignored.
    """
    get_encoder = tokenizing.broadcast_encoder(docs.sparkSession, vocabulary)

    def tokenize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice in arrays.slice_by_bytes(
                batch["text"], tokenizing.SLICE_BYTES
            ):
                token_ids, offsets = get_encoder().encode(
                    batch["text"][row_slice], end_id
                )
                piece_counts = -(-np.diff(offsets) // capacity)
                row_indices = arrays.owners(piece_counts)
                piece_indices = arrays.concat_ranges(0, piece_counts)
                piece_offsets = np.append(
                    offsets[row_indices] + piece_indices * capacity, len(token_ids)
                )
                yield {
                    "doc_id": batch["doc_id"][row_slice].take(row_indices),
                    "piece": piece_indices,
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": arrays.to_binary_array(
                        token_ids.astype("<u4", copy=False), piece_offsets
                    ),
                }

    return map_partitions(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")),
        tokenize_partition,
        _PIECE_SCHEMA,
    )


def pack(
    pieces: DataFrame, capacity: int = 2048, pool_size: int = 100_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, replacing any existing columns with those names.

    Pieces are hash-partitioned into pools of about ``pool_size``, and each packing task receives only its pool's
    length histogram. Each pool leaves one partially filled sequence that a larger pool might have completed.

    Duplicate rows are placed individually, and pieces of equal length are ordered by ``doc_id`` and ``piece``. Empty
    input returns no rows. If ``length`` is null or outside 1 to ``capacity``, both output columns are null.
    """
    has_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    pieces, metrics = materialize_with_metrics(
        pieces.drop("sequence_id", "offset"), count=F.count_if(has_valid_length)
    )
    pool_id = F.pmod(
        F.xxhash64("doc_id", "piece", "length"),
        F.lit(metrics["count"] // pool_size + 1),
    )
    pooled = pieces.select(
        F.struct("*").alias("row"),
        pool_id.alias("pool"),
        F.col("length").cast("bigint"),
    )
    length_counts = pooled.filter(has_valid_length).groupBy("pool", "length").count()
    placements = map_groups(
        length_counts,
        "pool",
        partial(_plan_placements, capacity=capacity),
        _PLACEMENT_SCHEMA,
    )
    row_number = F.row_number().over(
        Window.partitionBy("pool", "length").orderBy("row.doc_id", "row.piece")
    )
    placed_pieces = pooled.withColumn("nth", row_number).join(
        placements, ["pool", "length"], "left"
    )
    return placed_pieces.selectExpr(
        "row.*", "sequence_ids[nth - 1] AS sequence_id", "offsets[nth - 1] AS offset"
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        placed_pieces.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def pack_bins(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Given piece counts by length, yield each bin pattern (a list of lengths) and the number of bins that use it."""
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = [longest, *_find_min_slack_combination(remaining, capacity - longest)]
        remaining[longest] += 1
        # Removing pieces cannot create a better combination, so reuse this pattern while enough pieces remain.
        pattern_counts = Counter(pattern)
        bin_count = min(
            remaining[length] // count for length, count in pattern_counts.items()
        )
        for length, count in pattern_counts.items():
            remaining[length] -= bin_count * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, bin_count


def _find_min_slack_combination(
    stock: dict[int, int], remaining_capacity: int
) -> list[int]:
    """Return the piece lengths that best fill ``remaining_capacity``.

    Longer pieces are tried first, and shorter ones only if slack remains, which saves them for later bins.
    """
    capacity_mask = (2 << remaining_capacity) - 1
    reachable_sums = 1
    steps = []
    for length, count in stock.items():
        if length > remaining_capacity:
            continue
        for _ in range(count):
            next_sums = (reachable_sums | reachable_sums << length) & capacity_mask
            if next_sums == reachable_sums:
                break
            steps.append((length, reachable_sums))
            reachable_sums = next_sums
        if reachable_sums >> remaining_capacity:
            break
    target_sum = reachable_sums.bit_length() - 1
    selected = []
    for length, previous_sums in reversed(steps):
        if not previous_sums >> target_sum & 1:
            selected.append(length)
            target_sum -= length
    return selected[::-1]


def _plan_placements(stock: pa.Table, capacity: int) -> Columns:
    """Return the sequence ids and offsets allocated to each piece length in a pool."""
    length_counts = dict(
        zip(stock["length"].to_pylist(), stock["count"].to_pylist(), strict=True)
    )
    lengths, offsets, pieces_per_bin = [], [], []
    for pattern, bin_count in pack_bins(length_counts, capacity):
        lengths += pattern * bin_count
        offsets += arrays.lengths_to_offsets(pattern)[:-1].tolist() * bin_count
        pieces_per_bin += [len(pattern)] * bin_count
    pool_id = stock["pool"][0].as_py()
    length_order = np.argsort(lengths, kind="stable")
    pieces_per_length = [length_counts[length] for length in sorted(length_counts)]
    return {
        "pool": [pool_id] * len(length_counts),
        "length": sorted(length_counts),
        "sequence_ids": arrays.to_list_array(
            (pool_id << 32) + arrays.owners(np.array(pieces_per_bin))[length_order],
            pieces_per_length,
        ),
        "offsets": arrays.to_list_array(
            np.array(offsets)[length_order], pieces_per_length
        ),
    }
