"""Range-partition rows into shards of roughly equal size using sampled splitters.

Keys are sampled with probability proportional to row size, and the sample quantiles split the key space into many more
ranges than there are shards. Range sizes are then computed over all rows, and oversized ranges are resampled and split
again. Each shard consists of consecutive ranges, so no task has to hold a whole shard or number all of its rows.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from missionlake.llm.tasks import unique_column_name
from missionlake.runtime.scratch import materialize_with_metrics
from missionlake.runtime.session import ship_package

# Target size of a range, which one task processes. It grows with the data so that size-based splits alone never
# produce more than _MAX_RANGES ranges.
RANGE_BYTES = 256 << 20
_MAX_RANGES = 1 << 17
_PARTS_PER_BOUNDARY = 16
_SAMPLES_PER_PART = 8

# A row's sort position: whether its key is non-null, the key, and a tiebreak hash for rows with the same key.
_Position = tuple[bool, int | str | None, float]


@dataclass(frozen=True)
class _Range:
    """Statistics for the rows between two splitters, plus the cumulative row count and size of preceding ranges."""

    number: int
    measures: Row
    rows_before: int
    size_before: int

    @property
    def has_one_key(self) -> bool:
        return (
            self.measures.low_key == self.measures.high_key
            and self.measures.keyed in (0, self.measures.rows)
        )

    @property
    def is_divisible(self) -> bool:
        return not self.has_one_key or self.measures.low_tie != self.measures.high_tie


def assign_shards(
    rows: DataFrame,
    shard_count: int,
    key: Column,
    size: Column,
    tiebreak: Column,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, 0-based ``slot`` in it, replacing any columns with those names.

    Shards and slots are ordered by ``key``, a string or an integer, with nulls first. Shard sizes deviate from the mean
    by at most ``tolerance`` times the mean or the largest row size, whichever is greater. Rows with the same key stay
    together unless they exceed that margin, in which case they are split by ``tiebreak``. Only rows with the same key
    and tiebreak are never split; they get consecutive slots. A size that is null or less than 1 counts as 1. Some
    shards stay empty if there are too few rows. Empty input returns no rows.

    The result does not depend on how the input is partitioned. The amount collected to the driver grows with the
    number of shards, and with the input size only up to a fixed bound.
    """
    if shard_count < 1:
        raise ValueError("There must be at least one shard.")
    spark = rows.sparkSession
    tie = F.xxhash64(tiebreak)
    key_sizes = rows.select(
        key.alias("key"),
        tie.alias("tie"),
        F.greatest(size, F.lit(1)).cast("bigint").alias("size"),
    )
    key_sizes, metrics = materialize_with_metrics(
        key_sizes, total=F.sum("size"), largest=F.max("size")
    )
    total = metrics["total"] or 1
    splitters, ranges = _split_ranges(
        key_sizes,
        total,
        shard_count,
        max(tolerance * total / shard_count, metrics["largest"] or 1),
    )

    shard_by_range = np.zeros(len(splitters) + 1)
    first_slot_by_range = np.zeros(len(splitters) + 1)
    shard_starts = {}
    for key_range in ranges:
        shard = shard_by_range[key_range.number] = (
            (2 * key_range.size_before + key_range.measures.size)
            * shard_count
            // (2 * total)
        )
        first_slot_by_range[key_range.number] = (
            key_range.rows_before
            - shard_starts.setdefault(shard, key_range.rows_before)
        )
    range_col_name = unique_column_name(rows, "_range")
    range_info = F.col(range_col_name)
    with_range = rows.withColumn(
        range_col_name,
        _lookup_range(
            spark,
            splitters,
            key,
            tie,
            shard=shard_by_range,
            first_slot=first_slot_by_range,
        ),
    )
    row_number = F.row_number().over(Window.partitionBy(range_info).orderBy(key, tie))
    shard_columns = {
        "shard": range_info["shard"].cast("int"),
        "slot": range_info["first_slot"].cast("bigint") + row_number - 1,
    }
    return with_range.withColumns(shard_columns).drop(range_col_name)


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by ``shard`` with each file sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def _split_ranges(
    key_sizes: DataFrame, total: int, shard_count: int, margin: float
) -> tuple[list[_Position], list[_Range]]:
    """Split divisible ranges until each fits in one task and none that spans a shard boundary exceeds ``margin``."""
    range_bytes = max(RANGE_BYTES, total // _MAX_RANGES)
    splitters: list[_Position] = []
    while True:
        ranges, part_counts = _measure_ranges(key_sizes, splitters), {}
        for key_range in ranges:
            size = key_range.measures.size
            boundary_count = (
                (key_range.size_before + size) * shard_count - 1
            ) // total - key_range.size_before * shard_count // total
            if key_range.is_divisible and (
                size > 2 * range_bytes or boundary_count and size > margin
            ):
                part_counts[key_range] = (
                    boundary_count * _PARTS_PER_BOUNDARY + size // range_bytes + 1
                )
        if not part_counts:
            return splitters, ranges
        samples = _sample_ranges(key_sizes, splitters, part_counts)
        new_splitters = (
            _choose_splitters(key_range, samples[key_range.number], part_count)
            for key_range, part_count in part_counts.items()
        )
        splitters = sorted(set(splitters).union(*new_splitters))


def _measure_ranges(key_sizes: DataFrame, splitters: list[_Position]) -> list[_Range]:
    range_number = _lookup_range(
        key_sizes.sparkSession, splitters, F.col("key"), F.col("tie")
    )["number"]
    range_stats = (
        key_sizes.withColumn("number", range_number)
        .groupBy("number")
        .agg(
            F.count("*").alias("rows"),
            F.sum("size").alias("size"),
            F.count("key").alias("keyed"),
            F.min("key").alias("low_key"),
            F.max("key").alias("high_key"),
            F.min("tie").alias("low_tie"),
            F.max("tie").alias("high_tie"),
        )
    )
    ranges, rows_before, size_before = [], 0, 0
    for stats in sorted(range_stats.collect()):
        ranges.append(_Range(stats.number, stats, rows_before, size_before))
        rows_before = rows_before + stats.rows
        size_before = size_before + stats.size
    return ranges


def _sample_ranges(
    key_sizes: DataFrame, splitters: list[_Position], part_counts: dict[_Range, int]
) -> dict[int, list]:
    """Sample positions in each oversized range in proportion to row size, weighting each by the size it represents."""
    sampling_rates = np.zeros(len(splitters) + 1)
    for key_range, part_count in part_counts.items():
        sampling_rates[key_range.number] = (
            part_count * _SAMPLES_PER_PART / key_range.measures.size
        )
    range_info = _lookup_range(
        key_sizes.sparkSession,
        splitters,
        F.col("key"),
        F.col("tie"),
        rate=sampling_rates,
    )
    with_range = key_sizes.withColumn("place", range_info)
    uniform_hash = F.pmod(
        F.xxhash64("key", "tie", F.lit(len(splitters))), F.lit(1 << 52)
    ) / (1 << 52)
    samples = defaultdict(list)
    for key, tie, size, range_info in (
        with_range.filter(uniform_hash < F.col("size") * F.col("place.rate"))
        .distinct()
        .collect()
    ):
        samples[range_info.number].append(
            (_make_position(key, tie), max(size, 1 / range_info.rate))
        )
    return samples


def _choose_splitters(
    key_range: _Range, sample: list[tuple[_Position, float]], part_count: int
) -> set[_Position]:
    """Choose splitters at the sample's weighted quantiles, aligned to key boundaries unless the range has one key."""
    # This splitter divides the range regardless of the sample, which guarantees progress.
    fallback_splitter = _make_position(
        key_range.measures.high_key,
        key_range.measures.high_tie if key_range.has_one_key else -inf,
    )
    if not sample:
        return {fallback_splitter}
    positions, weights = zip(*sorted(sample), strict=True)
    cumulative_weights = np.cumsum(weights)
    quantiles = [
        positions[i]
        for i in np.searchsorted(
            cumulative_weights,
            cumulative_weights[-1] * np.arange(1, part_count) / part_count,
        )
    ]
    if key_range.has_one_key:
        return {fallback_splitter, *quantiles}
    keys = [key for _, key, _ in quantiles]
    # Isolate each hot key (one that spans two quantiles) in its own range.
    hot_keys = {
        key for key, next_key in zip(keys, keys[1:], strict=False) if key == next_key
    }
    return {
        fallback_splitter,
        *(_make_position(key, -inf) for key in keys),
        *(_make_position(key, inf) for key in hot_keys),
    }


def _lookup_range(
    spark: SparkSession,
    splitters: list[_Position],
    key: Column,
    tie: Column,
    **by_range: np.ndarray,
) -> Column:
    """Return a struct column with each row's range ``number`` and that range's value from each ``by_range`` array."""
    ship_package(spark)
    broadcast_lookup = spark.sparkContext.broadcast((splitters, by_range))

    def find_ranges(keys: pa.Array, ties: pa.Array) -> pa.Array:
        boundaries, lookup_tables = broadcast_lookup.value
        positions = map(_make_position, keys.to_pylist(), ties.to_numpy().tolist())
        range_numbers = np.array(
            [bisect_right(boundaries, position) for position in positions], np.int32
        )
        entries = (table[range_numbers] for table in lookup_tables.values())
        return pa.StructArray.from_arrays(
            [range_numbers, *entries], ["number", *lookup_tables]
        )

    schema = ", ".join(["number int", *(f"{name} double" for name in by_range)])
    return F.arrow_udf(find_ranges, schema).asNondeterministic()(key, tie)


def _make_position(key: int | str | None, tie: float) -> _Position:
    return key is not None, key, tie
