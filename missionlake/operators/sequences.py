"""Skew-tolerant running aggregates over ordered groups.

A window partitioned by launchpad sorts all launches of the busiest pad in one task. Here the rows of a
hot key are range-partitioned into slices of roughly equal size, even if many share a timestamp. Windows
run within a slice, and one row of totals per slice is broadcast to combine the results. Other keys are not
split, and cost no more than a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from missionlake.operators.joins import (
    SAMPLES_PER_BUCKET,
    null_safe_join,
    key_hash,
    sample_for_skew,
)
from missionlake.runtime.scratch import materialize_with_count

Aggregate = Callable[[Column | str], Column]

# Functions that merge two partial results of an aggregate. All of them ignore nulls.
_MERGE_FUNCTIONS = {
    F.sum: lambda left, right: F.coalesce(left + right, left, right),
    F.min: F.least,
    F.max: F.greatest,
}
_JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over rows with the same key; see ``agg_preceding``, ``agg_following`` and ``agg_overall``."""

    aggregate: Aggregate
    value: Column | str
    direction: Callable[[str], Column] | None

    def over(
        self, value: Column | str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by)
        if self.direction:
            window = window.orderBy(*map(self.direction, order_by)).rowsBetween(
                Window.unboundedPreceding, -1
            )
        return self.aggregate(value).over(window)

    def merged(self, across_slices: Column, within_slice: Column) -> Column:
        merge = _MERGE_FUNCTIONS[self.aggregate] if self.direction else F.coalesce
        return merge(across_slices, within_slice)


class _LagAggregate(RunningAggregate):
    """The preceding maximum of a struct that starts with the sort columns, which is equivalent to ``lag``."""

    def over(
        self, value: Column | str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        return F.lag(value).over(Window.partitionBy(*partition_by).orderBy(*order_by))


def agg_preceding(aggregate: Aggregate, value: Column | str) -> RunningAggregate:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` to the preceding rows of a key; null if there are none."""
    return RunningAggregate(aggregate, value, F.asc)


def agg_following(aggregate: Aggregate, value: Column | str) -> RunningAggregate:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` to the following rows of a key; null if there are none."""
    return RunningAggregate(aggregate, value, F.desc)


def agg_overall(aggregate: Aggregate, value: Column | str) -> RunningAggregate:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` to all rows of a key."""
    return RunningAggregate(aggregate, value, None)


@dataclass(frozen=True)
class Sequences:
    """A DataFrame treated as one ordered sequence of rows per key."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_sliced: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        row_count: int | None = None,
    ) -> Sequences:
        """Build sequences, detecting hot keys eagerly. Ties in ``order_by`` share a slice, so they must be rare.

        The input is scanned several times, so it is materialized to scratch storage first. If it is cheap to
        scan, pass ``row_count`` (exact or an upper bound) to skip that step.
        """
        if row_count is None:
            df, row_count = materialize_with_count(df)
        sample = sample_for_skew(df, row_count)
        boundaries = (
            [] if sample is None else _sample_boundaries(sample, keys, order_by)
        )
        if not boundaries:
            return cls(df, keys, order_by)
        is_sliced = F.expr(key_hash(df, keys)).isin(
            {boundary.key_hash for boundary in boundaries}
        )
        boundary_array = F.from_json(
            F.lit(f"[{','.join(boundary.place for boundary in boundaries)}]"),
            f"array<{df.select(*keys, *order_by).schema.simpleString()}>",
            _JSON_TIMESTAMP_OPTIONS,
        )
        slice_id = F.when(
            is_sliced,
            _bisect(boundary_array, len(boundaries), F.struct(*keys, *order_by)),
        )
        return cls(df.withColumn("_slice", slice_id), keys, order_by, is_sliced)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def with_columns(self, **columns: Column) -> Sequences:
        """Add columns that depend only on the current row."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def with_previous(self, *columns: str, **aggs: RunningAggregate) -> Sequences:
        """Like ``with_running``, but also add ``previous``: the previous row's sort columns and ``columns``."""
        return self.with_running(
            previous=_LagAggregate(F.max, F.struct(*self._order, *columns), F.asc),
            **aggs,
        )

    def with_running(self, **aggs: RunningAggregate) -> Sequences:
        """Add a column for each ``agg_preceding``, ``agg_following`` or ``agg_overall`` aggregate."""
        if self._is_sliced is None:
            return self.with_columns(
                **{
                    name: agg.over(agg.value, self._keys, self._order)
                    for name, agg in aggs.items()
                }
            )
        slice_keys = [*self._keys, "_slice"]
        carry_cols = {name: f"_handed_{name}" for name in aggs}
        # Safe to broadcast: there is one row per slice, and the sample size bounds the number of slices.
        cross_slice_totals = (
            self._rows.filter(self._is_sliced)
            .groupBy(*slice_keys)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
            .select(
                *slice_keys,
                *(
                    agg.over(name, self._keys, ["_slice"]).alias(carry_cols[name])
                    for name, agg in aggs.items()
                ),
            )
        )
        columns = {
            name: agg.merged(
                F.col(carry_cols[name]), agg.over(agg.value, slice_keys, self._order)
            )
            for name, agg in aggs.items()
        }
        joined = null_safe_join(
            self._rows, F.broadcast(cross_slice_totals), slice_keys, "left"
        )
        return replace(
            self, _rows=joined.withColumns(columns).drop(*carry_cols.values())
        )


def _sample_boundaries(
    sample: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[Row]:
    """Collect the sorted slice start boundaries: ``key_hash``, and the key and sort values as JSON in ``place``."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    boundary_json = F.to_json(F.struct(*keys, *order_by), _JSON_TIMESTAMP_OPTIONS)
    return (
        sample.withColumn("_rank", rank)
        .filter(F.col("_rank") % SAMPLES_PER_BUCKET == 0)
        .coalesce(1)
        .sortWithinPartitions(*keys, *order_by)
        .select(
            F.expr(key_hash(sample, keys)).alias("key_hash"),
            boundary_json.alias("place"),
        )
        .collect()
    )


def _bisect(boundaries: Column, length: int, value: Column) -> Column:
    """Count the sorted boundaries that are less than or equal to ``value``, using binary search."""
    steps = F.array(*(F.lit(1 << bit) for bit in reversed(range(length.bit_length()))))
    return F.aggregate(
        steps,
        F.lit(0),
        lambda acc, step: F.when(
            value >= F.get(boundaries, acc + step - 1), acc + step
        ).otherwise(acc),
    )
