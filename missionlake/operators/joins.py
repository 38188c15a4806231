"""Null-safe joins and salted joins for skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A hot key is split into salt buckets of at least this many rows.
ROWS_PER_PART = 20_000
# Bucket size scales with the data, so the total bucket count across all hot keys never greatly exceeds this.
MAX_SALT_BUCKETS = 16_384
# Hot keys are detected from a sample with about this many rows per bucket.
SAMPLES_PER_BUCKET = 20


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def key_hash(rows: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that hashes the keys, cast to their types in ``rows`` so the hash is consistent across tables."""
    cast_exprs = (
        f"CAST({key} AS {rows.schema[key].dataType.simpleString()})" for key in keys
    )
    return f"xxhash64({', '.join(['0', *cast_exprs])})"


def sample_for_skew(
    rows: DataFrame, row_count: int, rows_per_bucket: int | None = None
) -> DataFrame | None:
    """Return a bounded-size sample for detecting hot keys, or None if all rows fit in one bucket.

    The sample only affects how work is partitioned. Every row is still processed.
    """
    rows_per_bucket = max(
        min(rows_per_bucket or ROWS_PER_PART, ROWS_PER_PART),
        row_count / MAX_SALT_BUCKETS,
    )
    if row_count <= rows_per_bucket:
        return None
    return rows.sample(min(SAMPLES_PER_BUCKET / rows_per_bucket, 1.0), seed=0)


class SaltedRows:
    """The skewed side of a salted join, which distributes the rows of each hot key across many tasks.

    Hot-key rows are assigned to salt buckets by hashing the ``spread_by`` columns, which should distinguish them.
    Matching rows on the other side are replicated per bucket. Other keys join unsalted, and nothing is broadcast.
    ``rows`` is sampled once, on construction, so it should be cheap to read; ``row_count`` may be an upper bound.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        spread_by: Sequence[str],
        row_count: int,
        rows_per_bucket: int | None = None,
    ) -> None:
        self._rows = rows
        self._keys = keys
        self._spread_by = spread_by
        sample = sample_for_skew(rows, row_count, rows_per_bucket)
        self._parts = (
            None
            if sample is None
            else _salt_bucket_count_sql(sample, key_hash(rows, keys))
        )

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``table`` with ``null_safe_join``, salting any hot keys. ``how`` must be inner or left."""
        if self._parts is None:
            return null_safe_join(self._rows, table, self._keys, how)
        salt_sql = f"int(pmod(xxhash64({', '.join(self._spread_by)}), {self._parts}))"
        salted_df = self._rows.selectExpr("*", f"{salt_sql} AS _part")
        replicated_df = table.selectExpr(
            "*", f"explode(sequence(0, {self._parts} - 1)) AS _part"
        )
        return null_safe_join(
            salted_df, replicated_df, [*self._keys, "_part"], how
        ).drop("_part")


def _salt_bucket_count_sql(sample: DataFrame, hash_sql: str) -> str | None:
    """Return SQL for the salt bucket count of a row's key, or None if no sampled key needs more than one bucket."""
    bucket_counts = sample.groupBy(F.expr(hash_sql)).agg(
        F.ceil(F.count("*") / SAMPLES_PER_BUCKET).alias("parts")
    )
    hot_keys = dict(bucket_counts.filter("parts > 1").collect())
    if not hot_keys:
        return None
    hashes = ", ".join(f"{value}L" for value in hot_keys)
    lookup_sql = f"map_from_arrays(array({hashes}), array({', '.join(map(str, hot_keys.values()))}))"
    return f"IF({hash_sql} IN ({hashes}), {lookup_sql}[{hash_sql}], 1)"
