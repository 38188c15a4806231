"""Interval overlaps and trailing window sums, computed without pairwise self-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missionlake.operators.joins import SaltedRows
from missionlake.operators.sequences import Sequences, agg_preceding
from missionlake.runtime.scratch import (
    materialize_with_count,
    materialized,
    materialize_with_metrics,
)


def trailing_sums(
    df: DataFrame, key: str, window_length: int, value_cols: Sequence[str]
) -> DataFrame:
    """For each row, sum ``value_cols`` over the rows with the same key in ``(time - window_length, time]``.

    ``df`` has a unique ``id`` and an integer ``time``; both are returned with the key and the sums.

    Time is split into blocks of ``window_length``, so each window is the head of one block plus the
    tail of the previous block. Both are running sums. Nothing is subtracted, so one very large value
    cannot cause rounding errors in later windows.
    """
    df, row_count = materialize_with_count(df)
    typed_nulls_sql = ", ".join(f"IF(false, {column}, NULL)" for column in value_cols)
    # ``turn`` breaks ties so that rows at the same offset are included in head sums but excluded from tail sums.
    events = df.selectExpr(
        key,
        "id",
        "time",
        *value_cols,
        f"pmod(time, {window_length}) AS at",
        f"(time - at) DIV {window_length} AS block",
    ).selectExpr(
        key,
        "id",
        "time",
        f"""stack(4,
            block,     'head',  at, 0, false, {', '.join(value_cols)},
            block,     'head',  at, 1, true,  {typed_nulls_sql},
            block + 1, 'tail', -at, 1, false, {', '.join(value_cols)},
            block,     'tail', -at, 0, true,  {typed_nulls_sql}
        ) AS (block, side, at, turn, asks, {', '.join(value_cols)})""",
    )
    running_sums = Sequences.of(
        events, [key, "block", "side"], ["at", "turn", "id"], 4 * row_count
    ).with_running(
        **{f"_{column}": agg_preceding(F.sum, column) for column in value_cols}
    )
    partial_sums = running_sums.rows.filter("asks").groupBy("id", key, "time")
    return partial_sums.agg(
        *(F.sum(f"_{column}").alias(column) for column in value_cols)
    )


def find_overlaps(intervals: DataFrame, key: str) -> DataFrame:
    """Return the intervals that overlap at least one other interval with the same key.

    ``intervals`` has a unique ``id`` and inclusive integer bounds ``start`` and ``end``. The result has
    ``id``, the key, ``start``, the overlap count (``others``) and the lowest overlapping id (``first_other``).
    Runs in O(n log n) even if every interval overlaps every other.
    """
    ranked, metrics = materialize_with_metrics(
        _rank_and_count_overlaps(intervals, key),
        size=F.count("*"),
        widest=F.expr("max(reach - rank)"),
    )
    return _with_lowest_partner(
        ranked, key, metrics["size"], levels=(metrics["widest"] or 1).bit_length()
    )


def _rank_and_count_overlaps(intervals: DataFrame, key: str) -> DataFrame:
    """Rank the intervals by start and count their overlaps in one sweep-line pass over the endpoints.

    The later intervals that overlap an interval are those with ranks in ``(rank, reach]``.
    """
    intervals, row_count = materialize_with_count(intervals)
    endpoints = intervals.selectExpr(
        key, "id", "stack(2, start, 0, `end`, 1) AS (at, closes)"
    )
    running_counts = Sequences.of(
        endpoints, [key], ["at", "closes", "id"], 2 * row_count
    ).with_running(
        opened=agg_preceding(F.sum, 1 - F.col("closes")),
        closed=agg_preceding(F.sum, "closes"),
    )
    is_start = F.col("closes") == 0
    return (
        running_counts.rows.fillna(0, ["opened", "closed"])
        .groupBy("id", key)
        .agg(
            F.min("at").alias("start"),
            F.min("opened").alias("rank"),
            (F.max("opened") - 1).alias("reach"),
            (F.max("opened") - F.max(F.when(is_start, F.col("closed"))) - 1).alias(
                "others"
            ),
        )
        .filter("others > 0")
    )


def _with_lowest_partner(
    ranked: DataFrame, key: str, row_count: int, levels: int
) -> DataFrame:
    """Add each interval's lowest overlapping id, using only the minimum ids of blocks of 1, 2, 4, ... ranks.

    As in a segment tree, a rank is in one block per level, and a range of ranks is covered by at most two per level.
    """
    blocks = ranked.selectExpr(
        "*", f"explode(sequence(0, {levels - 1})) AS level"
    ).selectExpr(
        *ranked.columns,
        "level",
        "shiftright(rank, level) + 1 AS first_block",
        "shiftright(reach + 1, level) AS end_block",
    )
    # A block at the edge of a range is needed if its sibling, and therefore its parent, extends outside the range.
    memberships = blocks.selectExpr(
        *ranked.columns,
        "level",
        """stack(3,
            false, first_block - 1,
            true, IF(first_block < end_block AND first_block % 2 = 1, first_block, NULL),
            true, IF(first_block < end_block AND end_block % 2 = 1, end_block - 1, NULL)
        ) AS (covers, block)""",
    ).filter("block IS NOT NULL")
    block_keys = [key, "level", "block"]
    block_min_ids = materialized(
        memberships.groupBy(*block_keys)
        .agg(
            F.min(F.when(F.col("covers"), F.col("id"))).alias("lowest_covering"),
            F.min(F.when(~F.col("covers"), F.col("id"))).alias("lowest_inside"),
        )
        .dropna(subset=["lowest_covering", "lowest_inside"])
    )
    return (
        SaltedRows(
            memberships, block_keys, spread_by=["id"], row_count=3 * levels * row_count
        )
        .join(block_min_ids)
        .groupBy("id", key, "start", "others")
        .agg(
            F.expr("min(IF(covers, lowest_inside, lowest_covering))").alias(
                "first_other"
            )
        )
    )
