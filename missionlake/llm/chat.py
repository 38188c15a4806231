"""Build training examples from conversations: one per assistant turn, with all preceding turns as context.

A turn is serialized as ``<|im_start|>role\\ntext<|im_end|>\\n``. Text is escaped by adding a backslash after every
``<`` that is followed by zero or more backslashes and a ``|``. Escaped text therefore never contains a control marker,
ordinary text is unchanged, and removing one backslash restores the original. Roles are URL-encoded.

Output size is quadratic in conversation length, so very long conversations are expanded across multiple tasks.
To save space, callers can request examples that share their context instead of duplicating it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from missionlake.operators.joins import SaltedRows, null_safe_join
from missionlake.runtime.scratch import materialize_with_count, materialized

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

TURNS_PER_SEGMENT = 64
# Target number of examples per chunk of a long conversation. Chunks are larger if there are too few tasks.
EXAMPLES_PER_PORTION = 500
# Maximum number of long-conversation ids to broadcast.
BROADCAST_IDS = 1 << 20


def build_prefix_examples(
    turns: DataFrame,
    keep_unanswered: bool = False,
    whole_turns: int = 2000,
    share_context: bool = False,
) -> DataFrame:
    """Build training examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns ``conv_id``, ``example_no`` (zero-based), ``n_turns``, ``text``, and the loss mask: the code point range
    ``[loss_start, loss_end)``, which covers only the last reply's text. Turns after the last reply have no training
    target. With ``keep_unanswered`` they end one additional example with an empty mask, so that the output contains
    every turn.

    Each text is a full example starting at the first turn, so a conversation must fit in one row, like its last example.
    It forms a single segment with a null ``segment_no``, and ``ends_segment`` flags the example with all its turns.
    ``whole_turns`` only affects parallelism: conversations with more turns than this are expanded by multiple tasks.

    With ``share_context``, every conversation is split into segments of ``TURNS_PER_SEGMENT`` turns and need not fit in
    one row. Each text then starts at the beginning of its segment, and the remaining context is in the ``ends_segment``
    rows of all earlier segments. If such a row is not itself an example, its ``example_no`` is null and its mask is
    empty. Use ``inline_shared_context`` to reconstruct the full examples.

    A null text or role is treated as empty. Null turn numbers sort last, and turns with duplicate numbers are all
    kept, ordered by role and then text. Rows with a null ``conv_id`` form one conversation. Other columns are ignored,
    and empty input produces no examples.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")),
    )
    if share_context:
        return _explode_prefixes(
            _build_segments(_number_segmented_turns(turns), keep_unanswered)
        )
    turn_counts = turns.groupBy("conv_id").agg(F.count("*").alias("all_turns"))
    long_convs, long_count = materialize_with_count(
        turn_counts.filter(F.col("all_turns") > whole_turns)
    )
    if not long_count:
        return _explode_prefixes(
            _build_segments(_number_unsegmented_turns(turns), keep_unanswered)
        )
    if long_count <= BROADCAST_IDS:
        joined = null_safe_join(turns, F.broadcast(long_convs), ["conv_id"], "left")
    else:
        joined = SaltedRows(turns, ["conv_id"], ["turn", "text"], turns.count()).join(
            long_convs, "left"
        )
    short_segments = _build_segments(
        _number_unsegmented_turns(joined.filter("all_turns IS NULL")), keep_unanswered
    )
    long_segments = _distribute_targets(
        _build_segments(
            _number_unsegmented_turns(joined.filter("all_turns IS NOT NULL")),
            keep_unanswered,
        )
    )
    return _explode_prefixes(short_segments).unionByName(
        _explode_prefixes(long_segments)
    )


def inline_shared_context(examples: DataFrame) -> DataFrame:
    """Prepend any shared context to each text from ``build_prefix_examples``. A conversation must fit in one row."""
    segment_ends = examples.filter("ends_segment AND segment_no IS NOT NULL").groupBy(
        "conv_id"
    )
    contexts = segment_ends.agg(
        F.sort_array(F.collect_list(F.struct("segment_no", "text")))["text"].alias(
            "segments"
        )
    )
    continuations = null_safe_join(
        examples.filter("segment_no > 0"), contexts, ["conv_id"]
    )
    context = F.array_join(F.slice("segments", 1, F.col("segment_no").cast("int")), "")
    shifted_mask = {
        name: F.col(name) + F.length(context) for name in ("loss_start", "loss_end")
    }
    inlined = continuations.withColumns(
        {"text": F.concat(context, "text"), **shifted_mask}
    ).drop("segments")
    full_examples = examples.filter("coalesce(segment_no, 0) = 0").unionByName(inlined)
    return full_examples.filter("example_no IS NOT NULL").drop(
        "segment_no", "ends_segment"
    )


def parse_turns(text: Column) -> Column:
    """Parse an example into an array of turns, each with its ``role`` and unescaped ``text``."""

    def parse_turn(serialized: Column) -> Column:
        parts = F.split(
            F.substring(serialized, len(TURN_START) + 1, 2**31 - 1), "\n", 2
        )
        return F.struct(
            F.url_decode(parts[0]).alias("role"),
            unescape_markers(parts[1]).alias("text"),
        )

    return F.transform(
        F.array_remove(F.split(text, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape_markers(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def _turn_order() -> list[Column]:
    return [F.col("turn").asc_nulls_last(), F.col("role"), F.col("text")]


def _numbered(turns: DataFrame, *keys: str) -> DataFrame:
    """Add the running counts ``n_turns`` and ``n_replies`` per key, including the current row."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*_turn_order())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counts = {
        "n_turns": F.count("*"),
        "n_replies": F.count_if(F.col("role") == "assistant"),
    }
    return turns.withColumns(
        {name: count.over(window) for name, count in counts.items()}
    )


def _number_unsegmented_turns(turns: DataFrame) -> DataFrame:
    """Number the turns, treating each conversation as a single segment."""
    return _numbered(turns, "conv_id").selectExpr(
        "*", "bigint(NULL) AS segment_no", "false AS goes_on"
    )


def _number_segmented_turns(turns: DataFrame) -> DataFrame:
    """Number the turns and add ``segment_no`` and ``goes_on``, which is true if more turns follow.

    Range partitioning distributes the turns regardless of their numbering. Each partition is counted separately, and
    only the partition totals are accumulated per conversation. Range boundaries are sampled, so the partitions are
    materialized before counting.
    """
    partitioned = turns.repartitionByRange("conv_id", *_turn_order())
    partitioned = materialized(
        partitioned.withColumn("range_no", F.spark_partition_id())
    )
    keys = ["conv_id", "range_no"]
    totals = partitioned.groupBy(*keys).agg(
        F.expr("count(*) AS turns"), F.expr("count_if(role = 'assistant') AS replies")
    )
    offset_template = (
        "sum({0}) OVER (PARTITION BY conv_id ORDER BY range_no) - {0} AS earlier_{0}"
    )
    total_turns_expr = "sum(turns) OVER (PARTITION BY conv_id) AS all_turns"
    offsets = totals.selectExpr(
        *keys,
        offset_template.format("turns"),
        offset_template.format("replies"),
        total_turns_expr,
    )
    numbered = _numbered(null_safe_join(partitioned, offsets, keys), *keys).withColumns(
        {
            f"n_{name}": F.col(f"n_{name}") + F.col(f"earlier_{name}")
            for name in ("turns", "replies")
        }
    )
    # A non-nullable segment_no lets Spark prune this branch when a query reads only unsegmented conversations.
    segment_no = f"coalesce((n_turns - 1) div {TURNS_PER_SEGMENT}, 0)"
    return numbered.selectExpr(
        "*", f"{segment_no} AS segment_no", "n_turns < all_turns AS goes_on"
    )


def _build_segments(numbered: DataFrame, keep_unanswered: bool) -> DataFrame:
    """Aggregate turns into one row per segment, with its ``transcript`` and the ``targets`` where its examples end."""
    segment_keys = ["conv_id", "segment_no"]
    serialized = numbered.withColumn("body", escape_markers(F.col("text"))).withColumn(
        "written",
        F.concat(
            F.lit(TURN_START),
            F.url_encode("role"),
            F.lit("\n"),
            "body",
            F.lit(TURN_END),
        ),
    )
    end_offset = (
        F.sum(F.length("written"))
        .over(Window.partitionBy(*segment_keys).orderBy("n_turns"))
        .cast("int")
    )
    reply_target = F.expr(
        "struct(n_turns, end, length(body) AS masked, n_replies - 1 AS example_no)"
    )
    final_target_fields = "max(n_turns) AS n_turns, max(end) AS end, 0 AS masked, IF(every(goes_on), NULL, max(n_replies))"
    segments = (
        serialized.withColumn("end", end_offset)
        .groupBy(*segment_keys)
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("n_turns", "written")))["written"],
                "",
            ).alias("transcript"),
            F.sort_array(
                F.collect_list(F.when(F.col("role") == "assistant", reply_target))
            ).alias("targets"),
            F.expr(f"struct({final_target_fields} AS example_no)").alias("whole"),
        )
    )
    is_answered = F.array_contains("targets.n_turns", F.col("whole.n_turns"))
    needs_final_target = ~is_answered & (
        F.isnull("whole.example_no") | F.lit(keep_unanswered)
    )
    targets = F.when(
        needs_final_target, F.array_append("targets", F.col("whole"))
    ).otherwise(F.col("targets"))
    return segments.withColumn("targets", targets)


def _distribute_targets(segments: DataFrame) -> DataFrame:
    """Replicate segments across tasks, assigning targets round-robin to balance the output size."""
    spark = segments.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    chunk_count_expr = f"least(array_size(targets) div {EXAMPLES_PER_PORTION} + 1, {num_partitions}) AS portions"
    replicated = segments.selectExpr("*", chunk_count_expr).selectExpr(
        "*", "explode(sequence(0, portions - 1)) AS portion"
    )
    assigned_targets = F.expr(
        "filter(targets, (target, place) -> place % portions = portion)"
    )
    # An explicit count stops Spark from coalescing these partitions, which are small until they are exploded.
    return replicated.withColumn("targets", assigned_targets).repartition(
        num_partitions
    )


def _explode_prefixes(segments: DataFrame) -> DataFrame:
    """Emit one row per target, containing the transcript prefix that ends at that target."""
    return segments.withColumn("target", F.explode("targets")).selectExpr(
        "conv_id",
        "target.example_no AS example_no",
        "target.n_turns AS n_turns",
        "segment_no",
        "target.n_turns = whole.n_turns AS ends_segment",
        "substring(transcript, 1, target.end) AS text",
        f"target.end - {len(TURN_END)} - target.masked AS loss_start",
        f"target.end - {len(TURN_END)} AS loss_end",
    )
