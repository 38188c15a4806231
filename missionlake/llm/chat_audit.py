"""Audit chat examples to verify that they contain every turn and train on every reply exactly once."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missionlake.llm import chat
from missionlake.llm.tasks import Columns, map_partitions

_DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def compute_digests(examples: DataFrame) -> DataFrame:
    """Compute one digest row per conversation from ``build_prefix_examples`` output built with ``keep_unanswered``.

    Returns ``conv_id``; ``n_turns`` and ``turns_sha256``, over each turn's role and text, both newline-terminated;
    ``loss_chars`` and ``loss_sha256``, over all text covered by the loss masks; and ``formatted_chars``, the total
    length of all examples including their full context.

    SHA-256 has no partial aggregation, so the segments of a conversation are streamed through one task in order.
    """
    unsegmented_digests = _summarize_segments(
        examples.filter("segment_no IS NULL")
    ).selectExpr(
        "conv_id",
        "n_turns",
        "sha2(spoken, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
    )
    segments = _summarize_segments(examples.filter("segment_no IS NOT NULL"))
    sorted_segments = segments.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment_no"
    )
    schema = f"conv_id {dict(examples.dtypes)['conv_id']}, {_DIGEST_SCHEMA}"
    return unsegmented_digests.unionByName(
        map_partitions(sorted_segments, _hash_conversations, schema)
    )


def _summarize_segments(examples: DataFrame) -> DataFrame:
    """Aggregate each segment's turns (``spoken``), loss text (``trained``) and example sizes."""
    parsed = examples.withColumn(
        "turns", F.when(F.col("ends_segment"), chat.parse_turns(F.col("text")))
    )
    extracted = parsed.select(
        "conv_id",
        "segment_no",
        "example_no",
        F.array_size("turns").cast("bigint").alias("n_turns"),
        F.expr(
            r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
        ).alias("spoken"),
        F.struct("example_no", chat.extract_loss_text().alias("text")).alias("trained"),
        F.length("text").alias("length"),
    )
    return extracted.groupBy("conv_id", "segment_no").agg(
        F.max("n_turns").alias("n_turns"),
        F.max("spoken").alias("spoken"),
        F.array_join(F.sort_array(F.collect_list("trained"))["text"], "").alias(
            "trained"
        ),
        F.count("example_no").alias("examples"),
        F.max("length").alias("segment_chars"),
        F.sum(F.expr("IF(example_no IS NULL, 0, length)")).alias("formatted_chars"),
    )


def _hash_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for conv_id, segments in groupby(rows, itemgetter("conv_id")):
        turns_hash = sha256()
        loss_hash = sha256()
        counts = Counter()
        context_chars = 0
        for segment in segments:
            turns_hash.update(segment["spoken"].encode())
            loss_hash.update(segment["trained"].encode())
            counts["n_turns"] += segment["n_turns"]
            counts["loss_chars"] += len(segment["trained"])
            counts["formatted_chars"] += (
                segment["formatted_chars"] + segment["examples"] * context_chars
            )
            context_chars += segment["segment_chars"]
        row = {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **counts,
        }
        yield {name: [value] for name, value in row.items()}
