"""Streaming job that matches launch announcements to their flight reports.

A stream-stream join would pair every announcement of a launch with every report of it in a single task,
and buffer unmatched rows until the watermark passes. Instead, each micro-batch is sorted together with
the pending rows, and each announcement is matched to the next report in that order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from missionlake.functions.instants import (
    MICROS_PER_DAY,
    elapsed,
    timestamp_from_micros,
)
from missionlake.operators.sequences import Sequences, agg_following
from missionlake.runtime.scratch import scratch_path
from missionlake.sources import inputs
from missionlake.sources.tables import AppendTable, SnapshotTable
from missionlake.streaming.runner import (
    Trigger,
    assign_ordered_batches,
    replay,
    start_foreach_batch,
)

_VERSION_COLUMNS = ("record_id", "launch_id", "received_at", "upcoming")
_OUTCOME_SCHEMA = "record_id bigint, launch_id string, status string, flown_record_id bigint, wait_seconds bigint"


def _get_outcome_tables(
    spark: SparkSession, output_dir: str
) -> tuple[AppendTable, SnapshotTable]:
    finalized_table = AppendTable(spark, f"{output_dir}/settled", _OUTCOME_SCHEMA)
    pending_table = SnapshotTable(
        spark,
        f"{output_dir}/open",
        f"{_OUTCOME_SCHEMA}, received_at timestamp_ltz, upcoming boolean",
    )
    return finalized_table, pending_table


def start_flight_matching(
    records: DataFrame, output_dir: str, timeout_days: int = 60, trigger: Trigger = None
) -> StreamingQuery:
    """Match each announcement to the first flown version of its launch received within ``timeout_days``.

    Versions must arrive in ``received_at`` order; the maximum seen so far is the current event time. An outcome
    is finalized once event time passes its report or its deadline. Until then the announcement stays pending,
    as does every version at the current event time, since the next batch may contain the same timestamp.
    """
    finalized_table, pending_table = _get_outcome_tables(
        records.sparkSession, output_dir
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        if pending_table.has_commit(batch_id):
            return
        versions = (
            pending_table.read(before=batch_id)
            .select(*_VERSION_COLUMNS)
            .union(batch_df)
        )
        max_event_time = timestamp_from_micros(
            versions.agg(F.unix_micros(F.max("received_at"))).first()[0]
        )
        outcomes = _match_announcements(
            versions.distinct(), max_event_time, timeout_days
        )
        if not finalized_table.has_commit(batch_id):
            finalized_table.append(
                outcomes.filter("upcoming AND NOT is_open"), batch_id
            )
        pending_table.replace(outcomes.filter("is_open"), batch_id)
        finalized_table.tidy()

    return start_foreach_batch(
        records.select(*_VERSION_COLUMNS), output_dir, match_batch, trigger
    )


def _match_announcements(
    versions: DataFrame, max_event_time: Column, timeout_days: int
) -> DataFrame:
    is_report = F.expr("upcoming IS FALSE")
    sequences = Sequences.of(
        versions.withColumn("is_report", is_report),
        ["launch_id"],
        ["received_at", "is_report", "record_id"],
    ).with_running(
        report=agg_following(F.min, F.when(is_report, F.struct(*inputs.VERSION_ORDER)))
    )
    deadline = F.timestamp_micros(
        F.unix_micros("received_at") + timeout_days * MICROS_PER_DAY
    )
    matched = sequences.rows.withColumn(
        "report", F.when(F.col("report.received_at") <= deadline, F.col("report"))
    )
    decided_at = F.when(
        F.col("upcoming"), F.coalesce("report.received_at", deadline)
    ).otherwise(F.col("received_at"))
    return matched.withColumns(
        {
            "status": F.when(F.isnotnull("report"), "flown")
            .when(max_event_time > deadline, "overdue")
            .otherwise("waiting"),
            "flown_record_id": F.col("report.record_id"),
            "wait_seconds": elapsed("received_at", "report.received_at"),
            "is_open": decided_at >= max_event_time,
        }
    )


def read_announcement_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read every processed announcement with its status: flown, overdue or waiting."""
    finalized_table, pending_table = _get_outcome_tables(spark, output_dir)
    next_batch_id = pending_table.next_commit()
    pending_outcomes = (
        pending_table.read(before=next_batch_id)
        .filter("upcoming")
        .select(*finalized_table.schema.names)
    )
    return finalized_table.read(before=next_batch_id).union(pending_outcomes)


def stream_announcement_to_flight(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Match each announcement to a flight report received within 60 days, or mark it overdue or waiting."""
    output_dir = out or scratch_path(spark, "announcement-stream")
    records = inputs.launch_records(spark, data_dir).select(*_VERSION_COLUMNS)
    batch_id_col = assign_ordered_batches(
        records, "unix_micros(received_at)", "record_id"
    )
    replay(
        records,
        batch_id_col,
        output_dir,
        lambda stream: start_flight_matching(stream, output_dir),
    )
    return read_announcement_outcomes(spark, output_dir)
