"""Streaming aggregations of launchpad activity: weekly launch counts and busy periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from missionlake.functions.instants import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    parse_timestamp,
    period_index,
    utc_week,
)
from missionlake.runtime.scratch import scratch_path
from missionlake.sources import inputs
from missionlake.sources.launches import select_dated_launches
from missionlake.sources.tables import AppendTable, PublishedTable
from missionlake.streaming.runner import (
    Trigger,
    discard,
    assign_ordered_batches,
    replay,
    start_foreach_batch,
)

_REPORT_COLUMNS = ("record_id", "launch_id", "launchpad", "received_at", "date_utc")


def get_weekly_launches_table(spark: SparkSession, output_dir: str) -> PublishedTable:
    """Return the output table of ``start_weekly_counts``."""
    schema = "launchpad string, week_start date, launches bigint, late_versions bigint"
    return PublishedTable(spark, f"{output_dir}/weeks", schema)


def late_versions(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the side output table for reports that arrived too late to be counted."""
    schema = """
        record_id bigint, launch_id string, launchpad string, received_at timestamp_ltz, date_utc string,
        week_start date"""
    return AppendTable(spark, f"{output_dir}/late_versions", schema)


def start_weekly_counts(
    records: DataFrame, output_dir: str, grace_days: int = 7, trigger: Trigger = None
) -> StreamingQuery:
    """Count distinct launches per launchpad and launch week, routing late reports to a side output table.

    Lateness depends only on a report's launch time and ``received_at``. A watermark would make it depend on
    batch boundaries and would drop late reports. Each batch is deduplicated only against the weeks it affects.
    """
    spark = records.sparkSession
    weekly_table = get_weekly_launches_table(spark, output_dir)
    late_table = late_versions(spark, output_dir)
    counted_table = AppendTable(
        spark,
        f"{output_dir}/counted",
        "week_start date, launchpad string, launch_id string",
    )

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        if weekly_table.has_commit(batch_id):
            return
        if not late_table.has_commit(batch_id):
            late_table.append_absent(
                batch_df.filter("is_late"), ["week_start", "record_id"], number=batch_id
            )
        if not counted_table.has_commit(batch_id):
            key_columns = counted_table.schema.names
            counted_table.append_absent(
                batch_df.filter("NOT is_late").select(*key_columns),
                key_columns,
                number=batch_id,
            )
        partial_counts = (
            weekly_table.read(before=batch_id)
            .union(
                counted_table.read(since=batch_id).selectExpr(
                    "launchpad", "week_start", "1", "0"
                )
            )
            .union(
                late_table.read(since=batch_id).selectExpr(
                    "launchpad", "week_start", "0", "1"
                )
            )
        )
        sums = (F.sum(name).alias(name) for name in ("launches", "late_versions"))
        weekly_table.replace(
            partial_counts.groupBy("launchpad", "week_start").agg(*sums), batch_id
        )
        for table in (late_table, counted_table):
            table.tidy(["week_start"])

    lag_micros = F.unix_micros("received_at") - F.unix_micros("launch_time")
    reports = (
        records.filter("NOT upcoming")
        .withColumn("launch_time", parse_timestamp("date_utc"))
        .filter("launch_time IS NOT NULL")
        .select(
            *_REPORT_COLUMNS,
            utc_week("launch_time").alias("week_start"),
            (lag_micros > grace_days * MICROS_PER_DAY).alias("is_late"),
        )
    )
    return start_foreach_batch(reports, output_dir, update_counts, trigger)


def get_busy_periods_table(spark: SparkSession, output_dir: str) -> PublishedTable:
    """Return the output table of ``start_busy_periods``."""
    schema = """
        launchpad string, started_at timestamp_ltz, ended_at timestamp_ltz, launches bigint, total_mass_kg double"""
    return PublishedTable(spark, f"{output_dir}/periods", schema)


def start_busy_periods(
    launches: DataFrame,
    output_dir: str,
    max_gap_hours: int = 48,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Sessionize each launchpad's launches into busy periods with no gap longer than ``max_gap_hours``.

    Time buckets are as wide as the maximum gap, so all launches in a bucket belong to one period. State is
    one row per launchpad and bucket, regardless of the number of launches. Late launches are never dropped:
    one that bridges a gap merges the adjacent periods when they are next recomputed from the buckets.
    """
    table = get_busy_periods_table(launches.sparkSession, output_dir)
    max_gap_micros = max_gap_hours * MICROS_PER_HOUR
    buckets = (
        select_dated_launches(launches, "launchpad", "total_mass_kg")
        .selectExpr(
            "*",
            "launch_time AS started_at",
            "launch_time AS ended_at",
            "1L AS launches",
        )
        .groupBy("launchpad", period_index("launch_time", max_gap_micros).alias("cell"))
        .agg(*_period_aggregates())
    )

    def publish_periods(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_commit(batch_id):
            discard(batch_df)
            return
        window = Window.partitionBy("launchpad").orderBy("cell")
        gap = F.unix_micros("started_at") - F.unix_micros(
            F.lag("ended_at").over(window)
        )
        sessionized = batch_df.withColumn("gap", gap).withColumn(
            "period", F.count_if(F.col("gap") > max_gap_micros).over(window)
        )
        table.replace(
            sessionized.groupBy("launchpad", "period").agg(*_period_aggregates()),
            batch_id,
        )

    return start_foreach_batch(
        buckets, output_dir, publish_periods, trigger, output_mode="complete"
    )


def _period_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("launches").alias("launches"),
        F.expr("sum(coalesce(total_mass_kg, 0D))").alias("total_mass_kg"),
    ]


def stream_launchpad_weekly_launches(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count launches per launchpad and launch week as reports arrive, tracking those over a week late separately."""
    output_dir = out or scratch_path(spark, "weekly-stream")
    records = inputs.launch_records(spark, data_dir).select(
        *_REPORT_COLUMNS, "upcoming"
    )
    batch_id_col = assign_ordered_batches(
        records, "unix_micros(received_at)", "record_id"
    )
    replay(
        records,
        batch_id_col,
        output_dir,
        lambda stream: start_weekly_counts(stream, output_dir),
    )
    return get_weekly_launches_table(spark, output_dir).read()


def stream_launchpad_busy_periods(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Stream launches in ingestion order and return each launchpad's busy periods, split at gaps over two days."""
    output_dir = out or scratch_path(spark, "period-stream")
    launches = inputs.raw_launches(spark, data_dir)
    batch_id_col = assign_ordered_batches(
        launches, "unix_micros(ingested_at)", "xxhash64(id)"
    )
    replay(
        launches,
        batch_id_col,
        output_dir,
        lambda stream: start_busy_periods(stream, output_dir),
    )
    return get_busy_periods_table(spark, output_dir).read()
