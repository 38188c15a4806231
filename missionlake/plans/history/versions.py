"""Analyses of launch version history, which the write-once store does not retain.

The number of versions per launch is unbounded, so version sequences are also range-partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from missionlake.functions.instants import (
    elapsed,
    parse_timestamp,
    instant_sql,
    utc_month,
)
from missionlake.operators.keyed import last_per_key
from missionlake.operators.sequences import Sequences, agg_preceding, agg_following
from missionlake.runtime.scratch import scratch_path
from missionlake.sources import inputs
from missionlake.sources.inputs import VERSION_ORDER
from missionlake.sources.tables import PublishedTable

_STATE_COLUMNS = ("launch_name", "launchpad", "date_utc", "upcoming", "success")


def build_state_history(records: DataFrame) -> DataFrame:
    """Collapse identical consecutive versions into SCD Type 2 states, each valid until the next begins."""
    versions = records.select(
        "launch_id", *VERSION_ORDER, F.struct(*_STATE_COLUMNS).alias("state")
    )
    sequences = (
        _with_previous_version(versions, "state")
        .with_columns(starts=F.expr("int(NOT state <=> previous.state)"))
        .with_running(
            states=agg_preceding(F.sum, "starts"),
            valid_to=agg_following(F.min, F.expr("IF(starts = 1, received_at, NULL)")),
        )
    )
    return (
        sequences.rows.withColumn(
            "state_no", F.expr("int(coalesce(states, 0) + starts)")
        )
        .groupBy(
            "launch_id",
            "state_no",
            *(F.col(f"state.{name}").alias(name) for name in _STATE_COLUMNS),
        )
        .agg(
            F.min("received_at").alias("valid_from"),
            F.min("valid_to").alias("valid_to"),
            F.count("*").alias("versions"),
        )
    )


def compute_schedule_slips(records: DataFrame) -> DataFrame:
    """Summarize how each launch's planned date changed before it first flew. Unparseable dates are ignored."""
    versions = records.select(
        "launch_id",
        *VERSION_ORDER,
        "upcoming",
        parse_timestamp("date_utc").alias("time"),
    )
    sequences = _with_previous_version(
        versions.dropna(subset=["upcoming", "time"]), "time"
    ).with_running(has_flown=agg_preceding(F.max, ~F.col("upcoming")))
    planned_version = F.when(F.col("upcoming"), F.struct(*VERSION_ORDER, "time"))
    return (
        sequences.rows.filter("has_flown IS NOT TRUE")
        .groupBy("launch_id")
        .agg(
            F.count_if("upcoming").alias("plans"),
            F.min(planned_version).time.alias("first_planned"),
            F.max(planned_version).time.alias("last_planned"),
            F.expr("count_if(upcoming AND time > previous.time)").alias(
                "postponements"
            ),
            F.expr("max(IF(upcoming, NULL, time))").alias("actual_time"),
        )
        .filter("plans > 0")
        .withColumn("slip_seconds", elapsed("first_planned", "actual_time"))
    )


def _with_previous_version(versions: DataFrame, value_column: str) -> Sequences:
    """Add ``previous`` to each version. Deduplicate first, as range partitioning cannot split identical rows."""
    return Sequences.of(
        versions.distinct(), ["launch_id"], VERSION_ORDER
    ).with_previous(value_column)


def compute_monthly_backlog(records: DataFrame) -> DataFrame:
    """Count each launchpad's upcoming and overdue launches as of the first of each month.

    Only a launch's latest version in each month matters, so window partitions hold at most one row per month.
    Instead of being repeated for every month it spans, a state emits a +1 delta at its start and -1 at its end.
    """
    versions = records.select(
        "launch_id",
        *VERSION_ORDER,
        "launchpad",
        "upcoming",
        "date_utc",
        F.add_months(utc_month("received_at"), 1).alias("begins"),
    )
    default_end_month = records.agg(
        F.add_months(utc_month("max(received_at)"), 2)
    ).scalar()
    states = (
        last_per_key(versions, ["launch_id", "begins"], VERSION_ORDER)
        .withColumn(
            "ends",
            F.lead("begins").over(Window.partitionBy("launch_id").orderBy("begins")),
        )
        .filter("upcoming")
        .withColumns(
            {
                "ends": F.coalesce("ends", default_end_month),
                "due": F.add_months(utc_month(instant_sql("date_utc")), 1),
            }
        )
    )
    deltas = (
        states.selectExpr(
            "launchpad",
            """stack(3, begins, 1, 0,
                        greatest(begins, least(due, ends)), 0, 1,
                        ends, -1, -1) AS (since, upcoming, overdue)""",
        )
        .groupBy("launchpad", "since")
        .agg(F.sum("upcoming").alias("upcoming"), F.sum("overdue").alias("overdue"))
    )
    launchpad_window = Window.partitionBy("launchpad").orderBy("since")
    running_totals = deltas.select(
        "launchpad",
        "since",
        F.add_months(F.lead("since").over(launchpad_window), -1).alias("until"),
        F.sum("upcoming").over(launchpad_window).alias("upcoming_launches"),
        F.sum("overdue").over(launchpad_window).alias("overdue_launches"),
    )
    return (
        running_totals.filter("upcoming_launches > 0")
        .selectExpr(
            "*", "explode(sequence(0, int(months_between(until, since)))) AS month"
        )
        .selectExpr(
            "add_months(since, month) AS as_of",
            "launchpad",
            "upcoming_launches",
            "overdue_launches",
        )
    )


def launch_version_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write and return each launch's states with their validity intervals."""
    states = build_state_history(inputs.launch_records(spark, data_dir))
    table = PublishedTable(spark, out or scratch_path(spark, "states"), states.schema)
    table.replace(states)
    return table.read()


def launch_schedule_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each launch's slip from its first announced date and its number of postponements."""
    return compute_schedule_slips(inputs.launch_records(spark, data_dir))


def upcoming_backlog_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each launchpad's backlog of upcoming launches at the start of every month."""
    return compute_monthly_backlog(inputs.launch_records(spark, data_dir))
