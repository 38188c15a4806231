"""Launch sequences per launchpad. The key is skewed: one launchpad may have a third of all launches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.functions.instants import MICROS_PER_DAY, MICROS_PER_SECOND, elapsed
from missionlake.operators.intervals import find_overlaps, trailing_sums
from missionlake.operators.sequences import Sequences, agg_preceding
from missionlake.sources import inputs
from missionlake.sources.launches import select_dated_launches

# Cap launch windows to avoid overflow; this length already extends past every parseable date.
_MAX_WINDOW_SECONDS = 10**12


def compute_turnarounds(launches: DataFrame) -> DataFrame:
    """Return each launch's predecessor on its launchpad, the turnaround time, and whether it is the fastest so far."""
    sequences = (
        Sequences.of(
            select_dated_launches(launches, "id", "launchpad"),
            ["launchpad"],
            ["launch_time", "id"],
        )
        .with_previous(ahead=agg_preceding(F.sum, F.lit(1)))
        .with_columns(turnaround_seconds=elapsed("previous.launch_time", "launch_time"))
        .with_running(record=agg_preceding(F.min, "turnaround_seconds"))
    )
    return sequences.rows.selectExpr(
        "id",
        "launchpad",
        "launch_time",
        "coalesce(ahead, 0) + 1 AS pad_launch_no",
        "previous.id AS previous_id",
        "turnaround_seconds",
        "coalesce(turnaround_seconds < record, turnaround_seconds IS NOT NULL) AS is_record",
    )


def compute_rolling_activity(launches: DataFrame, days: int = 30) -> DataFrame:
    """Sum launches, successes and mass per launchpad over the ``days`` up to and including each launch."""
    metric_exprs = {
        f"launches_{days}d": "1",
        f"successes_{days}d": "IF(success, 1, 0)",
        f"mass_{days}d_kg": "coalesce(total_mass_kg, 0D)",
    }
    metrics = select_dated_launches(
        launches, "id", "launchpad", "success", "total_mass_kg"
    ).selectExpr(
        "id",
        "launchpad",
        "unix_micros(launch_time) AS time",
        *(f"{expr} AS {name}" for name, expr in metric_exprs.items()),
    )
    rolling_sums = trailing_sums(
        metrics, "launchpad", days * MICROS_PER_DAY, list(metric_exprs)
    )
    return rolling_sums.selectExpr(
        "id", "launchpad", "timestamp_micros(time) AS launch_time", *metric_exprs
    )


def find_window_conflicts(launches: DataFrame) -> DataFrame:
    """Return launches whose launch window overlaps another on the same launchpad, endpoints included."""
    intervals = select_dated_launches(
        launches, "id", "launchpad", "window_seconds"
    ).selectExpr(
        "id",
        "launchpad",
        "unix_micros(launch_time) AS start",
        f"start + least(greatest(window_seconds, 0), {_MAX_WINDOW_SECONDS}) * {MICROS_PER_SECOND} AS `end`",
    )
    return find_overlaps(intervals, "launchpad").selectExpr(
        "id",
        "launchpad",
        "timestamp_micros(start) AS launch_time",
        "others AS conflicts",
        "first_other AS first_other_id",
    )


def launchpad_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time since the previous launch from the same launchpad, flagging each new fastest turnaround."""
    return compute_turnarounds(inputs.raw_launches(spark, data_dir))


def launchpad_rolling_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 30-day launchpad activity as of each launch."""
    return compute_rolling_activity(inputs.raw_launches(spark, data_dir))


def launch_window_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return launches whose windows overlap on the same launchpad."""
    return find_window_conflicts(inputs.raw_launches(spark, data_dir))
