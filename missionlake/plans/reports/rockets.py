"""Rocket performance reports: delays, recoveries and failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.functions import json_values
from missionlake.operators.sequences import Sequences, agg_preceding, agg_following
from missionlake.sources import inputs
from missionlake.sources.launches import select_launch_columns

_PERCENTILES = (50, 90, 99)


def compute_delay_percentiles(launches: DataFrame) -> DataFrame:
    """Compute exact, interpolated percentiles of the positive launch delays for each rocket.

    Spark's ``percentile`` buffers all of a group's values in one task. To avoid that, this counts the
    values below and above each distinct delay and selects the two bounding each percentile by position.
    """
    delay_counts = (
        select_launch_columns(launches, "rocket", "launch_delay_seconds")
        .filter("launch_delay_seconds > 0")
        .groupBy("rocket", F.col("launch_delay_seconds").alias("delay"))
        .agg(F.count("*").alias("times"))
    )
    cumulative_counts = Sequences.of(delay_counts, ["rocket"], ["delay"]).with_running(
        below=agg_preceding(F.sum, "times"), above=agg_following(F.sum, "times")
    )
    return (
        cumulative_counts.rows.fillna(0, ["below", "above"])
        .withColumn("launches", F.expr("below + times + above"))
        .groupBy("rocket", "launches")
        .agg(
            *map(_interpolate_percentile, _PERCENTILES),
            F.max("delay").alias("max_seconds"),
        )
    )


def _interpolate_percentile(percent: int) -> Column:
    """Interpolate a percentile, scaling positions by 100 so rounding cannot affect which bounds are selected."""
    position = f"{percent} * (launches - 1)"
    lower = f"max(IF(100 * below <= {position}, delay, NULL))"
    upper = f"max(IF(100 * below < {position} + 100, delay, NULL))"
    return F.expr(f"{lower} + ({upper} - {lower}) * ({position} % 100) / 100D").alias(
        f"p{percent}_seconds"
    )


def summarize_recovery_success(launches: DataFrame) -> DataFrame:
    """Summarize core landing and fairing recovery attempts and outcomes by UTC year and landing type."""
    fields = (
        *("cores.landing_attempt", "cores.landing_type", "cores.landing_success"),
        *("fairings.recovery_attempt", "fairings.recovered"),
    )
    attempts = select_launch_columns(launches, "launch_year", *fields).selectExpr(
        "launch_year",
        """inline(array_append(
            transform(cores, c -> struct(
                'core' AS hardware, c.landing_type, c.landing_attempt AS attempted,
                c.landing_success AS outcome)),
            struct('fairings' AS hardware, string(NULL) AS landing_type,
                   fairings.recovery_attempt AS attempted, fairings.recovered AS outcome)))""",
    )
    return (
        attempts.filter("attempted")
        .groupBy("launch_year", "hardware", "landing_type")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("outcome").alias("recovered"),
            F.count_if(F.isnull("outcome")).alias("unknown_outcomes"),
        )
        .withColumn("recovery_rate", F.expr("recovered * 100D / attempts"))
    )


def summarize_failure_reasons(launches: DataFrame) -> DataFrame:
    """Summarize free-form failure entries by rocket and normalized (trimmed, lowercased) reason.

    An entry is a reason string or an object with ``reason`` and ``time``; anything else gets a null reason.
    """
    reason_sql = json_values.as_string(
        f"coalesce({json_values.get_field('entry', 'reason')}, entry)"
    )
    time_sql = json_values.get_field("entry", "time")
    return (
        select_launch_columns(launches, "id", "rocket", "failures")
        .selectExpr("id", "rocket", "explode(failures) AS entry")
        .selectExpr(
            "id",
            "rocket",
            f"nullif(lower(trim({reason_sql})), '') AS reason",
            f"IF({json_values.json_type(time_sql)} = 'number', try_cast({time_sql} AS DOUBLE), NULL) AS time",
        )
        .groupBy("rocket", "reason")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("id").alias("launches"),
            F.avg("time").alias("average_time_seconds"),
        )
    )


def delay_percentiles_by_rocket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact percentiles of the delay from static fire to launch per rocket."""
    return compute_delay_percentiles(inputs.raw_launches(spark, data_dir))


def recovery_success_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yearly success rates for core landings and fairing recoveries."""
    return summarize_recovery_success(inputs.raw_launches(spark, data_dir))


def failure_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failure entries grouped by rocket and reason."""
    return summarize_failure_reasons(inputs.raw_launches(spark, data_dir))
