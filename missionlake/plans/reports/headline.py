"""The four headline reports.

Each accepts stored launches or the typed table, and runs as one scan with at most one aggregation.
Payload masses are summed within each row to avoid a per-launch shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.functions.instants import MICROS_PER_HOUR, elapsed
from missionlake.runtime.concurrency import run_concurrently
from missionlake.runtime.scratch import materialized, scratch_scope
from missionlake.sources import inputs
from missionlake.sources.launches import select_launch_columns
from missionlake.sources.tables import PublishedTable

REPORT_COLUMNS = (
    *("id", "name", "launchpad", "success", "written_year"),
    *("launch_time", "static_fire_time", "total_mass_kg"),
)


def yearly_performance(launches: DataFrame) -> DataFrame:
    """Return launch count, successes and success rate per local year. Totals include unknown outcomes."""
    return (
        select_launch_columns(launches, "written_year", "success")
        .groupBy(F.col("written_year").alias("launch_year"))
        .agg(
            F.count("*").alias("total_launches"),
            F.count_if("success").alias("successful_launches"),
        )
        .withColumn(
            "success_rate", F.expr("successful_launches * 100D / total_launches")
        )
        .orderBy(F.asc_nulls_last("launch_year"))
    )


def top_payload_mass(launches: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` launches by known payload mass, breaking ties by lowest id."""
    return (
        select_launch_columns(launches, "name", "id", "total_mass_kg")
        .toDF("launch_name", "launch_id", "total_payload_mass_kg")
        .orderBy(F.desc_nulls_last("total_payload_mass_kg"), "launch_id")
        .limit(count)
        .filter("total_payload_mass_kg IS NOT NULL")
    )


def static_fire_delay(launches: DataFrame) -> DataFrame:
    """Return the mean and max delay in whole hours from static fire to a strictly later launch, per local year."""
    delay_hours = elapsed("static_fire_time", "launch_time", MICROS_PER_HOUR)
    return (
        select_launch_columns(
            launches, "written_year", "launch_time", "static_fire_time"
        )
        .filter("launch_time > static_fire_time")
        .groupBy(F.col("written_year").cast("long").alias("launch_year"))
        .agg(
            F.count("*").alias("launches"),
            F.avg(delay_hours).alias("average_delay_hours"),
            F.max(delay_hours).alias("max_delay_hours"),
        )
        .orderBy("launch_year")
    )


def launchpad_utilization(launches: DataFrame) -> DataFrame:
    """Return launch count and mean payload mass per launchpad, busiest first. Null masses are treated as 0."""
    return (
        select_launch_columns(launches, "launchpad", "total_mass_kg")
        .groupBy(F.col("launchpad").alias("launchpad_id"))
        .agg(
            F.count("*").alias("total_launches"),
            F.expr("avg(coalesce(total_mass_kg, 0D))").alias("average_payload_mass_kg"),
        )
        .orderBy(F.desc("total_launches"), "launchpad_id")
    )


REPORTS = (
    yearly_performance,
    top_payload_mass,
    static_fire_delay,
    launchpad_utilization,
)


def publish_reports(launches: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Overwrite the four report tables under ``folder``, reading the documents at most once.

    Returns the tables by name. Each is replaced atomically, so readers never see a partial report.
    """
    spark = launches.sparkSession

    def publish(report: Callable[[DataFrame], DataFrame]) -> DataFrame:
        report_df = report(launches)
        table = PublishedTable(spark, f"{folder}/{report.__name__}", report_df.schema)
        table.replace(report_df)
        return table.read()

    with scratch_scope(spark):
        if not set(REPORT_COLUMNS) <= set(launches.columns):
            launches = materialized(select_launch_columns(launches, *REPORT_COLUMNS))
        tables = run_concurrently(
            spark, *(partial(publish, report) for report in REPORTS)
        )
    return {report.__name__: table for report, table in zip(REPORTS, tables)}


def get_headline_metrics(reports: dict[str, DataFrame]) -> DataFrame:
    """Return the main metric and launch count for each row of the published reports."""
    year_sql = "lpad(launch_year, 4, '0')"
    exprs_by_report = {
        "yearly_performance": ("'yearly'", year_sql, "total_launches", "success_rate"),
        "top_payload_mass": ("'top_mass'", "launch_id", "1L", "total_payload_mass_kg"),
        "static_fire_delay": ("'delay'", year_sql, "launches", "average_delay_hours"),
        "launchpad_utilization": (
            "'launchpad'",
            "launchpad_id",
            "total_launches",
            "average_payload_mass_kg",
        ),
    }
    metric_dfs = (
        reports[name].selectExpr(*exprs) for name, exprs in exprs_by_report.items()
    )
    return reduce(DataFrame.union, metric_dfs).toDF(
        "report", "group_key", "launches", "figure"
    )


def report_yearly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report launch count, successes and success rate per year."""
    return yearly_performance(inputs.raw_launches(spark, data_dir))


def report_top_payload_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top five launches by payload mass."""
    return top_payload_mass(inputs.raw_launches(spark, data_dir))


def report_static_fire_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean and max delay from static fire to launch per year."""
    return static_fire_delay(inputs.raw_launches(spark, data_dir)).drop("launches")


def report_launchpad_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report launch count and mean payload mass per launchpad."""
    return launchpad_utilization(inputs.raw_launches(spark, data_dir))
