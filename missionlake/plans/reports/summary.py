"""Summary metrics: overall totals, cumulative history by load date, and a cube."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from missionlake.functions.instants import (
    MICROS_PER_DAY,
    timestamp_from_micros,
    utc_date,
)
from missionlake.operators.totals import (
    MEASURE_COLUMNS,
    TOTAL_COLUMNS,
    combine_totals,
    aggregate_launch_totals,
    summary_metrics,
    summary_columns,
)
from missionlake.runtime.scratch import scratch_path
from missionlake.sources import inputs
from missionlake.sources.launches import select_launch_columns
from missionlake.sources.store import SUMMARY_SCHEMA
from missionlake.sources.tables import PublishedTable

_HISTORY_SCHEMA = """
    load_date date, added bigint, total_launches bigint, successful_launches bigint, mass_sum double,
    mass_count bigint, delay_sum double, delay_count bigint, newest_launch_time timestamp_ltz"""


def refresh_summary(launches: DataFrame, path: str) -> DataFrame:
    """Recompute the summary from the launches and overwrite the single-row table at ``path``."""
    table = PublishedTable(launches.sparkSession, path, SUMMARY_SCHEMA)
    table.create()
    table.replace(
        aggregate_launch_totals(
            select_launch_columns(launches, *MEASURE_COLUMNS)
        ).select(*summary_columns())
    )
    return table.read()


def update_summary_history(launches: DataFrame, path: str) -> DataFrame:
    """Incrementally update the daily running totals at ``path``, and return the summary as of each day.

    Only launches ingested on or after the table's last load date are read, with the filter pushed down to the scan.
    That date is recomputed, so a load that is applied twice, or in two parts, is counted only once.
    """
    table = PublishedTable(launches.sparkSession, path, _HISTORY_SCHEMA)
    commit_number = table.next_commit()
    history = table.read(before=commit_number)
    last_load_date = (
        history.agg(F.max("load_date")).first()[0] if commit_number else None
    )
    if last_load_date:
        launches = launches.filter(
            F.col("ingested_at") >= _start_of_day(last_load_date)
        )
        history = history.filter(F.col("load_date") < last_load_date)
    measures = select_launch_columns(launches, "ingested_at", *MEASURE_COLUMNS)
    daily_totals = aggregate_launch_totals(
        measures.withColumn("load_date", utc_date("ingested_at")), "load_date"
    )
    previous_totals = (
        history.orderBy(F.desc("load_date")).limit(1).withColumn("added", F.lit(None))
    )
    # This unpartitioned window holds only one row per day, regardless of the number of launches.
    cumulative_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    new_history = (
        daily_totals.withColumn("added", F.col("total_launches"))
        .unionByName(previous_totals)
        .select("load_date", "added", *combine_totals(cumulative_window))
        .filter("added IS NOT NULL")
    )
    table.replace(history.unionByName(new_history), commit_number)
    return table.read().select("load_date", "added", *summary_metrics())


def build_summary_cube(launches: DataFrame) -> DataFrame:
    """Compute the summary metrics for every grouping set of year, launchpad and rocket.

    ``rolled_up`` is a bitmask of the omitted dimensions (year = 4, launchpad = 2, rocket = 1). The cube is
    built from totals pre-aggregated at the finest grain, so each launch is aggregated once instead of eight times.
    """
    dimensions = ["launch_year", "launchpad", "rocket"]
    base_totals = aggregate_launch_totals(
        select_launch_columns(launches, *dimensions, *MEASURE_COLUMNS), *dimensions
    )
    return (
        base_totals.select(*dimensions, *TOTAL_COLUMNS)
        .cube(*dimensions)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *combine_totals())
        .select("rolled_up", *dimensions, *summary_metrics())
    )


def _start_of_day(day: date) -> Column:
    return timestamp_from_micros((day - date(1970, 1, 1)).days * MICROS_PER_DAY)


def refresh_launch_aggregates(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Recompute the overall metrics from the stored documents and upsert them as row 1."""
    return refresh_summary(
        inputs.raw_launches(spark, data_dir), out or scratch_path(spark, "summary")
    )


def maintain_aggregates_by_load(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Return the summary after each daily load, backfilling earlier loads and then adding the latest incrementally."""
    launches = inputs.raw_launches(spark, data_dir)
    path = out or scratch_path(spark, "history")
    last_load_date = launches.agg(utc_date("max(ingested_at)")).first()[0]
    if last_load_date and not PublishedTable(spark, path, _HISTORY_SCHEMA).commits():
        update_summary_history(
            launches.filter(F.col("ingested_at") < _start_of_day(last_load_date)), path
        )
    return update_summary_history(launches, path)


def launch_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the summary metrics by year, launchpad and rocket, with all subtotals."""
    return build_summary_cube(inputs.raw_launches(spark, data_dir))
