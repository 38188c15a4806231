"""Yearly launchpad reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from missionlake.operators.joins import null_safe_join
from missionlake.runtime.scratch import materialized
from missionlake.sources import inputs
from missionlake.sources.launches import select_dated_launches


def compute_year_over_year(launches: DataFrame) -> DataFrame:
    """Compare each launchpad's launch count and success rate with the previous UTC year, including idle years.

    The windows run over yearly aggregates, so each launchpad's partition has only one row per year.
    """
    launchpad_window = Window.partitionBy("launchpad").orderBy("launch_year")
    active_years = (
        select_dated_launches(launches, "launchpad", "launch_year", "success")
        .groupBy("launchpad", "launch_year")
        .agg(F.count("*").alias("launches"), F.count_if("success").alias("successes"))
        .withColumn(
            "until",
            F.coalesce(F.lead("launch_year").over(launchpad_window) - 1, "launch_year"),
        )
    )
    all_years = active_years.selectExpr(
        "*", "explode(sequence(launch_year, until)) AS year"
    ).selectExpr(
        "launchpad",
        "year AS launch_year",
        "IF(year = launch_year, launches, 0) AS launches",
        "IF(year = launch_year, 100D * successes / launches, NULL) AS success_rate",
    )
    previous_launches = F.lag("launches").over(launchpad_window)
    return all_years.withColumns(
        {
            "previous_launches": previous_launches,
            "previous_success_rate": F.lag("success_rate").over(launchpad_window),
            "growth_percent": F.try_divide(
                100.0 * (F.col("launches") - previous_launches), previous_launches
            ),
            "cumulative_launches": F.sum("launches").over(launchpad_window),
        }
    )


def find_heaviest_launches(launches: DataFrame, count: int = 5) -> DataFrame:
    """Return the heaviest launches per launchpad and UTC year, with their share of the group's total mass.

    Each task emits only its local top N per group, and the group totals use partial aggregation,
    which avoids shuffling the full set of launches.
    """
    keys = ["launchpad", "launch_year"]
    masses = materialized(
        select_dated_launches(launches, *keys, "id", "name", "total_mass_kg").filter(
            "total_mass_kg IS NOT NULL"
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("total_mass_kg"), "id")
    )
    heaviest = masses.withColumn("mass_rank", rank).filter(F.col("mass_rank") <= count)
    return null_safe_join(
        heaviest,
        masses.groupBy(*keys).agg(F.sum("total_mass_kg").alias("whole_mass")),
        keys,
    ).selectExpr(
        *keys,
        "mass_rank",
        "id AS launch_id",
        "name AS launch_name",
        "total_mass_kg AS total_payload_mass_kg",
        "try_divide(total_mass_kg, whole_mass) AS mass_share",
    )


def launchpad_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year launch count and success rate per launchpad."""
    return compute_year_over_year(inputs.raw_launches(spark, data_dir))


def top_launches_per_launchpad_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five heaviest launches per launchpad and year."""
    return find_heaviest_launches(inputs.raw_launches(spark, data_dir))
