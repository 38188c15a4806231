"""Flatten the stored launch documents into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.runtime.scratch import scratch_path
from missionlake.sources import inputs
from missionlake.sources.launches import TYPED_COLUMNS, select_launch_columns
from missionlake.sources.tables import PublishedTable


def rebuild_typed_table(launches: DataFrame, path: str) -> DataFrame:
    """Overwrite the typed table at ``path``, partitioned by ``launch_year``, and return it.

    Reports that read this table skip JSON parsing. Rebalancing writes one file for a small partition and
    splits large ones as needed; without it, every partition would get one file per scan task.
    """
    typed = select_launch_columns(launches, "id", *TYPED_COLUMNS)
    table = PublishedTable(launches.sparkSession, path, typed.schema)
    table.replace(typed.hint("rebalance", "launch_year"), partition_by=["launch_year"])
    return table.read()


def flatten_payloads(launches: DataFrame) -> DataFrame:
    """Return one row per payload with its share of the launch's mass, or one null-payload row if a launch has none."""
    fields = (f"payloads.{name}" for name in ("id", "name", "type", "orbit", "mass_kg"))
    exploded = select_launch_columns(
        launches, "id", "launchpad", "total_mass_kg", *fields
    ).select(
        "id",
        "launchpad",
        "total_mass_kg",
        F.posexplode_outer("payloads").alias("payload_index", "payload"),
    )
    return exploded.selectExpr(
        "id AS launch_id",
        "payload_index",
        "launchpad",
        *(f"payload.{name} AS payload_{name}" for name in ("id", "name", "type")),
        "payload.orbit",
        "payload.mass_kg",
        "try_divide(payload.mass_kg, total_mass_kg) AS mass_share",
    )


def build_typed_launch_table(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the typed launch table and read it back."""
    launches = inputs.raw_launches(spark, data_dir)
    return rebuild_typed_table(launches, out or scratch_path(spark, "typed")).drop(
        "written_year"
    )


def flatten_launch_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored launches into one row per payload."""
    return flatten_payloads(inputs.raw_launches(spark, data_dir))
