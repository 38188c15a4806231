"""Audits of source records: duplicate keys, payload references and masses, and reconciliation with the store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.plans.ingest.records import get_latest_versions
from missionlake.sources import inputs
from missionlake.sources.launches import select_launch_columns

_COMPARED_FIELDS = (
    "date_utc",
    "flight_number",
    "launchpad",
    "name",
    "payloads",
    "rocket",
    "success",
)
_KG_PER_POUND = 0.45359237


def repeated_keys(records: DataFrame) -> DataFrame:
    """Find launch ids with more than one non-upcoming row, and flag those whose rows conflict.

    Aggregation runs in stages (by version, by distinct values, then by launch), so the rows of a
    hot key never end up in a single task.
    """
    value_cols = ["launch_name", "flight_number", "date_utc", "launchpad", "success"]
    versions = (
        records.filter("NOT upcoming")
        .groupBy("launch_id", *value_cols, *inputs.VERSION_ORDER)
        .agg(F.count("*").alias("row_count"))
    )
    variants = versions.groupBy("launch_id", *value_cols).agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("versions"),
        F.min(F.struct(*inputs.VERSION_ORDER)).alias("first"),
    )
    return (
        variants.groupBy("launch_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("versions").alias("versions"),
            F.count("*").alias("variants"),
            (F.count("*") > 1).alias("is_conflicting"),
            F.min("first").record_id.alias("first_record_id"),
        )
        .filter("row_count > 1")
    )


def payload_link_problems(records: DataFrame, payloads: DataFrame) -> DataFrame:
    """Find payload ids that are unknown, unused, shared between launches or repeated within a launch.

    References and payload records are unioned and aggregated together to avoid a full outer join.
    """
    references = (
        get_latest_versions(records, "payload_ids")
        .selectExpr("launch_id", "explode(array_compact(payload_ids)) AS payload_id")
        .groupBy("launch_id", "payload_id")
        .agg(F.count("*").alias("times"))
    )
    problem = """
        CASE WHEN NOT is_known THEN 'unknown' WHEN launches = 0 THEN 'unused'
             WHEN launches > 1 THEN 'shared' WHEN reference_count > 1 THEN 'repeated' END"""
    return (
        references.unionByName(
            payloads.selectExpr("payload_id", "0L AS times"), allowMissingColumns=True
        )
        .groupBy("payload_id")
        .agg(
            F.bool_or(F.isnull("launch_id")).alias("is_known"),
            F.sum("times").alias("reference_count"),
            F.count("launch_id").alias("launches"),
            F.min("launch_id").alias("first_launch_id"),
        )
        .selectExpr(
            "payload_id",
            f"{problem} AS problem",
            "reference_count",
            "launches",
            "first_launch_id",
        )
        .filter("problem IS NOT NULL")
    )


def store_differences(launches: DataFrame, records: DataFrame) -> DataFrame:
    """Find launches that are missing from the store or the source, or that differ between the two."""
    compared_cols = ", ".join(_COMPARED_FIELDS)
    stored = (
        select_launch_columns(
            launches,
            "id",
            "payloads.id",
            *(name for name in _COMPARED_FIELDS if name != "payloads"),
        )
        .withColumn("payloads", F.col("payloads.id"))
        .selectExpr("id", f"struct({compared_cols}) AS stored")
    )
    past_launches = records.filter("NOT upcoming").withColumns(
        {"name": F.col("launch_name"), "payloads": F.coalesce("payload_ids", F.array())}
    )
    source = get_latest_versions(past_launches, *_COMPARED_FIELDS).selectExpr(
        "launch_id AS id", f"struct({compared_cols}) AS source", "record_id"
    )
    changed_fields = ", ".join(
        f"IF(stored.{name} <=> source.{name}, NULL, '{name}')"
        for name in _COMPARED_FIELDS
    )
    return (
        stored.join(source, "id", "full")
        .filter("NOT stored <=> source")
        .selectExpr(
            "id",
            """CASE WHEN stored IS NULL THEN 'missing_in_store' WHEN source IS NULL THEN 'missing_in_source'
                    ELSE 'changed' END AS status""",
            f"IF(status = 'changed', concat_ws(',', {changed_fields}), NULL) AS changed_fields",
            "record_id",
        )
    )


def mass_problems(payloads: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find payloads with a suspect ``mass_kg``, the only mass column that the reports use.

    The problem is ``only_in_pounds``, ``negative``, or ``units_disagree`` if the units differ by more than the
    relative tolerance plus 1 kg for rounding. ``kg_by_pounds`` is ``mass_lbs`` converted to kilograms.
    """
    problem = f"""
        CASE WHEN mass_kg IS NULL AND mass_lbs IS NOT NULL THEN 'only_in_pounds'
             WHEN mass_kg < 0 THEN 'negative'
             WHEN abs(mass_kg - kg_by_pounds) > 1 + {tolerance}D * mass_kg THEN 'units_disagree' END"""
    return (
        payloads.withColumn("kg_by_pounds", F.col("mass_lbs") * _KG_PER_POUND)
        .selectExpr("payload_id", f"{problem} AS problem", "mass_kg", "kg_by_pounds")
        .filter("problem IS NOT NULL")
    )


def audit_payload_masses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payloads whose mass is negative, given only in pounds, or inconsistent between units."""
    return mass_problems(inputs.payload_records(spark, data_dir))


def audit_launch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report launch ids that would violate the store's primary key, separating harmless duplicates from conflicts."""
    return repeated_keys(inputs.launch_records(spark, data_dir))


def audit_payload_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload ids that are unknown, unreferenced or referenced more than once."""
    return payload_link_problems(
        inputs.launch_records(spark, data_dir), inputs.payload_records(spark, data_dir)
    )


def reconcile_store_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report launches that are missing or stale in the write-once store, or missing from the source."""
    return store_differences(
        inputs.raw_launches(spark, data_dir), inputs.launch_records(spark, data_dir)
    )
