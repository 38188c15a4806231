"""Rocket and core flight histories, and graph analyses of launches linked by reused hardware."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.functions.instants import elapsed
from missionlake.operators.graphs import components, find_nearest_sources
from missionlake.operators.joins import SaltedRows
from missionlake.operators.sequences import Sequences, agg_preceding
from missionlake.runtime.scratch import materialized, materialize_with_metrics
from missionlake.sources import inputs
from missionlake.sources.launches import select_dated_launches, select_launch_columns


def find_success_streaks(launches: DataFrame) -> DataFrame:
    """Return each rocket's success streaks and the failure that ended each. Unknown outcomes are skipped."""
    known_outcomes = select_dated_launches(launches, "id", "rocket", "success").filter(
        "success IS NOT NULL"
    )
    sequences = (
        Sequences.of(known_outcomes, ["rocket"], ["launch_time", "id"])
        .with_previous("success")
        .with_columns(starts=F.expr("int(success AND previous.success IS NOT TRUE)"))
        .with_running(streaks=agg_preceding(F.sum, "starts"))
    )
    return (
        sequences.rows.filter("success OR previous.success")
        .groupBy("rocket", F.expr("coalesce(streaks, 0) + starts").alias("streak_no"))
        .agg(
            F.count_if("success").alias("launches"),
            F.expr("max(IF(starts = 1, id, NULL))").alias("first_id"),
            F.min("launch_time").alias("started_at"),
            F.expr("max(IF(success, launch_time, NULL))").alias("last_at"),
            F.expr("max(IF(success, NULL, id))").alias("ended_by_id"),
        )
    )


def build_core_flight_history(launches: DataFrame) -> DataFrame:
    """Return each core's numbered flights, with turnaround times and a check of the declared flight count."""
    flights = (
        select_dated_launches(
            launches, "id", "cores.core", "cores.flight", "cores.landing_success"
        )
        .selectExpr(
            "id AS launch_id",
            "launch_time",
            "inline(filter(cores, (entry, place) -> array_position(cores.core, entry.core) = place + 1))",
        )
        .withColumnsRenamed({"core": "core_id", "flight": "declared_flight"})
    )
    sequences = Sequences.of(
        flights, ["core_id"], ["launch_time", "launch_id"]
    ).with_previous("landing_success", flown=agg_preceding(F.sum, F.lit(1)))
    return sequences.rows.withColumn(
        "flight_no", F.expr("coalesce(flown, 0) + 1")
    ).select(
        "core_id",
        "launch_id",
        "flight_no",
        "declared_flight",
        F.expr("flight_no = declared_flight").alias("count_matches"),
        elapsed("previous.launch_time", "launch_time").alias("turnaround_seconds"),
        F.col("previous.landing_success").alias("previous_landing_success"),
    )


def _extract_hardware(launches: DataFrame) -> tuple[DataFrame, int]:
    """Return ``id``, ``failed`` and ``hardware`` per launch, and the row count after an outer explode of ``hardware``.

    Hardware ids are prefixed by type so that a core cannot collide with a capsule of the same id.
    """
    flights, metrics = materialize_with_metrics(
        select_launch_columns(
            launches, "id", "success", "cores.core", "capsules"
        ).selectExpr(
            "id",
            "success IS FALSE AS failed",
            """array_union(transform(array_compact(cores.core), core -> 'core ' || core),
                           transform(capsules, capsule -> 'capsule ' || capsule)) AS hardware""",
        ),
        size=F.expr("coalesce(sum(greatest(array_size(hardware), 1)), 0)"),
    )
    return flights, metrics["size"]


def find_hardware_families(launches: DataFrame) -> DataFrame:
    """Group launches connected by reused cores and capsules into families, keyed by their lowest launch id.

    Families are the connected components of a graph whose nodes are hardware items. Only launches with
    multiple items add edges, and a core is a single node regardless of how often it flew.
    """
    flights, exploded_count = _extract_hardware(launches)
    launch_nodes = flights.selectExpr(
        "*", "coalesce(get(hardware, 0), 'launch ' || id) AS node"
    )
    node_components = components(
        launch_nodes.selectExpr("node AS a", "explode(hardware) AS b")
    )
    members = materialized(
        SaltedRows(launch_nodes, ["node"], ["id"], exploded_count)
        .join(node_components, "left")
        .selectExpr("id", "failed", "coalesce(component, node) AS family")
    )
    families = members.groupBy("family").agg(
        F.min("id").alias("family_id"),
        F.count("*").alias("family_size"),
        F.count_if("failed").alias("family_failures"),
    )
    return (
        SaltedRows(members, ["family"], ["id"], exploded_count)
        .join(families)
        .drop("family", "failed")
    )


def compute_failure_exposure(launches: DataFrame) -> DataFrame:
    """Return the nearest failed launch and its hop count for each launch connected to a failure by hardware.

    The shortest-path search starts from the hardware of failed launches and traverses launches with multiple
    hardware items. A launch's distance is that of its nearest item plus one. Ties go to the lowest failed id.
    """
    flights, exploded_count = _extract_hardware(launches)
    link_exprs = "id AS link", "explode(hardware) AS node"
    failed = flights.filter("failed")
    not_failed = flights.filter("NOT failed")
    distances = find_nearest_sources(
        links=not_failed.filter("array_size(hardware) > 1").selectExpr(*link_exprs),
        sources=failed.selectExpr(*link_exprs)
        .groupBy("node")
        .agg(F.min("link").alias("source")),
    )
    exposed = (
        SaltedRows(
            not_failed.selectExpr(*link_exprs), ["node"], ["link"], exploded_count
        )
        .join(distances)
        .groupBy("link")
        .agg(F.min(F.struct("hops", "source")).alias("nearest"))
        .selectExpr("link", "nearest.hops + 1", "nearest.source")
    )
    return failed.selectExpr("id", "0 AS hops", "id AS nearest_failed_id").union(
        exposed
    )


def rocket_success_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rocket's streaks of successful launches and the failure that ended each."""
    return find_success_streaks(inputs.raw_launches(spark, data_dir))


def core_reuse_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight history of each reusable core."""
    return build_core_flight_history(inputs.raw_launches(spark, data_dir))


def shared_hardware_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group launches into families by shared cores and capsules."""
    return find_hardware_families(inputs.raw_launches(spark, data_dir))


def failure_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each launch's hop count to the nearest failed launch via shared cores and capsules."""
    return compute_failure_exposure(inputs.raw_launches(spark, data_dir))
