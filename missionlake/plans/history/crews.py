"""Flight history, roles and crewmate counts per crew member."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.functions import json_values
from missionlake.operators.joins import SaltedRows
from missionlake.runtime.scratch import materialize_with_count, materialized
from missionlake.sources import inputs
from missionlake.sources.launches import select_launch_columns

# The self-join on crew is quadratic in crew size, so large crews are salted at a low threshold.
_CREW_CHUNK_SIZE = 500


def build_crew_history(launches: DataFrame) -> DataFrame:
    """Return each crew member's flight count, first and last launch time, crewmate count and roles.

    An entry of the untyped crew list identifies a member if it is a string, or an object with a string ``crew``.
    """
    crew_id_sql = json_values.as_string(
        f"coalesce({json_values.get_field('entry', 'crew')}, entry)"
    )
    role_sql = json_values.as_string(json_values.get_field("entry", "role"))
    entries_sql = f"transform(crew, entry -> struct({crew_id_sql} AS crew_id, {role_sql} AS role))"
    flights = materialized(
        select_launch_columns(launches, "id", "launch_time", "crew")
        .filter("array_size(crew) > 0")
        .selectExpr(
            "id",
            "launch_time",
            f"filter({entries_sql}, seat -> seat.crew_id IS NOT NULL) AS seats",
        )
        .withColumn("people", F.expr("array_sort(array_distinct(seats.crew_id))"))
    )
    flight_stats = (
        flights.selectExpr("launch_time", "explode(people) AS crew_id")
        .groupBy("crew_id")
        .agg(
            F.count("*").alias("flights"),
            F.min("launch_time").alias("first_launch_time"),
            F.max("launch_time").alias("last_launch_time"),
        )
    )
    roles = (
        flights.selectExpr("inline(seats)")
        .groupBy("crew_id")
        .agg(
            F.expr("listagg(DISTINCT role, ',') WITHIN GROUP (ORDER BY role)").alias(
                "roles"
            )
        )
    )
    return flight_stats.join(_count_crewmates(flights), "crew_id").join(
        roles, "crew_id"
    )


def _count_crewmates(flights: DataFrame) -> DataFrame:
    """Count each crew member's distinct crewmates across the ``people`` arrays of their flights.

    Flights with identical members are deduplicated into one crew, and members with identical sets of crews are
    grouped into one ``party``. A party's largest crew is counted by its size without being expanded; only the
    parties of its other crews are expanded, then anti-joined against the largest crew.
    """
    memberships, membership_count = materialize_with_count(
        flights.groupBy("people")
        .agg(F.min("id").alias("crew"))
        .selectExpr(
            "crew", "array_size(people) AS crew_size", "explode(people) AS crew_id"
        )
    )
    # A 128-bit fingerprint identifies a set of crews of any size without collecting it.
    fingerprint_parts = (
        F.bit_xor(F.xxhash64(F.lit(seed), "crew")) for seed in range(2)
    )
    member_parties = materialized(
        memberships.groupBy("crew_id").agg(F.array(*fingerprint_parts).alias("party"))
    )
    parties = member_parties.groupBy("party").agg(
        F.min("crew_id").alias("crew_id"), F.count("*").alias("party_size")
    )
    memberships, party_membership_count = materialize_with_count(
        SaltedRows(memberships, ["crew_id"], ["crew"], membership_count)
        .join(parties)
        .drop("crew_id")
    )
    largest_crews = memberships.groupBy("party").agg(
        F.max_by("crew", F.struct("crew_size", "crew")).alias("largest"),
        F.max("crew_size").alias("people"),
    )
    other_crews, other_crew_count = materialize_with_count(
        SaltedRows(memberships, ["party"], ["crew"], party_membership_count)
        .join(largest_crews)
        .filter("crew != largest")
    )
    crew_parties = memberships.selectExpr(
        "crew", "party AS mate", "party_size AS mates"
    )
    additional_crewmates = (
        SaltedRows(other_crews, ["crew"], ["party"], other_crew_count, _CREW_CHUNK_SIZE)
        .join(crew_parties)
        .select("party", "largest", "mate", "mates")
        .distinct()
        .join(
            crew_parties.selectExpr("crew AS largest", "mate"),
            ["largest", "mate"],
            "left_anti",
        )
    )
    counts_by_party = (
        largest_crews.selectExpr("party", "people - 1L AS mates")
        .union(additional_crewmates.select("party", "mates"))
        .groupBy("party")
        .agg(F.sum("mates").alias("crewmates"))
    )
    return (
        SaltedRows(member_parties, ["party"], ["crew_id"], membership_count)
        .join(counts_by_party)
        .drop("party")
    )


def crew_flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crew member's flights, roles and number of crewmates."""
    return build_crew_history(inputs.raw_launches(spark, data_dir))
