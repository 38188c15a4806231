"""Payload reports by orbit and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from missionlake.operators.joins import SaltedRows
from missionlake.runtime.scratch import materialize_with_count
from missionlake.sources import inputs
from missionlake.sources.launches import select_launch_columns

# A launch's customer pairs are generated in tiles of _TILE_SIZE x _TILE_SIZE.
_TILE_SIZE = 256


def aggregate_mass_by_orbit(launches: DataFrame) -> DataFrame:
    """Aggregate payload count and mass by UTC year, orbit and payload type, with each group's share of yearly mass.

    In addition to its payload rows, each launch emits one marker row per group it belongs to. Counting
    the markers gives the distinct launch count without shuffling launch ids.
    """
    fields = ("payloads.orbit", "payloads.type", "payloads.mass_kg")
    exploded = select_launch_columns(
        launches, "launch_year", "success", *fields
    ).selectExpr(
        "launch_year",
        "success",
        """inline(concat(
            transform(payloads, p -> struct(p.orbit, p.type AS payload_type, p.mass_kg, false AS is_marker)),
            array_distinct(transform(
                payloads, p -> struct(p.orbit, p.type AS payload_type, double(NULL) AS mass_kg, true AS is_marker)))
        ))""",
    )
    aggregated = exploded.groupBy("launch_year", "orbit", "payload_type").agg(
        F.expr("count_if(NOT is_marker)").alias("payloads"),
        F.count_if("is_marker").alias("launches"),
        F.count("mass_kg").alias("weighed_payloads"),
        F.sum("mass_kg").alias("total_mass_kg"),
        F.expr("coalesce(sum(IF(success, mass_kg, NULL)), 0D)").alias(
            "delivered_mass_kg"
        ),
    )
    year_mass = F.sum("total_mass_kg").over(Window.partitionBy("launch_year"))
    return aggregated.withColumn("year_share", F.try_divide("total_mass_kg", year_mass))


def aggregate_mass_by_customer(launches: DataFrame) -> DataFrame:
    """Aggregate payloads, launches and mass by customer, splitting each payload's mass equally among its customers.

    Payloads without customers are grouped under a null customer. Launches are counted using marker rows, as in
    ``aggregate_mass_by_orbit``.
    """
    bookings = select_launch_columns(
        launches, "success", "payloads.customers", "payloads.mass_kg"
    ).selectExpr(
        "success",
        """transform(payloads, p -> struct(
            IF(array_size(p.customers) > 0, array_distinct(p.customers), array(NULL)) AS names, p.mass_kg))
           AS bookings""",
    )
    exploded = bookings.selectExpr(
        "success",
        """inline(concat(
            flatten(transform(bookings, b -> transform(b.names, name -> struct(
                name AS customer, b.mass_kg / array_size(b.names) AS share, false AS is_marker)))),
            transform(array_distinct(flatten(bookings.names)), name -> struct(
                name AS customer, double(NULL) AS share, true AS is_marker))
        ))""",
    )
    return exploded.groupBy("customer").agg(
        F.expr("count_if(NOT is_marker)").alias("payloads"),
        F.count_if("is_marker").alias("launches"),
        F.expr("count_if(is_marker AND NOT success)").alias("failed_launches"),
        F.sum("share").alias("attributed_mass_kg"),
    )


def find_customer_pairs(launches: DataFrame) -> DataFrame:
    """Return the customer pairs that share launches, with the Jaccard similarity of their launch sets.

    Only co-occurring pairs are generated. Launches with the same customers are grouped so their
    pairs are generated once, and long customer lists are split into tiles distributed across
    tasks. Each customer is also paired with itself to get its total launch count.
    """
    customer_sets = (
        select_launch_columns(launches, "payloads.customers")
        .selectExpr(
            "array_sort(array_distinct(array_compact(flatten(payloads.customers)))) AS names"
        )
        .groupBy("names")
        .agg(F.count("*").alias("launches"))
    )
    # Tiles are much smaller than the pairs they explode into, so their size must not set the partition count.
    num_partitions = int(launches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offsets_template = (
        f"explode(sequence({{}}, greatest(array_size(names), 1), {_TILE_SIZE}))"
    )
    tiles = (
        customer_sets.selectExpr("*", f"{offsets_template.format(1)} AS row_start")
        .selectExpr("*", f"{offsets_template.format('row_start')} AS column_start")
        .selectExpr(
            "launches",
            f"slice(names, row_start, {_TILE_SIZE}) AS lower_names",
            f"slice(names, column_start, {_TILE_SIZE}) AS higher_names",
        )
        .repartition(num_partitions, "lower_names", "higher_names")
    )
    cooccurrences, row_count = materialize_with_count(
        tiles.selectExpr(
            "launches", "higher_names", "explode(lower_names) AS customer_a"
        )
        .selectExpr("launches", "customer_a", "explode(higher_names) AS customer_b")
        .filter("customer_a <= customer_b")
        .groupBy("customer_a", "customer_b")
        .agg(F.sum("launches").alias("shared_launches"))
    )
    customer_totals = cooccurrences.filter("customer_a = customer_b").select(
        "customer_a", "shared_launches"
    )
    pairs = cooccurrences.filter("customer_a < customer_b")
    for side, other_side in ("ab", "ba"):
        side_totals = customer_totals.toDF(f"customer_{side}", f"launches_{side}")
        pairs = SaltedRows(
            pairs, [f"customer_{side}"], [f"customer_{other_side}"], row_count
        ).join(side_totals)
    return pairs.withColumn(
        "overlap",
        F.expr("shared_launches / (launches_a + launches_b - shared_launches)"),
    )


def payload_mass_by_orbit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload count and mass per year, orbit and type, including how many payloads have a known mass."""
    return aggregate_mass_by_orbit(inputs.raw_launches(spark, data_dir))


def customer_payload_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report launch count, payload count and attributed mass per customer."""
    return aggregate_mass_by_customer(inputs.raw_launches(spark, data_dir))


def rideshare_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer pairs that share launches, with their Jaccard similarity."""
    return find_customer_pairs(inputs.raw_launches(spark, data_dir))
