"""Approximate distinct counts, quantiles and frequent items using sketches.

Each task emits one fixed-size sketch per group, so shuffle size does not grow with the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.sources import inputs
from missionlake.sources.launches import select_launch_columns

# A theta sketch of 2 ** 14 hashes is exact up to that many values and has a standard error of 0.8 % beyond.
_THETA_LG_NOM_ENTRIES = 14
# The relative rank error of an estimated quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_PERCENTILES = (50, 90, 99)
# With this many counters, the error of an estimated count is below 0.1 % of the total count.
_MAX_ITEMS_TRACKED = 4096
# Partial sketches are first merged into this many groups, so that no single task merges them all.
_MERGE_GROUPS = 64


def estimate_distinct_by_launchpad(records: DataFrame) -> DataFrame:
    """Estimate distinct launches, payloads and cores per launchpad and in total, alongside the exact row count.

    The total is the union of the per-launchpad sketches. A theta sketch retains the lowest hashes, so
    duplicates and row order do not affect the estimates.
    """
    id_columns = ("launches", "payloads", "cores")
    array_exprs = (
        "array(launch_id)",
        "coalesce(payload_ids, array())",
        "coalesce(cores.core, array())",
    )
    ids = records.selectExpr(
        "launchpad",
        f"inline(arrays_zip({', '.join(array_exprs)})) AS ({', '.join(id_columns)})",
    )
    # Hash the ids first: the sketch ignores empty strings, which are valid ids here.
    hashed_ids = {
        name: F.when(F.isnotnull(name), F.xxhash64(name)) for name in id_columns
    }
    per_launchpad = ids.groupBy("launchpad").agg(
        F.count("launches").alias("row_count"),
        *(
            F.theta_sketch_agg(value, _THETA_LG_NOM_ENTRIES).alias(name)
            for name, value in hashed_ids.items()
        ),
    )
    total = per_launchpad.agg(
        F.lit(None).alias("launchpad"),
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(
            F.theta_union_agg(name, _THETA_LG_NOM_ENTRIES).alias(name)
            for name in id_columns
        ),
    )
    sketches = per_launchpad.withColumn("is_total", F.lit(False)).union(
        total.withColumn("is_total", F.lit(True))
    )
    estimates = (F.theta_sketch_estimate(name).alias(name) for name in id_columns)
    return sketches.select("is_total", "launchpad", "row_count", *estimates)


def estimate_mass_and_delay_quantiles(launches: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of launch mass and delay per UTC year."""
    metrics = select_launch_columns(
        launches, "launch_year", "total_mass_kg", "launch_delay_seconds"
    ).selectExpr(
        "launch_year",
        "stack(2, 'mass_kg', total_mass_kg, 'delay_seconds', double(launch_delay_seconds)) AS (metric, value)",
    )
    quantiles = F.percentile_approx(
        "value", [p / 100 for p in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        metrics.filter("value IS NOT NULL")
        .groupBy("launch_year", "metric")
        .agg(F.count("*").alias("value_count"), quantiles.alias("estimates"))
        .selectExpr(
            "*",
            f"inline(arrays_zip(array{_PERCENTILES}, estimates)) AS (percentile_no, estimate)",
        )
        .select("launch_year", "metric", "percentile_no", "value_count", "estimate")
    )


def find_frequent_customers(payloads: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every customer with at least ``min_share`` of all bookings, and none with less than half that share.

    A booking pairs a payload with one of its distinct customers. Shares down to 0.4 % are supported.
    """
    bookings = payloads.selectExpr(
        "explode(array_distinct(array_compact(customers))) AS customer"
    )
    partial_sketches = bookings.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(customer, {_MAX_ITEMS_TRACKED})").alias(
            "sketch"
        ),
        F.count("*").alias("bookings"),
    )
    # Without a grouping key a task with no rows would emit an empty sketch, which Spark cannot serialize.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED})").alias("sketch"),
        F.sum("bookings").alias("total_bookings"),
    )
    top_k_sql = f"IF(total_bookings > 0, approx_top_k_estimate(sketch, {int(2 / min_share)}), NULL)"
    return merged.selectExpr(
        f"inline({top_k_sql}) AS (customer, estimated_bookings)", "total_bookings"
    ).filter(F.col("estimated_bookings") >= 0.75 * min_share * F.col("total_bookings"))


def approx_distinct_by_launchpad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct launches, payloads and cores per launchpad and overall from the version history."""
    return estimate_distinct_by_launchpad(inputs.launch_records(spark, data_dir))


def approx_mass_and_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of launch mass and launch delay per year."""
    return estimate_mass_and_delay_quantiles(inputs.raw_launches(spark, data_dir))


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with at least 1 % of all payload bookings, with estimated counts."""
    return find_frequent_customers(inputs.payload_records(spark, data_dir))
