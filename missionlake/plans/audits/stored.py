"""Audits of the stored launches: integrity, field profiles, dates, duplicates and freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from missionlake.functions.instants import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    elapsed,
    instant_sql,
    period_index,
    utc_date,
    utc_month,
)
from missionlake.operators.joins import SaltedRows
from missionlake.operators.validation import validate_documents
from missionlake.runtime.scratch import materialize_with_count
from missionlake.schema import LAUNCH_SCHEMA
from missionlake.sources import inputs
from missionlake.sources.launches import select_dated_launches, select_launch_columns
from missionlake.sources.store import Store

_LATE_THRESHOLD_SECONDS = 2 * MICROS_PER_DAY // MICROS_PER_SECOND
# Each launch with a hot blocking key joins to many candidates, so these keys are salted at a low threshold.
_CANDIDATES_PER_BUCKET = 500


def field_profile(launches: DataFrame) -> DataFrame:
    """Count the documents, nulls, empty values and exact distinct scalar values for each top-level field.

    Pre-aggregating by value distributes each field across all tasks.
    """
    is_scalar = F.col("field_name").isin(
        [
            f.name
            for f in LAUNCH_SCHEMA
            if not isinstance(f.dataType, (ArrayType, StructType))
        ]
    )
    fields = launches.selectExpr(
        "explode(from_json(launch_data, 'map<string, variant>')) AS (field_name, member)"
    )
    # Equal values serialize to the same JSON, and the empty string stays distinct from every other value.
    value_json = F.nullif(F.to_json("member"), F.lit("null"))
    return (
        fields.select("field_name", value_json.alias("text"))
        .groupBy("field_name", F.when(is_scalar, F.col("text")).alias("value"))
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.isnull("text")).alias("null_values"),
            F.count_if(F.col("text").isin('""', "[]")).alias("empty_values"),
        )
        .groupBy("field_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("documents", "null_values", "empty_values")
            ),
            F.when(is_scalar, F.count("value")).alias("distinct_values"),
        )
    )


def storage_profile(store: Store) -> DataFrame:
    """Summarize the store's launch folder in one row, as any Parquet reader sees it, to verify a compaction."""
    table = store.create().launches
    df = store.spark.read.schema(table.schema).parquet(
        table.folder.path, recursiveFileLookup=True
    )
    return df.agg(
        F.lit(len(df.inputFiles())).cast("long").alias("files"),
        F.count("*").alias("launches"),
        F.count_distinct("id").alias("distinct_ids"),
        F.expr("coalesce(sum(octet_length(launch_data)), 0)").alias("document_bytes"),
        F.array_size(F.collect_set(utc_date("ingested_at")))
        .cast("long")
        .alias("load_days"),
        F.max("launch_time").alias("mark"),
    )


def date_problems(launches: DataFrame) -> DataFrame:
    """Return one row per launch and date problem: an unparseable date string or two inconsistent date fields."""
    date_cols = {
        "utc": "date_utc",
        "local": "date_local",
        "fire": "static_fire_date_utc",
    }
    parsed_dates = (
        select_launch_columns(
            launches, "id", *date_cols.values(), "date_unix", "static_fire_date_unix"
        )
        .withColumns(
            {
                f"{name}_time": F.expr(instant_sql(date_col))
                for name, date_col in date_cols.items()
            }
        )
        .withColumns(
            {
                name: period_index(f"{name}_time", MICROS_PER_SECOND)
                for name in date_cols
            }
        )
    )
    check_results = parsed_dates.selectExpr(
        "id",
        """stack(7,
            'utc_unreadable', utc IS NULL, bigint(NULL),
            'local_unreadable', local IS NULL, NULL,
            'fire_unreadable', fire IS NULL AND static_fire_date_utc IS NOT NULL, NULL,
            'unix_differs', date_unix != utc, try_subtract(date_unix, utc),
            'local_differs', local != utc, local - utc,
            'fire_unix_differs', static_fire_date_unix != fire, try_subtract(static_fire_date_unix, fire),
            'fire_not_before_launch', fire >= utc, fire - utc
        ) AS (problem, is_found, difference_seconds)""",
    )
    return check_results.filter("is_found").drop("is_found")


def duplicate_launches(launches: DataFrame) -> DataFrame:
    """Find pairs of launches from the same pad within 24 hours whose names match, ignoring case and spaces.

    Candidates are blocked by pad, normalized name and the same or next UTC day. Every same-day candidate
    pair is in the result, so the cost is proportional to the size of the input and the output.
    """
    # Lowercasing a sigma depends on its position in the word. Normalize it so that spaces cannot affect the match.
    normalized_name = F.translate(F.lower("name"), "ς ", "σ")
    blocking_keys = ["launchpad", "plain_name", "day"]
    candidates, row_count = materialize_with_count(
        select_dated_launches(launches, "id", "launchpad", "name", "flight_number")
        .withColumns(
            {
                "plain_name": normalized_name,
                "day": period_index("launch_time", MICROS_PER_DAY),
            }
        )
        .filter("plain_name != ''")
        .select(
            *blocking_keys,
            F.struct("launch_time", "id", "flight_number").alias("launch"),
        )
    )
    left = candidates.selectExpr(
        *blocking_keys[:2], "explode(array(day, day + 1)) AS day", "launch AS first"
    )
    right = candidates.withColumnRenamed("launch", "second")
    pairs = SaltedRows(
        left, blocking_keys, ["first"], 2 * row_count, _CANDIDATES_PER_BUCKET
    ).join(right)
    return pairs.filter(
        f"first < second AND unix_micros(second.launch_time) - unix_micros(first.launch_time) <= {MICROS_PER_DAY}"
    ).select(
        F.least("first.id", "second.id").alias("id_a"),
        F.greatest("first.id", "second.id").alias("id_b"),
        "launchpad",
        elapsed("first.launch_time", "second.launch_time").alias("seconds_apart"),
        F.expr("first.flight_number = second.flight_number").alias(
            "same_flight_number"
        ),
    )


def load_freshness(launches: DataFrame) -> DataFrame:
    """Compute the lag from launch to ingestion and the high-water mark for each UTC load month."""
    monthly_stats = (
        select_launch_columns(launches, "ingested_at", "launch_time")
        .withColumn("lag", elapsed("launch_time", "ingested_at"))
        .groupBy(utc_month("ingested_at").alias("load_month"))
        .agg(
            F.count("*").alias("launches"),
            F.count_if(F.isnull("launch_time")).alias("unreadable_dates"),
            F.avg("lag").alias("average_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
            F.count_if(F.col("lag") > _LATE_THRESHOLD_SECONDS).alias("late_launches"),
            F.max("launch_time").alias("newest_launch_time"),
        )
    )
    # The unpartitioned window is safe: it holds one row per month, regardless of the number of launches.
    return monthly_stats.withColumn(
        "newest_launch_time",
        F.max("newest_launch_time").over(Window.orderBy("load_month")),
    )


def store_violations(launches: DataFrame) -> DataFrame:
    """Return one row per id and violated store constraint, with the number of offending ``rows``.

    Parquet does not enforce keys or constraints, so a store that was imported or written by another job can
    contain a ``repeated_id``, a mismatched document id (``another_id``), an ``upcoming`` launch, or a document
    that a load would reject, which is reported under the validation rule it fails.
    """
    violations = """
        array_compact(concat(
            coalesce(split(reason, ' '), array()),
            array(IF(launch_id != id, 'another_id', NULL), IF(launch.upcoming, 'upcoming', NULL))))"""
    document_violations = (
        validate_documents(launches.select("id", "launch_data"), "launch_data")
        .selectExpr("id", f"explode({violations}) AS violation")
        .groupBy("id", "violation")
        .agg(F.count("*").alias("rows"))
    )
    duplicate_ids = (
        launches.groupBy("id")
        .agg(F.lit("repeated_id"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    return document_violations.union(duplicate_ids)


def audit_store_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored rows that violate the primary key or that a load would have rejected."""
    return store_violations(inputs.raw_launches(spark, data_dir))


def profile_stored_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, empty and distinct value counts for each top-level field."""
    return field_profile(inputs.raw_launches(spark, data_dir))


def audit_date_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored launches with unparseable or inconsistent date fields."""
    return date_problems(inputs.raw_launches(spark, data_dir))


def find_duplicate_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find launches that appear to be stored under two ids, and so are double-counted in every report."""
    return duplicate_launches(inputs.raw_launches(spark, data_dir))


def load_freshness_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingestion lag for each load month."""
    return load_freshness(inputs.raw_launches(spark, data_dir))
